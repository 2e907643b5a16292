"""Test the physical plan properties that determine whether a job scales."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from doortally.jobs import JOBS
from doortally.operators.readings import get_current_days, compute_day_totals
from doortally.operators.requests import classify_requests, get_visits
from doortally.operators.series import build_door_calendar, sensor_readings
from doortally.sources.tables import Tables
from tests.support import MONDAY, make_timestamp, create_df, get_executed_plan

# Shuffle limits per job: (small dimensions broadcast, no broadcasts as on a full-size cluster).
MAX_SHUFFLES = {
    "validate_requests": (0, 2),
    "fault_days": (1, 1),
    "door_lookup": (1, 3),
    "inject_faults": (1, 3),
    "hourly_counts": (2, 2),
    "slot_grid": (3, 3),
    "detect_reading_faults": (2, 2),
    "stuck_sensor_runs": (2, 2),
    "door_level_shifts": (2, 2),
    "store_peak_hours": (2, 4),
    "same_weekday_alerts": (2, 3),
    "like_for_like_growth": (3, 5),
    "profile_deviation": (3, 4),
    "door_peak_flow": (2, 4),
    "visitor_groups": (2, 3),
}


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize("broadcasts", [True, False])
@pytest.mark.parametrize("name", MAX_SHUFFLES)
def test_jobs_avoid_python_udfs_and_stay_within_shuffle_limits(
    spark, small, name, broadcasts
):
    session = spark.newSession()
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", "10m" if broadcasts else -1
    )
    plan = get_executed_plan(JOBS[name](session, small))
    assert count_shuffles(plan) <= MAX_SHUFFLES[name][not broadcasts]
    assert broadcasts or "Broadcast" not in plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_door_calendar_parallelizes_single_file_catalog_and_hashes_dates_once(
    spark, medium
):
    grid = build_door_calendar(
        Tables(spark, medium).doors, MONDAY, MONDAY + timedelta(30), seed=14
    )
    assert (
        grid.select(spark_partition_id()).distinct().count() > 1
        or spark.sparkContext.defaultParallelism == 1
    )
    optimized_plan = grid._jdf.queryExecution().optimizedPlan().toString()
    assert all(
        line.lstrip().startswith(":")
        for line in optimized_plan.splitlines()
        if "md5" in line
    )


@pytest.mark.parametrize("name", ["get_visits", "response_json"])
def test_requests_are_not_reclassified_for_join(spark, small, name):
    assert not any(
        path.endswith("requests.parquet")
        for path in JOBS[name](spark, small).inputFiles()
    )


def test_passages_are_scanned_once_with_predicate_pushdown(spark, small):
    tables = Tables(spark, small)
    scans = re.findall(
        r"FileScan parquet \[passage_id.*",
        get_executed_plan(sensor_readings(tables.passages, tables.doors)),
    )
    assert len(scans) == 1
    assert "GreaterThanOrEqual(ts," in scans[0] and "received_at" not in scans[0]


def test_current_readings_and_daily_totals_share_one_shuffle(spark, small):
    plan = get_executed_plan(
        compute_day_totals(get_current_days(Tables(spark, small).readings))
    )
    assert count_shuffles(plan) == 1 and "loaded_at" not in plan


def test_filters_do_not_duplicate_json_parsing(spark, small):
    plan = get_executed_plan(JOBS["feed_contract_audit"](spark, small))
    assert plan.count("StructField(sensor_visits") == 1


@pytest.mark.parametrize("name", ["top_stores_by_territory", "inspection_sample"])
def test_rankings_apply_window_group_limit_before_shuffle(spark, small, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(JOBS[name](spark, small))
    )


@pytest.mark.parametrize("absurd_dates", [2, 1500])
def test_lookups_in_large_history_scan_only_requested_dates(
    spark, medium, absurd_dates
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    tables = Tables(session, medium)
    name = (
        tables.readings.join(tables.doors, "door_name")
        .where(f"open_date = '{MONDAY}'")
        .first()
        .door_name
    )
    dates = [MONDAY] * 3000 + [
        date.max,
        *(date.min + timedelta(offset) for offset in range(absurd_dates - 1)),
    ]
    requests = create_df(
        session,
        "requests",
        [
            (i, name, str(day), None, make_timestamp(MONDAY))
            for i, day in enumerate(dates)
        ],
    )
    responses = get_visits(classify_requests(requests, tables.doors), tables.readings)
    optimized_plan = responses._jdf.queryExecution().optimizedPlan().toString()
    scan_filter = optimized_plan[
        : optimized_plan.index("Relation [reading_id")
    ].splitlines()[-2]
    assert "LeftSemi" in optimized_plan
    assert set(re.findall(r"\d{4}-\d\d-\d\d", scan_filter)) - {
        str(date.min),
        str(date.max),
    } == {str(MONDAY)}
    assert responses.where("size(datas) > 0").count() == 3000
