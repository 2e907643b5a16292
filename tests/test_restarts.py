"""Crash recovery and replay tests for streaming jobs and incremental loads."""

import os
import time
from datetime import timedelta
from itertools import count

import pytest
from pyspark.sql import functions as F

from doortally.jobs import JOBS
from doortally.plans.loads import incremental_passage_load, upsert_feed_readings
from doortally.sources.files import HadoopPath
from doortally.sources.merging import MergeTable
from doortally.sources.sinks import Output
from doortally.streaming.requests import CYCLE_DAYS, stream_pending_requests
from tests.support import (
    MONDAY,
    assert_matches_sql,
    make_timestamp,
    door,
    make_readings,
    collect_sorted_rows,
    make_success_json,
    write_parquet_file,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def crash_after(func, num_calls):
    call_counter = count(1)

    def wrapper(*args):
        func(*args)
        if next(call_counter) == num_calls:
            raise SimulatedCrash

    return wrapper


def list_data_files(directory):
    return set(directory.rglob("part-*"))


@pytest.mark.parametrize(
    "step",
    ["staged note cut short", "staged", "table written", "applied note cut short"],
)
def test_merge_applies_batch_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, step
):
    def sum_by_day(df):
        return df.groupBy("day").agg(F.sum("n").alias("n"))

    def crash_during_write(path, text):
        if next(write_counter) == (1 if step.startswith("staged") else 2):
            write_text(path, text[:9])
            raise SimulatedCrash
        write_text(path, text)

    write_counter = count(1)
    write_text = HadoopPath.write_text
    table = MergeTable(
        Output(spark, tmp_path),
        "counts",
        "day DATE, n BIGINT",
        ["day"],
        sum_by_day,
        owner="day",
    )
    batch_df = spark.createDataFrame([(MONDAY, 1)], table.schema)
    table.merge_batch(batch_df, 0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        if step == "table written":
            patch.setattr(
                Output, "replace_partitions", crash_after(Output.replace_partitions, 1)
            )
        else:
            patch.setattr(
                HadoopPath,
                "write_text",
                crash_after(write_text, 1) if step == "staged" else crash_during_write,
            )
        table.merge_batch(batch_df, 1)
    for batch_id in (1, 1, 2):
        table.merge_batch(batch_df, batch_id)
    assert collect_sorted_rows(table.read()) == [(MONDAY, 3)]


def test_late_data_rewrites_only_affected_date_partitions(spark, tmp_path):
    days = [MONDAY + timedelta(offset) for offset in range(3)]
    passages = [
        (i, "north", make_timestamp(days[i % 2], 9), make_timestamp(days[i], 10))
        for i in range(3)
    ]
    input_dir = write_tables(tmp_path, doors=[door("north")], passages=passages)
    output_dir = tmp_path / "out"
    assert [
        row[3]
        for row in collect_sorted_rows(
            incremental_passage_load(spark, input_dir, output_dir, through=days[1])
        )
    ] == [1, 1]
    unaffected_files = list_data_files(
        output_dir / "passage_counts" / f"open_date={days[1]}"
    )
    assert collect_sorted_rows(incremental_passage_load(spark, input_dir, output_dir))[
        0
    ] == ("north", MONDAY, 9, 2, 1, MONDAY, days[2])
    assert unaffected_files and unaffected_files <= list_data_files(output_dir)


def test_rows_appended_to_single_file_table_are_streamed_once(spark, tmp_path):
    for num_rows in (1, 3, 3):
        requests = [
            (i, "north", str(MONDAY), None, make_timestamp(MONDAY, 9))
            for i in range(num_rows)
        ]
        input_dir = write_tables(tmp_path, doors=[door("north")], requests=requests)
        assert (
            JOBS["stream_request_health"](spark, input_dir, tmp_path / "out")
            .first()
            .requests_nb
            == num_rows
        )


def test_upsert_rewrites_only_affected_door_bucket(spark, tmp_path):
    session = spark.newSession()
    door_names = [f"d{i}" for i in range(12)]
    output_dir = tmp_path / "out"
    # The update is below the broadcast threshold, while the existing rows exceed it.
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 1000)
    tables = {
        "doors": list(map(door, door_names)),
        "readings": make_readings((name, MONDAY, [5, 6]) for name in door_names),
    }
    upsert_feed_readings(
        session, write_tables(tmp_path, **tables), output_dir, buckets=3
    )
    files_before = list_data_files(output_dir / "merged_readings")
    payload = (
        1,
        make_timestamp(MONDAY, days=9),
        make_success_json("d0", str(MONDAY), [{"hour": 8, "visits_nb": 7}]),
    )
    input_dir = write_tables(tmp_path, payloads=[payload], **tables)
    assert_matches_sql(
        upsert_feed_readings(session, input_dir, output_dir),
        "upsert_feed_readings",
        input_dir,
    )
    assert (len(files_before), len(files_before - list_data_files(output_dir))) == (
        3,
        1,
    )


@pytest.fixture
def land(tmp_path):
    """Return a function that writes a new Parquet file to a table's landing directory."""
    file_counter = count()
    write_parquet_file(tmp_path / "doors.parquet", "doors", [door("north")])
    return lambda table, rows: write_parquet_file(
        tmp_path / f"{table}.parquet" / f"{next(file_counter)}.parquet", table, rows
    )


def test_earlier_load_time_updates_then_retracts_notification(spark, tmp_path, land):
    def load_and_get_wait_times(load_hour):
        land(
            "readings",
            [(load_hour, "north", MONDAY, 8, 1.0, make_timestamp(MONDAY, load_hour))],
        )
        return [
            row[-1]
            for row in collect_sorted_rows(
                stream_pending_requests(spark, tmp_path, tmp_path / "out")
            )
        ]

    land("requests", [(1, "north", str(MONDAY), None, make_timestamp(MONDAY, 10))])
    assert [load_and_get_wait_times(hour) for hour in (12, 11, 10)] == [
        [7200],
        [3600],
        [],
    ]


def test_partition_count_is_bounded_regardless_of_requested_dates(
    spark, tmp_path, land
):
    land(
        "requests",
        [
            (i, "north", str(MONDAY + timedelta(i)), 1, make_timestamp(MONDAY))
            for i in range(1500)
        ],
    )
    land(
        "readings",
        [(1, "north", MONDAY + timedelta(1400), 8, 1.0, make_timestamp(MONDAY, 1))],
    )
    assert [
        row[0]
        for row in collect_sorted_rows(
            stream_pending_requests(spark, tmp_path, tmp_path / "out")
        )
    ] == [1400]
    assert (
        len({path.parent for path in list_data_files(tmp_path / "out" / "day_events")})
        <= CYCLE_DAYS
    )
