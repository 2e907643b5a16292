"""Tests for hourly series and sensor fault rules, using hand-calculated expected values."""

import math
from datetime import date, timedelta

import pytest

from doortally import DayPart, Schedule
from doortally.operators import faults, series
from doortally.operators.days import nest_by_day
from doortally.operators.doors import default_doors, door_catalog, door_lookup
from tests.support import MONDAY, make_timestamp, door, create_df, collect_sorted_rows

COUNTS_SCHEMA = "door_name STRING, open_date DATE, hour INT, visits_nb BIGINT"


def make_steady_passages(spark, start_date, num_days):
    timestamps = [
        make_timestamp(start_date, hours=hour, minutes=minute)
        for hour in range(24 * num_days)
        for minute in range(20)
    ]
    return create_df(
        spark, "passages", [(i, "north", ts, ts) for i, ts in enumerate(timestamps)]
    )


def test_estimates_are_rounded_before_weighting(spark):
    cases = [
        (8, 100.5, 100, 50),
        (9, -3.0, -3, -1),
        (10, None, None, None),
        (11, 101.5, 102, 51),
        (12, 101.0, 101, 151),
        (13, 2.5, 2, 3),
        (14, 101.0, 101, 75),
        (15, math.nan, None, None),
        (16, 3.4e38, None, None),
        (17, -2.0, -2, -1),
        (18, 100.6, 101, 202),
        (19, 0.0, 0, 0),
        (20, 7.0, 7, 7),
    ]
    estimates_df = spark.createDataFrame(
        [case[:2] for case in cases], "hour INT, raw_visits DOUBLE"
    )
    weighted_df = series.apply_daypart_weights(
        series.round_counts(estimates_df), source="rounded_nb"
    )
    assert collect_sorted_rows(weighted_df.drop("raw_visits")) == [
        (hour, rounded, visits) for hour, _, rounded, visits in cases
    ]


def test_monday_to_saturday_have_twelve_slots_and_sunday_none(spark):
    monday = date(2026, 7, 20)
    readings_df = series.sensor_readings(
        make_steady_passages(spark, monday, 7), default_doors(spark)
    )
    door_names = ["east", "north", "south", "west"]
    expected_slots = [
        (name, monday + timedelta(day), hour)
        for name in door_names
        for day in range(6)
        for hour in range(8, 20)
    ]
    assert (
        collect_sorted_rows(readings_df.select("door_name", "open_date", "hour"))
        == expected_slots
    )
    north_visits = [
        row[-1]
        for row in collect_sorted_rows(readings_df)
        if row[:2] == ("north", monday)
    ]
    assert north_visits == [10, 10, 10, 10, 30, 30, 15, 15, 15, 15, 40, 40]


@pytest.mark.parametrize("seed", [0, 14])
@pytest.mark.parametrize(
    ("rates", "fault"), [((0.05, 10.0), "breakdown"), ((10.0, 0.0), "dysfunction")]
)
def test_guaranteed_fault_affects_exactly_one_slot_per_day(spark, seed, rates, fault):
    passages_df = make_steady_passages(spark, date(2026, 3, 20), 3)
    doors_df = create_df(spark, "doors", [door("north", 1, *rates)])
    baseline_counts = {
        row[:3]: row[-1]
        for row in collect_sorted_rows(series.sensor_readings(passages_df, doors_df))
    }
    rows_with_faults = collect_sorted_rows(
        series.sensor_readings(passages_df.repartition(7), doors_df, seed)
    )
    assert [row[1] for row in rows_with_faults if row[-1] != "ok"] == [
        date(2026, 3, 20),
        date(2026, 3, 21),
    ]
    for *slot, visits, label in rows_with_faults:
        count = baseline_counts[tuple(slot)]
        assert (label, visits) in [
            ("ok", count),
            (fault, None if fault == "breakdown" else count * 0.1),
        ]


def test_fault_thresholds_are_exclusive_and_breakdown_takes_precedence(spark):
    day = date(2024, 1, 3)
    schema = "case INT, open_date DATE, hour INT, visits_nb BIGINT, pct_dysfunction DOUBLE, pct_breakdown DOUBLE"
    plan = faults.plan_faults(
        spark.createDataFrame([(0, day, 8, 0, 0.0, 0.0)], schema), 14
    ).first()
    assert (plan.u, plan.fault_hour) == (pytest.approx(0.0257, abs=5e-5), 8)
    cases = [
        (0.05, 0.03, None, "breakdown"),
        (0.05, plan.u, 191 * 0.1, "dysfunction"),
        (plan.u, 0.01, 191, "ok"),
        (0.0, 10.0, None, "breakdown"),
        (math.nan, math.nan, 191, "ok"),
        (-1.0, 0.0, 191, "ok"),
    ]
    slots_df = spark.createDataFrame(
        [(i, day, 8, 191, *case[:2]) for i, case in enumerate(cases)], schema
    )
    result_df = faults.apply_faults(faults.plan_faults(slots_df, 14)).select(
        "case", "visits_nb", "fault"
    )
    assert [tuple(row[1:]) for row in sorted(result_df.collect())] == [
        case[2:] for case in cases
    ]


def test_slot_grid_distinguishes_gaps_breakdowns_and_closed_days(spark):
    sunday = MONDAY - timedelta(1)
    counts = [
        ("north", MONDAY, 8, 5),
        ("north", MONDAY, 9, None),
        ("north", sunday, 8, 9),
        ("roof", MONDAY, 8, 1),
    ]
    grid_df = series.slot_grid(
        spark.createDataFrame(counts, COUNTS_SCHEMA),
        create_df(spark, "doors", [door("north")]),
    )
    gaps = [(hour, 0, False) for hour in range(10, 20)]
    assert [row[2:] for row in collect_sorted_rows(grid_df)] == [
        (8, 5, True),
        (9, None, True),
        *gaps,
    ]


def test_reversed_date_range_is_empty(spark):
    assert (
        series.explode_open_days(
            default_doors(spark), MONDAY + timedelta(2), MONDAY
        ).count()
        == 0
    )


def test_nesting_orders_hours_and_keeps_nulls(spark):
    counts_df = spark.createDataFrame(
        [("north", MONDAY, 19, 2), ("north", MONDAY, 8, None)], COUNTS_SCHEMA
    )
    assert [tuple(entry) for entry in nest_by_day(counts_df).first().datas] == [
        (8, None),
        (19, 2),
    ]


def test_custom_schedule_changes_hours_days_and_weights(spark):
    schedule = Schedule(
        opens=22,
        closes=24,
        closed_weekdays=(0, 1, 2, 3, 4),
        day_parts=(DayPart(23, 24, 0.33),),
    )
    readings_df = series.sensor_readings(
        make_steady_passages(spark, MONDAY, 7),
        create_df(spark, "doors", [door("north")]),
        schedule=schedule,
    )
    weekend = [MONDAY + timedelta(5), MONDAY + timedelta(6)]
    assert collect_sorted_rows(readings_df) == [
        ("north", day, *slot) for day in weekend for slot in [(22, 20, 20), (23, 20, 6)]
    ]


@pytest.mark.parametrize(
    "schedule", [Schedule(), Schedule(0, 24, ()), Schedule(9, 11, (0, 3))]
)
def test_slot_numbers_are_consecutive(spark, schedule):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(30)]
    slots = [
        (day, hour)
        for day in days
        if day.weekday() in schedule.open_weekdays
        for hour in schedule.hours
    ]
    numbered_df = spark.createDataFrame(slots, "open_date DATE, hour INT").select(
        "*", schedule.slot_number()
    )
    slot_numbers = [row[-1] for row in collect_sorted_rows(numbered_df)]
    assert slot_numbers == list(range(slot_numbers[0], slot_numbers[0] + len(slots)))


@pytest.mark.parametrize(
    "arguments",
    [
        {"opens": 20, "closes": 8},
        {"closed_weekdays": tuple(range(7))},
        {"closed_weekdays": (7,)},
        {"day_parts": (DayPart(8, 12, 0),)},
        {"day_parts": (DayPart(8, 12, 1), DayPart(11, 14, 2))},
    ],
)
def test_invalid_schedules_are_rejected(arguments):
    with pytest.raises(ValueError):
        Schedule(**arguments)


def test_catalog_join_splits_rows_into_known_and_unknown_doors(spark):
    df = spark.createDataFrame(
        list(enumerate(["north", "North", "north ", None])), "id INT, door_name STRING"
    )
    catalog_df = door_catalog(default_doors(spark))
    assert collect_sorted_rows(door_lookup(df, catalog_df, "semi")) == [(0, "north")]
    assert [
        row[0] for row in collect_sorted_rows(door_lookup(df, catalog_df, "anti"))
    ] == [1, 2, 3]
    assert collect_sorted_rows(door_lookup(df, catalog_df))[0] == (
        0,
        "north",
        True,
        1,
        100,
        25,
        0.05,
        0.01,
    )
