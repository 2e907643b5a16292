"""Test that task count scales with passage volume while task size stays bounded. Passages are synthetic."""

import re
from bisect import bisect_left
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id

from doortally.functions.clock import HOUR, MINUTE, SECOND, floor_to, from_micros
from doortally.operators.passages import partition_by_time_slice
from doortally.reports.flow import HOT_SLICE_WIDTH, count_groups, find_peak_flow
from tests.support import create_df, get_executed_plan, collect_sorted_rows

PASSAGES, TASK_ROWS = 20_000, 500


def make_skewed_passages(spark):
    """Build one day of passages where a hot door has 10% of the rows: small for one of four partitions, large for a task."""
    door_name = expr("if(id % 10 = 0, 'main', string(id div 50)) AS door_name")
    ts = from_micros(col("id") * 300_000 + pmod(F.hash("id"), lit(200_000)))
    return spark.range(PASSAGES).select(
        col("id").alias("passage_id"),
        door_name,
        ts.alias("ts"),
        ts.alias("received_at"),
    )


def use_small_tasks(monkeypatch):
    monkeypatch.setattr(
        "doortally.operators.layout.ROWS_PER_TASK", TASK_ROWS, raising=False
    )


def test_group_counts_are_unchanged_with_bounded_task_size(spark, monkeypatch):
    passages_df = make_skewed_passages(spark)
    expected = collect_sorted_rows(count_groups(passages_df))
    use_small_tasks(monkeypatch)
    partitioned_df = partition_by_time_slice(
        passages_df, floor_to("instant", HOT_SLICE_WIDTH), TASK_ROWS // 2
    )
    partition_sizes = [
        size
        for _, size in partitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == PASSAGES and max(partition_sizes) < 2 * TASK_ROWS
    assert collect_sorted_rows(count_groups(passages_df, TASK_ROWS // 2)) == expected


def test_peak_flow_is_unchanged_with_bounded_task_size(spark, monkeypatch):
    passages_df = make_skewed_passages(spark)
    expected = collect_sorted_rows(find_peak_flow(passages_df, 15 * MINUTE))
    use_small_tasks(monkeypatch)
    peaks_df = find_peak_flow(passages_df, 15 * MINUTE, TASK_ROWS // 2)
    (num_partitions,) = re.findall(
        r"hashpartitioning\(slice#\w+, door_name#\w+, (\d+)\)",
        get_executed_plan(peaks_df),
    )
    assert int(num_partitions) * TASK_ROWS >= PASSAGES
    assert collect_sorted_rows(peaks_df) == expected


@pytest.mark.parametrize("stuck", [0, 2000])
def test_shuffle_partitions_scale_with_hot_day_row_count(spark, monkeypatch, stuck):
    offsets_us = sorted([*range(0, HOUR, SECOND), *[HOUR // 2] * stuck])
    timestamps = [
        datetime(2024, 1, 1) + timedelta(microseconds=offset) for offset in offsets_us
    ]
    rows = [(1000 * i, "main", ts, ts) for i, ts in enumerate(timestamps)] * 2
    use_small_tasks(monkeypatch)
    peaks_df = find_peak_flow(
        create_df(spark, "passages", rows), 15 * MINUTE, TASK_ROWS // 2
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(peaks_df)
    )
    assert min(map(int, partition_counts)) * TASK_ROWS >= len(rows)
    assert len(partition_counts) == (4 if stuck else 2)
    window_counts = [
        bisect_left(offsets_us, start + 15 * MINUTE) - i
        for i, start in enumerate(offsets_us)
    ]
    assert collect_sorted_rows(peaks_df) == [
        (
            "main",
            timestamps[0].date(),
            len(timestamps),
            timestamps[window_counts.index(max(window_counts))],
            max(window_counts),
        )
    ]


def test_stuck_clock_does_not_split_group_on_hot_day(spark, monkeypatch):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(seconds=second)
        for second in [*range(600), 20, *[300] * 2000]
    ]
    rows = [
        (passage_id, "main", ts, ts) for passage_id, ts in enumerate(timestamps)
    ] * 2
    use_small_tasks(monkeypatch)
    groups_df = count_groups(create_df(spark, "passages", rows), TASK_ROWS // 2)
    assert collect_sorted_rows(groups_df) == [
        ("main", timestamps[0].date(), 1, 600, 2001, 600)
    ]
