"""Test that the feed upsert copies its table only as often as crash recovery requires. Payloads are synthetic."""

from itertools import count

import pytest

from doortally.plans.loads import upsert_feed_readings
from doortally.sources.sinks import Output
from tests.support import (
    MONDAY,
    assert_matches_sql,
    make_timestamp,
    track_reads,
    door,
    make_readings,
    make_success_json,
    write_tables,
)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


def make_payload(payload_id, day_offset, door_name, *hourly_visits):
    entries = [{"hour": hour, "visits_nb": visits} for hour, visits in hourly_visits]
    return (
        payload_id,
        make_timestamp(MONDAY, days=day_offset),
        make_success_json(door_name, str(MONDAY), entries),
    )


NORTH_TABLES = {
    "doors": [door("north")],
    "readings": make_readings([("north", MONDAY, [5, 6, 7])]),
}
CORRECTIONS = [
    make_payload(1, 2, "north", (8, 50)),
    make_payload(2, 3, "north", (9, 60)),
]


def run_until_crash(
    spark, monkeypatch, input_dir, output_dir, crash_on_merge, swapping
):
    """Crash while writing merge ``crash_on_merge``: before any file changes or, if ``swapping``, after old files are deleted."""
    replace_partitions = Output.replace_partitions
    merge_counter = count(1)

    def replace_or_crash(output, table_name, df, partition_by):
        if table_name == "merged_readings" and next(merge_counter) == crash_on_merge:
            if swapping:
                partition_path = output.path(
                    f"{table_name}/open_date={MONDAY}/bucket=0"
                )
                df.drop(*partition_by).limit(0).write.mode("overwrite").parquet(
                    partition_path
                )
            raise SimulatedCrash
        replace_partitions(output, table_name, df, partition_by)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Output, "replace_partitions", replace_or_crash)
        upsert_feed_readings(spark, input_dir, output_dir)


def test_initial_run_reads_stored_rows_once_per_batch(spark, tmp_path, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)
    read = Output.read
    read_partitions = Output.read_partitions
    monkeypatch.setattr(
        Output, "read", lambda *args: track_reads(read(*args), rows_read)
    )
    monkeypatch.setattr(
        Output,
        "read_partitions",
        lambda *args: track_reads(read_partitions(*args), rows_read),
    )
    upsert_feed_readings(
        spark, write_tables(tmp_path, payloads=CORRECTIONS, **NORTH_TABLES), batches=2
    )
    assert rows_read.value == 2 * len(NORTH_TABLES["readings"])


@pytest.mark.parametrize("swapping", [False, True])
def test_initial_run_reloads_only_after_crash_during_file_swap(
    spark, tmp_path, monkeypatch, swapping
):
    input_dir = write_tables(tmp_path, payloads=CORRECTIONS, **NORTH_TABLES)
    output_dir = tmp_path / "the output"
    run_until_crash(spark, monkeypatch, input_dir, output_dir, 2, swapping)
    retry_input_dir = (
        input_dir
        if swapping
        else write_tables(
            tmp_path / "rest", doors=NORTH_TABLES["doors"], payloads=CORRECTIONS[1:]
        )
    )
    assert_matches_sql(
        upsert_feed_readings(spark, retry_input_dir, output_dir),
        "upsert_feed_readings",
        input_dir,
    )


def test_incremental_run_recovers_without_initial_inputs(spark, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    upsert_feed_readings(
        spark,
        write_tables(tmp_path / "first", payloads=CORRECTIONS[:1], **NORTH_TABLES),
        output_dir,
    )
    incremental_input_dir = write_tables(
        tmp_path / "later", doors=NORTH_TABLES["doors"], payloads=CORRECTIONS[1:]
    )
    run_until_crash(
        spark, monkeypatch, incremental_input_dir, output_dir, 1, swapping=True
    )
    full_input_dir = write_tables(
        tmp_path / "all", payloads=CORRECTIONS, **NORTH_TABLES
    )
    assert_matches_sql(
        upsert_feed_readings(spark, incremental_input_dir, output_dir),
        "upsert_feed_readings",
        full_input_dir,
    )


def test_null_empty_and_duplicate_payloads_are_merged_or_quarantined(spark, tmp_path):
    invalid_payloads = [
        (3, make_timestamp(MONDAY, days=2), None),
        (4, make_timestamp(MONDAY, days=3), ""),
        make_payload(5, 3, None, (8, 1)),
    ]
    payloads = [
        *CORRECTIONS,
        *CORRECTIONS,
        *invalid_payloads,
        make_payload(6, 3, "north"),
        make_payload(7, 3, "north", (10, None)),
    ]
    input_dir = write_tables(tmp_path, payloads=payloads, **NORTH_TABLES)
    output_dir = tmp_path / "out"
    assert_matches_sql(
        upsert_feed_readings(spark, input_dir, output_dir),
        "upsert_feed_readings",
        input_dir,
    )
    assert sorted(
        row.payload_id
        for row in spark.read.parquet(f"{output_dir}/upsert_quarantine").collect()
    ) == [3, 4, 5]
