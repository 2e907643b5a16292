"""Test that each passage load batch scans its deliveries once, using synthetic passages."""

from datetime import timedelta

import pytest

from doortally.plans.loads import (
    incremental_passage_load,
    load_deliveries,
    get_loaded_delivery_sizes,
)
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables
from tests.support import (
    MONDAY,
    make_timestamp,
    track_reads,
    door,
    collect_sorted_rows,
    write_tables,
)

TUESDAY = MONDAY + timedelta(1)
NINE = make_timestamp(MONDAY, 9)
VALID_PASSAGES = [
    (1, "north", NINE, NINE),
    (2, "north", NINE, make_timestamp(TUESDAY)),
    (3, "north", make_timestamp(MONDAY, 7), NINE),
]
QUARANTINED_PASSAGES = [
    (4, None, NINE, NINE, "no_door", MONDAY),
    (5, "", None, make_timestamp(TUESDAY), "unknown_door", TUESDAY),
    (6, "north", None, make_timestamp(TUESDAY), "no_time", TUESDAY),
]
PASSAGES = 2 * [*VALID_PASSAGES, *(row[:4] for row in QUARANTINED_PASSAGES)]


def test_backlog_sizing_and_quarantine_run_once_for_all_batches(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        Tables,
        "passages",
        property(lambda tables: track_reads(tables.read("passages"), rows_read)),
    )
    incremental_passage_load(
        spark,
        write_tables(tmp_path, doors=[door("north")], passages=PASSAGES),
        batches=2,
    )
    assert rows_read.value == (2 + 2) * len(PASSAGES)


@pytest.mark.parametrize(
    "way", ["backlog", "backlog without broadcasts", "named deliveries"]
)
def test_load_deduplicates_passages_and_quarantines_invalid_rows(spark, tmp_path, way):
    session = spark.newSession()
    folder = write_tables(tmp_path, doors=[door("north")], passages=PASSAGES)
    output = Output(session, tmp_path / "out")
    if way == "backlog without broadcasts":
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    if way == "named deliveries":
        load_deliveries(Tables(session, folder), output, [MONDAY, TUESDAY])
    counts = incremental_passage_load(session, folder, output.folder)
    assert collect_sorted_rows(counts) == [("north", MONDAY, 9, 2, 1, MONDAY, TUESDAY)]
    assert (
        collect_sorted_rows(session.read.parquet(output.path("passage_quarantine")))
        == QUARANTINED_PASSAGES
    )
    assert get_loaded_delivery_sizes(output) == {str(MONDAY): 6, str(TUESDAY): 6}
