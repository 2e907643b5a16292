"""Test batch job outputs, rerun behaviour and the CLI."""

import csv
import json
from datetime import timedelta
from operator import methodcaller
from pathlib import Path
from types import SimpleNamespace

import pytest

from doortally.cli import build_parser, main
from doortally.jobs import JOBS
from doortally.plans.extracts import (
    EXTRACT_COLUMNS,
    check_extracts,
    compute_control_totals,
    export_monthly_extracts,
)
from doortally.plans.feed import publish_day_feed, read_feed
from doortally.plans.series import sensor_readings
from doortally.plans.service import ask, serve_visit_requests
from doortally.sources.json_lines import read_json_lines
from doortally.sources.scratch import materialize, create_scratch_folder
from tests.support import (
    MONDAY,
    assert_matches_sql,
    assert_same_rows,
    make_timestamp,
    door,
    run_query,
    make_readings,
    collect_sorted_rows,
    write_parquet_file,
    write_tables,
)


def test_rerun_overwrites_only_target_table(spark, tmp_path):
    output = tmp_path / "out"
    for day in (MONDAY, MONDAY + timedelta(1)):
        passages = [(1, "north", make_timestamp(day, 9), make_timestamp(day, 9))]
        sensor_readings(
            spark,
            write_tables(tmp_path / str(day), doors=[door("north")], passages=passages),
            output,
        )
        (output / f"note-{day}").touch()
    stored = spark.read.parquet(str(output / "sensor_readings"))
    assert collect_sorted_rows(stored.groupBy("open_date").count()) == [
        (MONDAY + timedelta(1), 12)
    ]
    assert len(list(output.glob("note-*"))) == 2


def test_rerun_writes_one_response_line_per_request(spark, awkward, tmp_path):
    for _ in range(2):
        serve_visit_requests(spark, awkward, tmp_path)
    lines = [
        line
        for path in Path(tmp_path, "responses").glob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    expected = run_query(
        awkward, "SELECT request_id, body FROM {{ response_json }} ORDER BY 1"
    )
    documents = sorted(
        map(json.loads, lines), key=lambda document: document["request_id"]
    )
    assert documents == [
        {"request_id": request_id, **json.loads(body)} for request_id, body in expected
    ]
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/rejects"), "reject_log", awkward)


def test_single_request_response_matches_batch_response(spark, awkward):
    sql = """SELECT door_name, date_text, body FROM {{ response_json }} JOIN requests USING (request_id)
        WHERE status != 'missing_param' QUALIFY row_number() OVER (PARTITION BY status ORDER BY -length(body)) = 1"""
    for door_name, date_text, body in run_query(awkward, sql):
        assert ask(spark, awkward, door_name, date_text) == body


def test_published_feed_round_trips_readings(spark, awkward, tmp_path):
    publish_day_feed(spark, awkward, tmp_path, seed=1)
    publish_day_feed(spark, awkward, tmp_path)
    entries = read_feed(spark, f"{tmp_path}/day_feed", tmp_path, json_lines=True)
    expected = run_query(
        awkward, "SELECT * EXCLUDE (fault) FROM {{ sensor_readings_with_faults }}"
    )
    assert_same_rows(
        collect_sorted_rows(entries.drop("payload_id", "entry_no")), expected
    )
    assert entries.select("payload_id", "entry_no").distinct().count() == len(expected)
    assert spark.read.parquet(f"{tmp_path}/feed_quarantine").isEmpty()


def test_line_ids_are_stable_across_new_files_and_input_splits(spark, tmp_path):
    session = spark.newSession()
    feed = tmp_path / "feed"
    feed.mkdir()
    (feed / "b.json").write_text(
        "".join(f"line {line_no}\n" for line_no in range(1, 201))
    )
    before = collect_sorted_rows(read_json_lines(session, feed))
    assert [(row[2], row[4]) for row in before] == [
        (f"line {line_no}", line_no) for line_no in range(1, 201)
    ]
    (feed / "a.json").write_text("first\n")
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    read_feed(session, feed, tmp_path, json_lines=True)
    quarantine = session.read.parquet(f"{tmp_path}/feed_quarantine").select(
        "payload_id", "value", "file", "line_no"
    )
    assert collect_sorted_rows(quarantine.filter("file LIKE '%/b.json'")) == [
        (row[0], *row[2:]) for row in before
    ]


def test_extracts_are_standard_csv_and_preserve_special_characters(spark, tmp_path):
    names = [
        "",
        " a ",
        'q"',
        "c,d",
        "b\\",
        '\\"',
        "l\nb",
        "c\rr",
        "w\r\nw",
        "入口",
        "#",
        '""',
        "\t",
        "null",
    ]
    days = [
        (name, day, [None, 0, -0.1 * 3])
        for name in names
        for day in (MONDAY, MONDAY - timedelta(2))
    ]
    tables = {
        "readings": make_readings(days),
        "doors": list(map(door, names[:-1])),
        "stores": [(1, "", None, None, 1)],
    }
    folder = write_tables(tmp_path, **tables)
    for _ in range(2):
        assert_matches_sql(
            export_monthly_extracts(spark, folder, tmp_path),
            "export_monthly_extracts",
            folder,
        )

    def read_csv_rows(pattern):
        (path,) = tmp_path.glob(pattern)
        with path.open(newline="", encoding="utf-8") as file:
            return list(csv.reader(file, strict=True))

    header, *rows = read_csv_rows("extracts/month=2024-01/*.csv")
    assert header == EXTRACT_COLUMNS and sorted(row[0] for row in rows) == sorted(
        names * 3
    )
    assert {row[1] for row in rows} == {"2024-01-01"}
    _, *manifest_rows = read_csv_rows("extract_manifest/*.csv")
    assert [row[:3] for row in manifest_rows] == [
        ["2023-12", "42", "14"],
        ["2024-01", "42", "14"],
    ]


@pytest.mark.parametrize(
    "damage",
    [methodcaller("limit", 1), methodcaller("limit", 0), methodcaller("fillna", "")],
)
def test_check_extracts_raises_on_manifest_mismatch(spark, damage):
    schema = "door_name STRING, open_date DATE, hour INT, visits_nb DOUBLE, store_id LONG, store_name STRING"
    rows = [
        ("north", MONDAY, hour, 1.0, 1, "store", None, "2024-01") for hour in (8, 9)
    ]
    df = spark.createDataFrame(rows, f"{schema}, territory STRING, month STRING")
    with pytest.raises(RuntimeError, match="2024-01"):
        check_extracts(damage(df), compute_control_totals(df))


QUARANTINED_PAYLOADS_SQL = "SELECT payload_id FROM {{ feed_quarantine }}"
UNKNOWN_DOOR_PAYLOADS_SQL = (
    "SELECT payload_id FROM {{ feed_contract_audit }} WHERE violation = 'unknown_door'"
)
INVALID_CHANGES_SQL = """SELECT DISTINCT change_id FROM door_changes
    WHERE change_kind != 'drop' AND (change_kind != 'put' OR avg_door_passes + std_door_passes IS NULL)"""


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        ("read_feed", "feed_quarantine", QUARANTINED_PAYLOADS_SQL),
        (
            "store_daily_report",
            "report_quarantine",
            f"{QUARANTINED_PAYLOADS_SQL} UNION ALL {UNKNOWN_DOOR_PAYLOADS_SQL}",
        ),
        ("merge_door_changes", "invalid_door_changes", INVALID_CHANGES_SQL),
    ],
)
def test_invalid_rows_are_quarantined(spark, awkward, tmp_path, job, table, sql):
    JOBS[job](spark, awkward, tmp_path)
    assert_same_rows(
        [
            row[:1]
            for row in collect_sorted_rows(spark.read.parquet(f"{tmp_path}/{table}"))
        ],
        run_query(awkward, sql),
    )


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or ""
    assert all(
        f"{checkpoint_dir}/doortally-" in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cli_forwards_options_to_jobs(spark, tmp_path):
    passages = [
        (passage_id, "north", make_timestamp(MONDAY, 6), make_timestamp(MONDAY, 6))
        for passage_id in range(5)
    ]
    input_folder = write_tables(tmp_path, doors=[door("north")], passages=passages)
    io_args = ["--input", input_folder, "--output", f"{tmp_path}/out"]
    main(
        [
            "sensor_readings",
            *io_args,
            "--opens",
            "6",
            "--closes",
            "7",
            "--day-parts",
            "6-7:2.5",
        ]
    )
    main(["door_lookup", *io_args, "--how", "semi"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/sensor_readings")
    ) == [("north", 6, 5, 12, MONDAY)]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/door_lookup")) == [
        row[:3] for row in passages
    ]


def test_cli_ask_prints_single_lookup_response(spark, tmp_path, capsys):
    input_folder = write_tables(
        tmp_path,
        doors=[door("north")],
        readings=make_readings([("north", MONDAY, [4])]),
    )
    main(["ask", "--input", input_folder, "north", str(MONDAY)])
    assert json.loads(capsys.readouterr().out)["sensor_visits"]["datas"] == [
        {"hour": 8, "visits_nb": 4}
    ]


def test_cli_supports_built_in_doors_without_catalog(spark, tmp_path):
    write_parquet_file(
        tmp_path / "passages.parquet",
        "passages",
        [(1, "west", make_timestamp(MONDAY, 19), make_timestamp(MONDAY, 19))],
    )
    main(
        [
            "sensor_readings",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path),
            "--built-in-doors",
        ]
    )
    stored = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/sensor_readings"))
    assert len(stored) == 48 and stored[-1] == ("west", 19, 1, 2, MONDAY)


def test_cli_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)
