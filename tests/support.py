"""Helpers for building small input tables and comparing results against reference SQL."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from doortally.sources.schemas import SCHEMAS
from doortally.sql_checks import load_check_sql, expand_sql

MONDAY = date(2024, 1, 1)
_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_parquet_file(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each input table to ``data_dir`` as Parquet. Omitted tables are written with no rows."""
    for name in SCHEMAS:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return spark.createDataFrame(list(rows), SCHEMAS[table_name])


def make_timestamp(day: date, hour: int = 0, **timedelta_kwargs: float) -> datetime:
    return datetime.combine(day, time(hour)) + timedelta(**timedelta_kwargs)


def open_dates(count: int, start_date: date = MONDAY) -> list[date]:
    days = (start_date + timedelta(offset) for offset in range(2 * count))
    return [day for day in days if day.weekday() < 6][:count]


def door(
    name: str,
    store_id: int | None = 1,
    dysfunction: float | None = 0.0,
    breakdown: float | None = 0.0,
) -> tuple:
    return name, store_id, 100, 25, dysfunction, breakdown


def make_readings(
    door_days: Iterable[tuple[str, date, Sequence[float | None]]],
) -> list[tuple]:
    """Build rows for the readings table from (door, date, hourly values starting at 08:00) tuples."""
    hourly_readings = (
        (name, day, 8 + i, value)
        for name, day, values in door_days
        for i, value in enumerate(values)
    )
    return [
        (
            reading_id,
            name,
            day,
            hour,
            None if value is None else float(value),
            make_timestamp(day, days=1),
        )
        for reading_id, (name, day, hour, value) in enumerate(hourly_readings)
    ]


def make_success_json(door_name: object, date_text: object, visit_data: object) -> str:
    visits = {"door_name": door_name, "open_date": date_text, "datas": visit_data}
    return json.dumps(
        {"responseCode": 200, "responseMessage": "ok", "sensor_visits": visits}
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples of native Python values."""
    return sorted(
        (tuple(row.values()) for row in df.toArrow().to_pylist()), key=_row_sort_key
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_query(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL in DuckDB against ``data_dir``, expanding ``{{name}}`` references to the library's SQL statements."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_sql(sql)).fetchall()


def assert_matches_sql(result_df: DataFrame, name: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_check_sql(name))
        assert result_df.columns == expected.columns
        assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating floating-point differences caused by summation order."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            _is_close(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _row_sort_key(row: tuple) -> list:
    """Build a sort key with non-float values first, so that rounding error in sums does not reorder rows."""
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (
            str(type(value)),
            repr(value) if value is None or isinstance(value, list) else value,
        )
        for value in values
    ]


def track_reads(df: DataFrame, read_counter: Accumulator) -> DataFrame:
    """Return the same rows, incrementing ``read_counter`` each time a row is read."""
    increment_udf = udf(
        lambda: read_counter.add(1) or True, "boolean"
    ).asNondeterministic()
    return df.filter(increment_udf())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
