"""Jobs that serve a table of door and date requests. Invalid requests never fail a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, regexp_extract

from doortally.operators import requests, responses
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.scratch import cached, materialize
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables

_LINE_PREFIX_PATTERN = r'^\{"request_id":(-?\d+),(?="responseCode":(\d+))'


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request's ISO date string into a date, a weekday and a day number."""
    return requests.parse_dates(
        Tables(spark, data_dir).requests.select("request_id", "date_text")
    )


def validate_requests(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Validate each request and return its status, response code and message."""
    tables = Tables(spark, data_dir)
    validated = requests.validate_requests(tables.requests, tables.doors, schedule)
    return validated.select("request_id", "status", "response_code", "message")


def reject_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Log requests with an unknown door or an invalid date. Writes ``rejects``."""
    rejects = requests.reject_log(_classify_requests(Tables(spark, data_dir), schedule))
    return Output(spark, output_dir).table("rejects", rejects)


def get_visits(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Return each request's status, message and hourly series for the requested day as typed rows."""
    tables = Tables(spark, data_dir)
    results = requests.get_visits(
        materialize(_classify_requests(tables, schedule)), tables.readings, schedule
    )
    return results.select(
        "request_id",
        "door_name",
        "date_text",
        "status",
        "response_code",
        "message",
        "datas",
    )


def response_json(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Return each request's JSON response as a column that can be written to any sink."""
    tables = Tables(spark, data_dir)
    results = requests.get_visits(
        materialize(_classify_requests(tables, schedule)), tables.readings, schedule
    )
    return responses.response_json(results).select(
        "request_id", "caller_id", "status", "body"
    )


def serve_visit_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Validate and serve every request, and export the responses.

    Writes ``rejects`` and, as JSON Lines, ``responses``. Each line is a response with its
    ``request_id`` as an extra first field; the returned ``body`` omits that field.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    json_line = expr(
        """concat('{"request_id":', string(request_id), ',', substr(body, 2)) AS value"""
    )
    with cached(_classify_requests(tables, schedule)) as classified:
        output.table("rejects", requests.reject_log(classified))
        documents = responses.response_json(
            requests.get_visits(classified, tables.readings, schedule)
        )
        lines = output.lines("responses", documents.select(json_line))
    return lines.select(
        regexp_extract("value", _LINE_PREFIX_PATTERN, 1)
        .cast("long")
        .alias("request_id"),
        regexp_extract("value", _LINE_PREFIX_PATTERN, 2)
        .cast("int")
        .alias("response_code"),
        expr("concat('{', substr(value, instr(value, ',') + 1)) AS body"),
    )


def ask(
    spark: SparkSession,
    data_dir: str,
    door_name: str,
    date_text: str,
    *,
    schedule: Schedule = STORE_HOURS
) -> str:
    """Return the JSON response to a single request."""
    tables = Tables(spark, data_dir)
    request = spark.range(1).select(
        lit(door_name).alias("door_name"), lit(date_text).alias("date_text")
    )
    result = requests.get_visits(
        requests.classify_requests(request, tables.doors, schedule),
        tables.readings,
        schedule,
    )
    return responses.response_json(result).first().body


def _classify_requests(tables: Tables, schedule: Schedule) -> DataFrame:
    return requests.classify_requests(tables.requests, tables.doors, schedule)
