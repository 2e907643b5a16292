"""Reports on lookup service callers, request patterns and errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bit_count,
    col,
    count,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    when,
    xxhash64,
)

from doortally.functions.clock import SECOND, from_micros, to_micros
from doortally.operators.days import DOOR_DAY_KEY, pivot_hours
from doortally.operators.joins import salted_join
from doortally.operators.requests import classify_requests
from doortally.operators.sequences import sessionize
from doortally.operators.spelling import find_closest_names
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.scratch import materialize
from doortally.sources.tables import Tables

MAX_RETRY_GAP = 300 * SECOND
SKETCH_BITS = 14


def unknown_door_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog door, within an edit distance of two, for each unknown door name."""
    tables = Tables(spark, data_dir)
    unknown_names = count_requests_per_name(tables.requests).join(
        tables.doors, "door_name", "anti"
    )
    return find_closest_names(unknown_names, tables.doors, "door_name")


def most_requested_doors(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find door names that account for at least ``min_share`` of the requests with a door name.

    Useful for precomputing responses or identifying faulty callers. Counts are exact: partial
    aggregation reduces a hot key to one row per task before the shuffle.
    """
    tables = Tables(spark, data_dir)
    total_requests = tables.requests.select(count("door_name")).scalar()
    frequent_names = count_requests_per_name(tables.requests).filter(
        col("requests_nb") / total_requests >= min_share
    )
    flagged = frequent_names.join(
        tables.doors.select("door_name", lit(True).alias("listed")), "door_name", "left"
    )
    return flagged.select(
        "door_name", "requests_nb", isnotnull("listed").alias("door_known")
    )


def count_requests_per_name(requests: DataFrame) -> DataFrame:
    """Count requests per non-null door name, without normalizing the names."""
    return (
        requests.filter(isnotnull("door_name"))
        .groupBy("door_name")
        .agg(count("*").alias("requests_nb"))
    )


def request_retry_chains(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Find requests retried by the same caller within five minutes, along with their response status."""
    tables = Tables(spark, data_dir)
    return classify_requests(
        materialize(find_retries(tables.requests)), tables.doors, schedule
    ).select(
        "first_request_id",
        "caller_id",
        "door_name",
        "date_text",
        "status",
        "attempts",
        "started_at",
        "ended_at",
    )


def find_retries(requests: DataFrame) -> DataFrame:
    """Return one row per chain of two or more identical requests from the same non-null caller."""
    request_keys = ["caller_id", "door_name", "date_text"]
    attempt_counts = (
        requests.filter(isnotnull("caller_id"))
        .groupBy(*request_keys, to_micros("requested_at").alias("instant"))
        .agg(
            count("*").alias("attempts"), F.min("request_id").alias("first_request_id")
        )
    )
    measures = {
        "attempts": F.sum("attempts"),
        "first_request_id": min_by("first_request_id", "start"),
    }
    chains = sessionize(attempt_counts, request_keys, MAX_RETRY_GAP, measures).filter(
        col("attempts") > 1
    )
    return chains.withColumns(
        {"started_at": from_micros("start"), "ended_at": from_micros("end")}
    ).drop("start", "end")


def distinct_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct callers (daily and trailing seven-day) and daily distinct lookups for capacity planning."""
    return estimate_audience(Tables(spark, data_dir).requests)


def estimate_audience(requests: DataFrame) -> DataFrame:
    """Estimate distinct callers and lookups in one pass with daily HyperLogLog sketches.

    Relative error is about 0.8%. Weekly estimates are the union of seven daily sketches.
    """
    lookup_hash = when(
        isnotnull("door_name") & isnotnull("date_text"),
        xxhash64("door_name", "date_text"),
    )
    daily_sketches = requests.groupBy(to_date("requested_at").alias("day")).agg(
        count("*").alias("requests_nb"),
        hll_sketch_agg("caller_id", SKETCH_BITS).alias("callers"),
        hll_sketch_estimate(hll_sketch_agg(lookup_hash, SKETCH_BITS)).alias(
            "lookups_day"
        ),
    )
    daily_metrics = struct(
        "requests_nb",
        hll_sketch_estimate("callers").alias("callers_day"),
        "lookups_day",
    )
    return (
        daily_sketches.withColumn(
            "request_date", explode(sequence("day", date_add("day", 6)))
        )
        .groupBy("request_date")
        .agg(
            F.max(when(col("day") == col("request_date"), daily_metrics)).alias("own"),
            hll_sketch_estimate(hll_union_agg("callers")).alias("callers_week"),
        )
        .filter(isnotnull("own"))
        .select(
            "request_date",
            "own.requests_nb",
            "own.callers_day",
            "callers_week",
            "own.lookups_day",
        )
    )


def answer_completeness(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Count valid requests per day by whether the series was complete, partial or empty at request time.

    All three cases return code 200, so the status alone does not show how often callers receive no data.
    """
    tables = Tables(spark, data_dir)
    load_times = (
        pivot_hours(
            tables.readings.withColumn("age", -to_micros("loaded_at")),
            schedule,
            "loaded_at",
            version="age",
        )
        .withColumn("begun_at", array_min("counts"))
        .withColumn(
            "complete_at",
            when(
                bit_count("hours_seen") == schedule.slots_per_day, array_max("counts")
            ),
        )
    )
    valid_requests = classify_requests(tables.requests, tables.doors, schedule).filter(
        col("status") == "ok"
    )
    non_empty, complete = (
        count_if(col(column) <= col("requested_at"))
        for column in ("begun_at", "complete_at")
    )
    return (
        salted_join(valid_requests, load_times, DOOR_DAY_KEY, "left")
        .groupBy(to_date("requested_at").alias("request_date"))
        .agg(
            complete.alias("complete_nb"),
            (non_empty - complete).alias("partial_nb"),
            (count("*") - non_empty).alias("empty_nb"),
        )
    )
