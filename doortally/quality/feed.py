"""Audit the provider feed for data contract violations, restatements and availability."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    date_diff,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    posexplode,
    shiftright,
    size,
    struct,
    to_date,
    when,
)

from doortally.functions.clock import HOUR, floor_to, to_micros
from doortally.functions.counts import is_fractional
from doortally.operators.days import DOOR_DAY_KEY
from doortally.operators.feed import parse_payloads, get_valid_documents
from doortally.operators.sequences import with_previous
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.tables import Tables


def feed_contract_audit(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Find successful responses with an unknown door, a closed day, incorrect hours or more than one fault."""
    tables = Tables(spark, data_dir)
    return find_violations(parse_payloads(tables.payloads, tables.doors), schedule)


def find_violations(parsed: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Return one row per well-formed document and violated rule. Expects payloads parsed against the catalog."""
    faults = F.filter(
        "datas.visits_nb", lambda count: count.isNull() | is_fractional(count)
    )
    violations = array(
        col("reason"),
        when(~schedule.is_open(), "closed_day"),
        when(col("datas.hour") != lit(list(schedule.hours)), "wrong_hours"),
        when(size(faults) > 1, "several_faults"),
    )
    well_formed = parsed.filter("reason IS NULL OR reason = 'unknown_door'")
    return well_formed.select(
        "payload_id",
        explode(array_compact(violations)).alias("violation"),
        *DOOR_DAY_KEY,
    )


def feed_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the counts that changed between consecutive fetches of a door-day. Refetches should be identical."""
    return find_restatements(
        get_valid_documents(parse_payloads(Tables(spark, data_dir).payloads))
    )


def find_restatements(documents: DataFrame) -> DataFrame:
    """Compare each document with the previous fetch, using the last entry for each hour present in both."""
    fetches = with_previous(
        documents,
        DOOR_DAY_KEY,
        order=["fetched_at", "payload_id"],
        value=struct("payload_id", "datas"),
        slicings=[
            ["fetched_at", shiftright("payload_id", 16)],
            [floor_to(to_micros("fetched_at"), HOUR)],
        ],
    )
    entries = fetches.filter(col("datas") != col("previous.datas")).select(
        "payload_id",
        col("previous.payload_id").alias("previous_payload_id"),
        *DOOR_DAY_KEY,
        size("previous.datas").alias("old_entries"),
        posexplode(concat("previous.datas", "datas")).alias("position", "entry"),
    )
    is_old = col("position") < col("old_entries")
    hourly_comparison = entries.groupBy(
        "payload_id", "entry.hour", "previous_payload_id", *DOOR_DAY_KEY
    ).agg(
        max_by("entry.visits_nb", when(is_old, col("position"))).alias("old_nb"),
        max_by("entry.visits_nb", "position").alias("new_nb"),
        (bool_or(is_old) & bool_or(~is_old)).alias("in_both"),
    )
    return hourly_comparison.filter("in_both AND old_nb IS DISTINCT FROM new_nb").drop(
        "in_both"
    )


def feed_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report usable, refused, failed and malformed response counts and the mean data age per fetch date.

    ``availability`` is the fraction of usable responses, excluding refusals (codes 400 to 499), which are
    client errors rather than provider failures.
    """
    is_client_error = coalesce(col("response_code").between(400, 499), lit(False))
    is_error = col("reason") == "error_response"
    return (
        parse_payloads(Tables(spark, data_dir).payloads)
        .withColumn("fetch_date", to_date("fetched_at"))
        .groupBy("fetch_date")
        .agg(
            count_if(isnull("reason")).alias("usable_nb"),
            count_if(is_client_error).alias("refused_nb"),
            count_if(is_error & ~is_client_error).alias("failed_nb"),
            count_if(~is_error).alias("damaged_nb"),
            avg(when(isnull("reason"), date_diff("fetch_date", "open_date"))).alias(
                "mean_age_days"
            ),
        )
        .withColumn(
            "availability",
            expr("try_divide(usable_nb, usable_nb + failed_nb + damaged_nb)"),
        )
    )
