"""Audit passage delivery to the collector for duplicates, clock skew and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    median,
    percentile_approx,
    to_date,
    when,
)

from doortally.functions.clock import DAY, HOUR, SECOND, micros_between
from doortally.operators.doors import filter_known_doors
from doortally.sources.tables import Tables

LATE_AFTER = HOUR
STALE_AFTER = 30 * DAY
DELAY_PERCENTILES = (50, 95, 99)
RANK_ERROR = 0.0002


def passage_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's resent rows, missing timestamps, clock errors and late uploads per delivery date."""
    tables = Tables(spark, data_dir)
    return audit_deliveries(tables.passages, tables.doors)


def audit_deliveries(passages: DataFrame, doors: DataFrame) -> DataFrame:
    """Compute delivery metrics per door and delivery date.

    A passage is late if delayed by over an hour, and stale if by over thirty days (e.g. after a clock reset).
    """
    delays = passages.groupBy(
        "passage_id",
        "door_name",
        to_date("received_at").alias("delivery_date"),
        micros_between("ts", "received_at").alias("delay"),
    ).agg(count("*").alias("copies"))
    delay = col("delay")
    metrics = {
        "passages_nb": count("*"),
        "resent_nb": F.sum(col("copies") - 1),
        "no_time_nb": count_if(delay.isNull()),
        "ahead_nb": count_if(delay < 0),
        "late_nb": count_if((delay > LATE_AFTER) & (delay <= STALE_AFTER)),
        "stale_nb": count_if(delay > STALE_AFTER),
    }
    daily_metrics = delays.groupBy("door_name", "delivery_date").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    flagged = daily_metrics.join(
        doors.select("door_name", lit(True).alias("listed")), "door_name", "left"
    )
    return flagged.select(
        "door_name", "delivery_date", isnotnull("listed").alias("door_known"), *metrics
    )


def fast_sensor_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors with fast clocks and estimate their skew, which shifts passages into the wrong hour."""
    tables = Tables(spark, data_dir)
    return filter_known_doors(estimate_clock_leads(tables.passages), tables.doors)


def estimate_clock_leads(passages: DataFrame) -> DataFrame:
    """Estimate how far each sensor's clock runs ahead of the collector's.

    An event cannot be received before it occurs, so the maximum daily lead is a lower bound on the clock skew.
    ``lead_seconds`` is the median of that bound over the days on which it exceeds one second, the
    collector's precision. Duplicates do not affect a maximum, so no deduplication is needed.
    """
    is_ahead = col("lead") > SECOND
    return (
        passages.filter(isnotnull("ts"))
        .groupBy("door_name", to_date("received_at").alias("day"))
        .agg(F.max(micros_between("received_at", "ts")).alias("lead"))
        .groupBy("door_name")
        .agg(
            count("*").alias("observed_days"),
            count_if(is_ahead).alias("days_ahead"),
            F.max(when(is_ahead, col("day"))).alias("last_ahead"),
            (median(when(is_ahead, col("lead"))) / SECOND).alias("lead_seconds"),
        )
        .filter(col("days_ahead") > 0)
    )


def delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate passage delivery latency in seconds, to choose the allowed lateness for hourly counts."""
    return estimate_delays(Tables(spark, data_dir).passages)


def estimate_delays(passages: DataFrame) -> DataFrame:
    """Approximate delay percentiles with mergeable sketches, per delivery date and overall (null date)."""
    delays = passages.filter(col("ts").isNotNull()).select(
        "passage_id",
        to_date("received_at").alias("delivery_date"),
        micros_between("ts", "received_at").alias("delay"),
    )
    percentiles = percentile_approx(
        "delay", [p / 100 for p in DELAY_PERCENTILES], int(1 / RANK_ERROR)
    )
    percentile_columns = [
        (percentiles[i] / SECOND).alias(f"p{p}")
        for i, p in enumerate(DELAY_PERCENTILES)
    ]
    return (
        delays.distinct()
        .rollup("delivery_date")
        .agg(count("*").alias("passages_nb"), *percentile_columns)
    )
