"""Detect sensor breakdowns and dysfunctions that the provider does not flag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnull,
    sort_array,
    sqrt,
    when,
)

from doortally.functions.counts import healthy, is_fractional, is_valid_count
from doortally.operators.days import (
    SLOT_KEY,
    hourly_array,
    hourly_element,
    explode_present_hours,
)
from doortally.operators.doors import (
    door_catalog,
    filter_known_doors,
    with_fault_probabilities,
    with_store,
)
from doortally.operators.faults import DEFAULT_SEED, inject_faults
from doortally.operators.readings import get_current_days, compute_day_totals
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.tables import Tables

LOW_FACTOR = 5
MIN_TYPICAL_COUNT = 10
WORN_STDDEV_THRESHOLD = 3


def detect_reading_faults(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """List the current readings that are null, scaled, negative or far below the door's typical count."""
    days = get_current_days(Tables(spark, data_dir).readings, schedule).repartition(
        "door_name"
    )
    classified = classify_readings(explode_present_hours(days, schedule))
    return classified.filter(col("finding") != "none").select(
        *SLOT_KEY, "visits_nb", "typical_nb", "finding"
    )


def classify_readings(slots: DataFrame) -> DataFrame:
    """Add ``typical_nb``, the median healthy count per door and hour, and a ``finding`` label.

    ``low`` catches scaled counts that happen to be integers. Each median window holds at most one value per date.
    """
    typical = col("typical_nb")
    visits = col("visits_nb")
    finding = (
        when(visits.isNull(), "breakdown")
        .when(is_fractional(), "dysfunction")
        .when(visits < 0, "negative")
        .when((typical >= MIN_TYPICAL_COUNT) & (typical > LOW_FACTOR * visits), "low")
        .otherwise("none")
    )
    median = F.median(healthy()).over(Window.partitionBy("door_name", "hour"))
    return slots.withColumn("typical_nb", median).withColumn("finding", finding)


def fault_detection_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Inject known faults into healthy readings and count how many are detected or missed."""
    tables = Tables(spark, data_dir)
    days = filter_known_doors(
        get_current_days(tables.readings, schedule).repartition("door_name"),
        tables.doors,
    )
    return score_detection(
        inject_faults(days, tables.doors, seed, schedule).filter(
            is_valid_count("original_nb")
        )
    )


def score_detection(labelled_readings: DataFrame) -> DataFrame:
    """Build a confusion matrix of injected ``fault`` labels against findings derived from the values alone."""
    outcomes = classify_readings(labelled_readings).groupBy(
        col("fault").alias("injected"), "finding"
    )
    slot_share = col("slots") / F.sum("slots").over(Window.partitionBy("injected"))
    return outcomes.agg(count("*").alias("slots")).withColumn("slot_share", slot_share)


def fault_rate_audit(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Compare each door's faulty days with its catalog fault rates to identify sensors for replacement."""
    tables = Tables(spark, data_dir)
    return audit_breakdown_rates(
        compute_day_totals(get_current_days(tables.readings, schedule), schedule),
        tables.doors,
    )


def audit_breakdown_rates(totals: DataFrame, doors: DataFrame) -> DataFrame:
    """Flag a sensor as ``worn`` if its null days exceed the binomial mean by more than three standard deviations."""
    observed = totals.groupBy("door_name").agg(
        count("*").alias("observed_days"),
        expr("count_if(null_slots > 0) AS null_days"),
        expr("count_if(null_slots = 0 AND scaled_slots > 0) AS scaled_days"),
    )
    expected = col("observed_days") * col("null_chance")
    stddev = sqrt(expected * (1 - col("null_chance")))
    return (
        with_fault_probabilities(door_catalog(doors))
        .join(observed, "door_name", "left")
        .fillna(0, observed.columns[1:])
        .select(
            *observed.columns,
            expected.alias("expected_null_days"),
            (col("observed_days") * col("scaled_chance")).alias("expected_scaled_days"),
            (col("null_days") - expected > WORN_STDDEV_THRESHOLD * stddev).alias(
                "worn"
            ),
        )
    )


def shared_fault_slots(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Find the hours in which multiple doors of a store failed together, suggesting a common cause."""
    tables = Tables(spark, data_dir)
    return find_shared_faults(
        with_store(get_current_days(tables.readings, schedule), tables.doors), schedule
    )


def find_shared_faults(days: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Return the store-hours with at least two faulty doors.

    Names are collected only for faulty doors; healthy doors are just counted in a per-store-day aggregation.
    """
    store_day_key = ["store_id", "open_date"]
    reporting_counts = hourly_array(
        "count_if(getbit(hours_seen, {hour}) = 1)", schedule
    ).alias("reporting")
    return (
        explode_present_hours(days, schedule)
        .filter(isnull("visits_nb") | is_fractional())
        .groupBy(*store_day_key, "hour")
        .agg(
            count_if(isnull("visits_nb")).alias("null_doors"),
            count("visits_nb").alias("scaled_doors"),
            sort_array(collect_list("door_name")).alias("door_names"),
        )
        .filter("null_doors + scaled_doors >= 2")
        .join(days.groupBy(store_day_key).agg(reporting_counts), store_day_key)
        .withColumn("doors_reporting", hourly_element("reporting", schedule))
        .select(
            *store_day_key,
            "hour",
            "doors_reporting",
            "null_doors",
            "scaled_doors",
            "door_names",
        )
        .withColumn("whole_store", expr("null_doors + scaled_doors = doors_reporting"))
    )
