"""Sensor dysfunction classifier trained on technicians' verdicts.

A fractional count identifies a dysfunction, but some loaders store integers. Those cases must be
distinguished from low-traffic hours using the shortfall from the expected count and the readings
of other sensors in the same hour.
"""

import math

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    sqrt,
    transform,
    try_element_at,
    when,
)

from doortally.functions.counts import healthy, is_fractional
from doortally.models.baseline import shrunk_ratio
from doortally.models.holdout import get_holdout_period
from doortally.operators.days import (
    DOOR_DAY_KEY,
    SLOT_KEY,
    hourly_array,
    hourly_sum,
    hourly_element,
    explode_present_hours,
)
from doortally.operators.faults import DYSFUNCTION_FACTOR
from doortally.operators.readings import get_current_days
from doortally.quality.inspections import get_latest_day_verdicts
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.scratch import materialize
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables

TEST_DAYS = 14
EXAMPLES_PER_TASK = 100_000
SCORE_DIGITS = 4
FEATURES = (
    "fractional",
    "visits_nb",
    "expected_nb",
    "fill",
    "evidence",
    "hour_fractions",
    "door_fractions",
)


def classify_sensor_faults(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = 0,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Score the latest two weeks of readings for dysfunction, training only on earlier verdicts.

    Writes scores to ``fault_scores`` and evaluation metrics on the held-out verdicts to ``fault_score_quality``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    test_start, _ = get_holdout_period(tables.readings, TEST_DAYS, schedule)
    in_test = col("open_date") >= test_start
    days = with_context_features(get_current_days(tables.readings, schedule), schedule)
    days_with_verdicts = days.join(
        get_latest_day_verdicts(tables.inspections, schedule), DOOR_DAY_KEY, "left"
    )
    verdict = try_element_at("verdicts", "hour")
    slots = materialize(
        with_features(
            days_with_verdicts.filter(in_test | isnotnull("verdicts")), schedule
        )
        .select(
            *SLOT_KEY,
            *FEATURES,
            when(verdict.isin("ok", "dysfunction"), verdict).alias("label"),
        )
        .filter(in_test | isnotnull("label"))
    )

    scored = train_and_score(slots.filter(~in_test), slots.filter(in_test), seed)
    saved_scores = output.table(
        "fault_scores", scored.select(*SLOT_KEY, "visits_nb", "label", "score")
    )
    output.table("fault_score_quality", compute_roc_auc(saved_scores))
    return saved_scores


def with_context_features(
    days: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Add the door's mean hourly counts and the fractional-reading rates per door and per hour to each door-day."""
    reading_cols = {
        "sound": transform("counts", healthy),
        "fractions": transform(
            "counts", lambda count: is_fractional(count).cast("int")
        ),
    }
    door_stats = {
        "usual": hourly_array(
            "coalesce(avg(sound[{i}]) OVER (PARTITION BY door_name), 0)", schedule
        ),
        "door_fractions": avg(array_max("fractions")).over(
            Window.partitionBy("door_name")
        ),
    }
    daily_totals = {
        "day_visits": hourly_sum("coalesce(sound[{i}], 0)", schedule),
        "day_usual": hourly_sum("if(sound[{i}] IS NULL, 0, usual[{i}])", schedule),
    }
    enriched = materialize(
        days.withColumns(reading_cols).withColumns(door_stats).withColumns(daily_totals)
    )
    fractional_rates = enriched.groupBy("open_date").agg(
        hourly_array("avg(fractions[{i}])", schedule).alias("date_fractions")
    )
    # Safe to broadcast: there is only one row per date.
    return enriched.join(broadcast(fractional_rates), "open_date")


def with_features(days: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Return non-null readings with their ``FEATURES``. Expected counts are estimated from the day's other hours."""
    healthy_count = hourly_element("sound", schedule)
    mean_count = hourly_element("usual", schedule)
    other_visits = col("day_visits") - coalesce(healthy_count, lit(0))
    other_expected = col("day_usual") - when(
        healthy_count.isNotNull(), mean_count
    ).otherwise(0)
    sqrt_count = sqrt(F.abs("visits_nb"))
    expected = col("expected_nb")
    # Square roots of counts have roughly constant variance, so this acts as a log-likelihood ratio.
    evidence = (sqrt_count - sqrt(expected)) ** 2 - (
        sqrt_count - sqrt(expected * DYSFUNCTION_FACTOR)
    ) ** 2
    return (
        explode_present_hours(days, schedule)
        .filter(isnotnull("visits_nb"))
        .withColumn(
            "expected_nb", mean_count * shrunk_ratio(other_visits, other_expected)
        )
        .withColumns(
            {
                "fractional": is_fractional().cast("double"),
                "fill": (col("visits_nb") + 0.5) / (expected + 0.5),
                "evidence": evidence,
                "hour_fractions": hourly_element("date_fractions", schedule),
            }
        )
    )


def train_and_score(train_df: DataFrame, test_df: DataFrame, seed: int) -> DataFrame:
    """Train a random forest and add its ``score`` to ``test_df``.

    Falls back to a score based on ``fractional`` and ``evidence`` if either class has no training examples.
    """
    label_counts = dict(train_df.groupBy("label").count().collect())
    if len(label_counts) < 2:
        return test_df.withColumn(
            "score", greatest("fractional", 1 / (1 + exp(-col("evidence"))))
        )
    features = array_to_vector(array(*FEATURES)).alias("features")
    # Bootstrap sampling depends on row position, so fix the partitioning and sort order for reproducible scores.
    num_partitions = math.ceil(sum(label_counts.values()) / EXAMPLES_PER_TASK)
    train_df = train_df.repartition(num_partitions, *SLOT_KEY).sortWithinPartitions(
        SLOT_KEY
    )
    classifier = RandomForestClassifier(
        numTrees=40, maxDepth=5, minInstancesPerNode=5, seed=seed
    )
    model = classifier.fit(
        train_df.select(
            features, (col("label") == "dysfunction").cast("double").alias("label")
        )
    )
    scored = (
        model.setRawPredictionCol("")
        .setPredictionCol("")
        .transform(test_df.select("*", features))
    )
    return scored.select(
        *test_df.columns, vector_to_array("probability")[1].alias("score")
    )


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC for all labelled readings (``all``) and for integer readings only (``whole``).

    Scores are binned to four decimal places, which bounds the ranking window regardless of the number of labels.
    """
    subsets = array_compact(array(lit("all"), when(~is_fractional(), "whole")))
    bins = (
        scored.filter(isnotnull("label"))
        .withColumn("readings", explode(subsets))
        .groupBy("readings", F.round("score", SCORE_DIGITS).alias("score"))
        .agg(
            expr("count_if(label = 'ok') AS ok"),
            expr("count_if(label = 'dysfunction') AS faulty"),
        )
    )
    negatives_below = (
        F.sum("ok").over(Window.partitionBy("readings").orderBy("score"))
        - col("ok") / 2
    )
    return (
        bins.withColumn("outranked", negatives_below)
        .groupBy("readings")
        .agg(
            F.sum("ok").alias("ok_labels"),
            F.sum("faulty").alias("dysfunction_labels"),
            expr(
                "try_divide(sum(faulty * outranked), double(sum(faulty)) * sum(ok)) AS area_under_roc"
            ),
        )
    )
