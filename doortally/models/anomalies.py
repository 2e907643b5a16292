"""Detection of anomalous door-days that no known fault explains."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    lit,
    log,
    row_number,
    size,
    sqrt,
    struct,
    when,
    zip_with,
)

from doortally.functions.counts import binned_quantile
from doortally.functions.dates import week_start
from doortally.models.baseline import fit_baseline
from doortally.operators.days import DOOR_DAY_KEY, day_sum
from doortally.operators.joins import join_dimension
from doortally.operators.readings import get_healthy_days
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.scratch import materialize
from doortally.sources.tables import Tables

MIN_HOURS_FOR_SHAPE = 4
MIN_SPREAD = 0.05
NORMAL_IQR = 1.349
STEP_VARIANCE = 0.5

# Reason labels for each feature: (far below its normal range, far above it).
ANOMALY_REASONS = {
    "volume": ("slump", "surge"),
    "top_hour": (None, "spike"),
    "misfit": (None, "odd_shape"),
    "variation": ("flat", None),
}


def unusual_door_days(
    spark: SparkSession,
    data_dir: str,
    *,
    min_score: float = 3.0,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Return door-days scoring at least ``min_score``, with a ``reason`` and a rank (``place``) per territory and week.

    Each day is compared with its door's baseline and its territory's seasonal factor, so holidays and
    local weather are not flagged. ``score`` is the robust z-score of the most anomalous feature, relative
    to doors with similar traffic in stores of the same format. Doors without a known store or
    territory are ranked together, under a null territory.
    """
    tables = Tables(spark, data_dir)
    doors = join_dimension(tables.doors, tables.stores, ["store_id"], "left")
    # Wrapping the territory or format in a struct makes it a null-safe join key.
    door_regions = doors.select(
        "door_name", "store_id", "store_format", struct("territory").alias("region")
    )
    fitted, _ = fit_baseline(
        get_healthy_days(tables.readings, schedule).join(door_regions, "door_name"),
        schedule,
        ["region"],
    )
    scored = score_days(materialize(compute_day_features(fitted, schedule))).filter(
        col("score") >= min_score
    )
    rank_window = Window.partitionBy("territory", week_start()).orderBy(
        desc("score"), *DOOR_DAY_KEY
    )
    return scored.select(
        "territory",
        week_start().alias("week_start"),
        row_number().over(rank_window).alias("place"),
        "store_id",
        *DOOR_DAY_KEY,
        "visits",
        "expected_visits",
        "reason",
        "score",
    )


def compute_day_features(
    fitted: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Compute the features in ``ANOMALY_REASONS`` per day, using square roots of counts to stabilize variance.

    The input already excludes null, scaled and negative readings. ``misfit`` also excludes the hour with
    the lowest residual, because a dysfunction stored as an integer looks like a single low hour.
    Days with fewer than ``MIN_HOURS_FOR_SHAPE`` measured hours get only ``volume`` and ``top_hour``.
    """
    pairs_sql = "zip_with(counts, usual, (n, u) -> struct(sqrt(n + 0.375D) AS seen, sqrt(u * scale + 0.375D) AS usual))"
    residuals = zip_with(
        "hours.seen", "hours.usual", lambda observed, expected: observed - expected
    )
    num_steps = size("hours") - 1
    has_shape = size("hours") >= MIN_HOURS_FOR_SHAPE
    trimmed_sse = _sum_of_squares(col("residuals")) - array_min("residuals") ** 2
    variation = _sum_squared_diffs("hours.seen") / (
        _sum_squared_diffs("hours.usual") + STEP_VARIANCE * num_steps
    )
    size_class = floor(log(3.0, day_sum(schedule, "usual") + 1)).alias("size_class")
    return (
        fitted.filter(col("usual_visits") > 0)
        .withColumn("scale", col("visits") / col("usual_visits"))
        .withColumn(
            "hours", expr(f"filter({pairs_sql}, hour -> hour.seen IS NOT NULL)")
        )
        .withColumn("residuals", residuals)
        .select(
            *DOOR_DAY_KEY,
            "store_id",
            "region.territory",
            "visits",
            "expected_visits",
            struct("store_format", size_class).alias("peers"),
            (sqrt("visits") - sqrt("expected_visits")).alias("volume"),
            array_max("residuals").alias("top_hour"),
            when(has_shape, sqrt(F.abs(trimmed_sse) / num_steps)).alias("misfit"),
            when(has_shape, sqrt(variation)).alias("variation"),
        )
    )


def _sum_of_squares(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + coalesce(x * x, lit(0.0)))


def _sum_squared_diffs(array_col: str) -> Column:
    """Return the sum of squared differences between consecutive array elements."""
    return _sum_of_squares(
        zip_with(
            array_col,
            F.slice(array_col, 2, size(array_col)),
            lambda prev, curr: curr - prev,
        )
    )


def score_days(features: DataFrame) -> DataFrame:
    """Add each day's largest robust z-score and its reason, using the feature quartiles of its peer group."""
    quartiles = [
        binned_quantile(feature, [0.25, 0.5, 0.75]).alias(f"{feature}_quartiles")
        for feature in ANOMALY_REASONS
    ]
    reason_scores = []
    for feature, reasons in ANOMALY_REASONS.items():
        q1, median, q3 = (col(f"{feature}_quartiles")[i] for i in range(3))
        z_score = (col(feature) - median) / greatest(
            (q3 - q1) / NORMAL_IQR, lit(MIN_SPREAD)
        )
        reason_scores += [
            struct((sign * z_score).alias("score"), lit(reason).alias("reason"))
            for sign, reason in zip((-1, 1), reasons, strict=True)
            if reason
        ]
    peer_quartiles = materialize(features.groupBy("peers").agg(*quartiles))
    scored = join_dimension(features, peer_quartiles, ["peers"]).withColumn(
        "oddest", greatest(*reason_scores)
    )
    return scored.select(*features.columns, "oddest.*")
