"""Detect sensors whose counts drift from their catalog profile or historical baseline."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    last,
    least,
    max_by,
    struct,
    to_date,
    try_divide,
)

from doortally.operators.days import SLOT_KEY, explode_present_hours
from doortally.operators.doors import is_complete_put
from doortally.operators.readings import get_current_days, compute_day_totals
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.tables import Tables

Z_SCORE_THRESHOLD = 4
MIN_DAYS_PER_LEVEL = 6
SHIFT_RATIO = 1.5


def profile_deviation(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Flag readings more than four standard deviations from the catalog profile in effect at the time."""
    tables = Tables(spark, data_dir)
    days = join_profile_as_of(
        get_current_days(tables.readings, schedule), tables.doors, tables.door_changes
    )
    expected = col("profile.avg_door_passes") * schedule.weight()
    z_score = try_divide(
        col("visits_nb") - expected, col("profile.std_door_passes") * schedule.weight()
    )
    return (
        explode_present_hours(days.filter(col("profile.std_door_passes") > 0), schedule)
        .select(
            *SLOT_KEY,
            "visits_nb",
            expected.alias("expected_nb"),
            z_score.alias("z_score")
        )
        .filter(F.abs("z_score") > Z_SCORE_THRESHOLD)
    )


def join_profile_as_of(
    days: DataFrame, doors: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add the ``profile`` in effect at the start of each day, keeping only doors in the catalog.

    This as-of join unions catalog changes with the days and forward-fills the latest change per door.
    Changes are first deduplicated to the latest per day, so the number of dates bounds each window partition.
    """
    profile = struct("avg_door_passes", "std_door_passes")
    daily_changes = (
        changes.filter(is_complete_put())
        .groupBy("door_name", to_date("changed_at").alias("open_date"))
        .agg(max_by(profile, struct("changed_at", "change_id")).alias("edit"))
    )
    # A change sorts after the readings of the same date, so it takes effect the next day.
    door_window = Window.partitionBy("door_name").orderBy(
        "open_date", isnotnull("edit")
    )
    return (
        days.unionByName(daily_changes, allowMissingColumns=True)
        .withColumn("last_edit", last("edit", ignorenulls=True).over(door_window))
        .filter(isnull("edit"))
        .join(doors, "door_name")
        .select(*days.columns, coalesce("last_edit", profile).alias("profile"))
    )


def door_level_shifts(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Find the date of the largest level shift in each door's traffic, e.g. from a moved or miscalibrated sensor."""
    totals = compute_day_totals(
        get_current_days(Tables(spark, data_dir).readings, schedule), schedule
    )
    return find_level_shifts(
        totals.filter(col("healthy_slots") == schedule.slots_per_day)
    )


def find_level_shifts(totals: DataFrame) -> DataFrame:
    """Find the change point in each door's daily ``visits`` that minimises the within-segment squared error.

    Cumulative sums from both ends give every split's gain: with a sum s over the k days before the split and a
    sum t over the remaining m days, the gain is proportional to (m s - k t)^2 / (k m). Ties go to the
    earliest split.
    """
    door_window = Window.partitionBy("door_name")
    before_window = door_window.orderBy("open_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = door_window.orderBy(desc("open_date")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    splits = totals.select(
        "door_name",
        col("open_date").alias("shift_date"),
        count("*").over(before_window).alias("k"),
        F.sum("visits").over(before_window).alias("s"),
        count("*").over(after_window).alias("m"),
        F.sum("visits").over(after_window).alias("t"),
    ).filter(least("k", "m") >= MIN_DAYS_PER_LEVEL)
    scored_split = expr(
        "struct(-pow(m * s - k * t, 2) / (k * m) loss, shift_date, s / k mean_before, t / m mean_after)"
    )
    best_splits = (
        splits.groupBy("door_name")
        .agg(F.min(scored_split).alias("best"))
        .select("door_name", "best.*")
        .drop("loss")
    )
    excess = greatest("mean_before", "mean_after") - SHIFT_RATIO * least(
        "mean_before", "mean_after"
    )
    return best_splits.withColumn("is_shift", excess > 1e-9)
