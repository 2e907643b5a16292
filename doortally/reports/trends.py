"""Trend reports that compare traffic with previous weeks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_diff,
    desc,
    isnotnull,
    lag,
    try_divide,
    unix_date,
    weekday,
    when,
)

from doortally.functions.counts import as_count
from doortally.functions.dates import week_start
from doortally.operators.days import (
    DOOR_DAY_KEY,
    day_sum,
    hourly_element,
    explode_present_hours,
)
from doortally.operators.doors import filter_known_doors, with_store
from doortally.operators.joins import join_dimension
from doortally.operators.readings import (
    get_current_days,
    compute_day_totals,
    get_healthy_days,
)
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.scratch import materialize
from doortally.sources.tables import Tables

BASELINE_WEEKS = 4
MIN_BASELINE_DAYS = 3
SLUMP_RATIO, SURGE_RATIO = 0.5, 1.5


def door_shares(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Compute each door's share of its store's weekly visits, along with the previous week's share."""
    tables = Tables(spark, data_dir)
    door_weeks = (
        compute_day_totals(get_current_days(tables.readings, schedule), schedule)
        .filter(col("healthy_slots") > 0)
        .groupBy("door_name", week_start().alias("week_start"))
        .agg(F.sum("healthy_visits").alias("visits"))
    )
    return compute_door_shares(materialize(with_store(door_weeks, tables.doors)))


def compute_door_shares(door_weeks: DataFrame) -> DataFrame:
    """Compute each door's weekly visit share and rank within its store.

    Ranking distinct weekly totals instead of doors keeps window partitions small regardless of the
    number of doors: k distinct totals require at least k (k - 1) / 2 visits.
    """
    join_keys = ["store_id", "week_start", "visits"]
    rank_window = Window.partitionBy("store_id", "week_start").orderBy(desc("visits"))
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    distinct_totals = door_weeks.groupBy(join_keys).agg(count("*").alias("doors"))
    ranked_totals = distinct_totals.select(
        *join_keys,
        try_divide(
            "visits", F.sum(col("visits") * col("doors")).over(total_window)
        ).alias("visit_share"),
        (F.sum("doors").over(rank_window) - col("doors") + 1)
        .cast("int")
        .alias("door_rank"),
    )
    previous_week_window = (
        Window.partitionBy("door_name")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return join_dimension(door_weeks, ranked_totals, join_keys).select(
        "door_name",
        "week_start",
        "store_id",
        as_count("visits").alias("visits"),
        "visit_share",
        "door_rank",
        F.max("visit_share").over(previous_week_window).alias("previous_share"),
    )


def same_weekday_alerts(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Compare each fully measured door-day with the same weekday of the previous four weeks."""
    tables = Tables(spark, data_dir)
    totals = get_current_days(tables.readings, schedule).select(
        *DOOR_DAY_KEY, day_sum(schedule).alias("visits")
    )
    return flag_slumps_and_surges(
        filter_known_doors(totals.filter(isnotnull("visits")), tables.doors)
    )


def flag_slumps_and_surges(totals: DataFrame) -> DataFrame:
    """Flag daily totals that are unusually low or high relative to their same-weekday baseline.

    The baseline uses a range frame rather than a row frame, so a missing week is not replaced by an older one.
    """
    baseline_window = (
        Window.partitionBy("door_name", weekday("open_date"))
        .orderBy(unix_date("open_date"))
        .rangeBetween(-7 * BASELINE_WEEKS, -7)
    )
    eligible_ratio = when(
        col("baseline_days") >= MIN_BASELINE_DAYS, F.round("ratio", 6)
    )
    alert = (
        when(eligible_ratio < SLUMP_RATIO, "low")
        .when(eligible_ratio > SURGE_RATIO, "high")
        .otherwise("none")
    )
    return (
        totals.select(
            *DOOR_DAY_KEY,
            "visits",
            count("*").over(baseline_window).alias("baseline_days"),
            avg("visits").over(baseline_window).alias("baseline"),
        )
        .withColumn(
            "ratio", when(col("baseline") > 1e-6, col("visits") / col("baseline"))
        )
        .withColumn("alert", alert)
    )


def like_for_like_growth(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Compute each store's week-on-week growth using only slots that are healthy in both weeks."""
    tables = Tables(spark, data_dir)
    return compute_like_for_like_growth(
        get_healthy_days(tables.readings, schedule), tables.doors, schedule
    )


def compute_like_for_like_growth(
    days: DataFrame, doors: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Compute growth from pairs of readings exactly seven days apart, so faults and new doors do not bias it."""
    weekday_window = Window.partitionBy("door_name", weekday("open_date")).orderBy(
        "open_date"
    )
    has_previous_week = (
        date_diff("open_date", lag("open_date").over(weekday_window)) == 7
    )
    paired_days = days.withColumn(
        "week_before", when(has_previous_week, lag("counts").over(weekday_window))
    )
    return (
        explode_present_hours(with_store(paired_days, doors), schedule)
        .withColumn("previous_nb", hourly_element("week_before", schedule))
        .filter("visits_nb IS NOT NULL AND previous_nb IS NOT NULL")
        .groupBy("store_id", week_start().alias("week_start"))
        .agg(
            count("*").alias("paired_slots"),
            as_count(F.sum("visits_nb")).alias("visits"),
            as_count(F.sum("previous_nb")).alias("previous_visits"),
            try_divide(F.sum("visits_nb"), F.sum("previous_nb")).alias("growth_ratio"),
        )
    )
