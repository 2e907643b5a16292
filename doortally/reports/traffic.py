"""Store traffic reports: visit totals, hourly profiles, peaks and rankings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    desc,
    expr,
    grouping,
    inline,
    isnotnull,
    lit,
    median,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    try_divide,
    weekday,
    when,
)

from doortally.functions.counts import as_count
from doortally.functions.dates import month_start, week_start
from doortally.operators.days import day_sum, hourly_array, explode_present_hours
from doortally.operators.doors import filter_known_doors, with_store
from doortally.operators.readings import (
    get_current_days,
    compute_day_totals,
    get_healthy_days,
)
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables

RUSH_HOURS = 3
COUNT_PERCENTILES = (50, 90, 99)
RANK_ERROR = 0.001


def visits_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Aggregate visits by day, week and month at store, territory and chain level.

    Writes ``visits_rollup``.
    """
    tables = Tables(spark, data_dir)
    totals = compute_day_totals(get_current_days(tables.readings, schedule), schedule)
    rollup = roll_up_traffic(totals, tables.doors, tables.stores)
    return Output(spark, output_dir).table(
        "visits_rollup", rollup, partition_by="grain"
    )


def roll_up_traffic(
    totals: DataFrame, doors: DataFrame, stores: DataFrame
) -> DataFrame:
    """Roll up daily door totals by time grain and scope.

    Pre-aggregating to one row per door and period avoids a distinct count for ``doors_reporting``.
    """
    start_dates = {
        "day": col("open_date"),
        "week": week_start(),
        "month": month_start(),
    }
    periods = [
        struct(lit(grain).alias("grain"), day.alias("period_start"))
        for grain, day in start_dates.items()
    ]
    sums = [
        F.sum(name).alias(name) for name in ("visits", "measured_slots", "null_slots")
    ]
    period_keys = ["grain", "period_start"]
    door_periods = (
        totals.select("*", inline(array(*periods)))
        .groupBy("door_name", *period_keys)
        .agg(*sums)
    )
    grouping_sets = [
        [*period_keys, "territory", "store_id"],
        [*period_keys, "territory"],
        period_keys,
    ]
    scope = (
        when(grouping("territory") == 1, "chain")
        .when(grouping("store_id") == 1, "territory")
        .otherwise("store")
    )
    return (
        with_store(door_periods, doors, stores.select("store_id", "territory"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(scope.alias("scope"), *sums, count("*").alias("doors_reporting"))
        .select(
            *period_keys,
            "scope",
            "territory",
            "store_id",
            "visits",
            "measured_slots",
            "null_slots",
            "doors_reporting",
        )
    )


def weekday_hour_profile(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Compute each store's typical visits by weekday and hour for staff planning."""
    tables = Tables(spark, data_dir)
    return profile_stores(
        with_store(get_healthy_days(tables.readings, schedule), tables.doors), schedule
    )


def profile_stores(days: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Compute summary statistics of hourly visit totals per store, weekday and hour.

    Hours with a faulty door are excluded so they are not mistaken for low traffic.
    """
    healthy_total_sql = "if(count(counts[{i}]) = sum(getbit(hours_seen, {hour})), sum(counts[{i}]), null)"
    return (
        days.groupBy("store_id", "open_date")
        .agg(hourly_array(healthy_total_sql, schedule).alias("totals"))
        .repartition("store_id")
        .select(
            "store_id",
            weekday("open_date").alias("weekday"),
            posexplode("totals").alias("i", "visits"),
        )
        .filter(isnotnull("visits"))
        .groupBy("store_id", "weekday", (col("i") + schedule.opens).alias("hour"))
        .agg(
            count("*").alias("observed_days"),
            avg("visits").alias("mean_visits"),
            median("visits").alias("median_visits"),
            as_count(F.max("visits")).alias("max_visits"),
        )
    )


def store_peak_hours(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Find the busiest hour and busiest three-hour window per store and day."""
    tables = Tables(spark, data_dir)
    return find_peaks(
        with_store(get_healthy_days(tables.readings, schedule), tables.doors), schedule
    )


def find_peaks(days: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Sum the hourly count arrays element-wise per store-day and find the peaks in the resulting array."""
    width = min(RUSH_HOURS, schedule.slots_per_day)
    window_sums = (
        " + ".join(f"hourly[{start + i}]" for i in range(width))
        for start in range(schedule.slots_per_day - width + 1)
    )
    store_days = (
        days.groupBy("store_id", "open_date")
        .agg(hourly_array("coalesce(sum(counts[{i}]), 0)", schedule).alias("hourly"))
        .withColumns(
            {
                "stretches": expr(f"array({', '.join(window_sums)})"),
                "visits": day_sum(schedule, "hourly"),
            }
        )
    )

    def first_peak_hour(array_column: str) -> Column:
        return (
            array_position(array_column, array_max(array_column)) + (schedule.opens - 1)
        ).cast("int")

    return store_days.filter(col("visits") > 0).select(
        "store_id",
        "open_date",
        as_count("visits").alias("day_visits"),
        first_peak_hour("hourly").alias("peak_hour"),
        as_count(array_max("hourly")).alias("peak_visits"),
        first_peak_hour("stretches").alias("rush_start"),
        as_count(array_max("stretches")).alias("rush_visits"),
    )


def top_stores_by_territory(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 5,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Rank each territory's busiest stores per month by daily visits per square metre."""
    tables = Tables(spark, data_dir)
    totals = with_store(
        compute_day_totals(get_current_days(tables.readings, schedule), schedule),
        tables.doors,
    )
    return rank_by_density(totals, tables.stores, places)


def rank_by_density(totals: DataFrame, stores: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` stores by visit density per territory and month.

    Each task shuffles only its local top rows for ranking, so large territories do not cause skew.
    """
    monthly_totals = (
        totals.filter(col("healthy_slots") > 0)
        .groupBy("store_id", month_start().alias("month_start"))
        .agg(
            F.sum("healthy_visits").alias("visits"),
            # A month's dates fit in a 64-bit mask, which avoids the second shuffle of a distinct count.
            expr(
                "cast(bit_count(bit_or(shiftleft(1L, day(open_date)))) AS BIGINT) AS observed_days"
            ),
        )
    )
    rank_window = Window.partitionBy("territory", "month_start").orderBy(
        desc("density"), "store_id"
    )
    return (
        monthly_totals.join(
            stores.filter("territory IS NOT NULL AND floor_m2 > 0"), "store_id"
        )
        .withColumn("density", expr("visits / (observed_days * floor_m2)"))
        .withColumns(
            {"place": row_number().over(rank_window), "visits": as_count("visits")}
        )
        .filter(col("place") <= places)
        .select(
            "territory",
            "month_start",
            "place",
            "store_id",
            "visits",
            "observed_days",
            "density",
        )
    )


def visit_quantiles(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Estimate percentiles of hourly door counts per store format, weekday and hour, as benchmarks."""
    tables = Tables(spark, data_dir)
    store_formats = tables.stores.select("store_id", "store_format")
    days = with_store(
        get_current_days(tables.readings, schedule), tables.doors, store_formats
    )
    return estimate_quantiles(explode_present_hours(days, schedule))


def estimate_quantiles(slots: DataFrame) -> DataFrame:
    """Compute approximate visit percentiles per store format, weekday and hour.

    Only mergeable sketches are shuffled, regardless of the number of doors per format.
    """
    quantiles = percentile_approx(
        "visits_nb", [p / 100 for p in COUNT_PERCENTILES], int(1 / RANK_ERROR)
    )
    return (
        slots.filter(col("visits_nb").isNotNull())
        .groupBy("store_format", weekday("open_date").alias("weekday"), "hour")
        .agg(
            count("*").alias("slots"),
            *(quantiles[i].alias(f"p{p}") for i, p in enumerate(COUNT_PERCENTILES)),
        )
    )


def calibrate_daypart_weights(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Compute each door's observed time-of-day weights for comparison with the defaults."""
    tables = Tables(spark, data_dir)
    return fit_day_parts(
        filter_known_doors(get_healthy_days(tables.readings, schedule), tables.doors),
        schedule,
    )


def fit_day_parts(days: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Fit each day part's weight as its mean count divided by the door's mean count, using only complete days."""
    door_stats = (
        days.filter(day_sum(schedule).isNotNull())
        .groupBy("door_name")
        .agg(
            count("*").alias("observed_days"),
            hourly_array("sum(counts[{i}])", schedule).alias("sums"),
        )
        .withColumn(
            "door_mean",
            day_sum(schedule, "sums") / (col("observed_days") * schedule.slots_per_day),
        )
    )
    part_structs = []
    for part in schedule.day_parts:
        if sums := [
            f"sums[{i}]"
            for i, hour in enumerate(schedule.hours)
            if part.start <= hour < part.end
        ]:
            mean = expr(
                f"({' + '.join(sums)}) / (observed_days * {len(sums)}) AS mean_visits"
            )
            weight = lit(float(part.weight)).alias("default_weight")
            part_structs.append(
                struct(
                    lit(part.start).alias("start_hour"), "observed_days", mean, weight
                )
            )
    if not part_structs:
        raise ValueError("the schedule has no day part within its opening hours")
    part_stats = door_stats.select(
        "door_name", inline(array(*part_structs)), "door_mean"
    )
    return part_stats.withColumn(
        "fitted_weight", try_divide("mean_visits", "door_mean")
    ).drop("door_mean")
