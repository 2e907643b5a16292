"""Forecasts of hourly door counts and daily store visits, evaluated on a holdout of the latest days.

A door's forecast is the product of its baseline, its recent level relative to that baseline, and the
forecast seasonal factor. No data from the test period leaks into a forecast or its prediction interval.
"""

from datetime import date, timedelta
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    date_add,
    date_diff,
    expr,
    floor,
    get,
    greatest,
    hypot,
    isnotnull,
    lit,
    sqrt,
    try_divide,
)

from doortally.functions.counts import as_count, binned_quantile
from doortally.functions.dates import in_date_range, week_start
from doortally.models.baseline import fit_baseline, shrunk_ratio
from doortally.models.holdout import get_holdout_period
from doortally.operators.days import (
    DOOR_DAY_KEY,
    SLOT_KEY,
    day_sum,
    hourly_element,
    explode_all_hours,
    explode_present_hours,
)
from doortally.operators.doors import filter_known_doors, with_store
from doortally.operators.readings import get_healthy_days
from doortally.operators.series import explode_open_days
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.scratch import materialize
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables

HALF_LIFE_DAYS = 5
DAILY_DECAY = 0.5 ** (1 / HALF_LIFE_DAYS)
HOURLY_HORIZON_DAYS, DAILY_HORIZON_DAYS = 7, 14
RELATIVE_NOISE = 0.1


def forecast_doors(
    days: DataFrame, start_date: date, end_date: date, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Forecast open days from ``start_date`` through ``end_date`` using earlier healthy door-days.

    The forecast for an hour is its entry in ``usual`` times ``factor``. ``uptime`` is the recency-weighted
    fraction of the door's traffic that its sensor measured.
    """
    fitted, seasonal_factors = fit_baseline(
        days.where(col("open_date") < start_date), schedule
    )
    age = date_diff(lit(start_date), "open_date")
    decay_weight = F.pow(DAILY_DECAY, age)
    weekday_factors = [
        expr(f"coalesce(max(if(weekday(open_date) = {day}, habit, null)), 1)")
        for day in range(7)
    ]
    door_stats = (
        fitted.where(array_max("counts").isNotNull())
        .groupBy("door_name", "usual")
        .agg(
            array(*weekday_factors).alias("habits"),
            shrunk_ratio(
                F.sum(decay_weight * col("visits")),
                F.sum(decay_weight * col("expected_visits")),
            ).alias("level"),
            F.sum(decay_weight * col("usual_visits")).alias("measured"),
            F.max(age).alias("age"),
        )
    )
    full_uptime_visits = _sum_open_day_weights(start_date, schedule) * day_sum(
        schedule, "usual"
    )
    uptime = coalesce(try_divide("measured", full_uptime_visits), lit(1.0))
    weekday = F.weekday("open_date")
    factor = (
        col("level")
        * get("habits", weekday)
        * get(lit(_forecast_seasonal_factors(seasonal_factors)), weekday)
    )
    forecast_days = explode_open_days(
        door_stats.withColumn("uptime", uptime), start_date, end_date, schedule
    )
    return forecast_days.select(
        *DOOR_DAY_KEY, "usual", factor.alias("factor"), "uptime"
    )


def _sum_open_day_weights(start_date: date, schedule: Schedule) -> Column:
    """Sum the decay weights of open days up to ``age`` days before ``start_date``, as a geometric series per weekday."""
    weekday_terms = [
        DAILY_DECAY**lag
        * (1 - F.pow(DAILY_DECAY**7, floor((col("age") - lag) / 7) + 1))
        for lag in range(1, 8)
        if (start_date - timedelta(lag)).weekday() in schedule.open_weekdays
    ]
    return sum(weekday_terms) / (1 - DAILY_DECAY**7)


def _forecast_seasonal_factors(seasonal_factors: DataFrame) -> list[float]:
    """Forecast each weekday's seasonal factor as its day-of-week index times the level of the last few days.

    Both use medians to be robust to holidays. The input has one row per date.
    """
    rows = seasonal_factors.select(
        "open_date", week_start(), F.weekday("open_date"), "season"
    ).collect()
    if not rows:
        return [1.0] * 7
    history = pd.DataFrame(sorted(rows), columns=["date", "week", "weekday", "season"])
    ratio_to_week = history["season"] / history.groupby("week")["season"].transform(
        "median"
    )
    weekday_factors = ratio_to_week.groupby(history["weekday"]).median()
    level = (
        (history["season"] / history["weekday"].map(weekday_factors))
        .tail(len(weekday_factors))
        .median()
    )
    return [float(level * weekday_factors.get(weekday, 1.0)) for weekday in range(7)]


def forecast_hourly_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Forecast every door's hourly visits for the latest week, using the preceding weeks.

    Writes the forecast to ``hourly_forecast``, and its error alongside that of a seasonal naive
    forecast (repeating the previous week) to ``hourly_forecast_errors``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    start_date, end_date = get_holdout_period(
        tables.readings, HOURLY_HORIZON_DAYS, schedule
    )
    days = get_healthy_days(tables.readings, schedule)
    previous_week = days.where(col("open_date") >= start_date - timedelta(7)).select(
        "door_name",
        date_add("open_date", 7).alias("open_date"),
        col("counts").alias("week_before"),
    )
    forecast_with_actuals = (
        forecast_doors(
            filter_known_doors(days, tables.doors), start_date, end_date, schedule
        )
        .join(days.where(col("open_date") >= start_date), DOOR_DAY_KEY, "left")
        .join(previous_week, DOOR_DAY_KEY, "left")
    )
    forecast = explode_all_hours(forecast_with_actuals, schedule).select(
        *SLOT_KEY,
        as_count("visits_nb").alias("actual_nb"),
        (hourly_element("usual", schedule) * col("factor")).alias("forecast_nb"),
        as_count(hourly_element("week_before", schedule)).alias("week_before_nb"),
    )
    saved_forecast = output.table("hourly_forecast", forecast, partition_by="open_date")
    output.table("hourly_forecast_errors", compute_hourly_mae(saved_forecast))
    return saved_forecast.drop("week_before_nb")


def compute_hourly_mae(forecast: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the model and seasonal naive forecasts, where both can be evaluated."""
    return (
        forecast.where("actual_nb IS NOT NULL AND week_before_nb IS NOT NULL")
        .selectExpr(
            "count(*) AS slots",
            "avg(abs(forecast_nb - actual_nb)) AS forecast_error",
            "avg(abs(week_before_nb - actual_nb)) AS week_before_error",
        )
        .withColumn("error_ratio", try_divide("forecast_error", "week_before_error"))
    )


def forecast_store_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    coverage: float = 0.8,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Forecast each store's daily visits for the latest two weeks, with prediction intervals for staff planning.

    The intervals are calibrated on the errors of a backtest: the same forecast, made two weeks earlier.
    Writes the forecast to ``store_forecast``, and interval coverage and width to ``store_forecast_ranges``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    start_date, end_date = get_holdout_period(
        tables.readings, DAILY_HORIZON_DAYS, schedule
    )
    days = materialize(
        filter_known_doors(get_healthy_days(tables.readings, schedule), tables.doors)
    )
    backtest_offset = timedelta(DAILY_HORIZON_DAYS)
    backtest = forecast_stores(
        days,
        tables.doors,
        start_date - backtest_offset,
        end_date - backtest_offset,
        schedule,
    )
    margin = _calibrate_interval_multiplier(
        materialize(backtest), coverage
    ) * _error_scale(col("forecast_visits"))
    forecast = forecast_stores(
        days, tables.doors, start_date, end_date, schedule
    ).withColumns(
        {
            "low_visits": greatest(col("forecast_visits") - margin, lit(0.0)),
            "high_visits": col("forecast_visits") + margin,
        }
    )
    saved_forecast = output.table("store_forecast", forecast)
    output.table("store_forecast_ranges", evaluate_prediction_intervals(saved_forecast))
    return saved_forecast


def forecast_stores(
    days: DataFrame,
    doors: DataFrame,
    start_date: date,
    end_date: date,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Aggregate uptime-adjusted door forecasts by store and date, and join the actual measured visits."""
    expected = day_sum(schedule, "usual") * col("factor") * col("uptime")
    forecast = with_store(forecast_doors(days, start_date, end_date, schedule), doors)
    actual = explode_present_hours(
        with_store(days.where(in_date_range(start_date, end_date)), doors), schedule
    )
    key_cols = ["store_id", "open_date"]
    return (
        forecast.groupBy(key_cols)
        .agg(F.sum(expected).alias("forecast_visits"))
        .join(
            actual.groupBy(key_cols).agg(
                as_count(F.sum("visits_nb")).alias("actual_visits")
            ),
            key_cols,
            "left",
        )
        .select(*key_cols, "actual_visits", "forecast_visits")
    )


def _error_scale(forecast: Column) -> Column:
    """Return the forecast error scale: mostly Poisson noise in small stores, proportional to traffic in large ones."""
    return hypot(sqrt(forecast + 1), RELATIVE_NOISE * forecast)


def _calibrate_interval_multiplier(backtest: DataFrame, coverage: float) -> float:
    """Return the multiplier of :func:`_error_scale` that achieves ``coverage`` on the backtest errors.

    Each date's forecasts are first rescaled to the actual chain-wide total, so that a sale or holiday
    in the backtest period does not widen every interval.
    """
    observed = backtest.where(isnotnull("actual_visits"))
    scale_factor = shrunk_ratio(F.sum("actual_visits"), F.sum("forecast_visits"))
    # Safe to broadcast: there is only one row per backtest date.
    daily_factors = broadcast(
        observed.groupBy("open_date").agg(scale_factor.alias("swing"))
    )
    adjusted_forecast = col("forecast_visits") * col("swing")
    scaled_error = F.abs(col("actual_visits") - adjusted_forecast) / _error_scale(
        adjusted_forecast
    )
    multiplier = (
        observed.join(daily_factors, "open_date")
        .agg(binned_quantile(scaled_error, coverage))
        .first()[0]
    )
    return (
        NormalDist().inv_cdf((1 + coverage) / 2) if multiplier is None else multiplier
    )


def evaluate_prediction_intervals(forecast: DataFrame) -> DataFrame:
    """Compute the intervals' empirical coverage and their median width relative to actual visits."""
    return forecast.where(isnotnull("actual_visits")).selectExpr(
        "count(*) AS store_days",
        "avg(int(actual_visits BETWEEN low_visits AND high_visits)) AS coverage",
        "percentile_approx(try_divide(high_visits - low_visits, actual_visits), 0.5) AS median_width",
    )
