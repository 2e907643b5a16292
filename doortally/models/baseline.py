"""Baseline traffic model: a door's mean hourly profile times the date's seasonal factor and the door's weekday factor.

Forecasting, fault scoring and anomaly detection all build on this model. Its input is healthy
readings aggregated to door-days, so each window holds at most one row per date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, weekday

from doortally.operators.days import hourly_array, hourly_sum
from doortally.operators.joins import join_dimension
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.scratch import materialize

PRIOR_VISITS = 20.0


def shrunk_ratio(observed: Column, expected: Column) -> Column:
    """Return the ratio of observed to expected visits, shrunk toward 1 for small counts."""
    return (observed + PRIOR_VISITS) / (expected + PRIOR_VISITS)


def fit_baseline(
    days: DataFrame, schedule: Schedule = STORE_HOURS, region_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the days with baseline columns, and the seasonal factor (``season``) by date and ``region_cols``.

    Adds ``usual`` (the door's mean count per hour), ``visits``, ``usual_visits`` (``usual`` summed over
    the hours measured that day), ``season``, ``habit`` (the weekday factor) and ``expected_visits``
    (``usual_visits * season * habit``). Only measured hours are compared, so faults and new doors
    do not bias the seasonal factor.
    """
    hourly_means = hourly_array(
        "coalesce(avg(counts[{i}]) OVER (PARTITION BY door_name), 0)", schedule
    )
    daily_totals = {
        "visits": hourly_sum("coalesce(counts[{i}], 0)", schedule),
        "usual_visits": hourly_sum("if(counts[{i}] IS NULL, 0, usual[{i}])", schedule),
    }
    day_stats = materialize(
        days.withColumn("usual", hourly_means).withColumns(daily_totals)
    )
    seasonal_ratio = shrunk_ratio(F.sum("visits"), F.sum("usual_visits"))
    seasonal_factors = materialize(
        day_stats.groupBy(*region_cols, "open_date").agg(seasonal_ratio.alias("season"))
    )

    weekday_window = Window.partitionBy("door_name", weekday("open_date"))
    seasonal_visits = col("usual_visits") * col("season")
    fitted = (
        join_dimension(day_stats, seasonal_factors, [*region_cols, "open_date"])
        .repartition("door_name")
        .withColumn(
            "habit",
            shrunk_ratio(
                F.sum("visits").over(weekday_window),
                F.sum(seasonal_visits).over(weekday_window),
            ),
        )
        .withColumn("expected_visits", seasonal_visits * col("habit"))
    )
    return fitted, seasonal_factors
