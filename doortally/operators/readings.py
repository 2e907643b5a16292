"""Derive the current state of the append-only readings table.

A slot's current reading is the one with the greatest ``reading_id``. Only trading hours are included.
NaN and infinite values are converted to null, which indicates a sensor breakdown.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, isnull

from doortally.functions.counts import finite, healthy, is_fractional, total
from doortally.operators.days import DOOR_DAY_KEY, pivot_hours, explode_present_hours
from doortally.schedule import STORE_HOURS, Schedule


def get_current_days(
    readings: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Return the current readings, pivoted to one row per door-day in a single aggregation."""
    return pivot_hours(
        readings.withColumn("visits_nb", finite()), schedule, version="reading_id"
    )


def get_healthy_days(
    readings: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Like :func:`get_current_days`, but current readings that are not non-negative integers become null."""
    return get_current_days(readings.withColumn("visits_nb", healthy()), schedule)


def get_current_readings(
    readings: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Return the current readings, one row per slot."""
    return explode_present_hours(get_current_days(readings, schedule), schedule)


def compute_day_totals(days: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Count each door-day's readings by category and sum its visits. Pivoted input needs no extra shuffle."""
    return (
        explode_present_hours(days, schedule)
        .groupBy(DOOR_DAY_KEY)
        .agg(
            count("visits_nb").alias("measured_slots"),
            count_if(isnull("visits_nb")).alias("null_slots"),
            count_if(is_fractional()).alias("scaled_slots"),
            count(healthy()).alias("healthy_slots"),
            total("visits_nb").alias("visits"),
            total(healthy()).alias("healthy_visits"),
        )
    )
