"""Detect consecutive runs of null or constant readings (gaps and islands).

Trading hours count as consecutive across nights and closed days. Windows are partitioned by door
and run over current readings, so each partition is bounded at one row per hour.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lag, max_by, min_by

from doortally.operators.days import explode_present_hours
from doortally.operators.layout import repartition_by_keys, estimate_num_tasks
from doortally.operators.readings import get_current_days, get_current_readings
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.tables import Tables

_RUN_COLUMNS = [
    "door_name",
    "start_date",
    "start_hour",
    "end_date",
    "end_hour",
    "slots",
]


def outage_runs(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Group null readings into outages, with their duration and the trading hours since the previous outage."""
    null_readings = get_current_readings(
        Tables(spark, data_dir).readings, schedule
    ).filter(isnull("visits_nb"))
    previous_end = lag("last_slot").over(
        Window.partitionBy("door_name").orderBy("first_slot")
    )
    gap_slots = col("first_slot") - previous_end - 1
    return find_constant_runs(null_readings, schedule).select(
        *_RUN_COLUMNS, gap_slots.alias("slots_since_previous")
    )


def stuck_sensor_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    min_slots: int = 8,
    schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Find sensors that report the same non-zero count for at least ``min_slots`` consecutive trading hours."""
    readings = Tables(spark, data_dir).readings
    # Rows are shuffled as door-days but sorted after exploding, so size the tasks by the hourly row count.
    days = repartition_by_keys(
        get_current_days(readings, schedule),
        estimate_num_tasks(readings.count()),
        "door_name",
    )
    runs = find_constant_runs(
        explode_present_hours(days, schedule).filter(col("visits_nb") != 0), schedule
    )
    return runs.filter(col("slots") >= min_slots).select(*_RUN_COLUMNS, "visits_nb")


def find_constant_runs(slots: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Return each door's maximal runs of consecutive trading hours with the same value. A gap ends a run."""
    row_number = F.row_number().over(
        Window.partitionBy("door_name", "visits_nb").orderBy("slot")
    )
    return (
        slots.withColumn("slot", schedule.slot_number())
        .withColumn("run", col("slot") - row_number)
        .groupBy("door_name", "visits_nb", "run")
        .agg(
            F.min("open_date").alias("start_date"),
            min_by("hour", "slot").alias("start_hour"),
            F.max("open_date").alias("end_date"),
            max_by("hour", "slot").alias("end_hour"),
            count("*").alias("slots"),
            F.min("slot").alias("first_slot"),
            F.max("slot").alias("last_slot"),
        )
        .drop("run")
    )
