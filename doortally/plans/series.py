"""Jobs that turn passages, estimates and stored readings into regular hourly series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, size

from doortally.operators import passages, series
from doortally.operators.days import SLOT_KEY, with_hourly_entries
from doortally.operators.doors import default_doors, filter_known_doors
from doortally.operators.readings import get_current_days
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables


def hourly_counts(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Count passages per door, date and hour, flagging closed days and slots outside opening hours."""
    counts = passages.hourly_counts(Tables(spark, data_dir).passages)
    return series.closed_days(counts, schedule).withColumn(
        "in_hours", schedule.in_hours()
    )


def sensor_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    built_in_doors: bool = False,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Aggregate raw passages into a dense, weighted hourly series for every door and open day.

    Hours without passages are zero-filled so that every door-day has all its slots. For a single store without
    a catalog, set ``built_in_doors`` to use the four default doors. Writes ``sensor_readings``.
    """
    tables = Tables(spark, data_dir)
    doors = default_doors(spark) if built_in_doors else tables.doors
    readings = series.sensor_readings(tables.passages, doors, schedule=schedule)
    return Output(spark, output_dir).table(
        "sensor_readings", readings, partition_by="open_date"
    )


def measured_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Convert each trading hour's latest fractional estimate to a weighted integer count.

    The estimate is rounded before it is weighted. Writes ``measured_readings``.
    """
    tables = Tables(spark, data_dir)
    latest_measurements = (
        tables.measurements.filter(schedule.is_trading())
        .groupBy(SLOT_KEY)
        .agg(max_by("raw_visits", "measurement_id").alias("raw_visits"))
    )
    counts = series.round_counts(filter_known_doors(latest_measurements, tables.doors))
    readings = series.apply_daypart_weights(counts, schedule, source="rounded_nb").drop(
        "raw_visits"
    )
    return Output(spark, output_dir).table(
        "measured_readings", readings, partition_by="open_date"
    )


def opening_hours(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Return the measurements within opening hours, including closed days and all revisions."""
    return series.opening_hours(Tables(spark, data_dir).measurements, schedule).select(
        "measurement_id", *SLOT_KEY
    )


def closed_days(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Return every measurement with a flag for whether stores were open on its date."""
    return series.closed_days(
        Tables(spark, data_dir).measurements.select("measurement_id", *SLOT_KEY),
        schedule,
    )


def round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round every measurement to an integer count, returning null for invalid estimates."""
    return series.round_counts(Tables(spark, data_dir).measurements).select(
        "measurement_id", *SLOT_KEY, "rounded_nb"
    )


def daypart_weight(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Return every measurement's rounded and weighted counts. Hours outside all dayparts have weight 1."""
    return series.apply_daypart_weights(
        round_counts(spark, data_dir), schedule, source="rounded_nb"
    )


def slot_grid(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Gap-fill the stored readings so that every open door-day has all its slots.

    Missing hours are 0 with ``present`` set to false, breakdowns stay null, and closed days are omitted.
    """
    tables = Tables(spark, data_dir)
    door_days = series.build_door_calendar(
        tables.doors.select("door_name"),
        *series.get_date_range(tables.readings),
        schedule,
    )
    return series.fill_slots(
        get_current_days(tables.readings, schedule), door_days, schedule
    )


def nest_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Nest the current readings into one record per door-day, ordered by hour. Writes ``day_records``."""
    records = with_hourly_entries(
        get_current_days(Tables(spark, data_dir).readings, schedule), schedule
    )
    records = records.withColumn("complete", size("datas") == schedule.slots_per_day)
    return Output(spark, output_dir).table(
        "day_records", records, partition_by="open_date"
    )
