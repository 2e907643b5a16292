"""Jobs that plan and inject known sensor faults. Faults are deterministic for a given seed."""

from pyspark.sql import DataFrame, SparkSession

from doortally.operators import faults, series
from doortally.operators.days import DOOR_DAY_KEY, SLOT_KEY
from doortally.operators.doors import door_catalog
from doortally.operators.faults import DEFAULT_SEED
from doortally.operators.readings import get_current_days
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables

_FAULTED_COLUMNS = [*SLOT_KEY, "original_nb", "visits_nb", "fault"]


def sensor_readings_with_faults(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Build every door's weighted series from passages, with labelled faults. Writes ``faulted_readings``."""
    tables = Tables(spark, data_dir)
    readings = series.sensor_readings(tables.passages, tables.doors, seed, schedule)
    return Output(spark, output_dir).table(
        "faulted_readings", readings, partition_by="open_date"
    )


def fault_days(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Return the door-days and hours selected for fault injection over the date range of the stored readings."""
    tables = Tables(spark, data_dir)
    fault_plan = series.build_door_calendar(
        door_catalog(tables.doors),
        *series.get_date_range(tables.readings),
        schedule,
        seed,
    )
    faulted_days = fault_plan.filter("is_dysfunction OR is_breakdown")
    return faulted_days.select(
        *DOOR_DAY_KEY, "u", "fault_hour", "is_dysfunction", "is_breakdown"
    )


def fault_hour(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Return the hour eligible for fault injection on each stored door-day, regardless of the door's fault rates."""
    door_days = (
        Tables(spark, data_dir)
        .readings.filter(schedule.is_trading())
        .select(DOOR_DAY_KEY)
        .distinct()
    )
    return faults.fault_hour(door_days, seed, schedule)


def inject_faults(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Return the current readings with labelled dysfunctions and breakdowns injected, to test data quality checks."""
    tables = Tables(spark, data_dir)
    return faults.inject_faults(
        get_current_days(tables.readings, schedule), tables.doors, seed, schedule
    )


def apply_dysfunction(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Return the current readings with only dysfunctions injected, to test checks for scaled counts."""
    return faults.apply_dysfunction(
        _plan_slot_faults(Tables(spark, data_dir), seed, schedule)
    ).select(_FAULTED_COLUMNS)


def apply_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Return the current readings with only breakdowns injected, to test how null counts are handled."""
    return faults.apply_breakdown(
        _plan_slot_faults(Tables(spark, data_dir), seed, schedule)
    ).select(_FAULTED_COLUMNS)


def _plan_slot_faults(tables: Tables, seed: int, schedule: Schedule) -> DataFrame:
    return faults.plan_slot_faults(
        get_current_days(tables.readings, schedule), tables.doors, seed, schedule
    )
