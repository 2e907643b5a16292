"""Build a cleaned hourly series and publish it alongside the original readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    expr,
    isnotnull,
    lead,
    rint,
    weekday,
    when,
)

from doortally.functions.counts import as_count, healthy, is_valid_count
from doortally.operators.days import SLOT_KEY, explode_all_hours
from doortally.operators.doors import filter_known_doors
from doortally.operators.faults import DYSFUNCTION_FACTOR
from doortally.operators.readings import get_current_days
from doortally.operators.series import explode_open_days
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables


def repair_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Rescale dysfunctions and impute breakdowns and gaps from mean traffic. Writes ``repaired_readings``."""
    tables = Tables(spark, data_dir)
    repaired = repair_days(
        filter_known_doors(get_current_days(tables.readings, schedule), tables.doors),
        schedule,
    )
    return Output(spark, output_dir).table(
        "repaired_readings", repaired, partition_by="open_date"
    )


def repair_days(days: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Return every slot from each door's first day to its last, with the repair method in ``repair``.

    A healthy count is ``kept`` and a positive fraction is ``rescaled``. Anything else is ``imputed``
    as the mean of the door's healthy counts for that weekday and hour, or ``unfilled`` if there are none.
    """
    slots = explode_all_hours(_with_missing_days(days, schedule), schedule)
    weekday_hour_window = Window.partitionBy("door_name", weekday("open_date"), "hour")
    original = col("visits_nb")
    repair = col("repair")
    repair_method = (
        when(is_valid_count(), "kept")
        .when(original > 0, "rescaled")
        .when(isnotnull("usual_nb"), "imputed")
        .otherwise("unfilled")
    )
    repaired = (
        when(repair == "kept", original)
        .when(repair == "rescaled", original * (1 / DYSFUNCTION_FACTOR))
        .otherwise(col("usual_nb"))
    )
    return (
        slots.withColumn("usual_nb", avg(healthy()).over(weekday_hour_window))
        .withColumn("repair", repair_method)
        .select(
            *SLOT_KEY,
            original.alias("original_nb"),
            as_count(rint(repaired)).alias("visits_nb"),
            "repair",
        )
    )


def _with_missing_days(days: DataFrame, schedule: Schedule) -> DataFrame:
    """Fill each door's date gaps with empty rows, using ``lead`` to avoid a calendar join."""
    next_date = lead("read_on").over(Window.partitionBy("door_name").orderBy("read_on"))
    date_ranges = days.withColumnRenamed("open_date", "read_on").withColumn(
        "until", date_sub(next_date, 1)
    )
    all_days = explode_open_days(
        date_ranges, col("read_on"), coalesce("until", "read_on"), schedule
    )
    value_columns = [
        expr(f"if(open_date = read_on, {name}, null) AS {name}")
        for name in ("counts", "hours_seen")
    ]
    return all_days.select("door_name", "open_date", *value_columns)
