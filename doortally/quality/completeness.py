"""Check stored readings for completeness, restatements and consistency with the passage log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bit_count,
    col,
    count,
    expr,
    getbit,
    isnull,
    try_divide,
    when,
)

from doortally.functions.clock import at_hour
from doortally.functions.counts import finite, total
from doortally.functions.dates import in_date_range
from doortally.operators.days import (
    DOOR_DAY_KEY,
    pivot_hours,
    hourly_array,
    hourly_element,
    explode_present_hours,
)
from doortally.operators.doors import filter_known_doors, with_store
from doortally.operators.passages import filter_date_range, hourly_counts
from doortally.operators.readings import get_current_days
from doortally.operators.series import get_date_range, build_door_calendar
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables

MORNING_REPORT_HOUR = 6


def backfill_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Build provider backfill requests for missing and incomplete door-days. Writes ``backfill_requests``."""
    tables = Tables(spark, data_dir)
    return Output(spark, output_dir).table(
        "backfill_requests", find_gaps(tables.readings, tables.doors, schedule)
    )


def find_gaps(
    readings: DataFrame, doors: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Return the open door-days with missing hourly rows.

    A breakdown (null reading) is not a gap, because a backfill would return the same value.
    """
    expected_days = build_door_calendar(
        doors.select("door_name"), *get_date_range(readings), schedule
    )
    observed_days = pivot_hours(readings, schedule).select(*DOOR_DAY_KEY, "hours_seen")
    missing_hours = array_compact(
        hourly_array("if(getbit(hours_seen, {hour}) <=> 1, null, {hour})", schedule)
    )
    return (
        expected_days.join(observed_days.hint("merge"), DOOR_DAY_KEY, "left")
        .filter(~bit_count("hours_seen").eqNullSafe(schedule.slots_per_day))
        .select(
            "door_name",
            col("open_date").cast("string").alias("date_text"),
            missing_hours.alias("missing_hours"),
            when(isnull("hours_seen"), "absent").otherwise("partial").alias("reason"),
        )
    )


def reconcile_readings_passages(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Reconcile the provider's readings with the passage log for each door-day."""
    tables = Tables(spark, data_dir)
    return filter_known_doors(
        reconcile(tables.readings, tables.passages, schedule), tables.doors
    )


def reconcile(
    readings: DataFrame, passages: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Compare non-null readings with passage counts over the log's date range, flagging daily differences above 10%."""
    start_date, end_date = get_date_range(passages, "received_at")
    reported_days = get_current_days(
        readings.filter(in_date_range(start_date, end_date)), schedule
    )
    logged_days = pivot_hours(
        hourly_counts(filter_date_range(passages, start_date, end_date)), schedule
    )
    joined = reported_days.join(
        logged_days.select(*DOOR_DAY_KEY, col("counts").alias("logged")).hint("merge"),
        DOOR_DAY_KEY,
        "left",
    )
    return (
        explode_present_hours(joined, schedule)
        .filter(col("visits_nb").isNotNull())
        .groupBy(DOOR_DAY_KEY)
        .agg(
            count("*").alias("compared_slots"),
            F.sum("visits_nb").alias("reported"),
            total(hourly_element("logged", schedule)).alias("counted"),
        )
        .withColumn("ratio", try_divide("reported", "counted"))
        .withColumn(
            "mismatch", expr("round(10 * abs(reported - counted), 6) > counted")
        )
    )


def restated_store_days(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Show how late and reloaded readings changed a store's daily total after the next morning's report."""
    tables = Tables(spark, data_dir)
    return find_restated_days(tables.readings, tables.doors, schedule)


def find_restated_days(
    readings: DataFrame, doors: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Return the store-days with slots that arrived (late) or changed (revised) after the morning report cutoff."""
    is_before_cutoff = col("loaded_at") < at_hour("open_date", 24 + MORNING_REPORT_HOUR)
    days = (
        readings.filter(schedule.is_trading())
        .withColumns(
            {
                "visits_nb": finite(),
                "morning_id": when(is_before_cutoff, col("reading_id")),
            }
        )
        .groupBy(DOOR_DAY_KEY)
        .agg(
            hourly_array(
                "max_by(visits_nb, if(hour = {hour}, reading_id, null))", schedule
            ).alias("counts"),
            hourly_array(
                "max_by(visits_nb, if(hour = {hour}, morning_id, null))", schedule
            ).alias("morning"),
            expr("bit_or(shiftleft(1, hour)) AS hours_seen"),
            expr(
                "bit_or(shiftleft(int(morning_id IS NOT NULL), hour)) AS hours_reported"
            ),
        )
    )
    return (
        explode_present_hours(with_store(days, doors), schedule)
        .withColumn("morning_nb", hourly_element("morning", schedule))
        .withColumn("reported", getbit("hours_reported", col("hour")) == 1)
        .groupBy("store_id", "open_date")
        .agg(
            total("morning_nb").alias("morning_visits"),
            total("visits_nb").alias("final_visits"),
            expr("count_if(NOT reported) AS late_slots"),
            expr(
                "count_if(reported AND morning_nb IS DISTINCT FROM visits_nb) AS revised_slots"
            ),
        )
        .filter("late_slots > 0 OR revised_slots > 0")
    )
