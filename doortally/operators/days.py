"""Pivot hourly series to and from one fixed-width row per door and day.

``counts`` holds a value or null for each opening hour, and bit ``h`` of ``hours_seen`` records whether
hour ``h`` had a row at all, which distinguishes a breakdown from a missing row. Pivoting happens before
the shuffle, so joins and windows move one row per day rather than one per hour, and a door has at most
one row per date, however many times its slots were loaded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, col, explode, expr, get

from doortally.functions import ColumnLike
from doortally.schedule import STORE_HOURS, Schedule

DOOR_DAY_KEY = ["door_name", "open_date"]
SLOT_KEY = [*DOOR_DAY_KEY, "hour"]


def hourly_array(template: str, schedule: Schedule) -> Column:
    """Build an array of one SQL expression per opening hour. ``template`` may use ``{hour}`` and its index ``{i}``."""
    return expr(f"array({', '.join(_expand_hourly_template(template, schedule))})")


def hourly_sum(template: str, schedule: Schedule) -> Column:
    """Sum a SQL template over the opening hours. The result is null if any term is null."""
    return expr(" + ".join(_expand_hourly_template(template, schedule)))


def _expand_hourly_template(template: str, schedule: Schedule) -> list[str]:
    # Unroll the hours to benefit from codegen, which Spark's higher-order functions do not support.
    return [template.format(i=i, hour=hour) for i, hour in enumerate(schedule.hours)]


def pivot_hours(
    slots: DataFrame,
    schedule: Schedule = STORE_HOURS,
    value_col: str = "visits_nb",
    version: str | None = None,
) -> DataFrame:
    """Pivot rows within trading hours to door-days, deduplicating each slot by its highest ``version``."""
    return _pivot(
        slots,
        schedule,
        f"max_by({value_col}, if(hour = {{hour}}, {version or 0}, null))",
    )


def pivot_hourly_sums(
    slots: DataFrame, schedule: Schedule, value_col: str
) -> DataFrame:
    """Pivot rows within trading hours to door-days, summing the values of each slot."""
    return _pivot(slots, schedule, f"sum(if(hour = {{hour}}, {value_col}, null))")


def _pivot(slots: DataFrame, schedule: Schedule, agg_template: str) -> DataFrame:
    return (
        slots.filter(schedule.is_trading())
        .groupBy(DOOR_DAY_KEY)
        .agg(
            hourly_array(agg_template, schedule).alias("counts"),
            expr("bit_or(shiftleft(1, hour)) AS hours_seen"),
        )
    )


def explode_all_hours(
    door_days: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Explode to one row per opening hour, with ``hour``, ``visits_nb``, ``present`` and the day's other columns."""
    exploded = door_days.withColumn("hour", explode(hourly_array("{hour}", schedule)))
    is_present = expr("getbit(hours_seen, hour) <=> 1")
    slots = exploded.withColumns(
        {"visits_nb": hourly_element("counts", schedule), "present": is_present}
    )
    return slots.drop("counts", "hours_seen")


def explode_present_hours(
    door_days: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Explode to one row per hour that had a source row. This is the inverse of :func:`pivot_hours`."""
    return explode_all_hours(door_days, schedule).filter("present").drop("present")


def hourly_element(array_col: ColumnLike, schedule: Schedule) -> Column:
    """Return the element of an hourly array for the row's ``hour``."""
    return get(array_col, col("hour") - schedule.opens)


def day_sum(schedule: Schedule, array_col: str = "counts") -> Column:
    """Sum an hourly array. The result is null unless every hour has a value."""
    return hourly_sum(array_col + "[{i}]", schedule)


def with_hourly_entries(
    door_days: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Replace the pivoted columns with ``datas``, the day's (hour, visits_nb) entries ordered by hour."""
    entry_template = "if(getbit(hours_seen, {hour}) = 1, named_struct('hour', {hour}, 'visits_nb', counts[{i}]), null)"
    entries = array_compact(hourly_array(entry_template, schedule))
    return door_days.withColumn("datas", entries).drop("counts", "hours_seen")


def nest_by_day(slots: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Return one record per door-day with ``datas`` ordered by hour. Entries with a null reading are kept."""
    return with_hourly_entries(pivot_hours(slots, schedule), schedule)
