"""Hourly series transformations: opening hours, closed days, rounding, weighting and gap filling."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    inline_outer,
    isnotnull,
    rint,
    sequence,
    struct,
    to_date,
    when,
)

from doortally.functions.counts import as_count
from doortally.functions.dates import date_literal
from doortally.operators.days import (
    DOOR_DAY_KEY,
    SLOT_KEY,
    pivot_hours,
    pivot_hourly_sums,
    explode_all_hours,
)
from doortally.operators.doors import door_catalog
from doortally.operators.faults import apply_faults, with_daily_draws, with_fault_flags
from doortally.operators.layout import repartition_small_input
from doortally.operators.passages import (
    filter_date_range,
    compute_partial_counts,
    assign_passage_slots,
)
from doortally.schedule import STORE_HOURS, Schedule

MAX_COUNT = 1e15


def opening_hours(df: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Keep the rows whose ``hour`` is an opening hour."""
    return df.filter(schedule.in_hours())


def closed_days(df: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Add ``is_open``, which is false where ``open_date`` is a closed weekday."""
    return df.withColumn("is_open", schedule.is_open())


def round_counts(
    df: DataFrame, source: str = "raw_visits", target: str = "rounded_nb"
) -> DataFrame:
    """Round estimates to integers, ties to even. NaN and magnitudes above ``MAX_COUNT`` become null."""
    return df.withColumn(
        target, when(F.abs(source) <= MAX_COUNT, as_count(rint(source)))
    )


def apply_daypart_weights(
    df: DataFrame, schedule: Schedule = STORE_HOURS, source: str = "visits_nb"
) -> DataFrame:
    """Set ``visits_nb`` to the count times its hour's weight, truncated toward zero and never clamped."""
    return df.withColumn("visits_nb", as_count(col(source) * schedule.weight()))


def get_date_range(
    df: DataFrame, time_column: str = "open_date"
) -> tuple[date | None, date | None]:
    """Return the min and max dates of a date or timestamp column, or ``(None, None)`` for empty input."""
    return tuple(
        df.agg(to_date(F.min(time_column)), to_date(F.max(time_column))).first()
    )


def explode_open_days(
    df: DataFrame,
    start_date: date | Column | None,
    end_date: date | Column | None,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Repeat each row for every ``open_date`` from ``start_date`` through ``end_date`` on which stores are open."""
    start = date_literal(start_date)
    end = date_literal(end_date)
    dates = when(start <= end, sequence(start, end))
    return df.withColumn("open_date", explode(dates)).filter(schedule.is_open())


def build_door_calendar(
    doors: DataFrame,
    start_date: date | None,
    end_date: date | None,
    schedule: Schedule = STORE_HOURS,
    seed: int | None = None,
) -> DataFrame:
    """Build one row per door and open date in the inclusive range, with a fault plan if ``seed`` is set.

    The dates and their random draws are computed once. The catalog is much smaller than the resulting
    grid, so the doors are repartitioned across all cores before the calendar is exploded.
    """
    dates = explode_open_days(
        doors.sparkSession.range(1, numPartitions=1), start_date, end_date, schedule
    ).drop("id")
    dates = dates if seed is None else with_daily_draws(dates, seed, schedule)
    calendar = dates.agg(collect_list(struct(*dates.columns))).scalar()
    repartitioned = repartition_small_input(doors, "door_name").withColumn(
        "calendar", calendar
    )
    grid = repartitioned.select(*doors.columns, inline_outer("calendar")).filter(
        isnotnull("open_date")
    )
    return grid if seed is None else with_fault_flags(grid)


def fill_slots(
    days: DataFrame, door_days: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Expand ``door_days`` to hourly slots using the pivoted ``days``. Gaps become 0; breakdowns stay null."""
    slots = explode_all_hours(
        door_days.join(days.hint("merge"), DOOR_DAY_KEY, "left"), schedule
    )
    return slots.withColumn(
        "visits_nb", when(col("present"), col("visits_nb")).otherwise(0)
    )


def slot_grid(
    counts: DataFrame,
    doors: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Gap-fill hourly counts to cover every slot of every door. The date range defaults to that of ``counts``."""
    if start_date is None or end_date is None:
        min_date, max_date = get_date_range(counts)
        start_date = start_date or min_date
        end_date = end_date or max_date
    door_days = build_door_calendar(
        doors.select("door_name"), start_date, end_date, schedule
    )
    return fill_slots(pivot_hours(counts, schedule), door_days, schedule)


def sensor_readings(
    passages: DataFrame,
    doors: DataFrame,
    seed: int | None = None,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Build each door's gap-filled, weighted hourly series over the date range in which passages were received.

    Without a seed, rows keep their unweighted ``passages_nb``. With a seed, deterministic sensor
    faults are injected and labelled in ``fault``.
    """
    start_date, end_date = get_date_range(passages, "received_at")
    trading_passages = assign_passage_slots(
        filter_date_range(passages, start_date, end_date)
    ).filter(schedule.is_trading())
    days = pivot_hourly_sums(
        compute_partial_counts(trading_passages, SLOT_KEY), schedule, "passages_nb"
    )
    slots = fill_slots(
        days,
        build_door_calendar(door_catalog(doors), start_date, end_date, schedule, seed),
        schedule,
    )
    weighted = apply_daypart_weights(
        slots.withColumn("passages_nb", col("visits_nb")), schedule
    )
    if seed is None:
        return weighted.select(*SLOT_KEY, "passages_nb", "visits_nb")
    return apply_faults(weighted).select(*SLOT_KEY, "visits_nb", "fault")
