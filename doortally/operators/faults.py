"""Deterministic, labelled sensor fault injection for testing the checks that detect real faults.

Each date has one random draw and one fault hour, shared by all doors. A fault triggers when the draw is
below the door's rate, so rates are daily probabilities, and at most one slot per door-day changes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, nanvl, when

from doortally.functions.draws import daily_choice, daily_fraction
from doortally.operators.days import SLOT_KEY, explode_present_hours
from doortally.operators.doors import DEFAULT_RATES, door_catalog
from doortally.operators.layout import with_columns_once
from doortally.schedule import STORE_HOURS, Schedule

DEFAULT_SEED = 14
DYSFUNCTION_FACTOR = 0.1


def fault_days(door_days: DataFrame, seed: int) -> DataFrame:
    """Add the date's random draw ``u``, ``is_dysfunction`` and ``is_breakdown`` to rows with fault rates.

    Rates are not validated: 1 or more always triggers; 0 or less, NaN and null never do.
    """
    return with_fault_flags(with_columns_once(door_days, u=daily_fraction(seed)))


def with_daily_draws(
    dates: DataFrame, seed: int, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Add ``u`` and ``fault_hour``, which depend only on the date for a given seed."""
    return fault_hour(dates.withColumn("u", daily_fraction(seed)), seed, schedule)


def with_fault_flags(df: DataFrame) -> DataFrame:
    """Add ``is_dysfunction`` and ``is_breakdown`` to rows with fault rates and a random draw ``u``."""
    return df.withColumns(
        {
            "is_dysfunction": _is_triggered("pct_dysfunction"),
            "is_breakdown": _is_triggered("pct_breakdown"),
        }
    )


def _is_triggered(rate_col: str) -> Column:
    return col("u") < coalesce(nanvl(rate_col, lit(0.0)), lit(0.0))


def fault_hour(df: DataFrame, seed: int, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Add ``fault_hour``, the opening hour in which faults occur on the row's date."""
    return df.withColumn(
        "fault_hour", daily_choice(seed, schedule.slots_per_day) + schedule.opens
    )


def plan_faults(
    door_days: DataFrame, seed: int, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Add the fault flags and fault hour to each door-day."""
    return fault_hour(fault_days(door_days, seed), seed, schedule)


def apply_dysfunction(
    slots: DataFrame, factor: float = DYSFUNCTION_FACTOR
) -> DataFrame:
    """Scale down the reading at the fault hour of a planned dysfunction. The result is not rounded."""
    return _apply(slots, "dysfunction", col("visits_nb") * factor)


def apply_breakdown(slots: DataFrame) -> DataFrame:
    """Set the reading at the fault hour of a planned breakdown to null, keeping its row."""
    return _apply(slots, "breakdown", lit(None))


def apply_faults(slots: DataFrame) -> DataFrame:
    """Apply both fault types. A breakdown takes precedence when both affect the same slot."""
    return apply_breakdown(apply_dysfunction(slots))


def _apply(slots: DataFrame, fault_type: str, faulty_value: Column) -> DataFrame:
    is_affected = expr(
        f"is_{fault_type} AND hour = fault_hour AND visits_nb IS NOT NULL"
    )
    current_label = col("fault") if "fault" in slots.columns else lit("ok")
    return slots.withColumns(
        {
            "visits_nb": when(is_affected, faulty_value)
            .otherwise(col("visits_nb"))
            .cast("double"),
            "fault": when(is_affected, fault_type).otherwise(current_label),
        }
    )


def plan_slot_faults(
    door_days: DataFrame, doors: DataFrame, seed: int, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Explode pivoted door-days to readings with a fault plan and ``original_nb``. Unknown doors get no faults."""
    days_with_rates = door_days.join(
        door_catalog(doors).select("door_name", *DEFAULT_RATES), "door_name", "left"
    )
    slots = explode_present_hours(
        plan_faults(days_with_rates, seed, schedule), schedule
    )
    return slots.withColumn("original_nb", col("visits_nb"))


def inject_faults(
    door_days: DataFrame, doors: DataFrame, seed: int, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Return a copy of real readings with both fault types injected and labelled."""
    faulted = apply_faults(plan_slot_faults(door_days, doors, seed, schedule))
    return faulted.select(*SLOT_KEY, "original_nb", "visits_nb", "fault")
