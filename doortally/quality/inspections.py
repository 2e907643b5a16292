"""Sample readings for inspection and evaluate fault detection against technician verdicts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    isnull,
    least,
    lit,
    map_from_entries,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from doortally.functions.counts import is_fractional
from doortally.operators.days import DOOR_DAY_KEY, SLOT_KEY, explode_present_hours
from doortally.operators.doors import with_store
from doortally.operators.faults import DEFAULT_SEED
from doortally.operators.readings import get_current_days
from doortally.quality.faults import classify_readings
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.tables import Tables

# Maps each fault type reported by technicians to the matching fault detection findings.
FINDINGS = {"breakdown": ("breakdown",), "dysfunction": ("dysfunction", "low")}

_STRATUM_KEYS = ["store_id", "stratum"]


def inspection_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    picks: int = 3,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Sample up to ``picks`` uninspected readings per store and stratum (empty, fractional or whole)."""
    tables = Tables(spark, data_dir)
    days = exclude_inspected_slots(
        get_current_days(tables.readings, schedule), tables.inspections, schedule
    )
    return stratified_sample(
        explode_present_hours(with_store(days, tables.doors), schedule), picks, seed
    )


def exclude_inspected_slots(
    days: DataFrame, inspections: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Clear all inspected hours from each door-day's ``hours_seen`` bitmask."""
    inspected = (
        inspections.filter(schedule.in_hours())
        .groupBy(DOOR_DAY_KEY)
        .agg(expr("bit_or(shiftleft(1, hour)) AS hours_inspected"))
    )
    updated_mask = expr("hours_seen & ~coalesce(hours_inspected, 0)")
    return (
        days.join(inspected, DOOR_DAY_KEY, "left")
        .withColumn("hours_seen", updated_mask)
        .drop("hours_inspected")
    )


def stratified_sample(slots: DataFrame, picks: int, seed: int) -> DataFrame:
    """Select the slots with the lowest seeded hashes per store and stratum, with inverse-probability weights.

    Each task keeps only its top ``picks`` rows per group before the shuffle, so large stores do not cause skew.
    """
    stratum = (
        when(isnull("visits_nb"), "empty")
        .when(is_fractional(), "fractional")
        .otherwise("whole")
    )
    candidates = slots.withColumns(
        {"stratum": stratum, "lot": xxhash64(lit(seed), *SLOT_KEY)}
    )
    sizes = candidates.groupBy(_STRATUM_KEYS).agg(count("*").alias("size"))
    sample_rank = row_number().over(
        Window.partitionBy(_STRATUM_KEYS).orderBy("lot", *SLOT_KEY)
    )
    sample = candidates.withColumn("pick_no", sample_rank).filter(
        col("pick_no") <= picks
    )
    weight = col("size") / least("size", lit(picks))
    return sample.join(sizes, _STRATUM_KEYS).select(
        *_STRATUM_KEYS, "pick_no", *SLOT_KEY, weight.alias("sample_weight")
    )


def get_latest_day_verdicts(
    inspections: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Return a ``verdicts`` map per door-day, from inspected opening hour to latest verdict (even if null)."""
    return (
        inspections.filter(schedule.in_hours())
        .groupBy(SLOT_KEY)
        .agg(max_by("verdict", "inspection_id").alias("verdict"))
        .groupBy(DOOR_DAY_KEY)
        .agg(
            map_from_entries(collect_list(struct("hour", "verdict"))).alias("verdicts")
        )
    )


def inspection_agreement(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Compute detection precision and recall per fault type, using technician verdicts as ground truth.

    Slots whose latest verdict is missing or unclear are excluded. Fault types with no actual or
    predicted positives produce no row.
    """
    tables = Tables(spark, data_dir)
    days = get_current_days(tables.readings, schedule).join(
        get_latest_day_verdicts(tables.inspections, schedule), DOOR_DAY_KEY, "left"
    )
    verdict = expr("verdicts[hour]")
    finding = col("finding")
    outcomes = [
        struct(
            lit(fault).alias("fault"),
            (verdict == fault).alias("real"),
            finding.isin(*labels).alias("found"),
        )
        for fault, labels in FINDINGS.items()
    ]
    return (
        classify_readings(
            explode_present_hours(days.repartition("door_name"), schedule)
        )
        .filter(verdict.isin("ok", *FINDINGS))
        .select(inline(array(*outcomes)))
        .filter("real OR found")
        .groupBy("fault")
        .agg(
            expr("count_if(real AND found) AS true_positives"),
            expr("count_if(NOT real) AS false_positives"),
            expr("count_if(NOT found) AS false_negatives"),
            expr("try_divide(count_if(real AND found), count_if(found)) AS precision"),
            expr("try_divide(count_if(real AND found), count_if(real)) AS recall"),
        )
    )
