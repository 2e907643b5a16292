"""Consolidate the three count sources into one hourly series."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from doortally.functions.counts import finite, healthy, is_valid_count
from doortally.operators.days import SLOT_KEY
from doortally.operators.doors import filter_known_doors
from doortally.operators.passages import compute_partial_counts, assign_passage_slots
from doortally.operators.series import apply_daypart_weights, round_counts
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables

# The count column for each source, in order of precedence (most trusted first).
SOURCE_COUNT_COLUMNS = {
    "reading": "reading_nb",
    "measurement": "measured_nb",
    "passages": "passages_nb",
}


def consolidate_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Merge the provider's readings, the sensors' estimates and the passage log into one hourly series.

    A slot's ``visits_nb`` is its first valid current count in order of precedence, and ``source``
    records where it came from. Writes ``consolidated_readings``.
    """
    tables = Tables(spark, data_dir)
    counts = get_counts_by_source(
        tables.readings, tables.measurements, tables.passages, schedule
    )
    counts = filter_known_doors(counts, tables.doors)
    values = {
        source: col(column).cast("double")
        for source, column in SOURCE_COUNT_COLUMNS.items()
    }
    valid_sources = (
        when(is_valid_count(value), source) for source, value in values.items()
    )
    resolved_columns = {
        "visits_nb": coalesce(*map(healthy, values.values())),
        "source": coalesce(*valid_sources, lit("none")),
    }
    return Output(spark, output_dir).table(
        "consolidated_readings", counts.withColumns(resolved_columns), "open_date"
    )


def get_counts_by_source(
    readings: DataFrame,
    measurements: DataFrame,
    passages: DataFrame,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Return each trading slot's current count per source, using one aggregation instead of two outer joins."""
    sources = [
        readings.select(*SLOT_KEY, "reading_id", "visits_nb"),
        measurements.select(*SLOT_KEY, "measurement_id", "raw_visits"),
        compute_partial_counts(assign_passage_slots(passages), SLOT_KEY).drop("word"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
    current_counts = (
        combined.filter(schedule.is_trading())
        .groupBy(SLOT_KEY)
        .agg(
            max_by(finite(), "reading_id").alias("reading_nb"),
            max_by("raw_visits", "measurement_id").alias("raw_visits"),
            F.sum("passages_nb").alias("passages_nb"),
        )
    )
    weighted = apply_daypart_weights(
        round_counts(current_counts), schedule, source="rounded_nb"
    )
    return weighted.withColumnRenamed("visits_nb", "measured_nb").select(
        *SLOT_KEY, *SOURCE_COUNT_COLUMNS.values()
    )
