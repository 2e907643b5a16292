"""Aggregate raw door passages into counts.

Rows that share a ``passage_id`` are duplicates. They are removed by a shuffle whose key includes the id,
so a busy door cannot skew it; all later steps work on partial counts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count_distinct,
    hour,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
)

from doortally.functions.clock import DAY, at_hour, floor_to, to_micros
from doortally.functions.dates import date_literal
from doortally.operators.days import SLOT_KEY
from doortally.operators.joins import HASH_SLOTS_PER_PARTITION, compute_salt_factor
from doortally.operators.layout import repartition_by_keys, estimate_num_tasks

HOT_DAY_ROWS = 200_000


def assign_passage_slots(passages: DataFrame) -> DataFrame:
    """Add ``open_date`` and ``hour`` to passages, dropping those with a null door name or timestamp."""
    valid_passages = passages.filter("door_name IS NOT NULL AND ts IS NOT NULL")
    return valid_passages.withColumns({"open_date": to_date("ts"), "hour": hour("ts")})


def filter_date_range(
    passages: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter passages to an inclusive date range, using a ``ts`` predicate that is pushed down to the Parquet scan."""
    start_ts = at_hour(date_literal(start_date), 0)
    end_ts = at_hour(date_literal(end_date), 24)
    return passages.filter((col("ts") >= start_ts) & (col("ts") < end_ts))


def with_id_bitmap(passages: DataFrame) -> DataFrame:
    """Encode each id as a ``word`` index covering 64 consecutive ids and a single-bit mask, ``bits``."""
    return passages.selectExpr(
        "*",
        "shiftright(passage_id, 6) AS word",
        "shiftleft(1L, int(passage_id & 63)) AS bits",
    )


def compute_partial_counts(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return partial counts, ``passages_nb``, that sum to the number of distinct passages per key.

    Ids are merged into bitmaps before the shuffle, so the busier a door, the fewer rows it shuffles per passage.
    """
    return (
        with_id_bitmap(passages)
        .groupBy(*keys, "word")
        .agg(bit_count(bit_or("bits")).alias("passages_nb"))
    )


def hourly_counts(passages: DataFrame) -> DataFrame:
    """Count distinct passages per door, date and hour as ``visits_nb``. Hours without passages get no row."""
    return (
        compute_partial_counts(assign_passage_slots(passages), SLOT_KEY)
        .groupBy(SLOT_KEY)
        .agg(F.sum("passages_nb").alias("visits_nb"))
    )


def partition_by_time_slice(
    passages: DataFrame,
    fine_slice: Column,
    busy_rows: int = HOT_DAY_ROWS,
    num_tasks: int | None = None,
) -> DataFrame:
    """Return counts (``passages_nb``) of distinct passages at each ``instant``, partitioned by ``slice`` and door.

    Times are in microseconds, and a door's slice defaults to the start of its ``day``. Duplicates are
    removed after a single shuffle, which windows over a slice can reuse. A door-day with more than
    ``busy_rows`` rows that would also skew a partition is flagged ``busy`` and split by ``fine_slice``.
    A slice that is still too large, e.g. due to a stuck clock, is pre-aggregated per instant; elsewhere
    an instant may have several rows. By default, ``num_tasks`` scales with the input to bound task size.
    """
    num_tasks = num_tasks or estimate_num_tasks(passages.count())
    events = assign_passage_slots(passages).select(
        "door_name", "open_date", "passage_id", to_micros("ts").alias("instant")
    )
    day_shards = compute_salt_factor(
        events, ["door_name", "open_date"], busy_rows, num_tasks
    )
    is_hot_day = lit(False) if day_shards is None else day_shards > 1
    df = (
        events.withColumns(
            {"day": floor_to("instant", DAY), "busy": is_hot_day, "passages_nb": lit(1)}
        )
        .withColumn("slice", when(col("busy"), fine_slice).otherwise(col("day")))
        .drop("open_date")
    )
    slice_shards = (
        None
        if day_shards is None
        else compute_salt_factor(
            df.filter("busy"), ["door_name", "slice"], busy_rows, num_tasks
        )
    )
    if slice_shards is not None:
        is_hot_slice = col("busy") & (slice_shards > 1)
        df = df.filter(~is_hot_slice).unionByName(
            _count_per_instant(df.filter(is_hot_slice), num_tasks),
            allowMissingColumns=True,
        )
    return (
        repartition_by_keys(df, num_tasks, "slice", "door_name")
        .distinct()
        .drop("passage_id")
    )


def _count_per_instant(df: DataFrame, num_tasks: int) -> DataFrame:
    """Count distinct passages per door and instant, using a salted two-stage aggregation to handle skew."""
    keys = df.drop("passage_id", "passages_nb").columns
    salted = df.withColumn(
        "lot", pmod(xxhash64("passage_id"), lit(HASH_SLOTS_PER_PARTITION * num_tasks))
    )
    partial_counts = (
        repartition_by_keys(salted, num_tasks, "door_name", "instant", "lot")
        .groupBy(*keys, "lot")
        .agg(count_distinct("passage_id").alias("passages_nb"))
    )
    return (
        repartition_by_keys(partial_counts, num_tasks, "door_name", "instant")
        .groupBy(keys)
        .agg(F.sum("passages_nb").alias("passages_nb"))
    )
