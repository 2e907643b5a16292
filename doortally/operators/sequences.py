"""Order-dependent operators for potentially skewed keys.

A window over a hot key would sort all its rows in one task. These operators split each key into time
slices, process the slices in parallel, and run a second pass only on rows at slice boundaries.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, least, lit

from doortally.functions import ColumnLike
from doortally.functions.clock import HOUR, floor_to


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregations: Mapping[str, Column],
    slice_width: int = HOUR,
) -> DataFrame:
    """Group each key's events into sessions, from ``start`` to ``end``, with no gap above ``max_gap``.

    The input has one row per key and ``instant``; times are in microseconds. See
    :func:`merge_intervals` for ``aggregations``.
    """
    sliced = events.withColumn("slice", floor_to("instant", slice_width))
    slice_sessions = sessionize_slices(sliced, keys, max_gap, aggregations, slice_width)
    complete_sessions = slice_sessions.filter("NOT at_edge").drop("slice", "at_edge")
    return complete_sessions.unionByName(
        merge_intervals(slice_sessions.filter("at_edge"), keys, max_gap, aggregations)
    )


def sessionize_slices(
    events: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregations: Mapping[str, Column],
    slice_width: Column | int,
) -> DataFrame:
    """Build sessions within each ``slice``.

    Only sessions flagged ``at_edge``, at most two per key and slice, can extend into another slice.
    """
    intervals = events.withColumns({"start": col("instant"), "end": col("instant")})
    edge_distance = least(
        col("start") - col("slice"), col("slice") + slice_width - col("end")
    )
    return merge_intervals(
        intervals, ["slice", *keys], max_gap, aggregations
    ).withColumn("at_edge", edge_distance <= max_gap)


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Merge each key's disjoint intervals where one starts within ``max_gap`` of the previous ``end``.

    ``aggregations`` maps each additional column to its aggregate expression. An expression may use
    ``pause``, the gap since the previous interval.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    cumulative_window = window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregations.items()]
    return (
        intervals.withColumn("pause", col("start") - lag("end").over(window))
        .withColumn("session", count_if(col("pause") > max_gap).over(cumulative_window))
        .groupBy(*keys, "session")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *agg_exprs)
        .drop("session")
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnLike],
    value: Column,
    slicings: Sequence[Sequence[ColumnLike]],
) -> DataFrame:
    """Add ``previous``, the non-null ``value`` of the key's preceding row in ``order``.

    ``slicings`` lists increasingly coarse partitionings of that order into contiguous slices. Only the
    first and last rows of each slice advance to the next level, and then to a final pass over the whole key.
    """
    boundary_rows = df.withColumn("previous", lit(None))
    resolved_dfs = []
    for slice_keys in slicings:
        window = Window.partitionBy(*keys, *slice_keys).orderBy(*order)
        prev_value = lag(value).over(window)
        has_next = lead(lit(True)).over(window)
        flagged = boundary_rows.withColumns(
            {
                "previous": coalesce("previous", prev_value),
                "inside": prev_value.isNotNull() & has_next.isNotNull(),
            }
        )
        resolved_dfs.append(flagged.filter("inside").drop("inside"))
        boundary_rows = flagged.filter("NOT inside").drop("inside")
    prev_value = lag(value).over(Window.partitionBy(*keys).orderBy(*order))
    return reduce(
        DataFrame.unionByName,
        resolved_dfs,
        boundary_rows.withColumn("previous", coalesce("previous", prev_value)),
    )
