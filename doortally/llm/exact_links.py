"""Count exact similarity links within candidate groups of shingle sets, without emitting every pair.

A small group is compared as a single block. A large group is mostly near-duplicates of one text, so
a *core* of shingles common to most of its sets is computed first. Any two sets close enough to that
core are guaranteed to be similar, so links between these *inner* sets are counted with one sum. For
the remaining pairs, the group is split into blocks that are compared pairwise, and each block pair
yields a link count and one edge per set.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    concat,
    count_if,
    expr,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from doortally.llm.arrays import flatten_binary_column, iter_sorted_groups
from doortally.llm.shingles import label_components, count_shared_shingles
from doortally.operators.joins import join_dimension
from doortally.sources.scratch import materialize

_BLOCK_SHINGLES = 2**19
_CORE_SAMPLE_SIZE = 7
_BLOCK_PAIRS_PER_BATCH = 500


def find_exact_links(sets: DataFrame, threshold: float, block_sets: int) -> DataFrame:
    """Link similar sets in a materialized table (``id``, ``group``, ``copies``, ``size``, ``shingles``).

    Returns ``id``, ``linked`` and ``other``. Summing ``linked`` per set gives the total copies of all other
    sets similar to it. The edges to ``other`` have the same connected components as the full similarity graph.
    """
    block_counts = sets.groupBy("group").agg(
        _num_blocks(lit(True), block_sets).alias("blocks")
    )
    large_groups = materialize(block_counts.filter("blocks > 1").select("group"))
    single_block = join_dimension(
        sets, large_groups, ["group"], "left_anti"
    ).withColumns(dict.fromkeys(["block", "partner"], lit(0)))
    if large_groups.isEmpty():
        return _compare_block_pairs(single_block, threshold)

    flagged = materialize(
        _flag_near_core_sets(
            join_dimension(sets, large_groups, ["group"], "left_semi"), threshold
        )
    )
    is_inner = col("inner")
    group_stats = flagged.groupBy("group").agg(
        _num_blocks(~is_inner, block_sets).alias("outer_blocks"),
        _num_blocks(is_inner, block_sets).alias("inner_blocks"),
        F.sum(when(is_inner, col("copies"))).alias("inner_copies"),
        F.min(when(is_inner, col("id"))).alias("other"),
    )
    with_stats = join_dimension(flagged, materialize(group_stats), ["group"])
    multi_block = (
        with_stats.filter("outer_blocks > 0")
        .withColumn(
            "block", expr("pmod(xxhash64(id), if(inner, inner_blocks, outer_blocks))")
        )
        .withColumn("block", expr("block + if(inner, outer_blocks, 0)"))
        .withColumn(
            "partner",
            expr("explode(sequence(0, outer_blocks + if(inner, 0, inner_blocks) - 1))"),
        )
    )
    inner_links = with_stats.filter(is_inner).selectExpr(
        "id", "inner_copies - copies AS linked", "other"
    )
    return _compare_block_pairs(
        single_block.unionByName(multi_block.select(single_block.columns)), threshold
    ).unionByName(inner_links)


def _num_blocks(condition: Column, block_sets: int) -> Column:
    """Return an aggregate for the number of blocks needed by sets matching ``condition``, by count or total size."""
    num_shingles = F.sum(when(condition, col("size")).otherwise(0))
    return least(
        ceil(
            greatest(count_if(condition) / block_sets, num_shingles / _BLOCK_SHINGLES)
        ),
        count_if(condition),
    )


def _unpack_shingle_sets(column: pa.Array) -> list[np.ndarray]:
    shingles, offsets = flatten_binary_column(column, np.uint64)
    return np.split(shingles, offsets[1:-1])


def _flag_near_core_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Add an ``inner`` flag for sets close enough to their group's core to be guaranteed similar to each other.

    The intersection of two sets contains the core minus what either lacks, and their union is at most the
    core plus what either adds. They are therefore similar if each stays within half the slack allowed by
    the threshold. This holds for any core, so a majority vote over a small sample is sufficient.
    """

    @arrow_udf("binary")
    def select_majority_shingles(samples: pa.Array) -> pa.Array:
        frequencies = (
            np.unique(sample, return_counts=True)
            for sample in _unpack_shingle_sets(samples)
        )
        return pa.array(
            [
                shingles[2 * counts > _CORE_SAMPLE_SIZE].tobytes()
                for shingles, counts in frequencies
            ],
            pa.binary(),
        )

    @arrow_udf("boolean")
    def is_inner(shingles: pa.Array, cores: pa.Array) -> pa.Array:
        pairs = zip(_unpack_shingle_sets(shingles), _unpack_shingle_sets(cores))
        sizes = [
            (
                len(hashes),
                len(core),
                len(np.intersect1d(hashes, core, assume_unique=True)),
            )
            for hashes, core in pairs
        ]
        set_size, core_size, overlap = np.array(sizes).T
        return pa.array(
            core_size - overlap + threshold * (set_size - overlap)
            < (1 - threshold) * core_size / 2 - 1e-6
        )

    sample_exprs = [
        min_by("shingles", xxhash64("id", lit(seed)))
        for seed in range(_CORE_SAMPLE_SIZE)
    ]
    samples = sets.groupBy("group").agg(concat(*sample_exprs).alias("ballots"))
    cores = materialize(
        samples.select("group", select_majority_shingles("ballots").alias("core"))
    )
    return join_dimension(sets, cores, ["group"]).select(
        *sets.columns, is_inner("shingles", "core").alias("inner")
    )


def _compare_block_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    partition_keys = ["group", "low", "high"]
    return (
        sets.withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(*partition_keys, "block", "id", "copies", "shingles")
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "id")
        .mapInArrow(
            partial(_compare_block_pair_batches, threshold),
            "id long, linked long, other long",
        )
    )


def _compare_block_pair_batches(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results = (
        _compare_block_pair(sets, threshold)
        for sets in iter_sorted_groups(batches, "group", "low", "high")
    )
    while chunk := list(islice(results, _BLOCK_PAIRS_PER_BATCH)):
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*chunk)],
            ["id", "linked", "other"],
        )


def _compare_block_pair(
    sets: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = sets["id"].to_numpy()
    left, right = (
        np.flatnonzero(sets["block"].to_numpy() == sets[side].to_numpy())
        for side in ("low", "high")
    )
    shingles, offsets = flatten_binary_column(sets["shingles"], np.uint64)
    overlap = count_shared_shingles(shingles, offsets, left, right)
    sizes = np.diff(offsets)

    adjacency = np.zeros((len(ids), len(ids)), bool)
    adjacency[np.ix_(left, right)] = (
        overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)
    return (
        ids.copy(),
        np.einsum("ij,j", adjacency, sets["copies"].to_numpy()),
        ids[label_components(adjacency)],
    )
