"""Candidate generation using the chosen-path join (Christiani, Pagh and Sivertsen, "Scalable and Robust Set
Similarity Join", 2018).

Each run starts with all sets in one bucket. A bucket samples ``1 / threshold`` sketch positions on
average and splits into one child per token at those positions, so a pair at the threshold collides in
one child on average while dissimilar pairs are quickly separated. Small buckets are compared by brute
force. A large bucket is split further, unless its sets are so similar that splitting would not shrink it.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    substring,
    xxhash64,
)

from doortally.llm.arrays import flatten_binary_column, iter_sorted_groups
from doortally.llm.shingles import SKETCH_SIZE, label_components
from doortally.operators.joins import join_dimension
from doortally.sources.scratch import materialize

SPLITS_PER_SHUFFLE = 3

_EXPECTED_DEPTH = 9
_SAMPLED_PAIRS = 4
_SKETCH_FALSE_NEGATIVE_SHARE = 0.2
_EDGES_PER_BATCH = 50_000


class RecallModel:
    """Model the false negative probability of a pair exactly at the threshold, by number of shared sketch tokens."""

    def __init__(self, threshold: float, recall: float) -> None:
        shared_counts = np.arange(SKETCH_SIZE + 1)
        binomial_coeffs = np.array(
            [math.comb(SKETCH_SIZE, count) for count in shared_counts], float
        )
        self._weights = (
            binomial_coeffs
            * threshold**shared_counts
            * (1 - threshold) ** shared_counts[::-1]
        )
        self._branches = 1 / threshold
        self._allowed = 1 - recall
        self.min_shared = int(
            self._weights.cumsum().searchsorted(
                _SKETCH_FALSE_NEGATIVE_SHARE * self._allowed
            )
        )
        self._stays = np.where(
            shared_counts >= self.min_shared, shared_counts / SKETCH_SIZE, 0
        )
        self._missed = np.ones(len(shared_counts))

    def record(self, runs: int, depth: int) -> None:
        self._missed *= self._parted(depth) ** runs

    def runs_needed(self, depth: int) -> int:
        """Return the additional runs needed to reach the target recall, assuming at most ``depth`` splits."""
        extinction_prob, runs = self._parted(depth), 0
        while self._weights @ (self._missed * extinction_prob**runs) > self._allowed:
            runs += 1
        return runs

    def _parted(self, depth: int) -> np.ndarray:
        """Return the extinction probability of the branching process of buckets that contain both sets."""
        min_branches, extra_branch_prob = divmod(self._branches, 1)
        extinction_prob = np.zeros_like(self._stays)
        for _ in range(depth):
            child_prob = 1 - self._stays * (1 - extinction_prob)
            extinction_prob = child_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * child_prob
            )
        return extinction_prob


def find_candidate_edges(
    sets: DataFrame, threshold: float, recall: float, max_bucket_size: int
) -> DataFrame:
    """Return edges (``id``, ``other``) that connect each pair of similar sets with probability at least ``recall``.

    ``sets`` is a materialized table of ``id`` and ``sketch``. A bucket yields at most one edge per set
    rather than all pairs. Runs are repeated until the target recall is met at the depth actually reached.
    """
    model = RecallModel(threshold, recall)
    edges = []
    next_run = 0
    depth = _EXPECTED_DEPTH
    sketches = sets.select("id", "sketch")
    while runs := model.runs_needed(depth):
        roots = sketches.withColumn(
            "path", explode(sequence(lit(next_run), lit(next_run + runs - 1)))
        )
        small_buckets, dense_edges, depth = _split_recursively(
            roots, threshold, model.min_shared, max_bucket_size
        )
        edges += [dense_edges, _brute_force(small_buckets, sketches, model.min_shared)]
        model.record(runs, depth)
        next_run += runs
    return reduce(DataFrame.unionByName, edges)


def _split_recursively(
    members: DataFrame, threshold: float, min_shared: int, max_bucket_size: int
) -> tuple[DataFrame, DataFrame, int]:
    """Split buckets until small or dense. Return the small buckets' members, the dense buckets' edges and the depth."""
    small_buckets = []
    dense_edges = [members.select("id", col("id").alias("other")).limit(0)]
    depth = 0
    while True:
        for _ in range(SPLITS_PER_SHUFFLE):
            members = _split_buckets(members, threshold)
        depth += SPLITS_PER_SHUFFLE
        oversized = materialize(
            members.groupBy("path")
            .count()
            .filter(col("count") > max_bucket_size)
            .select("path")
        )
        small_buckets.append(
            join_dimension(
                members.select("path", "id"), oversized, ["path"], "left_anti"
            )
        )
        if oversized.isEmpty():
            return (
                reduce(DataFrame.unionByName, small_buckets),
                reduce(DataFrame.unionByName, dense_edges),
                depth,
            )
        members = materialize(join_dimension(members, oversized, ["path"], "left_semi"))
        members = join_dimension(
            members, materialize(_estimate_bucket_similarity(members)), ["path"]
        )
        is_dense = col("shared") >= min_shared
        dense_edges.append(members.filter(is_dense).select("id", "other"))
        members = members.filter(~is_dense)


def _sketch_token(sketch: Column | str, position: Column) -> Column:
    return substring(sketch, (2 * position + 1).cast("int"), 2)


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Split each bucket once. Sampling hashes the bucket's path, so all members agree without a shuffle."""
    num_branches = floor(1 / threshold + pmod(xxhash64("path"), lit(2**20)) / 2**20)
    position = pmod(xxhash64("path", "branch"), lit(SKETCH_SIZE))
    exploded = members.select(
        "id", "sketch", "path", explode(sequence(lit(1), num_branches)).alias("branch")
    )
    return exploded.select(
        "id",
        "sketch",
        xxhash64("path", "branch", _sketch_token("sketch", position)).alias("path"),
    )


def _estimate_bucket_similarity(members: DataFrame) -> DataFrame:
    """Return each bucket's minimum id and the mean number of tokens shared by a few randomly sampled pairs."""
    samples = [
        min_by("sketch", xxhash64("path", "id", lit(seed)))
        for seed in range(2 * _SAMPLED_PAIRS)
    ]
    sampled_pairs = members.groupBy("path").agg(
        F.min("id").alias("other"),
        concat(*samples[::2]).alias("left"),
        concat(*samples[1::2]).alias("right"),
    )
    positions = sequence(lit(0), lit(_SAMPLED_PAIRS * SKETCH_SIZE - 1))
    matches = F.filter(
        positions,
        lambda position: _sketch_token("left", position)
        == _sketch_token("right", position),
    )
    return sampled_pairs.select(
        "path", "other", (size(matches) / _SAMPLED_PAIRS).alias("shared")
    )


def _brute_force(members: DataFrame, sketches: DataFrame, min_shared: int) -> DataFrame:
    """Compare all pairs of sketches within each bucket.

    Runs produce many identical buckets, so buckets are deduplicated before the sketches are joined.
    """
    buckets = (
        members.repartition("path")
        .groupBy("path")
        .agg(sort_array(collect_list("id")).alias("ids"))
    )
    distinct_buckets = (
        buckets.filter(size("ids") > 1).distinct().withColumn("bucket", xxhash64("ids"))
    )
    with_sketches = distinct_buckets.select("bucket", explode("ids").alias("id")).join(
        sketches, "id"
    )
    sorted_members = with_sketches.repartition("bucket").sortWithinPartitions(
        "bucket", "id"
    )
    return sorted_members.mapInArrow(
        partial(_compare_sketches, min_shared), "id long, other long"
    )


def _compare_sketches(
    min_shared: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T.copy()),
            ["id", "other"],
        )

    edges = set()
    for bucket in iter_sorted_groups(batches, "bucket"):
        ids = bucket["id"].to_numpy()
        tokens = flatten_binary_column(bucket["sketch"], np.uint16)[0].reshape(
            len(bucket), -1
        )
        root_ids = ids[
            label_components(
                (tokens[:, None] == tokens).sum(axis=2, dtype=np.uint8) >= min_shared
            )
        ]
        edges.update(
            zip(ids[ids != root_ids].tolist(), root_ids[ids != root_ids].tolist())
        )
        if len(edges) >= _EDGES_PER_BATCH:
            yield to_record_batch(edges)
            edges = set()
    yield to_record_batch(edges)
