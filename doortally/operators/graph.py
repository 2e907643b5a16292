"""Connected components and set-overlap graphs."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    size,
    struct,
)

from doortally.operators.joins import join_dimension
from doortally.sources.scratch import LoopCheckpoint, materialize

BLOCK_SIZE = 1024


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Roots themselves get no row. Large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) alternate until the graph is a star forest, which takes
    a logarithmic number of steps even on long chains and never increases the edge count.
    """
    checkpoint = LoopCheckpoint()
    current_edges = checkpoint.replace(_normalize_edges(edges))
    while not _is_star_forest(current_edges):
        min_roots = _get_min_roots(current_edges).withColumnRenamed("node", "root")
        large_star = join_dimension(current_edges, min_roots, ["root"], "left")
        current_edges = checkpoint.replace(
            _normalize_edges(large_star.select("node", coalesce("least", "root")))
        )
        small_star = join_dimension(
            current_edges, _get_min_roots(current_edges), ["node"]
        )
        current_edges = checkpoint.replace(
            _normalize_edges(
                small_star.selectExpr("if(root = least, node, root)", "least")
            )
        )
    return current_edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    oriented = edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    return oriented.where("node != root").distinct()


def _get_min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    return (
        endpoints.groupBy("id")
        .agg(expr("bool_or(is_leaf) AND count(*) > 1 AS inner"))
        .where("inner")
        .isEmpty()
    )


def build_overlap_graph(
    calendars: DataFrame, min_overlap: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Connect nodes whose marks match on at least ``min_overlap`` days, without materializing every edge.

    Each ``node`` has a ``weight`` and ``marks``, an array of (day, mark) with at most one mark per day.
    Returns per node the ``linked_weight`` of its neighbours, itself included, and its ``component``.

    Consecutive nodes form blocks. Two blocks whose nodes all share enough marks are connected at block
    level, which handles most of a large group of near-duplicates. Other block pairs with marks in
    common are each compared as arrays in one task, which returns a sum and a spanning edge per node.
    So even a mark shared by a third of all nodes causes neither pairwise rows nor an oversized task.
    """
    nodes = calendars.withColumn("block", expr(f"node DIV {block_size}"))
    marks = nodes.select("node", "block", inline("marks"))
    block_pairs = materialize(_find_candidate_block_pairs(nodes, marks, min_overlap))
    is_fully_connected = col("held_by_all") >= min_overlap
    partial_results = materialize(
        _link_whole_blocks(nodes, block_pairs.where(is_fully_connected)).unionByName(
            _compare_blocks(
                nodes, marks, block_pairs.where(~is_fully_connected), min_overlap
            )
        )
    )
    weights = partial_results.groupBy("node").agg(
        F.sum("linked_weight").alias("linked_weight")
    )
    with_roots = weights.join(
        connected_components(partial_results.select("node", "joined_to")),
        "node",
        "left",
    )
    return with_roots.select(
        "node", "linked_weight", coalesce("root", "node").alias("component")
    )


def _find_candidate_block_pairs(
    nodes: DataFrame, marks: DataFrame, min_overlap: int
) -> DataFrame:
    """Pair each block with every ``other`` block, itself included, sharing enough marks to contain a neighbour."""
    blocks = nodes.groupBy("block").agg(
        count("*").alias("size"),
        F.min("node").alias("first"),
        F.sum("weight").alias("weight"),
    )
    mark_counts = materialize(
        marks.groupBy("block", "day", "mark").count().join(blocks, "block")
    )
    other_counts = mark_counts.select(
        "day",
        "mark",
        struct(*blocks.columns).alias("other"),
        col("count").alias("theirs"),
    )
    return (
        join_dimension(mark_counts, other_counts, ["day", "mark"])
        .groupBy("block", "first", "other")
        .agg(
            expr("count_if(count = size AND theirs = other.size) AS held_by_all"),
            collect_list(struct("day", "mark")).alias("shared"),
        )
        .where(size("shared") >= min_overlap)
    )


def _link_whole_blocks(nodes: DataFrame, block_pairs: DataFrame) -> DataFrame:
    block_weights = block_pairs.groupBy("block", "first").agg(
        F.sum("other.weight").alias("linked_weight")
    )
    members = nodes.join(block_weights, "block").selectExpr(
        "node", "linked_weight", "first AS joined_to"
    )
    return members.unionByName(
        block_pairs.selectExpr(
            "first AS node", "0 AS linked_weight", "other.first AS joined_to"
        )
    )


def _compare_blocks(
    nodes: DataFrame, marks: DataFrame, block_pairs: DataFrame, min_overlap: int
) -> DataFrame:
    """Compare the nodes of each block pair, replicating a node only to pairs that share one of its marks."""
    shared_marks = block_pairs.select(
        "block", col("other.block").alias("other"), inline("shared")
    )
    candidates = (
        shared_marks.hint("merge")
        .join(marks, ["block", "day", "mark"])
        .select("node", "other")
        .distinct()
    )
    tiles = candidates.join(nodes, "node").selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "node",
        "weight",
        "marks.day AS days",
        "marks.mark AS marks",
    )
    return tiles.groupBy("low", "high").applyInPandas(
        lambda tile: _compare_tile(tile, min_overlap),
        "node BIGINT, linked_weight BIGINT, joined_to BIGINT",
    )


def _compare_tile(tile: pd.DataFrame, min_overlap: int) -> pd.DataFrame:
    node_idx = np.repeat(np.arange(len(tile)), tile["days"].map(len))
    _, day_idx = np.unique(np.concatenate(tile["days"].to_list()), return_inverse=True)
    _, mark_codes = np.unique(
        np.concatenate(tile["marks"].to_list()), return_inverse=True
    )
    mark_matrix = np.zeros((day_idx.max() + 1, len(tile)), dtype=np.int32)
    mark_matrix[day_idx, node_idx] = mark_codes + 1

    low_idx = np.flatnonzero(tile["block"] == tile["low"])
    high_idx = np.flatnonzero(tile["block"] == tile["high"])
    overlap = np.zeros((len(low_idx), len(high_idx)), dtype=np.int32)
    for day_marks in mark_matrix:
        overlap += day_marks[low_idx, None] == np.where(
            day_marks[high_idx] > 0, day_marks[high_idx], -1
        )
    adjacency = np.zeros((len(tile), len(tile)), dtype=bool)
    adjacency[np.ix_(low_idx, high_idx)] = overlap >= min_overlap
    adjacency |= adjacency.T

    nodes = tile["node"].to_numpy()
    roots = nodes.copy()
    for members in _local_components(adjacency):
        roots[members] = nodes[members].min()
    return pd.DataFrame(
        {
            "node": nodes,
            "linked_weight": adjacency @ tile["weight"].to_numpy(),
            "joined_to": roots,
        }
    )


def _local_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a membership mask per component of an adjacency matrix, using breadth-first search."""
    unvisited = np.ones(len(adjacency), dtype=bool)
    while unvisited.any():
        members = frontier = np.arange(len(adjacency)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~members
            members = members | frontier
        unvisited &= ~members
        yield members
