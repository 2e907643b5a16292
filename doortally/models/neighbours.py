"""Approximate nearest neighbours for every row of a DataFrame with ``id`` and ``vector`` columns.

Uses NN-Descent: the k-NN graph is initialized from random groups, then refined by comparing each row's
neighbours with one another, since a neighbour's neighbour is likely to be a neighbour (Dong, Charikar and
Li, "Efficient k-nearest neighbor graph construction for generic similarity measures", 2011). No model is
fitted, every group is small, and each iteration compares a fixed number of pairs per row.

Recall is estimated after each iteration against an exact search for a sample of probe rows. When rows differ
mostly by noise, refinement stalls below the target recall and falls back to a blockwise exact search of all rows.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
)

from doortally.operators.joins import join_dimension
from doortally.sources.scratch import LoopCheckpoint, materialize

EXTRA_NEIGHBOURS = 15
TILE_ROWS = 256
PROBE_ROWS = 1000
BLOCK_ROWS = 8192

_EDGE_SCHEMA = "id BIGINT, neighbour BIGINT, distance DOUBLE"


def nearest_neighbours(
    points: DataFrame, k: int, recall: float, seed: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return ``k`` neighbours per ``id``, as rank (``place``), ``neighbour`` and exact Euclidean ``distance``.

    The search stops when recall on the probe rows, minus three standard errors, reaches ``recall``.
    If it stalls first, or ``recall`` is 1, the result is exact. Ties are broken by the smaller id.
    """
    # Only the first k + 1 duplicates of a vector can be selected, and they serve as neighbours for the rest.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = materialize(
        points.withColumn("copy_no", duplicate_rank)
        .filter(col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    duplicate_groups = (
        candidates.groupBy("vector")
        .agg(collect_list("id").alias("ids"))
        .filter(size("ids") > k)
    )
    excess_duplicates = join_dimension(
        points, materialize(duplicate_groups), ["vector"]
    ).filter(~array_contains("ids", col("id")))
    duplicate_edges = excess_duplicates.select(
        "id", explode("ids").alias("neighbour"), lit(0.0).alias("distance")
    )
    edges = _run_nn_descent(candidates, k, recall, seed, tile_rows).select(
        duplicate_edges.columns
    )
    return _top_k(edges.union(duplicate_edges), k).select(
        "id", "place", "neighbour", "distance"
    )


def _run_nn_descent(
    points: DataFrame, k: int, recall: float, seed: int, tile_rows: int
) -> DataFrame:
    if recall >= 1:
        return exact_knn(points, points, k)
    max_neighbours = k + EXTRA_NEIGHBOURS
    num_tiles = points.count() // tile_rows + 1
    # Use two independent hash partitionings, so that the groups of one connect those of the other.
    group_ids = [
        pmod(xxhash64("id", lit(seed), lit(salt)), lit(num_tiles)) + salt * num_tiles
        for salt in (0, 1)
    ]
    groups = points.withColumn("reach", lit(np.inf)).withColumn(
        "group", explode(array(*group_ids))
    )
    graph_checkpoint = LoopCheckpoint()
    bounds_checkpoint = LoopCheckpoint()
    graph = graph_checkpoint.replace(
        _top_k(compare_groups(groups, max_neighbours).distinct(), max_neighbours)
    )
    if num_tiles == 1:
        return graph
    probes = materialize(
        points.orderBy(xxhash64(lit(seed), "id"), "id").limit(PROBE_ROWS)
    )
    probe_radii = materialize(
        exact_knn(probes, points, k)
        .groupBy("id")
        .agg(F.max("distance").alias("radius"))
    )
    for iteration in count():
        distance_bound = when(
            F.count("*") == max_neighbours, F.max("distance")
        ).otherwise(np.inf)
        points_with_bounds = bounds_checkpoint.replace(
            points.join(graph.groupBy("id").agg(distance_bound.alias("reach")), "id")
        )
        candidate_edges = compare_groups(
            join_dimension(
                _sample_candidate_groups(graph, max_neighbours, seed + iteration),
                points_with_bounds,
                ["id"],
            ),
            max_neighbours,
        )
        grouped_edges = graph.unionByName(
            candidate_edges, allowMissingColumns=True
        ).groupBy("id", "neighbour")
        merged_edges = grouped_edges.agg(
            F.min("distance").alias("distance"), F.count("place").alias("old")
        )
        graph = graph_checkpoint.replace(_top_k(merged_edges, max_neighbours))
        top_k_edges = graph.filter(col("place") <= k)
        if _recall_lower_bound(top_k_edges, probe_radii) >= recall:
            return graph
        has_stalled = top_k_edges.agg(avg("old")).first()[0] >= recall
        if has_stalled:
            return exact_knn(points, points, k)
        graph = graph.drop("old")


def _recall_lower_bound(top_k_edges: DataFrame, probe_radii: DataFrame) -> float:
    """Return mean probe recall (the fraction of neighbours within the true ``radius``) minus three standard errors."""
    hit = (col("distance") <= col("radius")).cast("int")
    probe_recalls = (
        join_dimension(top_k_edges, probe_radii, ["id"])
        .groupBy("id")
        .agg(avg(hit).alias("share"))
    )
    return probe_recalls.selectExpr(
        "avg(share) - 3 * sqrt(var_pop(share) / count(*))"
    ).first()[0]


def exact_knn(
    queries: DataFrame, points: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's exact ``k`` nearest neighbours, excluding itself.

    Each unit of work compares one block of queries with one block of points.
    """

    def assign_block_pairs(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> DataFrame:
        bucketed = df.select(
            "id",
            "vector",
            pmod(F.hash("id"), lit(block_counts[block_col])).alias(block_col),
        )
        replicated = bucketed.withColumn(
            other_block_col,
            explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
        )
        return replicated.withColumn("asks", lit(block_col == "query_block"))

    def search_block_pair(block_pair: pa.Table) -> pa.Table:
        is_query = block_pair["asks"].to_numpy()
        ids = block_pair["id"].to_numpy()
        vectors = _to_vector_matrix(block_pair)
        centred = vectors - vectors.mean(axis=0)
        point_idx = np.flatnonzero(~is_query)
        sq_norms = np.square(centred).sum(axis=1)
        point_matrix = centred[point_idx].T
        edge_batches = [(ids[:0], ids[:0], sq_norms[:0])]
        for tile in (
            np.array_split(np.flatnonzero(is_query), is_query.sum() // TILE_ROWS + 1)
            if len(point_idx)
            else []
        ):
            # Dot products rank quickly but have rounding error, so compute exact distances
            # for every candidate up to the cutoff plus a tolerance.
            approx_scores = sq_norms[point_idx] - 2 * centred[tile] @ point_matrix
            kth = min(k, len(point_idx) - 1)
            src, dst = np.nonzero(
                approx_scores
                <= np.partition(approx_scores, kth)[:, [kth]] + 1e-10 * sq_norms.max()
            )
            src, dst = tile[src], point_idx[dst]
            edge_batches.append(
                (
                    ids[src],
                    ids[dst],
                    np.linalg.norm(vectors[dst] - vectors[src], axis=1),
                )
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*edge_batches)],
            ["id", "neighbour", "distance"],
        )

    block_counts = {
        "query_block": queries.count() // block_rows + 1,
        "point_block": points.count() // block_rows + 1,
    }
    members = assign_block_pairs(queries, "query_block", "point_block").unionByName(
        assign_block_pairs(points, "point_block", "query_block")
    )
    return _top_k(
        _repartition_and_group(members, *block_counts)
        .applyInArrow(search_block_pair, _EDGE_SCHEMA)
        .filter("id != neighbour"),
        k,
    )


def _sample_candidate_groups(graph: DataFrame, kept: int, seed: int) -> DataFrame:
    """Build each row's candidate ``group``: itself, its neighbours and up to ``kept`` reverse neighbours.

    Reverse neighbours are resampled on each iteration.
    """
    random_rank = row_number().over(
        Window.partitionBy("neighbour").orderBy(xxhash64("id", "neighbour", lit(seed)))
    )
    reverse_neighbours = (
        graph.withColumn("lot", random_rank)
        .filter(col("lot") <= kept)
        .selectExpr("neighbour AS group", "id")
    )
    return reverse_neighbours.union(
        graph.select("id", explode(array("id", "neighbour")))
    ).distinct()


def compare_groups(members: DataFrame, kept: int) -> DataFrame:
    """Return up to ``kept`` nearest neighbours of each member within its ``group``, at distances below its ``reach``."""

    def search_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        ids = group["id"].to_numpy()
        distance_bounds = group["reach"].to_numpy()
        vectors = _to_vector_matrix(group)
        distances = np.array(
            [np.linalg.norm(vectors - vector, axis=1) for vector in vectors]
        )
        np.fill_diagonal(distances, np.inf)
        ranks = distances.argsort(axis=1, kind="stable").argsort(axis=1)
        src, dst = np.nonzero((ranks < kept) & (distances < distance_bounds[:, None]))
        return pa.table(
            {"id": ids[src], "neighbour": ids[dst], "distance": distances[src, dst]}
        )

    return _repartition_and_group(members, "group").applyInArrow(
        search_group, _EDGE_SCHEMA
    )


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _repartition_and_group(members: DataFrame, *keys: str) -> GroupedData:
    # The groups are small but compute-heavy, so set the partition count to stop AQE coalescing them into one task.
    spark = members.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return members.repartition(num_partitions, *keys).groupBy(*keys)


def _top_k(edges: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    return edges.withColumn("place", rank).filter(col("place") <= k)
