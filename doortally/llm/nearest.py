"""Approximate nearest neighbours by Euclidean distance: a small-world graph per shard, with results merged."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from doortally.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from doortally.llm.hnsw import NO_NEIGHBOUR, Graph
from doortally.sources.scratch import materialize

_NODE_SCHEMA = "shard long, dimensions int, node int, vec_ids array<long>, vector array<double>, neighbours array<int>"
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index. ``nodes`` has one row per distinct vector in a shard, with its flat neighbour array."""

    nodes: DataFrame
    shards: int
    degree: int


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 8192,
    degree: int = 16,
    ef_construction: int = 64,
) -> VectorIndex:
    """Index the valid (``vec_id``, ``embedding``) rows, hash-partitioned by id into shards of about ``shard_rows``.

    A row is invalid if its id is null, or its vector is null, empty, zero or has a null or non-finite
    component. Duplicate vectors are partitioned like any other rows and share a node within a shard.
    Other columns are ignored, and empty input produces an empty index.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    num_shards = valid_df.count() // shard_rows + 1
    sharded_df = valid_df.withColumn("shard", pmod(xxhash64("vec_id"), lit(num_shards)))
    by_shard = sharded_df.repartitionByRange(num_shards, "shard").groupBy(
        "shard", "dimensions"
    )
    nodes_df = by_shard.applyInArrow(
        lambda shard: _build_shard(shard, degree, ef_construction), _NODE_SCHEMA
    )
    return VectorIndex(materialize(nodes_df), num_shards, degree)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    ef_search: int = 256,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each valid query's approximate top ``k`` neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the exact distance in double precision, and ties go to the smaller id. A query never
    matches its own id or a vector of a different dimension. Duplicate ids count once, at their minimum
    distance. Each shard is searched in blocks of about ``block_rows`` queries, so any number is supported.
    """
    queries_df = _filter_valid_embeddings(queries)
    num_blocks = queries_df.count() // block_rows + 1
    queries_df = queries_df.withColumn(
        "block", pmod(xxhash64("vec_id"), lit(num_blocks))
    )
    queries_df = queries_df.withColumn(
        "shard", explode(sequence(lit(0).cast("long"), lit(index.shards - 1)))
    )
    nodes_df = index.nodes.withColumn(
        "block", explode(sequence(lit(0).cast("long"), lit(num_blocks - 1)))
    )

    degree = index.degree
    group_keys = ("shard", "dimensions", "block")

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_shard(shard, query_block, degree, k, ef_search), _MATCH_SCHEMA
        )

    grouped = [
        df.repartition(2 * index.shards * num_blocks, *group_keys).groupBy(*group_keys)
        for df in (nodes_df, queries_df)
    ]
    matches_df = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    deduplicated_df = (
        matches_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    return deduplicated_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    df = embeddings.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        size(vector).alias("dimensions"),
    )
    is_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    return df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda component: component != 0)
    )


def _flatten_list_column(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return _flatten_list_column(table["vector"])[0].reshape(len(table), -1)


def _build_shard(shard: pa.Table, degree: int, ef_construction: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    vectors, first_rows, inverse = np.unique(
        _to_vector_matrix(shard), axis=0, return_index=True, return_inverse=True
    )
    insertion_order = mix64(ids[first_rows].view(np.uint64)).argsort(kind="stable")
    graph = Graph.build(vectors[insertion_order], degree, ef_construction)
    node_idx, ids = np.unique(
        np.stack([insertion_order.argsort()[inverse.ravel()], ids]), axis=1
    )

    nodes = shard.take(first_rows[insertion_order])
    return pa.table(
        {
            "shard": nodes["shard"],
            "dimensions": nodes["dimensions"],
            "node": np.arange(len(nodes), dtype=np.int32),
            "vec_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(node_idx)).astype(np.int32), ids.copy()
            ),
            "vector": nodes["vector"],
            "neighbours": pa.ListArray.from_arrays(
                graph.offsets.astype(np.int32), graph.neighbours
            ),
        }
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, degree: int, k: int, ef_search: int
) -> Iterator[pa.RecordBatch]:
    """Yield at most ``k`` matches per query, fetching one extra node and id to allow for a self-match."""
    if not len(shard) or not len(queries):
        return
    shard = shard.sort_by("node")
    graph = Graph(
        _to_vector_matrix(shard), *_flatten_list_column(shard["neighbours"]), degree
    )
    nodes, distances = graph.search(
        _to_vector_matrix(queries), max(k + 1, ef_search), ef_search
    )
    query_idx, candidate_idx = np.nonzero(
        (nodes != NO_NEIGHBOUR) & (distances <= distances[:, [k]])
    )

    ids, id_offsets = _flatten_list_column(shard["vec_ids"])
    id_counts = np.diff(id_offsets).clip(max=k + 1)[nodes[query_idx, candidate_idx]]
    match_ids = ids[
        concat_ranges(id_offsets[nodes[query_idx, candidate_idx]], id_counts)
    ]
    scores = distances[query_idx, candidate_idx].repeat(id_counts)
    query_idx = query_idx.repeat(id_counts)
    query_ids = queries["vec_id"].to_numpy()[query_idx]

    order = np.lexsort((match_ids, scores, query_idx))
    order = order[match_ids[order] != query_ids[order]]
    top_k = order[
        np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order]) < k
    ]
    yield pa.record_batch(
        [query_ids[top_k], match_ids[top_k], scores[top_k]], schema=_MATCH_SCHEMA
    )
