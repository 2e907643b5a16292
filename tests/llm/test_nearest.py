import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from doortally.llm.hnsw import NO_NEIGHBOUR, Graph
from doortally.llm.nearest import build_index, nearest_neighbours
from tests.llm.corpora import corpus
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, query_ids):
    """Return recall@10, asserting that each query has ten ranked neighbours with correct distances."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in results if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(zip(scores, ids)) == sorted(
            set(zip(scores, ids))
        )
        assert scores == pytest.approx(distances[list(ids)], abs=1e-12)
        hits += len(set(ids) & set(distances.argsort(kind="stable")[:10].tolist()))
    return hits / (10 * len(query_ids))


def test_recall_across_shards_and_query_blocks_with_exact_and_near_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2400, 32))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 1e-4 * vectors[1::6]
    vectors_df = corpus(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = nearest_neighbours(
        build_index(vectors_df, shard_rows=900),
        vectors_df.filter("vec_id % 23 = 0"),
        block_rows=60,
    )
    assert (
        compute_recall(collect_sorted_rows(neighbours_df), vectors, range(0, 2400, 23))
        >= 0.95
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (20, [1.0, 0.0]),
        (22, [1.0, 1.0]),
        (22, [1.0, 1.0]),
        (21, [1.0, -1.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    vectors_df = corpus(
        spark,
        [*enumerate(invalid_vectors), *valid_rows, (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    assert collect_sorted_rows(
        nearest_neighbours(build_index(vectors_df), vectors_df)
    ) == [
        (20, 1, 21, 1.0),
        (20, 2, 22, 1.0),
        (21, 1, 20, 1.0),
        (21, 2, 22, 2.0),
        (22, 1, 20, 1.0),
        (22, 2, 21, 2.0),
    ]
    assert (
        collect_sorted_rows(
            nearest_neighbours(
                build_index(corpus(spark, [], VECTORS_SCHEMA)), vectors_df
            )
        )
        == []
    )


def test_hnsw_upper_layers_are_sparse_and_link_only_upper_layer_nodes():
    graph = Graph.build(
        np.random.default_rng(1).normal(size=(1000, 8)), degree=8, breadth=24
    )
    num_upper_nodes = np.count_nonzero(np.diff(graph.offsets) > 16)
    assert 60 < num_upper_nodes < 200
    for node in range(num_upper_nodes):
        upper_neighbours = graph.neighbours[
            graph.offsets[node] + 16 : graph.offsets[node + 1]
        ]
        assert (
            NO_NEIGHBOUR < upper_neighbours.max() < num_upper_nodes
            and node not in upper_neighbours
        )
