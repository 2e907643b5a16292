"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

Exact duplicates are collapsed into one shingle set first. The chosen-path join then assigns the sets to
candidate groups, within which similarity is verified exactly. No step emits all pairs of a group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from doortally.llm.arrays import (
    chunk_batches,
    to_binary_column,
    lengths_to_offsets,
    sorted_distinct,
)
from doortally.llm.chosen_path import find_candidate_edges
from doortally.llm.corpus import (
    select_texts_with_id,
    configure_arrow_batch_size,
    bloom_prefilter,
    repartition_if_small,
)
from doortally.llm.exact_links import find_exact_links
from doortally.llm.shingles import (
    compute_content_digests,
    shingle_hashes,
    minhash_sketches,
)
from doortally.operators.graph import connected_components
from doortally.operators.joins import join_dimension
from doortally.sources.scratch import materialize


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.999,
    bucket_limit: int = 256,
    block_sets: int = 1024,
) -> DataFrame:
    """Return each document's cluster (``class_id``) and number of near-duplicates (``n_links``).

    Documents are linked if their similarity is at least ``threshold``. A cluster is a connected component
    of the links, identified by its minimum ``doc_id``. There are no false positives, and a link exactly
    at the threshold is found with probability at least ``recall``.

    A text of fewer than ``width`` words is a single shingle. Texts without words are linked only if
    identical, with null treated as empty. Rows without an id are dropped, and rows with the same id are
    deduplicated to one text, chosen by its digest. Other columns are ignored. Empty input gives empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    configure_arrow_batch_size(docs.sparkSession)
    texts = repartition_if_small(select_texts_with_id(docs))
    sketches = texts.mapInArrow(
        partial(_sketch_batches, width),
        "doc_id long, content binary, size long, sketch binary",
    )
    signature = struct("content", "size", "sketch")
    doc_signatures = materialize(
        sketches.groupBy("doc_id")
        .agg(F.min(signature).alias("set"))
        .select("doc_id", "set.*")
    )
    sets = materialize(
        doc_signatures.groupBy("content", "size", "sketch").agg(
            F.min("doc_id").alias("id"), count("*").alias("copies")
        )
    )

    components = connected_components(
        find_candidate_edges(sets, threshold, recall, bucket_limit)
    )
    candidate_groups = components.toDF("id", "group").union(
        components.select("root", "root").distinct()
    )
    candidate_sets = _with_shingles(
        materialize(sets.drop("sketch").join(candidate_groups, "id")), texts, width
    )
    links = materialize(
        find_exact_links(materialize(candidate_sets), threshold, block_sets)
    )

    link_counts = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    roots = connected_components(links.select("id", "other")).toDF("id", "root")
    clusters = (
        sets.join(link_counts, "id", "left")
        .join(roots, "id", "left")
        .selectExpr(
            "content",
            "coalesce(root, id) AS class_id",
            "copies - 1 + coalesce(linked, 0) AS n_links",
        )
    )
    doc_clusters = join_dimension(
        doc_signatures.select("doc_id", "content"),
        materialize(clusters.filter("n_links > 0")),
        ["content"],
        "left",
    )
    return doc_clusters.selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )


def _matrix_to_binary_column(matrix: np.ndarray) -> pa.Array:
    return to_binary_column(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _sketch_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        shingles, offsets = shingle_hashes(chunk["text"], width)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "content": _matrix_to_binary_column(
                    compute_content_digests(shingles, offsets)
                ),
                "size": np.diff(offsets),
                "sketch": _matrix_to_binary_column(minhash_sketches(shingles, offsets)),
            }
        )


def _compute_shingle_sets(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        shingles, offsets = shingle_hashes(chunk["text"], width)
        shingle_sets = [
            sorted_distinct(hashes) for hashes in np.split(shingles, offsets[1:-1])
        ]
        packed_sets = to_binary_column(
            np.concatenate(shingle_sets),
            lengths_to_offsets(list(map(len, shingle_sets))),
        )
        digests = _matrix_to_binary_column(compute_content_digests(shingles, offsets))
        yield pa.record_batch(
            {"id": chunk["id"], "content": digests, "shingles": packed_sets}
        )


def _with_shingles(sets: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Rescan the texts to add sorted, distinct ``shingles`` to ``sets``. A Bloom filter avoids shuffling other texts."""
    filtered_texts = bloom_prefilter(
        texts.withColumnRenamed("doc_id", "id"), "id", sets
    )
    shingle_sets = filtered_texts.mapInArrow(
        partial(_compute_shingle_sets, width),
        "id long, content binary, shingles binary",
    )
    return (
        shingle_sets.dropDuplicates(["id", "content"])
        .join(sets, ["id", "content"])
        .drop("content")
    )
