"""Pack documents into training sequences with best-fit vector bin packing on tokens, documents and attention cost."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from doortally.llm.arrays import (
    chunk_batches,
    to_binary_column,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from doortally.llm.corpus import select_texts_with_id, repartition_if_small
from doortally.llm.tokenizing import BATCH_BYTES, END_ID, Encoder
from doortally.sources.scratch import materialize


@dataclass(frozen=True)
class PackingConfig:
    """Per-sequence capacity limits and the heuristic for choosing among the sequences that fit a piece.

    A piece of ``n`` token ids costs ``n`` tokens, one document and ``n * n`` attention. The attention limit
    defaults to the cost of one full-length piece. ``norm`` chooses the sequence left with the smallest
    weighted residual, and ``dot`` the one whose residual has the largest weighted dot product with
    the piece (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). Both normalise each resource
    by its capacity. Unused tokens have the highest default weight because they become padding.
    """

    tokens: int = 1024
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    rule: Literal["norm", "dot"] = "norm"

    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2], np.int64
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, int(self.limits()[2] ** 0.5))


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, longest: int = 1024, end_id: int = END_ID
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``longest`` tokens.

    The first piece holds the remainder and the others are full-length. Returns ``doc_id``, ``piece``,
    ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit integers). A null or empty text
    encodes to just ``end_id``. Rows with a null id are dropped, duplicate rows each produce their own
    pieces, and other columns are ignored.
    """
    split_batches = partial(
        _tokenize_and_split_batches,
        Encoder(docs.sparkSession, tokenizer_path, end_id),
        longest,
    )
    return repartition_if_small(select_texts_with_id(docs)).mapInArrow(
        split_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_sequences(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    pieces_per_shard: int = 16_384,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and a contiguous ``offset`` within it.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard``, each packed longest first with
    ties broken by id. Every shard reflects the corpus's length distribution and wastes less than one
    sequence to rounding. Existing ``sequence_id`` and ``offset`` columns are replaced and others pass through.
    Empty input returns no rows, and a piece too long for an empty sequence raises an error.
    """
    materialized_df = materialize(pieces.drop("sequence_id", "offset"))
    num_shards = materialized_df.count() // pieces_per_shard + 1
    sharded_df = materialized_df.withColumns(
        {
            "sequence_id": pmod(xxhash64("doc_id", "piece"), lit(num_shards)),
            "offset": lit(0).cast("long"),
        }
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_idx, offsets = pack_best_fit(shard["length"].to_numpy(), config)
        sequence_ids = sequence_idx * num_shards + shard["sequence_id"][0].as_py()
        passthrough = shard.drop_columns(["sequence_id", "offset"])
        return passthrough.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    return sharded_df.groupBy("sequence_id").applyInArrow(pack_shard, sharded_df.schema)


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    end_id: int = END_ID,
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``, in order."""
    assigned_df = assign_sequences(
        tokenize_and_split(docs, tokenizer_path, config.longest_piece, end_id), config
    )
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces in the given order and return the sequence index and offset of each."""
    if lengths.max(initial=0) > config.longest_piece:
        raise ValueError(
            f"no sequence holds a piece of more than {config.longest_piece} ids"
        )
    limits = config.limits()
    scale = np.array(config.weights) / limits.astype(float) ** 2
    demands = np.stack([lengths, np.ones_like(lengths), lengths**2], axis=1)
    residual = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_idx = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    num_sequences = 0
    for piece_idx, demand in enumerate(demands):
        candidates = np.flatnonzero(residual[0, :num_sequences] >= demand[0])
        remaining = residual[:, candidates] - demand[:, None]
        fits = (remaining >= 0).all(axis=0)
        if fits.any():
            cost = (
                scale @ np.square(remaining, dtype=float)
                if config.rule == "norm"
                else -(scale * demand) @ remaining
            )
            target = candidates[np.where(fits, cost, np.inf).argmin()]
        else:
            target = num_sequences
            num_sequences = num_sequences + 1
        sequence_idx[piece_idx], offsets[piece_idx] = (
            target,
            limits[0] - residual[0, target],
        )
        residual[:, target] -= demand
    return sequence_idx, offsets


def _tokenize_and_split_batches(
    encoder: Encoder, longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, BATCH_BYTES):
        token_ids, offsets = encoder.encode(chunk["text"])
        doc_lengths = np.diff(offsets)
        piece_counts = -(-doc_lengths // longest)
        doc_idx = offsets_to_row_indices(lengths_to_offsets(piece_counts))
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_lengths = np.where(
            piece_idx == 0, (doc_lengths[doc_idx] - 1) % longest + 1, longest
        )
        piece_offsets = lengths_to_offsets(piece_lengths)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_offsets[:-1] - offsets[doc_idx],
                "length": piece_lengths,
                "ids": to_binary_column(token_ids, piece_offsets),
            }
        )
