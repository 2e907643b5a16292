"""Store a corpus as grammar-compressed token ids, with support for full scans and random access.

A store is a directory with two Parquet tables. ``shards`` has a row per run of consecutive documents: their
``doc_ids`` and ``doc_lengths``, and the bit-packed Re-Pair grammar of their token ids. ``parts`` has a row per
shard file, with the range of token positions it covers. A shard's ``offset`` is relative to the start of its part.
Token ids are returned as binary values of little-endian unsigned 32-bit integers.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit
from pyspark.sql.pandas.types import from_arrow_schema

from doortally.llm.arrays import chunk_batches, to_binary_column, lengths_to_offsets
from doortally.llm.corpus import select_texts_with_id, compute_num_partitions
from doortally.llm.grammar import Grammar, compress, pack_bits, unpack_bits
from doortally.llm.tokenizing import BATCH_BYTES, END_ID, Encoder
from doortally.operators.joins import join_dimension

PARTITION_BYTES = 24 * 2**20

_PACKED_FIELDS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("part", "offset", "n_tokens", "terminals")}
    | {name: pa.list_(pa.int64()) for name in ("doc_ids", "doc_lengths")}
    | {name: pa.binary() for name in _PACKED_FIELDS}
)


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_bytes: int = BATCH_BYTES,
) -> None:
    """Tokenize the documents and write them to a new store in ascending ``doc_id`` order, each followed by ``end_id``.

    A shard covers about ``shard_bytes`` of text and never splits a document. A null or empty text
    encodes to just ``end_id``. Rows with a null id are dropped; rows with the same id are all stored,
    ordered by text. Other columns are ignored, and empty input produces an empty store. An existing
    store is never overwritten.
    """
    spark = docs.sparkSession
    texts_df = select_texts_with_id(docs)
    num_partitions = max(
        compute_num_partitions(texts_df, PARTITION_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = texts_df.repartitionByRange(
        num_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    build_shards = partial(
        _compress_partition, Encoder(spark, tokenizer_path, end_id), shard_bytes
    )
    sorted_df.mapInArrow(build_shards, from_arrow_schema(_SHARD_SCHEMA)).write.parquet(
        f"{path}/shards", compression="zstd"
    )

    part_sizes_df = (
        _read_shards(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    )
    cumulative_df = part_sizes_df.withColumn(
        "part_stop", F.sum("size").over(Window.orderBy("part"))
    )
    cumulative_df.selectExpr(
        "part", "part_stop - size AS part_start", "part_stop"
    ).write.parquet(f"{path}/parts")


def read_token_store(
    spark: SparkSession, path: str, start: int = 0, stop: int | None = None
) -> DataFrame:
    """Read the token ids at positions ``[start, stop)`` as ``doc_id``, ``start`` and ``ids``.

    Returns one row per document in the range, clipped to its bounds. Only overlapping files are read,
    and only overlapping grammar symbols are expanded.
    """
    stop = np.iinfo(np.int64).max if stop is None else stop
    parts_df = spark.read.schema("part long, part_start long, part_stop long").parquet(
        f"{path}/parts"
    )
    parts_df = parts_df.where((col("part_start") < stop) & (col("part_stop") > start))
    pruned_df = _read_shards(spark, path).where(
        col("part").between(*parts_df.agg(F.min("part"), F.max("part")).first())
    )
    shard_start = col("part_start") + col("offset")
    shards_df = join_dimension(pruned_df, parts_df, ["part"]).withColumn(
        "first", shard_start
    )
    overlapping_df = shards_df.where(
        greatest(shard_start, lit(start))
        < least(shard_start + col("n_tokens"), lit(stop))
    )
    return overlapping_df.mapInArrow(
        partial(_decompress_shards, start, stop), "doc_id long, start long, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _compress_partition(
    encoder: Encoder, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress a partition into shards. The part id is its first ``doc_id``, so order is stable across task retries."""
    part_id, offset = None, 0
    for chunk in chunk_batches(batches, shard_bytes):
        doc_ids = chunk["doc_id"].to_numpy()
        part_id = doc_ids[0] if part_id is None else part_id
        token_ids, doc_offsets = encoder.encode(chunk["text"])
        grammar = compress(token_ids)
        shard = {
            "part": part_id,
            "offset": offset,
            "n_tokens": len(token_ids),
            "terminals": grammar.terminals,
            "doc_ids": doc_ids,
            "doc_lengths": np.diff(doc_offsets),
        } | {name: pack_bits(getattr(grammar, name)) for name in _PACKED_FIELDS}
        yield pa.RecordBatch.from_pylist([shard], _SHARD_SCHEMA)
        offset += len(token_ids)


def _decompress_shards(
    start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (shard,) = batch.slice(row_idx, 1).to_pylist()
            grammar = Grammar(
                shard["terminals"],
                *(unpack_bits(shard[name]) for name in _PACKED_FIELDS),
            )
            bounds = (lengths_to_offsets(shard["doc_lengths"]) + shard["first"]).clip(
                start, stop
            )
            token_ids = grammar.expand(
                bounds[0] - shard["first"], bounds[-1] - shard["first"]
            )
            lengths = np.diff(bounds)
            is_in_range = lengths > 0
            yield pa.record_batch(
                {
                    "doc_id": np.array(shard["doc_ids"])[is_in_range],
                    "start": bounds[:-1][is_in_range],
                    "ids": to_binary_column(
                        token_ids, lengths_to_offsets(lengths[is_in_range])
                    ),
                }
            )
