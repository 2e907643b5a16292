"""Helpers for reading and filtering a corpus while avoiding shuffles of the document text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, octet_length, struct

from doortally.operators.bloom import bloom_join
from doortally.sources.scratch import materialize
from doortally.sources.sizes import estimated_bytes

FILTER_SLOTS = 2**20
_MIN_BYTES_PER_CORE = 4 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Text data fills batches to the default limit, and several copies of each batch are held off-heap on the executor.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a corpus that is too small for its file splits to use every core. Larger ones are not shuffled."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(cores, "doc_id")
        if estimated_bytes(docs) < cores * _MIN_BYTES_PER_CORE
        else docs
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` from rows with a non-null id, replacing null text with an empty string."""
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    return texts.filter(col("doc_id").isNotNull())


def compute_num_partitions(texts: DataFrame, partition_bytes: int) -> int:
    """Return the number of partitions of size ``partition_bytes`` needed for the texts, at least one."""
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    return total_bytes // partition_bytes + 1


def bloom_prefilter(
    df: DataFrame, join_key: str, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Join ``df`` to a Bloom filter of ``keys_df[join_key]`` without shuffling ``df``.

    A semi join keeps every matching row plus a few false positives; an anti join keeps the definite
    non-matches. A left join adds ``filter_bits``, which is null for definite non-matches. The filter is
    broadcast and has at most ``FILTER_SLOTS`` rows of two numbers, regardless of the key count. Beyond
    roughly ten million keys, more false positives reach the exact join that must follow.
    """
    return bloom_join(df, join_key, keys_df, how, FILTER_SLOTS)


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Drop documents whose ``doc_id`` is in the materialized table ``excluded_ids``.

    Only documents that match the Bloom filter are shuffled.
    """
    ids = excluded_ids.select(col("doc_id").cast(docs.schema["doc_id"].dataType))
    false_positives = bloom_prefilter(docs, "doc_id", ids).join(
        ids, "doc_id", "left_anti"
    )
    return bloom_prefilter(docs, "doc_id", ids, "left_anti").unionByName(
        false_positives
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts first. Rows with a null id are dropped."""
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = materialize(
        docs_with_id.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs_with_id
    rows = bloom_prefilter(docs_with_id, "doc_id", duplicate_ids).select(
        "doc_id", "text", struct("*").alias("row")
    )
    deduplicated = rows.groupBy("doc_id").agg(
        min_by("row", coalesce("text", lit(""))).alias("row")
    )
    return bloom_prefilter(
        docs_with_id, "doc_id", duplicate_ids, "left_anti"
    ).unionByName(deduplicated.select("row.*"))
