"""Pipeline from raw documents to packed training sequences. Part of the ``doortally.llm`` subpackage.

Each stage takes a session, the previous stage's output and the input table directory. All stages except
the last preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, struct

from doortally.llm.corpus import (
    deduplicate_by_id,
    read_table,
    repartition_if_small,
    exclude_documents,
)
from doortally.llm.decontamination import find_contamination
from doortally.llm.jobs import PACKING_TOKENIZER
from doortally.llm.language import fit_language_model, identify_language
from doortally.llm.near_duplicates import cluster_near_duplicates
from doortally.llm.packing import tokenize_and_split, assign_sequences
from doortally.llm.secret_scan import redact_secrets
from doortally.llm.tokenizing import resolve_tokenizer_path
from doortally.sources.scratch import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the ``lang`` labels and drop the documents it rejects.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a row from training.
    """
    nested_docs = repartition_if_small(docs).select(
        "text", struct("*").alias("document")
    )
    return (
        identify_language(nested_docs, fit_language_model(docs))
        .filter("NOT rejected")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster of exact and near duplicates.

    Rows with a null id are dropped. Rows are first deduplicated by id, keeping the text that sorts first.
    """
    unique_docs = deduplicate_by_id(docs)
    duplicate_ids = (
        cluster_near_duplicates(unique_docs)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    return exclude_documents(unique_docs, materialize(duplicate_ids))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with the ``benchmark`` table. Texts without words are kept."""
    contamination = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(
        docs, materialize(contamination.filter("n_hit > 0").select("doc_id"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No rows are dropped, and null text stays null."""
    redacted = redact_secrets(docs)
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split the documents, then pack the pieces into sequences of 1,024 tokens.

    To reconstruct a sequence, concatenate the ``ids`` of the rows with its ``sequence_id``, ordered by ``offset``.
    """
    pieces = tokenize_and_split(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return assign_sequences(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
