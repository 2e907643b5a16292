"""Fuzzy-match names within an edit distance of two, using equi-joins instead of a cross join.

Two edits affect at most two of a name's non-overlapping trigrams, so one of its three rarest trigrams
occurs in any match, at nearly the same position. The cost is linear in the length of the name.

When even the rarest n-grams are common, as with many short names that follow one pattern, names are joined
on deletion variants instead: two strings within two edits become equal when at most two characters
are deleted from each (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007).
Both strategies are exact, and the one that produces fewer rows is chosen for each name length. Names
that match the catalog after normalizing case and surrounding whitespace skip both.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    inline,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    split,
    struct,
    translate,
    xxhash64,
)

from doortally.operators.joins import join_dimension, salted_join
from doortally.operators.layout import repartition_by_keys, estimate_num_tasks
from doortally.sources.scratch import materialize

MAX_EDITS = 2
NGRAM_SIZE = 3
_NGRAM_KEYS = ["chunk", "place"]
_DELETION_VARIANT_KEYS = ["form", "check"]


def find_closest_names(
    input_names: DataFrame, catalog: DataFrame, name_column: str
) -> DataFrame:
    """Add the closest catalog name as ``suggestion``, and its edit ``distance``, to distinct input names.

    Comparison ignores surrounding spaces and tabs and the case of A-Z. Ties go to the first name in
    code point order. Both columns are null if no name is within two edits.
    """
    queries = _index_names(input_names, name_column)
    targets = _index_names(
        catalog.select(name_column).orderBy(name_column), name_column
    )
    target_names = targets.selectExpr(
        "id AS target", f"{name_column} AS suggestion", "text AS target_text"
    )
    unique_targets = targets.groupBy("text").agg(F.min("id").alias("target"))
    search_plan = materialize(
        _plan_searches(queries.join(targets, "text", "anti"), targets)
    )
    ngram_queries = search_plan.filter("by_chunks")
    deletion_queries = search_plan.filter("NOT by_chunks")
    candidate_ids = (
        queries.join(unique_targets, "text")
        .select("id", "target")
        .union(_find_candidates_by_deletions(deletion_queries, targets))
    )
    candidates = join_dimension(
        materialize(candidate_ids), target_names, ["target"]
    ).join(queries.select("id", "text"), "id")
    candidates = candidates.unionByName(
        _find_candidates_by_ngrams(ngram_queries, targets, target_names)
    )
    best_matches = (
        candidates.withColumn("distance", levenshtein("text", "target_text", MAX_EDITS))
        .filter(col("distance") >= 0)
        .groupBy("id")
        .agg(F.min(struct("distance", "suggestion")).alias("best"))
    )
    return queries.join(best_matches, "id", "left").select(
        *input_names.columns, "best.suggestion", "best.distance"
    )


def _index_names(names: DataFrame, name_column: str) -> DataFrame:
    """Materialize the names with normalized ``text``, its ``length``, and an ``id`` that increases in row order."""
    normalized = translate(
        btrim(name_column, lit(" \t")), string.ascii_uppercase, string.ascii_lowercase
    )
    columns = {
        "text": normalized,
        "length": length(normalized),
        "id": monotonically_increasing_id(),
    }
    return materialize(names.withColumns(columns))


def _explode_edit_range(df: DataFrame, column: str) -> DataFrame:
    """Explode a length or position column to every value within ``MAX_EDITS`` of the original."""
    return df.withColumn(
        column, explode(sequence(col(column) - MAX_EDITS, col(column) + MAX_EDITS))
    )


def _hash_ngrams(names: DataFrame, step: int) -> DataFrame:
    """Hash the n-gram of ``NGRAM_SIZE`` characters at every ``step``-th position."""
    tokenized = names.filter(col("length") >= NGRAM_SIZE).select(
        "id", "length", split("text", "").alias("letters")
    )
    positions = tokenized.withColumn(
        "place", explode(sequence(lit(0), col("length") - NGRAM_SIZE, lit(step)))
    )
    ngram_hash = xxhash64(
        *(get("letters", col("place") + offset) for offset in range(NGRAM_SIZE))
    )
    return positions.select("id", "length", "place", ngram_hash.alias("chunk"))


def _plan_searches(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each query's ``rarest`` n-grams and ``by_chunks``, which selects the n-gram strategy.

    Only queries whose length is within ``MAX_EDITS`` of a target's length are kept.
    """
    ngram_counts = _explode_edit_range(
        _hash_ngrams(targets, 1).groupBy("chunk", "place").count(), "place"
    )
    ngram_counts = materialize(
        ngram_counts.groupBy("chunk", "place").agg(F.sum("count").alias("holders"))
    )
    query_ngrams = join_dimension(
        _hash_ngrams(queries, NGRAM_SIZE), ngram_counts, ["chunk", "place"], "left"
    ).fillna(0, ["holders"])
    rarest = F.slice(
        sort_array(collect_list(struct("holders", "chunk", "place"))), 1, MAX_EDITS + 1
    )
    probes = query_ngrams.groupBy("id").agg(rarest.alias("rarest"))
    queries_with_probes = queries.select("id", "text", "length").join(
        probes, "id", "left"
    )

    # Null for names with too few n-grams.
    ngram_cost = sum(get("rarest.holders", rank) for rank in range(MAX_EDITS + 1))
    target_counts = (
        _explode_edit_range(targets.select("length"), "length")
        .groupBy("length")
        .agg(count("*").alias("targets"))
    )
    length_stats = queries_with_probes.groupBy("length").agg(
        F.sum(ngram_cost).alias("chunk_rows"), count("*").alias("names")
    )
    strategy_expr = "coalesce(chunk_rows <= (names + targets) * pow(length, 2) / 2, false) AS by_chunks"
    return join_dimension(
        queries_with_probes,
        materialize(
            length_stats.join(target_counts, "length").selectExpr(
                "length", strategy_expr
            )
        ),
        ["length"],
    )


def _find_candidates_by_ngrams(
    queries: DataFrame, targets: DataFrame, target_names: DataFrame
) -> DataFrame:
    """Return the candidate pairs that share a rare n-gram.

    Pairs include both strings, so they can be compared without being materialized or shuffled.
    """
    probes = _explode_edit_range(
        queries.select("id", "text", "length", inline("rarest")).filter("holders > 0"),
        "place",
    )
    postings = _hash_ngrams(targets, 1).toDF(
        "target", "target_length", "place", "chunk"
    )
    matched_postings = join_dimension(
        postings, probes.select(_NGRAM_KEYS).distinct(), _NGRAM_KEYS, "semi"
    )
    candidates = salted_join(
        materialize(matched_postings.join(target_names, "target")), probes, _NGRAM_KEYS
    )
    return candidates.filter(
        F.abs(col("length") - col("target_length")) <= MAX_EDITS
    ).select("id", "text", *target_names.columns)


def _find_candidates_by_deletions(queries: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the distinct id pairs that share a deletion variant. The task count scales with the variant count."""
    eligible_targets = targets.join(
        _explode_edit_range(queries.select("length").distinct(), "length"),
        "length",
        "semi",
    )
    lengths = queries.select("length").union(eligible_targets.select("length"))
    num_tasks = estimate_num_tasks(
        lengths.selectExpr("sum(length * (length + 1L) div 2 + 1)").first()[0] or 0
    )
    query_variants, target_variants = (
        repartition_by_keys(
            _hash_deletion_variants(names), num_tasks, *_DELETION_VARIANT_KEYS
        )
        for names in (queries, eligible_targets)
    )
    # Targets that yield the same variant from the same deletion positions are equidistant from any query
    # matched through it. Only the lowest id can win the tie, so join fan-out does not grow with the catalog.
    index = target_variants.groupBy(*_DELETION_VARIANT_KEYS, "i", "j").agg(
        F.min("id").alias("target")
    )
    return (
        query_variants.join(index.hint("merge"), _DELETION_VARIANT_KEYS)
        .select("id", "target")
        .distinct()
    )


def _hash_deletion_variants(names: DataFrame) -> DataFrame:
    """Hash each string with the characters at positions ``i`` and ``j`` deleted. Position 0 deletes nothing."""
    variant = expr(
        "concat(substr(text, 1, i - 1), substr(text, i + 1, j - i - 1), substr(text, j + 1))"
    )
    return (
        names.select("id", "text", expr("explode(sequence(0, length)) AS j"))
        .repartition(names.sparkSession.sparkContext.defaultParallelism, "id", "j")
        .withColumn("i", expr("explode(sequence(0, greatest(j - 1, 0)))"))
        .select(
            "id",
            "i",
            "j",
            xxhash64(variant).alias("form"),
            F.hash(variant).alias("check"),
        )
    )
