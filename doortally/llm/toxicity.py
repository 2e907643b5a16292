"""Score toxicity with two interpolated Kneser-Ney bigram models, one for toxic and one for ordinary text.

Each class discounts its own bigram counts and backs off to its own continuation counts (the number of
distinct word pairs ending in a symbol). These back off in turn to the pooled counts of both classes, so
the estimate for an expression that is rare in one class draws on the whole corpus.

A word gets its own symbol if its document frequency differs clearly between the classes. Otherwise it
falls back to its longest discriminative stem, and finally to a default symbol. Within a symbol, each
class estimates word probabilities from its own discounted counts, backing off further to the pooled
counts the less significant the difference is. Rare words therefore contribute, but with less weight.

Word pairs are deduplicated within each document, so repeating a phrase adds no evidence.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_set,
    count_if,
    desc,
    exp,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from doortally.llm.arrays import (
    ODD_MULTIPLIER,
    chunk_batches,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    sorted_distinct,
    chunk_texts,
)
from doortally.llm.corpus import (
    select_texts_with_id,
    configure_arrow_batch_size,
    bloom_prefilter,
    repartition_if_small,
)
from doortally.llm.words import Words
from doortally.operators.joins import join_dimension
from doortally.sources.scratch import materialize

STEM_BYTES = (4, 5, 7)
PRIOR_WORDS = 50

_DEFAULT_SYMBOL = 0
_WILDCARD_SYMBOL = 2**31 - 1
_CLASSES = ("ordinary", "toxic")
_ROW_BITS = 16
_COUNT_CHUNK_BYTES = 4 * 2**20
_LOG_FACTOR_EXPR = "ln(toxic / ordinary) AS total"
_TEXT_DIGEST_EXPR = "unhex(md5(coalesce(text, '')))"


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted bigram models for both classes, with their calibration.

    Symbol ``i + 1`` is the word or stem hash ``units[i]``; ``further_units`` maps overflow hashes to symbols.
    A probability is a product of ``factors``, a table with a ``key`` and one column per class, where missing
    keys default to 1. :func:`_factor_keys` returns the keys for a bigram, encoded as ``context << 32 | symbol``.
    A word's bitwise-inverted hash is the key for its probability within its symbol, relative to the pooled one.
    ``head`` holds the most frequently used factors, and ``whole`` is true if it covers the entire table.
    ``slope`` and ``intercept`` convert the per-word log ratio to log odds.
    """

    units: np.ndarray
    further_units: DataFrame | None
    factors: DataFrame
    head: pa.Table
    whole: bool
    slope: float = 1.0
    intercept: float = 0.0

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the probability of each symbol given its context, for both classes."""
        keys = _factor_keys(bigrams)
        keys_df = self.factors.sparkSession.createDataFrame(pa.table({"key": keys}))
        matched = (
            self.factors.join(keys_df, "key", "left_semi").toArrow().sort_by("key")
        )
        factors = np.ones((len(keys), 2))
        found_idx, table_idx = _lookup_sorted(matched["key"].to_numpy(), keys)
        factors[found_idx] = np.stack(
            [matched[name].to_numpy() for name in _CLASSES], axis=1
        )[table_idx]
        return factors.reshape(3, -1, 2).prod(axis=0)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the ``text`` and ``toxic`` flag of each document with a non-null label; any non-zero label means toxic."""
    labels_by_doc = labels.filter(col("toxic").isNotNull()).groupBy(
        col("doc_id").cast("long").alias("doc_id")
    )
    flags = labels_by_doc.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    return bloom_prefilter(
        repartition_if_small(select_texts_with_id(docs)), "doc_id", flags
    ).join(flags.hint("shuffle_hash"), "doc_id")


def fit_toxicity_model(
    examples: DataFrame,
    discount: float = 0.75,
    min_g_statistic: float = 15.0,
    min_odds_ratio: float = 3.0,
    max_symbols: int = 2**18,
    max_bigrams: int = 2**20,
) -> ToxicityModel:
    """Fit the model in Spark on all rows of ``examples`` (``text``, ``toxic``) and calibrate it on the same rows.

    A word or stem becomes a symbol if its odds of appearing in a document differ between the classes by a
    factor of at least ``min_odds_ratio``, with a G statistic of at least ``min_g_statistic`` (15 is about
    p = 0.0001). Words below either threshold are smoothed according to the shortfall. All counts stay in
    Spark tables. At most ``max_symbols`` symbols and ``max_bigrams`` bigram and word factors are broadcast
    and the rest are joined, so neither limit affects scores. Rows with a null label are ignored. Scores
    are all near 0 if there are no toxic rows, and near 1 if there are only toxic rows.
    """
    configure_arrow_batch_size(examples.sparkSession)
    labelled = examples.select("text", col("toxic").cast("boolean")).filter(
        col("toxic").isNotNull()
    )
    materialized = materialize(labelled)
    class_sizes = materialized.agg(count_if(~col("toxic")), count_if("toxic")).first()
    units, overflow_units = _select_discriminative_units(
        materialized, class_sizes, min_g_statistic, min_odds_ratio, max_symbols
    )
    train_df = _with_overflow_units(materialized, overflow_units)
    n_symbols = len(units) + 1
    if overflow_units is not None:
        train_df = materialize(train_df)
        n_symbols = n_symbols + overflow_units.count()
    pairs = train_df.mapInArrow(
        partial(_emit_bigrams, units), "key long, toxic boolean, pair long"
    )
    word_factors = _word_factors(
        train_df, units, class_sizes, discount, min_g_statistic, min_odds_ratio
    )
    factors = materialize(
        _bigram_factors(pairs, n_symbols, discount).unionByName(word_factors)
    )
    head = (
        factors.orderBy(desc("uses"), "key")
        .limit(max_bigrams)
        .selectExpr("key", _LOG_FACTOR_EXPR)
        .toArrow()
    )
    model = ToxicityModel(
        units,
        overflow_units,
        factors,
        head.sort_by("key"),
        len(head) == factors.count(),
    )
    ratios = _with_log_ratio(train_df, model).select(
        F.round("log_ratio", 3).alias("ratio"), "toxic"
    )
    histogram = (
        ratios.groupBy("ratio")
        .agg(count_if("toxic"), F.count("*"))
        .orderBy("ratio")
        .collect()
    )
    slope, intercept = _fit_platt_scaling(*np.array(histogram, float).reshape(-1, 3).T)
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``log_ratio`` and ``score``, the probability that ``text`` is toxic.

    Null texts and texts without words have a log ratio of 0. All rows are kept, including duplicates and
    rows without an id, and other columns pass through.
    """
    configure_arrow_batch_size(docs.sparkSession)
    with_ratios = _with_log_ratio(
        _with_overflow_units(docs, model.further_units), model
    )
    return with_ratios.withColumn(
        "score", 1 / (1 + exp(-model.intercept - model.slope * col("log_ratio")))
    )


def _with_log_ratio(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the toxic minus ordinary log-likelihood per word, smoothing short texts with ``PRIOR_WORDS`` neutral words."""
    head = (
        model.units,
        model.head["key"].to_numpy(),
        model.head["total"].to_numpy(),
        model.whole,
    )
    head_broadcast = docs.sparkSession.sparkContext.broadcast(head)

    @arrow_udf("total double, length long, rest array<long>")
    def sum_head(texts: pa.Array, overflow_units: pa.Array) -> pa.Array:
        chunks = chunk_batches(
            [pa.record_batch({"text": texts, "_further": overflow_units})]
        )
        return pa.concat_arrays(
            [_sum_head_log_factors(chunk, *head_broadcast.value) for chunk in chunks]
        )

    head_sum = sum_head("text", "_further")
    if model.whole:
        return docs.withColumn(
            "log_ratio", head_sum["total"] / (head_sum["length"] + PRIOR_WORDS)
        ).drop("_further")
    keyed = docs.withColumn("_digest", expr(_TEXT_DIGEST_EXPR))
    partial_sums = materialize(
        keyed.select("_digest", head_sum.alias("it"))
        .select("_digest", "it.*")
        .dropDuplicates(["_digest"])
    )
    tail_factors = join_dimension(
        partial_sums.select("_digest", explode("rest").alias("key")),
        model.factors,
        ["key"],
    )
    terms = partial_sums.drop("rest").unionByName(
        tail_factors.selectExpr("_digest", _LOG_FACTOR_EXPR), allowMissingColumns=True
    )
    ratios = terms.groupBy("_digest").agg(
        (F.sum("total") / (F.sum("length") + PRIOR_WORDS)).alias("log_ratio")
    )
    return keyed.drop("log_ratio", "_further").join(ratios, "_digest").drop("_digest")


def _sum_head_log_factors(
    chunk: pa.RecordBatch,
    units: np.ndarray,
    head_keys: np.ndarray,
    log_factors: np.ndarray,
    is_complete: bool,
) -> pa.Array:
    """Return each text's sum of head log factors, its pair count, and the keys that still need a lookup."""
    row_idx, bigrams, _, word_hashes = _extract_bigrams(chunk, units)
    keys = (
        np.concatenate([_factor_keys(bigrams), ~word_hashes]).reshape(4, -1).T.ravel()
    )
    key_row_idx = row_idx.repeat(4)
    encoded_keys = pa.array(keys).dictionary_encode()
    found_idx, table_idx = _lookup_sorted(head_keys, encoded_keys.dictionary.to_numpy())
    terms = np.full(len(encoded_keys.dictionary), 0.0 if is_complete else np.nan)
    terms[found_idx] = log_factors[table_idx]
    terms = terms[encoded_keys.indices.to_numpy()]
    misses = np.flatnonzero(np.isnan(terms))
    terms[misses] = 0
    tail_keys = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(key_row_idx[misses], minlength=len(chunk))),
        keys[misses],
    )
    totals = np.bincount(key_row_idx, terms, len(chunk)).astype(float)
    lengths = np.bincount(row_idx, minlength=len(chunk))
    return pa.StructArray.from_arrays(
        [totals, lengths, tail_keys], ["total", "length", "rest"]
    )


def _with_overflow_units(
    docs: DataFrame, overflow_units: DataFrame | None
) -> DataFrame:
    """Add ``_further``, the flattened (hash, symbol) pairs of the text's units that are not broadcast."""
    if overflow_units is None:
        return docs.withColumn("_further", lit(None).cast("array<long>"))

    @arrow_udf("array<long>")
    def extract_units(texts: pa.Array) -> pa.Array:
        unit_lists = []
        for words in map(Words.of, chunk_texts(texts)):
            units = np.stack(list(_hash_stems_and_words(words, words.hashes())), axis=1)
            unit_lists.append(
                pa.ListArray.from_arrays(words.offsets * units.shape[1], units.ravel())
            )
        return pa.concat_arrays(unit_lists)

    keyed = docs.withColumn("_digest", expr(_TEXT_DIGEST_EXPR))
    doc_units = keyed.select(
        "_digest", explode(array_distinct(extract_units("text"))).alias("key")
    )
    matched = join_dimension(
        bloom_prefilter(doc_units, "key", overflow_units), overflow_units, ["key"]
    ).groupBy("_digest")
    overflow_by_digest = matched.agg(
        flatten(collect_set(array("key", "symbol"))).alias("_further")
    )
    return keyed.join(overflow_by_digest, "_digest", "left").drop("_digest")


def _factor_keys(bigrams: np.ndarray) -> np.ndarray:
    """Return the bigram, context backoff and symbol continuation factor keys, concatenated in that order."""
    return np.concatenate(
        [bigrams, bigrams | _WILDCARD_SYMBOL, bigrams | _WILDCARD_SYMBOL << 32]
    )


def _lookup_sorted(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search a sorted table and return the indices of the matches in ``keys`` and in ``table``."""
    table_idx = table.searchsorted(keys)
    in_bounds = np.flatnonzero(table_idx < len(table))
    found_idx = in_bounds[table[table_idx[in_bounds]] == keys[in_bounds]]
    return found_idx, table_idx[found_idx]


def _hash_stems_and_words(words: Words, hashes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield non-negative 47-bit hashes of the stems, shortest first, and then of the full words."""
    for size in STEM_BYTES:
        yield (words.stem_hashes(size) >> (_ROW_BITS + 1)).view(np.int64)
    yield (hashes >> (_ROW_BITS + 1)).view(np.int64)


def _extract_bigrams(
    chunk: pa.RecordBatch, units: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row index, symbol bigram, pair hash and last word's hash for each distinct word pair in a text.

    The first word of each text has ``_DEFAULT_SYMBOL`` as its context.
    """
    overflow_units = np.unique(
        chunk["_further"].flatten().to_numpy().reshape(-1, 2), axis=0
    )
    units, symbol_ids = np.append(units, overflow_units[:, 0]), np.append(
        np.arange(len(units)) + 1, overflow_units[:, 1]
    )
    words = Words.of(chunk["text"])
    hashes = words.hashes()
    row_idx = offsets_to_row_indices(words.offsets)
    symbols = np.full(len(hashes), _DEFAULT_SYMBOL)
    prefilter = np.zeros(2**22, bool)
    prefilter[units % len(prefilter)] = True
    for unit_hashes in _hash_stems_and_words(words, hashes):
        candidates = np.flatnonzero(prefilter[unit_hashes & (len(prefilter) - 1)])
        found_idx, table_idx = _lookup_sorted(units, unit_hashes[candidates])
        symbols[candidates[found_idx]] = symbol_ids[table_idx]

    contexts = np.roll(symbols, 1)
    prev_hashes = np.roll(hashes, 1)
    text_starts = run_offsets(row_idx)[:-1]
    contexts[text_starts], prev_hashes[text_starts] = _DEFAULT_SYMBOL, 0
    hashes = mix64(prev_hashes * ODD_MULTIPLIER + hashes)
    dedup_keys = hashes + row_idx.view(np.uint64)
    order = dedup_keys.argsort()
    first_idx = np.sort(np.minimum.reduceat(order, run_offsets(dedup_keys[order])[:-1]))
    return (
        row_idx[first_idx],
        contexts[first_idx] << 32 | symbols[first_idx],
        hashes[first_idx].view(np.int64),
        unit_hashes[first_idx],
    )


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    max_rows = 2**_ROW_BITS
    sliced_batches = (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )
    for chunk in chunk_batches(sliced_batches, _COUNT_CHUNK_BYTES):
        words, toxic = Words.of(chunk["text"]), chunk["toxic"].to_numpy(
            zero_copy_only=False
        )
        row_idx = offsets_to_row_indices(words.offsets)
        postings = [
            sorted_distinct(hashes << _ROW_BITS | row_idx)
            for hashes in _hash_stems_and_words(words, words.hashes())
        ]
        postings = sorted_distinct(np.concatenate(postings))
        runs = run_offsets(postings >> _ROW_BITS)
        toxic_counts = np.add.reduceat(
            toxic[postings & (max_rows - 1)], runs[:-1], dtype=np.int64
        )
        yield pa.record_batch(
            [
                postings[runs[:-1]] >> _ROW_BITS,
                np.diff(runs) - toxic_counts,
                toxic_counts,
            ],
            ["key", *_CLASSES],
        )


def _emit_bigrams(
    units: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        row_idx, bigrams, pair_hashes, _ = _extract_bigrams(chunk, units)
        yield pa.record_batch(
            {"key": bigrams, "toxic": chunk["toxic"].take(row_idx), "pair": pair_hashes}
        )


def _count_words(
    units: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, _COUNT_CHUNK_BYTES):
        row_idx, bigrams, _, word_hashes = _extract_bigrams(chunk, units)
        keys, word_idx = np.unique(word_hashes, return_inverse=True)
        symbols = np.empty_like(keys)
        toxic = chunk["toxic"].to_numpy(zero_copy_only=False)
        symbols[word_idx] = bigrams & _WILDCARD_SYMBOL
        occurrences = word_idx << 32 | row_idx
        columns = {"key": ~keys, "symbol": symbols}
        for suffix, postings in (
            ("", occurrences),
            ("_texts", sorted_distinct(occurrences)),
        ):
            for label, name in enumerate(_CLASSES):
                columns[name + suffix] = np.bincount(
                    postings[toxic[postings & _WILDCARD_SYMBOL] == label] >> 32,
                    minlength=len(keys),
                )
        yield pa.record_batch(columns)


def _per_class_exprs(*templates: str) -> list[Column]:
    """Expand each SQL template for both classes, substituting the class name for ``{c}``."""
    return [
        expr(template.format(c=name)) for template in templates for name in _CLASSES
    ]


def _association_stats(
    doc_counts: list[Column], class_sizes: Row
) -> tuple[Column, Column]:
    """Return a term's G statistic and absolute log odds ratio, given its document count in each class."""
    absent_counts = [size - count for size, count in zip(class_sizes, doc_counts)]

    def log_likelihood(ordinary: Column, toxic: Column) -> Column:
        terms = (
            when(count > 0, count * log(count / (ordinary + toxic))).otherwise(0)
            for count in (ordinary, toxic)
        )
        return sum(terms)

    g_statistic = 2 * (
        log_likelihood(*doc_counts)
        + log_likelihood(*absent_counts)
        - log_likelihood(*map(lit, class_sizes))
    )
    odds_ratio = (
        (doc_counts[1] + 0.5)
        / (absent_counts[1] + 0.5)
        * (absent_counts[0] + 0.5)
        / (doc_counts[0] + 0.5)
    )
    return g_statistic, F.abs(log(odds_ratio))


def _select_discriminative_units(
    examples: DataFrame,
    class_sizes: Row,
    min_g_statistic: float,
    min_odds_ratio: float,
    max_symbols: int,
) -> tuple[np.ndarray, DataFrame | None]:
    """Select class-dependent words and stems. Return the smallest hashes, sorted, and an overflow table or None."""
    counts = examples.mapInArrow(
        _count_documents, "key long, ordinary long, toxic long"
    )
    g_statistic, log_odds_ratio = _association_stats(
        _per_class_exprs("{c}"), class_sizes
    )
    # Also require a minimum effect size: in a large corpus even a slight difference, e.g. from duplicates, is significant.
    is_discriminative = (g_statistic >= min_g_statistic) & (
        log_odds_ratio >= log(lit(min_odds_ratio))
    )
    keys = materialize(
        counts.groupBy("key")
        .agg(*_per_class_exprs("sum({c}) AS {c}"))
        .filter(is_discriminative)
        .select("key")
    )
    units = np.sort(keys.orderBy("key").limit(max_symbols).toArrow()["key"].to_numpy())
    if len(units) == keys.count():
        return units, None
    overflow_rdd = (
        keys.filter(col("key") > int(units.max(initial=-1)))
        .orderBy("key")
        .rdd.zipWithIndex()
    )
    overflow_df = overflow_rdd.toDF("unit struct<key: long>, number long")
    return units, materialize(
        overflow_df.select("unit.key", (col("number") + len(units) + 1).alias("symbol"))
    )


def _word_factors(
    examples: DataFrame,
    units: np.ndarray,
    class_sizes: Row,
    discount: float,
    min_g_statistic: float,
    min_odds_ratio: float,
) -> DataFrame:
    """Compute per-class word factors from confidence-weighted discounted counts.

    The remainder of a word's count is redistributed according to its symbol's class proportions.
    """
    schema = "key long, symbol long, ordinary long, toxic long, ordinary_texts long, toxic_texts long"
    grouped = examples.mapInArrow(partial(_count_words, units), schema).groupBy(
        "key", "symbol"
    )
    counts = materialize(
        grouped.agg(*_per_class_exprs("sum({c}) AS {c}", "sum({c}_texts) AS {c}_texts"))
    )
    shares = counts.groupBy("symbol").agg(
        *_per_class_exprs(
            "(sum({c}) + 0.5D) / (sum(ordinary + toxic) + 1) AS {c}_share"
        )
    )
    g_statistic, log_odds_ratio = _association_stats(
        _per_class_exprs("{c}_texts"), class_sizes
    )
    effect_weight = least(
        lit(1.0), try_divide(log_odds_ratio, log(lit(max(min_odds_ratio, 1.0))))
    )
    confidence = effect_weight / (1 + exp((min_g_statistic - g_statistic) / 2))
    discounted = {
        name: confidence * greatest(col(name) - discount, lit(0)) for name in _CLASSES
    }
    smoothed = (
        join_dimension(counts, materialize(shares), ["symbol"])
        .withColumns(discounted | {"uses": expr("ordinary + toxic")})
        .select(
            "key",
            "symbol",
            "uses",
            *_per_class_exprs("{c} + (uses - ordinary - toxic) * {c}_share AS {c}"),
        )
    )
    totals = materialize(
        smoothed.groupBy("symbol").agg(
            *_per_class_exprs("sum({c}) / sum(uses) AS {c}_share")
        )
    )
    return join_dimension(smoothed, totals, ["symbol"]).select(
        "key", "uses", *_per_class_exprs("{c} / uses / {c}_share AS {c}")
    )


def _bigram_factors(pairs: DataFrame, n_symbols: int, discount: float) -> DataFrame:
    """Compute context backoff weights, symbol continuation probabilities, and each bigram's multiplier on their product."""
    counts = pairs.groupBy("key").agg(
        count_if(~col("toxic")).alias("ordinary"), count_if("toxic").alias("toxic")
    )
    join_keys = {
        "context": col("key").bitwiseOR(_WILDCARD_SYMBOL),
        "ending": col("key").bitwiseOR(_WILDCARD_SYMBOL << 32),
    }
    counts = _apply_discount(materialize(counts), discount).withColumns(join_keys)
    agg_exprs = _per_class_exprs(
        "greatest(sum({c}), 1) AS {c}_total",
        "1 - sum({c}_kept) / greatest(sum({c}), 1) AS {c}_backoff",
    )
    contexts = materialize(
        counts.groupBy("context").agg(F.sum("uses").alias("uses"), *agg_exprs)
    )
    continuations = materialize(_continuation_probabilities(pairs, n_symbols, discount))
    bigrams = join_dimension(
        join_dimension(counts, contexts.drop("uses"), ["context"]),
        continuations.drop("uses"),
        ["ending"],
        like=counts,
    )
    return (
        bigrams.select(
            "key",
            "uses",
            *_per_class_exprs(
                "1 + {c}_kept / {c}_total / ({c}_backoff * {c}_lower) AS {c}"
            ),
        )
        .union(contexts.select("context", "uses", *_per_class_exprs("{c}_backoff")))
        .union(continuations.select("ending", "uses", *_per_class_exprs("{c}_lower")))
    )


def _apply_discount(counts: DataFrame, discount: float) -> DataFrame:
    discounted = {
        f"{name}_kept": greatest(col(name) - discount, lit(0)) for name in _CLASSES
    }
    return counts.withColumns(discounted | {"uses": expr("ordinary + toxic")})


def _continuation_probabilities(
    pairs: DataFrame, n_symbols: int, discount: float
) -> DataFrame:
    """Compute each class's lower-order distribution, counting distinct pairs with HyperLogLog to avoid shuffling them."""
    grouped = pairs.groupBy(
        col("key").bitwiseAND(_WILDCARD_SYMBOL).alias("id"), "toxic"
    )
    observed = grouped.agg(approx_count_distinct("pair").alias("ends"))
    all_symbols = observed.unionByName(
        pairs.sparkSession.range(n_symbols), allowMissingColumns=True
    ).groupBy("id")
    counts = all_symbols.agg(
        expr("sum(if(NOT toxic, ends, 0)) AS ordinary"),
        expr("sum(if(toxic, ends, 0)) AS toxic"),
    )
    counts = _apply_discount(materialize(counts), discount)
    totals_df = counts.agg(
        F.sum("uses").alias("uses"),
        *_per_class_exprs("greatest(sum({c}), 1) AS {c}", "sum({c}_kept) AS {c}_kept"),
    )
    totals = totals_df.first()
    pooled_prob = (col("uses") + 1) / (totals["uses"] + n_symbols)
    lower_order = {
        f"{name}_lower": (
            col(f"{name}_kept") + pooled_prob * (totals[name] - totals[f"{name}_kept"])
        )
        / totals[name]
        for name in _CLASSES
    }
    return counts.withColumns(
        lower_order | {"ending": col("id").bitwiseOR(_WILDCARD_SYMBOL << 32)}
    ).select("ending", "uses", *lower_order)


def _fit_platt_scaling(
    ratios: np.ndarray, toxic_counts: np.ndarray, total_counts: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression to a histogram using Platt's smoothed targets and damped Newton steps."""
    positives = toxic_counts.sum()
    negatives = (total_counts - toxic_counts).sum()
    if not positives or not negatives:
        return 0.0, 20.0 if positives else -20.0
    targets = toxic_counts * (positives + 1) / (positives + 2) + (
        total_counts - toxic_counts
    ) / (negatives + 2)
    features = np.stack([ratios, np.ones_like(ratios)], axis=1)

    def loss(weights: np.ndarray) -> float:
        return (
            total_counts @ np.logaddexp(0, features @ weights)
            - targets @ features @ weights
        )

    weights = np.zeros(2)
    while True:
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        hessian = features.T * (
            total_counts * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - total_counts * probs))
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(weights) - loss(next_weights) < 1e-9:
            return float(weights[0]), float(weights[1])
        weights = next_weights
