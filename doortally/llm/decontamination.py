"""Find benchmark passages in a corpus with a prefix-filtered set join, using only built-in Spark functions.

Each window of a benchmark item is a set of positional shingles. With shingles sorted by ascending
corpus frequency, any match on ``m`` of a window's ``n`` shingles must include one of the first
``n - m + 1``. Only that prefix is joined to the corpus, so common phrases do not generate candidates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    md5,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from doortally.llm.corpus import (
    select_texts_with_id,
    bloom_prefilter,
    repartition_if_small,
)
from doortally.llm.words import split_words
from doortally.operators.joins import join_dimension
from doortally.sources.scratch import materialize


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Report, per document, the words that match a window of a benchmark item (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or all words of a shorter item. It matches where
    a document has at least a ``containment`` fraction of its shingles at the same relative positions;
    1 requires an exact match. Returns ``doc_id``, ``n_words``, ``n_hit`` (number of matched words),
    ``spans`` (their maximal runs, as 0-based word positions, end exclusive) and the sorted ``item_ids``.

    Null and empty texts have no words, so they never match. An item without an id counts towards matches
    but is not listed, and a duplicate item is listed once. Documents without an id are dropped, and rows
    with the same id are aggregated. Other columns are ignored. With an empty benchmark every
    document is clean.
    """
    item_windows = materialize(_extract_item_windows(benchmark, window))
    window_shingles = _window_shingles(
        item_windows.select("window_words").distinct(), shingle, containment
    )
    probes = materialize(
        _probe_corpus(select_texts_with_id(docs), window_shingles, window, shingle)
    )
    shingle_hits = probes.filter(col("context").isNotNull())
    candidates = join_dimension(
        shingle_hits,
        materialize(_select_prefix_shingles(window_shingles, shingle_hits)),
        ["token"],
    )
    matches = materialize(_verify_candidates(candidates))

    matched_positions = matches.groupBy("doc_id").agg(
        expr(
            "sort_array(array_distinct(flatten(collect_list(sequence(start, end - 1))))) AS hit"
        )
    )
    item_lookup = item_windows.select(_window_id(), "item_id")
    item_matches = join_dimension(
        matches.select("doc_id", "window_id").distinct(),
        item_lookup,
        ["window_id"],
        like=matches,
    )
    items_by_doc = item_matches.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return (
        probes.groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"))
        .join(matched_positions, "doc_id", "left")
        .join(items_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("n_words").cast("long"),
            coalesce(array_size("hit"), lit(0)).cast("long").alias("n_hit"),
            coalesce(_positions_to_spans(col("hit")), array()).alias("spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def _window_id() -> Column:
    return unhex(md5(array_join("window_words", " "))).alias("window_id")


def _extract_item_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    items = benchmark.select("item_id", split_words("text").alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - window_size + 1, lit(1)))
    exploded = items.withColumn("start", explode(starts))
    return exploded.select(
        "item_id", F.slice("words", col("start"), window_size).alias("window_words")
    ).distinct()


def _shingle_hash(words_col: str, position: Column, shingle_size: int) -> Column:
    """Hash ``width`` words starting at ``position``. Only very short items have a width below ``shingle_size``."""
    return xxhash64(
        *(
            when(col("width") > i, get(words_col, position + i))
            for i in range(shingle_size)
        )
    )


def _window_shingles(
    windows: DataFrame, shingle_size: int, containment: float
) -> DataFrame:
    num_shingles = size("window_words") - col("width") + 1
    return (
        windows.withColumn("width", least(size("window_words"), lit(shingle_size)))
        .withColumn(
            "spare",
            num_shingles
            - greatest(ceil(F.round(num_shingles * containment, 9)), lit(1)),
        )
        .withColumn("offset", explode(sequence(lit(0), num_shingles - 1)))
        .withColumn("token", _shingle_hash("window_words", col("offset"), shingle_size))
    )


def _probe_corpus(
    texts: DataFrame, window_shingles: DataFrame, window_size: int, shingle_size: int
) -> DataFrame:
    """Scan the texts once and return the shingles that pass the benchmark's Bloom filter, with surrounding words.

    A document's first row is always kept to record its length, but has a ``context`` only if it passes the filter.
    """
    widths = sorted(
        row.width for row in window_shingles.select("width").distinct().collect()
    ) or [shingle_size]
    position, width = col("place"), col("width")
    shingles = (
        repartition_if_small(texts)
        .select("doc_id", split_words("text").alias("words"))
        .select(
            "*",
            size("words").alias("n_words"),
            posexplode_outer("words").alias("place", "word"),
        )
        .withColumn("width", explode(lit(widths)))
        .withColumn("token", _shingle_hash("words", position, shingle_size))
    )
    is_hit = col("filter_bits").isNotNull() & (position + width <= col("n_words"))
    margin = when(width == shingle_size, window_size - shingle_size).otherwise(0)
    context_start = greatest(position - margin, lit(0))
    context = when(
        is_hit,
        F.slice("words", context_start + 1, position + width + margin - context_start),
    )
    return (
        bloom_prefilter(shingles, "token", window_shingles, "left")
        .filter(is_hit | (coalesce(position, lit(0)) == 0))
        .select(
            "doc_id",
            "n_words",
            "place",
            "token",
            context_start.alias("context_start"),
            context.alias("context"),
        )
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, shingle_hits: DataFrame
) -> DataFrame:
    """Select each window's ``spare + 1`` rarest shingles, then drop those absent from the corpus, which cannot match."""
    with_counts = join_dimension(
        window_shingles,
        materialize(shingle_hits.groupBy("token").count()),
        ["token"],
        "left",
    )
    rarest_first = Window.partitionBy("window_words").orderBy(
        asc_nulls_first("count"), "token", "offset"
    )
    ranked = with_counts.withColumn("rarity", row_number().over(rarest_first))
    return ranked.filter("rarity <= spare + 1 AND count > 0").drop("rarity", "count")


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Align each window on its shared shingle, check that it is within the document bounds, and compare the words."""
    length = size("window_words")
    start = col("place") - col("offset")
    width = col("width")
    in_bounds = candidates.filter(
        (length <= col("n_words")) & start.between(0, col("n_words") - length)
    )
    shift = start - col("context_start")
    mismatches = F.filter(
        sequence(lit(1), length - width + 1),
        lambda i: F.slice("context", greatest(i + shift, lit(1)), width)
        != F.slice("window_words", i, width),
    )
    matches = in_bounds.filter(size(mismatches) <= col("spare"))
    return matches.select(
        "doc_id", _window_id(), start.alias("start"), (start + length).alias("end")
    )


def _positions_to_spans(positions: Column) -> Column:
    starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(start.alias("start"), (end + 1).alias("end")),
    )
