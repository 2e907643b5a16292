"""Deduplicate a stream of passages within and across micro-batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    explode,
    expr,
    isnotnull,
    lit,
    sequence,
    to_date,
)

from doortally.operators.bloom import bloom_join
from doortally.operators.passages import with_id_bitmap
from doortally.sources.merging import MergeTable
from doortally.sources.scratch import cached
from doortally.streaming.runner import BatchHandler, StreamJob

SEEN_IDS_SCHEMA = "delivery_date DATE, word BIGINT, bits BIGINT"
_BITMAP_KEYS = ["delivery_date", "word"]


def run_deduplicated(
    job: StreamJob,
    passages: DataFrame,
    handle_batch: BatchHandler,
    side_output: tuple[str, Column] | None = None,
) -> None:
    """Run a passage stream, passing only deduplicated, previously unseen passages to ``handle_batch``.

    There is no lateness limit: seen ids are stored on disk as bitmaps, partitioned by delivery date.
    Duplicates share that date, so a batch reads only the partitions for its own dates. The bitmaps
    identify candidate duplicate ids, and a Bloom filter on those lets other passages skip the shuffle.

    ``side_output`` is a table name and a condition that must never be null. New passages that match go
    to that table instead of ``handle_batch``. They are selected in the same scan as candidate duplicates.
    """
    state_table_name = f"streams/{job.name}/seen_ids"
    seen_ids = MergeTable(
        job.output,
        state_table_name,
        SEEN_IDS_SCHEMA,
        ["delivery_date"],
        _merge_bitmaps,
        owner="word",
    )

    def route_new_passages(
        batch: DataFrame, candidate_ids: DataFrame, batch_id: int
    ) -> None:
        def deduplicate(unique: DataFrame, candidates: DataFrame) -> DataFrame:
            return _deduplicate_passages(
                unique, candidates, candidate_ids, passages.columns
            )

        def join_candidates(how: str) -> DataFrame:
            return bloom_join(batch, "passage_id", candidate_ids, how)

        if side_output is None:
            handle_batch(
                deduplicate(join_candidates("anti"), join_candidates("semi")), batch_id
            )
            return
        side_table, is_side_output = side_output
        # After a left join, filter_slot is non-null for exactly the rows that a semi join would keep.
        is_candidate = isnotnull("filter_slot")
        with cached(
            join_candidates("left")
            .filter(is_candidate | is_side_output)
            .drop("filter_bits")
        ) as flagged:
            # Populate the cache first. The append reads it twice, and both reads would otherwise scan the batch.
            handle_batch(
                deduplicate(
                    join_candidates("anti").filter(~is_side_output),
                    flagged.filter(~is_side_output),
                ),
                batch_id,
            )
            job.output.append(
                side_table,
                deduplicate(
                    flagged.filter(~is_candidate),
                    flagged.filter(is_candidate & is_side_output),
                ),
                batch_id,
            )

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        if seen_ids.has_batch(batch_id):
            return
        encoded = with_id_bitmap(batch).withColumn(
            "delivery_date", to_date("received_at")
        )
        with cached(_build_duplicate_bitmaps(encoded)) as words:
            partitions = seen_ids.touched_by(words)
            with cached(
                _find_candidate_duplicate_ids(
                    words, seen_ids.read_partitions(partitions)
                )
            ) as candidate_ids:
                # Seen ids are committed last, so a replay treats the same passages as new.
                route_new_passages(
                    encoded.drop("word", "bits"), candidate_ids, batch_id
                )
            seen_ids.merge_batch(words.drop("repeated"), batch_id, partitions)

    job.run(passages, deduplicate_batch)


def _merge_bitmaps(words: DataFrame) -> DataFrame:
    return words.groupBy(_BITMAP_KEYS).agg(bit_or("bits").alias("bits"))


def _build_duplicate_bitmaps(encoded: DataFrame) -> DataFrame:
    """Aggregate ``bits`` per bitmap word, with a ``repeated`` mask covering at least the duplicated ids.

    If the ids with an even row count account for all surplus rows, they are the only duplicates.
    Otherwise every id in the word is a candidate.
    """
    even_bits_sql = "bit_or(bits) ^ bit_xor(bits)"
    repeated_sql = f"if(count(*) = bit_count(bit_or(bits)) + bit_count({even_bits_sql}), {even_bits_sql}, bit_or(bits))"
    return encoded.groupBy(_BITMAP_KEYS).agg(
        expr(repeated_sql).alias("repeated"), bit_or("bits").alias("bits")
    )


def _find_candidate_duplicate_ids(words: DataFrame, seen_words: DataFrame) -> DataFrame:
    """Return ids that may be duplicated within the batch or were seen in an earlier one (flagged ``known``)."""
    return (
        words.join(seen_words.withColumnRenamed("bits", "seen"), _BITMAP_KEYS, "left")
        .withColumn("suspect", expr("repeated | (bits & coalesce(seen, 0))"))
        .filter("suspect != 0")
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter("getbit(suspect, bit) = 1")
        .selectExpr(
            "delivery_date",
            "64 * word + bit AS passage_id",
            "getbit(seen, bit) <=> 1 AS known",
        )
    )


def _deduplicate_passages(
    unique: DataFrame,
    candidates: DataFrame,
    candidate_ids: DataFrame,
    columns: list[str],
) -> DataFrame:
    """Union the known-unique passages with the deduplicated candidates not seen in an earlier batch."""
    deduplicated = candidates.select(*columns, "delivery_date").distinct()
    unseen = deduplicated.join(
        candidate_ids.filter("known"), ["delivery_date", "passage_id"], "anti"
    )
    return unique.select(columns).unionByName(unseen.select(columns))
