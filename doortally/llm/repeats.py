"""Exact substring deduplication: remove text found in an earlier document, using suffix arrays of bounded size.

A *window* is the minimum-length substring at a given position. Equal windows must end up in the same
suffix array, and most windows are unique, so they are routed first:

1. Documents are hash-partitioned into blocks. A window's *anchor* is the minimum hash of its shorter
   substrings (winnowing), so equal windows have equal anchors and adjacent windows usually share one.
2. Each block emits its distinct anchors. An anchor found in several documents gets a routing key (``home``)
   from the region of its first occurrence. Consecutive anchors of a duplicated passage get the same key.
3. Text segments with shared anchors are shuffled by routing key. All other text stays in its block.
4. At the destination, the Burrows-Wheeler transform of the segments identifies equal windows.
5. Very frequent anchors are salted across several keys to limit skew. Only the earliest occurrences of
   a window in each salt bucket are then compared across buckets.
6. The duplicate ranges are shuffled back to their source blocks and removed from the text.

Hashes only decide what is compared, never what is removed. All steps run as one Spark query, which
shuffles the texts once and reads that shuffle three times.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from doortally.llm.arrays import (
    ODD_MULTIPLIER,
    to_binary_column,
    sliding_uint64,
    flatten_binary_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    chunk_row_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from doortally.llm.bwt import window_classes
from doortally.llm.corpus import select_texts_with_id, compute_num_partitions
from doortally.llm.parcels import PackedRecordType

_REGION_BYTES = 1024
_SLICE_BYTES = 2**15
_SUFFIX_ARRAY_BYTES = 2**17

_ANCHOR_RECORD = PackedRecordType(anchor="u4", region="u2", uses="u4", several="?")
_ROUTING_RECORD = PackedRecordType(anchor="u4", home="u4", salt_bits="u1")
_RANGE_RECORD = PackedRecordType(first="u4", windows="u4")
_SEGMENT_SCHEMA = "to long, route long, salted boolean, block long, start long, doc_id long, text binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 4 * 2**20,
    skew_threshold: int = 1024,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Matching uses the original UTF-8 texts, before any removal. Returns ``doc_id``, ``n_bytes``, the maximal
    removed ``spans`` (end exclusive) and the ``kept`` bytes, which may end mid-character. Anchors with more
    than ``skew_threshold`` occurrences are salted; neither that nor ``block_bytes`` changes the result.

    A null text is treated as empty. Duplicates within a document are kept, as are those between rows with
    the same id, which each produce an output row. Rows with a null id are dropped, and other columns are ignored.
    """
    if min_length < 8:
        raise ValueError("min_length must be 8 bytes or more")
    texts_df = select_texts_with_id(docs)
    num_blocks = max(
        compute_num_partitions(texts_df, block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    deduplicator = _SubstringDeduplicator(min_length, num_blocks, skew_threshold)
    blocks_df = texts_df.withColumn("to", pmod(xxhash64("doc_id"), lit(num_blocks)))

    def apply_by_destination(
        df: DataFrame, func: Callable, schema: pa.Schema
    ) -> DataFrame:
        return df.groupBy("to").applyInArrow(
            lambda group: func(group), from_arrow_schema(schema)
        )

    def cogroup_with_blocks(df: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = blocks_df.groupBy("to").cogroup(df.groupBy("to"))
        return cogrouped.applyInArrow(lambda block, group: func(block, group), schema)

    anchors_df = apply_by_destination(
        blocks_df, deduplicator.report_anchors, _ANCHOR_RECORD.schema
    )
    routing_df = apply_by_destination(
        anchors_df, deduplicator.choose_homes, _ROUTING_RECORD.schema
    )
    segments_df = cogroup_with_blocks(
        routing_df, deduplicator.send_stretches, _SEGMENT_SCHEMA
    )
    comparisons_df = apply_by_destination(
        segments_df, deduplicator.compare_stretches, deduplicator.verdict_schema
    )
    duplicate_ranges_df = apply_by_destination(
        comparisons_df, deduplicator.merge_salted, _RANGE_RECORD.schema
    )
    return cogroup_with_blocks(
        duplicate_ranges_df, deduplicator.cut_out, _RESULT_SCHEMA
    )


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's document ids, text bytes and offsets in a deterministic order."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_block["doc_id"].to_numpy(), *flatten_binary_column(
        sorted_block["text"]
    )


def _is_later_duplicate(class_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(class_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, class_ids, doc_ids)
    return doc_ids > min_doc_ids[class_ids]


@dataclass(frozen=True)
class _SubstringDeduplicator:
    length: int
    count: int
    hot_uses: int

    @property
    def firsts(self) -> PackedRecordType:
        return PackedRecordType(
            window=f"V{self.length}", doc_id="i8", block="u4", start="u4"
        )

    @property
    def verdict_schema(self) -> pa.Schema:
        return pa.unify_schemas([_RANGE_RECORD.schema, self.firsts.schema])

    def report_anchors(self, block: pa.Table) -> pa.Table:
        _, data, offsets = _unpack_block(block)
        anchors, starts, window_counts, row_idx = self._anchor_runs(data, offsets)
        order = anchors.argsort()
        group_starts = run_offsets(anchors[order])[:-1]
        distinct_anchors = anchors[order[group_starts]]
        return _ANCHOR_RECORD.pack(
            distinct_anchors >> 32,
            block["to"][0].as_py(),
            anchor=distinct_anchors,
            region=np.minimum.reduceat(starts[order], group_starts) // _REGION_BYTES,
            uses=np.add.reduceat(1 + window_counts[order] // self.length, group_starts),
            several=np.minimum.reduceat(row_idx[order], group_starts)
            < np.maximum.reduceat(row_idx[order], group_starts),
        )

    def choose_homes(self, packed_anchors: pa.Table) -> pa.Table:
        anchor_stats = _ANCHOR_RECORD.unpack(packed_anchors)
        sort_keys = np.sort(
            anchor_stats.anchor.astype(np.int64) << 31
            | np.arange(len(anchor_stats.anchor))
        )
        order = sort_keys & (2**31 - 1)
        block_counts = np.diff(run_offsets(sort_keys >> 31))
        order = order[
            (block_counts > 1).repeat(block_counts) | anchor_stats.several[order]
        ]
        group_offsets = run_offsets(anchor_stats.anchor[order])
        first_regions = np.minimum.reduceat(
            anchor_stats.sender[order] << 16 | anchor_stats.region[order],
            group_offsets[:-1],
        )
        frequencies = np.add.reduceat(
            anchor_stats.uses[order], group_offsets[:-1], dtype=np.int64
        )
        return _ROUTING_RECORD.pack(
            anchor_stats.sender[order],
            packed_anchors["to"][0].as_py(),
            anchor=anchor_stats.anchor[order],
            home=mix64(first_regions.view(np.uint64)).repeat(np.diff(group_offsets)),
            salt_bits=np.ceil(np.log2(frequencies / self.hot_uses))
            .clip(0, 24)
            .repeat(np.diff(group_offsets)),
        )

    def send_stretches(self, block: pa.Table, packed_routing: pa.Table) -> pa.Table:
        doc_ids, data, offsets = _unpack_block(block)
        anchors, starts, window_counts, row_idx = self._anchor_runs(data, offsets)
        routing = _ROUTING_RECORD.unpack(packed_routing)
        routing_idx = (
            pc.index_in(anchors, pa.array(routing.sender << 32 | routing.anchor))
            .fill_null(-1)
            .to_numpy()
        )
        routing_idx, starts, window_counts, row_idx = (
            column[routing_idx >= 0]
            for column in (routing_idx, starts, window_counts, row_idx)
        )

        salt_bits = routing.salt_bits[routing_idx].astype(np.uint64)
        salts = mix64(
            doc_ids[row_idx].view(np.uint64) * ODD_MULTIPLIER
            + (starts // _SLICE_BYTES).view(np.uint64)
        )
        routes = mix64(
            routing.home[routing_idx].astype(np.uint64) << 32
            | salt_bits << 24
            | salts & ((1 << salt_bits) - 1)
        )
        first_run_idx = run_offsets(
            routes, starts - lengths_to_offsets(window_counts)[:-1]
        )[:-1]
        starts, sizes = (
            starts[first_run_idx],
            np.add.reduceat(window_counts, first_run_idx) + self.length - 1,
        )
        texts = [
            data[start : start + size].tobytes()
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
        return pa.table(
            {
                "to": (routes[first_run_idx] % self.count).view(np.int64),
                "route": routes[first_run_idx].view(np.int64),
                "salted": salt_bits[first_run_idx] > 0,
                "block": np.full(len(first_run_idx), block["to"][0].as_py()),
                "start": starts,
                "doc_id": doc_ids[row_idx[first_run_idx]],
                "text": pa.array(texts, pa.binary()),
            }
        )

    def compare_stretches(self, segments: pa.Table) -> pa.Table:
        """Find duplicate ranges in the segments, and the salted windows to compare across buckets.

        Identical segments are indexed only for the earliest document; later copies are duplicates in full.
        """
        text_codes = (
            segments["text"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        is_duplicate = _is_later_duplicate(text_codes, segments["doc_id"].to_numpy())
        duplicate_segments = segments.filter(is_duplicate)
        window_counts = (
            np.diff(flatten_binary_column(duplicate_segments["text"])[1])
            - self.length
            + 1
        )
        duplicate_ranges = [
            (
                duplicate_segments["block"].to_numpy(),
                duplicate_segments["start"].to_numpy(),
                window_counts,
            )
        ]
        salted_candidates = []

        segments_to_index = (
            segments.filter(~is_duplicate).sort_by("route").combine_chunks()
        )
        route_offsets = run_offsets(segments_to_index["route"].to_numpy())
        for low, high in chunk_row_ranges(
            flatten_binary_column(segments_to_index["text"])[1][route_offsets],
            _SUFFIX_ARRAY_BYTES,
        ):
            ranges, first_occurrences = self._compare_windows(
                segments_to_index[route_offsets[low] : route_offsets[high]]
            )
            duplicate_ranges.append(ranges)
            salted_candidates.append(first_occurrences)
        block_ids, starts, window_counts = map(np.concatenate, zip(*duplicate_ranges))
        results = [
            _RANGE_RECORD.pack(block_ids, 0, first=starts, windows=window_counts),
            *salted_candidates,
        ]
        return pa.concat_tables(results, promote_options="default").combine_chunks()

    def merge_salted(self, packed_results: pa.Table) -> pa.Table:
        """Deduplicate windows across salt buckets, keeping the earliest. Known duplicate ranges pass through."""
        candidates = self.firsts.unpack(packed_results)
        windows = to_binary_column(
            candidates.window, np.arange(len(candidates.window) + 1)
        )
        is_duplicate = _is_later_duplicate(
            windows.dictionary_encode().indices.to_numpy(), candidates.doc_id
        )
        new_ranges = _RANGE_RECORD.pack(
            candidates.block[is_duplicate],
            0,
            first=candidates.start[is_duplicate],
            windows=np.ones(is_duplicate.sum()),
        )
        return pa.concat_tables(
            [
                new_ranges,
                packed_results.select(_RANGE_RECORD.schema.names)
                .drop_null()
                .cast(_RANGE_RECORD.schema),
            ]
        )

    def cut_out(self, block: pa.Table, packed_ranges: pa.Table) -> pa.Table:
        doc_ids, data, offsets = _unpack_block(block)
        duplicate_ranges = _RANGE_RECORD.unpack(packed_ranges)
        order = duplicate_ranges.first.argsort()
        starts = duplicate_ranges.first[order].astype(np.int64)
        running_max_end = np.maximum.accumulate(
            starts + duplicate_ranges.windows[order] + self.length - 1
        )
        row_idx = offsets.searchsorted(starts, "right") - 1
        group_offsets = run_offsets(
            row_idx, np.cumsum(starts > np.roll(running_max_end, 1))
        )
        starts = starts[group_offsets[:-1]]
        ends = running_max_end[group_offsets[1:] - 1]
        row_idx = row_idx[group_offsets[:-1]]

        segment_sizes = np.diff(
            np.stack([starts, ends], axis=1).ravel(), prepend=0, append=len(data)
        )
        keep_mask = (np.arange(len(segment_sizes)) % 2 == 0).repeat(segment_sizes)
        span_offsets = row_idx.searchsorted(np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays(
            [starts - offsets[row_idx], ends - offsets[row_idx]], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": to_binary_column(
                    data[keep_mask],
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _compare_windows(
        self, segments: pa.Table
    ) -> tuple[tuple[np.ndarray, ...], pa.Table]:
        """Return the ranges of duplicate windows, and the remaining windows of salted segments."""
        text, offsets = flatten_binary_column(segments["text"])
        window_counts = np.diff(offsets) - self.length + 1
        positions = concat_ranges(offsets[:-1], window_counts)
        segment_idx = offsets_to_row_indices(lengths_to_offsets(window_counts))
        doc_ids, block_ids, shifts = (
            segments[name].to_numpy() for name in ("doc_id", "block", "start")
        )
        shifts = shifts - offsets[:-1]
        is_duplicate = _is_later_duplicate(
            window_classes(text, self.length)[positions], doc_ids[segment_idx]
        )

        duplicate_idx = np.flatnonzero(is_duplicate)
        range_offsets = run_offsets(
            positions[duplicate_idx] - np.arange(len(duplicate_idx))
        )
        first_idx = duplicate_idx[range_offsets[:-1]]
        duplicate_ranges = (
            block_ids[segment_idx[first_idx]],
            positions[first_idx] + shifts[segment_idx[first_idx]],
            np.diff(range_offsets),
        )

        needs_merge = ~is_duplicate & segments["salted"].to_numpy()[segment_idx]
        positions = positions[needs_merge]
        segment_idx = segment_idx[needs_merge]
        windows = sliding_window_view(text, self.length)[positions]
        digests = np.zeros(len(windows), np.uint64)
        for column in windows.T:
            digests = digests * ODD_MULTIPLIER + column
        return duplicate_ranges, self.firsts.pack(
            mix64(digests) % self.count,
            0,
            window=windows.view(f"V{self.length}").ravel(),
            doc_id=doc_ids[segment_idx],
            block=block_ids[segment_idx],
            start=positions + shifts[segment_idx],
        )

    def _anchor_runs(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Return the anchor, start, window count and row index of each run of a text's windows sharing an anchor.

        An anchor's upper 32 bits identify the group it is shuffled to.
        """
        num_windows = max(len(data) - self.length + 1, 0)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[(offsets - self.length + 1).clip(0)] = (
            is_boundary[::_SLICE_BYTES]
        ) = True
        byte_8grams = sliding_uint64(data)
        hashes = [np.zeros(0, np.uint64)]
        for slice_start in range(0, num_windows, _SLICE_BYTES):
            slice_end = min(slice_start + _SLICE_BYTES, num_windows)
            min_hashes = self._least_hashes(
                byte_8grams[slice_start : slice_end + self.length - 8]
            )
            is_boundary[slice_start + 1 : slice_end] |= (
                min_hashes[1:] != min_hashes[:-1]
            )
            hashes.append(mix64(min_hashes[is_boundary[slice_start:slice_end]]))
        hashes = np.concatenate(hashes)
        starts = np.flatnonzero(is_boundary[:num_windows])
        anchors = ((hashes >> 32) % self.count << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )
        row_idx = offsets_to_row_indices(starts.searchsorted(offsets))
        is_within_doc = starts + self.length <= offsets[row_idx + 1]
        return (
            column[is_within_doc]
            for column in (
                anchors,
                starts,
                np.diff(starts, append=num_windows),
                row_idx,
            )
        )

    def _least_hashes(self, byte_8grams: np.ndarray) -> np.ndarray:
        """Return each window's minimum n-gram hash, for n-grams of up to two thirds of the window length.

        Both the n-gram hashes and the sliding minimum are computed by doubling.
        """
        hashes, ngram_size = mix64(byte_8grams), 8
        while 3 * ngram_size <= self.length:
            hashes = (
                hashes[:-ngram_size] * (ODD_MULTIPLIER + ngram_size)
                + hashes[ngram_size:]
            )
            ngram_size *= 2
        num_covered = 1
        ngrams_per_window = self.length - ngram_size + 1
        while num_covered < ngrams_per_window:
            step = min(num_covered, ngrams_per_window - num_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            num_covered += step
        return hashes
