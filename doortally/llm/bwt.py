"""Duplicate substring detection using the Burrows-Wheeler transform.

Longest common prefix (LCP) lengths are computed in increasing order by breadth-first backward extension
of suffix intervals (Beller et al., "Computing the longest common prefix array based on the Burrows-Wheeler
transform", 2013). Stopping at a threshold leaves unset exactly the entries whose LCP is at least that long.
The text is treated as cyclic, so no sentinel is needed.
"""

import numpy as np

from doortally.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)


def window_classes(text: np.ndarray, length: int) -> np.ndarray:
    """Return a class id per position. Ids are equal if and only if the same ``length`` bytes start there."""
    order = suffix_array(text, length)
    class_ids = np.empty(len(text), np.int64)
    class_ids[order] = np.cumsum(bounded_lcp(text[order - 1], length) < length) - 1
    return class_ids


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return rotation offsets sorted by at least the first ``depth`` bytes, using prefix doubling."""
    index_bits = len(text).bit_length()
    ranks = text.astype(np.int64)
    rank_bits = 8
    prefix_length = 1
    while True:
        ranks_per_key = max(2, (63 - index_bits) // rank_bits)
        keys = ranks
        for step in range(1, ranks_per_key):
            keys = keys << rank_bits | np.roll(ranks, -step * prefix_length)
        if ranks_per_key * rank_bits + index_bits <= 63:
            # Sorting keys with the index packed into the low bits is several times faster than argsort.
            keys = np.sort(keys << index_bits | np.arange(len(text)))
            order = keys & (2**index_bits - 1)
            keys = keys >> index_bits
        else:
            order = keys.argsort()
            keys = keys[order]
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return order
        ranks[order], rank_bits = offsets_to_row_indices(run_offsets(keys)), index_bits


def bounded_lcp(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``threshold``."""
    size = len(bwt)
    by_symbol = bwt.argsort(kind="stable")
    symbol_bounds = np.unique(lengths_to_offsets(np.bincount(bwt)))
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[by_symbol] = np.arange(size)
    prev_pos = np.empty(size, np.int32)
    next_pos = np.empty(size, np.int32)
    prev_pos[by_symbol], next_pos[by_symbol] = np.roll(by_symbol, 1), np.roll(
        by_symbol, -1
    )
    (
        prev_pos[by_symbol[symbol_bounds[:-1]]],
        next_pos[by_symbol[symbol_bounds[1:] - 1]],
    ) = (-1, size)

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[symbol_bounds] = 0
    starts = symbol_bounds[:-1]
    ends = symbol_bounds[1:]
    for lcp_length in range(1, threshold):
        # A symbol's first and last occurrences in an interval LF-map to the bounds of its backward extension.
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        firsts = rows[prev_pos[rows] < starts.repeat(widths)]
        lasts = rows[next_pos[rows] >= ends.repeat(widths)]
        starts = np.sort(lf_mapping[firsts])
        ends = np.sort(lf_mapping[lasts]) + 1
        is_unset = lcp[ends] == threshold
        starts, ends = starts[is_unset], ends[is_unset]
        lcp[ends] = lcp_length
    return lcp[:-1]
