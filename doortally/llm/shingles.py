"""Hash texts into word shingles, and compute their MinHash sketches and exact overlaps."""

from hashlib import blake2b

import numpy as np
import pyarrow as pa

from doortally.llm.arrays import (
    ODD_MULTIPLIER,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
)
from doortally.llm.words import Words

SKETCH_SIZE = 96

_PERMUTATIONS = (
    mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_MATRIX_CELLS = 2**22


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ``shingle_size`` consecutive words, and each text's offsets into the hashes.

    A text with fewer words produces one shingle. A text with no words also produces one, which only
    matches an identical text.
    """
    words = Words.of(texts)
    word_counts = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    for row_idx in np.flatnonzero(word_counts == 0):
        padded_hashes[padded_offsets[row_idx]] = int.from_bytes(
            blake2b(texts[row_idx].as_py().encode(), digest_size=8).digest()
        )
    rolling_hashes = np.zeros(len(padded_hashes) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * ODD_MULTIPLIER
            + padded_hashes[shift : shift + len(rolling_hashes)]
        )
    shingle_counts = np.diff(padded_offsets) - shingle_size + 1
    return mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    ), lengths_to_offsets(shingle_counts)


def compute_content_digests(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 128-bit digest per text that identifies texts with the same shingles."""
    return np.stack(
        [
            np.add.reduceat(values, offsets[:-1])
            for values in (shingles, mix64(shingles))
        ],
        axis=1,
    )


def minhash_sketches(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``SKETCH_SIZE`` 16-bit MinHash values per text.

    Two texts agree on each value with probability equal to their Jaccard similarity.
    """
    low_bits = shingles.astype(np.uint32)
    min_hashes = [
        np.minimum.reduceat(low_bits * multiplier, offsets[:-1])
        for multiplier in _PERMUTATIONS
    ]
    return np.stack(min_hashes, axis=1).astype(np.uint16)


def count_shared_shingles(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles that each set in ``left`` shares with each other set in ``right``.

    Multiplies incidence matrices in chunks, over the shingles that occur in several but not all sets.
    """
    num_sets = len(offsets) - 1
    order = shingles.argsort()
    doc_freqs = np.diff(run_offsets(shingles[order]))
    shared_counts = np.full(
        (len(left), len(right)), np.count_nonzero(doc_freqs == num_sets)
    )
    is_informative = (doc_freqs > 1) & (doc_freqs < num_sets)
    set_idx = offsets_to_row_indices(offsets)[order[is_informative.repeat(doc_freqs)]]
    column_offsets = lengths_to_offsets(doc_freqs[is_informative])
    chunk_size = _MATRIX_CELLS // num_sets
    for chunk_start in range(0, len(column_offsets) - 1, chunk_size):
        bounds = column_offsets[chunk_start : chunk_start + chunk_size + 1]
        incidence = np.zeros((num_sets, len(bounds) - 1), np.float32)
        incidence[set_idx[bounds[0] : bounds[-1]], offsets_to_row_indices(bounds)] = 1
        shared_counts += (incidence[left] @ incidence[right].T).astype(np.int64)
    return shared_counts


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the smallest node index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
