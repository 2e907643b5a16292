"""Conversion between Arrow batches and flat NumPy arrays, in chunks of bounded size.

Ragged data is always represented as a flat array of values plus ``offsets``, where row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2**20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit words."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values, viewed as ``dtype``, and offsets of a string or binary column. Nulls are treated as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = (
        column := column.fill_null(b"") if column.null_count else column
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from values and offsets. Inverse of :func:`flatten_binary_column`.

    Spark copies a binary value as one block rather than element by element.
    """
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunk_row_ranges(offsets: np.ndarray, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Split rows into consecutive ranges of at most ``chunk_size`` values plus one row."""
    return pairwise(run_offsets(offsets[:-1] // chunk_size).tolist())


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield chunks of about ``chunk_bytes`` bytes without splitting any text."""
    return (
        texts[start:end]
        for start, end in chunk_row_ranges(flatten_binary_column(texts)[1], chunk_bytes)
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``chunk_bytes`` bytes of ``text`` each, without splitting any row."""
    for batch in batches:
        for start, end in chunk_row_ranges(
            flatten_binary_column(batch["text"])[1], chunk_bytes
        ):
            yield batch.slice(start, end - start)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group, with minimal per-group overhead. Input must be sorted by the numeric ``keys``."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_offsets(*key_columns).tolist()):
                yield tuple(column[start] for column in key_columns), batch.slice(
                    start, end - start
                )

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        slices = [batch_slice for _, batch_slice in group]
        yield slices[0] if len(slices) == 1 else pa.concat_batches(slices)
