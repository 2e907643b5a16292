"""Word tokenization: a word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased."""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract_all, translate

from doortally.llm.arrays import (
    ODD_MULTIPLIER,
    sliding_uint64,
    flatten_binary_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_IS_WORD_BYTE = bytes(
    re.match(WORD_PATTERN.encode(), bytes([byte])) is not None for byte in range(256)
)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def split_words(text: Column | str) -> Column:
    """Tokenize a text column into an array of words. Null text yields an empty array."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(coalesce(lowered, lit("")), lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class Words:
    """Word byte spans for a batch of texts, tokenized as in :func:`split_words`.

    ``offsets`` delimits the words of each text.
    """

    eights: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, text_offsets = flatten_binary_column(texts)
        lowered = data.tobytes().lower()
        word_mask = np.frombuffer(
            b"\0" + lowered.translate(_IS_WORD_BYTE) + b"\0", bool
        )
        prev_is_word = word_mask[:-1]
        next_is_word = word_mask[1:]
        is_boundary = prev_is_word != next_is_word
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & next_is_word)
        ends = np.flatnonzero(is_boundary & prev_is_word)
        byte_windows = sliding_uint64(np.frombuffer(lowered, np.uint8))
        return cls(
            byte_windows, starts, ends - starts, np.searchsorted(starts, text_offsets)
        )

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes (at most 8) of each word. Shorter words are hashed in full."""
        return mix64(
            self.eights[self.starts]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths, prefix_length)]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        hashes = self.stem_hashes(8)
        long_word_idx = np.flatnonzero(self.lengths > 8)
        chunk_counts = (self.lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, chunk_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(chunk_counts), chunk_counts)
        chunks = (
            self.eights[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - byte_offsets, 8)]
        )
        chunk_hashes = mix64(chunks + byte_offsets.astype(np.uint64) * ODD_MULTIPLIER)
        hashes[long_word_idx] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(chunk_counts)[:-1]
        )
        return hashes
