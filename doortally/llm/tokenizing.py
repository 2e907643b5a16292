"""Encode texts with a ``tokenizers`` file, running the tokenizer once per distinct word.

Texts are split at boundaries shared by the common pre-tokenizers, the fragments are deduplicated with
Arrow, and their token ids are cached across tasks. The result is identical to encoding each full text.
"""

import os
import sys
from array import array
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from doortally.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    lengths_to_offsets,
    concat_ranges,
)
from doortally.llm.corpus import configure_arrow_batch_size

END_ID = 2
BATCH_BYTES = 2 * 2**20
_CACHE_BYTES = 40 * 2**20
_TEXTS_PER_CALL = 256

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_STARTS_WORD = bytes(
    byte > 32 and byte not in _WHITESPACE_LEAD_BYTES for byte in range(256)
)
_ENDS_WORD = bytes(bytes([byte]).isalnum() for byte in range(256))
_FOLLOWS_WORD = bytes(byte in b".,;:!?\n" for byte in range(256))
_TWO_BYTE_LETTERS = np.array([chr(code).lower().isalpha() for code in range(0x800)])
_SPACED_WORD = r"^ \pL+$"
_BYTE_LEVEL_SPACE = "Ġ"
_PROBE_TEXT = (
    "It's 12,345.6!\nNext  line,\n\nété:\u00a0 naïve; x\u0301?\t'll end.\nof 7\nall. "
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizer that is created on the driver and used in tasks. Only the driver needs the tokenizer file."""

    def __init__(self, spark: SparkSession, path: str, end_id: int = END_ID) -> None:
        configure_arrow_batch_size(spark)
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
        self._end_id = end_id

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending the end id to each text. Nulls are treated as empty."""
        # Python workers reuse broadcast values across tasks, so a cache stored there persists too.
        state = self._shared.value
        if "memory" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["memory"] = _FragmentCache(Tokenizer.from_str(state["definition"]))
        ids, offsets = state["memory"].encode(texts)
        return np.insert(
            ids.astype(np.uint32), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))


class _FragmentCache:
    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self._id_type = np.min_scalar_type(max(vocabulary.values())).char
        self._opens, self._closes = _word_boundary_flags(tokenizer, vocabulary)
        self._may_join = vocabulary.keys() >= set(ByteLevel.alphabet())
        self._forget()
        probe = pa.array([_PROBE_TEXT])
        self._may_cut = np.array_equal(
            self._encode_fragments(probe)[0], self._encode_each(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode by fragment, or by full text if the tokenizer merges across words or marks the start of a text."""
        return (
            self._encode_fragments(texts)
            if self._may_cut
            else self._encode_each(texts.fill_null(""))
        )

    def _forget(self) -> None:
        """Reset the cache. All three buffers grow in place, so adding fragments never keeps two copies in memory."""
        self._fragments = pa.chunked_array([], pa.binary())
        self._ids, self._offsets = array(self._id_type), array("i", [0])

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = array(self._id_type), []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.extend(chain.from_iterable(encoded))
            lengths += map(len, encoded)
        return np.asarray(ids), lengths_to_offsets(lengths)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed words as one string, which halves the cost, then split the ids at word boundaries.

        A byte-level vocabulary guarantees a boundary per word. A batch with extra boundaries is encoded word by word.
        """
        ids = [np.zeros(0, self._id_type)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _TEXTS_PER_CALL):
            batch = words[start : start + _TEXTS_PER_CALL]
            batch_ids, _ = self._encode_each(
                pa.array([flatten_binary_column(batch)[0].tobytes()], pa.string())
            )
            boundaries = np.flatnonzero(
                np.append(self._opens[batch_ids], True)
                | np.append(True, self._closes[batch_ids])
            )
            if len(boundaries) != len(batch) + 1:
                batch_ids, boundaries = self._encode_each(batch)
            ids.append(batch_ids)
            lengths.append(np.diff(boundaries))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(lengths))

    def _encode_fragments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_binary_column(texts)
        split_points = _find_split_points(data, text_offsets)
        fragments = to_binary_column(data, split_points).dictionary_encode()
        cache_idx = self._entries(fragments.dictionary)
        dict_idx = fragments.indices.to_numpy()
        ids = np.asarray(self._ids)
        offsets = np.asarray(self._offsets)
        starts = offsets[cache_idx][dict_idx]
        lengths = (offsets[cache_idx + 1] - offsets[cache_idx])[dict_idx]
        return (
            ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[split_points.searchsorted(text_offsets)],
        )

    def _entries(self, distinct_fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each fragment, encoding and caching any misses."""
        if (
            self._fragments.nbytes
            + sys.getsizeof(self._ids)
            + sys.getsizeof(self._offsets)
            > _CACHE_BYTES
        ):
            self._forget()
        input_idx = (
            pc.index_in(self._fragments, distinct_fragments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(distinct_fragments), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        fragments = distinct_fragments.take(misses).cast(pa.string())
        can_concat = (
            pc.match_substring_regex(fragments, _SPACED_WORD).to_numpy(
                zero_copy_only=False
            )
            & self._may_join
        )
        for mask, encode in (
            (can_concat, self._encode_words),
            (~can_concat, self._encode_each),
        ):
            selected = fragments.filter(mask)
            cache_idx[misses[mask]] = len(self._fragments) + np.arange(len(selected))
            self._remember(selected.cast(pa.binary()), *encode(selected))
        return cache_idx

    def _remember(
        self, fragments: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._fragments = pa.chunked_array(
            [*filter(len, self._fragments.chunks), fragments]
        )
        self._offsets.fromlist((len(self._ids) + offsets[1:]).tolist())
        self._ids.frombytes(ids.tobytes())


def _word_boundary_flags(
    tokenizer: Tokenizer, vocabulary: dict[str, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return word-start (leading space) and word-end flags, indexed by token id. Added tokens have both set."""
    starts_word, ends_word = np.zeros((2, max(vocabulary.values()) + 1), bool)
    ids = list(vocabulary.values())
    added_ids = list(tokenizer.get_added_tokens_decoder())
    starts_word[ids] = [token.startswith(_BYTE_LEVEL_SPACE) for token in vocabulary]
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        ends_word[ids] = [token.endswith(suffix) for token in vocabulary]
    starts_word[added_ids] = ends_word[added_ids] = True
    return starts_word, ends_word


def _find_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: before a word's leading space, before its punctuation, and after a single newline."""
    raw = data.tobytes()
    starts_word, ends_word, follows_word = (
        np.frombuffer(raw.translate(table), bool)
        for table in (_STARTS_WORD, _ENDS_WORD, _FOLLOWS_WORD)
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    word_in_same_text = starts_word & ~is_split[:-1]
    is_split[:-2] |= (data[:-1] == ord(" ")) & word_in_same_text[1:]
    is_split[1:-1] |= ends_word[:-1] & follows_word[1:]
    lead_idx = np.flatnonzero((data[:-2] & 0xE0 == 0xC0) & follows_word[2:])
    is_split[
        lead_idx[
            _TWO_BYTE_LETTERS[
                (data[lead_idx] & 0x1F).astype(int) << 6 | data[lead_idx + 1] & 0x3F
            ]
        ]
        + 2
    ] = True
    is_split[2:-1] |= (
        (data[:-2] > 32)
        & (data[:-2] < 127)
        & (data[1:-1] == ord("\n"))
        & starts_word[2:]
    )
    return np.flatnonzero(is_split)
