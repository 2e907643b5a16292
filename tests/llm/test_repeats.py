from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doortally.llm.bwt import bounded_lcp, suffix_array
from doortally.llm.repeats import remove_duplicate_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    generate_words,
)
from tests.support import collect_sorted_rows


def brute_force_repeats(docs, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    first_doc_by_window = {}
    for doc_id, text in sorted(encoded_docs):
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if (
                first_doc_by_window.setdefault(text[start : start + length], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + length] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(text)), duplicate_mask.tolist().__getitem__
            )
            if is_duplicate
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 8]),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 60),
)
def test_suffix_array_and_lcp_match_sorted_rotations(parts, threshold):
    text = b"".join(parts)
    rotations = [
        (text * (threshold + 1))[start : start + threshold]
        for start in range(len(text))
    ]
    symbols = np.frombuffer(text, np.uint8)
    suffix_order = suffix_array(symbols, threshold)
    sorted_rotations = [rotations[start] for start in suffix_order]
    assert sorted_rotations == sorted(rotations)
    expected = [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(sorted_rotations, sorted_rotations[1:])
        ),
    ]
    assert bounded_lcp(symbols[suffix_order - 1], threshold).tolist() == expected


@pytest.mark.parametrize(
    ("length", "block_bytes", "hot_uses"),
    [(50, 2**22, 1024), (50, 20_000, 3), (9, 50_000, 20)],
)
def test_substring_deduplication_matches_brute_force(
    spark, length, block_bytes, hot_uses
):
    rng = Random(length + hot_uses)
    passage = generate_words(rng, 30, "bä de 門 lo")
    base_doc = generate_words(rng, 150)
    long_doc = generate_words(rng, 30_000)
    texts = [
        generate_words(rng, rng.randint(0, 9))
        + passage
        + generate_words(rng, rng.randint(0, 9))
        for _ in range(100)
    ]
    texts += [apply_random_edits(rng, base_doc, rng.randint(0, 6)) for _ in range(40)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 5),
        ["was"] * 20_000,
        ["was"] * 30,
        long_doc[-20:] + long_doc[-20:],
    ]
    digits = "".join(rng.choices("0123456789", k=200))
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS * 2,
        digits,
        digits[:49],
        digits[60:110],
        digits[:25],
        digits[25:50],
    ]
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs += [
        (600, digits[::-1]),
        (600, digits[::-1]),
        (601, "twice over " + "".join(rng.sample(digits, 70)) * 2),
    ]
    result_df = remove_duplicate_substrings(
        corpus(spark, [*docs, (None, digits)]), length, block_bytes, hot_uses
    )
    assert collect_sorted_rows(result_df) == list(brute_force_repeats(docs, length))


def test_handles_empty_corpus_and_texts_shorter_than_window(spark):
    assert remove_duplicate_substrings(corpus(spark, [])).collect() == []
    assert collect_sorted_rows(
        remove_duplicate_substrings(corpus(spark, [(1, None), (2, "short")]))
    ) == [(1, 0, [], b""), (2, 5, [], b"short")]
