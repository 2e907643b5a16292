import math
from random import Random

import duckdb
import pytest

from doortally.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    reference_split_words,
    generate_words,
)
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(docs, items, containment):
    windows = []
    for item_id, text in items:
        words = reference_split_words(text)
        windows += [
            (item_id, words[start : start + 10])
            for start in range(max(len(words) - 9, 1))
            if words
        ]
    for doc_id, text in docs:
        words, matched_positions, matched_item_ids = (
            reference_split_words(text),
            set(),
            set(),
        )
        for item_id, window in windows:
            ngram_size = min(5, len(window))
            offsets = range(len(window) - ngram_size + 1)
            for start in range(len(words) - len(window) + 1):
                match_count = sum(
                    words[start + i : start + i + ngram_size]
                    == window[i : i + ngram_size]
                    for i in offsets
                )
                if match_count >= math.ceil(containment * len(offsets)):
                    matched_positions |= set(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        starts, ends = (
            sorted(
                pos for pos in matched_positions if pos + step not in matched_positions
            )
            for step in (-1, 1)
        )
        spans = [{"start": start, "end": last + 1} for start, last in zip(starts, ends)]
        yield doc_id, len(words), len(matched_positions), spans, sorted(
            matched_item_ids - {None}
        )


@pytest.mark.parametrize("containment", [1.0, 0.5])
def test_contamination_matches_brute_force_sliding_window(spark, containment):
    rng = Random(0)
    item_words = generate_words(rng, 24)
    extra_words = generate_words(rng, 12)
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (10, " ".join(item_words[8:] + extra_words)),
        (None, "no id here"),
    ]
    items += [
        (2, "École"),
        (3, "one, TWO; three"),
        (4, "a b c d e f g"),
        (5, None),
        (6, "?!"),
        (7, "ho " * 14),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "One two\nthree one two",
        "no id here",
        "a b c d e f",
        "x a b c d e f g",
        "ho " * 25,
    ]
    for start in range(0, 16, 3):
        passage = item_words[start : start + rng.randint(9, 16)]
        texts.append(
            " ".join(
                generate_words(rng, start % 2 * 7)
                + passage
                + generate_words(rng, start % 4)
            ).upper()
        )
        texts.append("-".join(apply_random_edits(rng, item_words, 1) + extra_words))
    docs = list(enumerate(texts))
    docs_df = corpus(spark, [*docs, docs[-1], (None, texts[-1])])
    result_df = find_contamination(
        docs_df, corpus(spark, items, ITEMS_SCHEMA), containment=containment
    )
    assert collect_sorted_rows(result_df) == list(
        brute_force_contamination(docs, items, containment)
    )


def test_finds_passage_at_end_of_long_text_with_auto_broadcast_disabled(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    passage = " ".join(f"w{i}" for i in range(12))
    docs_df = corpus(
        session,
        [
            (1, "filler " * 300_000 + passage),
            *((doc_id, passage) for doc_id in range(2, 300)),
        ],
    )
    actual = collect_sorted_rows(
        find_contamination(docs_df, corpus(session, [(7, passage)], ITEMS_SCHEMA))
    )
    assert actual[0] == (1, 300_012, 12, [{"start": 300_000, "end": 300_012}], [7])
    assert [row[1:3] for row in actual[1:]] == [(12, 12)] * 298


def test_empty_tables(spark):
    assert collect_sorted_rows(
        find_contamination(corpus(spark, [(1, "a b")]), corpus(spark, [], ITEMS_SCHEMA))
    ) == [(1, 2, 0, [], [])]
    assert (
        collect_sorted_rows(
            find_contamination(
                corpus(spark, []), corpus(spark, [(1, "a b")], ITEMS_SCHEMA)
            )
        )
        == []
    )
