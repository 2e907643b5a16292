from random import Random

import pyarrow.parquet as pq

from doortally.llm.chosen_path import RecallModel
from doortally.llm.near_duplicates import cluster_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    reference_split_words,
    generate_words,
)
from tests.support import collect_sorted_rows


def brute_force_near_duplicates(docs):
    shingle_sets = {}
    for doc_id, text in docs:
        words = reference_split_words(text)
        shingle_sets[doc_id] = (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else {text or ""}
        )
    adjacency = {doc_id: [] for doc_id in shingle_sets}
    for left_id, left_set in shingle_sets.items():
        for right_id, right_set in shingle_sets.items():
            if left_id < right_id and 9 * len(left_set & right_set) >= 4 * (
                len(left_set) + len(right_set)
            ):
                adjacency[left_id].append(right_id)
                adjacency[right_id].append(left_id)
    cluster_ids = {}
    for root in sorted(shingle_sets):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in cluster_ids:
                cluster_ids[node] = root
                stack += adjacency[node]
    return [
        (doc_id, cluster_ids[doc_id], len(adjacency[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


def test_clusters_and_degrees_match_brute_force(spark):
    rng = Random(0)
    cluster_words, boilerplate, chain_words, long_doc = (
        generate_words(rng, count) for count in (120, 40, 400, 60_000)
    )
    texts = [
        apply_random_edits(rng, cluster_words, rng.randint(0, 2)) for _ in range(150)
    ]
    texts += [boilerplate + generate_words(rng, 40) for _ in range(150)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    texts += [
        chain_words[:14],
        chain_words[:12],
        chain_words[:11],
        long_doc,
        long_doc[:500] + generate_words(rng, 60_000),
        apply_random_edits(rng, long_doc, 99),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X!",
        "Ba, de.",
        "ba de",
    ]
    rng.shuffle(texts)
    docs = list(enumerate(texts, -5))
    docs_df = corpus(spark, [*docs, *docs[:40], (None, texts[0])])
    assert collect_sorted_rows(
        cluster_near_duplicates(docs_df, bucket_limit=24, block_sets=16)
    ) == brute_force_near_duplicates(docs)


def test_empty_corpus_returns_no_clusters(spark):
    assert cluster_near_duplicates(corpus(spark, [])).collect() == []


def test_deeper_recursion_and_higher_recall_require_more_runs():
    model = RecallModel(0.8, 0.99)
    assert (
        model.runs_needed(3)
        < model.runs_needed(12)
        < RecallModel(0.8, 0.9999).runs_needed(12)
    )
    model.record(model.runs_needed(3), depth=12)
    assert model.runs_needed(12) > 0
    model.record(model.runs_needed(12), depth=12)
    assert model.runs_needed(12) == 0
