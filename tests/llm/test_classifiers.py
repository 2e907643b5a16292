"""Tests for the language and toxicity classifiers on held-out documents and edge cases."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from doortally.llm.corpus import read_table
from doortally.llm.language import fit_language_model, identify_language
from doortally.llm.toxicity import fit_toxicity_model, labelled_texts, score_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, generate_words
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": "ba de ki lo mu", "bb": "zor vex qua ñy", "cc": "да ле ки мо ба"}


def sample(rng, language, num_words=60):
    return " ".join(generate_words(rng, num_words, SYLLABLES[language]))


def test_language_id_rejects_unrecognized_texts_and_does_not_truncate_long_texts(spark):
    rng = Random(0)
    train_rows = [
        (doc_id, sample(rng, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 60)
    ]
    model = fit_language_model(
        corpus(
            spark,
            [*train_rows, train_rows[0], (None, None, "aa"), (1, "zor", None)],
            LABELLED_SCHEMA,
        )
    )
    long_mixed_text = f"{sample(rng, 'aa', 20_000)} {sample(rng, 'bb', 200_000)}"
    texts = [
        None,
        "",
        "12 34 🚪 !",
        "門 扉 戸 窓 壁",
        sample(rng, "cc"),
        long_mixed_text,
        *EDGE_CASE_TEXTS,
    ]
    predictions_df = identify_language(corpus(spark, enumerate(texts)), model)
    result = collect_sorted_rows(
        predictions_df.select("doc_id", "lang_pred", "rejected", "score")
    )
    assert [row[1:] for row in result[:3]] == [("und", True, 0.0)] * 3
    assert result[3][1] in SYLLABLES and result[3][2]
    assert [row[1:3] for row in result[4:6]] == [("cc", False), ("bb", False)]
    assert all(0 <= row[3] <= 1 for row in result)
    unbatched_predictions = [
        model.predict(pa.array([text], pa.string()))[0] for text in EDGE_CASE_TEXTS
    ]
    assert np.allclose(model.predict(pa.array(EDGE_CASE_TEXTS)), unbatched_predictions)


def test_language_is_undetermined_without_training_labels(spark):
    model = fit_language_model(corpus(spark, [], LABELLED_SCHEMA))
    predictions_df = identify_language(corpus(spark, [(None, "text")] * 2), model)
    assert (
        collect_sorted_rows(predictions_df.select("lang_pred", "score", "rejected"))
        == [("und", 0.0, True)] * 2
    )
    assert identify_language(corpus(spark, []), model).collect() == []


@pytest.fixture(scope="module")
def examples(spark):
    # Words starting with "grrr" are synthetic placeholders for insults.
    rng = Random(0)
    word_lists = (
        generate_words(rng, 50) + [f"grrr{doc_id}", "Boo"] * (doc_id % 5 == 0)
        for doc_id in range(300)
    )
    texts = [" ".join(rng.sample(words, len(words))) for words in word_lists]
    docs_df = corpus(
        spark, [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, "boo")]
    )
    labels = [
        (doc_id, int(doc_id % 5 == 0 and doc_id < 300)) for doc_id in range(310)
    ] + [(5, 0), (6, None), (None, 1)]
    return labelled_texts(docs_df, corpus(spark, labels, "doc_id long, toxic int"))


def test_pruned_class_models_are_valid_probability_distributions(examples):
    model = fit_toxicity_model(examples, max_bigrams=3)
    symbols = np.arange(len(model.units) + 1)
    for context in symbols:
        probabilities = model.probabilities(context << 32 | symbols)
        assert (probabilities > 0).all() and probabilities.sum(axis=0) == pytest.approx(
            [1, 1]
        )


def test_unseen_words_back_off_to_stems_and_edge_case_texts_are_scored(spark, examples):
    rng = Random(1)
    model = fit_toxicity_model(examples)
    toxic_suffix_text = " ".join(
        generate_words(rng, 100_000) + [f"grrr{i} boo" for i in range(20_000)]
    )
    texts = [
        "ba de GRRRNEW ki lo grrrother",
        toxic_suffix_text,
        " ".join(generate_words(rng, 50)),
        *EDGE_CASE_TEXTS,
    ]
    scores = [
        row.score
        for row in score_toxicity(corpus(spark, enumerate(texts)), model)
        .select("score")
        .collect()
    ]
    assert all(0.3 <= score <= 1 for score in scores[:2]) and all(
        0 <= score < 0.3 for score in scores[2:]
    )


def test_toxicity_scores_are_independent_of_broadcast_limits(spark, examples):
    docs_df = corpus(
        spark, enumerate([row.text for row in examples.collect()] + EDGE_CASE_TEXTS)
    )
    models = fit_toxicity_model(examples), fit_toxicity_model(
        examples, max_symbols=1, max_bigrams=3
    )
    broadcast_df, joined_df = (score_toxicity(docs_df, model) for model in models)
    assert set(joined_df.columns) == set(broadcast_df.columns) == set(docs_df.columns)
    expected, actual = (
        np.array(collect_sorted_rows(df.select("doc_id", "log_ratio", "score")))
        for df in (broadcast_df, joined_df)
    )
    assert len(actual) == docs_df.count() and actual == pytest.approx(
        expected, abs=1e-9
    )


def test_rare_toxic_word_log_ratio_increases_with_frequency(spark):
    # These words are synthetic placeholders for rare insults.
    rare_words = ["once"] + ["twice"] * 2 + ["thrice"] * 3
    rows = (
        [(f"ba de {word}", 1) for word in rare_words + [""] * 54]
        + [("ba de", 0)] * 237
        + [("ba de mild", 0)] * 3
    )
    model = fit_toxicity_model(corpus(spark, rows, "text string, toxic int"))
    docs_df = corpus(spark, enumerate(["mild", "unseen", "once", "twice", "thrice"]))
    mild, unseen, once, twice, thrice = (
        row.log_ratio for row in score_toxicity(docs_df, model).sort("doc_id").collect()
    )
    assert mild < once < twice < thrice and mild < unseen < thrice


def test_toxicity_score_is_near_zero_without_training_labels(spark):
    model = fit_toxicity_model(corpus(spark, [], "text string, toxic int"))
    assert score_toxicity(corpus(spark, [(None, "boo")]), model).first().score < 1e-6
    assert score_toxicity(corpus(spark, []), model).collect() == []
