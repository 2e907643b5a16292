from random import Random

import numpy as np
import pytest

import corpus_pipeline
from doortally.llm.corpus import bloom_prefilter, exclude_documents
from doortally.sources.scratch import materialize
from tests.llm.corpora import corpus, apply_random_edits, generate_words
from tests.support import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_words(Random(9), 12)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    corpus(spark, [(1, " ".join(PASSAGE))], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    corpus(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    return data_dir


def test_each_stage_drops_only_expected_documents(spark, folder):
    rng = Random(0)
    words_by_id = {
        doc_id: generate_words(rng, 100_000 if doc_id == 5 else 120)
        for doc_id in range(40)
    }
    # The password below is a dummy test value.
    words_by_id |= {
        50: words_by_id[0],
        51: apply_random_edits(rng, words_by_id[1], 1),
        52: words_by_id[2][:30] + PASSAGE,
    }
    words_by_id |= {53: [*words_by_id[3][:30], "password=not-a-real-one"]}
    rows = [
        (doc_id, " ".join(words), "aa" if doc_id % 7 else None, None, -1)
        for doc_id, words in words_by_id.items()
    ]
    rows += [
        (doc_id, " ".join(generate_words(rng, 90, "zor vex qua")), "bb", "web", None)
        for doc_id in range(100, 140)
    ]
    rows += [
        (60, None, "aa", None, None),
        (61, "", None, None, 0),
        (62, "12 + 3", "aa", None, 6),
    ]
    rows += [rows[4], (None, " ".join(generate_words(rng, 50)), "aa", None, None)]
    docs_df = materialize(corpus(spark, rows, DOCUMENTS_SCHEMA))

    def collect_doc_ids(df):
        return {row.doc_id for row in df.select("doc_id").collect()}

    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder))
        assert output_df.schema == docs_df.schema
        dropped_by_stage[name], docs_df = (
            collect_doc_ids(docs_df) - collect_doc_ids(output_df),
            output_df,
        )
    assert dropped_by_stage == {
        "language_id": {60, 61, 62},
        "near_duplicates": {50, 51, None},
        "decontamination": {52},
        "secret_scan": set(),
    }
    texts = {
        row.doc_id: row.text
        for row in docs_df.filter(
            "n_chars = length(text) AND score = 'score'"
        ).collect()
    }
    assert (
        len(texts) == docs_df.count()
        and texts[53].endswith("password=[REDACTED]")
        and texts[5] == " ".join(words_by_id[5])
    )
    assert collect_doc_ids(corpus_pipeline.pack(spark, docs_df, folder)) == set(texts)


def test_near_deduplication_compares_only_the_retained_row_per_doc_id(spark, folder):
    rng = Random(0)
    original_rows = [(i, " ".join(["z", *generate_words(rng, 40)])) for i in range(20)]
    unique_rows = [
        (100 + i, " ".join(["a", *generate_words(rng, 40)])) for i in range(20)
    ]
    duplicate_rows = [(100 + doc_id, text) for doc_id, text in original_rows]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, corpus(spark, original_rows + unique_rows + duplicate_rows), folder
    )
    assert (
        collect_sorted_rows(deduplicated_df.select("doc_id", "text"))
        == original_rows + unique_rows
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    assert result_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert result_df.collect() == []


def test_saturated_bloom_filter_false_positives_do_not_drop_documents(
    spark, monkeypatch
):
    monkeypatch.setattr("doortally.llm.corpus.FILTER_SLOTS", 16)
    docs_df = spark.range(2000).toDF("doc_id")
    excluded_df = spark.range(0, 2000, 4).toDF("doc_id")
    assert 500 < bloom_prefilter(docs_df, "doc_id", excluded_df).count() < 2000
    assert collect_sorted_rows(exclude_documents(docs_df, excluded_df)) == [
        (doc_id,) for doc_id in range(2000) if doc_id % 4
    ]
