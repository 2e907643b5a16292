"""Test that fuzzy name matching keeps intermediate results small, using synthetic names."""

from random import Random

from doortally.operators.spelling import find_closest_names
from doortally.sources.scratch import materialize
from tests.support import assert_same_rows, collect_sorted_rows


def assert_suggests(spark, expected):
    inputs = [[(row[0],) for row in expected], sorted({(row[1],) for row in expected})]
    input_dfs = [spark.createDataFrame(rows, "name STRING") for rows in inputs]
    assert_same_rows(
        collect_sorted_rows(find_closest_names(*input_dfs, "name")), expected
    )


def test_false_positive_candidate_pairs_are_not_materialized(spark, monkeypatch):
    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    rng, row_counts = Random(0), []
    catalog = ["".join(rng.choices("ab", k=40)) for _ in range(300)]
    monkeypatch.setattr("doortally.operators.spelling.materialize", materialize_spy)
    assert_suggests(spark, [(f"{name}a", name, 1) for name in catalog])
    assert max(row_counts) <= sum(map(len, catalog))


def test_deletion_variants_match_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("doortally.operators.layout.ROWS_PER_TASK", 500, raising=False)
    typos = {"D": 0, "x": 1, "xy": 2}
    assert_suggests(
        spark,
        [
            (f"{typo}{n:03}", f"d{n:03}", edits)
            for n in range(200)
            for typo, edits in typos.items()
        ],
    )
