"""Test approximate aggregations and stratified sampling against exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from doortally.quality.deliveries import delivery_delay_quantiles
from doortally.quality.inspections import inspection_sample, stratified_sample
from doortally.reports.callers import distinct_callers
from doortally.reports.traffic import visit_quantiles
from tests.support import run_query, collect_sorted_rows


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, quantiles, values, rank_error):
    values = np.array(values)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        assert estimate in values
        assert (values < estimate).mean() <= quantile + rank_error
        assert (values <= estimate).mean() >= quantile - rank_error


def test_visit_quantiles_are_within_rank_error(spark, folder):
    sql = """SELECT store_format, isodow(open_date) - 1, hour, list(visits_nb)
        FROM {{ store_readings }} JOIN stores USING (store_id) WHERE visits_nb IS NOT NULL GROUP BY ALL"""
    groups = {row[:3]: row[3] for row in run_query(folder, sql)}
    result = collect_sorted_rows(visit_quantiles(spark, folder))
    assert {row[:3]: row[3] for row in result} == {
        key: len(values) for key, values in groups.items()
    }
    for row in result:
        assert_quantiles(row[4:], [0.5, 0.9, 0.99], groups[row[:3]], 0.005)


def test_delay_quantiles_are_within_rank_error(spark, folder):
    sql = """SELECT received_at::DATE, list((epoch_us(received_at) - epoch_us(ts)) / 1e6)
        FROM (SELECT DISTINCT * FROM passages WHERE ts IS NOT NULL) GROUP BY ROLLUP (received_at::DATE)"""
    groups = dict(run_query(folder, sql))
    result = collect_sorted_rows(delivery_delay_quantiles(spark, folder))
    assert {row[0]: row[1] for row in result} == {
        day: len(values) for day, values in groups.items()
    }
    for row in result:
        assert_quantiles(row[2:], [0.5, 0.95, 0.99], groups[row[0]], 0.001)


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    sql = """SELECT day, count(*), count(DISTINCT caller_id),
            (SELECT count(DISTINCT caller_id) FROM requests WHERE requested_at::DATE BETWEEN day - 6 AND day),
            count(DISTINCT (door_name, date_text)) FILTER (door_name IS NOT NULL AND date_text IS NOT NULL)
        FROM (SELECT *, requested_at::DATE AS day FROM requests) GROUP BY day ORDER BY day"""
    for approx_row, exact_row in zip(
        collect_sorted_rows(distinct_callers(spark, folder)),
        run_query(folder, sql),
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        for estimate, count in zip(approx_row[2:], exact_row[2:], strict=True):
            assert abs(estimate - count) <= (max(0.05 * count, 2) if count else 0)


def test_sample_has_up_to_three_uninspected_readings_per_stratum(spark, folder):
    sql = """SELECT store_id,
            CASE WHEN visits_nb IS NULL THEN 'empty' WHEN visits_nb % 1 = 0 THEN 'whole' ELSE 'fractional' END,
            list((door_name, open_date, hour))
        FROM {{ store_readings }} ANTI JOIN inspections USING (door_name, open_date, hour) GROUP BY ALL"""
    strata = {row[:2]: set(row[2]) for row in run_query(folder, sql)}
    samples_by_stratum = defaultdict(list)
    for row in collect_sorted_rows(inspection_sample(spark, folder)):
        samples_by_stratum[row[:2]].append(row[2:])
    assert samples_by_stratum.keys() == strata.keys()
    for key, candidates in strata.items():
        size = min(3, len(candidates))
        assert [(sample[0], sample[-1]) for sample in samples_by_stratum[key]] == [
            (n + 1, len(candidates) / size) for n in range(size)
        ]
        assert (
            len({sample[1:4] for sample in samples_by_stratum[key]} & candidates)
            == size
        )


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    slots_df = spark.range(24_000).selectExpr(
        "id DIV 12 AS store_id",
        "string(id DIV 12) AS door_name",
        "DATE '2024-01-01' AS open_date",
        "int(8 + id % 12) AS hour",
        "1D AS visits_nb",
    )
    sample = collect_sorted_rows(stratified_sample(slots_df, 3, seed=1))
    assert sample == collect_sorted_rows(
        stratified_sample(slots_df.repartition(5), 3, seed=1)
    )
    assert sample != collect_sorted_rows(stratified_sample(slots_df, 3, seed=2))
    counts_by_hour = Counter(row[5] for row in sample)
    assert all(abs(counts_by_hour[hour] - 500) < 80 for hour in range(8, 20))
