"""Test the models against brute-force references, their defining equations or held-out data."""

from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from doortally.models import kmeans, neighbours
from doortally.models.anomalies import unusual_door_days
from doortally.models.fault_scores import classify_sensor_faults
from doortally.models.forecasts import forecast_hourly_visits, forecast_store_days
from doortally.models.neighbours import nearest_neighbours
from doortally.models.profiles import robust_door_profiles
from doortally.models.shapes import cluster_door_shapes
from doortally.models.similarity import similar_stores
from doortally.models.traffic_index import territory_traffic_index
from doortally.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    door,
    open_dates,
    run_query,
    make_readings,
    collect_sorted_rows,
    write_tables,
)

KNOWN_HEALTHY_SQL = (
    "(SELECT * FROM {{ current_readings }} JOIN doors USING (door_name) WHERE healthy)"
)


@pytest.fixture(params=["medium", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_last_date(folder):
    return run_query(folder, "SELECT max(open_date) FROM {{ current_readings }}")[0][0]


def test_profiles_match_iterative_sigma_clipping(spark, folder):
    sql = f"SELECT door_name, list(visits_nb / weight) FROM {KNOWN_HEALTHY_SQL} JOIN {{{{ hour_weights }}}} USING (hour)"
    expected = []
    for name, values in run_query(folder, sql + " GROUP BY 1"):
        inliers = np.array(values)
        while not (
            is_inlier := np.abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9
        ).all():
            inliers = inliers[is_inlier]
        expected.append(
            (
                name,
                float(inliers.mean()),
                float(inliers.std()),
                len(inliers),
                len(values) - len(inliers),
            )
        )
    assert_same_rows(collect_sorted_rows(robust_door_profiles(spark, folder)), expected)


def assert_index_reproduces_the_sums(spark, folder):
    sql = f"""SELECT territory, open_date, door_name, hour, visits_nb
        FROM {KNOWN_HEALTHY_SQL} JOIN stores USING (store_id) WHERE territory IS NOT NULL"""
    slots = pd.DataFrame(
        run_query(folder, sql), columns=["territory", "date", "door", "hour", "count"]
    )
    result = collect_sorted_rows(territory_traffic_index(spark, folder))
    index = pd.DataFrame(
        result, columns=["territory", "date", "slots", "visits", "level"]
    )
    index = index.set_index(["territory", "date"])
    slots = slots.join(index["level"], on=["territory", "date"])
    sums = slots.groupby(["door", "hour"])[["count", "level"]].transform("sum")
    slots["modelled"] = (slots["level"] * sums["count"] / sums["level"]).fillna(0)
    daily_groups = slots.groupby(["territory", "date"])
    assert daily_groups.size().to_dict() == index["slots"].to_dict()
    assert daily_groups["count"].sum().to_dict() == index["visits"].to_dict()
    assert daily_groups["modelled"].sum().to_dict() == pytest.approx(
        index["visits"].to_dict(), rel=1e-8
    )
    assert ((index["level"] == 0) == (index["visits"] == 0)).all()
    for _, territory in index.groupby("territory"):
        assert territory["level"].mean() == pytest.approx(
            1 if territory["visits"].any() else 0
        )


def test_traffic_index_reproduces_observed_sums(spark, folder):
    assert_index_reproduces_the_sums(spark, folder)


def test_traffic_index_handles_doors_with_minimal_date_overlap(spark, tmp_path):
    dates = open_dates(44)
    chained = [
        (f"d{i}", dates[i + j], [(1 + 40 * (i % 3)) * (2 + (i + 2 * j) % 5)])
        for i in range(40)
        for j in (0, 1)
    ]
    isolated = [
        ("island", dates[42], [5]),
        ("island", dates[43], [0]),
        ("shut", dates[0], [0]),
        ("once", dates[0], [3]),
    ]
    folder = write_tables(
        tmp_path,
        readings=make_readings(chained + isolated),
        doors=[
            *(door(f"d{i}") for i in range(40)),
            door("island"),
            door("shut", 2),
            door("once", 3),
        ],
        stores=[
            (store_id, "store", f"t{store_id}", None, None) for store_id in (1, 2, 3)
        ],
    )
    assert_index_reproduces_the_sums(spark, folder)


def test_traffic_index_handles_long_history(spark, tmp_path):
    rng = np.random.default_rng(0)
    dates = open_dates(1000)
    door_dates = {"early": dates[:600], "late": dates[400:], "weekly": dates[::6]}
    days = [
        (name, day, rng.poisson(20 + 30 * day.weekday(), 2))
        for name, active in door_dates.items()
        for day in active
    ]
    tables = {
        "doors": list(map(door, door_dates)),
        "stores": [(1, "store", "north", None, None)],
    }
    assert_index_reproduces_the_sums(
        spark, write_tables(tmp_path, readings=make_readings(days), **tables)
    )


def test_traffic_index_converges_to_asymptotic_solution(spark, tmp_path):
    first_date, second_date = open_dates(2)
    readings = make_readings(
        [("a", first_date, [5]), ("a", second_date, [0]), ("b", second_date, [3])]
    )
    tables = {
        "doors": [door("a"), door("b")],
        "stores": [(1, "store", "north", None, None)],
    }
    assert_index_reproduces_the_sums(
        spark, write_tables(tmp_path, readings=readings, **tables)
    )


def pairwise_distances(vectors, others):
    return np.linalg.norm(vectors[:, None] - others, axis=2)


def best_clustering_cost(vectors, k):
    rng, costs = np.random.default_rng(7), []
    for _ in range(60):
        centroids = rng.choice(vectors, k, replace=False)
        for _ in range(20):
            labels = pairwise_distances(vectors, centroids).argmin(axis=1)
            centroids = np.array(
                [vectors[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append((pairwise_distances(vectors, centroids).min(axis=1) ** 2).sum())
    return min(costs)


def test_door_shape_clusters_converge_with_near_optimal_cost(spark, folder, tmp_path):
    sql = f"""SELECT door_name, list(mean ORDER BY hour)
        FROM (SELECT door_name, hour, avg(visits_nb) AS mean FROM {KNOWN_HEALTHY_SQL} GROUP BY ALL)
        GROUP BY 1 HAVING count(*) = 12 AND max(mean) > 0"""
    means = dict(run_query(folder, sql))
    names, *columns = zip(
        *collect_sorted_rows(cluster_door_shapes(spark, folder, tmp_path)), strict=True
    )
    shapes, labels, distances = map(np.array, columns)
    centroids = np.array([shapes[labels == label].mean(axis=0) for label in range(4)])
    assert sorted(names) == sorted(means)
    assert np.allclose(
        shapes, [np.array(means[name]) / np.mean(means[name]) for name in names]
    )
    assert np.allclose(
        distances, np.linalg.norm(shapes - centroids[labels], axis=1), atol=1e-9
    )
    assert (
        pairwise_distances(shapes, centroids).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert (distances**2).sum() <= 1.25 * best_clustering_cost(shapes, 4)
    assert np.allclose(
        [
            row[2]
            for row in collect_sorted_rows(
                spark.read.parquet(f"{tmp_path}/shape_weights")
            )
        ],
        centroids.ravel(),
    )


def test_kmeans_iterates_until_convergence(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 3)) + 4 * np.eye(3)[rng.integers(3, size=2000)]
    weights = np.where(np.arange(2000) == 0, 1000, 1)
    rows = zip(vectors.tolist(), weights.tolist(), strict=True)
    points = spark.createDataFrame(rows, "vector ARRAY<DOUBLE>, weight LONG")
    centroids, means = kmeans.fit_kmeans(
        materialize(points.coalesce(2)), 3, seed=0, passes_per_start=1
    )
    labels = pairwise_distances(vectors, centroids).argmin(axis=1)
    assert np.allclose(
        means,
        [
            np.average(vectors, axis=0, weights=weights * (labels == c))
            for c in range(3)
        ],
    )
    assert (pairwise_distances(vectors, means).argmin(axis=1) == labels).mean() >= 0.99


def assert_mostly_nearest(result, vectors, k=5):
    actual = defaultdict(list)
    ids = list(vectors)
    hits = []
    for query_id, rank, neighbour_id, distance in collect_sorted_rows(result):
        actual[query_id].append((distance, neighbour_id))
        assert rank == len(actual[query_id])
    matrix = np.array(list(vectors.values()))
    for query_id, vector in vectors.items():
        distances = dict(zip(ids, np.linalg.norm(matrix - vector, axis=1), strict=True))
        del distances[query_id]
        assert actual[query_id] == sorted(set(actual[query_id])) and len(
            actual[query_id]
        ) == min(k, len(distances))
        for distance, neighbour_id in actual[query_id]:
            assert distance == pytest.approx(distances[neighbour_id], abs=1e-9)
        hits += [
            distances[neighbour_id] <= sorted(distances.values())[:k][-1]
            for _, neighbour_id in actual[query_id]
        ]
    assert sum(hits) >= 0.9 * len(hits)


def test_similar_stores_meet_recall_threshold(spark, folder):
    sql = """SELECT store_id, (isodow(open_date) - 1) * 12 + hour - 8, avg(visits_nb)
        FROM {{ store_readings }} WHERE healthy GROUP BY ALL"""
    means = defaultdict(lambda: np.zeros(72))
    for store, position, mean in run_query(folder, sql):
        means[store][position] = mean
    patterns = {
        store: values / values.sum() for store, values in means.items() if values.any()
    }
    assert_mostly_nearest(similar_stores(spark, folder), patterns)


@pytest.mark.parametrize("count", [1, 7, 1500])
def test_knn_recall_on_random_vectors_with_duplicates(spark, count):
    matrix = np.random.default_rng(count).random((count, 24))
    matrix[::3] = matrix[0]
    points = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "id BIGINT, vector ARRAY<DOUBLE>"
    )
    assert_mostly_nearest(
        nearest_neighbours(points, 5, 0.97, seed=0, tile_rows=100),
        dict(enumerate(matrix)),
    )


def test_knn_recall_when_many_stores_differ_only_by_poisson_noise(spark):
    counts = np.random.default_rng(0).poisson(50, (16_000, 72))
    matrix = counts / counts.sum(axis=1, keepdims=True)
    points = materialize(
        spark.createDataFrame(
            pa.table({"id": np.arange(len(matrix)), "vector": list(matrix)})
        )
    )
    actual = np.array(
        collect_sorted_rows(
            nearest_neighbours(points, 5, 0.97, seed=0).select("id", "neighbour")
        )
    )
    assert (np.bincount(actual[:, 0], minlength=len(matrix)) == 5).all()
    expected = {
        i: np.linalg.norm(matrix - matrix[i], axis=1).argsort()[1:6]
        for i in range(0, len(matrix), 32)
    }
    assert (
        np.mean(
            [
                np.isin(actual[actual[:, 0] == i, 1], nearest)
                for i, nearest in expected.items()
            ]
        )
        >= 0.97
    )


@pytest.mark.parametrize("count, block_rows", [(1, 2), (4, 1), (300, 70)])
def test_blocked_knn_is_exact_and_breaks_ties_by_lowest_id(spark, count, block_rows):
    matrix = np.random.default_rng(0).integers(0, 4, (count, 4)).astype(float)
    points = spark.createDataFrame(
        pa.table({"id": np.arange(count), "vector": list(matrix)})
    )
    expected = []
    for query_id, vector in enumerate(matrix):
        ranked = np.linalg.norm(matrix - vector, axis=1).argsort(kind="stable")
        expected += [
            (query_id, rank, neighbour_id)
            for rank, neighbour_id in enumerate(ranked[ranked != query_id][:5], 1)
        ]
    actual = neighbours.exact_knn(points, points, 5, block_rows)
    assert collect_sorted_rows(actual.select("id", "place", "neighbour")) == expected


def test_knn_candidate_pairs_grow_subquadratically(spark, monkeypatch):
    def compare_and_count_pairs(members, k):
        pair_counts[-1] += (
            members.groupBy("group").count().selectExpr("sum(count * count)").first()[0]
        )
        return compare_groups(members, k)

    pair_counts = []
    compare_groups = neighbours.compare_groups
    monkeypatch.setattr(neighbours, "compare_groups", compare_and_count_pairs)
    for count in (200, 2000):
        pair_counts.append(0)
        matrix = np.random.default_rng(0).random((count, 8))
        points = spark.createDataFrame(
            list(enumerate(matrix.tolist())), "id BIGINT, vector ARRAY<DOUBLE>"
        )
        nearest_neighbours(points, 5, 0.97, seed=0, tile_rows=100)
    assert pair_counts[1] < 30 * pair_counts[0]


def test_hourly_forecast_beats_seasonal_naive_baseline(spark, medium, tmp_path):
    sql = f"SELECT door_name, open_date, hour, visits_nb FROM {KNOWN_HEALTHY_SQL}"
    counts = {row[:3]: row[3] for row in run_query(medium, sql)}
    test_start = get_last_date(medium) - timedelta(6)
    doors = {name for name, day, _ in counts if day < test_start}
    result = collect_sorted_rows(forecast_hourly_visits(spark, medium, tmp_path))
    assert [row[:3] for row in result] == sorted(
        product(doors, open_dates(6, test_start), range(8, 20))
    )
    errors = []
    for name, day, hour, actual, forecast in result:
        assert actual == counts.get((name, day, hour)) and 0 <= forecast < np.inf
        if (
            actual is not None
            and (baseline := counts.get((name, day - timedelta(7), hour))) is not None
        ):
            errors.append((abs(forecast - actual), abs(baseline - actual)))
    model_mae, baseline_mae = np.mean(errors, axis=0)
    assert model_mae <= 0.9 * baseline_mae
    report = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/hourly_forecast_errors")
    )
    assert report == [
        pytest.approx((len(errors), model_mae, baseline_mae, model_mae / baseline_mae))
    ]


def test_store_prediction_intervals_have_about_80_percent_coverage(
    spark, medium, tmp_path
):
    sql = "SELECT store_id, open_date, sum(visits_nb) FROM {{ store_readings }} WHERE healthy GROUP BY ALL"
    totals = {row[:2]: row[2] for row in run_query(medium, sql)}
    test_start = get_last_date(medium) - timedelta(13)
    stores = sorted({store for store, day in totals if day < test_start})
    result = collect_sorted_rows(forecast_store_days(spark, medium, tmp_path))
    assert [row[:3] for row in result] == [
        (*key, totals.get(key)) for key in product(stores, open_dates(12, test_start))
    ]
    assert all(
        0 <= low <= forecast <= high < np.inf for *_, forecast, low, high in result
    )
    actual, _, low, high = np.array([row[2:] for row in result if row[2] is not None]).T
    coverage = ((low <= actual) & (actual <= high)).mean()
    assert 0.7 <= coverage <= 0.92
    assert (high - low <= 0.8 * actual).mean() >= 0.5
    assert spark.read.parquet(
        f"{tmp_path}/store_forecast_ranges"
    ).first().coverage == pytest.approx(coverage)


@pytest.mark.parametrize(
    ("job", "days"), [(forecast_hourly_visits, 7), (forecast_store_days, 14)]
)
def test_forecasts_have_no_test_period_leakage(spark, awkward, tmp_path, job, days):
    cutoff = get_last_date(awkward) - timedelta(days)
    sql = f"SELECT * REPLACE (if(open_date > '{cutoff}', 999, visits_nb) AS visits_nb) FROM readings"
    altered = write_tables(
        tmp_path,
        readings=run_query(awkward, sql),
        doors=run_query(awkward, "FROM doors"),
    )
    before, after = (
        collect_sorted_rows(job(spark, tables).drop("actual_nb", "actual_visits"))
        for tables in (awkward, altered)
    )
    assert before and all(0 <= row[-1] < np.inf for row in before)
    assert_same_rows(before, after)


def compute_roc_auc(rows):
    faulty_scores, ok_scores = (
        np.array([row[5] for row in rows if row[4] == label])
        for label in ("dysfunction", "ok")
    )
    return (np.sign(faulty_scores[:, None] - ok_scores).mean() + 1) / 2


def test_fault_scores_meet_auc_thresholds_on_held_out_labels(spark, medium, tmp_path):
    sql = f"""SELECT door_name, open_date, hour, visits_nb, if(verdict IN ('ok', 'dysfunction'), verdict, NULL)
        FROM {{{{ current_readings }}}} LEFT JOIN inspections USING (door_name, open_date, hour)
        WHERE visits_nb IS NOT NULL AND open_date > '{get_last_date(medium) - timedelta(14)}'
        QUALIFY row_number() OVER (PARTITION BY door_name, open_date, hour ORDER BY inspection_id DESC) = 1"""
    result = collect_sorted_rows(classify_sensor_faults(spark, medium, tmp_path))
    assert_same_rows([row[:5] for row in result], run_query(medium, sql))
    assert all(0 <= row[5] <= 1 for row in result)
    auc_scores = [
        compute_roc_auc(result),
        compute_roc_auc([row for row in result if row[3].is_integer()]),
    ]
    assert auc_scores[0] >= 0.9 and auc_scores[1] >= 0.8
    report = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/fault_score_quality"))
    assert [row[-1] for row in report] == pytest.approx(auc_scores, abs=0.002)


def test_fault_scores_have_no_test_label_leakage(spark, small, tmp_path):
    train_inspections = run_query(
        small,
        f"FROM inspections WHERE open_date <= '{get_last_date(small) - timedelta(14)}'",
    )
    altered = write_tables(
        tmp_path,
        readings=run_query(small, "FROM readings"),
        inspections=train_inspections,
    )
    assert_same_rows(
        *(
            collect_sorted_rows(classify_sensor_faults(spark, tables).drop("label"))
            for tables in (small, altered)
        )
    )


def test_scaled_counts_score_highest_without_labels(spark, tmp_path):
    dates = open_dates(8)
    days = [("north", day, [100] * 12) for day in dates[2:]]
    days += [
        ("north", dates[0], [10] + [100] * 11),
        ("north", dates[1], [10.1] + [100] * 11),
    ]
    result = collect_sorted_rows(
        classify_sensor_faults(
            spark, write_tables(tmp_path, readings=make_readings(days))
        )
    )
    assert sorted(row[3] for row in result if row[5] > 0.5) == [10, 10.1]


def test_ranks_injected_anomalies_but_not_known_faults_or_holidays(spark, tmp_path):
    rng = np.random.default_rng(0)
    dates = open_dates(48)
    shape = np.array([20] * 4 + [60] * 2 + [30] * 4 + [80] * 2)
    holiday = dates[20]
    days = {
        (f"d{i}", day): rng.poisson(shape * (0.6 if day == holiday else 1))
        for i in range(20)
        for day in dates
    }
    anomalies = {
        ("d0", dates[3]): ("surge", shape * 2),
        ("d1", dates[9]): ("slump", shape // 3),
        ("d2", dates[15]): ("spike", shape + np.eye(12)[1] * 120),
        ("d3", dates[27]): ("odd_shape", np.roll(shape, 2)),
    }
    known_faults = {
        ("d4", dates[5]): [*shape[:11], 8],
        ("d5", dates[6]): [None, 2.1, *shape[2:]],
    }
    days |= {key: values for key, (_, values) in anomalies.items()} | known_faults
    folder = write_tables(
        tmp_path,
        readings=make_readings((*key, values) for key, values in days.items()),
        doors=[door(f"d{i}") for i in range(20)],
        stores=[(1, "store", None, None, None)],
    )
    ranked = (
        unusual_door_days(spark, folder).orderBy("score", ascending=False).collect()
    )
    top_reasons = {
        (row.door_name, row.open_date): row.reason for row in ranked[: len(anomalies)]
    }
    assert top_reasons == {key: reason for key, (reason, _) in anomalies.items()}
    assert not known_faults.keys() & {(row.door_name, row.open_date) for row in ranked}
    assert sum(row.open_date == holiday for row in ranked) <= 2


def test_reports_all_anomalous_days_including_partial_days(spark, tmp_path):
    rng = np.random.default_rng(0)
    dates = open_dates(24)
    days = {(f"d{i}", day): rng.poisson(50, 12) for i in range(60) for day in dates}
    surges = {(f"d{i}", dates[i % 6]): [400] * (1 + i % 3) for i in range(18)}
    readings = make_readings((*key, values) for key, values in (days | surges).items())
    folder = write_tables(
        tmp_path, readings=readings, doors=[door(f"d{i}") for i in range(60)]
    )
    anomalies = (
        unusual_door_days(spark, folder).where(f"week_start = '{dates[0]}'").collect()
    )
    assert surges.keys() <= {
        (row.door_name, row.open_date) for row in anomalies if row.reason == "surge"
    }
    assert sorted(row.place for row in anomalies) == list(range(1, len(anomalies) + 1))
