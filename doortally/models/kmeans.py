"""Weighted k-means using Spark MLlib, over all rows of a DataFrame with ``vector`` and ``weight`` columns."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position, col, expr

NUM_STARTS = 12
ITERATIONS_PER_START = 8
CONVERGENCE_FRACTION = 0.999


def fit_kmeans(
    points: DataFrame, k: int, seed: int, passes_per_start: int = ITERATIONS_PER_START
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids used for cluster assignment and the exact means of the resulting clusters.

    The best of several random starts is refined until at least ``CONVERGENCE_FRACTION`` of the total
    weight keeps its assignment after a centroid update. Vectors must be distinct; if there are
    at most ``k``, each forms its own cluster.
    """
    if len(sample_vectors := sorted(row.vector for row in points.take(k + 1))) <= k:
        return np.array(sample_vectors), np.array(sample_vectors)

    def fit_model(run_idx: int) -> KMeansModel:
        params = {
            "k": k,
            "seed": seed * NUM_STARTS + run_idx,
            "maxIter": passes_per_start,
            "initSteps": k - 1,
        }
        return KMeans(weightCol="weight", **params).fit(
            points.withColumn("features", array_to_vector("vector"))
        )

    means = np.array(sample_vectors[:1])
    if k > 1:
        with ThreadPoolExecutor(NUM_STARTS) as pool:
            best_model = min(
                pool.map(fit_model, range(NUM_STARTS)),
                key=lambda model: model.summary.trainingCost,
            )
        means = np.array(best_model.clusterCenters())
    while True:
        centroids = means
        means = _update_centroids(points, means)
        is_unchanged = nearest_centroid("vector", centroids) == nearest_centroid(
            "vector", means
        )
        if (
            points.agg(
                F.sum(col("weight") * is_unchanged.cast("int")) / F.sum("weight")
            ).first()[0]
            >= CONVERGENCE_FRACTION
        ):
            return centroids, means


def squared_distances(vector_col: str, centroids: np.ndarray) -> Column:
    """Return an array of squared Euclidean distances to each centroid."""
    distance_exprs = (
        " + ".join(
            f"pow({vector_col}[{i}] - ({x!r}D), 2)" for i, x in enumerate(centroid)
        )
        for centroid in centroids.tolist()
    )
    return expr(f"array({', '.join(distance_exprs)})").cast("array<double>")


def nearest_centroid(vector_col: str, centroids: np.ndarray) -> Column:
    """Return the zero-based index of the nearest centroid."""
    sq_distances = squared_distances(vector_col, centroids)
    return (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int")


def _update_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Compute weighted cluster means, reinitializing empty clusters with the points farthest from any centroid."""
    mean_exprs = [
        F.sum(col("vector")[i] * col("weight")) / F.sum("weight")
        for i in range(centroids.shape[1])
    ]
    means = dict(
        points.groupBy(nearest_centroid("vector", centroids).alias("cluster"))
        .agg(array(*mean_exprs))
        .collect()
    )
    if empty_clusters := [
        cluster_id for cluster_id in range(len(centroids)) if cluster_id not in means
    ]:
        farthest_points = points.orderBy(
            array_min(squared_distances("vector", centroids)).desc()
        ).take(len(empty_clusters))
        means |= {
            cluster_id: row.vector
            for cluster_id, row in zip(empty_clusters, farthest_points, strict=True)
        }
    return np.array([means[cluster_id] for cluster_id in range(len(centroids))])
