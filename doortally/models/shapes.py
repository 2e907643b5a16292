"""Clustering of doors by shape, their normalized hourly traffic profile."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, sqrt

from doortally.models import kmeans
from doortally.operators.days import day_sum, hourly_array
from doortally.operators.doors import filter_known_doors
from doortally.operators.readings import get_healthy_days
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.scratch import cached, materialize
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables


def cluster_door_shapes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = 4,
    seed: int = 0,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Cluster doors by their hourly traffic shape, so that each cluster can have its own hourly weights.

    Writes those weights (the mean shape of each cluster) to ``shape_weights``.
    """
    tables = Tables(spark, data_dir)
    shapes = materialize(
        filter_known_doors(
            compute_door_shapes(get_healthy_days(tables.readings, schedule), schedule),
            tables.doors,
        )
    )
    with cached(
        shapes.groupBy(col("shape").alias("vector")).agg(count("*").alias("weight"))
    ) as points:
        centroids, cluster_means = kmeans.fit_kmeans(points, clusters, seed)

    weights = {
        "cluster_id": np.repeat(np.arange(len(cluster_means)), schedule.slots_per_day),
        "hour": np.tile(schedule.hours, len(cluster_means)),
        "weight": cluster_means.ravel(),
    }
    weights_df = spark.createDataFrame(
        pa.table(weights), "cluster_id INT, hour INT, weight DOUBLE"
    )
    Output(spark, output_dir).table("shape_weights", weights_df.hint("rebalance"))

    assignments = shapes.withColumn(
        "cluster_id", kmeans.nearest_centroid("shape", centroids)
    )
    return assignments.withColumn(
        "distance",
        sqrt(get(kmeans.squared_distances("shape", cluster_means), "cluster_id")),
    )


def compute_door_shapes(days: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Compute each door's ``shape``: its mean count per hour, normalized to a mean of 1.

    Doors must have data for every hour to be included.
    """
    hourly_means = days.groupBy("door_name").agg(
        hourly_array("avg(counts[{i}])", schedule).alias("means")
    )
    levels = hourly_means.withColumn(
        "level", day_sum(schedule, "means") / schedule.slots_per_day
    ).filter("level > 0")
    return levels.select(
        "door_name", hourly_array("means[{i}] / level", schedule).alias("shape")
    )
