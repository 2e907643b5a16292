"""Store similarity search based on weekly traffic patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    map_from_entries,
    struct,
    transform,
)

from doortally.models.neighbours import nearest_neighbours
from doortally.operators.days import hourly_array
from doortally.operators.doors import with_store
from doortally.operators.readings import get_healthy_days
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.scratch import materialize
from doortally.sources.tables import Tables


def similar_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    places: int = 5,
    recall: float = 0.97,
    seed: int = 0,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Find each store's nearest neighbours by weekly traffic pattern.

    Distances are exact. The approximate neighbours are refined until they reach ``recall``, measured against
    an exact search for a sample of stores. If refinement stalls first, all stores fall back to exact search.
    """
    tables = Tables(spark, data_dir)
    patterns = compute_weekly_patterns(
        with_store(get_healthy_days(tables.readings, schedule), tables.doors), schedule
    )
    neighbours = nearest_neighbours(
        materialize(patterns.toDF("id", "vector")), places, recall, seed
    )
    return neighbours.toDF("store_id", "place", "similar_store_id", "distance")


def compute_weekly_patterns(
    days: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Compute each store's ``pattern``: its mean count per open weekday and hour (0 if missing), normalized to sum to 1."""
    weekday_means = (
        days.groupBy("store_id", F.weekday("open_date").alias("weekday"))
        .agg(hourly_array("coalesce(avg(counts[{i}]), 0)", schedule).alias("means"))
        .groupBy("store_id")
        .agg(map_from_entries(collect_list(struct("weekday", "means"))).alias("week"))
    )
    zero_counts = array_repeat(lit(0.0), schedule.slots_per_day)
    means = concat(
        *(
            coalesce(col("week")[weekday], zero_counts)
            for weekday in schedule.open_weekdays
        )
    )
    return (
        weekday_means.withColumn("means", means)
        .withColumn("total", aggregate("means", lit(0.0), lambda acc, x: acc + x))
        .filter(col("total") > 0)
        .select(
            "store_id",
            transform("means", lambda mean: mean / col("total")).alias("pattern"),
        )
    )
