"""Catalog profiles estimated from the readings."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    pandas_udf,
    sort_array,
    struct,
)

from doortally.operators.days import explode_present_hours
from doortally.operators.doors import filter_known_doors
from doortally.operators.readings import get_healthy_days
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.tables import Tables

CLIP_DEVIATIONS = 3
_PROFILE_SCHEMA = (
    "avg_passes DOUBLE, std_passes DOUBLE, kept_nb BIGINT, removed_nb BIGINT"
)


def robust_door_profiles(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Estimate each door's unweighted hourly mean and standard deviation, removing outliers by sigma clipping."""
    tables = Tables(spark, data_dir)
    days = filter_known_doors(
        get_healthy_days(tables.readings, schedule).repartition("door_name"),
        tables.doors,
    )
    values = explode_present_hours(days, schedule).select(
        "door_name", (col("visits_nb") / schedule.weight()).alias("value")
    )
    return sigma_clipped_stats(values.where(isnotnull("value")))


def sigma_clipped_stats(values: DataFrame) -> DataFrame:
    """Compute per-door statistics after iteratively dropping each ``value`` beyond three standard deviations.

    Spark aggregates each door's values into a histogram, which stays small as history grows because counts
    repeat. Clipping runs on that histogram, so additional iterations need no further pass over the data.
    """
    histograms = (
        values.groupBy("door_name", "value")
        .count()
        .groupBy("door_name")
        .agg(sort_array(collect_list(struct("value", "count"))).alias("bins"))
    )
    profile = pandas_udf(_sigma_clip_histograms, _PROFILE_SCHEMA)(
        "bins.value", "bins.count"
    )
    return histograms.select("door_name", profile.alias("profile")).select(
        "door_name", "profile.*"
    )


def _sigma_clip_histograms(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame(
        map(_sigma_clip, values, counts),
        columns=["avg_passes", "std_passes", "kept_nb", "removed_nb"],
    )


def _sigma_clip(
    values: np.ndarray, counts: np.ndarray
) -> tuple[float, float, int, int]:
    initial_count = counts.sum()
    while True:
        # Shift by the first value so that identical values have a standard deviation of exactly 0.
        mean = values[0] + counts @ (values - values[0]) / counts.sum()
        std = np.sqrt(counts @ (values - mean) ** 2 / counts.sum())
        is_inlier = np.abs(values - mean) <= CLIP_DEVIATIONS * std + 1e-9
        if is_inlier.all():
            return mean, std, counts.sum(), initial_count - counts.sum()
        values = values[is_inlier]
        counts = counts[is_inlier]
