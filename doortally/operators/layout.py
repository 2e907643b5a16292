"""Control partitioning and avoid re-evaluating expensive per-row expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from doortally.sources.sizes import estimated_bytes

ROWS_PER_TASK = 400_000
_ROW_GROUP_BYTES = 128 * 2**20


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Spark inlines a regular column's expression into every filter that uses it. Wrapping the columns
    in a single-row generator prevents this.
    """
    computed = df.withColumns(columns)
    passthrough_cols = [name for name in df.columns if name not in columns]
    return computed.select(*passthrough_cols, inline(array(struct(*columns))))


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input with too few row groups to use every core. Larger inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) >= num_cores * _ROW_GROUP_BYTES:
        return df
    return df.repartition(num_cores, key)


def estimate_num_tasks(row_count: int) -> int:
    """Estimate the number of tasks needed to sort or group ``row_count`` rows with little memory per task."""
    return row_count // ROWS_PER_TASK + 1


def repartition_by_keys(df: DataFrame, num_tasks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into ``num_tasks`` partitions, or let Spark choose if that would underuse the cluster.

    By default, Spark caps the partition count at the session setting and coalesces by compressed size,
    which is a poor estimate of the memory needed to sort and group the rows.
    """
    spark = df.sparkSession
    parallelism = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > parallelism
        else df.repartition(*keys)
    )
