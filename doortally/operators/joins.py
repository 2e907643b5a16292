"""Lookup joins that handle large dimension tables and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
)

from doortally.sources.sizes import fits_broadcast

HASH_SLOTS_PER_PARTITION = 16


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension, broadcasting it if small enough and otherwise using :func:`salted_join`."""
    if fits_broadcast(dimension):
        return facts.join(broadcast(dimension), list(join_keys), how)
    return salted_join(facts, dimension, join_keys, how, like)


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti shuffle join, salting hot keys to spread them across partitions.

    One pass measures key skew (see :func:`compute_salt_factor`), and only the dimension rows of hot keys
    are replicated. If the facts are expensive to compute, pass a cheaper DataFrame with the same key
    distribution as ``like`` to be measured instead.

    The salt is a hash of the fact row, so partitioning is deterministic across task retries.
    """
    salt_factor = compute_salt_factor(facts if like is None else like, join_keys)
    if salt_factor is None:
        return facts.join(dimension.hint("merge"), list(join_keys), how)
    salted = facts.withColumn("_salt", pmod(F.hash(*facts.columns), salt_factor))
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), salt_factor - 1))
    )
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def compute_salt_factor(
    df: DataFrame, keys: Sequence[str], min_rows: int = 100, num_tasks: int = 1
) -> Column | None:
    """Compute how many shards each row's key needs so that none exceeds half the average partition size.

    Keys are counted by hash bucket, so the size of the aggregation and its result depends only on the
    number of shuffle partitions, or on ``num_tasks`` if greater. A bucket with at most ``min_rows`` rows
    is never split. Returns None if there are no hot keys.
    """
    num_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), num_tasks
    )
    num_buckets = HASH_SLOTS_PER_PARTITION * num_partitions
    # The result may be applied to another DataFrame, where an equal key of another type would hash differently.
    dtypes = dict(df.dtypes)
    bucket = pmod(
        xxhash64(*(col(key).try_cast(dtypes[key]) for key in keys)), lit(num_buckets)
    )
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    rows_per_shard = max(sum(bucket_counts.values()) // (2 * num_partitions), min_rows)
    if max(bucket_counts.values(), default=0) <= rows_per_shard:
        return None
    salt_factors = ",".join(
        str(-(-bucket_counts.get(i, 1) // rows_per_shard)) for i in range(num_buckets)
    )
    return get(split(lit(salt_factors), ",").cast("array<int>"), bucket.cast("int"))
