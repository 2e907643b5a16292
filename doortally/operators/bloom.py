"""Bloom filtering to separate the few rows that need an exact join from the many that can skip the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)


def bloom_join(
    df: DataFrame, key: str, keys_df: DataFrame, how: str, num_buckets: int = 2**20
) -> DataFrame:
    """Join ``df`` to a broadcast Bloom filter of ``keys_df[key]``, at most ``num_buckets`` rows of two longs.

    A semi join keeps every row with a matching key plus a few false positives; an anti join keeps the rest.
    """
    key_hash = xxhash64(key)
    bucket = shiftrightunsigned(key_hash, 18) % num_buckets
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (0, 6, 12)
    )
    bitmask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom = keys_df.groupBy(bucket.alias("filter_slot")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    might_contain = (bucket == bloom["filter_slot"]) & (
        bloom["filter_bits"].bitwiseAND(bitmask) == bitmask
    )
    return df.join(broadcast(bloom), might_contain, how)
