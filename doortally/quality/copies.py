"""Detect door-days that duplicate the same door's earlier counts or another door's counts.

Only complete days are compared: every hour must have a value, with at least five distinct values. Days with
less variation could match by chance.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    isnotnull,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    unix_date,
    xxhash64,
)

from doortally.operators.days import DOOR_DAY_KEY, day_sum, hourly_array
from doortally.operators.doors import filter_known_doors
from doortally.operators.graph import BLOCK_SIZE, build_overlap_graph
from doortally.operators.joins import join_dimension
from doortally.operators.readings import get_current_days
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.scratch import materialize
from doortally.sources.tables import Tables

MIN_DIFFERENT_VALUES = 5
MIN_MIRRORED_DAYS = 3


def get_comparable_days(days: DataFrame, schedule: Schedule = STORE_HOURS) -> DataFrame:
    """Return the complete pivoted days with enough distinct values to compare, adding their total ``visits``."""
    complete_days = days.withColumn("visits", day_sum(schedule)).filter(
        isnotnull("visits")
    )
    # Adding 0 normalises -0.0 to 0.0; otherwise they would count as distinct values.
    distinct_values = array_distinct(hourly_array("counts[{i}] + 0", schedule))
    return complete_days.filter(size(distinct_values) >= MIN_DIFFERENT_VALUES)


def replayed_days(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Find the days on which a sensor sent a duplicate of an earlier day instead of new counts."""
    days = get_comparable_days(
        get_current_days(Tables(spark, data_dir).readings, schedule), schedule
    )
    source_date = F.min("open_date").over(Window.partitionBy("door_name", "counts"))
    return days.select(
        *DOOR_DAY_KEY, source_date.alias("source_date"), "visits"
    ).filter("open_date > source_date")


def mirrored_door_groups(
    spark: SparkSession, data_dir: str, *, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Group doors that duplicate each other's counts, directly or transitively, to avoid double counting."""
    tables = Tables(spark, data_dir)
    return find_mirrored_doors(
        filter_known_doors(
            get_comparable_days(get_current_days(tables.readings, schedule), schedule),
            tables.doors,
        )
    )


def find_mirrored_doors(days: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Find connected components of doors, linking pairs with identical hourly counts on at least three dates.

    Days are compared by a 64-bit fingerprint, and those unique to one door are filtered out early.
    Doors whose remaining days are identical are collapsed into one node before the comparison.
    """
    fingerprints = materialize(
        days.select(
            "door_name",
            unix_date("open_date").alias("day"),
            xxhash64("counts").alias("mark"),
        )
    )
    shared_fingerprints = (
        fingerprints.groupBy("day", "mark").count().filter(col("count") > 1)
    )
    candidate_doors = materialize(
        join_dimension(fingerprints, shared_fingerprints, ["day", "mark"], "semi")
        .groupBy("door_name")
        .agg(sort_array(collect_list(struct("day", "mark"))).alias("marks"))
        .filter(size("marks") >= MIN_MIRRORED_DAYS)
    )
    fingerprint_sets = candidate_doors.groupBy("marks").agg(
        count("*").alias("weight"), F.min("door_name").alias("first_name")
    )
    # Assigning node IDs in this order puts doors that mirror the same source into the same blocks.
    nodes = materialize(
        fingerprint_sets.orderBy("marks").withColumn(
            "node", monotonically_increasing_id()
        )
    )
    linked_nodes = materialize(
        nodes.join(
            build_overlap_graph(nodes, MIN_MIRRORED_DAYS, block_size), "node"
        ).filter(col("linked_weight") > 1)
    )
    components = linked_nodes.groupBy("component").agg(
        F.min("first_name").alias("group_name"), F.sum("weight").alias("group_size")
    )
    return join_dimension(
        join_dimension(candidate_doors, linked_nodes, ["marks"]),
        components,
        ["component"],
    ).select(
        "door_name",
        "group_name",
        "group_size",
        (col("linked_weight") - 1).alias("linked_doors"),
    )
