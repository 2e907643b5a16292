"""The door catalog: defaults, change log handling, and joins from facts to their doors and stores.

Door names match exactly: case, whitespace and Unicode normalization form all matter.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    struct,
    to_date,
    when,
)

from doortally.operators.joins import join_dimension
from doortally.operators.sequences import with_previous
from doortally.sources.schemas import SCHEMAS

# Daily fault rates for sensors that do not specify their own.
DEFAULT_RATES = {"pct_dysfunction": 0.05, "pct_breakdown": 0.015}

# Doors of a single-store setup: name, store, hourly mean and standard deviation, dysfunction and breakdown rates.
DEFAULT_DOORS = (
    ("north", 1, 100, 25, 0.05, 0.01),
    ("south", 1, 250, 75, 0.08, 0.03),
    ("east", 1, 150, 40, 0.1, 0.05),
    ("west", 1, 400, 100, 0.075, 0.02),
)

PROFILE_COLUMNS = (
    "store_id",
    "avg_door_passes",
    "std_door_passes",
    "pct_dysfunction",
    "pct_breakdown",
)


def default_doors(spark: SparkSession) -> DataFrame:
    """Create the default four-door catalog for a single store with no catalog of its own."""
    return spark.createDataFrame(list(DEFAULT_DOORS), SCHEMAS["doors"])


def door_catalog(doors: DataFrame) -> DataFrame:
    """Fill null fault rates with the defaults. Other rates are unchanged, even if NaN or negative."""
    return doors.withColumns(
        {name: coalesce(name, lit(default)) for name, default in DEFAULT_RATES.items()}
    )


def with_fault_probabilities(catalog: DataFrame) -> DataFrame:
    """Add the daily probabilities of a null hour and of a scaled hour.

    Both faults use the same random draw and a breakdown takes precedence, so only the excess of the
    dysfunction rate over the breakdown rate produces scaled hours.
    """
    p_breakdown = _clamp_probability("pct_breakdown")
    p_dysfunction = _clamp_probability("pct_dysfunction")
    return catalog.withColumns(
        {
            "null_chance": p_breakdown,
            "scaled_chance": greatest(lit(0.0), p_dysfunction - p_breakdown),
        }
    )


def _clamp_probability(rate_col: str) -> Column:
    return least(lit(1.0), greatest(lit(0.0), nanvl(rate_col, lit(0.0))))


def door_lookup(
    df: DataFrame, catalog: DataFrame, how: str = "left", like: DataFrame | None = None
) -> DataFrame:
    """Join raw rows, which may be arbitrarily skewed by door, to the catalog.

    ``left`` adds the catalog's columns and ``door_known``; ``semi`` keeps the rows of known doors
    and ``anti`` all others. See :func:`~doortally.operators.joins.salted_join` for ``like``.
    """
    if how in ("semi", "anti"):
        return join_dimension(
            df, catalog.select("door_name"), ["door_name"], how, like
        ).select(df.columns)
    if how != "left":
        raise ValueError(f"how must be 'left', 'semi' or 'anti', not {how!r}")
    joined = join_dimension(
        df, catalog.withColumn("door_known", lit(True)), ["door_name"], how, like
    )
    is_known = col("door_known").isNotNull().alias("door_known")
    return joined.select(*df.columns, is_known, *catalog.drop("door_name").columns)


def filter_known_doors(summary: DataFrame, doors: DataFrame) -> DataFrame:
    """Filter to doors in the catalog. Expects input aggregated to a few rows per door-day, so without hot keys."""
    return summary.join(doors.select("door_name"), "door_name", "semi")


def get_door_stores(doors: DataFrame, stores: DataFrame | None = None) -> DataFrame:
    """Return the doors assigned to a store, inner-joined to ``stores`` if given."""
    door_stores = doors.select("door_name", "store_id").filter(
        col("store_id").isNotNull()
    )
    return (
        door_stores
        if stores is None
        else join_dimension(door_stores, stores, ["store_id"])
    )


def with_store(
    summary: DataFrame, doors: DataFrame, stores: DataFrame | None = None
) -> DataFrame:
    """Join per-door summaries to :func:`get_door_stores`, dropping doors without a store."""
    return summary.join(get_door_stores(doors, stores), "door_name")


def is_complete_put() -> Column:
    """Check whether a catalog change is a ``put`` with a complete profile."""
    return expr(
        "change_kind = 'put' AND avg_door_passes IS NOT NULL AND std_door_passes IS NOT NULL"
    )


def is_valid_change() -> Column:
    """Check whether a catalog change is a complete ``put`` or a ``drop``."""
    return is_complete_put() | (col("change_kind") == "drop")


def apply_changes(doors: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each door's latest valid change to the catalog, regardless of arrival order."""
    versions = doors.unionByName(
        changes.filter(is_valid_change()), allowMissingColumns=True
    )
    # The base catalog row has a null timestamp, which sorts before every change.
    latest = F.max(
        struct("changed_at", "change_id", "change_kind", *PROFILE_COLUMNS)
    ).alias("latest")
    latest_versions = (
        versions.groupBy("door_name").agg(latest).select("door_name", "latest.*")
    )
    active_doors = latest_versions.filter(~col("change_kind").eqNullSafe("drop"))
    return door_catalog(
        active_doors.select("door_name", *PROFILE_COLUMNS, "changed_at")
    )


def build_catalog_history(doors: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 door history. Each version covers ``[valid_from, valid_to)``; null is open-ended."""
    versions = (
        doors.unionByName(changes.filter(is_valid_change()), allowMissingColumns=True)
        .groupBy("door_name", col("changed_at").alias("valid_from"))
        .agg(
            F.max(struct("change_id", "change_kind", *PROFILE_COLUMNS)).alias("version")
        )
    )
    # In descending time order, the previous row is the version that supersedes this one.
    with_successor = with_previous(
        versions,
        ["door_name"],
        [desc("valid_from")],
        struct("valid_from"),
        slicings=[[to_date("valid_from")]],
    )
    history = with_successor.select(
        "door_name",
        "valid_from",
        col("previous.valid_from").alias("valid_to"),
        "version.*",
    )
    return door_catalog(
        history.filter(~col("change_kind").eqNullSafe("drop")).drop(
            "change_id", "change_kind"
        )
    )


def find_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return the distinct changes that :func:`apply_changes` ignores, with the rejection reason."""
    reason = when(col("change_kind") == "put", "incomplete_put").otherwise(
        "unknown_kind"
    )
    return changes.filter(~is_valid_change()).distinct().withColumn("reason", reason)
