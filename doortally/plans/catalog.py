"""Jobs that query and update the door catalog."""

from pyspark.sql import DataFrame, SparkSession

from doortally.operators import doors
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables


def door_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the door dimension with default fault rates and daily probabilities of a null or scaled hour."""
    return doors.with_fault_probabilities(
        doors.door_catalog(Tables(spark, data_dir).doors)
    )


def door_lookup(spark: SparkSession, data_dir: str, *, how: str = "left") -> DataFrame:
    """Enrich passages with door attributes, or filter them to known (``semi``) or unknown (``anti``) doors."""
    tables = Tables(spark, data_dir)
    passages = tables.passages.select("passage_id", "door_name", "ts").distinct()
    return doors.door_lookup(
        passages, doors.door_catalog(tables.doors), how, like=tables.passages
    )


def merge_door_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the change log of sensor inserts, updates and deletes to the catalog.

    Writes ``merged_doors``. Changes that could not be applied go to ``invalid_door_changes``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    output.table(
        "invalid_door_changes", doors.find_invalid_changes(tables.door_changes)
    )
    return output.table(
        "merged_doors", doors.apply_changes(tables.doors, tables.door_changes)
    )


def door_catalog_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 door history, with a validity period per version for point-in-time joins.

    The open-ended versions make up the merged catalog. Writes ``door_history``.
    """
    tables = Tables(spark, data_dir)
    return Output(spark, output_dir).table(
        "door_history", doors.build_catalog_history(tables.doors, tables.door_changes)
    )
