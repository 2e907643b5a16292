"""Readers for the input tables in a data folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from doortally.sources.schemas import SCHEMAS


def _table_property(name: str) -> property:
    return property(lambda tables: tables.read(name))


@dataclass(frozen=True)
class Tables:
    """A folder with one Parquet file or folder per table, named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    stores = _table_property("stores")
    doors = _table_property("doors")
    door_changes = _table_property("door_changes")
    passages = _table_property("passages")
    measurements = _table_property("measurements")
    readings = _table_property("readings")
    payloads = _table_property("payloads")
    requests = _table_property("requests")
    inspections = _table_property("inspections")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
