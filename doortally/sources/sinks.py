"""Idempotent sinks: reruns and retries never duplicate rows."""

import uuid
from collections.abc import Collection, Sequence
from datetime import date
from posixpath import basename, dirname

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from doortally.sources.files import HadoopPath
from doortally.sources.scratch import cached, create_scratch_folder
from doortally.sources.sizes import estimated_bytes

Columns = str | Sequence[str]

_SINGLE_FILE_MAX_BYTES = 16 * 2**20
_CSV_FILE_ROWS = 2_000_000
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Output:
    """A job's output folder, with one subfolder per table.

    If no folder is given, tables are written to scratch space and deleted on application exit.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder) if folder else create_scratch_folder(spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def location(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read an output table, returning an empty DataFrame if it does not exist."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not self.location(name).exists():
            return self._no_rows(schema)
        return (
            self.spark.read.schema(schema).parquet(self.path(name)).select(schema.names)
        )

    def read_partitions(
        self, name: str, schema: str, partitions: Collection[str]
    ) -> DataFrame:
        """Read the given partitions without listing files in the rest of the table."""
        folders = [
            self.path(f"{name}/{partition}")
            for partition in self._stored(name, partitions)
        ]
        if not folders:
            return self._no_rows(schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path(name))
            .parquet(*folders)
        )

    def table(
        self, name: str, df: DataFrame, partition_by: Columns | None = None
    ) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        _build_writer(df, partition_by, "static").parquet(self.path(name))
        return self.read(name, df.schema)

    def lines(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with the ``value`` column as UTF-8 text lines and read it back."""
        _build_writer(df, partition_by, "static").text(self.path(name))
        # An empty write creates no partition folders, so the text source cannot discover the partition column.
        if partition_by and not any(
            entry.startswith(partition_by) for entry in self.location(name).names()
        ):
            return self._no_rows(df.schema)
        return self.spark.read.schema(df.schema).text(self.path(name))

    def csv(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table as CSV files with headers and read it back.

        Quoting follows RFC 4180. Nulls are written as empty fields, and empty strings as a pair of quotes.
        """
        writer = _build_writer(df, partition_by, "static").options(
            **_CSV_OPTIONS, maxRecordsPerFile=_CSV_FILE_ROWS
        )
        writer.csv(self.path(name), nullValue="", emptyValue='""')
        # Unquoted empty fields are read as nullValue, so use a sentinel that no real string equals.
        reader = self.spark.read.schema(df.schema).options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        return reader.csv(self.path(name), nullValue=uuid.uuid4().hex)

    def append(self, name: str, df: DataFrame, batch_id: int) -> None:
        """Append a batch exactly once: a retry overwrites the same ``batch_id`` partition."""
        df.write.mode("overwrite").parquet(self.path(f"{name}/batch_id={batch_id}"))

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Columns
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        _build_writer(df, partition_by, "dynamic").parquet(self.path(name))

    def restate_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions: Collection[str],
    ) -> None:
        """Overwrite all the given partitions, truncating those with no rows in ``df``."""
        existing_partitions = self._stored(name, partitions)
        if not existing_partitions:
            self.replace_partitions(name, df, partition_by)
            return
        with cached(df):
            self.replace_partitions(name, df, partition_by)
            stale_partitions = set(existing_partitions) - set(
                collect_partition_paths(df, partition_by)
            )
        for partition in stale_partitions:
            df.drop(*partition_by).limit(0).write.mode("overwrite").parquet(
                self.path(f"{name}/{partition}")
            )

    def _stored(self, name: str, partitions: Collection[str]) -> list[str]:
        listings = {
            parent: self.location(f"{name}/{parent}").names()
            for parent in set(map(dirname, partitions))
        }
        return [
            partition
            for partition in partitions
            if basename(partition) in listings[dirname(partition)]
        ]

    def _no_rows(self, schema: StructType | str) -> DataFrame:
        return self.spark.createDataFrame([], schema).limit(0)


def collect_distinct_dates(df: DataFrame, date_column: str) -> list[date]:
    """Collect the sorted distinct dates. The result is bounded by the date range, regardless of table size."""
    return sorted(row[0] for row in df.select(date_column).distinct().collect())


def collect_partition_paths(df: DataFrame, partition_by: Sequence[str]) -> list[str]:
    """Collect the partition paths for date and numeric columns, such as ``open_date=2024-01-05/hour=9``."""
    partition_values = df.select(*partition_by).distinct().collect()
    return sorted(
        "/".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in partition_values
    )


def _build_writer(
    df: DataFrame, partition_by: Columns | None, overwrite_mode: str
) -> DataFrameWriter:
    if partition_by is None:
        return df.write.mode("overwrite")
    columns = [partition_by] if isinstance(partition_by, str) else partition_by
    if estimated_bytes(df) <= _SINGLE_FILE_MAX_BYTES:
        # Opening files dominates small writes, and adaptive execution would coalesce them into one task.
        clustered = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *columns
        )
    else:
        # Rebalancing writes one file for a low-volume date and splits a skewed date across many tasks.
        clustered = df.hint("rebalance", *columns)
    return (
        clustered.write.partitionBy(*columns)
        .mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
    )
