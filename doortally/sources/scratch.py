"""Intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from doortally.sources.files import HadoopPath


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    folder = f"{_get_shared_root(spark).rstrip('/')}/doortally-{uuid.uuid4().hex}"
    HadoopPath(spark, folder).make_temporary_folder()
    return folder


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back, truncating lineage and providing size statistics."""
    return _materialize(rows, create_scratch_folder(rows.sparkSession))


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


class LoopCheckpoint:
    """A checkpoint for a DataFrame updated on each loop iteration. Only the latest version stays on disk."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Checkpoint rows as :func:`materialize` does, then delete the previous checkpoint's folder."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        materialized = _materialize(rows, self._folder)
        if previous_folder:
            HadoopPath(rows.sparkSession, previous_folder).remove_temporary_folder()
        return materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist rows for reuse across actions and unpersist on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
