"""Read input tables as streams and run streaming queries against an output folder."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from doortally.sources.files import HadoopPath
from doortally.sources.schemas import SCHEMAS
from doortally.sources.sinks import Output
from doortally.sources.sizes import estimated_bytes
from doortally.sources.tables import Tables

BatchHandler = Callable[[DataFrame, int], None]

ARRIVAL_COLUMNS = {
    "passages": "received_at",
    "payloads": "fetched_at",
    "readings": "loaded_at",
    "requests": "requested_at",
}
MAX_FILES_PER_BATCH = 10_000
REPLAY_FILE_BYTES = 256 * 1024


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    By default the query processes the available files in about ``batches`` micro-batches and stops;
    the next run resumes with any new files. If ``every`` is set, such as "1 minute", the query
    polls for new files at that interval until it is stopped.
    """

    batches: int = 3
    every: str | None = None


CATCH_UP_TRIGGER = TriggerConfig()


@dataclass(frozen=True)
class StreamJob:
    """A named streaming job with its input tables and output folder, which also stores its checkpoint."""

    name: str
    tables: Tables
    output: Output
    pace: TriggerConfig = CATCH_UP_TRIGGER

    def source(self, table: str) -> DataFrame:
        """Read an input table as a streaming file source."""
        spark = self.tables.spark
        folder = self._folder_of_files(table)
        max_files = MAX_FILES_PER_BATCH
        if not self.pace.every:
            file_count = len(
                spark.read.schema(SCHEMAS[table]).parquet(folder).inputFiles()
            )
            max_files = min(
                max_files, max(1, math.ceil(file_count / self.pace.batches))
            )
        # The default maxFileAge would skip files that arrive with a timestamp more than a week old.
        reader = spark.readStream.options(
            maxFilesPerTrigger=max_files, maxFileAge="36500d"
        )
        return reader.schema(SCHEMAS[table]).parquet(folder)

    def _folder_of_files(self, table: str) -> str:
        """Return the folder to stream: the table's own, or for a single file, a copy split by arrival time.

        If the source file has changed, any rows missing from the copy are appended first.
        """
        source = HadoopPath(self.tables.spark, self.tables.path(table))
        if not source.is_file():
            return self.tables.path(table)
        replay_table = f"streams/{self.name}/replay/{table}"
        version = source.version()
        version_file = self.output.location(f"{replay_table}/_copied_from")
        if version_file.read_text() != version:
            df = self.tables.read(table)
            parallelism = self.tables.spark.sparkContext.defaultParallelism
            files_per_batch = min(
                parallelism,
                math.ceil(estimated_bytes(df) / self.pace.batches / REPLAY_FILE_BYTES),
            )
            if self.output.location(replay_table).exists():
                df = df.exceptAll(self.output.read(replay_table, df.schema))
            repartitioned = df.repartitionByRange(
                self.pace.batches * files_per_batch, ARRIVAL_COLUMNS[table]
            )
            repartitioned.write.mode("append").parquet(self.output.path(replay_table))
            version_file.write_text(version)
        return self.output.path(replay_table)

    def run(self, stream: DataFrame, handle_batch: BatchHandler) -> None:
        """Run the query until it terminates. After a failure, Spark replays the last batch with the same id."""
        trigger = (
            {"processingTime": self.pace.every}
            if self.pace.every
            else {"availableNow": True}
        )
        checkpoint = self.output.path(f"streams/{self.name}/checkpoint")
        query = (
            stream.writeStream.foreachBatch(handle_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
