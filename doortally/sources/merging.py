"""Upserts into a plain, partitioned Parquet table that are safe to interrupt and replay."""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from doortally.sources.files import HadoopPath
from doortally.sources.scratch import cached
from doortally.sources.sinks import Output, collect_partition_paths
from doortally.sources.sizes import estimated_bytes, fits_broadcast

Transform = Callable[[DataFrame], DataFrame]

INPUT_BYTES_PER_BUCKET = 4 * 2**30


@dataclass(frozen=True)
class MergeTable:
    """A single-writer table with one current row per key.

    ``combine`` reduces existing and incoming rows to one row per key; rows that share a key must have
    the same value in the ``owner`` column. A merge reads and rewrites only the affected partitions.
    It stages the merged rows with a manifest of the caller's progress, then copies them into place.
    A failure before the manifest is written leaves the table unchanged; after that, the next run
    completes the merge from the staged rows. Even additive counts are therefore applied exactly once.

    ``derived`` defines downstream tables that are computed per partition from this one and kept in sync.

    A ``rebuildable`` table was created in this run from inputs that are still available, and its merges
    are idempotent. Merged rows are written in place without staging, unless derived tables need them.
    If a run is interrupted while Spark swaps the files, the table is treated as never created.
    """

    output: Output
    name: str
    schema: str
    partition_by: Sequence[str]
    combine: Transform
    derived: Mapping[str, Transform] = field(default_factory=dict)
    owner: str = "door_name"
    rebuildable: bool = False

    def read(self) -> DataFrame:
        return self.output.read(self.name, self.schema)

    def touched_by(self, df: DataFrame) -> list[str]:
        return collect_partition_paths(df, self.partition_by)

    def read_partitions(self, partitions: list[str]) -> DataFrame:
        return self.output.read_partitions(self.name, self.schema, partitions)

    def resume(self) -> dict:
        """Complete any interrupted merge and return the progress recorded by the last merge."""
        staged = self._read_note(self._staged_note)
        applied = self._read_note(self._applied_note)
        if staged and staged != applied:
            self._apply(staged, self._staged_rows())
        manifest = staged or applied
        is_intact = all(
            HadoopPath(self.output.spark, file).exists()
            for file in manifest.get("replacing", [])
        )
        return manifest.get("progress", {}) if is_intact else {}

    def create(self, df: DataFrame, progress: dict) -> None:
        """Initialize the table from rows already unique by key. Recording ``progress`` commits the creation."""
        self.output.table(self.name, df, self.partition_by)
        self.output.location(self._applied_note).write_text(
            json.dumps({"progress": progress})
        )

    def merge(
        self, updates: DataFrame, progress: dict, partitions: list[str] | None = None
    ) -> None:
        """Upsert rows and record the new ``progress`` in a single commit. Call :meth:`resume` first.

        Pass the affected ``partitions``, if known, to avoid an extra scan of ``updates``.
        """
        if partitions is None:
            with cached(updates):
                return self.merge(updates, progress, self.touched_by(updates))
        existing = self.read_partitions(partitions)
        merged = self._combined(existing, updates)
        manifest = {
            "merge": uuid.uuid4().hex,
            "partitions": partitions,
            "progress": progress,
        }
        if self.rebuildable and not self.derived:
            recovery_manifest = {
                "progress": self.resume(),
                "replacing": [unquote(uri) for uri in existing.inputFiles()],
            }
            self.output.location(self._applied_note).write_text(
                json.dumps(recovery_manifest)
            )
            self._apply(manifest, merged)
        else:
            merged.write.mode("overwrite").parquet(self.output.path(self._staged))
            self.output.location(self._staged_note).write_text(json.dumps(manifest))
            self._apply(manifest, self._staged_rows())

    def has_batch(self, batch_id: int) -> bool:
        return batch_id <= self.resume().get("batch_id", -1)

    def merge_batch(
        self, updates: DataFrame, batch_id: int, partitions: list[str] | None = None
    ) -> None:
        """Merge a micro-batch, skipping it if it was already merged before a restart."""
        if not self.has_batch(batch_id):
            self.merge(updates, {"batch_id": batch_id}, partitions)

    @property
    def _staged(self) -> str:
        return f"merges/{self.name}/staged"

    @property
    def _staged_note(self) -> str:
        return f"{self._staged}/_note.json"

    @property
    def _applied_note(self) -> str:
        return f"merges/{self.name}/applied.json"

    def _read_note(self, name: str) -> dict:
        """Read a merge manifest, treating a partially written one as missing."""
        try:
            return json.loads(self.output.location(name).read_text() or "{}")
        except json.JSONDecodeError:
            return {}

    def _combined(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Combine existing rows with updates.

        For a small update to a large table, only rows matching on ``owner`` are combined; the rest pass through.
        """
        update_keys = updates.select(self.owner)
        if fits_broadcast(existing) or not fits_broadcast(update_keys):
            return self.combine(existing.unionByName(updates))
        matched, unmatched = (
            existing.join(broadcast(update_keys), self.owner, how)
            for how in ("semi", "anti")
        )
        return self.combine(matched.unionByName(updates)).unionByName(unmatched)

    def _staged_rows(self) -> DataFrame:
        return self.output.read(self._staged, self.schema)

    def _apply(self, manifest: dict, merged: DataFrame) -> None:
        self.output.replace_partitions(self.name, merged, self.partition_by)
        for name, transform in self.derived.items():
            self.output.restate_partitions(
                name, transform(merged), self.partition_by, manifest["partitions"]
            )
        self.output.location(self._applied_note).write_text(json.dumps(manifest))


def door_bucket(
    output: Output, table: str, num_buckets: int, source: DataFrame
) -> Column:
    """Return a hash bucket of ``door_name`` to partition by, so updating one door rewrites few others.

    The first run permanently fixes ``num_buckets``. Pass 0 to derive it from the size of ``source``.
    """
    bucket_count_file = output.location(f"merges/{table}/buckets")
    if not (bucket_count_file.read_text() or "").endswith("\n"):
        bucket_count_file.write_text(
            f"{num_buckets or estimated_bytes(source) // INPUT_BYTES_PER_BUCKET + 1}\n"
        )
    return pmod(xxhash64("door_name"), lit(int(bucket_count_file.read_text()))).cast(
        "int"
    )
