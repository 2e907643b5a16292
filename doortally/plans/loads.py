"""Idempotent incremental loads that can be interrupted, resumed and replayed without data loss or duplicates."""

import math
from collections.abc import Sequence
from datetime import date, time
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, max_by, struct, to_date, when

from doortally.functions.counts import finite
from doortally.operators import feed
from doortally.operators.days import SLOT_KEY
from doortally.operators.doors import door_lookup, filter_known_doors
from doortally.operators.passages import compute_partial_counts, assign_passage_slots
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.merging import MergeTable, door_bucket
from doortally.sources.scratch import cached
from doortally.sources.sinks import Output
from doortally.sources.sizes import fits_broadcast
from doortally.sources.tables import Tables

DELIVERY_COUNTS_SCHEMA = (
    "door_name STRING, open_date DATE, hour INT, delivery_date DATE, passages_nb BIGINT"
)
PASSAGE_COUNTS_SCHEMA = (
    "door_name STRING, open_date DATE, hour INT, passages_nb BIGINT, late_nb BIGINT, "
    "first_delivery DATE, last_delivery DATE"
)
MERGED_READINGS_SCHEMA = (
    "door_name STRING, open_date DATE, hour INT, visits_nb DOUBLE, origin STRING, updated_at TIMESTAMP_NTZ, "
    "payload_id BIGINT, entry_no INT, bucket INT"
)


def incremental_passage_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
    through: date = date.max,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Incrementally load pending daily deliveries into the hourly counts table.

    A delivery is all passages received on one date, up to ``through``. It is reloaded if its row count has
    changed. The backlog is processed in up to ``batches`` calls to :func:`load_deliveries`. Writes
    ``passage_counts``, the per-delivery breakdown ``delivery_counts``, and ``passage_quarantine``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    sizes = _count_rows_per_date(tables.passages, "received_at")
    backlog = [
        day
        for day in _find_changed_dates(sizes, get_loaded_delivery_sizes(output))
        if day <= through
    ]
    # A catalog too large to broadcast forces a shuffle of all passages, so quarantine per batch in that case.
    can_broadcast = fits_broadcast(tables.doors.select("door_name"))
    if backlog and can_broadcast:
        _write_quarantine(
            _filter_by_delivery_dates(tables.passages, backlog), tables.doors, output
        )
    for delivery_dates in _split_into_batches(backlog, batches):
        load_deliveries(
            tables,
            output,
            delivery_dates,
            schedule,
            sizes=_get_sizes_for_dates(delivery_dates, sizes),
            quarantined=can_broadcast,
        )
    return output.read("passage_counts", PASSAGE_COUNTS_SCHEMA)


def load_deliveries(
    tables: Tables,
    output: Output,
    delivery_dates: Sequence[date],
    schedule: Schedule = STORE_HOURS,
    *,
    sizes: dict[str, int] | None = None,
    quarantined: bool = False,
) -> None:
    """Load new or changed deliveries and checkpoint their row counts in the same step.

    Only the date partitions containing their passages are rewritten, regardless of age. Pass precomputed
    ``sizes`` to skip one scan. Set ``quarantined`` to skip another if the quarantine was written after counting.
    """
    loaded_sizes = get_loaded_delivery_sizes(output)
    all_passages = tables.passages
    sizes = sizes or _count_rows_per_date(
        all_passages.filter(_build_date_filter("received_at", delivery_dates)),
        "received_at",
    )
    if changed_dates := _find_changed_dates(sizes, loaded_sizes):
        passages = _filter_by_delivery_dates(all_passages, changed_dates)
        if not quarantined:
            _write_quarantine(passages, tables.doors, output)
        counts = filter_known_doors(
            _count_passages_by_delivery(passages, schedule), tables.doors
        )
        _get_delivery_counts_table(output).merge(
            counts, {"deliveries": loaded_sizes | sizes}
        )


def get_loaded_delivery_sizes(output: Output) -> dict[str, int]:
    """Return each delivery's row count as of its last load, keyed by ISO date."""
    return _get_delivery_counts_table(output).resume().get("deliveries", {})


def _get_delivery_counts_table(output: Output) -> MergeTable:
    derived_tables = {"passage_counts": _sum_delivery_counts}
    return MergeTable(
        output,
        "delivery_counts",
        DELIVERY_COUNTS_SCHEMA,
        ["open_date"],
        _get_max_counts,
        derived_tables,
    )


def _filter_by_delivery_dates(passages: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Filter to passages received on the given dates and add ``delivery_date``.

    Duplicates of a passage share its ``received_at``, so they never span deliveries.
    """
    return passages.filter(_build_date_filter("received_at", dates)).withColumn(
        "delivery_date", to_date("received_at")
    )


def _write_quarantine(passages: DataFrame, doors: DataFrame, output: Output) -> None:
    output.replace_partitions(
        "passage_quarantine", _find_invalid_passages(passages, doors), "delivery_date"
    )


def _find_invalid_passages(passages: DataFrame, doors: DataFrame) -> DataFrame:
    reason = (
        when(isnull("door_name"), "no_door")
        .when(~col("door_known"), "unknown_door")
        .when(isnull("ts"), "no_time")
    )
    validated = door_lookup(passages, doors.select("door_name")).withColumn(
        "reason", reason
    )
    return validated.filter(col("reason").isNotNull()).drop("door_known").distinct()


def _count_passages_by_delivery(passages: DataFrame, schedule: Schedule) -> DataFrame:
    trading_passages = assign_passage_slots(passages).filter(schedule.is_trading())
    grouped_counts = compute_partial_counts(
        trading_passages, [*SLOT_KEY, "delivery_date"]
    ).groupBy(*SLOT_KEY, "delivery_date")
    return grouped_counts.agg(F.sum("passages_nb").alias("passages_nb"))


def _get_max_counts(shares: DataFrame) -> DataFrame:
    """Return the maximum count per slot and delivery.

    Deliveries are append-only and always recounted in full, so the maximum is the latest count.
    """
    return shares.groupBy(*SLOT_KEY, "delivery_date").agg(
        F.max("passages_nb").alias("passages_nb")
    )


def _sum_delivery_counts(shares: DataFrame) -> DataFrame:
    return shares.groupBy(SLOT_KEY).agg(
        F.sum("passages_nb").alias("passages_nb"),
        expr("sum(if(delivery_date > open_date, passages_nb, 0)) AS late_nb"),
        F.min("delivery_date").alias("first_delivery"),
        F.max("delivery_date").alias("last_delivery"),
    )


def upsert_feed_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = 2,
    buckets: int = 0,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Upsert new and corrected feed documents into the stored readings.

    The first run creates ``merged_readings`` from the readings table. Every run then merges the
    fetch dates with new payloads, in up to ``batches`` calls to :func:`merge_fetches`. Invalid
    payloads go to ``upsert_quarantine``. The first run does not need to stage its merges: if an
    interruption corrupts the new table, the next run recreates it.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    target = _get_merged_readings_table(output)
    is_first_run = not target.resume()
    if is_first_run:
        bucket = door_bucket(output, target.name, buckets, tables.readings)
        target.create(
            _get_stored_values(tables.readings).withColumn("bucket", bucket),
            {"payloads": {}},
        )
    sizes = _count_rows_per_date(tables.payloads, "fetched_at")
    for fetch_dates in _split_into_batches(
        _find_changed_dates(sizes, target.resume()["payloads"]), batches
    ):
        merge_fetches(
            tables,
            output,
            fetch_dates,
            schedule,
            sizes=_get_sizes_for_dates(fetch_dates, sizes),
            rebuildable=is_first_run,
        )
    return target.read().drop("payload_id", "entry_no", "bucket")


def merge_fetches(
    tables: Tables,
    output: Output,
    fetch_dates: Sequence[date],
    schedule: Schedule = STORE_HOURS,
    *,
    sizes: dict[str, int] | None = None,
    rebuildable: bool = False,
) -> None:
    """Merge the payloads from ``fetch_dates`` into ``merged_readings`` and checkpoint each date's row count.

    Each slot stores its latest value with its ordering columns, so merges are idempotent and order-independent.
    Pass precomputed ``sizes`` to skip a scan. See :class:`MergeTable` for ``rebuildable``.
    """
    target = _get_merged_readings_table(output, rebuildable)
    merged_sizes = target.resume()["payloads"]
    bucket = door_bucket(output, target.name, 0, tables.payloads)
    payloads = tables.payloads.filter(
        _build_date_filter("fetched_at", fetch_dates)
    ).withColumn("fetch_date", to_date("fetched_at"))
    with cached(feed.parse_payloads(payloads)) as parsed:
        sizes = sizes or _count_rows_per_date(parsed, "fetched_at")
        output.replace_partitions(
            "upsert_quarantine",
            feed.get_quarantined_payloads(parsed, "fetch_date"),
            "fetch_date",
        )
        entries = feed.explode_feed_entries(
            door_lookup(feed.get_valid_documents(parsed), tables.doors, "semi")
        )
        updates = _get_fetched_values(entries.filter(schedule.is_trading()))
        target.merge(
            updates.withColumn("bucket", bucket), {"payloads": merged_sizes | sizes}
        )


def _get_merged_readings_table(output: Output, rebuildable: bool = False) -> MergeTable:
    partition_columns = ["open_date", "bucket"]
    return MergeTable(
        output,
        "merged_readings",
        MERGED_READINGS_SCHEMA,
        partition_columns,
        _get_latest_values,
        rebuildable=rebuildable,
    )


def _get_stored_values(readings: DataFrame) -> DataFrame:
    return readings.groupBy(SLOT_KEY).agg(
        max_by(finite(), "reading_id").alias("visits_nb"),
        lit("stored").alias("origin"),
        max_by("loaded_at", "reading_id").alias("updated_at"),
        lit(None).cast("long").alias("payload_id"),
        lit(None).cast("int").alias("entry_no"),
    )


def _get_fetched_values(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        *SLOT_KEY,
        "visits_nb",
        "'feed' AS origin",
        "fetched_at AS updated_at",
        "payload_id",
        "entry_no",
    )


def _get_latest_values(values: DataFrame) -> DataFrame:
    """Return the latest value per slot. Timestamp ties keep the stored value, as 'stored' sorts after 'feed'."""
    latest = F.max(
        struct("updated_at", "origin", "payload_id", "entry_no", "visits_nb")
    )
    return (
        values.groupBy(*SLOT_KEY, "bucket")
        .agg(latest.alias("latest"))
        .select(*SLOT_KEY, "latest.*", "bucket")
    )


def _count_rows_per_date(df: DataFrame, time_column: str) -> dict[str, int]:
    return {
        day.isoformat(): size
        for day, size in df.groupBy(to_date(time_column)).count().collect()
    }


def _get_sizes_for_dates(
    dates: Sequence[date], sizes: dict[str, int]
) -> dict[str, int]:
    return {day.isoformat(): sizes[day.isoformat()] for day in dates}


def _find_changed_dates(
    sizes: dict[str, int], previous_sizes: dict[str, int]
) -> list[date]:
    return sorted(
        date.fromisoformat(day)
        for day, size in sizes.items()
        if previous_sizes.get(day) != size
    )


def _split_into_batches(backlog: Sequence[date], batches: int) -> list[Sequence[date]]:
    batch_size = max(1, math.ceil(len(backlog) / batches))
    return [
        backlog[start : start + batch_size]
        for start in range(0, len(backlog), batch_size)
    ]


def _build_date_filter(time_column: str, dates: Sequence[date]) -> Column:
    """Build a predicate matching the given dates, using timestamp ranges to enable file skipping."""
    range_predicates = []
    for _, consecutive_dates in groupby(
        enumerate(sorted(dates)), key=lambda pair: pair[1].toordinal() - pair[0]
    ):
        days = [day for _, day in consecutive_dates]
        range_predicates.append(
            f"{time_column} BETWEEN TIMESTAMP_NTZ '{days[0]}' AND TIMESTAMP_NTZ '{days[-1]} {time.max}'"
        )
    return expr(" OR ".join(range_predicates) or "false")
