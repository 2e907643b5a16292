"""Streaming ingestion of the provider's feed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from doortally.operators.days import DOOR_DAY_KEY
from doortally.operators.feed import (
    parse_payloads,
    get_quarantined_payloads,
    get_valid_documents,
)
from doortally.sources.merging import MergeTable, door_bucket
from doortally.sources.scratch import cached
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables
from doortally.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, StreamJob

LATEST_DAYS_SCHEMA = (
    "door_name STRING, open_date DATE, payload_id BIGINT, fetched_at TIMESTAMP_NTZ, versions BIGINT, "
    "datas ARRAY<STRUCT<hour: INT, visits_nb: DOUBLE>>, bucket INT"
)


def stream_feed_latest_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = 0,
    pace: TriggerConfig = CATCH_UP_TRIGGER
) -> DataFrame:
    """Ingest feed documents as they arrive, keeping the latest hourly series for each door-day.

    Upserts into ``latest_days``. Invalid payloads go to ``stream_quarantine`` and never overwrite existing rows.
    """
    job = StreamJob(
        "latest_days", Tables(spark, data_dir), Output(spark, output_dir), pace
    )
    latest_days = MergeTable(
        job.output,
        "latest_days",
        LATEST_DAYS_SCHEMA,
        ["open_date", "bucket"],
        keep_newest,
    )
    bucket = door_bucket(job.output, latest_days.name, buckets, job.tables.payloads)

    def handle_batch(payloads: DataFrame, batch_id: int) -> None:
        with cached(parse_payloads(payloads)) as parsed:
            job.output.append(
                "stream_quarantine", get_quarantined_payloads(parsed), batch_id
            )
            latest_days.merge_batch(
                get_valid_documents(parsed).withColumns(
                    {"versions": lit(1), "bucket": bucket}
                ),
                batch_id,
            )

    job.run(job.source("payloads"), handle_batch)
    return latest_days.read().drop("bucket")


def keep_newest(documents: DataFrame) -> DataFrame:
    """Return the most recently fetched document for each door-day, with its total ``versions`` count."""
    latest = F.max(struct("fetched_at", "payload_id", "datas")).alias("newest")
    days = documents.groupBy(*DOOR_DAY_KEY, "bucket").agg(
        latest, F.sum("versions").alias("versions")
    )
    return days.select(*DOOR_DAY_KEY, "newest.*", "versions", "bucket")
