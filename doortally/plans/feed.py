"""Jobs that publish JSON feed documents and ingest stored ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get_json_object,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from doortally.functions.counts import total
from doortally.operators import feed
from doortally.operators.days import DOOR_DAY_KEY, SLOT_KEY
from doortally.operators.doors import get_door_stores, with_store
from doortally.operators.faults import DEFAULT_SEED
from doortally.operators.responses import build_day_documents
from doortally.operators.series import sensor_readings
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.json_lines import LINEAGE_COLUMNS, read_json_lines
from doortally.sources.scratch import cached
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables


def publish_day_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Aggregate passages, apply weights and faults, and publish one JSON document per door and open day.

    Writes ``day_feed`` as JSON Lines partitioned by date, which :func:`read_feed` can ingest.
    """
    tables = Tables(spark, data_dir)
    documents = build_day_documents(
        sensor_readings(tables.passages, tables.doors, seed, schedule)
    )
    lines = documents.select(col("body").alias("value"), "open_date")
    written = Output(spark, output_dir).lines(
        "day_feed", lines, partition_by="open_date"
    )
    door_name = get_json_object("value", "$.sensor_visits.door_name")
    return written.select(
        door_name.alias("door_name"), "open_date", col("value").alias("body")
    )


def read_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    json_lines: bool = False,
) -> DataFrame:
    """Flatten stored responses to one row per reading, quarantining error responses and malformed documents.

    With ``json_lines``, ``data_dir`` contains JSON Lines files instead of tables, and the quarantine
    records each document's source file and line. Writes ``feed_readings`` and ``feed_quarantine``.
    """
    payloads = (
        read_json_lines(spark, data_dir)
        if json_lines
        else Tables(spark, data_dir).payloads
    )
    output = Output(spark, output_dir)
    with cached(feed.parse_payloads(payloads)) as parsed:
        output.table(
            "feed_quarantine",
            feed.get_quarantined_payloads(
                parsed, *(LINEAGE_COLUMNS if json_lines else ())
            ),
        )
        entries = feed.explode_feed_entries(feed.get_valid_documents(parsed))
        return output.table(
            "feed_readings",
            entries.select("payload_id", "entry_no", *SLOT_KEY, "visits_nb"),
        )


def feed_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the responses that cannot be ingested, with the reason for each. Writes ``feed_quarantine``."""
    quarantined = feed.get_quarantined_payloads(
        feed.parse_payloads(Tables(spark, data_dir).payloads)
    )
    return Output(spark, output_dir).table("feed_quarantine", quarantined)


def store_daily_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Report each store's daily visits from raw feed documents, with the fraction of slots measured.

    Writes ``store_daily_report``. Invalid payloads and payloads for unknown doors go to
    ``report_quarantine``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    with cached(feed.parse_payloads(tables.payloads, tables.doors)) as parsed:
        output.table("report_quarantine", feed.get_quarantined_payloads(parsed))
        report = report_store_days(
            feed.get_valid_documents(parsed), tables.doors, tables.stores, schedule
        )
        return output.table("store_daily_report", report)


def report_store_days(
    documents: DataFrame,
    doors: DataFrame,
    stores: DataFrame,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Aggregate visits by store and date, using each door-day's latest document and its last entry per hour."""
    latest_documents = (
        documents.filter(schedule.is_open())
        .groupBy(DOOR_DAY_KEY)
        .agg(max_by("datas", struct("fetched_at", "payload_id")).alias("datas"))
    )
    # Use an outer explode so a door with an empty array still counts as reporting.
    entries = latest_documents.select(
        *DOOR_DAY_KEY, posexplode_outer("datas").alias("position", "entry")
    )
    in_hours_visits = when(schedule.in_hours(), col("visits_nb"))
    door_days = (
        entries.groupBy(*DOOR_DAY_KEY, "entry.hour")
        .agg(max_by("entry.visits_nb", "position").alias("visits_nb"))
        .groupBy(DOOR_DAY_KEY)
        .agg(
            count(in_hours_visits).alias("measured_slots"),
            total(in_hours_visits).alias("visits"),
        )
    )
    store_days = (
        with_store(door_days, doors)
        .groupBy("store_id", "open_date")
        .agg(
            count("*").alias("doors_reporting"),
            F.sum("measured_slots").alias("measured_slots"),
            F.sum("visits").alias("visits"),
        )
    )
    door_counts = (
        get_door_stores(doors)
        .groupBy("store_id")
        .agg(count("*").alias("doors_expected"))
    )
    return store_days.join(stores.join(door_counts, "store_id"), "store_id").select(
        "store_id",
        "open_date",
        "store_name",
        "doors_expected",
        "doors_reporting",
        "measured_slots",
        "visits",
        (
            col("measured_slots") / (col("doors_expected") * schedule.slots_per_day)
        ).alias("coverage"),
    )
