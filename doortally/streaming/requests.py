"""Streaming jobs for door and date requests: responses, data availability notices and service health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    hour,
    isnotnull,
    isnull,
    lit,
    pmod,
    to_date,
    unix_date,
)

from doortally.functions.clock import DAY, at_hour, micros_between, to_whole_seconds
from doortally.operators.days import DOOR_DAY_KEY, with_hourly_entries
from doortally.operators.joins import join_dimension
from doortally.operators.readings import get_current_days
from doortally.operators.requests import (
    MESSAGES,
    answer_requests,
    classify_requests,
    prune_to_requests,
    reject_log,
)
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.merging import MergeTable, door_bucket
from doortally.sources.scratch import cached
from doortally.sources.sinks import Output
from doortally.sources.tables import Tables
from doortally.streaming.runner import CATCH_UP_TRIGGER, TriggerConfig, StreamJob

MAX_WAIT = 7 * DAY
CYCLE_DAYS = 64
ALARM_MIN_REQUESTS = 10
ALARM_RATE_DENOMINATOR = 5

ANSWERS_SCHEMA = (
    "request_id BIGINT, door_name STRING, date_text STRING, status STRING, response_code INT, "
    "datas ARRAY<STRUCT<hour: INT, visits_nb: DOUBLE>>"
)
DAY_EVENTS_SCHEMA = (
    "door_name STRING, open_date DATE, request_id BIGINT, caller_id BIGINT, happened_at TIMESTAMP_NTZ, "
    "cycle_day INT, bucket INT"
)
EVENT_PARTITION_COLUMNS = ["cycle_day", "bucket"]
NOTICES_SCHEMA = (
    "request_id BIGINT, caller_id BIGINT, door_name STRING, open_date DATE, available_at TIMESTAMP_NTZ, "
    "wait_seconds BIGINT"
)
REQUEST_HEALTH_SCHEMA = (
    "hour_start TIMESTAMP_NTZ, requests_nb BIGINT, ok_nb BIGINT, closed_nb BIGINT, bad_date_nb BIGINT, "
    "unknown_door_nb BIGINT, missing_param_nb BIGINT, alarm BOOLEAN, request_date DATE"
)


def stream_get_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Answer streaming requests from a snapshot of the readings taken at stream startup.

    Appends each answer exactly once to ``answers``, and unknown doors and invalid dates to ``stream_rejects``.
    """
    job = StreamJob("answers", Tables(spark, data_dir), Output(spark, output_dir), pace)
    days = with_hourly_entries(
        get_current_days(job.tables.readings, schedule), schedule
    )
    day_records = Output(spark).table("day_records", days, partition_by="open_date")

    def handle_batch(requests: DataFrame, batch_id: int) -> None:
        with cached(
            classify_requests(requests, job.tables.doors, schedule)
        ) as classified:
            job.output.append("stream_rejects", reject_log(classified), batch_id)
            answers = answer_requests(
                classified, prune_to_requests(day_records, classified)
            )
            job.output.append("answers", answers, batch_id)

    job.run(job.source("requests"), handle_batch)
    return job.output.read("answers", ANSWERS_SCHEMA)


def stream_pending_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    buckets: int = 0,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Notify callers with pending requests when the first readings for their door-day arrive.

    Requests and readings are separate streams, and either may lag. ``day_events`` stores each
    door-day's earliest load and the requests that may precede it. ``notices`` is recomputed for
    changed partitions, so a late-arriving load with an earlier timestamp corrects or retracts a notice.
    Requested dates are unbounded, so both tables are partitioned by date modulo ``CYCLE_DAYS``.
    """
    job = StreamJob("notices", Tables(spark, data_dir), Output(spark, output_dir), pace)
    events = MergeTable(
        job.output,
        "day_events",
        DAY_EVENTS_SCHEMA,
        EVENT_PARTITION_COLUMNS,
        _get_earliest_events,
        {"notices": find_notices},
    )
    partition_columns = {
        "cycle_day": pmod(unix_date("open_date"), lit(CYCLE_DAYS)),
        "bucket": door_bucket(job.output, events.name, buckets, job.tables.readings),
    }

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        batch_requests = batch.filter(isnotnull("request_id"))
        valid_requests = classify_requests(
            batch_requests, job.tables.doors, schedule
        ).filter(col("status") == "ok")
        loads = batch.filter(isnull("request_id") & schedule.is_open())
        with cached(
            _get_earliest_events(
                valid_requests.select(batch.columns)
                .unionByName(loads)
                .withColumns(partition_columns)
            )
        ) as incoming:
            first_loads = _get_first_loads(
                events.read_partitions(events.touched_by(incoming))
            )
            # Events at or after a known load cannot affect notices. Drop them to avoid rewriting unchanged partitions.
            updates = join_dimension(
                incoming, first_loads, DOOR_DAY_KEY, "left"
            ).filter("available_at IS NULL OR happened_at < available_at")
            events.merge_batch(updates.drop("available_at"), batch_id)

    requests = job.source("requests").withColumnRenamed("requested_at", "happened_at")
    readings = job.source("readings").select(
        *DOOR_DAY_KEY, col("loaded_at").alias("happened_at")
    )
    job.run(requests.unionByName(readings, allowMissingColumns=True), handle_batch)
    return job.output.read("notices", NOTICES_SCHEMA)


def _get_earliest_events(events: DataFrame) -> DataFrame:
    """Return the earliest event per request. Loads have a null request id, so they reduce to one per door-day."""
    grouped = events.groupBy(
        *DOOR_DAY_KEY, "request_id", "caller_id", *EVENT_PARTITION_COLUMNS
    )
    return grouped.agg(F.min("happened_at").alias("happened_at"))


def _get_first_loads(events: DataFrame) -> DataFrame:
    return events.filter(isnull("request_id")).select(
        *DOOR_DAY_KEY, col("happened_at").alias("available_at")
    )


def find_notices(events: DataFrame) -> DataFrame:
    """Return requests whose door-day was first loaded after the request, within seven days."""
    wait_micros = micros_between("happened_at", "available_at")
    return (
        join_dimension(
            events.filter(isnotnull("request_id")),
            _get_first_loads(events),
            DOOR_DAY_KEY,
        )
        .filter(wait_micros.between(1, MAX_WAIT))
        .select(
            "request_id",
            "caller_id",
            *DOOR_DAY_KEY,
            "available_at",
            "happened_at",
            *EVENT_PARTITION_COLUMNS,
        )
        .withColumn("wait_seconds", to_whole_seconds(wait_micros))
        .drop("happened_at")
    )


def stream_request_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
    schedule: Schedule = STORE_HOURS,
) -> DataFrame:
    """Count requests by status per hour, with an alarm when the rejection rate exceeds 20%.

    Out-of-order requests are counted in their event-time hour. Writes ``request_health``.
    """
    job = StreamJob(
        "request_health", Tables(spark, data_dir), Output(spark, output_dir), pace
    )
    health = MergeTable(
        job.output,
        "request_health",
        REQUEST_HEALTH_SCHEMA,
        ["request_date"],
        _sum_hourly_counts,
        owner="hour_start",
    )
    hour_start = at_hour(to_date("requested_at"), hour("requested_at")).alias(
        "hour_start"
    )
    status_counts = [
        count_if(col("status") == status).alias(f"{status}_nb") for status in MESSAGES
    ]

    def handle_batch(requests: DataFrame, batch_id: int) -> None:
        hourly_counts = (
            classify_requests(requests, job.tables.doors, schedule)
            .groupBy(hour_start)
            .agg(*status_counts)
        )
        health.merge_batch(_with_alarm(hourly_counts), batch_id)

    job.run(job.source("requests"), handle_batch)
    return health.read().drop("request_date")


def _sum_hourly_counts(hours: DataFrame) -> DataFrame:
    status_totals = [F.sum(f"{status}_nb").alias(f"{status}_nb") for status in MESSAGES]
    return _with_alarm(hours.groupBy("hour_start").agg(*status_totals))


def _with_alarm(hours: DataFrame) -> DataFrame:
    request_count = expr(" + ".join(f"{status}_nb" for status in MESSAGES))
    rejected_count = col("bad_date_nb") + col("unknown_door_nb")
    alarm = (request_count >= ALARM_MIN_REQUESTS) & (
        rejected_count * ALARM_RATE_DENOMINATOR > request_count
    )
    return hours.withColumns(
        {
            "requests_nb": request_count,
            "alarm": alarm,
            "request_date": to_date("hour_start"),
        }
    )
