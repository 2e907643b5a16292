"""Validate door and date requests and answer them in bulk."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    octet_length,
    weekday,
    when,
)

from doortally.functions import ColumnLike
from doortally.functions.counts import total
from doortally.functions.dates import parse_iso_date, on_dates, ordinal, weekday_name
from doortally.operators.days import DOOR_DAY_KEY, with_hourly_entries
from doortally.operators.doors import door_lookup
from doortally.operators.joins import salted_join
from doortally.operators.layout import with_columns_once
from doortally.operators.readings import get_current_days
from doortally.schedule import STORE_HOURS, Schedule
from doortally.sources.sinks import collect_distinct_dates
from doortally.sources.sizes import get_broadcast_threshold, fits_broadcast

# The service's message for each status, in order of precedence.
MESSAGES = {
    "missing_param": "Missing request parameter",
    "unknown_door": "The door %s does not exist in the database",
    "bad_date": "Error on input date %s, date format is yyyy-mm-dd",
    "closed": "Error, weekday selected is a %s, no data provided",
    "ok": "Successfully fetched visits for the day %s and the %s door",
}
LOGGED_STATUSES = ["unknown_door", "bad_date"]
OK, BAD_REQUEST, UNPROCESSABLE = 200, 400, 422

_BYTES_PER_KEY = 64
_MAX_FILTER_DATES = 1000


def parse_dates(df: DataFrame, text_column: str = "date_text") -> DataFrame:
    """Add ``open_date``, ``weekday`` (0 is Monday) and ``ordinal``; all are null for invalid text."""
    parsed = with_columns_once(df, open_date=parse_iso_date(text_column))
    return parsed.withColumns(
        {"weekday": weekday("open_date"), "ordinal": ordinal("open_date")}
    )


def format_success_message(door_name: ColumnLike, date_text: ColumnLike) -> Column:
    return _format_message("ok", date_text, door_name)


def _format_message(status: str, *values: ColumnLike) -> Column:
    """Fill in the message template for ``status``.

    Concatenation is several times faster than ``format_string``, which parses its pattern per row.
    """
    prefix, *literals = map(lit, MESSAGES[status].split("%s"))
    return concat(prefix, *chain.from_iterable(zip(values, literals, strict=True)))


def classify_requests(
    requests: DataFrame, doors: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Add each request's ``open_date`` and the first ``status`` that applies to it."""
    joined = door_lookup(requests, doors.select("door_name"))
    status = (
        when(isnull("door_name") | isnull("date_text"), "missing_param")
        .when(~col("door_known"), "unknown_door")
        .when(isnull("open_date"), "bad_date")
        .when(~schedule.is_open(), "closed")
        .otherwise("ok")
    )
    return (
        with_columns_once(joined, open_date=parse_iso_date("date_text"))
        .withColumn("status", status)
        .drop("door_known")
    )


def with_messages(classified: DataFrame) -> DataFrame:
    """Add ``response_code`` and ``message`` based on the status. Messages echo request parameters verbatim."""
    status = col("status")
    code = (
        when(status == "ok", OK)
        .when(status == "missing_param", UNPROCESSABLE)
        .otherwise(BAD_REQUEST)
    )
    message = (
        when(status == "ok", format_success_message("door_name", "date_text"))
        .when(status == "closed", _format_message("closed", weekday_name()))
        .when(status == "bad_date", _format_message("bad_date", "date_text"))
        .when(status == "unknown_door", _format_message("unknown_door", "door_name"))
        .otherwise(MESSAGES["missing_param"])
    )
    return classified.withColumns({"response_code": code, "message": message})


def validate_requests(
    requests: DataFrame, doors: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Add each request's ``open_date``, ``status``, ``response_code`` and ``message``."""
    return with_messages(classify_requests(requests, doors, schedule))


def reject_log(classified: DataFrame) -> DataFrame:
    """Return requests with an unknown door or an invalid date. Requests for closed days are not logged."""
    rejects = with_messages(classified.filter(col("status").isin(LOGGED_STATUSES)))
    return rejects.select(
        "request_id", "requested_at", "door_name", "date_text", "status", "message"
    )


def get_visits(
    classified: DataFrame, readings: DataFrame, schedule: Schedule = STORE_HOURS
) -> DataFrame:
    """Answer classified requests from the readings table. For a single lookup, pass a one-row DataFrame.

    The requests are read more than once, so cache or materialize them first.
    """
    days = get_current_days(prune_to_requests(readings, classified), schedule)
    return answer_requests(classified, with_hourly_entries(days, schedule))


def answer_requests(classified: DataFrame, day_records: DataFrame) -> DataFrame:
    """Add each request's message and ``datas``, its hourly series (empty if there is no data, null on error).

    The day records grow with the readings, so they are never broadcast. The join is salted to spread
    hot door-day keys across tasks.
    """
    joined = salted_join(
        classified, day_records.select(*DOOR_DAY_KEY, "datas"), DOOR_DAY_KEY, "left"
    )
    hourly_entries = when(col("status") == "ok", coalesce("datas", array()))
    return with_messages(
        joined.select(*classified.columns, hourly_entries.alias("datas"))
    )


def prune_to_requests(history: DataFrame, classified: DataFrame) -> DataFrame:
    """Prune a large history to avoid shuffling all of it for a few lookups.

    Only the requested dates are scanned. If the distinct door-day keys fit within the broadcast
    threshold, a broadcast semi join also filters the rows before any shuffle.
    """
    if fits_broadcast(history):
        return history
    requested_keys = (
        classified.filter(col("status") == "ok").select(DOOR_DAY_KEY).distinct()
    )
    key_bytes = requested_keys.groupBy("open_date").agg(
        total(octet_length("door_name") + _BYTES_PER_KEY)
    )
    bytes_by_date = dict(key_bytes.take(_MAX_FILTER_DATES + 1))
    if len(bytes_by_date) > _MAX_FILTER_DATES:
        # Requests may contain millions of distinct dates, so collect only those present in the history.
        bytes_by_date = dict(
            key_bytes.filter(
                on_dates(collect_distinct_dates(history, "open_date"))
            ).collect()
        )
    pruned = history.filter(on_dates(bytes_by_date))
    lookup_keys = requested_keys.filter(on_dates(bytes_by_date))
    can_broadcast = sum(bytes_by_date.values()) <= get_broadcast_threshold(history)
    return (
        pruned.join(broadcast(lookup_keys), DOOR_DAY_KEY, "semi")
        if can_broadcast
        else pruned
    )
