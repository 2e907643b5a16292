"""Serialize the feed's JSON documents: one per answered request, or one per door and day."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    replace,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from doortally.functions.json_text import (
    json_array,
    json_count,
    json_object,
    json_string,
)
from doortally.operators.days import DOOR_DAY_KEY
from doortally.operators.requests import OK, format_success_message


def response_json(responses: DataFrame) -> DataFrame:
    """Add ``body``, the success or error document, to the output of ``get_visits``."""
    success = _build_success_json(
        col("message"), col("date_text"), _series_to_json("datas")
    )
    error = json_object(
        responseCode=col("response_code").cast("string"),
        errorMessage=json_string("message"),
    )
    return responses.withColumn(
        "body", when(col("status") == "ok", success).otherwise(error)
    )


def build_day_documents(series: DataFrame) -> DataFrame:
    """Build a success document for each door-day of a series with fault labels.

    The label is not exported, but a scaled count keeps its decimal point even when it is a whole number.
    """
    entry = _entry_to_json(
        col("hour"), col("visits_nb"), as_decimal=col("fault") == "dysfunction"
    )
    days = series.groupBy(DOOR_DAY_KEY).agg(
        collect_list(struct("hour", entry.alias("text"))).alias("entries")
    )
    date_text = col("open_date").cast("string")
    body = _build_success_json(
        format_success_message("door_name", date_text),
        date_text,
        json_array(sort_array("entries")["text"]),
    )
    return days.select(*DOOR_DAY_KEY, body.alias("body"))


def _series_to_json(series_column: str) -> Column:
    """Serialize an hourly series as a JSON array.

    The fast path uses ``to_json`` and strips trailing ``.0`` (50.0 becomes 50). That output is wrong
    for exponents, NaN and -0.0, so series containing them fall back to per-entry formatting.
    """
    native_json = to_json(series_column, {"ignoreNullFields": "false"})
    fallback_json = json_array(
        transform(
            series_column,
            lambda entry: _entry_to_json(entry["hour"], entry["visits_nb"]),
        )
    )
    needs_fallback = reduce(or_, map(native_json.contains, ["E", ':"', "-0.0}"]))
    return when(needs_fallback, fallback_json).otherwise(
        replace(native_json, lit(".0}"), lit("}"))
    )


def _entry_to_json(
    hour: Column, visits: Column, as_decimal: Column | None = None
) -> Column:
    return json_object(
        hour=hour.cast("string"), visits_nb=json_count(visits, as_decimal)
    )


def _build_success_json(
    message: Column, date_text: Column, series_json: Column
) -> Column:
    visits = json_object(
        door_name=json_string("door_name"),
        open_date=json_string(date_text),
        datas=series_json,
    )
    return json_object(
        responseCode=lit(str(OK)),
        responseMessage=json_string(message),
        sensor_visits=visits,
    )
