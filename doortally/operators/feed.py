"""Parse the provider's stored JSON responses. Invalid documents get a rejection reason and never raise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_json,
    get_json_object,
    isnotnull,
    isnull,
    posexplode,
    when,
)

from doortally.functions.dates import parse_iso_date
from doortally.operators.days import DOOR_DAY_KEY
from doortally.operators.doors import door_lookup
from doortally.operators.layout import repartition_small_input, with_columns_once
from doortally.operators.requests import OK

# One schema covers success and error responses. VARIANT fields preserve their JSON type: if read as
# STRING, a numeric door name would be accepted as text.
RESPONSE_SCHEMA = """responseCode VARIANT, errorMessage STRING, sensor_visits STRUCT<
    door_name: VARIANT, open_date: VARIANT, datas: ARRAY<STRUCT<hour: INT, visits_nb: DOUBLE>>
>"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "refused",
}


def parse_payloads(payloads: DataFrame, doors: DataFrame | None = None) -> DataFrame:
    """Parse each ``value``, adding its typed fields and a rejection ``reason`` if it is invalid.

    The reason is the first that applies: ``malformed`` (not a single strict JSON object),
    ``error_response`` (a code other than 200), ``bad_shape`` (a missing or wrongly typed field),
    ``bad_date`` and, if ``doors`` is given, ``unknown_door``. Only rejected payloads keep their raw text.
    """
    parsed = _extract_typed_fields(payloads)
    if doors is not None:
        reason = coalesce("reason", when(~col("door_known"), "unknown_door"))
        door_names = payloads.select(
            get_json_object("value", "$.sensor_visits.door_name").alias("door_name")
        )
        joined = door_lookup(parsed, doors.select("door_name"), like=door_names)
        parsed = joined.withColumn("reason", reason).drop("door_known")
    return parsed.withColumn("value", when(isnotnull("reason"), col("value")))


def _extract_typed_fields(payloads: DataFrame) -> DataFrame:
    documents = with_columns_once(
        repartition_small_input(payloads, "payload_id"),
        document=_parse_json(RESPONSE_SCHEMA),
    )
    # Only corrupt records are reparsed: untyped, to tell syntax errors from type errors, and for the response code.
    is_parsed = isnotnull("document") & isnull("document.refused")
    untyped = _parse_json("responseCode STRING")
    code_only = _parse_json("responseCode VARIANT")
    extracted = with_columns_once(
        documents,
        syntax=when(~is_parsed, untyped),
        accepted=is_parsed,
        code=when(is_parsed, col("document.responseCode")).otherwise(
            code_only["responseCode"]
        ),
        message=when(
            ~is_parsed | isnotnull("document.errorMessage"),
            _parse_json("errorMessage VARIANT"),
        ),
        is_one_value=_is_single_json_value(),
        door_name=_variant_to_string("document.sensor_visits.door_name"),
        date_text=_variant_to_string("document.sensor_visits.open_date"),
        datas=col("document.sensor_visits.datas"),
    )
    typed = with_columns_once(
        extracted,
        response_code=_variant_to_int("code"),
        open_date=parse_iso_date("date_text"),
    )
    matches_schema = expr(
        "document.refused IS NULL AND response_code IS NOT NULL AND door_name IS NOT NULL "
        "AND date_text IS NOT NULL AND datas IS NOT NULL AND forall(datas.hour, hour -> hour IS NOT NULL)"
    )
    is_well_formed = expr(
        "is_one_value AND (accepted OR syntax IS NOT NULL AND syntax.refused IS NULL)"
    )
    reason = (
        when(~is_well_formed, "malformed")
        .when(col("response_code") != OK, "error_response")
        .when(~matches_schema, "bad_shape")
        .when(isnull("open_date"), "bad_date")
    )
    return typed.withColumn("reason", reason).select(
        *payloads.drop("value").columns,
        "reason",
        expr("if(reason <=> 'malformed', null, response_code) AS response_code"),
        when(
            col("reason") == "error_response",
            _variant_to_string("message.errorMessage"),
        ).alias("error_message"),
        "value",
        *DOOR_DAY_KEY,
        "datas",
    )


def _parse_json(schema: str) -> Column:
    return from_json("value", f"{schema}, refused STRING", _STRICT_JSON_OPTIONS)


def _is_single_json_value() -> Column:
    """Check that ``value`` holds exactly one JSON value.

    Spark's parser ignores trailing content. When wrapped in an array, that content either invalidates
    the array or closes it early.
    """
    return expr(
        "json_array_length('[' || value || ']') <=> 1 AND json_array_length('[' || value || ',0]') <=> 2"
    )


def _variant_to_int(field: str) -> Column:
    return expr(
        f"if(schema_of_variant({field}) = 'BIGINT', try_cast({field} AS INT), null)"
    )


def _variant_to_string(field: str) -> Column:
    return expr(
        f"if(schema_of_variant({field}) = 'STRING', cast({field} AS STRING), null)"
    )


def get_valid_documents(parsed: DataFrame) -> DataFrame:
    """Return the success responses that can be ingested, with ``datas`` unfiltered and in its original order."""
    return parsed.filter(isnull("reason")).drop(
        "reason", "response_code", "error_message", "value"
    )


def get_quarantined_payloads(parsed: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the payloads that cannot be ingested, with their rejection reason and raw text."""
    rejected = parsed.filter(col("reason").isNotNull())
    return rejected.select(
        "payload_id",
        "reason",
        "response_code",
        "error_message",
        "value",
        *extra_columns,
    )


def explode_feed_entries(documents: DataFrame) -> DataFrame:
    """Explode ``datas`` to one row per entry, with a 1-based ``entry_no``."""
    entries = documents.select("*", posexplode("datas").alias("position", "entry"))
    return entries.select(
        *documents.drop("datas").columns,
        (col("position") + 1).alias("entry_no"),
        "entry.*",
    )


def read_feed(payloads: DataFrame) -> DataFrame:
    """Flatten stored responses to readings, keeping unknown doors, out-of-range hours and duplicate fetches."""
    return explode_feed_entries(get_valid_documents(parse_payloads(payloads)))
