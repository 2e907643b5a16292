"""Detect schema drift by profiling the fields and JSON types in the provider's responses.

Responses vary far more in values than in structure. Values are masked with built-in expressions
first, so only the distinct masked documents need to be parsed and traversed.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat_ws, inline, regexp_replace

from doortally.operators.layout import repartition_small_input
from doortally.sources.tables import Tables

# Expected paths in the feed's documents, grouped by JSON type.
EXPECTED_PATHS_BY_TYPE = {
    "object": ["$", "$.sensor_visits", "$.sensor_visits.datas[]"],
    "array": ["$.sensor_visits.datas"],
    "string": [
        "$.responseMessage",
        "$.errorMessage",
        "$.sensor_visits.door_name",
        "$.sensor_visits.open_date",
    ],
    "number": [
        "$.responseCode",
        "$.sensor_visits.datas[].hour",
        "$.sensor_visits.datas[].visits_nb",
    ],
    "null": ["$.sensor_visits.datas[].visits_nb"],
}

_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_NUMBER_PATTERN = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?(?![0-9.eE+-])"
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_COUNTS_TYPE = pa.list_(
    pa.struct(
        {"path": pa.string(), "json_type": pa.string(), "occurrences": pa.int64()}
    )
)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every path and JSON type in the stored responses, with first-seen and last-seen timestamps.

    A response that is not strict JSON is reported as path ``$`` with type ``invalid``. For duplicate
    keys, only the last value is counted.
    """

    @arrow_udf("array<struct<path: string, json_type: string, occurrences: long>>")
    def count_fields_udf(documents: pa.Array) -> pa.Array:
        counts = (count_fields(text).items() for text in documents.to_pylist())
        return pa.array(
            [[(*field, count) for field, count in doc_counts] for doc_counts in counts],
            _FIELD_COUNTS_TYPE,
        )

    payloads = repartition_small_input(Tables(spark, data_dir).payloads, "payload_id")
    masked_payloads = payloads.groupBy(mask_json_values("value").alias("outline")).agg(
        F.count("*").alias("payloads_nb"),
        F.min("fetched_at").alias("first"),
        F.max("fetched_at").alias("last"),
    )
    expected_fields = [
        f"{json_type} {path}"
        for json_type, paths in EXPECTED_PATHS_BY_TYPE.items()
        for path in paths
    ]
    return (
        masked_payloads.select(
            "payloads_nb", "first", "last", inline(count_fields_udf("outline"))
        )
        .groupBy("path", "json_type")
        .agg(
            F.sum(col("occurrences") * col("payloads_nb")).alias("values_nb"),
            F.sum("payloads_nb").alias("payloads_nb"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn(
            "expected", concat_ws(" ", "json_type", "path").isin(expected_fields)
        )
    )


def mask_json_values(column: str) -> Column:
    """Replace JSON string values with empty strings and numbers with 0, stopping at the first invalid token."""
    strings_masked = regexp_replace(
        column, rf'\G((?:[^"]++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}', '$1""'
    )
    return regexp_replace(
        strings_masked,
        rf'\G((?:[^"0-9-]++|{_STRING_PATTERN})*+){_NUMBER_PATTERN}',
        r"$1\0",
    )


def count_fields(text: str | None) -> Counter[tuple[str, str]]:
    """Count the occurrences of each (path, JSON type) pair in a document."""
    try:
        # int() rejects NaN and Infinity, which are not valid JSON.
        return Counter(
            _walk_json(json.loads(text or "", parse_int=float, parse_constant=int))
        )
    except (ValueError, RecursionError):
        return Counter([("$", "invalid")])


def _walk_json(document: object) -> Iterator[tuple[str, str]]:
    stack = [("$", document)]
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            stack += [
                (f"{path}.{key.encode(errors='replace').decode()}", member)
                for key, member in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
