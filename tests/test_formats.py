"""Test date parsing and JSON parsing and serialization against the Python standard library."""

import json
import math
import re
from datetime import date
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import lit

from doortally.functions.json_text import json_count, json_string
from doortally.operators import feed
from doortally.operators.days import nest_by_day
from doortally.operators.doors import default_doors
from doortally.operators.requests import (
    answer_requests,
    parse_dates,
    reject_log,
    validate_requests,
)
from doortally.operators.responses import response_json
from tests.support import (
    MONDAY,
    make_timestamp,
    create_df,
    make_readings,
    collect_sorted_rows,
    make_success_json,
)


def reference_parse_date(text):
    try:
        day = date.fromisoformat(text)
    except (TypeError, ValueError):
        return None, None, None
    return day, day.weekday(), day.toordinal()


def test_date_parsing_matches_fromisoformat(spark):
    years = [
        "0000",
        "0001",
        "1500",
        "1582",
        "1900",
        "2000",
        "2015",
        "2020",
        "2021",
        "2024",
        "2026",
        "9999",
    ]
    texts = [
        None,
        "",
        "2024",
        "2024-1-5",
        "05/01/2024",
        " 2024-01-05",
        "2024-01-05\n",
        "２０２４-01-05",
        "2024-w01-5",
    ]
    texts += [
        "2024-0105",
        "202401-05",
        "2024W01-5",
        "2024-W015",
        "2024-01-05T00:00",
        "+024-01-05",
        "2024-005",
    ]
    for year, sep in product(years, ["-", ""]):
        texts += [
            f"{year}{sep}{m:02}{sep}{d:02}"
            for m in (0, 1, 2, 10, 12, 13)
            for d in (0, 1, 10, 28, 29, 31, 32)
        ]
        for week in (0, 1, 2, 52, 53, 54, 99):
            texts += [
                f"{year}{sep}W{week:02}",
                *(f"{year}{sep}W{week:02}{sep}{day}" for day in range(9)),
            ]
    parsed_df = parse_dates(
        spark.createDataFrame([(text,) for text in texts], "date_text STRING")
    )
    assert {row[0]: row[1:] for row in collect_sorted_rows(parsed_df)} == {
        text: reference_parse_date(text) for text in texts
    }


def test_count_serialization_matches_json_dumps(spark):
    rng = Random(0)
    values = [count * 0.1 for count in range(-500, 20_000)] + [
        1e-5,
        1e-4,
        1e-3,
        1e7 + 0.5,
        -0.0,
        2.0**62,
        1e20,
    ]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randint(-12, 15) for _ in range(20_000)]
    serialized_df = spark.createDataFrame(
        [(value,) for value in values], "v DOUBLE"
    ).select("v", json_count("v"))
    assert [
        row
        for row in serialized_df.collect()
        if row[1] != json.dumps(int(row.v) if row.v.is_integer() else row.v)
    ] == []


def test_missing_counts_serialize_as_null_and_scaled_counts_keep_decimal_point(spark):
    counts_df = spark.createDataFrame(
        [(None,), (math.nan,), (-math.inf,), (19.0,), (0.1 * 3,)], "v DOUBLE"
    )
    serialized_df = counts_df.select(json_count("v", as_decimal=lit(True)))
    assert [row[0] for row in serialized_df.collect()] == [
        "null",
        "null",
        "null",
        "19.0",
        "0.30000000000000004",
    ]


def test_json_string_escapes_only_required_characters(spark):
    texts = [
        "",
        '["]',
        "a\\b/c",
        "\t\n\r\b\f",
        "é入🚪 \x7f",
        "\\u001F",
        *map(chr, range(32)),
        "\\\x1f\x1f",
    ]
    serialized_df = spark.createDataFrame(
        [(text,) for text in texts], "t STRING"
    ).select(json_string("t"))
    assert [row[0] for row in serialized_df.collect()] == [
        json.dumps(text, ensure_ascii=False) for text in texts
    ]


def test_responses_follow_validation_precedence(spark):
    request_params = [
        ("north", "2024W011"),
        ("north", "2024-02-29"),
        ("north", "2024-01-07"),
        ("north", "2024-02-30"),
    ]
    request_params += [
        ("North", "2024-01-07"),
        ("%s", "never"),
        (None, "never"),
        ("roof", None),
    ]
    requests_df = create_df(
        spark,
        "requests",
        [
            (i, *params, None, make_timestamp(MONDAY))
            for i, params in enumerate(request_params)
        ],
    )
    validated_df = validate_requests(requests_df, default_doors(spark))
    days_df = nest_by_day(
        create_df(
            spark, "readings", make_readings([("north", MONDAY, [50, None, 19.1])])
        )
    )
    responses_df = response_json(answer_requests(validated_df, days_df))
    assert [
        row[1] for row in collect_sorted_rows(responses_df.select("request_id", "body"))
    ] == [
        '{"responseCode":200,"responseMessage":"Successfully fetched visits for the day 2024W011 and the north door",'
        '"sensor_visits":{"door_name":"north","open_date":"2024W011","datas":'
        '[{"hour":8,"visits_nb":50},{"hour":9,"visits_nb":null},{"hour":10,"visits_nb":19.1}]}}',
        '{"responseCode":200,"responseMessage":"Successfully fetched visits for the day 2024-02-29 and the north door",'
        '"sensor_visits":{"door_name":"north","open_date":"2024-02-29","datas":[]}}',
        '{"responseCode":400,"errorMessage":"Error, weekday selected is a Sunday, no data provided"}',
        '{"responseCode":400,"errorMessage":"Error on input date 2024-02-30, date format is yyyy-mm-dd"}',
        '{"responseCode":400,"errorMessage":"The door North does not exist in the database"}',
        '{"responseCode":400,"errorMessage":"The door %s does not exist in the database"}',
        '{"responseCode":422,"errorMessage":"Missing request parameter"}',
        '{"responseCode":422,"errorMessage":"Missing request parameter"}',
    ]
    assert [row[0] for row in collect_sorted_rows(reject_log(validated_df))] == [
        3,
        4,
        5,
    ]


@pytest.mark.parametrize(
    ("count", "text"),
    [
        (100.0, "100"),
        (-0.0, "0"),
        (1e7, "10000000"),
        (2.5e-5, "2.5e-05"),
        (math.nan, "null"),
    ],
)
def test_response_serializes_edge_case_counts(spark, count, text):
    request_df = create_df(
        spark, "requests", [(1, "east", "20240101", 1, make_timestamp(MONDAY))]
    )
    days_df = nest_by_day(
        create_df(spark, "readings", make_readings([("east", MONDAY, [count, 10])]))
    )
    body = (
        response_json(
            answer_requests(
                validate_requests(request_df, default_doors(spark)), days_df
            )
        )
        .first()
        .body
    )
    assert body.endswith(
        '[{"hour":8,"visits_nb":' + text + '},{"hour":9,"visits_nb":10}]}}'
    )


VALID_PAYLOAD = make_success_json(
    "north", "2024-W01", [{"hour": 8, "visits_nb": 1.5}, {"hour": 9}]
)

# Synthetic payloads, deliberately corrupted and keyed by expected reject reason (None if valid).
PAYLOADS_BY_REASON = {
    None: [
        VALID_PAYLOAD,
        f"\n {VALID_PAYLOAD}\t",
        VALID_PAYLOAD.replace("north", "\\u006eorth"),
        make_success_json("", "20240107", []),
    ]
    + [
        '{"errorMessage":{"a":1,"a":2},' + VALID_PAYLOAD[1:],
        '{"responseCode":400,' + VALID_PAYLOAD[1:],
    ],
    "malformed": [
        None,
        "",
        "[-1]",
        "7",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + "x",
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + ",1]",
        VALID_PAYLOAD + "]",
    ]
    + [
        VALID_PAYLOAD.replace('"', "'"),
        VALID_PAYLOAD.replace("1.5", "NaN"),
        VALID_PAYLOAD.replace("1.5", "01"),
        json.dumps(VALID_PAYLOAD),
    ],
    "error_response": [
        '{"responseCode":400,"errorMessage":"no"}',
        '{"responseCode":-1,"sensor_visits":3}',
    ]
    + ['{"responseCode":400,"errorMessage":{"a":1,"a":2}}'],
    "bad_shape": [
        "{}",
        VALID_PAYLOAD.replace("200", "200.0"),
        VALID_PAYLOAD.replace("200", '"200"'),
        VALID_PAYLOAD.replace("1.5", '"1.5"'),
    ]
    + [
        VALID_PAYLOAD.replace("9", "9.0"),
        VALID_PAYLOAD.replace("9", str(2**31)),
        make_success_json(1, "2024-01-01", []),
    ]
    + ['{"responseCode":{"a":1,"a":2}}']
    + [
        make_success_json("north", 20240101, []),
        make_success_json("north", "never", [-1]),
        make_success_json("north", "", "[]"),
    ],
    "bad_date": [make_success_json("north", "2024-1-1", [])],
}


@pytest.mark.parametrize("reason", PAYLOADS_BY_REASON)
def test_payloads_get_first_matching_reject_reason(spark, reason):
    payloads_df = create_df(
        spark,
        "payloads",
        [
            (i, make_timestamp(MONDAY), text)
            for i, text in enumerate(PAYLOADS_BY_REASON[reason])
        ],
    )
    parsed_df = feed.parse_payloads(payloads_df).select("payload_id", "reason", "value")
    assert collect_sorted_rows(parsed_df) == [
        (i, reason, text if reason else None)
        for i, text in enumerate(PAYLOADS_BY_REASON[reason])
    ]


def test_read_feed_preserves_entry_order_fractions_and_nulls(spark):
    entries_df = feed.read_feed(
        create_df(spark, "payloads", [(7, make_timestamp(MONDAY), VALID_PAYLOAD)])
    ).drop("fetched_at")
    assert collect_sorted_rows(entries_df) == [
        (7, "north", MONDAY, 1, 8, 1.5),
        (7, "north", MONDAY, 2, 9, None),
    ]


def reference_parse_payload(text):
    """Parse a payload with Python's ``json`` module and return its reject reason and entries."""

    def is_int32(value):
        return type(value) is int and -(2**31) <= value < 2**31

    def is_valid_entry(entry):
        has_valid_count = isinstance(entry, dict) and type(entry.get("visits_nb")) in (
            int,
            float,
            type(None),
        )
        return has_valid_count and is_int32(entry.get("hour"))

    try:
        document = json.loads(text, parse_constant=int)
    except ValueError:
        return "malformed", None
    match document:
        case {"responseCode": code} if is_int32(code) and code != 200:
            return "error_response", None
        case {
            "responseCode": int(200),
            "sensor_visits": {
                "door_name": str(),
                "open_date": str(date_text),
                "datas": [*raw_entries],
            },
        }:
            if not all(map(is_valid_entry, raw_entries)):
                return "bad_shape", None
            entries = [
                {"hour": entry["hour"], "visits_nb": entry.get("visits_nb")}
                for entry in raw_entries
            ]
            return (
                (None, entries)
                if reference_parse_date(date_text)[0]
                else ("bad_date", None)
            )
    return "bad_shape" if isinstance(document, dict) else "malformed", None


def test_fuzzed_payload_parsing_matches_reference_parser(spark):
    # Generate synthetic payloads by randomly corrupting the tokens of a valid one.
    rng = Random(0)
    tokens = re.findall(r'"[^"]*"|[\d.]+|\S', VALID_PAYLOAD)
    replacements = [
        *"{}[],:",
        "",
        " ",
        "null",
        "true",
        "-1",
        "400",
        "1e2",
        "2.",
        "NaN",
        '""',
        '"7"',
        '"Infinity"',
        "[]",
    ]
    replacements += [
        "{}",
        '[{"hour":1}]',
        '{"hour":1}',
        "[[1]]",
        '"\\x"',
        '"\t"',
        "/**/",
        "\0",
        "\f",
        "9" * 12,
        '"refused"',
    ]
    texts = []
    for _ in range(20_000):
        mutated_tokens = list(tokens)
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(mutated_tokens) + 1)
            mutated_tokens[
                start : start + rng.choice([0, 1, 1, 1, 4, 5, 9, 17, 29])
            ] = [rng.choice(replacements)]
        texts.append("".join(mutated_tokens))
    parsed_df = feed.parse_payloads(
        create_df(
            spark,
            "payloads",
            [(i, make_timestamp(MONDAY), text) for i, text in enumerate(texts)],
        )
    )
    parsed_rows = collect_sorted_rows(
        parsed_df.selectExpr("payload_id", "reason", "if(reason IS NULL, datas, null)")
    )
    assert {row[1] for row in parsed_rows} == set(PAYLOADS_BY_REASON)
    assert [
        (texts[i], *actual)
        for i, *actual in parsed_rows
        if tuple(actual) != reference_parse_payload(texts[i])
    ] == []
