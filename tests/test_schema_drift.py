"""Tests for profiling JSON paths and types in stored responses. The malformed documents are synthetic."""

import json
import re
from random import Random

from doortally.quality.schema_drift import (
    count_fields,
    feed_schema_drift,
    mask_json_values,
)
from tests.support import (
    MONDAY,
    make_timestamp,
    run_query,
    collect_sorted_rows,
    make_success_json,
    write_tables,
)


def test_counts_values_by_json_path_and_type(spark, tmp_path):
    documents = [
        '{"responseCode":"gone","responseCode":200,"a":{"b":[1,-2.5e3,[null]]},"a.b":true,"\\u00e9 ":"x"}',
        '{"responseCode": 400}',
        '"text"',
        None,
        '{"responseCode":NaN}',
        "{} {}",
    ]
    input_dir = write_tables(
        tmp_path,
        payloads=[
            (hour, make_timestamp(MONDAY, hour), text)
            for hour, text in enumerate(documents)
        ],
    )
    result = [
        (*row[:4], row[4].hour, row[5].hour, row[6])
        for row in collect_sorted_rows(feed_schema_drift(spark, input_dir))
    ]
    assert result == [
        ("$", "invalid", 3, 3, 3, 5, False),
        ("$", "object", 2, 2, 0, 1, True),
        ("$", "string", 1, 1, 2, 2, False),
        ("$.a", "object", 1, 1, 0, 0, False),
        ("$.a.b", "array", 1, 1, 0, 0, False),
        ("$.a.b", "boolean", 1, 1, 0, 0, False),
        ("$.a.b[]", "array", 1, 1, 0, 0, False),
        ("$.a.b[]", "number", 2, 1, 0, 0, False),
        ("$.a.b[][]", "null", 1, 1, 0, 0, False),
        ("$.responseCode", "number", 2, 2, 0, 1, True),
        ("$.é ", "string", 1, 1, 0, 0, False),
    ]


def test_masking_json_values_preserves_field_counts(spark, small):
    valid_json = make_success_json(
        'n"o:r1\\',
        "2024-01-01",
        [{"hour": 8, "visits_nb": -1.5e-7}, {"k2": "7", "": None}],
    )
    rng = Random(0)
    tokens = re.findall(r'"(?:[^"\\]|\\.)*"|[-\d.e]+|\w+|\S', valid_json)
    fuzz_tokens = [*'{}[],:"\\-.e+', "", " ", "0", "01", "1.5.3", "1e", "true"]
    fuzz_tokens += ['"\\x"', '"\\u12"', '"\t"', "\f", '"a":', "NaN"]
    documents = [json.dumps(["x" * 200_000, *range(50_000)])]
    documents += [text for (text,) in run_query(small, "SELECT value FROM payloads")]
    for _ in range(20_000):
        mutated_tokens = list(tokens)
        start = rng.randrange(len(tokens) + 1)
        mutated_tokens[start : start + rng.choice([0, 1, 1, 2, 4])] = rng.choices(
            fuzz_tokens, k=rng.randint(1, 2)
        )
        documents.append("".join(mutated_tokens))
    rows = (
        spark.createDataFrame(documents, "string")
        .select("value", mask_json_values("value"))
        .collect()
    )
    assert [
        text for text, masked in rows if count_fields(text) != count_fields(masked)
    ] == []
    assert len({masked for _, masked in rows[:1000]}) < 150
