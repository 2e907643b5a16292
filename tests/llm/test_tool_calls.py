"""Tests for tool call linking and chat formatting. All chat turns are synthetic."""

import json

import pytest
from pyspark.sql.functions import lit, parse_json

from doortally.llm.json_schema import find_schema_violations
from doortally.llm.tool_calls import format_chats, link_tool_calls
from tests.llm.corpora import corpus
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, tool_calls string, tool_call_id string"
TOOLS_SCHEMA = "name string, parameters string"
LEG_JSON_SCHEMA = {
    "type": "object",
    "required": ["to"],
    "properties": {"to": {"type": "string"}},
}
BOOKING_JSON_SCHEMA = {
    "type": "object",
    "required": ["seats"],
    "additionalProperties": False,
    "properties": {
        "seats": {"type": "integer", "minimum": 1, "maximum": 9},
        "cabin": {"enum": ["economy", 1, None]},
        "note": {"type": ["string", "null"]},
        "legs": {"type": "array", "items": LEG_JSON_SCHEMA},
    },
}


def make_tool_call(call_id, name="look", arguments=None, depends_on=None):
    return {
        "name": name,
        "id": call_id,
        "arguments": arguments,
        "depends_on": depends_on,
    }


def make_assistant_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, json.dumps(calls, indent=1), None


def make_tool_turn(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


TURNS_BY_PROBLEM = {
    "malformed_calls": [(10, 0, "assistant", None, '[{"id": ', None)],
    "missing_id": [make_assistant_turn(11, 0, make_tool_call(None))],
    "duplicate_id": [
        make_assistant_turn(12, 0, make_tool_call("a")),
        make_assistant_turn(12, 1, make_tool_call("a")),
        make_tool_turn(12, 2, "a"),
    ],
    "unanswered": [make_assistant_turn(13, 0, make_tool_call("a"))],
    "dependency_cycle": [
        make_assistant_turn(
            14,
            0,
            make_tool_call("a", depends_on=["b"]),
            make_tool_call("b", depends_on=["a"]),
        )
    ]
    + [make_tool_turn(14, 1, "a"), make_tool_turn(14, 1, "b")],
    "unmet_dependency": [
        make_assistant_turn(15, 0, make_tool_call("a", depends_on=["b"])),
        make_assistant_turn(15, 1, make_tool_call("b")),
    ]
    + [make_tool_turn(15, 2, "a"), make_tool_turn(15, 2, "b")],
    "unknown_tool": [
        make_assistant_turn(16, 0, make_tool_call("a", "fly")),
        make_tool_turn(16, 1, "a"),
    ],
    "malformed_arguments": [
        make_assistant_turn(17, 0, make_tool_call("a", arguments="{oops")),
        make_tool_turn(17, 1, "a"),
    ],
    "orphan_result": [make_tool_turn(18, 0, "a")],
    "duplicate_result": [
        make_assistant_turn(19, 0, make_tool_call("a")),
        make_tool_turn(19, 1, "a"),
        make_tool_turn(19, 2, "a"),
    ],
    "maximum:$.seats": [
        make_assistant_turn(20, 0, make_tool_call("a", "book", {"seats": 10})),
        make_tool_turn(20, 1, "a"),
    ],
}
VALID_TURNS = [
    make_tool_turn(1, 0, "pay", "logged early"),
    (1, 0, "user", 'Book "it"\n🚪', None, None),
    make_assistant_turn(
        1,
        1,
        make_tool_call("pay", depends_on=["seat", "find"]),
        make_tool_call("seat", "book", '{ "seats": 2, "cabin": null }', ["find"]),
        make_tool_call("find", arguments={"z": [{"b": 1.5, "a": "é"}], "a": True}),
    ),
    make_tool_turn(1, 2, "seat"),
    make_tool_turn(1, 2, "seat"),
    make_assistant_turn(1, 3, make_tool_call("mail", depends_on=["pay"])),
    make_tool_turn(1, 5000, "find"),
    make_tool_turn(1, None, "mail"),
    (1, None, None, None, None, None),
    (None, 0, "user", "of no chat", None, None),
]


@pytest.fixture(scope="module")
def tools(spark):
    return corpus(
        spark,
        [
            ("book", json.dumps(BOOKING_JSON_SCHEMA)),
            ("look", None),
            ("look", None),
            (None, "{}"),
        ],
        TOOLS_SCHEMA,
    )


@pytest.fixture(scope="module")
def linked(spark, tools):
    return collect_sorted_rows(
        link_tool_calls(
            corpus(spark, sum(TURNS_BY_PROBLEM.values(), VALID_TURNS), TURNS_SCHEMA),
            tools,
        )
    )


def test_calls_are_sorted_by_dependency_and_followed_by_their_results(linked):
    def make_tool_result(call_id, name="look", content="done"):
        return {
            "role": "tool",
            "tool_call_id": call_id,
            "name": name,
            "content": content,
        }

    calls = [
        {
            "id": "find",
            "name": "look",
            "arguments": {"z": [{"b": 1.5, "a": "é"}], "a": True},
        },
        {"id": "seat", "name": "book", "arguments": {"seats": 2, "cabin": None}},
        {"id": "pay", "name": "look", "arguments": {}},
    ]
    expected = [
        {"role": "user", "content": 'Book "it"\n🚪'},
        {"role": "assistant", "tool_calls": calls},
        make_tool_result("find"),
        make_tool_result("seat", "book"),
        make_tool_result("pay", content="logged early"),
        {
            "role": "assistant",
            "tool_calls": [{"id": "mail", "name": "look", "arguments": {}}],
        },
        make_tool_result("mail"),
        {},
    ]
    assert [row for row in linked if row[0] in (1, None)] == [
        (
            1,
            position,
            to_canonical_json(message),
            len(message.get("tool_calls", [])),
            [],
        )
        for position, message in enumerate(expected)
    ]


@pytest.mark.parametrize("problem", TURNS_BY_PROBLEM)
def test_reports_validation_error_without_dropping_messages(linked, problem):
    rows = [row for row in linked if row[0] == TURNS_BY_PROBLEM[problem][0][0]]
    assert [row[1] for row in rows] == list(range(len(TURNS_BY_PROBLEM[problem])))
    assert {reported_problem for row in rows for reported_problem in row[-1]} == {
        problem
    }
    assert all(to_canonical_json(json.loads(row[2])) == row[2] for row in rows)


def test_validates_nested_arguments_against_json_schema(spark):
    cases = [
        ({"seats": 2.0, "note": None, "cabin": 1, "legs": [{"to": "x"}]}, []),
        ({"seats": 1, "cabin": None}, []),
        ({}, ["required:$.seats"]),
        ([], ["type:$"]),
        ({"seats": "20", "cabin": "1"}, ["enum:$.cabin", "type:$.seats"]),
        (
            {"seats": 0.5, "extra": 1},
            ["minimum:$.seats", "type:$.seats", "unexpected:$.extra"],
        ),
        ({"seats": True, "note": 3}, ["type:$.note", "type:$.seats"]),
        ({"seats": None}, ["type:$.seats"]),
        (
            {"seats": 1, "legs": [{"to": 1}, {}, 7]},
            ["required:$.legs[1].to", "type:$.legs[0].to", "type:$.legs[2]"],
        ),
    ]
    values_df = corpus(
        spark, enumerate(json.dumps(value) for value, _ in cases), "n int, value string"
    )
    violations_df = values_df.select(
        "n",
        find_schema_violations(
            parse_json("value"), lit(json.dumps(BOOKING_JSON_SCHEMA))
        ),
    )
    assert [actual for _, actual in collect_sorted_rows(violations_df)] == [
        expected for _, expected in cases
    ]


def test_splits_large_text_only_chat_into_ordered_chunks(spark, tools):
    texts = ["", "long " * 200_000, *map(str, range(2500))]
    rows = [(7, 3 * turn - 2000, "user", text) for turn, text in enumerate(texts)]
    turns_df = corpus(spark, rows, "conv_id long, turn long, role string, text string")
    chunks = collect_sorted_rows(format_chats(turns_df, tools, max_messages=1000))
    assert [row[:5] for row in chunks] == [
        (7, 0, 1000, 0, []),
        (7, 1, 1000, 0, []),
        (7, 2, 502, 0, []),
    ]
    assert [
        message["content"]
        for row in chunks
        for message in json.loads(row[5])["messages"]
    ] == texts


def test_empty_inputs_return_no_chats(spark):
    assert (
        format_chats(
            corpus(spark, [], TURNS_SCHEMA), corpus(spark, [], TOOLS_SCHEMA)
        ).collect()
        == []
    )
