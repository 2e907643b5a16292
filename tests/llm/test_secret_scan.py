import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from doortally.llm.secret_scan import RULES, find_secrets, redact_secrets
from doortally.llm.trigrams import (
    FULL_SCAN,
    find_candidate_docs,
    build_trigram_index,
    build_trigram_query,
)
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, corpus
from tests.support import collect_sorted_rows

# All credentials in this file are dummy test values.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
SECRET_SAMPLES = [
    f'é🚪 TOKEN = "{HEX}" and {ACCESS}',
    "Api_Key:'abc123' apikey=short passwd=token=abcdefgh",
    "secret=a password = longer-than-six",
    f"{ACCESS[:-1]} {HEX[:23]} {HEX.upper()} {ACCESS.lower()} toKen=kelvin-sign",
    "see https://user:not-real@example.com and ghp_" + "X" * 36,
    "-----BEGIN RSA PRIVATE KEY-----\nbm90IHJlYWw=\n-----END RSA PRIVATE KEY-----",
    "x " * 700_000 + "password=at-the-very-end",
]
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def brute_force_scan(text, rules, whole_match=False):
    spans = [
        (
            match.start(0 if whole_match else group),
            rule_index,
            kind,
            match.end(0 if whole_match else group),
        )
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(spans)
    ]


@pytest.mark.parametrize("whole_index", [False, True])
def test_indexed_scan_matches_full_scan(spark, whole_index):
    docs = [
        *enumerate((SECRET_SAMPLES[:-1] + EDGE_CASE_TEXTS) * 20, -100),
        (2**63 - 1, SECRET_SAMPLES[-1]),
        (7, SECRET_SAMPLES[1]),
        (7, SECRET_SAMPLES[1]),
    ]
    docs.append((None, SECRET_SAMPLES[0]))
    rules = {
        rule.kind: (rule.pattern, rule.group, rule.min_length) for rule in RULES
    } | REFERENCE_RULES
    docs_df = corpus(
        spark,
        [(row_number, *doc) for row_number, doc in enumerate(docs)],
        "number int, doc_id long, text string",
    )
    actual = collect_sorted_rows(
        find_secrets(
            docs_df, index=build_trigram_index(docs_df) if whole_index else None
        ).select("number", "secrets")
    )
    assert [secrets for _, secrets in actual] == [
        brute_force_scan(text, rules) for _, text in docs
    ]
    spans = [tuple(span.values()) for span in actual[0][1]]
    assert spans == [("assign", 12, 44), ("hex", 12, 44), ("access", 50, 70)]


def test_redaction_removes_secrets_and_preserves_clean_rows(spark):
    redacted_df = redact_secrets(
        corpus(
            spark, enumerate([SECRET_SAMPLES[0], *EDGE_CASE_TEXTS, *SECRET_SAMPLES[1:]])
        )
    )
    rows = collect_sorted_rows(redacted_df)
    assert rows[0] == (
        0,
        'é🚪 TOKEN = "[REDACTED]" and [REDACTED]',
        *CONFLICTING_COLUMNS,
    )
    assert [row[1] for row in rows[1 : len(EDGE_CASE_TEXTS) + 1]] == EDGE_CASE_TEXTS
    assert not any(brute_force_scan(row[1], REFERENCE_RULES) for row in rows)
    assert (
        redact_secrets(corpus(spark, [])).collect()
        == find_secrets(corpus(spark, [])).collect()
        == []
    )


def test_only_rules_without_required_trigrams_use_full_scan(spark):
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in RULES}
    assert [kind for kind, query in queries.items() if query == FULL_SCAN] == ["hex"]
    texts = [
        "a passage",
        "my PassWord",
        None,
        "tok and ken",
        "api_key",
        "apikey AKIA",
        "tok",
        "en",
    ]
    candidates_df = find_candidate_docs(
        build_trigram_index(corpus(spark, enumerate(texts))), list(queries.values())
    )
    assert {
        doc_id: sorted(query_ids)
        for doc_id, query_ids in collect_sorted_rows(candidates_df)
    } == {1: [0], 4: [0], 5: [0, 1]}


REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        [
            "a",
            "b",
            "ab",
            "aB",
            "bab",
            "é",
            "[ab]",
            "[^a]",
            "[a-b]",
            ".",
            r"\b",
            "(?!a)",
            "(?i:ab)",
        ]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{2,4}"])).map(
            lambda pair: "(?:{}){}".format(*pair)
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    REGEX_STRATEGY, st.lists(st.text("abABé ", max_size=12), min_size=1, max_size=20)
)
def test_trigram_query_has_no_false_negatives(pattern, texts):
    def matches_query(text, query):
        if isinstance(query, bytes):
            return query in text.encode().lower()
        return (all if query.needs_all else any)(
            matches_query(text, term) for term in query.terms
        )

    assert all(
        matches_query(text, build_trigram_query(pattern))
        for text in texts
        if re.search(pattern, text, re.ASCII)
    )
