"""Find and redact credentials, using a trigram index to prefilter the candidate texts for each rule.

A rule without required trigrams runs on every text. Only texts that are candidates for some
other rule are shuffled, to join them with their list of candidate rules.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from doortally.llm.corpus import (
    configure_arrow_batch_size,
    bloom_prefilter,
    repartition_if_small,
)
from doortally.llm.trigrams import (
    FULL_SCAN,
    find_candidate_docs,
    build_trigram_index,
    build_trigram_query,
)
from doortally.sources.scratch import materialize

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class Rule:
    """A regex rule for detecting secrets.

    A secret is capture ``group`` of a leftmost, non-overlapping match, if it has at least ``min_length`` characters.
    With ``whole_match``, the span covers the whole match and ``group`` is only used for the length check.
    Character classes such as ``\\w`` and case-insensitive matching are ASCII only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def spans(self, text: str) -> Iterator[tuple[str, int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield self.kind, *match.span(0 if self.whole_match else self.group)


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published, recognisable format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]{16,})", 1),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 1),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Set the ``secrets`` column to the (kind, start, end) of every secret in ``text``, ordered by start, then rule.

    Offsets are zero-based code points, end exclusive. Spans of different rules may overlap. Pass the stored
    result of :func:`~doortally.llm.trigrams.build_trigram_index` for these documents to reuse it; otherwise
    only the rules' trigrams are indexed.

    Every row is kept, including duplicates, and rows with a null id are scanned with all rules. Null
    and empty texts have no secrets. Other columns pass through.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def find_spans(texts: pa.Array, rule_ids: pa.Array) -> pa.Array:
        return pa.array(
            [spans for _, spans in _match_rules(texts, rule_ids, rules)], _SPANS_TYPE
        )

    with_rules_df = _with_candidate_rules(docs, rules, index)
    return with_rules_df.select(
        col("row").withField("secrets", find_spans("row.text", "rules")).alias("row")
    ).select("row.*")


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    replacement: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret detected by :func:`find_secrets` with ``replacement``, merging overlapping spans.

    Every row is kept. Texts without secrets (including null and empty ones) and other columns are unchanged.
    """

    @arrow_udf("string")
    def redact_texts(texts: pa.Array, rule_ids: pa.Array) -> pa.Array:
        matches = _match_rules(texts, rule_ids, rules)
        return pa.array(
            [
                replacement.join(_text_outside_spans(text, spans)) if spans else None
                for text, spans in matches
            ],
            pa.string(),
        )

    text = coalesce(redact_texts("row.text", "rules"), "row.text")
    return (
        _with_candidate_rules(docs, rules, index)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _with_candidate_rules(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return each document as a ``row`` struct, with the sorted indices of the ``rules`` that may match it."""
    configure_arrow_batch_size(docs.sparkSession)
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    if index is None:
        index = build_trigram_index(
            docs, {trigram for query in queries for trigram in query.trigrams()}
        )
    candidates_df = materialize(find_candidate_docs(index, queries))
    rows_df = repartition_if_small(docs).select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    joined_df = bloom_prefilter(rows_df, "doc_id", candidates_df).join(
        candidates_df, "doc_id", "left"
    )
    full_scan_rule_ids = [
        rule_id for rule_id, query in enumerate(queries) if query == FULL_SCAN
    ]
    candidate_rule_ids = sort_array(
        concat(lit(full_scan_rule_ids), coalesce("queries", array()))
    )
    rule_ids = when(isnull("doc_id"), lit(list(range(len(rules))))).otherwise(
        candidate_rule_ids
    )
    unmatched_df = bloom_prefilter(rows_df, "doc_id", candidates_df, "left_anti")
    return unmatched_df.unionByName(joined_df, allowMissingColumns=True).select(
        "row", rule_ids.alias("rules")
    )


def _match_rules(
    texts: pa.Array, rule_ids: pa.Array, rules: Sequence[Rule]
) -> Iterator[tuple[str, list[tuple]]]:
    for text_scalar, candidate_rule_ids in zip(texts, rule_ids.to_pylist()):
        text = text_scalar.as_py() or ""
        yield text, sorted(
            (
                span
                for rule_id in candidate_rule_ids
                for span in rules[rule_id].spans(text)
            ),
            key=itemgetter(1),
        )


def _text_outside_spans(text: str, spans: list[tuple[str, int, int]]) -> Iterator[str]:
    cursor = 0
    for _, start, end in spans:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]
