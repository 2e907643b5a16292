"""Prefilter regular expression searches with boolean trigram queries over an inverted index.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are three UTF-8 bytes
with A-Z lowercased, so the same index also supports ASCII case-insensitive patterns.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
)

from doortally.llm.arrays import (
    chunk_batches,
    flatten_binary_column,
    offsets_to_row_indices,
    run_offsets,
    sorted_distinct,
)
from doortally.llm.corpus import select_texts_with_id, repartition_if_small

_MAX_EXACT_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR of trigrams and subqueries."""

    needs_all: bool
    terms: frozenset["Query | bytes"]

    def trigrams(self) -> set[bytes]:
        return set().union(
            *(
                {term} if isinstance(term, bytes) else term.trigrams()
                for term in self.terms
            )
        )


FULL_SCAN = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every match of the pattern (under ``re.ASCII``) satisfies, falling back to ``FULL_SCAN``."""
    return _as_query(_analyse_sequence(_parser.parse(pattern, re.ASCII)))


def _all_of(terms: Iterable[Query | bytes]) -> Query:
    return Query(True, frozenset(terms) - {FULL_SCAN})


def _any_of(terms: Iterable[Query]) -> Query:
    terms = frozenset(terms)
    return FULL_SCAN if FULL_SCAN in terms else Query(False, terms)


def _as_query(known: set[bytes] | Query) -> Query:
    if isinstance(known, Query):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _analyse_sequence(nodes: Iterable[tuple]) -> set[bytes] | Query:
    """Return the exact strings the nodes can match if there are few enough, otherwise a query."""
    exact_strings, subqueries = {b""}, []
    for opcode, value in nodes:
        node_result = _analyse_node(str(opcode), value)
        if isinstance(node_result, Query):
            subqueries += [_as_query(exact_strings), node_result]
            exact_strings = {b""}
        elif len(exact_strings) * len(node_result) > _MAX_EXACT_STRINGS:
            subqueries.append(_as_query(exact_strings))
            exact_strings = node_result
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_result
            }
    return (
        _all_of([*subqueries, _as_query(exact_strings)])
        if subqueries
        else exact_strings
    )


def _analyse_node(opcode: str, value: object) -> set[bytes] | Query:
    match opcode, value:
        case "LITERAL", code:
            return {chr(code).encode(errors="surrogatepass").lower()}
        case "RANGE", (low, high) if high - low < _MAX_CHAR_CLASS_SIZE:
            return _merge_alternatives(
                _analyse_node("LITERAL", code) for code in range(low, high + 1)
            )
        case "IN", members:
            return _merge_alternatives(
                _analyse_node(str(member_op), member_value)
                for member_op, member_value in members
            )
        case "BRANCH", (_, branches):
            return _merge_alternatives(map(_analyse_sequence, branches))
        case "SUBPATTERN", (_, flags, _, body) if not flags & re.UNICODE:
            return _analyse_sequence(body)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_repeats,
            max_repeats,
            body,
        ):
            if min_repeats:
                return _as_query(_analyse_sequence([*body] * min(min_repeats, 3)))
            return (
                _merge_alternatives([{b""}, _analyse_sequence(body)])
                if max_repeats == 1
                else FULL_SCAN
            )
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}
    return FULL_SCAN


def _merge_alternatives(
    alternatives: Iterable[set[bytes] | Query],
) -> set[bytes] | Query:
    alternatives = list(alternatives)
    if any(isinstance(alternative, Query) for alternative in alternatives):
        return _any_of(map(_as_query, alternatives))
    return set().union(*alternatives)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[bytes] | None = None
) -> DataFrame:
    """Build posting lists as rows of ``trigram`` and ``doc_ids``, restricted to ``trigrams`` if given.

    A trigram has one row per megabyte of text that contains it. Its posting lists are never merged, so
    a trigram that appears in every document does not create a hot key.
    """
    codes = slice(None) if trigrams is None else sorted(map(_encode_trigram, trigrams))
    return repartition_if_small(select_texts_with_id(docs)).mapInArrow(
        partial(_build_postings, codes), "trigram long, doc_ids array<long>"
    )


def find_candidate_docs(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``doc_id`` that matches a query other than ``FULL_SCAN``, with the indices of the matching ``queries``.

    Posting lists are intersected and unioned with bitwise operations, 64 documents at a time.
    """

    def to_sql(query: Query | bytes) -> str:
        if isinstance(query, bytes):
            return f"coalesce(try_element_at(held, {_encode_trigram(query)}L), 0L)"
        return f"({(' & ' if query.needs_all else ' | ').join(sorted(map(to_sql, query.terms))) or '0L'})"

    query_codes = sorted(
        {_encode_trigram(trigram) for query in queries for trigram in query.trigrams()}
    )
    return (
        index.filter(col("trigram").isin(query_codes))
        .select("trigram", explode("doc_ids").alias("doc_id"))
        .groupBy(shiftright("doc_id", 6).alias("block"), "trigram")
        .agg(expr("bit_or(shiftleft(1L, int(doc_id & 63))) AS bits"))
        .groupBy("block")
        .agg(map_from_entries(collect_list(struct("trigram", "bits"))).alias("held"))
        .selectExpr(
            "block",
            f"posexplode(array({', '.join(map(to_sql, queries)) or '0L'})) AS (query, bits)",
        )
        .filter("bits != 0")
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter("getbit(bits, bit) = 1")
        .groupBy(expr("64 * block + bit AS doc_id"))
        .agg(collect_list("query").alias("queries"))
    )


def _encode_trigram(trigram: bytes) -> int:
    return int.from_bytes(trigram, "little")


def _build_postings(
    codes: list[int] | slice, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    is_indexed = np.zeros(2**24, bool)
    is_indexed[codes] = True
    for chunk in chunk_batches(batches):
        data, offsets = flatten_binary_column(chunk["text"])
        chunk_codes = (
            np.ndarray(
                len(data), "<u4", data.tobytes().lower() + bytes(4), strides=(1,)
            )
            & 0xFFFFFF
        )
        positions = np.flatnonzero(is_indexed[chunk_codes])
        row_idx = offsets_to_row_indices(positions.searchsorted(offsets))
        postings = sorted_distinct(
            (chunk_codes[positions].astype(np.int64) << 32 | row_idx)[
                positions + 3 <= offsets[row_idx + 1]
            ]
        )
        trigrams = postings >> 32
        doc_ids = chunk["doc_id"].to_numpy()[postings & 0xFFFFFFFF]
        runs = run_offsets(trigrams).astype(np.int32)
        yield pa.record_batch(
            {
                "trigram": trigrams[runs[:-1]],
                "doc_ids": pa.ListArray.from_arrays(runs, doc_ids),
            }
        )
