"""Tests for encoding, the grammar-compressed store and packing, with per-text tokenization as the reference."""

import zlib
from functools import cache
from itertools import accumulate, chain
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from doortally.llm.grammar import compress, pack_bits, unpack_bits
from doortally.llm.packing import PackingConfig, pack_best_fit
from doortally.llm.tokenizing import Encoder
from tests.llm.corpora import EDGE_CASE_TEXTS


@cache
def tokenizer(path):
    return Tokenizer.from_file(path)


def encode_text(text, path):
    return [*tokenizer(path).encode(text or "", add_special_tokens=False).ids, 2]


def ids_to_bytes(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def load_sample_documents(data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_encodes_like_whole_texts(spark, path):
    rng = Random(0)
    fragments = [
        *"aZ7.,!?;:'<|> \n\t\r",
        " ",
        " ",
        "\n",
        "s",
        "ll",
        "é",
        "é",
        "́",
        "Σ",
        "İ",
        "門",
        "🚪",
        "\x1f",
    ]
    fragments += [
        " ",
        "\u0085",
        " ",
        "　",
        " ",
        "…",
        "\x7f",
        "<|endoftext|>",
        "<|startoftext|>",
    ]
    encoder = Encoder(spark, path)
    for _ in range(2):
        texts = EDGE_CASE_TEXTS + [
            "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(4000)
        ]
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == [encode_text(text, path) for text in texts]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([[0], [0] * 9, [1, 2], [0, 1, 2, 70_000]]),
        min_size=1,
        max_size=80,
    ),
    st.data(),
)
def test_grammar_compression_round_trips_any_range(phrases, data):
    token_ids = np.array(list(chain(*phrases)))
    grammar = compress(token_ids, min_uses=2)
    start = data.draw(st.integers(0, len(token_ids) - 1))
    stop = data.draw(st.integers(start + 1, len(token_ids)))
    assert grammar.expand(start, stop).tolist() == token_ids[start:stop].tolist()
    assert all(
        np.array_equal(unpack_bits(pack_bits(values)), values)
        for values in (grammar.sequence, grammar.lengths)
    )


def test_compression_handles_pair_key_collisions(monkeypatch):
    monkeypatch.setattr("doortally.llm.grammar._KEY_MULTIPLIER", np.uint32(1))
    token_ids = np.random.default_rng(0).integers(5, size=5000)
    grammar = compress(token_ids)
    assert (
        len(grammar.left)
        and grammar.expand(0, len(token_ids)).tolist() == token_ids.tolist()
    )


def test_repeated_passages_compress_to_a_few_symbols():
    grammar = compress(
        np.tile(np.random.default_rng(0).integers(50_000, size=200), 500)
    )
    assert len(grammar.sequence) + 2 * len(grammar.left) < 1000


def reference_pack_sequences(lengths, config):
    limits, residuals = config.limits(), []
    for length in lengths:
        demand = np.array([length, 1, length**2])

        def compute_cost(sequence_id, demand=demand):
            remaining = (residuals[sequence_id] - demand) / limits
            return round(
                config.weights
                @ (
                    remaining**2
                    if config.rule == "norm"
                    else -remaining * demand / limits
                ),
                12,
            )

        feasible_ids = [
            sequence_id
            for sequence_id, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        if not feasible_ids:
            residuals.append(limits)
        best_id = min(feasible_ids, key=compute_cost, default=len(residuals) - 1)
        yield best_id, limits[0] - residuals[best_id][0]
        residuals[best_id] = residuals[best_id] - demand


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_packing_matches_reference_under_all_constraints(rule):
    config = PackingConfig(
        tokens=64, documents=4, attention=2048, weights=(1.0, 0.5, 0.25), rule=rule
    )
    lengths = np.random.default_rng(0).integers(1, config.longest_piece + 1, size=300)
    assert list(zip(*pack_best_fit(lengths, config))) == list(
        reference_pack_sequences(lengths, config)
    )
    with pytest.raises(ValueError, match="more than 45"):
        pack_best_fit(np.array([46]), config)
