"""Tests for sequence packing: tokenizer parity, lossless round trips and optimality on small instances."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarncast.llm.cutting_stock import solve_cutting_stock, solve_lp_relaxation
from tarncast.llm.packing import (
    pack_pieces,
    build_sequences,
    tokenise_and_split,
    join_token_ids,
)
from tarncast.llm.queries import packing_layout
from tarncast.llm.tables import read_table
from tarncast.llm.tokens import Encoder, read_tokenizer_json
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, random_text

FRAGMENTS = [
    "a",
    "B",
    "the",
    "1",
    ".",
    "'s",
    "'",
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\u00a0",
    "\u2003",
    "é",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>", "水", "ab" * 130]), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_json())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = read_tokenizer_json(f"{os.environ['TOKENIZER_DIR']}/{name}")
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=500, deadline=None, derandomize=True)
    @given(st.lists(TEXTS, min_size=1))
    def check(texts):
        actual = [
            ids.tolist() for ids in encoder.encode([text.encode() for text in texts])
        ]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check()


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 10**10) | st.integers(1, 9), max_size=15
    )
)
def test_patterns_respect_capacity_and_meet_demand_exactly(demand):
    plan = solve_cutting_stock(demand, 40)
    assert all(0 < sum(pattern) <= 40 for pattern in plan)
    assert {
        width: sum(n * pattern.count(width) for pattern, n in plan.items())
        for width in demand
    } == demand


def test_column_generation_reaches_the_dual_bound_where_first_fit_does_not():
    # On this classic instance, first-fit decreasing uses 11/9 of the optimal number of bins.
    widths = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6000, 6000, 6000])
    patterns, usage = solve_lp_relaxation(widths, demand, 100)
    feasible_patterns = np.array(
        [counts for counts in product(range(5), repeat=4) if widths @ counts <= 100]
    )
    assert (
        feasible_patterns @ np.linalg.solve(patterns, np.ones(4))
    ).max() == pytest.approx(1)
    assert usage.sum() == pytest.approx(9000)
    assert solve_cutting_stock(dict(zip(widths, demand)), 100).total() == 9000


def test_packs_each_sample_token_once_with_low_padding(spark, sample_dir, tokenizer):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    ids = {doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in texts.items()}
    pieces = packing_layout(spark, sample_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces):
        piece_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert piece[1:5] == (
            doc_lengths[piece.doc_id],
            len(piece_ids),
            zlib.crc32(piece_ids),
            len(ids[piece.doc_id]),
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        max(sequence_lengths.values())
        <= 2048
        < 1.01 * sequence_lengths.total() / len(sequence_lengths)
    )


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, random_text(1, 9)),
        (50, random_text(2, 9)),
        (50, random_text(2, 9)),
        (50, random_text(3, 900)),
    ]
    pieces = tokenise_and_split(
        make_documents_df(spark, rows), end_id=1, sequence_tokens=1025
    )
    packed_pieces = join_token_ids(pack_pieces(pieces, 1025), pieces)
    sequences = {
        row.sequence_id: row
        for row in build_sequences(packed_pieces, 7, 1025).collect()
    }
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == [7] * (
            0 if row.n_tokens.bit_count() == 1 else 1025 - row.n_tokens
        )

    actual = defaultdict(Counter)
    expected = defaultdict(Counter)
    for piece in packed_pieces.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[
            piece.offset : piece.offset + piece.length
        ]
        actual[piece.doc_id].update(enumerate(ids.tolist(), piece.start))
    for doc_id, text in rows:
        expected[doc_id].update(enumerate([*tokenizer.encode(text or "").ids, 1]))
    assert actual == expected
    with pytest.raises(ValueError, match="longer than a sequence"):
        pack_pieces(pieces, 1024)
