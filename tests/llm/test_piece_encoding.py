"""Tests that the lattice and the parallel scan produce the same token IDs as SentencePiece."""

import hashlib
import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from marketpanel.llm.corpus import read_table
from marketpanel.llm.piece_encoding import PieceCodec
from marketpanel.llm.piece_lattice import PieceLattice, find_viterbi_states
from marketpanel.llm.queries import piece_tokens
from tests.llm.support import documents, prose
from tests.support import make_dataframe, collect_sorted_rows

SNIPPETS = [
    " ",
    "    ",
    "a",
    "the",
    "ing",
    "=",
    "----",
    "\n",
    "\0",
    "ü",
    "сто",
    "語",
    "𝔘",
    "<s>",
]


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def lattice(model):
    return PieceLattice(model)


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(SNIPPETS)).map("".join), min_size=1
    )
)
def test_lattice_best_path_matches_sentencepiece_bpe(lattice, library, texts):
    assert lattice.encode(
        list(map(lattice.normalize, texts))
    ).to_pylist() == library.encode(texts)


def test_sample_corpus_matches_sentencepiece_and_round_trips(
    spark, market_dir, library
):
    rows = collect_sorted_rows(
        read_table(spark, market_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        piece_tokens(spark, market_dir), "doc_id", "token_ids", "decoded_sha256"
    ) == [
        (i, library.encode(text), hashlib.sha256(text.encode()).hexdigest())
        for i, text in rows
    ]


@pytest.mark.parametrize("chunk_bytes", [3, 50])
def test_handles_chunk_boundaries_inside_pieces_and_characters(
    spark, library, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    texts = ["".join(rng.choices(SNIPPETS, k=60)) for _ in range(8)]
    texts += [" " * 131, "a" * 131, "=" * 131, "internationalization" * 7, prose(1, 40)]
    encoded = PieceCodec().encode(documents(spark, enumerate(texts)), chunk_bytes)
    assert collect_sorted_rows(encoded) == list(enumerate(library.encode(texts)))


def test_handles_edge_case_rows(spark, library):
    long_text = prose(1, 100_000)
    rows = [(1, None), (2, ""), (3, long_text), (3, long_text), (4, "x"), (4, "x")]
    encoded = PieceCodec().encode(documents(spark, [*rows, (None, long_text)]))
    assert collect_sorted_rows(encoded) == [
        (doc_id, library.encode(text or "")) for doc_id, text in rows
    ]
    assert PieceCodec().round_trip(documents(spark, [])).count() == 0


def test_decode_skips_control_tokens_and_preserves_null_rows(spark, library):
    rows = enumerate([[1, *library.encode("a  𝔘\n"), None, 2], [], None])
    token_ids = make_dataframe(spark, rows, "doc_id long, ids array<int>")
    decoded = token_ids.select("doc_id", PieceCodec().decode("ids"))
    assert collect_sorted_rows(decoded) == [(0, "a  𝔘\n"), (1, ""), (2, None)]


@pytest.mark.parametrize("count", range(1, 8))
def test_viterbi_states_match_brute_force(count):
    matrices = list(np.random.default_rng(count).random((count, 3, 3)))
    paths = ([0, *states] for states in product(range(3), repeat=count))
    best_path = max(
        paths,
        key=lambda path: sum(m[a, b] for m, a, b in zip(matrices, path, path[1:])),
    )
    assert find_viterbi_states(matrices) == best_path
