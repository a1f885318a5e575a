"""Test SentencePiece encoding and decoding against the SentencePiece library."""

from __future__ import annotations

import random
import struct
from functools import cache, reduce
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from strikeline.llm.piece_lattice import PieceLattice, boundary_states, max_plus
from strikeline.llm.piece_vocabulary import PieceVocabulary
from strikeline.llm.pieces import decode_pieces, encode_pieces
from strikeline.llm.queries import SENTENCEPIECE_MODEL, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_sentence,
)

FRAGMENTS = [
    "the",
    "re",
    "tion",
    "in",
    " ",
    " " * 19,
    "\n",
    "=",
    "a" * 9,
    "é",
    "日本",
    "😀",
    "𝕏",
    "▁",
    "<s>",
    ".",
    "42",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=14).map(
    "".join
)


@cache
def byte_pair_model() -> tuple[PieceLattice, SentencePieceProcessor]:
    model = Path(get_tokenizer_path(SENTENCEPIECE_MODEL)).read_bytes()
    return PieceLattice(PieceVocabulary(model)), SentencePieceProcessor(
        model_proto=model
    )


def make_unigram_model(tied: bool = False) -> bytes:
    """Serialize a small synthetic model with an unknown piece. Scores are random, or tied integers if `tied` is set."""

    def serialize_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        piece_field = bytes([10, len(piece.encode())]) + piece.encode()
        body = (
            piece_field + b"\x15" + struct.pack("<f", score) + bytes([24, piece_type])
        )
        return bytes([10, len(body)]) + body

    rng = random.Random(0)
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        "ab",
        "bc",
        "ca",
        "abc",
        "▁a",
        "▁ab",
        "cab",
        "bcab",
        "c▁a",
    ]
    scores = {piece: -1 - 4 * rng.random() for piece in pieces}
    if tied:
        scores = {
            piece: -1 - len(piece) // 3
            for piece in (*pieces, "aa", "aaa", "aaaaa", "ba", "aba")
        }
    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*item) for item in scores.items()
    )


@cache
def tied_lattice() -> PieceLattice:
    return PieceLattice(PieceVocabulary(make_unigram_model(tied=True)))


def encode_in_chunks(lattice: PieceLattice, text: str, chunk_chars: int) -> list[int]:
    chunks = list(
        lattice.split(
            lattice.vocabulary.normalize(pa.array([text]))[0].as_py(), chunk_chars
        )
    )
    states = boundary_states(lattice.transfer_matrices(chunks))
    return lattice.encode(pa.array(map(lattice.between, chunks, states, states[1:])))[
        0
    ].tolist()


@settings(max_examples=120, deadline=None, database=None)
@given(TEXTS, st.sampled_from([1, 2, 5, 16, 17, 1000]))
def test_bpe_ids_match_sentencepiece_for_any_chunk_size(text, chunk_chars):
    lattice, reference = byte_pair_model()
    assert encode_in_chunks(lattice, text, chunk_chars) == reference.encode(text)


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("aaabbc ?", max_size=40), st.integers(1, 12))
def test_unigram_tie_breaking_is_independent_of_chunking(text, chunk_chars):
    lattice = tied_lattice()
    unchunked = lattice.encode(lattice.vocabulary.normalize(pa.array([text])))[
        0
    ].tolist()
    assert encode_in_chunks(lattice, text, chunk_chars) == unchunked


def test_unigram_ids_are_independent_of_large_document_threshold(spark, tmp_path):
    (model_path := tmp_path / "tied.model").write_bytes(make_unigram_model(tied=True))
    rng = random.Random(2)
    docs = make_documents_df(
        spark,
        enumerate(
            ["a" * 103, *("".join(rng.choices("aaabbc", k=90)) for _ in range(20))]
        ),
    )
    unchunked, chunked = (
        encode_pieces(docs, str(model_path), False, threshold, 7).collect()
        for threshold in (1000, 10)
    )
    assert normalize_rows(chunked) == normalize_rows(unchunked)


def test_transfer_matrices_combine_associatively():
    lattice = byte_pair_model()[0]
    matrices = lattice.transfer_matrices(
        list(lattice.split(" internationalisation" + "=" * 40, 6))
    )[1:]
    right_fold = reduce(lambda acc, matrix: max_plus(matrix, acc), reversed(matrices))
    assert reduce(max_plus, matrices) == right_fold and max(map(len, matrices)) > 1


def test_ids_match_sentencepiece_for_large_and_edge_case_documents(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_sentence(300, 1)),
        (2, " " * 3000),
        (3, "the mark ▁ itself"),
    ]
    docs = make_documents_df(spark, rows, "token_ids", "document", "number", "ids")
    encoded_df = encode_pieces(
        docs,
        get_tokenizer_path(SENTENCEPIECE_MODEL),
        verify=True,
        giant_chars=1000,
        chunk_chars=700,
    )
    reference = byte_pair_model()[1]
    expected = [
        (doc_id, reference.encode(text or ""), doc_id != 3, "theirs")
        for doc_id, text in rows
    ]
    assert normalize_rows(
        encoded_df.select("doc_id", "token_ids", "round_trip", "ids").collect()
    ) == normalize_rows(expected)


def test_unigram_encoding_finds_optimal_path_and_merges_consecutive_unknowns(
    spark, tmp_path
):
    (tmp_path / "unigram.model").write_bytes(make_unigram_model())
    reference = SentencePieceProcessor(model_proto=make_unigram_model())
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["abc", "a", "b", "c", " ", "??"], k=size))
        for size in range(0, 80, 3)
    ]
    encoded_df = encode_pieces(
        make_documents_df(spark, enumerate(texts)),
        str(tmp_path / "unigram.model"),
        False,
        30,
        7,
    )
    for row in encoded_df.collect():
        expected_ids = reference.encode(row.text)
        assert reference.decode(row.token_ids) == reference.decode(expected_ids)
        assert sum(map(reference.get_score, row.token_ids)) == pytest.approx(
            sum(map(reference.get_score, expected_ids))
        )


def test_decoding_handles_arbitrary_token_ids(spark):
    reference = byte_pair_model()[1]
    cases = [
        (reference.encode(" two  spaces\n𝕏"), " two  spaces\n𝕏"),
        ([1, *reference.encode("hi"), 2], "hi"),
        (None, ""),
    ]
    cases += [
        ([], ""),
        ([reference.piece_to_id("<0xF0>")], "�"),
        ([*reference.encode("a"), 10**6, None], "a ⁇  ⁇ "),
    ]
    encoded_df = spark.createDataFrame(
        [(*case, "old") for case in cases],
        "token_ids array<int>, wanted string, text string",
    )
    assert [
        row
        for row in decode_pieces(
            encoded_df, get_tokenizer_path(SENTENCEPIECE_MODEL)
        ).collect()
        if row.text != row.wanted
    ] == []
