"""An array-backed SentencePiece model for piece matching, adjacency checks and decoding."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from strikeline.llm import arrays

SPACE_MARK = "▁"
# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER, _PIECE_TYPE, _MODEL_TYPE, _DUMMY_PREFIX = (
    1,
    2,
    3,
    3,
    3,
    3,
)
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_UNKNOWN_PENALTY = 10.0
# Multiples of this step sum exactly in any order. Float32 scores of magnitude 0.5 or more are already multiples.
_WEIGHT_STEP = 2.0**-24
_PAIR_CACHE_SIZE = 2_097_143


class PieceVocabulary:
    """Segmentation lattice weights whose best path reproduces the model's own encoding.

    A unigram model weights each piece by its score. In a BPE model all weights are zero, but two pieces may only be
    adjacent if running BPE on their concatenation gives exactly those two. Exactly one path satisfies that constraint.
    Both pieces and texts use plain spaces instead of ``SPACE_MARK``.
    """

    def __init__(self, model_file: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_file)
        model = _fields(model_file)
        model_type = _fields(b"".join(model.get(_TRAINER, []))).get(
            _MODEL_TYPE, [_UNIGRAM]
        )[-1]
        types = [
            _fields(piece).get(_PIECE_TYPE, [_NORMAL])[-1] for piece in model[_PIECES]
        ]
        if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(types):
            raise ValueError(
                "only unigram and byte-pair models without user-defined or unused pieces are supported"
            )
        self._dummy_prefix = _fields(b"".join(model.get(_NORMALIZER, []))).get(
            _DUMMY_PREFIX, [1]
        )[-1]
        self.is_bpe = model_type == _BPE
        self.unknown = processor.unk_id()
        self.size = len(types)

        piece_texts = [
            processor.id_to_piece(i).replace(SPACE_MARK, " ") for i in range(self.size)
        ]
        pieces = {
            piece_texts[i]: i
            for i, piece_type in enumerate(types)
            if piece_type == _NORMAL
        }
        scores = np.array([processor.get_score(i) for i in range(self.size)])
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.byte_ids = (
            np.array(byte_ids, np.int32) if processor.is_byte(byte_ids[0]) else None
        )
        self.lengths = np.array(
            [len(text) if text in pieces else 1 for text in piece_texts]
        )
        self.max_length = int(self.lengths.max())
        self._surfaces = pa.array(
            [self._surface(i, text) for i, text in enumerate(piece_texts)],
            pa.large_binary(),
        )

        if self.is_bpe:
            self.weights, pieces = np.zeros(self.size), self._record_merges(
                pieces, scores.tolist()
            )
        else:
            scores[self.unknown] = (
                scores[list(pieces.values())].min() - _UNKNOWN_PENALTY
            )
            self.weights = np.round(scores / _WEIGHT_STEP) * _WEIGHT_STEP
        self._build_trie(pieces)

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation rules to each text."""
        normalized = [
            self._processor.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.large_string())

    def barriers(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of forced token boundaries: bytes that no piece contains together with the preceding byte."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = self._splits[
            np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=1)
        ]
        return is_boundary

    def matches(self, code_points: np.ndarray) -> np.ndarray:
        """Return the matching piece id for each position (row) and length (column, from 1), or -1 if there is none.

        An out-of-vocabulary character matches the unknown piece. Every text must be terminated by -1.
        """
        piece_ids = np.full((len(code_points), self.max_length), -1, np.int32)
        start = np.flatnonzero(code_points >= 0)
        node = np.zeros(len(start), np.int64)
        for depth in range(self.max_length):
            node = self._trie.get_indexer(node << 21 | code_points[start + depth]) + 1
            active = np.flatnonzero(node)
            start, node = start[active], node[active]
            piece_ids[start, depth] = self._node_piece[node]
        piece_ids[(piece_ids[:, 0] < 0) & (code_points >= 0), 0] = self.unknown
        return piece_ids

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the piece pairs that can be adjacent under a BPE model."""
        pair_keys = left.astype(np.int64) * self.size + right
        cached = self._pair_cache[pair_keys % _PAIR_CACHE_SIZE]
        misses = np.flatnonzero(cached >> 1 != pair_keys)
        if len(misses):
            codes, distinct_keys = pd.factorize(pair_keys[misses])
            cache_entries = distinct_keys << 1 | self._stay_apart(
                *np.divmod(distinct_keys, self.size)
            )
            self._pair_cache[distinct_keys % _PAIR_CACHE_SIZE], cached[misses] = (
                cache_entries,
                cache_entries[codes],
            )
        return cached & 1 == 1

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode id sequences to text. Out-of-range ids become the unknown piece, and invalid UTF-8 becomes U+FFFD."""
        surfaces = self._surfaces.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.unknown)
        )
        data, byte_offsets = arrays.flatten_bytes(surfaces)
        texts = arrays.as_strings(data, byte_offsets[offsets])
        try:
            texts.validate(full=True)
        except pa.ArrowInvalid:
            texts = pa.array(
                [
                    raw.decode(errors="replace")
                    for raw in texts.view(pa.large_binary()).to_pylist()
                ]
            )
        return (
            pc.replace_substring_regex(texts, "^ ", "") if self._dummy_prefix else texts
        )

    @cached_property
    def _pair_cache(self) -> np.ndarray:
        """The adjacency cache, allocated lazily so that it isn't serialised with the model."""
        return np.full(_PAIR_CACHE_SIZE, -1, np.int64)

    def _surface(self, piece: int, piece_text: str) -> bytes:
        if self._processor.is_byte(piece):
            return bytes([int(piece_text[1:-1], 16)])
        if piece == self.unknown:
            return " ⁇ ".encode()
        return b"" if self._processor.is_control(piece) else piece_text.encode()

    def _build_trie(self, pieces: dict[str, int]) -> None:
        children: dict[int, int] = {}
        piece_by_node = {}
        self._splits = np.arange(1 << 16) >> 14 != 0b10
        for text, piece in pieces.items():
            node, encoded = 0, text.encode()
            for character in text:
                node = children.setdefault(
                    node << 21 | ord(character), len(children) + 1
                )
            piece_by_node[node] = piece
            self._splits[
                [
                    prev_byte | next_byte << 8
                    for prev_byte, next_byte in zip(encoded, encoded[1:])
                ]
            ] = False
        self._trie = pd.Index(np.fromiter(children, np.int64))
        self._node_piece = np.array(
            [piece_by_node.get(node, -1) for node in range(len(children) + 1)], np.int32
        )

    def _record_merges(
        self, pieces: dict[str, int], scores: list[float]
    ) -> dict[str, int]:
        """Record each piece's BPE merge sequence, and return the pieces that merging can produce.

        Each step stores the next merge's score and the first and last symbols, the only ones a neighbour can merge with.
        """
        shape = (self.size, self.max_length)
        score_by_text = {text: scores[i] for text, i in pieces.items()}
        reachable_pieces = {}
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._head, self._tail = np.full(shape, self.unknown, np.int32), np.full(
            shape, self.unknown, np.int32
        )
        for text, piece in pieces.items():
            symbols = list(text)
            for step in range(len(text)):
                self._head[piece, step], self._tail[piece, step] = (
                    pieces.get(symbols[i], self.unknown) for i in (0, -1)
                )
                pair_scores = [
                    score_by_text.get(a + b, -np.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                best_score = self._next_score[piece, step] = max(
                    pair_scores, default=-np.inf
                )
                if best_score == -np.inf:
                    break
                pos = pair_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                reachable_pieces[text] = piece
        merge_scores = {
            pieces[text[:split_pos]] * self.size
            + pieces[text[split_pos:]]: score_by_text[text]
            for text in pieces
            for split_pos in range(1, len(text))
            if text[:split_pos] in pieces and text[split_pos:] in pieces
        }
        self._joins = pd.Index(np.fromiter(merge_scores, np.int64))
        self._join_scores = np.array([*merge_scores.values(), -np.inf], np.float32)
        return reachable_pieces

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs that no merge crosses, replaying merges by highest score, then leftmost position."""
        is_separate = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left = left * self.max_length
        right = right * self.max_length
        while len(pair_indices):
            left_score = self._next_score.take(left)
            right_score = self._next_score.take(right)
            boundary_key = self._tail.take(left).astype(
                np.int64
            ) * self.size + self._head.take(right)
            boundary_score = self._join_scores[self._joins.get_indexer(boundary_key)]
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_separate[pair_indices[is_merged]] = False
            active = np.flatnonzero(
                ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            )
            left_first = (left_score >= right_score)[active]
            pair_indices = pair_indices[active]
            left = left[active] + left_first
            right = right[active] + ~left_first
        return is_separate


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into lists of integer or bytes values, keyed by field number."""
    fields: dict[int, list] = {}
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while message[pos] & 0x80:
            value, shift, pos = (
                value | (message[pos] & 0x7F) << shift,
                shift + 7,
                pos + 1,
            )
        pos += 1
        return value | message[pos - 1] << shift

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, pos = message[pos : pos + size], pos + size
        fields.setdefault(field_number, []).append(value)
    return fields
