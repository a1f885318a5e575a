"""Viterbi decoding of a piece lattice in the max-plus semiring, for whole strings or chunk by chunk.

The state at a chunk boundary is the piece covering the preceding character and its overhang past the boundary. A chunk's
transition matrix holds the best score from each entry state to each exit state. Max-plus matrix products are
associative, so the matrices are combined by tree reduction, and the root's best entry gives the state at every boundary.

Ties are broken by the longest last piece, then the longest piece before that, and so on. Matrix entries store their
tie-break rank, so the best path does not depend on where a text is split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strikeline.llm import arrays
from strikeline.llm.piece_vocabulary import PieceVocabulary
from strikeline.llm.unit_memo import TokenCache

_LATTICE_BYTES = 1 << 18
# A Unicode noncharacter, used as a separator because no piece spans it.
_GAP = "\U0010ffff"


class LatticePath(NamedTuple):
    """The best path between two states across consecutive chunks. Paths compare as tuples, and greater is better.

    ``steps`` holds the tie-break rank and entry state for each chunk, from last to first.
    """

    score: float
    steps: tuple[tuple[int, int], ...]


# Sparse: matrix[entry state][exit state] is a path, and missing entries score negative infinity.
TransitionMatrix = dict[int, dict[int, LatticePath]]


class Chunk(NamedTuple):
    """A slice of normalised text, with enough context on each side to match any piece that crosses its boundaries."""

    before: str
    body: str
    after: str


class PieceLattice:
    """Encodes normalised text with one vocabulary. A state is ``piece * max_length + overhang``."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.start_state = vocabulary.unknown * vocabulary.max_length
        self._memo = TokenCache(self._encode_units)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's best-path ids and offsets. Segments between forced boundaries are independent and cached."""
        data, offsets = arrays.flatten_bytes(texts)
        return self._memo.encode(data, offsets, self.vocabulary.barriers(data))

    def split(self, text: str, chunk_chars: int) -> Iterator[Chunk]:
        """Split a text every ``chunk_chars`` characters, ignoring word boundaries. An empty text yields one chunk."""
        max_length = self.vocabulary.max_length
        for start in range(0, len(text) or 1, chunk_chars):
            stop = start + chunk_chars
            yield Chunk(
                text[max(start - max_length, 0) : start],
                text[start:stop],
                text[stop : stop + max_length - 1],
            )

    def transfer_matrices(self, chunks: Sequence[Chunk]) -> list[TransitionMatrix]:
        """Compute each chunk's transition matrix, up to an additive constant, with one forward pass per entry state."""
        max_length = self.vocabulary.max_length
        trimmed_chunks = [self._without_interior(chunk) for chunk in chunks]
        paths: dict[Chunk, list[tuple]] = {chunk: [] for chunk in trimmed_chunks}
        rows = [
            (chunk, state)
            for chunk, states in zip(paths, self._entry_states(list(paths)))
            for state in states
        ]
        for batch_slice in arrays.batch_slices(
            arrays.lengths_to_offsets([len(chunk.body) for chunk, _ in rows]),
            _LATTICE_BYTES,
        ):
            texts = pa.array(
                [
                    (chunk.body + chunk.after)[state % max_length :]
                    for chunk, state in rows[batch_slice]
                ]
            )
            entry_piece, overhang = np.divmod(
                [state for _, state in rows[batch_slice]], max_length
            )
            limits = (
                np.array([len(chunk.body) for chunk, _ in rows[batch_slice]]) - overhang
            )
            score, last_piece, offsets = self._forward(texts, entry_piece, limits)
            for (chunk, state), start, boundary, stop in zip(
                rows[batch_slice], offsets, offsets[:-1] + limits, offsets[1:]
            ):
                paths[chunk] += [
                    (
                        self._tie_order(last_piece, start, pos),
                        state,
                        self._state(last_piece[pos], pos - boundary),
                        float(score[pos]),
                    )
                    for pos in range(max(start, boundary), stop)
                    if score[pos] > -np.inf
                ]
        matrices = {
            chunk: build_transition_matrix(
                (*path[1:], rank) for rank, path in enumerate(sorted(chunk_paths))
            )
            for chunk, chunk_paths in paths.items()
        }
        return [matrices[chunk] for chunk in trimmed_chunks]

    def between(self, chunk: Chunk, entry_state: int, exit_state: int) -> str:
        """Return the text of the pieces that start in a chunk. Encoding it gives that part of the full text's best path."""
        max_length = self.vocabulary.max_length
        return (chunk.body + chunk.after)[
            entry_state % max_length : len(chunk.body) + exit_state % max_length
        ]

    def _state(self, piece: int, overhang: int) -> int:
        """Pack a piece and overhang into a state. Unigram models ignore the piece, as later pieces don't depend on it."""
        return int(
            piece * self.vocabulary.max_length
            if self.vocabulary.is_bpe
            else self.start_state
        ) + int(overhang)

    def _tie_order(self, last_piece: np.ndarray, start: int, pos: int) -> list[int]:
        """Return a path's tie-break key: its piece lengths in reverse, then a sentinel ranking the entry piece longest.

        A BPE model has only one valid path, so it has no ties.
        """
        lengths = []
        while pos > start and not self.vocabulary.is_bpe:
            lengths.append(self.vocabulary.lengths.item(last_piece[pos]))
            pos -= lengths[-1]
        return [*lengths, self.vocabulary.max_length + 1]

    def _without_interior(self, chunk: Chunk) -> Chunk:
        """Drop a chunk's interior between forced boundaries, since it adds the same score to every matrix entry."""
        encoded = chunk.body.encode()
        boundaries = np.flatnonzero(
            self.vocabulary.barriers(np.frombuffer(encoded, np.uint8))
        )
        if len(boundaries) < 3:
            return chunk
        return chunk._replace(
            body=encoded[: boundaries[1]].decode()
            + _GAP
            + encoded[boundaries[-1] :].decode()
        )

    def _entry_states(self, chunks: Sequence[Chunk]) -> Iterator[list[int]]:
        max_length = self.vocabulary.max_length
        code_points, offsets = _code_points(
            pa.array(
                [
                    c.before + (c.body[:max_length] + c.after)[:max_length]
                    for c in chunks
                ]
            )
        )
        matches = self.vocabulary.matches(code_points)
        for chunk, offset in zip(chunks, offsets):
            context_matches = matches[offset : offset + len(chunk.before)]
            start, column = np.nonzero(context_matches >= 0)
            edges = zip(
                context_matches[start, column].tolist(),
                (start + column + 1 - len(chunk.before)).tolist(),
            )
            yield sorted({self._state(*edge) for edge in edges if edge[1] >= 0}) or [
                self.start_state
            ]

    def _forward(
        self,
        texts: pa.Array,
        entry_piece: np.ndarray | int,
        limits: np.ndarray | None = None,
    ) -> tuple[np.ndarray, ...]:
        """Run a vectorised Viterbi forward pass. Return each position's best score and last piece, and the text offsets.

        Paths continue from ``entry_piece`` and use only pieces that start before ``limits``.
        """
        vocabulary = self.vocabulary
        code_points, offsets = _code_points(texts)
        matches = vocabulary.matches(code_points)
        score = np.full(len(code_points), -np.inf)
        last_piece = np.zeros(len(code_points), np.int32)
        score[offsets[:-1]], last_piece[offsets[:-1]] = 0, entry_piece
        limits = np.diff(offsets) - 1 if limits is None else limits
        shortest_first = np.argsort(limits)
        starts = offsets[shortest_first]
        for step, n_finished in enumerate(
            limits[shortest_first]
            .searchsorted(np.arange(limits.max()), "right")
            .tolist()
        ):
            positions = starts[n_finished:] + step
            positions = positions[score[positions] > -np.inf]
            candidates = matches.take(positions, axis=0).ravel()
            edge = np.flatnonzero(candidates >= 0)
            source = positions[edge // vocabulary.max_length]
            piece = candidates[edge]
            target = source + vocabulary.lengths[piece]
            total = score[source] + vocabulary.weights[piece]
            improved = np.flatnonzero(total > score[target])
            if vocabulary.is_bpe:
                improved = improved[
                    vocabulary.may_follow(last_piece[source[improved]], piece[improved])
                ]
            score[target[improved]], last_piece[target[improved]] = (
                total[improved],
                piece[improved],
            )
        return score, last_piece, offsets

    def _encode_units(self, segments: pa.Array) -> pa.ListArray:
        slices = arrays.batch_slices(
            arrays.flatten_bytes(segments)[1], _LATTICE_BYTES, len(segments)
        )
        return pa.concat_arrays(
            [self._backtrace(segments[batch_slice]) for batch_slice in slices]
        )

    def _backtrace(self, segments: pa.Array) -> pa.ListArray:
        vocabulary = self.vocabulary
        _, last_piece, offsets = self._forward(segments, vocabulary.unknown)
        is_piece_end = np.zeros(len(last_piece), bool)
        start = offsets[:-1]
        pos = offsets[1:] - 1
        while len(pos):
            is_piece_end[pos] = True
            pos = pos - vocabulary.lengths[last_piece[pos]]
            start, pos = start[pos > start], pos[pos > start]
        end = np.flatnonzero(is_piece_end)
        ids = last_piece[end]
        id_offsets = end.searchsorted(offsets)
        unknown_indices = np.flatnonzero(ids == vocabulary.unknown)
        if vocabulary.byte_ids is None or not len(unknown_indices):
            return arrays.as_lists(ids, id_offsets)

        data = arrays.flatten_bytes(segments)[0]
        byte_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
        char_indices = end[unknown_indices] - offsets.searchsorted(
            end[unknown_indices], "right"
        )
        counts = np.ones(len(ids), np.int64)
        n_bytes = counts[unknown_indices] = (
            byte_offsets[char_indices + 1] - byte_offsets[char_indices]
        )
        ids = np.repeat(ids, counts)
        expanded_offsets = arrays.lengths_to_offsets(counts)
        fallback_bytes = data[arrays.concat_ranges(byte_offsets[char_indices], n_bytes)]
        ids[arrays.concat_ranges(expanded_offsets[unknown_indices], n_bytes)] = (
            vocabulary.byte_ids[fallback_bytes]
        )
        return arrays.as_lists(ids, expanded_offsets[id_offsets])


def build_transition_matrix(entries: Iterable[Iterable]) -> TransitionMatrix:
    """Build one chunk's matrix from (entry state, exit state, score, tie-break rank) entries."""
    matrix: TransitionMatrix = {}
    for entry_state, exit_state, score, rank in entries:
        matrix.setdefault(entry_state, {})[exit_state] = LatticePath(
            score, ((rank, entry_state),)
        )
    return matrix


def as_entries(matrix: TransitionMatrix) -> list[tuple[int, int, float, int]]:
    """Flatten one chunk's matrix into entries. The inverse of ``build_transition_matrix``."""
    return [
        (entry_state, exit_state, score, rank)
        for row in matrix.values()
        for exit_state, (score, [(rank, entry_state)]) in row.items()
    ]


def max_plus(first: TransitionMatrix, second: TransitionMatrix) -> TransitionMatrix:
    """Return the max-plus product of the matrices of two adjacent spans."""
    product: TransitionMatrix = {}
    for entry_state, row in first.items():
        best_paths = product[entry_state] = {}
        for middle_state, prefix in row.items():
            for exit_state, suffix in second.get(middle_state, {}).items():
                path = LatticePath(
                    prefix.score + suffix.score, suffix.steps + prefix.steps
                )
                best_paths[exit_state] = max(path, best_paths.get(exit_state, path))
    return product


def boundary_states(matrices: Sequence[TransitionMatrix]) -> list[int]:
    """Return the best path's entry state for every chunk of a text, followed by its final state."""
    while len(matrices) > 1:
        matrices = [
            *map(max_plus, matrices[::2], matrices[1::2]),
            *matrices[len(matrices) // 2 * 2 :],
        ]
    [row] = matrices[0].values()
    final_state = max(row, key=row.get)
    return [
        *(entry_state for _, entry_state in reversed(row[final_state].steps)),
        final_state,
    ]


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated code points and their offsets. Each text is terminated by -1."""
    points = np.frombuffer(
        arrays.flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<i4"
    )
    offsets = arrays.lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    return np.insert(points, offsets[1:], -1), offsets + np.arange(len(offsets))
