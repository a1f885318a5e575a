"""Build a shard's suffix array and longest common prefix (LCP) values by external induced sorting.

This is SA-IS (Nong, Zhang and Chan, 2009), driven by priority queues as in Bingmann, Fischer and Osipov (2013).
A suffix is L-type if it is larger than the suffix starting one symbol later, and S-type otherwise. An S-type suffix
directly after an L-type one is a leftmost S-type (LMS) suffix, also called S* or "star". Given the sorted LMS suffixes,
an ascending sweep induces the order of the L-type suffixes, and a descending sweep that of the S-type suffixes. The LMS
suffixes are sorted by naming (ranking) the substrings between them and recursing.

A sweep pops ``(priority, position, LCP with the previous tuple)`` tuples from a disk-backed queue, and pushes a tuple
for the suffix starting one symbol earlier. The suffix array is streamed in batches and never materialised. The text at
each recursion level is accessed through a memory map.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np

from strikeline.llm.arrays import concat_ranges, run_starts, stable_argsort
from strikeline.llm.disk_queue import DiskQueue, Workspace

# Sentinel LCP for a tuple whose predecessor in sort order is unknown when it is pushed.
_OPEN = -1
_MAX_CELLS = 1 << 19


class SuffixBlock(NamedTuple):
    """A batch of sorted suffixes: each suffix's start position, its predecessor's start position, and their LCP."""

    position: np.ndarray
    neighbour: np.ndarray
    common: np.ndarray
    induced: np.ndarray
    ends_chain: np.ndarray


def sorted_suffixes(
    text: np.ndarray, n_symbols: int, max_lcp: int, workspace: Workspace
) -> Iterator[SuffixBlock]:
    """Stream all suffixes in descending order, with LCP values capped at ``max_lcp``.

    ``text`` must contain at least two symbols, all less than ``n_symbols``, and end with a unique 0 sentinel.
    """
    if len(text) >= np.iinfo(np.int32).max:
        raise ValueError("a shard must stay under 2 GiB")
    level = _RecursionLevel(text, n_symbols, workspace)
    return level.induce(level.sorted_stars(max_lcp), max_lcp)


class _RecursionLevel:
    """The text at one recursion level. A tuple's priority is twice its first symbol, plus one if it seeds the sweep."""

    def __init__(self, text: np.ndarray, n_symbols: int, workspace: Workspace):
        self.text = text
        self.n_symbols = n_symbols
        self.workspace = workspace
        self.stars = workspace.gather(self._find_stars())

    def sorted_stars(self, max_lcp: int) -> np.ndarray:
        """Return seed tuples for the LMS positions, in ascending order of their full suffixes."""
        if len(self.stars) == 1:
            return _pack_tuples(1, self.stars, 0)
        # Each name represents at least two symbols, so the next recursion level needs only half the LCP cap.
        reduced = sorted_suffixes(
            *self._name_substrings(), (max_lcp + 1) // 2, self.workspace
        )

        def map_to_current_level(batch: SuffixBlock) -> tuple[np.ndarray, np.ndarray]:
            position = self.stars[batch.position]
            left = self.stars[batch.position + batch.common]
            right = self.stars[batch.neighbour + batch.common]
            known_lcp = np.minimum(left - position, max_lcp)
            return position, known_lcp + self._compare(left, right, max_lcp - known_lcp)

        return self._reversed_seeds(map(map_to_current_level, reduced), self._upward)

    def induce(self, lms_seeds: np.ndarray, max_lcp: int) -> Iterator[SuffixBlock]:
        """Run both sweeps from the LMS seed tuples. LCP values are not tracked if ``max_lcp`` is 0."""
        ascending = self._sweep(lms_seeds, self._upward, max_lcp)
        l_type = (
            (batch.position[batch.induced], batch.common[batch.induced])
            for batch in ascending
        )
        return self._sweep(
            self._reversed_seeds(l_type, self._downward), self._downward, max_lcp
        )

    def _upward(self, position: np.ndarray) -> np.ndarray:
        return 2 * self.text.take(position, mode="wrap").astype(np.int32, copy=False)

    def _downward(self, position: np.ndarray) -> np.ndarray:
        # Position 0 wraps around to the trailing sentinel, which is therefore induced last, as the smallest suffix.
        return 2 * (self.n_symbols - 1) - self._upward(position)

    def _find_stars(self) -> Iterator[np.ndarray]:
        """Yield the LMS positions: each decrease in the text whose next change is an increase, and the sentinel."""
        position = np.zeros(0, np.int32)
        increases = np.zeros(0, bool)
        for block in self.workspace.blocks(len(self.text) - 1):
            symbols = self.text[block]
            next_symbols = self.text[block.start + 1 : block.stop + 1]
            changes = np.flatnonzero(symbols != next_symbols)
            position = np.concatenate(
                [position[-1:], changes + (block.start + 1)], dtype=np.int32
            )
            increases = np.concatenate(
                [increases[-1:], (symbols < next_symbols)[changes]]
            )
            yield position[np.flatnonzero(increases[1:] & ~increases[:-1])]
        yield position[-1:]

    def _name_substrings(self) -> tuple[np.ndarray, int]:
        """Return the rank of each substring between consecutive LMS positions, and the number of distinct ranks."""
        lms_positions = self.stars
        workspace = self.workspace
        symbol_queue = DiskQueue(workspace)
        lms_lookup = workspace.zeros(len(self.text) // 2 + 1, np.int32)
        for block in workspace.blocks(len(lms_positions)):
            lms_lookup[lms_positions[block] >> 1] = np.arange(block.start, block.stop)
            position = lms_positions[block][
                stable_argsort(self.text[lms_positions[block]])
            ]
            symbol_queue.push_sorted(
                _pack_tuples(self._upward(position) + 1, position, 0)
            )

        names = workspace.zeros(len(lms_positions), np.int32)
        n_names = 0
        last_position = 0
        last_length = 0
        for batch in self.induce(workspace.gather(symbol_queue.drain()), 0):
            position = batch.position[np.flatnonzero(batch.induced & batch.ends_chain)]
            if len(position):
                lms_idx = lms_lookup[position >> 1]
                length = lms_positions.take(lms_idx + 1, mode="clip") - position + 1
                compare_length = length * (length == _shift_right(length, last_length))
                is_new = (
                    self._compare(
                        position, _shift_right(position, last_position), compare_length
                    )
                    < length
                )
                names[lms_idx] = n_names + np.cumsum(is_new)
                n_names = n_names + int(is_new.sum())
                last_position = position[-1]
                last_length = length[-1]
        return np.subtract(n_names, names, out=names), n_names

    def _reversed_seeds(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray]], priority_fn: Callable
    ) -> np.ndarray:
        """Build seed tuples from batches of positions and LCP values that arrive in reverse order."""

        def pack_with_next_lcp() -> Iterator[np.ndarray]:
            pending = np.zeros(0, np.int32)
            for position, lcp in batches:
                combined = np.concatenate([pending, position])
                yield _pack_tuples(
                    priority_fn(combined[:-1]) + 1,
                    combined[:-1],
                    lcp[1 - len(pending) :],
                )
                pending = combined[-1:]
            yield _pack_tuples(priority_fn(pending) + 1, pending, 0)

        return self.workspace.gather(pack_with_next_lcp())[::-1]

    def _sweep(
        self, seeds: np.ndarray, priority_fn: Callable, max_lcp: int
    ) -> Iterator[SuffixBlock]:
        queue = DiskQueue(self.workspace, [seeds])
        last_priority = -2
        last_position = 0
        while queue:
            tuples, limit = self._pop(queue, priority_fn)
            priority, position, lcp = np.ascontiguousarray(tuples.T)
            position[position < 0] += len(self.text)
            prev_position = _shift_right(position, last_position)
            prev_priority = _shift_right(priority, last_priority)
            last_priority = priority[-1]
            last_position = position[-1]
            if max_lcp:
                lcp[priority != prev_priority] = _OPEN
                lcp[priority >> 1 != prev_priority >> 1] = 0
                unknown = np.flatnonzero(lcp == _OPEN)
                lcp[unknown] = 1 + self._compare(
                    position[unknown] + 1, prev_position[unknown] + 1, max_lcp - 1
                )

            induced_priority = priority_fn(position - 1)
            inducers = np.flatnonzero(induced_priority >= limit)
            inducers = inducers[stable_argsort(induced_priority[inducers])]
            induced_tuples = _pack_tuples(
                induced_priority[inducers], position[inducers] - 1, _OPEN
            )
            if max_lcp:
                # For adjacent suffixes with the same first symbol, LCP = 1 + the minimum LCP between their inducers.
                pair_idx = np.flatnonzero(
                    induced_tuples[1:, 0] == induced_tuples[:-1, 0]
                )
                min_lcp = _range_minima(
                    lcp, inducers[pair_idx] + 1, inducers[pair_idx + 1] + 1
                )
                induced_tuples[pair_idx + 1, 2] = np.minimum(min_lcp + 1, max_lcp)
            queue.push_sorted(induced_tuples)
            yield SuffixBlock(
                position,
                prev_position,
                lcp,
                priority & 1 == 0,
                induced_priority < priority,
            )

    def _pop(self, queue: DiskQueue, priority_fn: Callable) -> tuple[np.ndarray, int]:
        """Pop the queue head and merge in the suffixes it induces below its limit, which bypass the queue."""
        peek_size = self.workspace.batch
        while True:
            queue_head = queue.peek(peek_size)
            priority = queue_head.tuples[:, 0]
            position = queue_head.tuples[:, 1]
            cutoff = priority.searchsorted(queue_head.limit)
            induced_priority = priority_fn(position[:cutoff] - 1)
            heads = np.flatnonzero(
                (induced_priority >= priority[:cutoff])
                & (induced_priority < queue_head.limit)
            )
            chain_starts = position[heads] - 1

            def chain_continues(chain: np.ndarray, step: np.ndarray) -> np.ndarray:
                current_position = chain_starts[chain] - step
                next_priority = priority_fn(current_position - 1)
                return (next_priority >= priority_fn(current_position)) & (
                    next_priority < queue_head.limit
                )

            lengths = 1 + _run_lengths(
                np.full(len(heads), len(self.text)),
                chain_continues,
                4 * self.workspace.batch,
            )
            if lengths.sum() <= 4 * self.workspace.batch:
                queue.remove(queue_head)
                return (
                    _merge_induced_chains(
                        queue_head.tuples, heads, lengths, priority_fn
                    ),
                    queue_head.limit,
                )
            peek_size = max(1, min(peek_size, len(priority)) // 2)

    def _compare(
        self, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair, capped at ``max_lcp``, by comparing the text directly."""

        def symbols_match(pair: np.ndarray, step: np.ndarray) -> np.ndarray:
            return self.text.take(left[pair] + step, mode="clip") == self.text.take(
                right[pair] + step, mode="clip"
            )

        return _run_lengths(np.broadcast_to(max_lcp, len(left)), symbols_match)


def _merge_induced_chains(
    tuples: np.ndarray, heads: np.ndarray, lengths: np.ndarray, priority_fn: Callable
) -> np.ndarray:
    """Merge the suffix chains induced by ``heads``, of the given ``lengths``, into the sorted ``tuples``.

    Induced suffixes sort after queued suffixes of equal priority, in the order of their inducers, which may themselves
    be part of a chain. Pointer doubling resolves this order in a logarithmic number of steps.
    """
    if not len(heads):
        return tuples
    n_heads = len(heads)
    step = concat_ranges(1, lengths)
    chain = np.repeat(np.arange(n_heads), lengths)
    position = tuples[heads, 1][chain] - step
    priority = priority_fn(position)
    n_total = n_heads + len(step)
    inducer = np.concatenate(
        [
            np.arange(n_heads),
            np.where(step == 1, chain, np.arange(n_heads, n_total) - 1),
        ]
    )
    key = np.concatenate([tuples[heads, 0], priority], dtype=np.int64) * 2 + (
        np.arange(n_total) >= n_heads
    )
    while True:
        order = stable_argsort(key)
        is_distinct = run_starts(key[order]) | (order < n_heads)
        if is_distinct.all():
            break
        rank = np.empty(n_total, np.int64)
        rank[order] = np.cumsum(is_distinct) - 1
        key = rank * n_total + rank[inducer]
        inducer = inducer[inducer]
    order = order[order >= n_heads] - n_heads
    merged = np.concatenate(
        [tuples, _pack_tuples(priority[order], position[order], _OPEN)]
    )
    return merged.take(stable_argsort(merged[:, 0]), axis=0)


def _run_lengths(
    max_lengths: np.ndarray, predicate: Callable, max_total: float = np.inf
) -> np.ndarray:
    """Count the consecutive steps from 0 for which ``predicate(item, step)`` is true, capped at ``max_lengths``.

    Stops early once the combined length of the active runs exceeds ``max_total``.
    """
    lengths = np.zeros(len(max_lengths), np.int32)
    active = np.flatnonzero(max_lengths > 0)
    offset = 0
    while len(active) and len(active) * offset <= max_total:
        width = (
            1
            if offset < 4 and len(active) > 256
            else max(1, min(offset + 4, _MAX_CELLS // len(active)))
        )
        if width == 1:
            n_matched = predicate(active, offset)
        else:
            matches = predicate(active[:, None], np.arange(offset, offset + width))
            n_matched = np.where(matches.all(axis=1), width, matches.argmin(axis=1))
        lengths[active] = offset + n_matched
        offset += width
        active = active[
            np.flatnonzero((n_matched == width) & (max_lengths[active] > offset))
        ]
    return np.minimum(lengths, max_lengths)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty ``values[start:stop]`` using a sparse table."""
    level = np.frexp(stops - starts)[1] - 1
    table = np.empty(
        (level.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for row in range(1, len(table)):
        half = 1 << (row - 1)
        np.minimum(
            table[row - 1, :-half], table[row - 1, half:], out=table[row, :-half]
        )
    row_start = level * len(values)
    return np.minimum(
        table.take(row_start + starts), table.take(row_start + stops - (1 << level))
    ).astype(np.int32)


def _pack_tuples(
    priority: np.ndarray | int, position: np.ndarray, lcp: np.ndarray | int
) -> np.ndarray:
    tuples = np.empty((len(position), 3), np.int32)
    tuples[:, 0], tuples[:, 1], tuples[:, 2] = priority, position, lcp
    return tuples


def _shift_right(values: np.ndarray, fill_value: int) -> np.ndarray:
    return np.concatenate([[fill_value], values[:-1]], dtype=values.dtype)
