"""Histogram gradient boosting kernels (Friedman 2001; Chen and Guestrin 2016) that run inside Spark tasks.

Depending on the partitioning, a task processes either the full training sets of several keys in sequence or part of
one training set (see ``repartition_to_cores``).
Gradients and Hessians are packed into the real and imaginary parts of complex numbers, so that one pass sums both.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from strikeline.config import ModelConfig

NO_SPLIT = -1

_MEMO_BYTES = 64 * 2**20
_SCORING_BATCH_ROWS = 64
# Above this row count, it is faster to pre-aggregate each bin's rows before the cumulative sum.
_UNSTACKED_ROWS = 1800
# Adding and then subtracting this offset rounds to a multiple of 2 ** -28. Sums of the rounded values are exact in
# any order, for up to 100 million rows.
_ROUNDING_OFFSET = np.array(1.5 * 2**24 * (1 + 1j))
# Stored as arrays because, on small inputs, converting a Python scalar costs as much as the arithmetic itself.
_ONE, _LOWEST_EXPONENT, _HIGHEST_EXPONENT = map(np.array, (1.0, -30.0, 30.0))


class Trees(NamedTuple):
    """An ensemble of complete binary trees, one per array row. Node i has children 2i + 1 and 2i + 2.

    A row goes right if its feature exceeds the threshold. A node with ``NO_SPLIT`` sends all rows left.
    ``leaf_rows`` counts the training rows that reached each leaf.
    """

    split_feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    leaf_rows: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values across all trees for each row of ``features``."""
        split_feature, threshold, leaf_value = self._merged()
        n_trees, n_inner = threshold.shape
        # Internal nodes share one flat index across trees. Children of the last internal level index the leaves.
        tree = np.arange(n_trees)[:, None]
        child = 2 * np.arange(n_inner) + 1
        left_child = np.where(
            child < n_inner,
            tree * n_inner + child,
            tree * (n_inner + 1) + child - n_inner,
        )
        scores = np.empty(len(features))
        for start in range(0, len(features), _SCORING_BATCH_ROWS):
            batch = np.ascontiguousarray(features[start : start + _SCORING_BATCH_ROWS])
            row_offset = np.arange(len(batch))[:, None] * batch.shape[1]
            node = tree.T * n_inner
            for _ in range(n_inner.bit_length()):
                values = batch.take(
                    row_offset + split_feature.take(node, mode="wrap"), mode="wrap"
                )
                node = left_child.take(node, mode="wrap") + (
                    values > threshold.take(node, mode="wrap")
                )
            scores[start : start + len(batch)] = leaf_value.take(node, mode="wrap").sum(
                axis=1
            )
        return scores

    def _merged(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge trees with identical splits by summing their leaf values, giving an equivalent ensemble."""
        structure_ids: dict[bytes, int] = {}
        structures = np.hstack([self.split_feature, self.threshold])
        group_ids = [
            structure_ids.setdefault(structure.tobytes(), len(structure_ids))
            for structure in structures
        ]
        first_idx = np.unique(group_ids, return_index=True)[1]
        leaf_value = np.zeros((len(first_idx), self.leaf_value.shape[1]))
        np.add.at(leaf_value, group_ids, self.leaf_value)
        return (
            self.split_feature[first_idx].astype(np.intp),
            self.threshold[first_idx],
            leaf_value,
        )


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Apply the logistic function, clipping the input so the result is strictly between 0 and 1."""
    return 1.0 / (1.0 + np.exp(np.minimum(np.maximum(-log_odds, -30.0), 30.0)))


def log_losses(log_odds: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the log loss of each row."""
    return np.logaddexp(0.0, log_odds) - target * log_odds


def loss_derivatives(
    log_odds: np.ndarray, target: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return each row's log loss gradient (real part) and Hessian (imaginary part) at its ``probability``."""
    odds = np.maximum(-log_odds, _LOWEST_EXPONENT)
    derivatives = np.empty(len(target), complex) if out is None else out
    np.exp(np.minimum(odds, _HIGHEST_EXPONENT, out=odds), odds)
    prob_up = np.divide(_ONE, np.add(_ONE, odds, odds), odds)
    np.subtract(prob_up, target, derivatives.real)
    np.multiply(prob_up, _ONE - prob_up, derivatives.imag)
    derivatives += _ROUNDING_OFFSET
    derivatives -= _ROUNDING_OFFSET
    return derivatives


def bin_edges(values: np.ndarray, counts: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute equal-frequency bin edges from sorted distinct values and their counts. Upper edges are inclusive."""
    cum_counts = np.cumsum(counts)
    if len(values) <= max_bins:
        last_in_bin = np.arange(len(values) - 1)
    else:
        quantile_idx = np.searchsorted(
            cum_counts * max_bins, np.arange(1, max_bins) * cum_counts[-1]
        )
        last_in_bin = np.unique(np.minimum(quantile_idx, len(values) - 2))
    return values[last_in_bin] / 2 + values[last_in_bin + 1] / 2


def to_bins(features: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index of every value, with one array row per feature."""
    return np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, features.T)
        ],
        np.uint8,
    )


def _newton_step(sums: np.ndarray | complex, config: ModelConfig) -> np.ndarray | float:
    return sums.real / (sums.imag + config.l2) * -config.learning_rate


def _build_trees(
    edges: Sequence[np.ndarray],
    n_slots: int,
    splits: np.ndarray,
    *leaf_arrays: np.ndarray,
) -> Trees:
    thresholds = np.full((len(edges), n_slots), np.inf)
    for feature, col_edges in enumerate(edges):
        thresholds[feature, 1 : len(col_edges) + 1] = col_edges
    split_feature = np.where(splits == 0, NO_SPLIT, splits // n_slots).astype(np.int16)
    return Trees(split_feature, thresholds.ravel()[splits], *leaf_arrays)


def _slot_count(edges: Sequence[np.ndarray]) -> int:
    return max(map(len, edges)) + 2


class BoostingState:
    """Accumulates the trees of one model during training.

    A candidate split is encoded as ``feature * n_slots + bins sent left``; 0 means no split.
    """

    def __init__(self, edges: Sequence[np.ndarray], config: ModelConfig):
        self.edges = edges
        self.config = config
        self.n_slots = _slot_count(edges)
        shape = config.n_trees, 2**config.max_depth
        self.splits = np.zeros((shape[0], shape[1] - 1), np.intp)
        self._leaf_values = np.zeros(shape)
        self._leaf_rows = np.zeros(shape, np.int64)
        self._n_grown, self.finished = 0, False

    def add_tree(
        self, splits: np.ndarray, leaf_sums: np.ndarray, leaf_rows: np.ndarray
    ) -> np.ndarray:
        """Add a tree and return its Newton-step leaf values. Training stops if the first tree has no split."""
        tree = self._n_grown
        stop_early = not (self._n_grown or splits.any())
        if not stop_early:
            self.splits[tree], self._leaf_rows[tree] = splits, leaf_rows
            self._leaf_values[tree] = _newton_step(leaf_sums, self.config)
        self._n_grown, self.finished = (
            tree + 1,
            stop_early or tree + 1 == self.config.n_trees,
        )
        return self._leaf_values[tree]

    def trees(self) -> Trees:
        """Return the model with bin indices converted to feature thresholds."""
        return _build_trees(
            self.edges, self.n_slots, self.splits, self._leaf_values, self._leaf_rows
        )


def _allowed_splits(
    left_counts: np.ndarray, dedup_keys: np.ndarray, n_rows: int, min_leaf_rows: int
) -> np.ndarray:
    """Return index 0 (no split) and the indices of candidates with at least ``min_leaf_rows`` on both sides.

    Adjacent candidates with equal ``dedup_keys`` are deduplicated, keeping the first.
    """
    is_valid = (left_counts >= min_leaf_rows) & (left_counts <= n_rows - min_leaf_rows)
    is_valid[1:] &= dedup_keys[1:] != dedup_keys[:-1]
    is_valid[0] = True
    return is_valid.nonzero()[0]


def _penalty(config: ModelConfig) -> float:
    """Return the ``l2`` penalty rounded to the same precision as the Hessians, so adding it keeps sums exact."""
    return max(round(config.l2 * 2**28), 1) / 2**28


def _search(
    centered: np.ndarray,
    scratch: np.ndarray,
    gains: np.ndarray,
    weights: np.ndarray,
    l2: float,
) -> Callable:
    """Build a function that takes half of a node's derivative sum and returns the index of its best candidate.

    The arrays are caller-owned buffers with one element per candidate. ``centered`` holds each candidate's left sum
    minus the half sum. With x and y as its real and imaginary parts, g as the half sum's gradient and h as its
    Hessian plus ``l2``, the sum of ``G ** 2 / (H + l2)`` over both children increases with
    ``(x - y * g / h) ** 2 / (h ** 2 - y ** 2)``. So only one side is needed, and mirrored splits still tie exactly.
    """
    multiply = np.multiply
    subtract = np.subtract
    square = np.square
    divide = np.divide
    hessians = centered.imag
    residuals = scratch.real
    multiplier = np.empty((), complex)
    weight_sq = np.empty(())
    # Non-negative floats sort in the same order as their bit patterns, which are faster to compare as integers.
    argmax_gain = gains.view(np.int64).argmax

    def find_best(half_sum: complex) -> int:
        weight = half_sum.imag + l2
        multiplier[()], weight_sq[()] = (
            1.0 + half_sum.real / weight * 1j,
            weight * weight,
        )
        multiply(centered, multiplier, scratch)
        subtract(weight_sq, square(hessians, weights), weights)
        divide(square(residuals, gains), weights, gains)
        return int(argmax_gain())

    return find_best


def _select_best_split(
    left_sums: np.ndarray, left_counts: np.ndarray, config: ModelConfig
) -> int:
    """Return the best candidate, given each one's left sum and row count. The last slot holds the node's totals."""
    candidates = _allowed_splits(
        left_counts, left_counts, left_counts[-1], config.min_leaf_rows
    )
    half_sum = left_sums.item(-1) * 0.5
    n = len(candidates)
    search = _search(
        left_sums.take(candidates) - half_sum,
        np.empty(n, complex),
        *np.empty((2, n)),
        _penalty(config),
    )
    return candidates.item(search(half_sum))


def route_to_nodes(bins: np.ndarray, splits: np.ndarray, n_slots: int) -> np.ndarray:
    """Route binned rows through complete levels of splits and return their node indices within the next level."""
    (feature, bins_left), rows = np.divmod(splits, n_slots), np.arange(bins.shape[1])
    bins_left[splits == 0], node = n_slots, np.zeros(len(rows), np.intp)
    for _ in range(len(splits).bit_length()):
        node = 2 * node + 1 + (bins[feature[node], rows] >= bins_left[node])
    return node - len(splits)


def build_histograms(
    bins: np.ndarray, derivatives: np.ndarray, splits: np.ndarray, n_slots: int
) -> np.ndarray:
    """Aggregate gradients, Hessians and row counts by last-level internal node, feature and slot."""
    n_nodes = len(splits) // 2 + 1
    offsets = route_to_nodes(bins, splits[: n_nodes - 1], n_slots) * n_slots + 1
    weights = derivatives.real.copy(), derivatives.imag.copy(), None
    sums = [
        [
            np.bincount(offsets + col_bins, weight, n_nodes * n_slots)
            for col_bins in bins
        ]
        for weight in weights
    ]
    return np.reshape(sums, (3, len(bins), n_nodes, n_slots)).swapaxes(1, 2)


def find_best_splits(
    histograms: np.ndarray, config: ModelConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each internal node's best split and each leaf's gradient sum, Hessian sum and row count.

    ``histograms`` is the output of ``build_histograms``, aggregated over all rows.
    """
    level_sums = histograms = histograms.cumsum(axis=3).reshape(
        *histograms.shape[:2], -1
    )
    splits: list[int] = []
    while level_sums.size:
        splits[:0] = [
            _select_best_split(g + 1j * h, counts, config)
            for g, h, counts in level_sums.swapaxes(0, 1)
        ]
        level_sums = level_sums[:, :-1:2] + level_sums[:, 1::2]
    nodes = np.arange(histograms.shape[1])
    left_sums = histograms[
        :, nodes, [candidate or -1 for candidate in splits[-len(nodes) :]]
    ]
    return np.array(splits), np.stack(
        [left_sums, histograms[:, :, -1] - left_sums], axis=2
    ).reshape(3, -1)


@dataclass(slots=True)
class _Node:
    """A subset of training rows, independent of the splits that produced it. Optional fields are populated lazily."""

    # Membership bitmap with one bit per training row.
    members: np.ndarray
    n_rows: int
    # Set for the smaller sibling: its row indices, its entries, and cumulative entry and stack counts per slot.
    rows: np.ndarray | None = None
    entries: np.ndarray | None = None
    passed_at_slot: np.ndarray | None = None
    stacks_at_slot: np.ndarray | None = None
    # Set for nodes that are searched for a split, with one element per candidate.
    candidates: np.ndarray | None = None
    rows_sent_left: np.ndarray | None = None
    # ``rows_sent_left`` plus an offset per preceding feature, so candidates of different features stay distinct.
    entries_passed: np.ndarray | None = None
    splits: dict[int, _Split] = field(default_factory=dict)


@dataclass(slots=True)
class _Split:
    """A selected candidate and its two child nodes. Optional fields are populated once either child is searched."""

    candidate: int
    smaller: _Node
    larger: _Node
    smaller_is_high: int
    # Indices of each child's candidates in the smaller child's cumulative sums, and of the larger child's
    # candidates in the parent's candidates.
    smaller_in_sums: np.ndarray | None = None
    larger_in_sums: np.ndarray | None = None
    larger_in_parent: np.ndarray | None = None


def _take(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at indices known to be valid. Wrap mode is cheaper than bounds checking."""
    return values.take(indices, None, None, "wrap")


def _stack_by_slot(
    entries: np.ndarray, slot_sizes: np.ndarray, height: int, pad: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each slot's entries into separate padded columns. Also return the cumulative column count per slot."""
    n_stacks = (slot_sizes + (height - 1)) // height
    pad_counts = n_stacks * height - slot_sizes
    cum_stacks = n_stacks.cumsum()
    stacks = np.full(cum_stacks[-1] * height, pad)
    stacks[
        np.arange(len(entries)) + (pad_counts.cumsum() - pad_counts).repeat(slot_sizes)
    ] = entries
    return stacks.reshape(-1, height).T.copy(), cum_stacks


# The centered-sum buffer, scratch buffer and search function of a split search.
_SplitSearch = tuple[np.ndarray, np.ndarray, Callable[[complex], int]]


class _TreeGrower:
    """Grows successive greedy trees on a binned training set held entirely by one task.

    At a low learning rate most trees repeat earlier splits, possibly in a different order, so nodes are cached by
    their row set and reused at any depth.
    Only the smaller sibling is aggregated; the larger one's sums are the parent's minus the smaller's (histogram
    subtraction). A node's candidates are a subset of its parent's, and sums are kept only for that subset. The larger
    sibling's row indices are never materialized: its leaf value is assigned to all of the parent's rows, and the
    smaller sibling's rows are then overwritten.

    A node's entries list its rows once per feature, sorted by bin. A single cumulative sum covers all features,
    because a sentinel row in the last bin of each feature subtracts the total to reset the sum.
    """

    def __init__(self, bins: np.ndarray, n_slots: int, config: ModelConfig):
        n_features, n_rows = bins.shape
        self._n_slots = n_slots
        self._config = config
        self._penalty = _penalty(config)
        n_cells = n_features * n_slots
        self._bins = np.hstack([bins, np.full((n_features, 1), n_slots - 2, np.uint8)])
        self._count_type = np.min_scalar_type(-max(self._bins.size, n_cells) - 1)
        self._first_slots = (np.arange(n_features)[:, None] * n_slots + 1).astype(
            self._count_type
        )
        # The training rows are followed by the sentinel row and then a padding row that is always zero.
        self._closing_row = np.array([n_rows])
        self._derivatives = np.zeros(n_rows + 2, complex)
        self._halves = np.full(n_rows, 0.5, complex)
        self._steps = np.empty(n_rows)
        # The root and larger siblings share the first sum buffer; smaller siblings share one buffer per level.
        self._sums = np.empty((config.max_depth + 1, n_cells), complex)
        self._gains = np.empty((2, n_cells))
        self._searches: list[dict[int, _SplitSearch]] = [
            {} for _ in range(config.max_depth)
        ]
        self._root = root = _Node(
            np.packbits(np.ones(n_rows, bool)), n_rows, np.arange(n_rows)
        )
        self._forget()
        candidates = np.arange(n_cells, dtype=self._count_type)
        n_left, offsets, sum_idx = self._locate(root, candidates)
        self._root_in_sums = sum_idx[self._prepare(root, candidates, n_left, offsets)]

    def grow(
        self, log_odds: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, list[int], list[float], list[int]]:
        """Grow the next tree and return its per-row log-odds updates, splits, leaf values and leaf row counts."""
        if self._remembered_bytes > _MEMO_BYTES:
            self._forget()
        config = self._config
        updates = self._steps
        searches = self._searches
        running_sums = self._running_sums
        depth = config.max_depth
        n_leaves = 2**config.max_depth
        min_split_rows = 2 * config.min_leaf_rows
        splits = [0] * (n_leaves - 1)
        leaf_values = [_newton_step(0j, config)] * n_leaves
        leaf_rows = [0] * n_leaves
        half_sum = complex(
            loss_derivatives(log_odds, target, self._derivatives[:-2]).dot(self._halves)
        )
        centered, _, search = searches[0].get(len(self._root_in_sums)) or self._search(
            0, len(self._root_in_sums)
        )
        running_sums(self._root.entries, half_sum).take(
            self._root_in_sums, None, centered, "wrap"
        )
        pending = [
            (self._root, 0, 0, half_sum, centered, search(half_sum), slice(None))
        ]
        while pending:
            node, node_id, level, half_sum, centered, best_idx, rows = pending.pop()
            while best_idx:
                split = node.splits.get(best_idx) or self._split(node, best_idx)
                splits[node_id], is_right, smaller = (
                    split.candidate,
                    split.smaller_is_high,
                    split.smaller,
                )
                small_half = (
                    half_sum - centered.item(best_idx)
                    if is_right
                    else half_sum + centered.item(best_idx)
                ) * 0.5
                level = level + 1
                half_sum = half_sum - small_half
                best_idx = 0
                small_centered = None
                small_best_idx = 0
                if level < depth and split.larger.n_rows >= min_split_rows:
                    if split.larger_in_sums is None:
                        self._open(node, split)
                    cum_sums = running_sums(smaller.entries, small_half)
                    if (idx := split.smaller_in_sums) is not None:
                        small_centered, _, search = searches[level].get(
                            len(idx)
                        ) or self._search(level, len(idx))
                        cum_sums.take(idx, None, small_centered, "wrap")
                        small_best_idx = search(small_half)
                    idx = split.larger_in_sums
                    parent_centered = centered
                    centered, scratch, search = searches[0].get(
                        len(idx)
                    ) or self._search(0, len(idx))
                    parent_centered.take(split.larger_in_parent, None, scratch, "wrap")
                    np.subtract(
                        scratch, cum_sums.take(idx, None, centered, "wrap"), centered
                    )
                    best_idx = search(half_sum)
                small_id = 2 * node_id + 1 + is_right
                pending.append(
                    (
                        smaller,
                        small_id,
                        level,
                        small_half,
                        small_centered,
                        small_best_idx,
                        smaller.rows,
                    )
                )
                node = split.larger
                node_id = 2 * node_id + 2 - is_right
            leaf = ((node_id + 1) << (depth - level)) - n_leaves
            updates[rows] = leaf_values[leaf] = _newton_step(
                half_sum + half_sum, config
            )
            leaf_rows[leaf] = node.n_rows
        return updates, splits, leaf_values, leaf_rows

    def _forget(self) -> None:
        self._nodes: dict[bytes, _Node] = {}
        self._left_members: dict[int, np.ndarray] = {}
        self._root.splits.clear()
        self._remembered_bytes = 0

    def _running_sums(self, entries: np.ndarray, half_sum: complex) -> np.ndarray:
        """Return the cumulative derivative sums over ``entries``, centered by subtracting ``half_sum``."""
        self._derivatives[-2] = -2 * half_sum
        values = self._derivatives.take(entries, None, None, "wrap")
        values = values if entries.ndim == 1 else np.add.reduce(values)
        values[0] = values.item(0) - half_sum
        return np.add.accumulate(values)

    def _search(self, buffer_idx: int, n: int) -> _SplitSearch:
        buffers = self._sums[buffer_idx, :n], self._sums[-1, :n]
        split_search = self._searches[buffer_idx][n] = *buffers, _search(
            *buffers, *self._gains[:, :n], self._penalty
        )
        return split_search

    def _node(self, members: np.ndarray, n_rows: int) -> _Node:
        if (node := self._nodes.get(key := members.tobytes())) is None:
            node = self._nodes[key] = _Node(members, n_rows)
            self._remembered_bytes += 2 * len(key)
        return node

    def _split(self, node: _Node, place: int) -> _Split:
        candidate = node.candidates.item(place)
        n_left = node.rows_sent_left.item(place)
        if (left_mask := self._left_members.get(candidate)) is None:
            feature, bins_left = divmod(candidate, self._n_slots)
            left_mask = self._left_members[candidate] = np.packbits(
                self._bins[feature, :-1] < bins_left
            )
            self._remembered_bytes += left_mask.nbytes
        left = self._node(node.members & left_mask, n_left)
        right = self._node(node.members ^ left.members, node.n_rows - n_left)
        split = node.splits[place] = _Split(
            candidate,
            *((right, left, 1) if right.n_rows < n_left else (left, right, 0)),
        )
        if (smaller := split.smaller).rows is None:
            smaller.rows = np.unpackbits(smaller.members).view(bool).nonzero()[0]
            self._remembered_bytes += smaller.rows.nbytes
        return split

    def _open(self, node: _Node, split: _Split) -> None:
        """Prepare both children for split search, skipping the smaller one if it has too few rows to split."""
        n_left, offsets, sum_idx = self._locate(split.smaller, node.candidates)
        if split.smaller.n_rows >= 2 * self._config.min_leaf_rows:
            split.smaller_in_sums = _take(
                sum_idx, self._prepare(split.smaller, node.candidates, n_left, offsets)
            )
        larger_counts = node.rows_sent_left - n_left, node.entries_passed - n_left
        split.larger_in_parent = self._prepare(
            split.larger, node.candidates, *larger_counts
        )
        split.larger_in_sums = _take(sum_idx, split.larger_in_parent)

    def _enter(self, node: _Node) -> None:
        rows = np.concatenate([node.rows, self._closing_row])
        bins = self._bins.take(rows, 1, None, "wrap")
        slot_sizes = np.bincount((bins + self._first_slots).ravel())
        node.entries = _take(rows, bins.argsort(kind="stable").ravel())
        node.passed_at_slot = np.add.accumulate(slot_sizes).astype(self._count_type)
        if len(rows) > _UNSTACKED_ROWS:
            height = len(rows) // (self._n_slots - 1) + 1
            padding_row = len(self._derivatives) - 1
            node.entries, node.stacks_at_slot = _stack_by_slot(
                node.entries, slot_sizes, height, padding_row
            )
            self._remembered_bytes += node.stacks_at_slot.nbytes
        self._remembered_bytes += node.entries.nbytes + node.passed_at_slot.nbytes

    def _locate(self, node: _Node, candidates: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the node's ``rows_sent_left``, ``entries_passed`` and cumulative-sum index for each candidate."""
        if node.entries is None:
            self._enter(node)
        offsets = _take(node.passed_at_slot, candidates)
        sum_offsets = (
            offsets
            if node.stacks_at_slot is None
            else _take(node.stacks_at_slot, candidates)
        )
        return (
            offsets - candidates // self._n_slots * (node.n_rows + 1),
            offsets,
            (sum_offsets - 1).astype(np.intp),
        )

    def _prepare(
        self,
        node: _Node,
        candidates: np.ndarray,
        n_left: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Cache the node's valid candidates, which are the same under any parent, and return their indices."""
        valid_idx = _allowed_splits(
            n_left, offsets, node.n_rows, self._config.min_leaf_rows
        )
        if node.candidates is None:
            node.candidates, node.rows_sent_left = _take(candidates, valid_idx), _take(
                n_left, valid_idx
            )
            node.entries_passed = _take(offsets, valid_idx)
            self._remembered_bytes += 3 * node.candidates.nbytes
        self._remembered_bytes += 2 * valid_idx.nbytes
        return valid_idx


def fit(
    features: np.ndarray, target: np.ndarray, prior: float, config: ModelConfig
) -> tuple[Trees, float]:
    """Fit a log loss classifier starting from the log-odds ``prior``. Return the model and its mean training loss."""
    edges = [
        bin_edges(*np.unique(column, return_counts=True), config.max_bins)
        for column in features.T
    ]
    n_slots = _slot_count(edges)
    log_odds = np.full(len(target), prior)
    trees = []
    grower = _TreeGrower(to_bins(features, edges), n_slots, config)
    while len(trees) < config.n_trees:
        updates, splits, *leaf_stats = grower.grow(log_odds, target)
        if not (trees or any(splits)):
            break
        trees.append((splits, *leaf_stats))
        log_odds += updates
    model = (
        _build_trees(edges, n_slots, *map(np.array, zip(*trees)))
        if trees
        else BoostingState(edges, config).trees()
    )
    return model, float(log_losses(log_odds, target).mean())
