"""Find words at edit distance 1 by dense, tiled comparison of padded code points.

Two distinct words differ by one insertion, deletion or substitution if and only if their common prefix and suffix
lengths sum to at least the longer word's length minus one. The edit can then be placed at the end of the prefix.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from strikeline.llm.arrays import run_starts

# One past the maximum Unicode code point, so padding never matches a real character.
_PADDING = 0x110000


class Neighbours(NamedTuple):
    """Each word's neighbour count and the index of its first neighbour, if any."""

    count: np.ndarray
    first: np.ndarray


def find_neighbours_in_groups(
    words: Sequence[str],
    width: int,
    groups: np.ndarray,
    edit_ranges: tuple[np.ndarray, np.ndarray],
    block_size: int,
) -> Neighbours:
    """Find neighbours at edit distance 1 within each run of equal ``groups`` values.

    Words must be distinct and ``width`` or ``width - 1`` code points long. A pair matches if the longer word has
    length ``width`` and the edit position is within ``edit_ranges``, given as starts and stops. Small groups share a
    block and large ones span several, so every tile (a pair of blocks) has about the same size.
    """
    forwards, backwards = _code_points(words, width)
    n_words = len(words)
    group_ids = np.cumsum(run_starts(groups))
    group_ends = group_ids.searchsorted(group_ids, "right")
    neighbours = Neighbours(np.zeros(n_words, np.int64), np.full(n_words, n_words))
    for left_start in range(0, n_words, block_size):
        left = slice(left_start, min(left_start + block_size, n_words))
        group_end = group_ends[left.stop - 1]
        for right_start in range(left_start, group_end, block_size):
            right = slice(right_start, min(right_start + block_size, group_end))
            same_group = group_ids[left, None] == group_ids[right]
            prefix_len, suffix_len = (
                _common_prefix_lengths(codes[:, left], codes[:, right], same_group)
                for codes in (forwards, backwards)
            )
            row, column = np.nonzero(
                same_group & (prefix_len + suffix_len >= width - 1)
            )
            edit_pos = prefix_len[row, column]
            left_idx = left_start + row
            right_idx = right_start + column
            is_match = (
                (left_idx < right_idx)
                & (edit_ranges[0][left_idx] <= edit_pos)
                & (edit_pos < edit_ranges[1][left_idx])
            )
            pairs = np.stack([left_idx[is_match], right_idx[is_match]])
            np.add.at(neighbours.count, pairs.ravel(), 1)
            np.minimum.at(neighbours.first, pairs.ravel(), pairs[::-1].ravel())
    return neighbours


def _code_points(words: Sequence[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as forward and reversed matrices, one end-padded column per word, using the smallest dtype."""
    code_points = (
        np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    )
    needs_padding = np.fromiter(map(len, words), np.int64, len(words)) < width
    code_points[needs_padding, -1] = _PADDING
    alphabet, forwards = np.unique(code_points, return_inverse=True)
    forwards = forwards.reshape(code_points.shape).astype(
        np.min_scalar_type(len(alphabet))
    )
    backwards = np.where(
        needs_padding[:, None], np.roll(forwards, 1, axis=1), forwards
    )[:, ::-1]
    return np.ascontiguousarray(forwards.T), np.ascontiguousarray(backwards.T)


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Count the matching leading rows for each pair of columns selected by ``mask``."""
    matching = mask.copy()
    lengths = np.zeros(mask.shape, np.min_scalar_type(2 * len(left)))
    for left_codes, right_codes in zip(left, right):
        matching &= left_codes[:, None] == right_codes
        lengths += matching.view(np.uint8)
    return lengths
