"""Content-defined chunking using minimizers, so identical windows always get the same anchor hash."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from strikeline.llm.arrays import GOLDEN_GAMMA, run_starts

_BLOCK = 1 << 16


def anchor_segments(
    data: np.ndarray, offsets: np.ndarray, window: int, k: int
) -> Iterator[dict[str, np.ndarray]]:
    """Group each text's sliding windows of ``window`` bytes by anchor, the minimum hash of their ``k``-byte substrings.

    A segment covers consecutive windows in one ``text`` that share an ``anchor`` and start at offsets ``first`` through
    ``last``. ``hits`` counts the positions at which those windows select the anchor. Two identical windows never select
    it at the same position.
    """
    block_span = _BLOCK + window
    position_bits = np.uint64(block_span.bit_length())
    positions = np.arange(block_span, dtype=np.uint64)
    powers = np.cumprod(np.full(block_span, GOLDEN_GAMMA))
    inverse_powers = (
        np.cumprod(np.full(block_span, pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64))
        * GOLDEN_GAMMA
    )
    boundaries = np.unique(np.concatenate([offsets, offsets[1:] - (window - 1)]))

    for block_start in range(0, len(data) - window + 1, _BLOCK):
        block = data[block_start : block_start + block_span - 1]
        n_windows = len(block) - window + 1
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(block * powers[: len(block)], out=prefix_sums[1:])
        hashes = (prefix_sums[k:] - prefix_sums[:-k]) * inverse_powers[
            : len(block) - k + 1
        ]
        minimizers = _sliding_minima(
            hashes >> position_bits << position_bits | positions[: len(hashes)],
            window - k + 1,
        )

        is_run_start = run_starts(minimizers)
        is_run_start[
            boundaries[
                slice(*boundaries.searchsorted([block_start, block_start + n_windows]))
            ]
            - block_start
        ] = True
        start = np.flatnonzero(is_run_start)
        stop = np.append(start[1:], n_windows)
        text_indices = offsets.searchsorted(block_start + start, "right") - 1
        valid_runs = np.flatnonzero(
            block_start + start + window <= offsets[text_indices + 1]
        )
        if not len(valid_runs):
            continue
        text_indices = text_indices[valid_runs]
        anchor = hashes[
            minimizers[start[valid_runs]]
            & ((np.uint64(1) << position_bits) - np.uint64(1))
        ]
        first = block_start + start[valid_runs] - offsets[text_indices]
        last = block_start + stop[valid_runs] - 1 - offsets[text_indices]

        # Periodic text has one anchor throughout. Also splitting at fixed intervals chunks it as often as other text,
        # into uniform segments.
        segment_starts = np.flatnonzero(
            run_starts(text_indices)
            | run_starts(anchor)
            | run_starts(first // (window - k + 1))
        )
        hits = np.diff(segment_starts, append=len(text_indices))
        yield {
            "text": text_indices[segment_starts],
            "anchor": anchor[segment_starts].view(np.int64),
            "first": first[segment_starts],
            "last": last[segment_starts + hits - 1],
            "hits": hits,
        }


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
