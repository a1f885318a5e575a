"""Weighted word shingles, ProbMinHash signatures (Ertl, 2020), and the probability Jaccard similarity they estimate."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strikeline.llm import arrays
from strikeline.llm.arrays import GOLDEN_GAMMA, mix64

# Shingle hashes use 48 bits, leaving room for the text index in a batch's 64-bit sort key.
_TEXT_BITS = np.uint64(16)
_SHINGLE_BITS = np.uint64(48)
_HALF = np.uint64(32)
# A similarity that equals the threshold must not fall below it through rounding.
ROUNDING_TOLERANCE = 1e-9


class Shingles(NamedTuple):
    """The distinct shingles of each text in a batch, with weights that sum to 1 per text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def weighted_shingles(texts: pa.Array, n_words: int) -> Shingles:
    """Build shingles of ``n_words`` lowercased words, weighted ``1 + ln(count)`` so repeated phrases don't dominate.

    A text with fewer words, or none, is padded to a single shingle.
    """
    if len(texts) >> int(_TEXT_BITS):
        raise ValueError("too many texts for one batch")
    words = arrays.hash_words(*arrays.flatten_bytes(pc.utf8_lower(texts)))
    pad_lengths = np.maximum(n_words - np.diff(words.offsets), 0)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], pad_lengths), 0)
    words = arrays.WordHashes(
        padded, words.offsets + arrays.lengths_to_offsets(pad_lengths)
    )
    hashes, first_word = arrays.hash_ngrams(words, n_words)
    keys = np.sort(
        arrays.segment_ids(words.offsets)[first_word].view(np.uint64) << _SHINGLE_BITS
        | hashes >> _TEXT_BITS
    )
    unique_index = np.flatnonzero(arrays.run_starts(keys))
    weights = 1 + np.log(np.diff(unique_index, append=len(keys)))
    keys = keys[unique_index]
    offsets = keys.searchsorted(
        np.arange(len(texts) + 1, dtype=np.uint64) << _SHINGLE_BITS
    )
    weights /= np.repeat(arrays.piece_sums(weights, offsets), np.diff(offsets))
    return Shingles(keys << _TEXT_BITS >> _TEXT_BITS, weights, offsets)


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute each text's signature, where each register holds the hash of the shingle with the earliest arrival.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a random register.
    The probability that two texts match in a register then equals their probability Jaccard similarity. The processes
    advance together, and each stops once it can no longer lower any register's minimum for its text, which takes
    ``n + m log m`` draws instead of ``n m``.
    """
    n_texts = len(shingles.offsets) - 1
    min_arrivals = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint64)
    seeds = mix64(shingles.hashes)
    mean_gaps = 1 / shingles.weights
    text_ids = arrays.segment_ids(shingles.offsets)
    last_arrivals, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        n_draws = max(1, n_drawn // 2)
        random_bits = mix64(
            seeds
            + np.arange(n_drawn + 1, n_drawn + n_draws + 1, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        gaps = -np.log(((random_bits >> _HALF).view(np.int64) + 0.5) / 2.0**32)
        arrivals = last_arrivals + mean_gaps * (
            gaps.cumsum(axis=0) if n_draws > 1 else gaps
        )
        registers = text_ids * n_registers + (
            random_bits.astype(np.uint32).astype(np.int64) * n_registers >> 32
        )
        np.minimum.at(min_arrivals, registers.ravel(), arrivals.ravel())
        min_index = np.flatnonzero(min_arrivals[registers] == arrivals)
        signatures[registers.ravel()[min_index]] = seeds[min_index % len(seeds)]

        stop_times = min_arrivals.reshape(n_texts, n_registers).max(axis=1)
        active = np.flatnonzero(arrivals[-1] < stop_times[text_ids])
        seeds = seeds[active]
        mean_gaps = mean_gaps[active]
        text_ids = text_ids[active]
        last_arrivals = arrivals[-1, active]
        n_drawn += n_draws
    return signatures.reshape(n_texts, n_registers)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket key per text and band. Different bands never share a bucket."""
    salted_hashes = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_GAMMA
    )
    return (
        salted_hashes.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
    )


def probability_jaccard(x_weights: np.ndarray, y_weights: np.ndarray) -> float:
    """Compute ``sum_i 1 / sum_j max(x_j / x_i, y_j / y_i)`` from two texts' weights for their shared shingles.

    After sorting by ``x / y``, the maximum is the second term for all earlier shingles and the first for all others.
    """
    sort_order = np.argsort(x_weights / y_weights)
    x_weights = x_weights[sort_order]
    y_weights = y_weights[sort_order]
    x_suffix_mass = 1 - (np.cumsum(x_weights) - x_weights)
    y_prefix_mass = 1 - np.cumsum(y_weights[::-1])[::-1]
    return float(np.sum(1 / (x_suffix_mass / x_weights + y_prefix_mass / y_weights)))


def verified_links(
    shingles: Shingles, probes: np.ndarray, components: np.ndarray, threshold: float
) -> list[tuple[int, int]]:
    """Return edges that connect each text in ``probes`` to every text with a similarity of at least ``threshold``.

    Pairs that share a label in ``components``, or are already connected by earlier edges, are not compared.
    """
    _, weights, offsets = shingles
    shingle_ids = np.unique(shingles.hashes, return_inverse=True)[1]
    components = components.copy()
    edges = []
    min_similarity = threshold - ROUNDING_TOLERANCE
    for probe in probes.tolist():
        probe_slice = slice(*offsets[probe : probe + 2])
        weight_by_shingle = np.zeros(len(shingle_ids))
        weight_by_shingle[shingle_ids[probe_slice]] = weights[probe_slice]
        probe_weights = weight_by_shingle[shingle_ids]
        # If the shared shingles weigh x in one text and y in the other, similarity is at most 1 / (1 / x + 1 / y - 1).
        x = arrays.piece_sums(probe_weights, offsets)
        y = arrays.piece_sums(weights * (probe_weights > 0), offsets)
        for candidate in np.flatnonzero(
            (x * y > min_similarity * (x + y - x * y))
            & (components != components[probe])
        ).tolist():
            if components[candidate] != components[probe]:
                shared_index = offsets[candidate] + np.flatnonzero(
                    probe_weights[offsets[candidate] : offsets[candidate + 1]]
                )
                if (
                    probability_jaccard(
                        probe_weights[shared_index], weights[shared_index]
                    )
                    >= min_similarity
                ):
                    edges.append((probe, candidate))
                    components[components == components[candidate]] = components[probe]
    return edges
