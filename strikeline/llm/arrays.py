"""Utilities for text batches stored as flat NumPy arrays: one array of values, plus the start offset of each text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that spreads consecutive integers across the hash space.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

WHITESPACE = b" \t\n\x0b\x0c\r"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. This is the zero-copy inverse of ``flatten_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def piece_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of small non-negative integers.

    Packing each index into the bits below its key allows the SIMD sort to be used.
    """
    index_bits = len(keys).bit_length()
    packed = (keys.astype(np.int64) << index_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique values, the index of one occurrence of each, and the inverse indices."""
    order = np.argsort(values)
    is_run_start = run_starts(values[order])
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    unique_idx = order[is_run_start]
    return values[unique_idx], unique_idx, inverse


def find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or ``len(sorted_values)`` if it is not found."""
    index = sorted_values.searchsorted(values)
    return np.where(
        np.append(sorted_values, 0)[index] == values, index, len(sorted_values)
    )


def batch_slices(
    offsets: np.ndarray, max_size: int, max_segments: int = 4096
) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most ``max_size``. An oversized segment gets its own batch."""
    start, n_segments = 0, len(offsets) - 1
    while start < n_segments:
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = max(start + 1, min(max_stop, start + max_segments))
        yield slice(start, stop)
        start = stop


def byte_class(members: Iterable[int]) -> bytes:
    """Build a lookup table from a set of byte values, for use with ``in_class``."""
    members = set(members)
    return bytes(value in members for value in range(256))


def in_class(data: np.ndarray, lookup_table: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that belong to a ``byte_class``."""
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


NOT_WHITESPACE = byte_class(set(range(256)) - set(WHITESPACE))


class WordHashes(NamedTuple):
    """The 64-bit hash of every word in a batch, with per-text offsets into ``hashes``."""

    hashes: np.ndarray
    offsets: np.ndarray


def hash_words(
    data: np.ndarray, offsets: np.ndarray, word_bytes: bytes = NOT_WHITESPACE
) -> WordHashes:
    """Hash the maximal runs of ``word_bytes`` in each text."""
    is_word_byte = in_class(data, word_bytes)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return mix64(
            (uint64_view[positions] << excess_bits)
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) >> 3
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return WordHashes(hashes, np.searchsorted(starts, offsets))


def hash_ngrams(words: WordHashes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word n-gram and the index of its first word. N-grams never cross text boundaries."""
    count = max(len(words.hashes) - n + 1, 0)
    hashes = words.hashes[:count].copy()
    for shift in range(1, n):
        hashes *= GOLDEN_GAMMA
        hashes += words.hashes[shift : shift + count]
    text_ids = segment_ids(words.offsets)
    starts = np.flatnonzero(text_ids[:count] == text_ids[n - 1 : n - 1 + count])
    return hashes[starts], starts
