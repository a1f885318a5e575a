"""Key index file format: a minimal perfect hash using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

A file contains a header, one 32-bit pilot for every two keys, and exactly one entry per key. The pilot of a key's
bucket determines the slot of its entry, so a lookup takes two small reads. All numbers are little-endian.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa

from strikeline.llm import arrays
from strikeline.llm.arrays import GOLDEN_GAMMA, mix64

ENTRY = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<u4")]
)
_PILOT = np.dtype("<i4")
_HEADER = "<8sQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_MAGIC = b"SLMPH\0\0\1"


def build_index(hashes: np.ndarray, entries: np.ndarray) -> bytes:
    """Build and serialize the index for one or more keys.

    Each key is identified by a 64-bit hash and an independent fingerprint stored in its entry.
    """
    n_keys = len(hashes)
    fingerprints = entries["fingerprint"]
    if len(np.unique(np.column_stack([hashes, fingerprints]), axis=0)) < n_keys:
        raise ValueError("keys must be distinct")
    buckets = _bucket(hashes, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=_n_buckets(n_keys))
    keys_by_bucket = arrays.stable_argsort(buckets)
    bucket_offsets = arrays.lengths_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), _PILOT)
    slot_to_key = np.full(n_keys, -1)

    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        pilot = 0
        while len(pending):
            keys = keys_by_bucket[bucket_offsets[pending][:, None] + np.arange(size)]
            slots = _slot(hashes[keys], fingerprints[keys], np.array([pilot]), n_keys)
            free = np.flatnonzero((slot_to_key[slots] < 0).all(axis=1))
            # All buckets claim slots at once. Any that loses a slot to a collision rolls back and tries the next pilot.
            slot_to_key[slots[free]] = keys[free]
            placed = (slot_to_key[slots[free]] == keys[free]).all(axis=1)
            slot_to_key[slots[free]] = -1
            slot_to_key[slots[free[placed]]] = keys[free[placed]]
            pilots[pending[free[placed]]] = pilot
            pending = np.delete(pending, free[placed])
            pilot = pilot + 1

    # Single-key buckets store a free slot directly, encoded as a negative pilot.
    singletons = np.flatnonzero(bucket_sizes == 1)
    free = np.flatnonzero(slot_to_key < 0)
    pilots[singletons], slot_to_key[free] = (
        ~free,
        keys_by_bucket[bucket_offsets[singletons]],
    )
    return (
        struct.pack(_HEADER, _MAGIC, n_keys)
        + pilots.tobytes()
        + entries[slot_to_key].tobytes()
    )


def look_up(
    file: pa.NativeFile, hashes: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the entry each key hashes to, and a mask of the entries whose fingerprint matches the key."""
    magic, n_keys = struct.unpack(_HEADER, file.read_at(_HEADER_BYTES, 0))
    if magic != _MAGIC:
        raise ValueError("not an index file")
    pilots = _read_items(file, _HEADER_BYTES, _PILOT, _bucket(hashes, n_keys))
    slots = np.where(pilots < 0, ~pilots, _slot(hashes, fingerprints, pilots, n_keys))
    entries = _read_items(
        file, _HEADER_BYTES + _PILOT.itemsize * _n_buckets(n_keys), ENTRY, slots
    )
    return entries, entries["fingerprint"] == fingerprints


def _n_buckets(n_keys: int) -> int:
    return n_keys // 2 + 1


def _bucket(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    return (mix64(hashes) % np.uint64(_n_buckets(n_keys))).view(np.int64)


def _slot(
    hashes: np.ndarray, fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    return (
        mix64(hashes ^ mix64(fingerprints + pilots.astype(np.uint64) * GOLDEN_GAMMA))
        % np.uint64(n_keys)
    ).view(np.int64)


def _read_items(
    file: pa.NativeFile, base_offset: int, dtype: np.dtype, indices: np.ndarray
) -> np.ndarray:
    """Read items from a stored array, using one read per item or a single coalesced read if they are close together."""
    item_size = dtype.itemsize
    min_index = int(indices.min())
    span = int(np.ptp(indices)) + 1
    if span * item_size <= 4096 * len(indices):
        return np.frombuffer(
            file.read_at(span * item_size, base_offset + min_index * item_size), dtype
        )[indices - min_index]
    return np.frombuffer(
        b"".join(
            file.read_at(item_size, base_offset + index * item_size)
            for index in indices.tolist()
        ),
        dtype,
    )
