"""Cache token ids so each distinct word is tokenised once. Most words in a corpus are repeats."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strikeline.llm import arrays


class TokenCache:
    """Cache of token ids by unit: a span of text whose tokenisation doesn't depend on context.

    Cache contents never affect results. When the cache exceeds ``max_bytes``, the newer half is evicted, since frequent
    units tend to be added early.
    """

    def __init__(
        self,
        encode_units: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 48 << 20,
    ):
        self._encode_units = encode_units
        self._max_bytes = max_bytes
        self._units = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, is_unit_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' token ids and offsets. ``is_unit_start`` marks split points and is modified in place."""
        is_unit_start[offsets[offsets < len(data)]] = True
        unit_starts = np.flatnonzero(is_unit_start)
        dict_encoded = arrays.as_strings(
            data, np.append(unit_starts, len(data))
        ).dictionary_encode()
        cache_indices = self._entries(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[unit_starts.searchsorted(offsets)],
        )

    def _entries(self, units: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct unit, encoding and inserting any cache misses."""
        if self._units.nbytes + self._ids.nbytes > self._max_bytes:
            self._units, self._ids = (
                self._units[: len(self._units) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = pc.index_in(self._units, value_set=units)
        cache_indices = np.full(len(units), -1, np.int32)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._units) + np.arange(len(misses))
            new_units = units.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._encode_units(new_units)])
            self._units = pa.concat_arrays([self._units, new_units])
        return cache_indices
