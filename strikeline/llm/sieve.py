"""Join prefiltering with a blocked Bloom filter (Putze et al., 2007), to avoid shuffling rows that cannot match.

The filter is a DataFrame with one block of eight 64-bit words per row. Each key hashes to one block and to one bit in
each of its words.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikeline.cluster import max_broadcast_rows, unique_column_name
from strikeline.functions.numeric import all_of

_WORDS = 8
# The false positive rate is about 1 in 300 at the target load, and 1 in 3 at the maximum load.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 40, 128


class PrefilterResult(NamedTuple):
    """A disjoint split of all input rows: ``candidates`` may have a matching key, and ``others`` definitely do not."""

    candidates: DataFrame
    others: DataFrame


def prefilter_by_key(
    df: DataFrame, keys_df: DataFrame, *key_cols: str
) -> PrefilterResult:
    """Split ``df`` by whether each row's key may be in ``keys_df``, without shuffling ``df``.

    ``key_cols`` must have the same types in both DataFrames, and matching is null-safe. There are no false negatives,
    but false positives are possible, so an exact join must follow. ``keys_df`` is evaluated more than once. The filter
    size is capped by the broadcast limit, by default enough for 64 million keys. Above that, all rows are candidates.
    """
    n_keys = keys_df.count()
    n_blocks = min(1 + n_keys // _KEYS_PER_BLOCK, max_broadcast_rows(df.sparkSession))
    if n_keys >= n_blocks * _MOST_KEYS_PER_BLOCK:
        return PrefilterResult(df, df.limit(0))

    block_col = unique_column_name("block", df, keys_df)
    words_col = unique_column_name("words", df, keys_df)
    block_index = F.pmod(F.xxhash64(*key_cols), F.lit(n_blocks))
    bit_hash = F.xxhash64(F.lit("bits"), *key_cols)
    bit_positions = [
        F.shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int")
        for word in range(_WORDS)
    ]
    word_masks = [
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        for bit in bit_positions
    ]
    bloom_filter = keys_df.groupBy(block_index.alias(block_col)).agg(
        F.array(*word_masks).alias(words_col)
    )

    probed = df.withColumn(block_col, block_index).join(
        F.broadcast(bloom_filter), block_col, "left"
    )
    might_contain = all_of(
        *(
            F.getbit(F.col(words_col)[word], bit) == 1
            for word, bit in enumerate(bit_positions)
        )
    ).eqNullSafe(True)
    return PrefilterResult(
        *(
            probed.where(condition).drop(block_col, words_col)
            for condition in (might_contain, ~might_contain)
        )
    )
