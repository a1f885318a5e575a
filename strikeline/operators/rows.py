"""Shared helpers for filtering, deduplicating and upserting rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.cluster import (
    is_auto_broadcastable,
    max_broadcast_rows,
    unique_column_name,
)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes a filter below a projection by inlining the projected expressions once per reference.
    Exploding a single-element or null array keeps the same rows and evaluates each expression only once.
    """
    marker_col = unique_column_name("kept", df)
    return df.withColumn(
        marker_col, F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop(marker_col)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order`` per key, plus any aggregates over all of the key's rows.

    Rows are partially aggregated before the shuffle, so hot keys do not cause skew.

    :param columns: non-key columns to keep. Spark cannot prune unused ones before this shuffle on its own.
    """
    value_cols = [column for column in columns or df.columns if column not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest"), *aggregates
    )
    return latest.select(
        *("_latest.*" if column == "_latest" else column for column in latest.columns)
    )


def split_by_key_bucket(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match a key in ``keys_df`` and rows that cannot.

    The leading key columns are hashed into a bounded number of buckets, and each bucket's min/max range of the last
    column is broadcast. When changes cluster near the end of each series, this prunes most rows regardless of the
    number of changes.
    """
    *hash_cols, range_col = keys_df.columns
    bucket = F.pmod(
        F.xxhash64(F.lit(0), *hash_cols),
        F.lit(max(max_broadcast_rows(df.sparkSession), 1)),
    )
    bucket_col, min_col, max_col = (
        unique_column_name(name, df) for name in ("bucket", "lowest", "highest")
    )
    ranges = F.broadcast(
        keys_df.groupBy(bucket.alias(bucket_col)).agg(
            F.min(range_col).alias(min_col), F.max(range_col).alias(max_col)
        )
    )
    is_in_range = (bucket == F.col(bucket_col)) & F.col(range_col).between(
        F.col(min_col), F.col(max_col)
    )
    return df.join(ranges, is_in_range, "left_semi"), df.join(
        ranges, is_in_range, "left_anti"
    )


def overlay(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Upsert ``changes`` into ``base``, keeping the latest row per key by ``order``. Keys must be unique in ``base``.

    If Spark can auto-broadcast the changed keys, only the matching rows of ``base`` are shuffled.
    Otherwise, only the candidates that ``split_by_key_bucket`` finds on the last two key columns are shuffled.
    """
    changed_keys = changes.select(*keys)
    candidates, *pruned = (
        [base]
        if is_auto_broadcastable(changed_keys)
        else split_by_key_bucket(base, changed_keys.select(*keys[-2:]))
    )
    unmatched, matched = (
        candidates.join(changed_keys, list(keys), how)
        for how in ("left_anti", "left_semi")
    )
    upserted = latest_per_key(matched.unionByName(changes), keys, order)
    return reduce(DataFrame.unionByName, [unmatched, upserted, *pruned]).select(
        base.columns
    )
