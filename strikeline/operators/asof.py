"""Backward as-of joins: match each row to the latest row of another table at or before its timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.cluster import max_broadcast_rows
from strikeline.functions.clock import BAR_MINUTES, bucket_start, minutes, time_literal
from strikeline.functions.numeric import finite_or_null
from strikeline.operators.scans import LastBefore
from strikeline.operators.series import Series

# The broadcast join compares each bar with every reading in its bucket, so it is only efficient for small buckets.
_MAX_READINGS_PER_BUCKET = 64


def asof_join(
    left: DataFrame,
    right: DataFrame,
    right_cols: Sequence[Column | str],
    *,
    by: Sequence[str] = (),
    on: str = "ts",
    left_id: Sequence[str] = (),
    tie_break: str | None = None,
    right_sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``right_cols`` from the latest right row with the same join keys, or nulls if there is no match.

    Lookback is unbounded. Both tables are unioned into one series and the right values are forward-filled, so the
    join costs a sort rather than a pairwise comparison. As in a regular join, null keys never match.

    :param left_id: columns that distinguish left rows with the same key and timestamp, so skewed groups can be split.
    :param tie_break: column that orders right rows with the same timestamp; the highest value takes precedence.
    :param right_sized_by: a table that is cheaper to count than ``right`` and has at least as many rows per key.
    """
    tagged_left = left.withColumns(
        {"_is_left": F.lit(True), "_tie": F.xxhash64(*left_id, on)}
    )
    tagged_right = right.dropna(subset=[*by, on]).select(
        *by,
        on,
        F.lit(False).alias("_is_left"),
        (F.col(tie_break) if tie_break else F.lit(0)).alias("_tie"),
        F.struct(*right_cols).alias("_offered"),
    )
    sized_by = left.select(*by).union(
        (right if right_sized_by is None else right_sized_by).select(*by)
    )
    merged = tagged_left.unionByName(tagged_right, allowMissingColumns=True)
    series = Series.of(
        merged,
        by,
        [on, "_is_left", "_tie"],
        sized_by=sized_by,
        condense=_deduplicate_right_rows,
    )
    forward_filled = series.with_scans(_match=LastBefore(F.col("_offered"))).df
    return forward_filled.where(F.col("_is_left")).select(*left.columns, "_match.*")


def _deduplicate_right_rows(merged: DataFrame) -> DataFrame:
    is_left = F.col("_is_left")
    return merged.where(is_left).unionByName(merged.where(~is_left).distinct())


def _reading_columns() -> list[Column]:
    return [
        F.col("ts").alias("vix_ts"),
        F.col("seq").alias("vix_seq"),
        finite_or_null("vix_close").alias("vix_close"),
    ]


def with_vol_index(df: DataFrame, vol_index: DataFrame) -> DataFrame:
    """Add ``vix_ts``, ``vix_seq`` and ``vix_close`` from the latest volatility index reading as of each row's ``ts``.

    Corrections (same timestamp, higher ``seq``) take precedence, and invalid values do not fall back to older readings.
    The index is counted first: a small one is broadcast to avoid shuffling ``df``, while a large or
    dense one is joined with ``asof_join``.
    """
    bucket_counts = vol_index.groupBy(bucket_start("ts").alias("bucket")).count()
    n_readings, max_bucket_size, first_bucket, last_bucket = bucket_counts.agg(
        F.sum("count"), F.max("count"), F.min("bucket"), F.max("bucket")
    ).first()
    if n_readings:
        lookup_rows = n_readings + (last_bucket - first_bucket) // timedelta(
            minutes=BAR_MINUTES
        )
        if (
            lookup_rows > max_broadcast_rows(df.sparkSession)
            or max_bucket_size > _MAX_READINGS_PER_BUCKET
        ):
            return asof_join(
                df, vol_index, _reading_columns(), left_id=["symbol"], tie_break="seq"
            )

    ts, until = F.col("ts"), F.col("_until")
    is_current = (
        (F.col("_bucket") == F.col("_covers"))
        & (F.col("vix_ts") <= ts)
        & (until.isNull() | (ts < until))
    )
    return (
        df.withColumn("_bucket", F.least(bucket_start("ts"), time_literal(last_bucket)))
        .join(
            F.broadcast(_readings_by_bucket(vol_index, last_bucket)), is_current, "left"
        )
        .drop("_bucket", "_covers", "_until")
    )


def _readings_by_bucket(
    vol_index: DataFrame, last_bucket: datetime | None
) -> DataFrame:
    """Explode each reading of a small index into one row per bucket that its validity interval overlaps."""
    readings = vol_index.select(
        *_reading_columns(), bucket_start("ts").alias("bucket")
    ).coalesce(1)
    sorted_readings = readings.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("reading")
    )
    next_readings = F.slice("reading", 2, F.size("reading")).alias("next")
    buckets = F.sequence(
        "reading.bucket",
        F.coalesce("next.bucket", time_literal(last_bucket)),
        minutes(BAR_MINUTES),
    )
    return sorted_readings.select(
        F.inline(F.arrays_zip("reading", next_readings))
    ).select(
        "reading.vix_ts",
        "reading.vix_seq",
        "reading.vix_close",
        F.col("next.vix_ts").alias("_until"),
        F.explode(buckets).alias("_covers"),
    )
