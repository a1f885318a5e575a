"""Tests comparing window frames, scans, ranks and as-of joins with pandas, with and without chunking."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from strikeline.cluster import MAX_GROUP_ROWS
from strikeline.operators.asof import asof_join, with_vol_index
from strikeline.operators.frames import lag, lead, rolling
from strikeline.operators.scans import Ewma, LastBefore, PeriodSum, RunningSum
from strikeline.operators.series import Series, with_rank
from tests.support import MARKET_OPEN, to_sorted_pandas, table

whole_and_chunked = pytest.mark.parametrize(
    "limit", [10**9, 40], ids=["whole", "chunked"]
)


def make_skewed_rows(n_rows: int = 900) -> pd.DataFrame:
    """Generate rows ordered by step, with one hot key, a null key and two low-frequency keys."""
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"key": rng.choice(["hot", None, "a", "b"], n_rows, p=[0.7, 0.25, 0.04, 0.01])}
    )
    pdf["step"] = np.arange(n_rows)
    pdf["period"] = pdf["step"] // 170
    pdf["x"] = rng.normal(50, 20, n_rows)
    pdf["rare"] = pdf["x"].where(rng.random(n_rows) < 0.02)
    return pdf


def to_random_order_df(spark, pdf: pd.DataFrame):
    return spark.createDataFrame(pdf.sample(frac=1, random_state=2)).replace(
        float("nan"), None
    )


@whole_and_chunked
def test_frames_and_scans_match_pandas(spark, set_conf, limit):
    set_conf(MAX_GROUP_ROWS, limit)
    pdf, x = make_skewed_rows(), F.col("x")
    series = (
        Series.of(
            to_random_order_df(
                spark, pd.concat([pdf, pdf[:50], pdf[:1].loc[[0] * 500]])
            ),
            ["key"],
            ["step"],
            distinct=True,
        )
        .with_frames(back=lag(x, 7), ahead=lead(x, 3), around=rolling(F.sum(x), -25, 2))
        .with_scans(
            total=RunningSum(x),
            in_period=PeriodSum(x, "period"),
            known=LastBefore(F.col("rare")),
            quick=Ewma(x, 0.99),
            slow=Ewma(x, 0.001, clamped=True),
        )
        .numbered()
    )
    by_key = pdf.fillna({"key": "none"}).groupby("key")
    expected = {
        "back": by_key["x"].shift(7),
        "ahead": by_key["x"].shift(-3),
        "around": by_key["x"].transform(
            lambda s: [s.iloc[max(i - 25, 0) : i + 3].sum() for i in range(len(s))]
        ),
        "total": by_key["x"].cumsum(),
        "in_period": pdf.groupby(["key", "period"], dropna=False)["x"].cumsum(),
        "known": by_key["rare"].transform(lambda s: s.ffill().shift()),
        "quick": by_key["x"].transform(
            lambda s: s.ewm(alpha=0.99, adjust=False).mean()
        ),
        "slow": by_key["x"].transform(
            lambda s: s.ewm(alpha=0.001, adjust=False).mean()
        ),
        "position": by_key.cumcount(),
        "series_rows": by_key["x"].transform("size"),
    }
    actual = to_sorted_pandas(series.df, "step")
    assert list(actual) == [*pdf, *expected]
    for name, values in expected.items():
        np.testing.assert_allclose(actual[name], values, rtol=1e-11, err_msg=name)


@whole_and_chunked
def test_ewma_uses_full_history_and_is_exact_for_constant_input(spark, set_conf, limit):
    set_conf(MAX_GROUP_ROWS, limit * 50)
    n_rows = 9000
    pdf = pd.DataFrame(
        {
            "key": "a",
            "step": range(n_rows),
            "flat": 269.3,
            "spiked": [1e200] + [1.0] * (n_rows - 1),
        }
    )
    series = Series.of(to_random_order_df(spark, pdf), ["key"], ["step"])
    smoothed = series.with_scans(
        flat=Ewma(F.col("flat"), 2 / 13, clamped=True),
        spiked=Ewma(F.col("spiked"), 2 / 76),
    )
    actual = to_sorted_pandas(smoothed.df, "step")
    assert (actual["flat"] == 269.3).all()
    np.testing.assert_allclose(
        actual["spiked"], pdf["spiked"].ewm(span=75, adjust=False).mean(), rtol=1e-11
    )


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(450_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("key"),
        "id",
    )
    running_count_df = (
        Series.of(df, ["key"], ["id"]).with_scans(n=RunningSum(F.lit(1))).df
    )
    hot_key_df = running_count_df.withColumn("task", F.spark_partition_id()).where(
        "key = -1"
    )
    partition_stats = to_sorted_pandas(
        hot_key_df.groupBy("task").agg(
            F.count("*").alias("rows"), F.every(F.expr("n = id / 3 + 1")).alias("right")
        )
    )
    assert partition_stats["right"].all() and partition_stats["rows"].sum() == 150_000
    assert partition_stats["rows"].max() < 120_000


@whole_and_chunked
def test_global_rank_with_many_ties(spark, set_conf, limit):
    set_conf(MAX_GROUP_ROWS, limit)
    pdf = make_skewed_rows()
    ranked_df = with_rank(
        to_random_order_df(spark, pdf),
        "place",
        [F.col("rare").isNull(), -F.col("rare"), F.col("step")],
    )
    actual = to_sorted_pandas(ranked_df, "place")
    assert list(actual["place"]) == list(range(1, len(pdf) + 1))
    assert list(actual["step"]) == list(
        pdf.sort_values(["rare", "step"], ascending=[False, True])["step"]
    )


@whole_and_chunked
def test_asof_join_matches_pandas(spark, set_conf, limit):
    set_conf(MAX_GROUP_ROWS, limit)
    pdf = make_skewed_rows().assign(ts=lambda frame: frame["step"] // 9)
    left = pdf[["key", "ts", "step"]][::2]
    right = pdf[["key", "ts", "step", "x"]][41::2]
    joined_df = asof_join(
        to_random_order_df(spark, left),
        to_random_order_df(spark, right),
        ["x"],
        by=["key"],
        left_id=["step"],
        tie_break="step",
    )
    expected = pd.merge_asof(
        left, right.dropna().drop(columns="step"), on="ts", by="key"
    )
    np.testing.assert_array_equal(
        to_sorted_pandas(joined_df, "step")["x"], expected["x"]
    )


@pytest.mark.parametrize(
    "unit",
    [timedelta(microseconds=1), timedelta(minutes=7), timedelta(days=4000)],
    ids=str,
)
def test_vol_index_join_uses_latest_correction_and_preserves_nulls(spark, unit):
    readings = [(1, 5.0), (2, None), (3, 7.0), (3, 8.0)]
    vol_index = table(
        spark,
        "vol_index",
        [
            (seq, MARKET_OPEN + step * unit, value)
            for seq, (step, value) in enumerate(readings)
        ],
    )
    bars = table(
        spark,
        "bars",
        [("A", MARKET_OPEN + step * unit, *[1.0] * 4, 1) for step in (0, 1, 2, 3, 50)],
    )
    joined_rows = with_vol_index(bars, vol_index).orderBy("ts").collect()
    assert [row.vix_close for row in joined_rows] == [None, 5.0, None, 8.0, 8.0]


def test_empty_vol_index_yields_null_columns(spark):
    bars = table(spark, "bars", [("A", MARKET_OPEN, *[1.0] * 4, 1)])
    [row] = with_vol_index(bars, table(spark, "vol_index", [])).collect()
    assert (row.vix_ts, row.vix_seq, row.vix_close) == (None, None, None)
