"""Tests comparing approximate aggregates and iterative fits with exact computations."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from strikeline.operators.forecast_quality import fit_recalibration
from strikeline.operators.ticks import feed_breadth
from strikeline.plans import features, market_data
from strikeline.plans.sql import load_sql
from tests.support import to_sorted_pandas, run_sql


def assert_near_quantile(estimate: float, values: np.ndarray, quantile: float) -> None:
    nearest = values[np.abs(values - estimate).argmin()]
    assert estimate == pytest.approx(nearest, rel=1e-9, abs=1e-9)
    assert (values < nearest - 1e-9).mean() <= quantile + 0.001
    assert (values <= nearest + 1e-9).mean() >= quantile - 0.001


def test_delay_quantiles(spark, awkward_dir):
    delays_sql = "SELECT DISTINCT seq, symbol, epoch_us(received_at) - epoch_us(ts) AS delay FROM ticks"
    exact = {
        symbol: delays.to_numpy()
        for symbol, delays in to_sorted_pandas(
            run_sql(awkward_dir, delays_sql)
        ).groupby("symbol")["delay"]
    }
    rows = market_data.tick_delay_quantiles(spark, awkward_dir).collect()
    assert sorted(row.symbol for row in rows) == sorted(exact)
    for row in rows:
        assert (row.n_ticks, row.max_delay) == (
            len(exact[row.symbol]),
            exact[row.symbol].max(),
        )
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(estimate, exact[row.symbol], quantile)


def test_active_symbol_counts(spark, awkward_dir):
    ticks = to_sorted_pandas(run_sql(awkward_dir, load_sql("valid_ticks")))
    counts = to_sorted_pandas(
        market_data.active_symbol_counts(spark, awkward_dir), "ts"
    )
    for grain, freq in {"5min": "5min", "hour": "h", "day": "D"}.items():
        exact = ticks.groupby(ticks["ts"].dt.floor(freq))["symbol"].agg(
            ["size", "nunique"]
        )
        actual = counts[counts["grain"] == grain]
        assert list(actual["ts"]) == list(exact.index) and list(
            actual["n_ticks"]
        ) == list(exact["size"])
        np.testing.assert_allclose(actual["n_symbols"], exact["nunique"], rtol=0.05)


def test_approx_symbol_count_at_high_cardinality(spark):
    ticks = spark.range(300_000).selectExpr(
        "id AS seq",
        "string(id % 100000) AS symbol",
        "timestamp_ntz'2025-11-03' AS ts",
        "1d AS price",
        "1L AS size",
    )
    assert [row.n_symbols for row in feed_breadth(ticks).collect()] == pytest.approx(
        [100_000] * 3, rel=0.02
    )


def assert_optimal(fits: pd.DataFrame, labeled_scores: pd.DataFrame) -> None:
    """Assert each fit is optimal. The objective is 1-strongly convex, so the gradient norm bounds the distance to the optimum."""
    assert sorted(fits["desk_id"]) == sorted(set(labeled_scores["desk_id"]))
    for fit in fits.itertuples():
        desk_scores = labeled_scores[labeled_scores["desk_id"] == fit.desk_id]
        prob_up = desk_scores["prob_up"].clip(0.01, 0.99)
        x = np.log(prob_up / (1 - prob_up))
        z = fit.intercept + fit.slope * x
        residuals = 1 / (1 + np.exp(-z)) - desk_scores["target"]
        assert (
            np.hypot(residuals.sum() + fit.intercept, (residuals * x).sum() + fit.slope)
            < 1e-5
        )
        assert fit.log_loss == pytest.approx(
            (np.logaddexp(0, z) - desk_scores["target"] * z).mean(), abs=1e-7
        )
        assert fit.n_scores == len(desk_scores)


def test_recalibration_of_degenerate_desks(spark):
    forecasts_by_desk = {
        1: [(0.7, 1)],
        2: [(0.5, 0)] * 300,
        3: [(0.501, 1), (0.499, 0), (1.0, 1), (0.0, 0)] * 500,
        4: [(1.0, 0)] * 900 + [(0.98, 1)] * 900 + [(0.0, 0)],
    }
    rows = [
        (desk_id, *forecast)
        for desk_id, forecasts in forecasts_by_desk.items()
        for forecast in forecasts
    ]
    labeled_scores = pd.DataFrame(rows, columns=["desk_id", "prob_up", "target"])
    assert_optimal(
        to_sorted_pandas(fit_recalibration(spark.createDataFrame(labeled_scores))),
        labeled_scores,
    )
