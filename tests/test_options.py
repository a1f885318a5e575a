"""Tests that check pricing against textbook values, solvers by repricing, and position sizing by brute force."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strikeline.config import FeeSchedule, TradeConfig
from strikeline.functions.black_scholes import Option, normal_cdf
from strikeline.functions.fees import round_trip
from strikeline.operators.pricing import price_options
from strikeline.operators.sizing import size_positions, with_trade_levels
from strikeline.plans import options
from strikeline.sources.schemas import PLAN_FIELDS
from tests.support import MARKET_OPEN, black_scholes, read_input, table


def all_positive_finite(*values) -> bool:
    return all(value is not None and 0 < value < math.inf for value in values)


def is_finite_value(value) -> bool:
    return value is not None and math.isfinite(value)


def price_contract(contract: dict, **overrides: float) -> float:
    terms = contract | overrides
    names = (
        "option_type",
        "spot",
        "strike",
        "time_to_expiry",
        "risk_free_rate",
        "sigma",
    )
    return black_scholes(*(terms[name] for name in names))


def test_normal_cdf_in_spark_and_numpy_matches_error_function(spark):
    points = np.concatenate(
        [np.linspace(-12, 12, 481), [-math.inf, -1e300, 1e300, math.inf]]
    )
    expected = [math.erfc(-x / math.sqrt(2)) / 2 for x in points]
    spark_rows = (
        spark.createDataFrame([(float(x),) for x in points], ["x"])
        .select(normal_cdf(F.col("x")))
        .collect()
    )
    np.testing.assert_allclose(
        [row[0] for row in spark_rows], expected, rtol=0, atol=2e-15
    )
    np.testing.assert_allclose(normal_cdf(points, np), expected, rtol=0, atol=2e-15)


@given(
    *(
        st.floats(*bounds)
        for bounds in [(1, 5e4), (1, 5e4), (1e-4, 3), (-0.05, 0.2), (1e-3, 5)]
    )
)
def test_put_call_parity(spot, strike, years, rate, sigma):
    option_pair = Option(np.array([1.0, -1.0]), spot, strike, years, rate, sigma)
    call, put = option_pair.value_at(*option_pair.distances(np), np)
    assert call - put == pytest.approx(
        spot - strike * math.exp(-rate * years), abs=1e-9
    )


def test_textbook_premiums_floor_and_intrinsic_value(spark):
    cases = [
        ((100, 100, 1, 0.05, 0.2, "CE"), "model", 10.450584),
        ((100, 100, 1, 0.05, 0.2, "PE"), "model", 5.573526),
        ((100, 100, 1, 0.05, 0.2, "ce"), "model", 5.573526),
        ((42, 40, 0.5, 0.1, 0.2, "CE"), "model", 4.759422),
        ((42, 40, 0.5, 0.1, 0.2, "PE"), "floor", 2.0),
        ((101, 100, 1, 0.05, 0.0, "CE"), "intrinsic", 1.0),
        ((101, 100, 0, 0.05, 0.2, "PE"), "intrinsic", 0.0),
        ((5, 0, 1, 0.05, 0.2, "CE"), "invalid", None),
    ]
    contracts = table(
        spark,
        "option_contracts",
        [(i, "A", MARKET_OPEN, *case[0], None) for i, case in enumerate(cases)],
    )
    priced = price_options(contracts).orderBy("contract_id").collect()
    assert [(row.basis, row.premium and round(row.premium, 6)) for row in priced] == [
        case[1:] for case in cases
    ]


def test_implied_volatility_reproduces_market_premium(spark, awkward_dir):
    results_by_id = {
        row.contract_id: row
        for row in options.implied_volatility(spark, awkward_dir).collect()
    }
    contracts = read_input(awkward_dir, "option_contracts").to_pylist()
    assert len(results_by_id) == len(contracts)
    for contract in contracts:
        row, price = results_by_id[contract["contract_id"]], contract["market_premium"]
        has_valid_terms = all_positive_finite(
            price, contract["spot"], contract["strike"], contract["time_to_expiry"]
        )
        if not (has_valid_terms and is_finite_value(contract["risk_free_rate"])):
            assert row[1:] == ("invalid", None, None)
        elif price <= price_contract(contract, sigma=0.01) + 0.001:
            assert row[1:] == ("too_low", None, None)
        elif price >= price_contract(contract, sigma=5.0) - 0.001:
            assert row[1:] == ("too_high", None, None)
        else:
            assert row.status == "solved"
            assert price_contract(contract, sigma=row.implied_vol) == pytest.approx(
                price, abs=1e-9
            )
            assert row.vol_ratio == (
                row.implied_vol / contract["sigma"]
                if all_positive_finite(contract["sigma"])
                else None
            )
    assert {row.status for row in results_by_id.values()} == {
        "invalid",
        "too_low",
        "too_high",
        "solved",
    }


def test_exit_spots_reprice_to_target_and_stop(spark, awkward_dir):
    levels_by_id = {
        row.contract_id: row
        for row in options.exit_spot_levels(spark, awkward_dir).collect()
    }
    assert any(row.target_spot is None for row in levels_by_id.values())
    for contract in read_input(awkward_dir, "option_contracts").to_pylist():
        has_valid_terms = all_positive_finite(
            *(contract[name] for name in ("spot", "strike", "time_to_expiry", "sigma"))
        )
        if not (
            has_valid_terms
            and is_finite_value(contract["risk_free_rate"])
            and price_contract(contract) >= 2
        ):
            continue
        row = levels_by_id.pop(contract["contract_id"])
        assert row.premium == pytest.approx(price_contract(contract), abs=1e-9)
        min_premium, max_premium = sorted(
            price_contract(contract, spot=contract["spot"] * factor)
            for factor in (0.1, 10)
        )
        for spot, exit_premium in (
            (row.target_spot, 1.10 * row.premium),
            (row.stop_spot, 0.85 * row.premium),
        ):
            assert (spot is not None) == (min_premium <= exit_premium <= max_premium)
            assert spot is None or price_contract(contract, spot=spot) == pytest.approx(
                exit_premium, abs=1e-8
            )
    assert not levels_by_id


def test_known_trade_tickets(spark):
    tickets = [
        (2.0, 550, (2.0, 2.2, 1.7, 20, 11000, 22000.0, 2200.0, 103.31, 2096.69)),
        (2.0, 250, (2.0, 2.2, 1.7, 43, 10750, 21500.0, 2150.0, 102.04, 2047.96)),
        (8.74114, 1500, (8.7, 9.6, 7.4, 2, 3000, 26223.42, 2622.34, 114.08, 2508.26)),
        (2.0, 700, (2.0, 2.2, 1.7, 16, 11200, 22400.0, 2240.0, 104.33, 2135.67)),
        (2.0, 1600, (2.0, 2.2, 1.7, 7, 11200, 22400.0, 2240.0, 104.33, 2135.67)),
        (2.0, 15, (2.0, 2.2, 1.7, *[None] * 6)),
    ]
    sized_df = with_trade_levels(
        size_positions(
            spark.createDataFrame([row[:2] for row in tickets], ["premium", "lot_size"])
        )
    )
    actual = sized_df.select(
        "option_entry", "option_target", "option_stop", *PLAN_FIELDS
    ).collect()
    assert [tuple(row) for row in actual] == [row[2] for row in tickets]


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"target_move": 0.25, "profit_goal": 500.0, "max_lots": 40},
        {"target_move": 0.001},
        {"target_move": 0.001, "profit_goal": -50.0},
        {"profit_goal": -100.0},
        {"target_move": 0.5, "fees": FeeSchedule(0, 0, 0, 0, 0, 0)},
    ],
    ids=[
        "standard",
        "wider_target",
        "fees_eat_the_move",
        "bounded_loss",
        "any_size_will_do",
        "exact_ties",
    ],
)
def test_position_sizing_matches_brute_force_search(spark, changes):
    config = replace(TradeConfig(), **changes)
    premiums = [
        2.81,
        2.805,
        2.8,
        0.5,
        4.0,
        8.0,
        1e5,
        *np.random.default_rng(5).lognormal(2, 2, 60).tolist(),
    ]
    trades = spark.createDataFrame(
        [(premium, lot_size) for premium in premiums for lot_size in (1, 15, 250)],
        ["premium", "lot_size"],
    )
    lot_counts = np.arange(1, config.max_lots + 1)
    for row in size_positions(trades, config).collect():
        feasible_counts = lot_counts[
            round_trip(row.premium * (lot_counts * row.lot_size), config)["net_profit"]
            >= config.profit_goal
        ]
        assert row.required_lots == (
            feasible_counts[0] if len(feasible_counts) else None
        )
