"""Black-Scholes option pricing, with solvers for implied volatility and implied spot.

Every operator takes rows with ``spot``, ``strike``, ``time_to_expiry`` (years), ``risk_free_rate``,
``sigma`` and ``option_type``. An ``option_type`` of exactly ``CE`` is a call; any other value is a put.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.config import TradeConfig
from strikeline.functions.black_scholes import Option
from strikeline.functions.calls import CALL
from strikeline.functions.numeric import (
    all_of,
    is_false_or_null,
    is_finite,
    is_positive,
)
from strikeline.operators.rows import filter_without_pushdown

# Enough iterations to narrow any bracket to double precision.
_BISECTION_STEPS = 52


def _option_terms() -> Option:
    """Build an ``Option`` from the standard input columns."""
    side = F.when(F.col("option_type") == CALL, 1.0).otherwise(-1.0)
    return Option(
        side,
        *map(F.col, ("spot", "strike", "time_to_expiry", "risk_free_rate", "sigma")),
    )


def with_standard_terms(
    df: DataFrame, config: TradeConfig = TradeConfig()
) -> DataFrame:
    """Add the time to expiry and risk-free rate that the strategy assumes for every option it buys."""
    return df.withColumns(
        {
            "time_to_expiry": F.lit(float(config.years_to_expiry)),
            "risk_free_rate": F.lit(float(config.risk_free_rate)),
        }
    )


def _compute_d1_d2(option: Option) -> Column:
    """Return a struct of ``d1`` and ``d2``, or null where the model is undefined."""
    has_positive_inputs = all_of(
        *map(is_positive, (option.spot, option.strike, option.years, option.sigma))
    )
    d1, d2 = option.distances()
    return F.when(
        has_positive_inputs & is_finite(option.rate),
        F.struct(d1.alias("d1"), d2.alias("d2")),
    )


def _with_model_value(df: DataFrame, name: str, option: Option) -> DataFrame:
    d1_d2_df = df.withColumn("_distances", _compute_d1_d2(option))
    return d1_d2_df.withColumn(
        name, option.value_at(F.col("_distances.d1"), F.col("_distances.d2"))
    ).drop("_distances")


def _quote_columns(
    option: Option, model_value: Column, floor: float
) -> dict[str, Column]:
    """Return expressions for ``premium`` and its ``basis``: ``model``, ``floor``, ``intrinsic`` or ``invalid``.

    An option with non-positive time to expiry or volatility is priced at intrinsic value, with no floor.
    """
    use_intrinsic = all_of(*map(is_finite, option[1:])) & (
        (option.sigma <= 0) | (option.years <= 0)
    )
    payoff = option.side * (option.spot - option.strike)
    intrinsic = F.when(payoff > 0, payoff).otherwise(0.0)
    has_model_value = is_finite(model_value)
    model_basis = F.when(model_value < floor, "floor").otherwise("model")
    return {
        "basis": F.when(use_intrinsic, "intrinsic")
        .when(has_model_value, model_basis)
        .otherwise("invalid"),
        "premium": F.when(use_intrinsic, intrinsic).when(
            has_model_value, F.greatest(model_value, F.lit(floor))
        ),
    }


def price_options(
    contracts: DataFrame, floor: float = TradeConfig.premium_floor
) -> DataFrame:
    """Add each option's ``basis`` and unrounded ``premium``, which is null for invalid terms."""
    option = _option_terms()
    priced = _with_model_value(contracts, "_value", option)
    return priced.withColumns(_quote_columns(option, F.col("_value"), floor)).drop(
        "_value"
    )


def screen_quotes(
    quotes: DataFrame, config: TradeConfig = TradeConfig(), tolerance: float = 1e-9
) -> DataFrame:
    """Check each contract's ``market_premium`` against the buy limit, given its underlying's ``realized_vol``.

    The limit is ``fair_value``: the premium at that volatility and the configured risk-free rate. ``edge`` is fair
    value minus the market premium. ``status`` is ``within_limit`` or ``above_limit``, or names the missing or
    invalid input.
    """
    inputs = {
        "sigma": F.col("realized_vol"),
        "risk_free_rate": F.lit(float(config.risk_free_rate)),
    }
    priced = price_options(
        quotes.withColumns(inputs), config.premium_floor
    ).withColumnRenamed("premium", "fair_value")
    fair_value = F.col("fair_value")
    quote = F.when(is_positive("market_premium"), F.col("market_premium"))
    status = (
        F.when(F.col("realized_vol").isNull(), "no_volatility")
        .when(fair_value.isNull(), "invalid_contract")
        .when(quote.isNull(), "no_quote")
        .when(quote <= fair_value + tolerance, "within_limit")
        .otherwise("above_limit")
    )
    return priced.withColumns({"edge": fair_value - quote, "status": status})


def price_call_and_put(df: DataFrame, config: TradeConfig = TradeConfig()) -> DataFrame:
    """Add ``call_premium`` and ``put_premium`` from ``spot``, ``strike`` and ``sigma``, using the standard terms."""
    call, put = (_option_terms()._replace(side=F.lit(side)) for side in (1.0, -1.0))
    call_value = F.col("_call_value")
    # Put-call parity avoids a second model evaluation, which would make the generated code too large to compile.
    put_value = call_value - put.spot + put.strike * F.exp(-put.rate * put.years)
    premiums = {
        "call_premium": _quote_columns(call, call_value, config.premium_floor)[
            "premium"
        ],
        "put_premium": _quote_columns(put, put_value, config.premium_floor)["premium"],
    }
    priced = _with_model_value(with_standard_terms(df, config), "_call_value", call)
    return priced.withColumns(premiums).drop("_call_value")


def _solve_for(
    field_name: str,
    option: Option,
    target_price: Column,
    low_bound: Column,
    high_bound: Column,
) -> Column:
    """Solve for the value of the option's ``field_name`` at which its model price equals ``target_price``.

    ``low_bound`` and ``high_bound`` are the ends of the bracket that give the lower and higher price, so
    ``low_bound`` may be the larger number. Returns a struct of the ``root`` (null if there is none) and the
    prices at those bounds, ``least`` and ``most``. Column expressions cannot loop in generated code, so the
    bisection runs on Arrow batches in a pandas UDF.
    """

    @F.pandas_udf("root double, least double, most double")
    def bisect(*columns: pd.Series) -> pd.DataFrame:
        target, low, high, *terms = (column.to_numpy(np.float64) for column in columns)
        base_option = Option(*terms)

        def price_at(guess: np.ndarray) -> np.ndarray:
            candidate = base_option._replace(**{field_name: guess})
            return candidate.value_at(*candidate.distances(np), np)

        with np.errstate(all="ignore"):
            min_price = price_at(low)
            max_price = price_at(high)
            for _ in range(_BISECTION_STEPS):
                mid = (low + high) / 2
                is_below_target = price_at(mid) < target
                low, high = np.where(is_below_target, mid, low), np.where(
                    is_below_target, high, mid
                )
            root = np.where(
                (min_price <= target) & (target <= max_price), (low + high) / 2, np.nan
            )
        return pd.DataFrame({"root": root, "least": min_price, "most": max_price})

    return bisect(target_price, low_bound, high_bound, *option)


def with_implied_volatility(
    contracts: DataFrame,
    min_vol: float = 0.01,
    max_vol: float = 5.0,
    tolerance: float = 0.001,
) -> DataFrame:
    """Add the ``implied_vol`` of each ``market_premium``, its ``vol_ratio`` to ``sigma``, and a ``status``.

    A price within ``tolerance`` of the model price at either search bound does not reliably determine
    volatility, and is reported as ``too_low`` or ``too_high``.
    """
    option = _option_terms()
    price = F.col("market_premium")
    is_valid = all_of(
        *map(is_positive, (option.spot, option.strike, option.years, price)),
        is_finite(option.rate),
    )
    status = (
        F.when(is_false_or_null(is_valid & is_finite("_search.least")), "invalid")
        .when(price <= F.col("_search.least") + tolerance, "too_low")
        .when(price >= F.col("_search.most") - tolerance, "too_high")
        .otherwise("solved")
    )
    return (
        contracts.withColumn(
            "_search",
            _solve_for("sigma", option, price, F.lit(min_vol), F.lit(max_vol)),
        )
        .withColumn("status", status)
        .withColumn(
            "implied_vol", F.when(F.col("status") == "solved", F.col("_search.root"))
        )
        .withColumn(
            "vol_ratio",
            F.when(is_positive("sigma"), F.try_divide("implied_vol", "sigma")),
        )
        .drop("_search")
    )


def with_exit_spots(
    contracts: DataFrame, config: TradeConfig = TradeConfig(), max_factor: float = 10.0
) -> DataFrame:
    """Keep options priced at or above the floor, and add ``premium`` and the spots at which it hits target and stop.

    ``target_spot`` and ``stop_spot`` are null if there is no solution within a factor of ``max_factor`` of ``spot``.
    """
    option = _option_terms()
    premium = F.col("premium")
    priced = _with_model_value(contracts, "premium", option)
    bracket_factor = F.pow(max_factor, option.side)
    bracket = option.spot / bracket_factor, option.spot * bracket_factor
    return filter_without_pushdown(
        priced, is_finite(premium) & (premium >= config.premium_floor)
    ).withColumns(
        {
            "target_spot": _solve_for(
                "spot", option, premium * (1.0 + config.target_move), *bracket
            )["root"],
            "stop_spot": _solve_for(
                "spot", option, premium * (1.0 - config.stop_move), *bracket
            )["root"],
        }
    )
