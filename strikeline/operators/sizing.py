"""Transaction costs, position sizing for a profit goal, and entry, target and stop levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.config import TradeConfig
from strikeline.functions.fees import fee_coefficients, round_trip
from strikeline.functions.numeric import is_positive


def with_trade_levels(
    options: DataFrame, config: TradeConfig = TradeConfig()
) -> DataFrame:
    """Add entry, target and stop prices, each computed from the unrounded ``premium`` and rounded to one decimal."""
    factors = {
        "option_entry": 1.0,
        "option_target": 1.0 + config.target_move,
        "option_stop": 1.0 - config.stop_move,
    }
    return options.withColumns(
        {
            name: F.bround(F.col("premium") * factor, 1)
            for name, factor in factors.items()
        }
    )


def with_trade_costs(
    trades: DataFrame, config: TradeConfig = TradeConfig()
) -> DataFrame:
    """Keep trades with a positive ``premium``, ``lots`` and ``lot_size``, and add their fee breakdown and profit."""
    valid_trades = trades.where(
        is_positive("premium") & (F.col("lots") > 0) & (F.col("lot_size") > 0)
    )
    quantity = F.col("lots").cast("double") * F.col("lot_size")
    cost_cols = {
        name: F.lit(amount)
        for name, amount in round_trip(F.col("premium") * quantity, config).items()
    }
    return valid_trades.withColumns(
        {"qty": F.try_multiply("lots", "lot_size"), **cost_cols}
    )


def size_positions(
    options: DataFrame, config: TradeConfig = TradeConfig()
) -> DataFrame:
    """Add the smallest position that meets the net profit goal, with its capital and P&L; all null if there is none.

    Requires ``premium`` and ``lot_size``. Net profit is linear in capital, so the lot count has a closed-form solution.
    Floating-point error could push an integer quotient either way, so the nearest integer is checked against the goal.
    """
    premium = F.col("premium")
    lot_size = F.col("lot_size")
    fixed_fees, fee_rate = fee_coefficients(config)
    net_margin = config.target_move - fee_rate
    # If the fee rate is at least the target move, more lots never increase profit, so only one lot is tested.
    min_capital = (
        (config.profit_goal + fixed_fees) / net_margin if net_margin > 0 else 0.0
    )

    def compute_pnl(lots: Column) -> dict[str, Column]:
        capital = premium * (lots.cast("double") * lot_size)
        gross = capital * (1.0 + config.target_move) - capital
        fees = capital * fee_rate + fixed_fees
        return {
            "capital_required": capital,
            "gross_profit": gross,
            "total_taxes_fees": fees,
            "net_profit": gross - fees,
        }

    exact_lots = F.try_divide(F.lit(min_capital), premium * lot_size)
    nearest_lots = F.when(
        is_positive(premium * lot_size) & (lot_size > 0),
        F.greatest(F.rint(exact_lots), F.lit(1.0)),
    )
    candidate_lots = F.col("_nearest")
    required_lots = F.col("required_lots")
    meets_goal = (
        F.nanvl(compute_pnl(candidate_lots)["net_profit"], F.lit(None))
        >= config.profit_goal
    )
    lots = F.when(meets_goal, candidate_lots).otherwise(
        candidate_lots + 1 if min_capital > 0 else None
    )
    amounts = {
        name: F.bround(amount, 2) for name, amount in compute_pnl(required_lots).items()
    }
    return (
        options.withColumn("_nearest", nearest_lots)
        .withColumn("_lots", lots)
        .withColumn(
            "required_lots",
            F.when(F.col("_lots") <= config.max_lots, F.col("_lots").cast("long")),
        )
        .withColumns(
            {"required_qty": F.try_multiply(required_lots, lot_size), **amounts}
        )
        .drop("_nearest", "_lots")
    )


def fee_totals(trade_costs: DataFrame) -> DataFrame:
    """Roll up trade costs per desk and day, per day, and overall. ``level`` identifies the aggregation level."""
    amounts = ("buy_turnover", "stt", "gst", "total_fees", "net_profit")
    level = (
        F.when(F.grouping("trade_date") == 1, "all")
        .when(F.grouping("desk_id") == 1, "day")
        .otherwise("desk_day")
    )
    totals = (
        trade_costs.withColumn("trade_date", F.col("ts").cast("date"))
        .rollup("trade_date", "desk_id")
        .agg(
            level.alias("level"),
            F.count("*").alias("n_trades"),
            *(F.sum(amount).alias(amount) for amount in amounts),
            F.try_divide(F.sum("total_fees"), F.sum("gross_profit")).alias("fee_share"),
        )
    )
    return totals.select(
        "level", "trade_date", "desk_id", "n_trades", *amounts, "fee_share"
    )
