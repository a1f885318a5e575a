"""Option pricing, trade cost and position sizing queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import repartition_to_cores
from strikeline.config import RunConfig
from strikeline.operators import pricing, sizing
from strikeline.operators.asof import asof_join
from strikeline.operators.rows import filter_without_pushdown
from strikeline.operators.signals import market_states
from strikeline.operators.universe import with_atm_strike, with_instrument
from strikeline.sources.inputs import read_table, read_tables
from strikeline.sources.schemas import BAR_KEY, PLAN_FIELDS

_FEE_COLUMNS = (
    "brokerage",
    "stt",
    "exchange_fee",
    "regulator_fee",
    "stamp_duty",
    "gst",
    "total_fees",
)


def _read_option_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_to_cores(read_table(spark, data_dir, "option_contracts"))


def _read_trades(spark: SparkSession, data_dir: str, config: RunConfig) -> DataFrame:
    trades, instruments = read_tables(spark, data_dir, "trades", "instruments")
    return with_instrument(trades.distinct(), instruments, config.trade)


def option_premiums(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Return the theoretical premium and pricing basis for each option."""
    priced = pricing.price_options(
        read_table(spark, data_dir, "option_contracts"), config.trade.premium_floor
    )
    return priced.select("contract_id", "basis", "premium")


def implied_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each traded option's implied volatility and its ratio to the assumed volatility."""
    solved = pricing.with_implied_volatility(_read_option_chains(spark, data_dir))
    return solved.select("contract_id", "status", "implied_vol", "vol_ratio")


def exit_spot_levels(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute the spot prices at which each option reaches its target and stop loss."""
    solved = pricing.with_exit_spots(_read_option_chains(spark, data_dir), config.trade)
    return solved.select("contract_id", "premium", "target_spot", "stop_spot")


def contract_trade_plans(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Build a trade plan with entry, target, stop loss and position size for each priced contract."""
    priced = pricing.price_options(
        _read_option_chains(spark, data_dir), config.trade.premium_floor
    )
    valid = filter_without_pushdown(priced, F.col("premium").isNotNull())
    instruments = read_table(spark, data_dir, "instruments")
    sized = sizing.size_positions(
        with_instrument(valid, instruments, config.trade), config.trade
    )
    trade_plans = sizing.with_trade_levels(sized, config.trade)
    return trade_plans.select(
        "contract_id",
        "option_entry",
        "option_target",
        "option_stop",
        "lot_size",
        *PLAN_FIELDS,
    )


def atm_premium_history(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Price the at-the-money call and put for each historical feature row."""
    bars, vol_index, instruments = read_tables(
        spark, data_dir, "bars", "vol_index", "instruments"
    )
    states = market_states(bars, vol_index, config.features).where(
        F.col("sigma").isNotNull()
    )
    priced = pricing.price_call_and_put(
        with_atm_strike(with_instrument(states, instruments, config.trade)),
        config.trade,
    )
    return priced.select(
        *BAR_KEY, "spot", "sigma", "strike", "call_premium", "put_premium"
    )


def buy_limit_screen(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Flag options quoted at or below fair value, based on the underlying's realised volatility."""
    contracts, bars, vol_index = read_tables(
        spark, data_dir, "option_contracts", "bars", "vol_index"
    )
    vol_columns = [F.col("ts").alias("vol_ts"), F.col("sigma").alias("realized_vol")]
    states = market_states(bars, vol_index, config.features)
    quotes = asof_join(
        contracts,
        states,
        vol_columns,
        by=["symbol"],
        left_id=["contract_id"],
        right_sized_by=bars,
    )
    screened = pricing.screen_quotes(quotes, config.trade)
    return screened.select(
        "contract_id", "vol_ts", "realized_vol", "fair_value", "edge", "status"
    )


def trade_costs(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute itemised fees and profit for each proposed trade, assuming it reaches its target."""
    costs = sizing.with_trade_costs(_read_trades(spark, data_dir, config), config.trade)
    return costs.select(
        "trade_id",
        "qty",
        "buy_turnover",
        "sell_turnover",
        *_FEE_COLUMNS,
        "gross_profit",
        "net_profit",
    )


def daily_fee_totals(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Roll up the capital, fees and net profit of proposed trades by desk and day, by day, and overall."""
    return sizing.fee_totals(
        sizing.with_trade_costs(_read_trades(spark, data_dir, config), config.trade)
    )


def position_sizing(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute the minimum number of lots each proposed trade needs to meet the profit target after fees."""
    sized = sizing.size_positions(_read_trades(spark, data_dir, config), config.trade)
    return sized.select("trade_id", "lot_size", *PLAN_FIELDS)
