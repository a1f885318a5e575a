"""The trading universe: instrument names, lot sizes and strike steps.

Joins with ``instruments`` use no join hint. Spark broadcasts the table if it is below the session's broadcast
threshold, and otherwise uses a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikeline.config import TradeConfig
from strikeline.functions.calls import CALL, PUT, by_direction
from strikeline.functions.clock import session_date
from strikeline.functions.labels import display_ticker
from strikeline.operators.bars import is_valid_bar

# Equity strike steps as (exclusive lower bound on spot, step), and the fallback step below the last tier.
STRIKE_TIERS = ((2000, 100), (1000, 50))
SMALLEST_STRIKE_STEP = 10


def with_instrument(
    df: DataFrame, instruments: DataFrame, config: TradeConfig = TradeConfig()
) -> DataFrame:
    """Add ``ticker``, ``lot_size``, ``universe_order`` and ``strike_step``; the last two may be null.

    Unmatched symbols are kept with default values. An existing ``lot_size`` takes precedence over the instrument's.
    """
    lot_columns = (
        ["lot_size", "_listed_lot"] if "lot_size" in df.columns else ["_listed_lot"]
    )
    return (
        df.join(
            instruments.withColumnRenamed("lot_size", "_listed_lot"), "symbol", "left"
        )
        .withColumns(
            {
                "ticker": display_ticker(),
                "lot_size": F.coalesce(*lot_columns, F.lit(config.default_lot_size)),
            }
        )
        .drop("_listed_lot", "display_name")
    )


def with_atm_strike(df: DataFrame) -> DataFrame:
    """Resolve ``strike_step`` and add ``strike``: ``spot`` rounded half to even to a multiple of that step."""
    step = F.when(F.col("strike_step") > 0, F.col("strike_step"))
    for spot_threshold, tier_step in STRIKE_TIERS:
        step = step.when(F.col("spot") > spot_threshold, tier_step)
    step = step.otherwise(SMALLEST_STRIKE_STEP)
    return df.withColumns(
        {
            "strike_step": step,
            "strike": (F.rint(F.col("spot") / step) * step).try_cast("long"),
        }
    )


def with_contract(
    calls: DataFrame, instruments: DataFrame, config: TradeConfig = TradeConfig()
) -> DataFrame:
    """Add the at-the-money option for ``symbol``, ``spot`` and ``direction``: a call if bullish, a put if bearish."""
    option_type = by_direction(CALL, PUT)
    contract = F.concat(F.col("strike").cast("string"), F.lit(" "), option_type)
    with_strike = with_atm_strike(with_instrument(calls, instruments, config))
    return with_strike.withColumns({"option_type": option_type, "contract": contract})


def symbols_by_ticker(instruments: DataFrame) -> DataFrame:
    """Map each published ``ticker`` to its symbol, taking the minimum symbol if several share a ticker."""
    return instruments.groupBy(display_ticker().alias("ticker")).agg(
        F.min("symbol").alias("symbol")
    )


def compute_history_coverage(
    instruments: DataFrame,
    bars: DataFrame,
    vol_index: DataFrame,
    config: TradeConfig = TradeConfig(),
) -> DataFrame:
    """Report history coverage and a ``runnable`` flag for every symbol in ``instruments`` or ``bars``."""
    counts_by_ts = bars.groupBy(
        "symbol", F.when(is_valid_bar(), F.col("ts")).alias("valid_ts")
    ).count()
    history_stats = counts_by_ts.groupBy("symbol").agg(
        F.sum("count").alias("n_rows"),
        F.count("valid_ts").alias("n_valid"),
        F.count_distinct(session_date("valid_ts")).alias("n_sessions"),
        F.min("valid_ts").alias("first_ts"),
        F.max("valid_ts").alias("last_ts"),
    )
    count_columns = ["n_rows", "n_valid", "n_sessions"]
    is_listed = F.col("universe_order").isNotNull()
    joined = instruments.join(history_stats, "symbol", "full").fillna(0, count_columns)
    return joined.select(
        "symbol",
        is_listed.alias("listed"),
        display_ticker().alias("ticker"),
        F.coalesce("lot_size", F.lit(config.default_lot_size)).alias("lot_size"),
        *count_columns,
        "first_ts",
        "last_ts",
        (is_listed & (F.col("n_valid") > 0) & F.lit(not vol_index.isEmpty())).alias(
            "runnable"
        ),
    )
