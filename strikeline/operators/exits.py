"""Simulate intraday exits for option signals and compute the resulting profit and capital usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikeline.cluster import checkpoint, join_aggregates
from strikeline.config import TradeConfig
from strikeline.functions.calls import CALL
from strikeline.functions.clock import session_date
from strikeline.functions.fees import round_trip
from strikeline.operators.pricing import price_options, with_standard_terms
from strikeline.operators.scans import PeriodSum, RunningSum
from strikeline.operators.series import Series

# A session's bars are searched in pages of 2 ** _PAGE_BITS. Long sessions add parent pages with the same fan-out.
_PAGE_BITS = 4

# Signals that share this key hold the same option, regardless of desk.
_POSITION_KEY = ["symbol", "ts", "option_type"]
_CONTRACT_COLUMNS = [*_POSITION_KEY, "strike", "sigma"]

# Signal columns required to simulate an exit.
OPEN_POSITION_COLUMNS = (*_CONTRACT_COLUMNS, "premium", "required_qty")


def _reprice_positions(rows: DataFrame, config: TradeConfig) -> DataFrame:
    """Add the option's ``premium`` at the row's ``spot`` and the resulting exit ``trigger``, if any."""
    premium = F.col("premium")
    entry_premium = F.col("paid")
    trigger = F.when(premium >= entry_premium * (1.0 + config.target_move), "target")
    trigger = trigger.when(premium <= entry_premium * (1.0 - config.stop_move), "stop")
    return price_options(
        with_standard_terms(rows, config), config.premium_floor
    ).withColumn("trigger", trigger)


def _find_candidate_pages(
    positions: DataFrame, closes: DataFrame, config: TradeConfig
) -> DataFrame:
    """Return up to two rows per position: the ``page`` of its next bar and the first later page with an exit.

    The search runs top-down from the whole session, so the cost per position is logarithmic in its bar count.
    """
    [last_page] = closes.agg(F.max("page")).first()
    candidates = positions.withColumn("page", F.lit(0))
    for shift in reversed(range(0, (last_page or 1).bit_length(), _PAGE_BITS)):
        candidates = _refine_candidate_pages(
            candidates, closes.withColumn("page", F.shiftright("page", shift)), config
        )
    return candidates


def _refine_candidate_pages(
    candidates: DataFrame, closes: DataFrame, config: TradeConfig
) -> DataFrame:
    """Narrow each position's candidate pages to at most two child pages, as numbered in ``closes``.

    The premium is monotonic in the spot, so a page triggers an exit if and only if its min or max close does.
    """
    page_stats = closes.groupBy("symbol", "session", "page").agg(
        F.min("exit_ts").alias("first_ts"),
        F.max("exit_ts").alias("last_ts"),
        F.array(F.min("spot"), F.max("spot")).alias("extremes"),
        F.shiftright("page", _PAGE_BITS).alias("within"),
    )
    child_pages = candidates.withColumnRenamed("page", "within").join(
        page_stats, ["symbol", "session", "within"]
    )
    repriced = _reprice_positions(
        child_pages.where(F.col("last_ts") > F.col("ts")).withColumn(
            "spot", F.explode("extremes")
        ),
        config,
    )
    triggers_exit = F.col("trigger").isNotNull() & (F.col("first_ts") > F.col("ts"))
    exit_page = F.coalesce(F.min(F.when(triggers_exit, F.col("page"))), F.max("page"))
    candidate_pages = F.array_distinct(F.array(F.min("page"), exit_page)).alias("page")
    return (
        repriced.groupBy(*candidates.drop("page").columns)
        .agg(candidate_pages)
        .withColumn("page", F.explode("page"))
    )


def with_exit(
    signals: DataFrame, bars: Series, config: TradeConfig = TradeConfig()
) -> DataFrame:
    """Add ``outcome``, ``exit_ts``, ``exit_premium`` and ``bars_held`` to unrounded signals.

    The outcome is ``target``, ``stop``, ``session_end``, or ``no_bars`` for a signal on a session's last
    bar. Each distinct option is evaluated once and joined to at most two pages of bars instead of all later bars.
    """
    signals = checkpoint(signals)
    positions = signals.select(
        *_CONTRACT_COLUMNS,
        session_date().alias("session"),
        F.col("premium").alias("paid"),
    ).distinct()
    bar_number = F.col("number")
    closes = bars.with_scans(number=PeriodSum(F.lit(1), "session")).select(
        "symbol",
        "session",
        F.shiftright(bar_number, _PAGE_BITS).alias("page"),
        bar_number,
        F.col("ts").alias("exit_ts"),
        F.col("close").alias("spot"),
    )
    closes = checkpoint(closes.join(positions, ["symbol", "session"], "left_semi"))

    candidate_bars = _find_candidate_pages(positions, closes, config).join(
        closes, ["symbol", "session", "page"]
    )
    trigger_bar_number = F.when(F.col("trigger").isNotNull(), bar_number)

    def value_at_exit(column: str) -> Column:
        return F.coalesce(
            F.min_by(column, trigger_bar_number), F.max_by(column, bar_number)
        )

    exits = _reprice_positions(
        candidate_bars.where(F.col("exit_ts") > F.col("ts")), config
    ).groupBy(*_POSITION_KEY)
    reached_target = F.min_by(F.col("trigger") == "target", trigger_bar_number)
    exits = exits.agg(
        F.when(reached_target, "target")
        .when(~reached_target, "stop")
        .otherwise("session_end")
        .alias("outcome"),
        value_at_exit("exit_ts").alias("exit_ts"),
        value_at_exit("premium").alias("exit_premium"),
        (value_at_exit("number") - F.min(bar_number) + 1)
        .cast("int")
        .alias("bars_held"),
    )
    return join_aggregates(signals, exits, _POSITION_KEY, "left").fillna(
        {"outcome": "no_bars", "bars_held": 0}
    )


def realized_totals(
    closed_positions: DataFrame,
    keys: Sequence[Column | str],
    config: TradeConfig = TradeConfig(),
) -> DataFrame:
    """Aggregate the trades from ``with_exit``, each bought in its planned quantity and sold at its exit premium.

    Signals on a session's last bar cannot be closed and are excluded.
    """
    quantity = F.col("required_qty")
    line_items = round_trip(
        F.col("premium") * quantity, config, sold=F.col("exit_premium") * quantity
    )
    trades = closed_positions.where(F.col("outcome") != "no_bars").groupBy(*keys)
    return trades.agg(
        F.count("*").alias("n_trades"),
        F.count_if(F.col("outcome") == "target").alias("n_targets"),
        F.count_if(F.col("outcome") == "stop").alias("n_stops"),
        *(
            F.sum(line_items[name]).alias(name)
            for name in ("buy_turnover", "total_fees", "net_profit")
        ),
    )


def profit_curve(
    closed_positions: DataFrame, config: TradeConfig = TradeConfig()
) -> DataFrame:
    """Return realised totals, ``cumulative_profit`` and ``drawdown`` from the running peak per desk and session."""
    daily_totals = realized_totals(
        closed_positions, ["desk_id", session_date().alias("session")], config
    )
    # Each desk has one row per session here, so partition size is bounded by the number of trading days.
    running_window = Window.partitionBy("desk_id").orderBy("session")
    peak = F.greatest(F.max("cumulative_profit").over(running_window), F.lit(0.0))
    cumulative = daily_totals.withColumn(
        "cumulative_profit", F.sum("net_profit").over(running_window)
    )
    return cumulative.withColumn("drawdown", peak - F.col("cumulative_profit"))


def capital_in_use(closed_positions: DataFrame) -> DataFrame:
    """Return each desk's open position counts and capital in use at every entry or exit timestamp.

    A trade is open over ``[ts, exit_ts)``. Trades are converted to deltas, which are summed per timestamp before
    computing running totals. Amounts use decimals, so the balance is exactly zero once the last trade closes.
    """
    trades = closed_positions.where(F.col("outcome") != "no_bars")
    events = F.stack(F.lit(2), "ts", F.lit(1), "exit_ts", F.lit(-1)).alias(
        "moment", "sign"
    )
    sign = F.col("sign")
    capital_delta = (F.col("premium") * F.col("required_qty") * sign).cast(
        "decimal(38,9)"
    )
    symbol_deltas = trades.select("*", events).groupBy(
        "desk_id", "symbol", F.col("moment").alias("ts")
    )
    symbol_deltas = symbol_deltas.agg(
        F.count_if(sign > 0).alias("n_opened"),
        F.count_if(sign < 0).alias("n_closed"),
        F.sum(sign).alias("n_open"),
        F.sum(capital_delta).alias("capital_in_use"),
        F.sum(F.when(F.col("option_type") == CALL, capital_delta).otherwise(0)).alias(
            "bullish_capital"
        ),
    )
    symbol_deltas = checkpoint(symbol_deltas)
    holdings = (
        Series.of(symbol_deltas, ["desk_id", "symbol"])
        .with_scans(held=RunningSum(F.col("n_open")))
        .df
    )
    symbol_count_delta = (F.col("held") > 0).cast("int") - (
        F.col("held") > F.col("n_open")
    ).cast("int")

    amount_columns = ("capital_in_use", "bullish_capital")
    cumulative_columns = ("n_open", "n_symbols", *amount_columns)
    desk_deltas = holdings.withColumn("n_symbols", symbol_count_delta).groupBy(
        "desk_id", "ts"
    )
    desk_deltas = desk_deltas.agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_opened", "n_closed", *cumulative_columns)
        )
    )
    totals = Series.of(desk_deltas, ["desk_id"], sized_by=symbol_deltas)
    totals = totals.with_scans(
        **{f"total_{name}": RunningSum(F.col(name)) for name in cumulative_columns}
    )
    output_columns = [
        F.col(f"total_{name}")
        .cast("double" if name in amount_columns else "long")
        .alias(name)
        for name in cumulative_columns
    ]
    return totals.select("desk_id", "ts", "n_opened", "n_closed", *output_columns)
