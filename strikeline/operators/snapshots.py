"""Operators on published snapshots: flattened signals, dashboard cards, diffs, audits and outcomes.

The operators take the result of ``parse_snapshots``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.cluster import checkpoint, join_aggregates
from strikeline.config import FeatureConfig, TradeConfig
from strikeline.functions.calls import BEARISH, BULLISH, CALL, PUT, by_direction
from strikeline.functions.clock import parse_run_stamp
from strikeline.functions.fees import round_trip
from strikeline.functions.labels import format_number, format_rupees
from strikeline.functions.numeric import all_of, log_ratio
from strikeline.operators.asof import asof_join
from strikeline.operators.bars import bar_series
from strikeline.operators.frames import lead
from strikeline.operators.rows import latest_per_key
from strikeline.operators.series import Series, with_rank
from strikeline.operators.universe import symbols_by_ticker
from strikeline.sources.documents import parse_documents, signal_count
from strikeline.sources.schemas import SIGNAL_COLUMNS, SIGNAL_FIELDS

# Maximum combined rounding error of three amounts, each rounded to the nearest paisa.
_PRICE_TOLERANCE = 0.015


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse snapshots and deduplicate by snapshot and desk. Parsing first avoids shuffling the large raw text."""
    return parse_documents(snapshots).dropDuplicates(["snapshot_id", "desk_id"])


def dashboard_state() -> Column:
    """Return the dashboard state of a parsed document: ``error``, ``empty`` or ``signal``."""
    return (
        F.when(F.col("meta").isNull(), "error")
        .when(signal_count() == 0, "empty")
        .otherwise("signal")
    )


def find_unreadable_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the snapshots a dashboard cannot display, each with its ``problem`` and length in characters."""
    diagnostic_columns = {
        "n_chars": F.length("body"),
        "opening": F.regexp_extract("body", r"\S", 0),
    }
    problem = (
        F.when(F.coalesce("opening", F.lit("")) == "", "no_body")
        .when(F.col("opening") != "{", "not_an_object")
        .when(~F.col("complete"), "malformed")
        .otherwise("no_meta")
    )
    unreadable = parse_documents(snapshots.withColumns(diagnostic_columns)).where(
        F.col("meta").isNull()
    )
    return unreadable.select(
        "snapshot_id", "desk_id", problem.alias("problem"), "n_chars"
    ).distinct()


def _explode_signals(
    documents: DataFrame, signals: Column, keep_empty: bool = False
) -> DataFrame:
    explode = F.posexplode_outer if keep_empty else F.posexplode
    passthrough_columns = [
        column
        for column in documents.columns
        if column not in ("complete", "meta", "signals")
    ]
    return documents.select(
        *passthrough_columns, explode(signals).alias("_index", "_signal")
    ).select(
        *passthrough_columns,
        (F.col("_index") + 1).alias("position"),
        *(f"_signal.{name}" for name in SIGNAL_FIELDS),
        "_signal.execution_plan.*",
    )


def flatten(documents: DataFrame) -> DataFrame:
    """Flatten documents to one row per signal, with its 1-based ``position`` and the document's ``run_ts``."""
    return _explode_signals(
        documents.withColumn("run_ts", parse_run_stamp("meta.timestamp_ist")),
        F.col("signals"),
    )


def build_dashboard_cards(documents: DataFrame, instruments: DataFrame) -> DataFrame:
    """Build one dashboard card per signal. An empty or unreadable document yields a single card numbered 0."""
    with_state = documents.withColumns(
        {"state": dashboard_state(), "last_sync": F.col("meta.timestamp_ist")}
    )
    is_signal = F.col("state") == "signal"
    cards = _explode_signals(
        with_state, F.when(is_signal, F.col("signals")), keep_empty=True
    )
    index_names = (
        instruments.select(F.col("display_name").alias("index_name"))
        .dropna()
        .distinct()
    )

    def concat_as_string(*parts: Column | str) -> Column:
        return F.concat(*(F.lit(part).cast("string") for part in parts))

    return cards.join(
        index_names, F.col("ticker") == F.col("index_name"), "left"
    ).select(
        "snapshot_id",
        F.coalesce("position", F.lit(0)).alias("card"),
        "desk_id",
        "state",
        "last_sync",
        "ticker",
        F.when(is_signal, F.col("index_name").isNotNull()).alias("is_index"),
        concat_as_string(
            F.col("direction"), " (", format_number(F.col("confidence")), "%)"
        ).alias("direction_label"),
        "contract",
        concat_as_string(
            F.col("required_lots"), " Lots (", F.col("required_qty"), " Qty)"
        ).alias("allocation_label"),
        format_rupees(F.col("capital_required")).alias("capital_text"),
        format_rupees(F.col("total_taxes_fees")).alias("fees_text"),
        format_rupees(F.col("net_profit")).alias("net_text"),
        "option_entry",
        "option_target",
        "option_stop",
    )


def diff_snapshots(
    documents: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Return the tickers ``added``, ``removed``, ``flipped`` or ``rolled`` since each desk's previous snapshot.

    Each signal is emitted twice: as the new value in its own snapshot's diff and as the old value in the next.
    """
    snapshots = documents.where("complete").select(
        "desk_id",
        "snapshot_id",
        "signals.ticker",
        "signals.direction",
        "signals.contract",
    )
    with_next_id = Series.of(
        snapshots, ["desk_id"], ["snapshot_id"], sized_by=sized_by
    ).with_frames(next_id=lead("snapshot_id"))
    exploded_signals = F.posexplode(
        F.arrays_zip("ticker", "direction", "contract")
    ).alias("position", "signal")
    comparison_rows = (
        with_next_id.select(
            "desk_id",
            F.array("snapshot_id", "next_id").alias("compared_in"),
            exploded_signals,
        )
        .select(
            "*",
            "signal.ticker",
            F.posexplode("compared_in").alias("age", "snapshot_id"),
        )
        .dropna(subset=["ticker", "snapshot_id"])
    )
    new, old = F.col("new"), F.col("old")
    signal_pairs = comparison_rows.groupBy("desk_id", "snapshot_id", "ticker").agg(
        F.min_by("signal", F.when(F.col("age") == 0, F.col("position"))).alias("new"),
        F.min_by("signal", F.when(F.col("age") == 1, F.col("position"))).alias("old"),
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["direction"].eqNullSafe(new["direction"]), "flipped")
        .when(~old["contract"].eqNullSafe(new["contract"]), "rolled")
    )
    return signal_pairs.select(
        "snapshot_id",
        "ticker",
        "desk_id",
        change_type.alias("change"),
        old["direction"].alias("old_direction"),
        new["direction"].alias("new_direction"),
        old["contract"].alias("old_contract"),
        new["contract"].alias("new_contract"),
    ).where(F.col("change").isNotNull())


def audit_signals(
    documents: DataFrame, config: TradeConfig = TradeConfig()
) -> DataFrame:
    """Validate published signals against the strategy, returning one row per signal and violated ``rule``."""
    array_columns = {
        "_tickers": F.col("signals.ticker"),
        "_confidences": F.col("signals.confidence"),
    }
    position = F.col("position")
    confidence = F.col("confidence")
    net_profit = F.col("net_profit")
    fees = F.col("total_taxes_fees")
    expected_fees = round_trip(F.col("capital_required"), config)["total_fees"]
    violations = {
        "missing_field": ~all_of(*(F.col(name).isNotNull() for name in SIGNAL_COLUMNS)),
        "noise_band": confidence
        < round(100 * min(config.bullish_at, 1 - config.bearish_at), 1),
        "wrong_side": ~F.endswith("contract", by_direction(f" {CALL}", f" {PUT}")),
        "quantity": F.col("required_qty")
        != F.col("required_lots").cast("decimal(19,0)") * F.col("lot_size"),
        "fees": F.abs(fees - expected_fees) > _PRICE_TOLERANCE,
        "net": F.abs(net_profit - (F.col("gross_profit") - fees)) > _PRICE_TOLERANCE,
        "under_target": net_profit < config.profit_goal,
        "order": confidence > F.get("_confidences", position - 2),
        "repeated_ticker": F.array_position("_tickers", F.col("ticker")) < position,
    }
    rule = F.explode(
        F.array(*(F.when(condition, name) for name, condition in violations.items()))
    ).alias("rule")
    results = flatten(documents.withColumns(array_columns)).select(
        "snapshot_id", "position", rule, "desk_id", "ticker"
    )
    return results.where(F.col("rule").isNotNull())


def market_ranking(documents: DataFrame) -> DataFrame:
    """Rank signals across all desks' latest complete snapshots, and count desks per ticker and direction."""
    latest = flatten(
        latest_per_key(documents.where("complete"), ["desk_id"], ["snapshot_id"])
    )
    signals = latest.select(
        "desk_id",
        "position",
        "snapshot_id",
        "ticker",
        "direction",
        "contract",
        "confidence",
    )
    confidence = F.col("confidence")
    ranked = with_rank(
        signals,
        "overall_rank",
        [confidence.isNull(), -confidence, F.col("desk_id"), F.col("position")],
    )
    desk_counts = ranked.groupBy("ticker", "direction").agg(
        F.count_distinct("desk_id").alias("n_desks")
    )
    return join_aggregates(ranked, desk_counts, ["ticker", "direction"], "left").select(
        *ranked.columns, "n_desks"
    )


def published_outcomes(
    documents: DataFrame,
    instruments: DataFrame,
    bars: DataFrame,
    horizon: int = FeatureConfig.horizon_bars,
) -> DataFrame:
    """Compute the underlying's log return over ``horizon`` bars after publication, signed by signal direction."""
    valid_signals = flatten(documents).where(
        F.col("run_ts").isNotNull() & F.col("direction").isin(BULLISH, BEARISH)
    )
    with_symbol = join_aggregates(
        valid_signals, symbols_by_ticker(instruments), ["ticker"], "left"
    )
    signals = checkpoint(
        with_symbol.select(
            "snapshot_id",
            "position",
            "direction",
            "symbol",
            F.col("run_ts").alias("ts"),
        )
    )

    bars_with_exit = (
        bar_series(bars)
        .with_frames(exit_ts=lead("ts", horizon), exit_close=lead("close", horizon))
        .df
    )
    right_columns = [
        F.col("ts").alias("entry_ts"),
        "exit_ts",
        log_ratio("exit_close", "close").alias("move"),
    ]
    signal_key = ["snapshot_id", "position"]
    joined = asof_join(
        signals,
        bars_with_exit,
        right_columns,
        by=["symbol"],
        left_id=signal_key,
        right_sized_by=bars,
    )
    signed_return = by_direction(F.col("move"), 0.0 - F.col("move"))
    return joined.withColumns(
        {"signed_return": signed_return, "hit": signed_return > 0}
    ).drop("ts", "move")
