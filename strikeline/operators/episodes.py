"""Direction streaks and non-overlapping trade entries from each desk's forecasts per symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.cluster import checkpoint, max_group_rows, compute_group_stats
from strikeline.config import TradeConfig
from strikeline.functions.calls import (
    signal_confidence,
    signal_direction,
    is_probability,
)
from strikeline.functions.clock import minutes
from strikeline.functions.numeric import is_false_or_null
from strikeline.operators.asof import asof_join
from strikeline.operators.frames import lag, lead
from strikeline.operators.scans import RunningSum, SeriesSum
from strikeline.operators.series import Series
from strikeline.operators.signals import directional_calls

_DESK_SYMBOL_KEY = ["desk_id", "symbol"]
_BURST_KEY = [*_DESK_SYMBOL_KEY, "burst"]

# Maximum burst size to process as a single array. The fold copies its accumulator at each step, so keep this small.
_MAX_SEQUENTIAL_TIMESTAMPS = 2000


def find_streaks(scores: DataFrame, config: TradeConfig = TradeConfig()) -> DataFrame:
    """Return maximal same-direction runs per desk and symbol, using the latest valid score for each bar."""
    latest_scores = (
        scores.where(is_probability())
        .groupBy(*_DESK_SYMBOL_KEY, "ts")
        .agg(F.max_by("prob_up", "score_id").alias("prob_up"))
    )
    direction_changed = (~F.col("direction").eqNullSafe(F.col("previous"))).cast("int")
    with_streak_ids = (
        Series.of(
            latest_scores.withColumn("direction", signal_direction("prob_up", config)),
            _DESK_SYMBOL_KEY,
            sized_by=scores,
        )
        .with_frames(previous=lag("direction"))
        .with_scans(streak=RunningSum(direction_changed))
    )
    by_streak = with_streak_ids.df.where(F.col("direction").isNotNull()).groupBy(
        *_DESK_SYMBOL_KEY, "streak", "direction"
    )
    return by_streak.agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_scores"),
        F.max(signal_confidence()).alias("peak_confidence"),
    ).select(
        *_DESK_SYMBOL_KEY,
        "start_ts",
        "end_ts",
        "direction",
        "n_scores",
        "peak_confidence",
    )


def select_non_overlapping_entries(
    scores: DataFrame, hold_minutes: int = 15, config: TradeConfig = TradeConfig()
) -> DataFrame:
    """Select each desk's trade entries, given that a position blocks its symbol for ``hold_minutes``.

    Whether a signal is selected depends on the previous entry, but a signal after a gap of a full holding
    period always is. This splits signals into independent bursts, with a sequential dependency only within each.
    """
    hold_interval = minutes(hold_minutes)
    signal_times = directional_calls(scores, config).groupBy(*_DESK_SYMBOL_KEY, "ts")
    signal_times = signal_times.agg(
        F.min("score_id").alias("score_id"),
        F.min_by("prob_up", "score_id").alias("prob_up"),
        F.count("*").alias("n"),
    )
    is_burst_start = is_false_or_null(
        F.col("ts") < F.col("previous") + hold_interval
    ).cast("int")
    series = (
        Series.of(signal_times, _DESK_SYMBOL_KEY, sized_by=scores)
        .with_frames(previous=lag("ts"), following=lead("ts"))
        .with_scans(
            burst=RunningSum(is_burst_start),
            so_far=RunningSum(F.col("n")),
            n_calls=SeriesSum(F.col("n")),
        )
        .with_columns({"earlier_calls": F.col("so_far") - F.col("n")})
        .transform(checkpoint)
    )
    sequential_limit = min(
        _MAX_SEQUENTIAL_TIMESTAMPS, max_group_rows(scores.sparkSession)
    )
    use_sequential = (
        series.extent.largest <= sequential_limit
        or compute_group_stats(series.df, _BURST_KEY).largest <= sequential_limit
    )
    entry_times = (
        _select_entries_sequentially(series.df, hold_interval)
        if use_sequential
        else _select_entries_by_pointer_jumping(series.df, hold_interval)
    )

    entries = (
        series.transform(
            lambda df: df.join(entry_times, [*_DESK_SYMBOL_KEY, "ts"], "left_semi")
        )
        .with_frames(calls_before_next=lead("earlier_calls"))
        .with_scans(entry_no=RunningSum(F.lit(1)))
    )
    n_skipped = F.coalesce("calls_before_next", "n_calls") - F.col("earlier_calls") - 1
    direction = signal_direction("prob_up", config).alias("direction")
    return entries.select(
        "score_id",
        *_DESK_SYMBOL_KEY,
        "ts",
        direction,
        "entry_no",
        n_skipped.alias("n_skipped"),
    )


def _select_entries_sequentially(
    signal_times: DataFrame, hold_interval: Column
) -> DataFrame:
    """Select entry timestamps by folding over each short burst in time order."""

    def append_if_eligible(acc: Column, ts: Column) -> Column:
        return F.when(
            ts >= F.element_at(acc, -1) + hold_interval, F.array_append(acc, ts)
        ).otherwise(acc)

    bursts = signal_times.groupBy(*_BURST_KEY).agg(
        F.sort_array(F.collect_list("ts")).alias("times")
    )
    entry_times = F.aggregate(
        F.slice("times", 2, F.size("times")),
        F.array(F.get("times", 0)),
        append_if_eligible,
    )
    return bursts.select(*_DESK_SYMBOL_KEY, F.explode(entry_times).alias("ts"))


def _select_entries_by_pointer_jumping(
    signal_times: DataFrame, hold_interval: Column
) -> DataFrame:
    """Select entry timestamps in bursts of any length using pointer jumping (Wyllie 1979).

    Each timestamp points to the next eligible one. Every iteration follows the pointers from the known
    entries and then doubles the jump distance, so a chain of n entries takes log2(n) iterations.
    """
    join_keys = [*_DESK_SYMBOL_KEY, "ts"]
    last_blocked_ts = F.col("ts") + hold_interval - F.expr("INTERVAL 1 MICROSECOND")
    hold_periods = signal_times.select(
        *_BURST_KEY, F.col("ts").alias("origin"), last_blocked_ts.alias("ts")
    )
    successors = asof_join(hold_periods, signal_times, ["following"], by=_BURST_KEY)
    pointers = checkpoint(
        successors.select(
            *_DESK_SYMBOL_KEY,
            F.col("origin").alias("ts"),
            F.col("following").alias("to"),
        ).dropna()
    )
    entries = (
        signal_times.groupBy(*_BURST_KEY)
        .agg(F.min("ts").alias("ts"))
        .select(*join_keys)
    )
    while True:
        reachable = entries.join(pointers, join_keys).select(
            *_DESK_SYMBOL_KEY, F.col("to").alias("ts")
        )
        new_entries = checkpoint(reachable.join(entries, join_keys, "left_anti"))
        if new_entries.isEmpty():
            return entries
        entries = checkpoint(entries.unionByName(new_entries))
        next_pointers = pointers.withColumnsRenamed({"to": "beyond", "ts": "to"})
        pointers = checkpoint(
            pointers.join(next_pointers, [*_DESK_SYMBOL_KEY, "to"]).select(
                *join_keys, F.col("beyond").alias("to")
            )
        )
