"""Data quality checks for bar history: gaps, anomalies, revisions and reconciliation against ticks."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.cluster import checkpoint, join_aggregates
from strikeline.functions.clock import (
    BAR_MINUTES,
    MARKET_CLOSE,
    MARKET_OPEN,
    minutes,
    session_timestamp,
    session_date,
)
from strikeline.operators.bars import bar_series, valid_bars
from strikeline.operators.frames import lag, lead, rolling
from strikeline.operators.scans import RunningSum
from strikeline.operators.series import Series
from strikeline.operators.ticks import to_bars, valid_ticks
from strikeline.sources.schemas import BAR_KEY, BAR_VALUE_FIELDS, PRICE_COLUMNS

_SESSION_LENGTH = datetime.combine(date.min, MARKET_CLOSE) - datetime.combine(
    date.min, MARKET_OPEN
)
SLOTS_PER_SESSION = _SESSION_LENGTH // timedelta(minutes=BAR_MINUTES)


def _distinct_sessions(df: DataFrame) -> DataFrame:
    """Return the distinct session dates. The calendar bounds their count, so they are safe to broadcast."""
    return df.select(session_date().alias("session")).distinct()


def _slot_in_session() -> Column:
    """Return the index of the session's five-minute slot starting exactly at ``ts``, or null if there is none."""
    open_ts = session_timestamp(session_date(), MARKET_OPEN)
    slot = ((F.col("ts") - open_ts) / (BAR_MINUTES * 60)).cast("long")
    return F.when(
        (F.col("ts") == open_ts + minutes(slot * BAR_MINUTES))
        & slot.between(0, SLOTS_PER_SESSION - 1),
        slot,
    )


def find_suspect_bars(
    bars: DataFrame, n_around: int = 10, spike_ratio: float = 2.0, frozen_bars: int = 20
) -> DataFrame:
    """Return one row per valid bar and violated ``rule``, with the bar's ``usual_close`` and ``run_length``.

    ``usual_close`` is the rolling lower median close over the bar and ``n_around`` bars on each side. ``run_length``
    counts consecutive equal closes. The rules are:

    - ``bad_range``: the high and low do not bound all four prices.
    - ``spike``: a price differs from ``usual_close`` by more than a factor of ``spike_ratio``.
    - ``frozen``: the close is unchanged for at least ``frozen_bars`` bars.
    - ``off_grid``: the timestamp is not the start of a session slot.
    """
    close = F.col("close")
    median_close = F.col("usual_close")
    series = bar_series(bars).with_frames(
        around=rolling(F.collect_list(close), -n_around, n_around), before=lag(close)
    )
    series = series.with_columns(
        {
            "usual_close": F.get(
                F.sort_array("around"), F.shiftright(F.size("around") - 1, 1)
            )
        }
    )
    with_run_ids = series.drop("around").with_scans(
        run=RunningSum((~close.eqNullSafe(F.col("before"))).cast("int"))
    )
    df = checkpoint(with_run_ids.select(*BAR_KEY, *PRICE_COLUMNS, "usual_close", "run"))
    runs = df.groupBy("symbol", "run").agg(F.count("*").alias("run_length"))

    max_price = F.greatest(*PRICE_COLUMNS)
    min_price = F.least(*PRICE_COLUMNS)
    rules = {
        "bad_range": (F.col("high") < max_price) | (F.col("low") > min_price),
        "spike": (max_price > median_close * spike_ratio)
        | (min_price < median_close / spike_ratio),
        "frozen": F.col("run_length") >= frozen_bars,
        "off_grid": _slot_in_session().isNull(),
    }
    violations = F.array_compact(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    # Most runs contain a single bar; filtering them out keeps the right side of the join small.
    with_runs = join_aggregates(
        df, runs.where("run_length > 1"), ["symbol", "run"], "left"
    ).fillna(1, ["run_length"])
    return with_runs.select(
        *BAR_KEY, F.explode(violations).alias("rule"), "usual_close", "run_length"
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Return each run of consecutive missing trading slots between two bars of the same symbol.

    Slots are numbered continuously across all sessions with trading activity, so nights and holidays are not gaps
    and a gap is a jump in a symbol's slot numbers. Missing slots are never materialised.
    """
    dates = _distinct_sessions(valid_bars(bars)).agg(
        F.sort_array(F.collect_list("session")).alias("dates")
    )
    calendar = checkpoint(dates.select(F.posexplode("dates").alias("day", "session")))

    slot = F.col("day").cast("long") * SLOTS_PER_SESSION + _slot_in_session()
    observed_slots = (
        bar_series(bars)
        .where(_slot_in_session().isNotNull())
        .transform(
            lambda df: df.join(F.broadcast(calendar), "session").withColumn(
                "slot", slot
            )
        )
        .with_frames(previous=lag("slot"))
    )
    first = F.col("previous") + 1
    last = F.col("slot") - 1
    gaps = observed_slots.select(
        "symbol",
        first.alias("first_missing"),
        last.alias("last_missing"),
        (last - first + 1).alias("n_missing"),
    ).where(F.col("n_missing") > 0)

    for bound in ("first_missing", "last_missing"):
        slot_ts = session_timestamp("session", MARKET_OPEN) + minutes(
            F.col(bound) % SLOTS_PER_SESSION * BAR_MINUTES
        )
        dated = gaps.withColumn("day", F.floor(F.col(bound) / SLOTS_PER_SESSION)).join(
            F.broadcast(calendar), "day"
        )
        gaps = dated.withColumn(bound, slot_ts).drop("day", "session")
    return gaps


def build_revision_history(
    downloads: DataFrame, sized_by: DataFrame | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each bar from accepted downloads.

    Each ``version`` is valid from its fetch time until the next version's. A download with the same values as the
    previous one does not create a new version.
    """
    values = F.struct(*BAR_VALUE_FIELDS)
    fetches = downloads.select(*BAR_KEY, "fetched_at", "row_id", *BAR_VALUE_FIELDS)
    versions = (
        Series.of(
            fetches, BAR_KEY, ["fetched_at", "row_id"], distinct=True, sized_by=sized_by
        )
        .with_frames(previous=lag(values))
        .where(~values.eqNullSafe(F.col("previous")))
        .with_frames(valid_to=lead("fetched_at"))
        .with_scans(version=RunningSum(F.lit(1)))
    )
    version = F.col("version").cast("int")
    valid_from = F.col("fetched_at").alias("valid_from")
    return versions.select(*BAR_KEY, version, *BAR_VALUE_FIELDS, valid_from, "valid_to")


def reconcile_bars(
    ticks: DataFrame, bars: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Compare tick-derived bars with provider bars by symbol and session, for sessions present in both sources."""
    shared = F.broadcast(
        checkpoint(
            _distinct_sessions(valid_ticks(ticks)).join(
                _distinct_sessions(valid_bars(bars)), "session"
            )
        )
    )

    def filter_shared_sessions(df: DataFrame) -> DataFrame:
        return df.join(shared, session_date() == F.col("session"), "left_semi")

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *BAR_KEY, F.struct("high", "low", "close", "volume").alias(name)
        )

    tick_bars = pack_values(to_bars(filter_shared_sessions(ticks)), "made")
    provider_bars = pack_values(
        filter_shared_sessions(valid_bars(bars)).dropDuplicates(list(BAR_KEY)), "given"
    )
    is_matched = F.col("made").isNotNull() & F.col("given").isNotNull()
    overshoot = F.greatest(
        F.col("made.high") - F.col("given.high"), F.col("given.low") - F.col("made.low")
    )
    volumes = (F.col(side)["volume"].cast("double") for side in ("made", "given"))
    tick_volume, provider_volume = (
        F.sum(F.when(is_matched, volume)) for volume in volumes
    )
    sessions = tick_bars.join(provider_bars, list(BAR_KEY), "full").groupBy(
        "symbol", session_date().alias("session")
    )
    return sessions.agg(
        F.count_if(is_matched).alias("n_both"),
        F.count_if(F.col("given").isNull()).alias("n_ticks_only"),
        F.count_if(F.col("made").isNull()).alias("n_provider_only"),
        F.count_if(overshoot > tolerance).alias("n_outside"),
        F.max(F.abs(F.col("made.close") / F.col("given.close") - 1.0)).alias(
            "max_close_gap"
        ),
        F.try_divide(tick_volume, provider_volume).alias("volume_ratio"),
    )
