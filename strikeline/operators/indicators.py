"""Technical indicators over bar series.

An indicator only declares the frames and scans it needs and its output expressions.
``with_indicators`` computes any set of indicators together, so they share one shuffle and their sorts::

    with_indicators(bar_series(bars), atr(), rsi(), session_vwap()).df

Window lengths are measured in bars, not time, and span sessions and gaps. Only the session indicators reset.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F

from strikeline.config import FeatureConfig
from strikeline.functions.numeric import EPSILON, as_column, log_ratio
from strikeline.operators.frames import Frame, lag, lead, rolling
from strikeline.operators.scans import (
    Ewma,
    LastBefore,
    PeriodSum,
    RunningSum,
    Scan,
    SlidingSum,
)
from strikeline.operators.series import Series

_DEFAULT_CONFIG = FeatureConfig()
_PREVIOUS_CLOSE = "_previous_close"


@dataclass(frozen=True)
class Indicator:
    """Column definitions in evaluation order. Frames and scans prefixed with an underscore are dropped afterwards."""

    frames: Mapping[str, Frame] = field(default_factory=dict)
    scans: Mapping[str, Scan] = field(default_factory=dict)
    results: Mapping[str, Column] = field(default_factory=dict)


def with_indicators(
    series: Series, *indicators: Indicator, state: str | None = None
) -> Series:
    """Add the indicators' columns to a series.

    :param state: also store all scan state in a struct column of this name. If the input already has that
        column, populated only on a series' first row, the series resumes from it as if all the
        bars before that row were present.
    """
    name_counts = Counter(
        name
        for indicator in indicators
        for name in (*indicator.scans, *indicator.results)
    )
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"several indicators compute {', '.join(duplicates)}; add them in separate calls"
        )
    frames = {
        name: frame
        for indicator in indicators
        for name, frame in indicator.frames.items()
    }
    scans = {
        name: scan for indicator in indicators for name, scan in indicator.scans.items()
    }
    results = {
        name: column
        for indicator in indicators
        for name, column in indicator.results.items()
    }
    if state and state in series.columns:
        scans = {name: scan.resumed(F.col(state)[name]) for name, scan in scans.items()}
    if state:
        results[state] = F.struct(*scans)
    computed = series.with_frames(**frames).with_scans(**scans).with_columns(results)
    return computed.drop(*(name for name in (*frames, *scans) if name.startswith("_")))


def ewma(
    name: str,
    value: Column | str,
    *,
    alpha: float | None = None,
    span: float | None = None,
) -> Indicator:
    """Compute the exponentially weighted moving average of a finite column, given either ``alpha`` or ``span``."""
    if (alpha is None) == (span is None):
        raise ValueError("give exactly one of alpha and span")
    value = as_column(value).cast("double")
    alpha = 2 / (span + 1) if alpha is None else alpha
    return (
        Indicator(results={name: value})
        if alpha == 1
        else Indicator(scans={name: Ewma(value, alpha, clamped=True)})
    )


def bar_count() -> Indicator:
    """Compute ``n_bars``, the running bar count."""
    return Indicator(scans={"n_bars": RunningSum(F.lit(1))})


def log_return() -> Indicator:
    """Compute the ``log_return`` from the previous close; null on the first bar."""
    return Indicator(
        frames={_PREVIOUS_CLOSE: lag("close")},
        results={"log_return": log_ratio("close", _PREVIOUS_CLOSE)},
    )


def vix_change() -> Indicator:
    """Compute ``vix_level`` and its bar-to-bar fractional ``vix_change`` from the ``vix_close`` column.

    The change forward-fills missing values: levels null, 10, null, 12 give null, null, 0, 0.2.
    """
    change = F.try_divide(F.coalesce("vix_close", "_vix_before"), "_vix_before") - 1.0
    return Indicator(
        scans={"_vix_before": LastBefore(F.col("vix_close"))},
        results={"vix_level": F.col("vix_close"), "vix_change": change},
    )


def atr(n_bars: int = _DEFAULT_CONFIG.wilder_bars, name: str = "atr_14") -> Indicator:
    """Compute ``true_range`` and Wilder's average true range. The first bar's range is its high minus its low."""
    high = F.col("high")
    low = F.col("low")
    previous_close = F.col(_PREVIOUS_CLOSE)
    true_range = F.greatest(
        high - low, F.abs(high - previous_close), F.abs(low - previous_close)
    )
    return Indicator(
        frames={_PREVIOUS_CLOSE: lag("close")},
        scans={name: Ewma(true_range, 1 / n_bars)},
        results={"true_range": true_range},
    )


def rsi(n_bars: int = _DEFAULT_CONFIG.wilder_bars, name: str = "rsi_14") -> Indicator:
    """Compute Wilder's ``avg_gain``, ``avg_loss`` and relative strength index, which is 0 until the close changes."""
    change = F.col("close") - F.col(_PREVIOUS_CLOSE)
    gain = F.when(change > 0, change).otherwise(0.0)
    loss = F.when(change < 0, -change).otherwise(0.0)
    return Indicator(
        frames={_PREVIOUS_CLOSE: lag("close")},
        scans={"avg_gain": Ewma(gain, 1 / n_bars), "avg_loss": Ewma(loss, 1 / n_bars)},
        results={
            name: 100.0
            - 100.0 / (1.0 + F.col("avg_gain") / (F.col("avg_loss") + EPSILON))
        },
    )


def squeeze(n_bars: int = _DEFAULT_CONFIG.band_bars) -> Indicator:
    """Compute ``squeeze_factor``: the close's rolling sample standard deviation ``bb_std`` over its mean ``bb_mid``."""
    has_full_window = F.col("_band_start").isNotNull()
    mean = F.when(has_full_window, F.col("_band_mean"))
    stddev = F.when(has_full_window, F.col("_band_deviation"))
    return Indicator(
        frames={
            "_band_start": lag("close", n_bars - 1),
            "_band_mean": rolling(F.avg("close"), 1 - n_bars),
            "_band_deviation": rolling(F.stddev_samp("close"), 1 - n_bars),
        },
        results={
            "bb_mid": mean,
            "bb_std": stddev,
            "squeeze_factor": stddev / (mean + EPSILON),
        },
    )


def _signed_volume(volume: str, close: str, previous_close: str) -> Column:
    return F.expr(f"coalesce(bigint(sign({close} - {previous_close})) * {volume}, 0)")


def obv() -> Indicator:
    """Compute on-balance volume ``obv``: starting at 0, add volume on up bars and subtract it on down bars."""
    signed_volume = _signed_volume("volume", "close", _PREVIOUS_CLOSE)
    return Indicator(
        frames={_PREVIOUS_CLOSE: lag("close")}, scans={"obv": RunningSum(signed_volume)}
    )


def obv_slope(n_bars: int = _DEFAULT_CONFIG.obv_bars) -> Indicator:
    """Compute ``obv_slope``, the change in on-balance volume over ``n_bars``, not divided by the window length."""
    incoming = _signed_volume("volume", "close", _PREVIOUS_CLOSE)
    outgoing = _signed_volume("_obv_volume", "_obv_close", "_obv_previous")
    # Sum the high and low 32 bits separately, so an overflow yields null instead of failing the job.
    change = F.try_add(F.try_multiply("_obv_high", F.lit(2**32)), "_obv_low")
    return Indicator(
        frames={
            _PREVIOUS_CLOSE: lag("close"),
            "_obv_volume": lag("volume", n_bars),
            "_obv_close": lag("close", n_bars),
            "_obv_previous": lag("close", n_bars + 1),
        },
        scans={
            "_obv_high": SlidingSum.of(
                F.shiftright(incoming, 32), F.shiftright(outgoing, 32)
            ),
            "_obv_low": SlidingSum.of(
                incoming.bitwiseAND(2**32 - 1), outgoing.bitwiseAND(2**32 - 1)
            ),
        },
        results={"obv_slope": F.when(F.col("_obv_close").isNotNull(), change)},
    )


def vwap_columns(turnover: Column, volume: Column) -> dict[str, Column]:
    """Return ``vwap`` and the close's ``dist_to_vwap``. With zero volume they are 0 and null, respectively."""
    vwap = turnover / (volume + EPSILON)
    return {"vwap": vwap, "dist_to_vwap": F.try_divide(F.col("close") - vwap, vwap)}


def session_volume() -> Indicator:
    """Compute ``session_volume``, the cumulative volume within each session."""
    return Indicator(scans={"session_volume": PeriodSum(F.col("volume"), "session")})


def session_vwap() -> Indicator:
    """Compute ``vwap``, the session's running volume-weighted average close, and ``dist_to_vwap``."""
    # Sum as doubles so one outlier volume cannot overflow and fail the job for every symbol.
    volume = F.col("volume").cast("double")
    return Indicator(
        scans={
            "_session_weight": PeriodSum(volume, "session"),
            "_session_turnover": PeriodSum(F.col("close") * volume, "session"),
        },
        results=vwap_columns(F.col("_session_turnover"), F.col("_session_weight")),
    )


def alignment(close: Column, fast: Column, slow: Column) -> Column:
    """Return 1 if close > fast > slow, -1 if close < fast < slow, else 0."""
    return (
        F.when((close > fast) & (fast > slow), 1)
        .when((close < fast) & (fast < slow), -1)
        .otherwise(0)
    )


def ema_trend(
    fast_span: int = _DEFAULT_CONFIG.fast_span,
    slow_span: int = _DEFAULT_CONFIG.slow_span,
) -> Indicator:
    """Compute the close's ``ema_fast``, ``ema_slow`` and ``trend_alignment``. Spans default to an hour and a session."""
    close = F.col("close")
    spans = {"ema_fast": fast_span, "ema_slow": slow_span}
    return Indicator(
        scans={
            name: Ewma(close, 2 / (span + 1), clamped=True)
            for name, span in spans.items()
        },
        results={
            "trend_alignment": alignment(close, F.col("ema_fast"), F.col("ema_slow"))
        },
    )


def forward_label(horizon: int = _DEFAULT_CONFIG.horizon_bars) -> Indicator:
    """Compute ``forward_return`` over the next ``horizon`` bars, and ``target``: 1 if it is positive, else 0."""
    forward_return = log_ratio("_later_close", "close")
    return Indicator(
        frames={"_later_close": lead("close", horizon)},
        results={
            "forward_return": forward_return,
            "target": F.when(forward_return > 0, 1).otherwise(0),
        },
    )


def relative_volume(n_bars: int = 20) -> Indicator:
    """Compute ``mean_volume`` over the preceding ``n_bars``, and ``rvol``, the bar's volume divided by that mean."""
    mean = F.when(F.col("_volume_start").isNotNull(), F.col("_volume_mean"))
    return Indicator(
        frames={
            "_volume_start": lag("volume", n_bars),
            "_volume_mean": rolling(F.avg("volume"), -n_bars, -1),
        },
        results={"mean_volume": mean, "rvol": F.try_divide("volume", mean)},
    )


def realized_vol(
    n_rows: int = _DEFAULT_CONFIG.volatility_bars,
    bars_per_year: int = _DEFAULT_CONFIG.bars_per_year,
) -> Indicator:
    """Compute ``sigma``, the annualised sample standard deviation of the last ``n_returns`` values of ``log_return``.

    Spark would re-aggregate this large window frame for every row, and sliding sums of doubles would accumulate
    rounding error from every outlier. Each return is therefore split into fixed-point integer digits, whose
    sliding sums and sums of products are exact.
    """
    digit_bits = 32 - n_rows.bit_length()
    # The log of a ratio of doubles has magnitude under 2**11 and no meaningful precision below 2**-56.
    place_values = [
        2.0**exponent
        for exponent in range(12 - digit_bits, -56 - digit_bits, -digit_bits)
    ]
    incoming, outgoing = (
        _to_fixed_point_digits(F.coalesce(name, F.lit(0.0)), place_values)
        for name in ("log_return", "_leaving_return")
    )
    n_incoming, n_outgoing = (
        F.col(name).isNotNull().cast("long")
        for name in ("log_return", "_leaving_return")
    )
    scans = {"_n_returns": SlidingSum.of(n_incoming, n_outgoing)}
    scans.update(
        {
            f"_sum_{i}": SlidingSum.of(incoming[i], outgoing[i])
            for i in range(len(place_values))
        }
    )

    n = F.col("_n_returns")
    variance_numerator = F.lit(0.0)
    for i, j in combinations_with_replacement(range(len(place_values)), 2):
        scans[f"_sum_{i}_{j}"] = SlidingSum.of(
            incoming[i] * incoming[j], outgoing[i] * outgoing[j]
        )
        exact_term = n * F.col(f"_sum_{i}_{j}") - F.col(f"_sum_{i}") * F.col(
            f"_sum_{j}"
        )
        variance_numerator += exact_term * (
            place_values[i] * place_values[j] * (1 if i == j else 2)
        )
    variance = F.try_divide(F.greatest(variance_numerator, F.lit(0.0)), n * (n - 1))
    return Indicator(
        frames={"_leaving_return": lag("log_return", n_rows)},
        scans=scans,
        results={"n_returns": n.cast("int"), "sigma": F.sqrt(variance * bars_per_year)},
    )


def _to_fixed_point_digits(value: Column, place_values: list[float]) -> list[Column]:
    """Decompose a value into integer multiples of ``place_values``, which are descending powers of two."""
    rounded = [F.rint(value * (1 / place_value)) for place_value in place_values]
    higher_order_parts = [
        0.0,
        *(
            multiple * (place_value / next_place_value)
            for multiple, place_value, next_place_value in zip(
                rounded, place_values, place_values[1:]
            )
        ),
    ]
    return [
        (multiple - higher_order_part).cast("long")
        for multiple, higher_order_part in zip(rounded, higher_order_parts)
    ]
