"""Strategy configuration. Every job takes one of these objects and defaults to the standard values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, TypeVar

Config = TypeVar("Config")

# Model input columns, in feature vector order.
MODEL_FEATURES = (
    "log_return",
    "atr_14",
    "rsi_14",
    "vix_level",
    "vix_change",
    "squeeze_factor",
    "obv_slope",
    "dist_to_vwap",
    "trend_alignment",
)


@dataclass(frozen=True)
class FeatureConfig:
    """Indicator window lengths, in bars."""

    wilder_bars: int = 14
    band_bars: int = 20
    obv_bars: int = 5
    fast_span: int = 12
    slow_span: int = 75
    horizon_bars: int = 3
    volatility_bars: int = 200
    bars_per_year: int = 252 * 75

    @property
    def warm_up_bars(self) -> int:
        """Number of preceding bars required to compute all features."""
        return max(self.band_bars - 1, self.obv_bars)


@dataclass(frozen=True)
class ModelConfig:
    """Chronological train/test split settings and tree hyperparameters.

    Per-symbol models are deterministic and use all training rows by default. ``max_train_rows`` caps the row count,
    sampling by a hash of symbol and timestamp. The pooled model always uses all rows, ignores ``l2``, and is the only
    model that uses ``seed``.
    """

    features: tuple[str, ...] = MODEL_FEATURES
    train_percent: int = 85
    purge_rows: int = 3
    n_trees: int = 200
    learning_rate: float = 0.015
    max_depth: int = 4
    l2: float = 20.0
    max_bins: int = 255
    min_leaf_rows: int = 20
    max_train_rows: int | None = None
    seed: int = 42

    def __post_init__(self) -> None:
        if not 2 <= self.max_bins <= 256:
            raise ValueError(
                "max_bins must lie from 2 to 256, because a bin is stored in one byte"
            )
        if min(self.n_trees, self.max_depth, self.min_leaf_rows) < 1:
            raise ValueError("n_trees, max_depth and min_leaf_rows must be at least 1")
        if self.l2 <= 0:
            raise ValueError("l2 must be positive")
        if self.max_train_rows is not None and self.max_train_rows < 2:
            raise ValueError("max_train_rows must be at least 2")


@dataclass(frozen=True)
class FeeSchedule:
    """Fees for one round-trip option trade. Brokerage is a flat amount in rupees; the rest are rates."""

    brokerage: float = 40.0
    stt_rate: float = 0.0015
    exchange_rate: float = 0.0003503
    regulator_rate: float = 0.000001
    stamp_rate: float = 0.00003
    gst_rate: float = 0.18


@dataclass(frozen=True)
class TradeConfig:
    """Signal thresholds, option pricing inputs and position sizing rules."""

    bearish_at: float = 0.46
    bullish_at: float = 0.54
    years_to_expiry: float = 3 / 365
    risk_free_rate: float = 0.065
    premium_floor: float = 2.0
    target_move: float = 0.10
    stop_move: float = 0.15
    profit_goal: float = 2000.0
    max_lots: int = 500
    default_lot_size: int = 25
    fees: FeeSchedule = FeeSchedule()

    def __post_init__(self) -> None:
        if not 0 <= self.bearish_at <= self.bullish_at <= 1:
            raise ValueError("the noise band needs 0 <= bearish_at <= bullish_at <= 1")


@dataclass(frozen=True)
class RunConfig:
    """Top-level configuration for a signal run.

    By default, a run scores each symbol's last *labelled* row, which is one forecast horizon before its latest
    bar. ``score_newest`` scores the latest complete bar instead.
    """

    lookback_days: int = 60
    score_newest: bool = False
    features: FeatureConfig = FeatureConfig()
    model: ModelConfig = ModelConfig()
    trade: TradeConfig = TradeConfig()


def with_overrides(config: Config, overrides: Mapping[str, Any]) -> Config:
    """Return a copy of ``config`` with overrides applied from a nested mapping, such as a parsed TOML file."""
    if unknown := set(overrides) - {field.name for field in fields(config)}:
        raise ValueError(
            f"{type(config).__name__} has no setting {', '.join(sorted(unknown))}"
        )

    def merge_value(current: Any, value: Any) -> Any:
        if is_dataclass(current):
            return with_overrides(current, value)
        return tuple(value) if isinstance(current, tuple) else value

    return replace(
        config,
        **{
            name: merge_value(getattr(config, name), value)
            for name, value in overrides.items()
        },
    )
