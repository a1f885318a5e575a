"""Build the labelled feature table used to train the direction models, and its derived views."""

from __future__ import annotations

import math
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.config import MODEL_FEATURES, FeatureConfig
from strikeline.functions.numeric import all_of, is_false_or_null, is_finite
from strikeline.operators import indicators
from strikeline.operators.asof import with_vol_index
from strikeline.operators.bars import bar_series, is_valid_bar
from strikeline.operators.frames import lead
from strikeline.operators.indicators import Indicator, with_indicators
from strikeline.operators.scans import OrderingSpec
from strikeline.operators.series import Series

FEATURE_COLUMNS = (
    "symbol",
    "ts",
    "close",
    *MODEL_FEATURES,
    "vwap",
    "ema_fast",
    "ema_slow",
    "forward_return",
    "target",
)

# EWMA-based features are never null for valid bars. Checking only the other columns lets Spark prune
# the EWMA computation from jobs that don't read it.
_NULLABLE_FEATURES = (
    "log_return",
    "vix_level",
    "vix_change",
    "squeeze_factor",
    "obv_slope",
    "dist_to_vwap",
)


def feature_indicators(config: FeatureConfig = FeatureConfig()) -> list[Indicator]:
    """Return the indicators that compute the model's features and label."""
    return [
        indicators.log_return(),
        indicators.atr(config.wilder_bars),
        indicators.rsi(config.wilder_bars),
        indicators.vix_change(),
        indicators.squeeze(config.band_bars),
        indicators.obv_slope(config.obv_bars),
        indicators.session_vwap(),
        indicators.ema_trend(config.fast_span, config.slow_span),
        indicators.forward_label(config.horizon_bars),
    ]


def with_features(
    series: Series,
    vol_index: DataFrame,
    *extra_indicators: Indicator,
    config: FeatureConfig = FeatureConfig(),
    state: str | None = None,
) -> Series:
    """Add the features, the label and any ``extra_indicators`` to every bar, keeping incomplete rows."""
    aligned = series.transform(
        lambda df: with_vol_index(df, vol_index).drop("vix_ts", "vix_seq")
    )
    features = with_indicators(
        aligned, *feature_indicators(config), *extra_indicators, state=state
    )
    return features.with_columns({"obv_slope": F.col("obv_slope").cast("double")})


def has_features() -> Column:
    """Check that every feature is non-null and finite, as required for scoring."""
    return all_of(*map(is_finite, _NULLABLE_FEATURES))


def has_features_and_label() -> Column:
    """Check that the row has all features and a label, as required for training."""
    return has_features() & is_finite("forward_return")


def feature_series(
    bars: DataFrame,
    vol_index: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    **options: Any,
) -> Series:
    """Compute features over all valid bars of each symbol, then drop rows with missing features or labels.

    ``options`` are forwarded to ``Series.of``.
    """
    return (
        with_features(bar_series(bars, **options), vol_index, config=config)
        .where(has_features_and_label())
        .only(*FEATURE_COLUMNS)
    )


def build_features(
    bars: DataFrame, vol_index: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Build the feature table: one row per symbol and bar with complete features and a label."""
    return feature_series(bars, vol_index, config).select(*FEATURE_COLUMNS)


def with_volatility(
    features: Series, config: FeatureConfig = FeatureConfig()
) -> Series:
    """Add ``sigma``, the realised volatility used for pricing, to each feature row."""
    return with_indicators(
        features, indicators.realized_vol(config.volatility_bars, config.bars_per_year)
    )


def get_last_feature_rows(
    numbered_features: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return the last numbered feature row per symbol, with its trailing ``n_returns`` and ``sigma``."""
    trailing_rows = numbered_features.where(
        F.col("position") >= F.col("series_rows") - config.volatility_bars
    )
    symbol_window = OrderingSpec(("symbol",), ("ts",)).whole()
    volatility_columns = {
        "n_returns": F.count("*").over(symbol_window).cast("int"),
        "sigma": F.stddev_samp("log_return").over(symbol_window)
        * math.sqrt(config.bars_per_year),
    }
    return trailing_rows.withColumns(volatility_columns).where(
        F.col("position") == F.col("series_rows") - 1
    )


def get_latest_features(
    bars: DataFrame, vol_index: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Return each symbol's latest complete feature row, with its lag from the last valid bar as ``bars_behind``."""
    complete_rows = with_features(
        bar_series(bars).numbered(), vol_index, config=config
    ).where(has_features())
    latest_rows = complete_rows.with_frames(next_ts=lead("ts")).where(
        F.col("next_ts").isNull()
    )
    bars_behind = (F.col("series_rows") - F.col("position") - 1).alias("bars_behind")
    return latest_rows.select(
        "symbol", "ts", F.col("close").alias("spot"), *MODEL_FEATURES, bars_behind
    )


def build_dropped_rows_report(
    bars: DataFrame, vol_index: DataFrame, config: FeatureConfig = FeatureConfig()
) -> DataFrame:
    """Count, per symbol, the rows retained in the feature table and the rows dropped for each reason."""
    row_counts = bars.groupBy(*bars.columns).count()
    input_counts = row_counts.groupBy("symbol").agg(
        F.sum("count").alias("n_rows"),
        F.sum(F.col("count") - 1).alias("n_repeated"),
        F.count_if(is_false_or_null(is_valid_bar())).alias("n_invalid"),
    )
    status = (
        F.when(F.col("n_bars") <= config.warm_up_bars, "n_warm_up")
        .when(F.col("forward_return").isNull(), "n_no_label")
        .when(
            is_false_or_null(is_finite("vix_level") & is_finite("vix_change")),
            "n_no_index",
        )
        .when(F.col("vwap") == 0, "n_no_volume")
        .otherwise("n_clean")
    )
    statuses = ["n_warm_up", "n_no_label", "n_no_index", "n_no_volume", "n_clean"]
    features = with_features(
        bar_series(bars), vol_index, indicators.bar_count(), config=config
    )
    status_counts = features.select("symbol", status.alias("fate")).groupBy("symbol")
    status_counts = status_counts.agg(
        *(F.count_if(F.col("fate") == name).alias(name) for name in statuses)
    )
    return input_counts.join(status_counts, "symbol", "left").fillna(0, statuses)


def feature_profile(features: DataFrame, min_stddev: float = 1e-9) -> DataFrame:
    """Compute the mean, sample standard deviation and forward-return correlation per symbol and feature.

    The correlation is null if either standard deviation is below ``min_stddev``.
    """

    def build_profile(name: str) -> Column:
        feature_stddev = F.stddev_samp(name)
        return_stddev = F.stddev_samp("forward_return")
        has_variance = (feature_stddev >= min_stddev) & (return_stddev >= min_stddev)
        correlation = F.try_divide(
            F.covar_samp(name, "forward_return"), feature_stddev * return_stddev
        )
        return F.struct(
            F.lit(name).alias("feature"),
            F.count("*").alias("n_rows"),
            F.avg(name).alias("mean_value"),
            feature_stddev.alias("std_value"),
            F.when(has_variance, correlation).alias("correlation"),
        )

    profiles = features.groupBy("symbol").agg(
        F.array(*map(build_profile, MODEL_FEATURES)).alias("profiles")
    )
    return profiles.select("symbol", F.inline("profiles"))


def quantile_edges(
    features: DataFrame, n_bins: int = 255, accuracy: int = 5000
) -> DataFrame:
    """Approximate each feature's bin ``edge`` at every quantile ``k / n_bins``, with rank error 1 / ``accuracy``.

    Each task builds a quantile sketch of its own partition, and only the sketches are merged.
    """
    quantiles = F.lit(np.arange(1, n_bins) / n_bins)
    values = features.select(*(F.col(name).cast("double") for name in MODEL_FEATURES))
    edges_by_feature = (
        values.unpivot([], list(MODEL_FEATURES), "feature", "value")
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("value", quantiles, accuracy).alias("edges"),
        )
    )
    edges = edges_by_feature.select(
        "feature", "n_rows", F.posexplode("edges").alias("index", "edge")
    )
    return edges.select("feature", (F.col("index") + 1).alias("k"), "n_rows", "edge")
