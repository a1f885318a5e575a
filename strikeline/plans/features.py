"""Queries that build, refresh and profile the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import checkpoint, run_concurrently, new_work_folder
from strikeline.config import MODEL_FEATURES, RunConfig
from strikeline.jobs.feature_store import FeatureStore, feature_table
from strikeline.jobs.history import BarHistory, DownloadValidator
from strikeline.jobs.training import split_rows
from strikeline.models import splits
from strikeline.models.drift import compute_feature_drift
from strikeline.operators import features
from strikeline.operators.series import Series
from strikeline.operators.ticks import filter_market_hours, to_bars
from strikeline.sources.inputs import read_tables
from strikeline.sources.schemas import BAR_KEY


def _feature_series(spark: SparkSession, data_dir: str, config: RunConfig) -> Series:
    return features.feature_series(
        *read_tables(spark, data_dir, "bars", "vol_index"), config.features
    )


def feature_table_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = RunConfig(),
) -> DataFrame:
    """Build and write the labelled feature table for model training, overwriting any existing table."""
    table = feature_table(spark, output_dir or new_work_folder(spark, "features"))
    return table.replace(_feature_series(spark, data_dir, config).df).read()


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = RunConfig(),
) -> DataFrame:
    """Upsert downloads into the bar history and refresh only the affected features; build either table if missing."""
    target_dir = output_dir or new_work_folder(spark, "features")
    bars, raw_bars, vol_index = read_tables(
        spark, data_dir, "bars", "raw_bars", "vol_index"
    )
    history = BarHistory(spark, target_dir)
    store = FeatureStore(target_dir, vol_index, config.features)
    initial_bars = history.bars() if history.is_seeded() else bars
    downloads, *_ = run_concurrently(
        spark,
        lambda: DownloadValidator(spark, target_dir).screen(raw_bars),
        lambda: history.seed(bars),
        lambda: store.is_built() or store.build(initial_bars),
    )
    history.merge(downloads)
    store.refresh(history, downloads)
    return store.table.read()


def tick_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: RunConfig = RunConfig(),
) -> DataFrame:
    """Build and write the feature table directly from ticks, without a bar provider."""
    ticks, vol_index = read_tables(spark, data_dir, "ticks", "vol_index")
    bars = checkpoint(filter_market_hours(to_bars(ticks)))
    table = feature_table(spark, output_dir or new_work_folder(spark, "tick-features"))
    return table.replace(
        features.build_features(bars, vol_index, config.features)
    ).read()


def feature_drop_report(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Report the bars dropped from the feature table, by symbol and reason."""
    return features.build_dropped_rows_report(
        *read_tables(spark, data_dir, "bars", "vol_index"), config.features
    )


def purged_split(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Return feature vectors, with each series split chronologically into train, purged and test rows."""
    dataset = splits.purged_split(
        _feature_series(spark, data_dir, config), config.model
    )
    return dataset.select(*BAR_KEY, "position", "split", "features", "target")


def training_class_check(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Check which symbols have both classes in their training labels, as required to fit a model."""
    return splits.class_balance(purged_split(spark, data_dir, config))


def latest_scoring_row(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Return each symbol's scoring and pricing inputs: its latest valid feature row, spot and realised volatility."""
    latest = features.get_last_feature_rows(
        _feature_series(spark, data_dir, config).numbered().df, config.features
    )
    return latest.select(
        *BAR_KEY, F.col("close").alias("spot"), *MODEL_FEATURES, "n_returns", "sigma"
    )


def newest_bar_features(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Return each symbol's features at its latest complete bar, without waiting for a label."""
    return features.get_latest_features(
        *read_tables(spark, data_dir, "bars", "vol_index"), config.features
    )


def rolling_realized_vol(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute the annualised realised volatility that pricing would use at every feature row."""
    volatility = features.with_volatility(
        _feature_series(spark, data_dir, config), config.features
    )
    return volatility.select(*BAR_KEY, "n_returns", "sigma")


def feature_return_correlation(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute each feature's mean, standard deviation and correlation with the forward return, per symbol."""
    return features.feature_profile(_feature_series(spark, data_dir, config).df)


def feature_bin_edges(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Compute the edges of 255 quantile bins per feature, over the training rows of all symbols."""
    dataset = splits.purged_split(
        _feature_series(spark, data_dir, config), config.model
    )
    return features.quantile_edges(splits.filter_split(dataset, splits.TRAIN))


def feature_drift(
    spark: SparkSession, data_dir: str, config: RunConfig = RunConfig()
) -> DataFrame:
    """Measure feature drift between each symbol's training rows and its most recent, held-out rows."""
    return compute_feature_drift(
        split_rows(_feature_series(spark, data_dir, config), config.model), config.model
    )
