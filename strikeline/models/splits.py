"""Chronological train/test splits with a purge gap that keeps training labels from overlapping the test period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.config import ModelConfig
from strikeline.functions.clock import time_literal
from strikeline.operators.series import Series

TRAIN, PURGED, TEST = "train", "purged", "test"


def feature_vector(config: ModelConfig = ModelConfig()) -> Column:
    """Assemble the model's input columns into a ``features`` array column."""
    return F.array(*config.features).cast("array<double>").alias("features")


def percent_of_rows(n_rows: Column, percent: Column | int) -> Column:
    """Return the given percentage of a row count, rounded down."""
    return F.floor(n_rows * percent / 100)


def assign_split(
    position: Column, n_train: Column, config: ModelConfig = ModelConfig()
) -> Column:
    """Label each position as ``train``, ``purged`` or ``test``. The purge gap is taken from the test set."""
    return (
        F.when(position < n_train, TRAIN)
        .when(position < n_train + config.purge_rows, PURGED)
        .otherwise(TEST)
    )


def purged_split(features: Series, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Add each feature row's ``position``, ``series_rows``, ``n_train``, ``split`` and ``features`` vector."""
    n_train = percent_of_rows(F.col("series_rows"), config.train_percent)
    return features.numbered().df.withColumns(
        {
            "n_train": n_train,
            "split": assign_split(F.col("position"), n_train, config),
            "features": feature_vector(config),
        }
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows that belong to the given split."""
    return df.where(F.col("split") == split)


def class_balance(df: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Count the labels of each class in the training split, per key. A key is ``trainable`` if it has both classes."""
    is_train = F.col("split") == TRAIN
    n_up, n_down = (
        F.count_if(is_train & (F.col("target") == label)) for label in (1, 0)
    )
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_clean"),
        F.count_if(is_train).alias("n_train"),
        n_up.alias("n_up"),
        n_down.alias("n_down"),
        ((n_up > 0) & (n_down > 0)).alias("trainable"),
    )


def market_split(features: DataFrame, config: ModelConfig = ModelConfig()) -> DataFrame:
    """Add a ``split`` column with the same cutoffs for all symbols, based on the market's distinct bar timestamps."""
    times = Series.of(features.select("ts").distinct(), keys=()).numbered()
    split = assign_split(
        F.col("position"),
        percent_of_rows(F.col("series_rows"), config.train_percent),
        config,
    )
    train_end, test_start = times.df.agg(
        F.max(F.when(split == TRAIN, F.col("ts"))),
        F.min(F.when(split == TEST, F.col("ts"))),
    ).first()
    ts = F.col("ts")
    split = (
        F.when(ts <= time_literal(train_end), TRAIN)
        .when(ts >= time_literal(test_start), TEST)
        .otherwise(PURGED)
    )
    return features.withColumn("split", split)
