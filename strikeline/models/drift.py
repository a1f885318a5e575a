"""Feature drift detection between a model's training and test data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType

from strikeline.cluster import max_group_rows, task_count
from strikeline.config import ModelConfig
from strikeline.models.splits import PURGED, TRAIN
from strikeline.models.storage import feature_matrix, key_values, keyed_schema
from strikeline.operators.scans import RunningSum
from strikeline.operators.series import Series
from strikeline.sources.schemas import INTEGER, NUMBER

_REPORT_FIELDS = {
    "slot": IntegerType(),
    "n_train": INTEGER,
    "n_test": INTEGER,
    "distance": NUMBER,
    "n_outside": INTEGER,
    "latest_outside": BooleanType(),
}


def compute_feature_drift(
    df: DataFrame, config: ModelConfig = ModelConfig(), tolerance: float = 1e-9
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``distance`` between train and test values for each symbol and feature.

    ``df`` should already be split and checkpointed. ``n_outside`` counts the test values outside the training range,
    where trees can only extrapolate a constant, and ``latest_outside`` flags whether the latest value is out of range.
    Values within ``tolerance`` of each other are treated as equal.

    To apply the tolerance, each value is used both as is and shifted up by ``tolerance``. The distance is the maximum
    amount by which one sample's shifted empirical CDF exceeds the other's unshifted CDF. Feature vectors are shuffled
    without being exploded, and each symbol is processed in a single task unless it exceeds the group size limit.
    """
    n_test = F.col("series_rows") - F.col("n_train") - config.purge_rows
    samples = df.where(
        (F.col("split") != PURGED) & (F.col("n_train") > 0) & (n_test > 0)
    )
    samples = samples.select(
        "symbol",
        "position",
        "n_train",
        n_test.alias("n_test"),
        (F.col("split") == TRAIN).alias("trains"),
        (F.col("position") == F.col("series_rows") - 1).alias("latest"),
        "features",
    )
    spark = df.sparkSession
    is_large = F.col("n_train") + F.col("n_test") > max_group_rows(spark)
    n_small, n_large = samples.agg(F.count_if(~is_large), F.count_if(is_large)).first()
    small_df = samples.where(~is_large).repartition(
        task_count(spark, n_small, 10_000, 500_000), "symbol"
    )
    report = _compare_within_tasks(small_df, tolerance)
    if n_large:
        # Keep partitions small because each row explodes into two rows per feature.
        large_df = samples.where(is_large).repartition(
            task_count(spark, n_large, 10_000, 100_000), "symbol", "position"
        )
        report = report.unionByName(_compare_across_tasks(large_df, tolerance))
    return report.withColumn(
        "slot", F.get(F.lit(list(config.features)), "slot")
    ).withColumnRenamed("slot", "feature")


def _compare_within_tasks(samples: DataFrame, tolerance: float) -> DataFrame:
    schema = keyed_schema(samples, ["symbol"], _REPORT_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def one_sided_ks(sample: np.ndarray, other: np.ndarray) -> float:
        ranks = np.searchsorted(other, sample + tolerance, side="right")
        return (np.arange(1, len(sample) + 1) / len(sample) - ranks / len(other)).max()

    def compute_group_drift(group: pa.Table) -> pa.Table:
        metadata = key_values(group, ["symbol", "n_train", "n_test"])
        report = []
        is_train = group["trains"].to_numpy()
        is_latest = group["latest"].to_numpy()
        for index, values in enumerate(feature_matrix(group).T):
            train = np.sort(values[is_train])
            test = np.sort(values[~is_train])
            out_of_range = ~is_train & (
                (values + tolerance < train[0]) | (values > train[-1] + tolerance)
            )
            range_stats = {
                "n_outside": int(out_of_range.sum()),
                "latest_outside": bool(out_of_range[is_latest].any()),
            }
            report.append(
                {
                    **metadata,
                    "slot": index,
                    "distance": max(
                        one_sided_ks(train, test), one_sided_ks(test, train)
                    ),
                    **range_stats,
                }
            )
        return pa.Table.from_pylist(report, arrow_schema)

    return (
        samples.drop("position")
        .groupBy("symbol")
        .applyInArrow(compute_group_drift, schema)
    )


def _compare_across_tasks(samples: DataFrame, tolerance: float) -> DataFrame:
    """Compute the drift report from running counts of sorted original and shifted values, which can be chunked."""
    points = samples.select("*", F.posexplode("features").alias("slot", "value")).drop(
        "features"
    )
    is_train = F.col("trains")
    is_shifted = F.col("echo")
    points = points.withColumn("echo", F.explode(F.lit([False, True])))
    points = points.withColumn(
        "value", F.col("value") + F.when(is_shifted, tolerance).otherwise(0.0)
    )
    indicators = {
        "train_values": is_train & ~is_shifted,
        "train_echoes": is_train & is_shifted,
        "test_values": ~is_train & ~is_shifted,
        "test_echoes": ~is_train & is_shifted,
    }
    series = Series.of(points, ["symbol", "slot"], ["value", "echo", "position"])
    running_counts = series.with_scans(
        **{name: RunningSum(flag.cast("int")) for name, flag in indicators.items()}
    ).df

    train_cdf_diff = F.col("train_echoes") / F.col("n_train") - F.col(
        "test_values"
    ) / F.col("n_test")
    test_cdf_diff = F.col("test_echoes") / F.col("n_test") - F.col(
        "train_values"
    ) / F.col("n_train")
    out_of_range = ~is_train & F.when(is_shifted, F.col("train_values") == 0).otherwise(
        F.col("train_echoes") == F.col("n_train")
    )
    return running_counts.groupBy("symbol", "slot", "n_train", "n_test").agg(
        F.max(F.greatest(train_cdf_diff, test_cdf_diff)).alias("distance"),
        F.count_if(out_of_range).alias("n_outside"),
        F.bool_or(out_of_range & F.col("latest")).alias("latest_outside"),
    )
