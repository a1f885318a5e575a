"""Model table storage: one row per fitted model, with trees serialized as plain arrays that any engine can read."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType, StructType

from strikeline.models.trees import NO_SPLIT, Trees
from strikeline.sources.schemas import INTEGER, NUMBER, TEXT, TIME, make_struct

# A failed fit has no trees and records the reason in ``error``.
MODEL_FIELDS = {
    "n_train": INTEGER,
    "train_end": TIME,
    "base_rate": NUMBER,
    "train_log_loss": NUMBER,
    "error": TEXT,
    "split_feature": ArrayType(ShortType()),
    "threshold": ArrayType(NUMBER),
    "leaf_value": ArrayType(NUMBER),
    "leaf_rows": ArrayType(INTEGER),
}


def keyed_schema(
    df: DataFrame, keys: Sequence[str], fields: Mapping[str, Any]
) -> StructType:
    """Build a schema from the key columns of ``df`` followed by ``fields``."""
    return make_struct(**{key: df.schema[key].dataType for key in keys}, **fields)


def key_values(group: pa.Table, keys: Sequence[str]) -> dict[str, Any]:
    """Return the grouping key values from the first row of a group."""
    return {key: group[key][0].as_py() for key in keys}


def prior_log_odds(base_rate: float) -> float:
    """Return the initial log-odds for boosting."""
    return math.log(base_rate / (1.0 - base_rate))


def trees_to_columns(trees: Trees) -> dict[str, np.ndarray]:
    """Flatten trees into the array columns of a model row, in tree order."""
    return {name: array.ravel() for name, array in trees._asdict().items()}


def trees_from_model(model: pa.Table) -> Trees:
    """Deserialize the trees in a model row.

    Each tree has one more leaf than internal nodes, so the tree count is the difference between the two totals.
    """
    flat = Trees(*(model[name][0].values.to_numpy() for name in Trees._fields))
    n_trees = len(flat.leaf_value) - len(flat.threshold)
    return Trees(*(array.reshape(n_trees, -1) for array in flat))


def feature_matrix(table: pa.Table) -> np.ndarray:
    """Convert the ``features`` column to a matrix with one row per vector; nulls become NaN."""
    return (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(table.num_rows, -1)
    )


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read a model table keyed by symbol from Parquet."""
    return spark.read.schema(make_struct(symbol=TEXT, **MODEL_FIELDS)).parquet(path)


def split_counts(
    models: DataFrame, feature_names: Sequence[str], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Count the splits on each ``feature`` in each model."""
    splits = F.col("split_feature")
    counts = [
        F.struct(
            F.lit(name).alias("feature"),
            (F.size(splits) - F.size(F.array_remove(splits, index))).alias("n_splits"),
        )
        for index, name in enumerate(feature_names)
    ]
    counts_df = models.select(*keys, F.inline(F.array(*counts)))
    return counts_df.withColumn("n_splits", F.col("n_splits").cast("long"))


def tree_nodes(
    models: DataFrame, feature_names: Sequence[str], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return one row per tree node, with everything needed to score without this library.

    Traverse each ``tree`` from ``node`` 0, following ``left_node`` if the ``feature`` is at most the
    ``threshold`` and ``right_node`` otherwise. The probability is the logistic function of ``base_log_odds``
    plus the ``leaf_value`` reached in every tree.
    """
    fitted = models.where(F.col("error").isNull()).selectExpr(
        "*",
        "ln(base_rate / (1 - base_rate)) AS base_log_odds",
        "size(leaf_value) - size(threshold) AS n_trees",
        "int(size(leaf_value) / n_trees) AS n_leaves",
    )
    nodes = (
        fitted.selectExpr("*", "explode(sequence(0, n_trees - 1)) AS tree")
        .selectExpr("*", "explode(sequence(0, 2 * n_leaves - 2)) AS node")
        .where(
            f"node = 0 OR split_feature[tree * (n_leaves - 1) + shiftright(node - 1, 1)] != {NO_SPLIT}"
        )
        .selectExpr(
            "*",
            "length(bin(node + 1)) - 1 AS depth",
            "shiftright(n_leaves, depth) AS leaves_below",
            "tree * n_leaves + (node + 1) * leaves_below - n_leaves AS first_leaf",
            "if(node < n_leaves - 1, tree * (n_leaves - 1) + node, NULL) AS inner_index",
            f"nullif(split_feature[inner_index], {NO_SPLIT}) AS feature_index",
        )
    )
    is_split = F.col("feature_index").isNotNull()
    return nodes.select(
        *keys,
        "tree",
        "node",
        "depth",
        (~is_split).alias("is_leaf"),
        F.get(F.lit(list(feature_names)), "feature_index").alias("feature"),
        F.when(is_split, F.get("threshold", "inner_index")).alias("threshold"),
        F.when(is_split, 2 * F.col("node") + 1).alias("left_node"),
        F.when(is_split, 2 * F.col("node") + 2).alias("right_node"),
        F.when(~is_split, F.get("leaf_value", "first_leaf")).alias("leaf_value"),
        "base_log_odds",
    )
