"""Per-prediction feature attribution using exact Shapley values (Lundberg, Erion and Lee, 2018).

Given a subset of known features, a split on any other feature averages its branches, weighted by training row count.
The probability of reaching a leaf is then a product of one factor per feature on its path: 0 or 1 if the feature is
known, otherwise its fraction of the rows. The Shapley value of such a product is the integral of a polynomial
(Owen, 1972), which Gauss-Legendre quadrature evaluates exactly with a few points.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from strikeline.config import MODEL_FEATURES
from strikeline.models.scoring import ask_models
from strikeline.models.trees import NO_SPLIT, Trees, probability
from strikeline.sources.schemas import NUMBER

_BATCH_CELLS = 1 << 15


class _LeafPaths(NamedTuple):
    """The feature, bounds and training row fraction at each step of each root-to-leaf path, plus the leaf values.

    Each feature appears at most once per path. Unused steps are padded with bounds that match every row.
    """

    feature: np.ndarray
    above: np.ndarray
    at_most: np.ndarray
    share: np.ndarray
    value: np.ndarray


def explain(
    df: DataFrame, models: DataFrame, feature_names: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Score rows like ``score`` and decompose the log-odds into a ``baseline`` and per-feature ``contributions``.

    ``top_feature`` is the feature with the largest absolute contribution (the first on ties), or null if all are zero.
    """

    def explain_batch(prior: float, trees: Trees, features: np.ndarray) -> list:
        expected, contributions = shapley_values(trees, features)
        list_array = pa.FixedSizeListArray.from_arrays(
            contributions.ravel(), features.shape[1]
        )
        return [
            probability(prior + trees.predict(features)),
            np.full(len(features), prior + expected),
            list_array,
        ]

    scored = ask_models(
        df,
        models,
        explain_batch,
        prob_up=NUMBER,
        baseline=NUMBER,
        contributions=ArrayType(NUMBER),
    )
    magnitudes = F.array(
        *(F.abs(F.col("contributions")[index]) for index in range(len(feature_names)))
    )
    top = F.get(
        F.lit(list(feature_names)),
        F.array_position(magnitudes, F.array_max(magnitudes)).cast("int") - 1,
    )
    return scored.withColumn("top_feature", F.when(F.array_max(magnitudes) > 0, top))


def shapley_values(trees: Trees, features: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the ensemble's expected value over its training data and the Shapley values for each row and feature."""
    feature, lower, upper, fraction, value = _extract_leaf_paths(trees)
    points, weights = np.polynomial.legendre.leggauss((len(feature) + 1) // 2)
    one_hot = feature[:, :, None] == np.arange(features.shape[1])
    terms = []
    for p_known, weight in zip((points + 1) / 2, weights / 2):
        # Each feature is known with probability p_known. Precompute its factor and effect per unit of the path product.
        outside_factor = (1 - p_known) * fraction
        outside_effect = -weight * value / (1 - p_known)
        inside_effect = (
            weight * value * (1 - fraction) / (outside_factor + p_known)
            - outside_effect
        )[:, :, None] * one_hot
        terms.append(
            (
                p_known,
                outside_factor,
                np.vstack(inside_effect),
                outside_effect[:, None] * one_hot.any(axis=0),
            )
        )
    contributions = np.zeros(features.shape)
    batch_size = max(_BATCH_CELLS // max(feature.size, 1), 1)
    for start in range(0, len(features), batch_size):
        values = features[start : start + batch_size].take(feature, axis=1, mode="wrap")
        inside = ((values > lower) & (values <= upper)).astype(float)
        for p_known, outside_factor, inside_effect, outside_effect in terms:
            product = (inside * p_known + outside_factor).prod(axis=1)
            effects = (inside * product[:, None]).reshape(
                len(values), -1
            ) @ inside_effect + product @ outside_effect
            contributions[start : start + batch_size] += effects
    return float(value @ fraction.prod(axis=0)), contributions


def _extract_leaf_paths(trees: Trees) -> _LeafPaths:
    """Extract the path to every leaf that has training rows, merging identical paths across trees."""
    tree, leaf = np.nonzero(trees.leaf_rows)
    depth = trees.threshold.shape[1].bit_length()
    counts = [
        trees.leaf_rows.reshape(len(trees.leaf_rows), 1 << level, -1).sum(axis=2)
        for level in range(depth + 1)
    ]
    steps = np.zeros((4, depth, len(leaf)))
    feature, lower, upper, fraction = steps
    for level in range(depth):
        parent = leaf >> (depth - level)
        child = leaf >> (depth - level - 1)
        node = parent + (1 << level) - 1
        goes_right = child % 2 == 1
        feature[level], threshold = (
            trees.split_feature[tree, node],
            trees.threshold[tree, node],
        )
        lower[level], upper[level] = np.where(goes_right, threshold, -np.inf), np.where(
            goes_right, np.inf, threshold
        )
        fraction[level] = counts[level + 1][tree, child] / counts[level][tree, parent]
        for ancestor in range(level):
            same_feature = feature[ancestor] == feature[level]
            lower[ancestor, same_feature] = lower[[ancestor, level]].max(axis=0)[
                same_feature
            ]
            upper[ancestor, same_feature] = upper[[ancestor, level]].min(axis=0)[
                same_feature
            ]
            fraction[ancestor, same_feature] *= fraction[level, same_feature]
            steps[:, level, same_feature] = [[NO_SPLIT], [-np.inf], [np.inf], [1.0]]
    path_bytes = (
        steps.transpose(2, 0, 1).flatten().view(f"V{4 * depth * steps.itemsize}")
    )
    _, unique_indices, inverse_indices = np.unique(
        path_bytes, return_index=True, return_inverse=True
    )
    feature, *ranges = steps.take(unique_indices, axis=2)
    return _LeafPaths(
        feature.astype(np.intp),
        *ranges,
        np.bincount(inverse_indices, trees.leaf_value[tree, leaf]),
    )
