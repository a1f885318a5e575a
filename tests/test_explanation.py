"""Tests comparing Shapley values with a brute-force computation over all feature subsets."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest

from strikeline.config import ModelConfig
from strikeline.models.explanation import _extract_leaf_paths, shapley_values
from strikeline.models.trees import NO_SPLIT, Trees
from tests.test_trees import fit_trees, make_synthetic_data


def compute_expected_tree_sum(
    model: Trees, train_rows: np.ndarray, row: np.ndarray, subset: frozenset[int]
) -> float:
    """Sum the expected tree outputs, weighting branches by training row count for features outside `subset`."""

    def traverse(tree: int, node: int, node_rows: np.ndarray) -> float:
        if node >= model.threshold.shape[1]:
            return model.leaf_value[tree, node - model.threshold.shape[1]]
        feature = model.split_feature[tree, node]
        threshold = model.threshold[tree, node]
        if feature == NO_SPLIT:
            return traverse(tree, 2 * node + 1, node_rows)
        branches = (
            node_rows[node_rows[:, feature] <= threshold],
            node_rows[node_rows[:, feature] > threshold],
        )
        if feature in subset:
            branch = int(row[feature] > threshold)
            return traverse(tree, 2 * node + 1 + branch, branches[branch])
        return sum(
            len(child_rows)
            / len(node_rows)
            * traverse(tree, 2 * node + 1 + branch, child_rows)
            for branch, child_rows in enumerate(branches)
        )

    return sum(traverse(tree, 0, train_rows) for tree in range(len(model.threshold)))


@pytest.mark.parametrize("max_depth", [1, 4, 5])
def test_contributions_match_brute_force_shapley_values(max_depth):
    features, target = make_synthetic_data(400)
    _, model, _ = fit_trees(
        features,
        target,
        ModelConfig(n_trees=12, max_depth=max_depth, learning_rate=0.1),
    )
    rows = make_synthetic_data(3, seed=1)[0]
    n = features.shape[1]
    baseline, contributions = shapley_values(model, rows)

    subsets = [
        frozenset(subset)
        for size in range(n + 1)
        for subset in combinations(range(n), size)
    ]
    for row, row_contributions in zip(rows, contributions):
        values = {
            subset: compute_expected_tree_sum(model, features, row, subset)
            for subset in subsets
        }
        marginal_gains = [
            {
                subset: values[subset | {f}] - values[subset]
                for subset in subsets
                if f not in subset
            }
            for f in range(n)
        ]
        expected = [
            sum(
                gain / n / math.comb(n - 1, len(subset))
                for subset, gain in gains.items()
            )
            for gains in marginal_gains
        ]
        np.testing.assert_allclose(
            [baseline, *row_contributions], [values[frozenset()], *expected], atol=1e-13
        )
    assert not contributions[:, -1].any()


def test_model_without_splits_has_zero_contributions():
    features, target = make_synthetic_data(39)
    baseline, contributions = shapley_values(fit_trees(features, target)[1], features)
    assert (
        baseline == 0
        and contributions.shape == features.shape
        and not contributions.any()
    )


def test_each_distinct_path_is_evaluated_once_per_row():
    comparison_counts = []

    class ComparisonCountingArray(np.ndarray):
        def __gt__(self, bounds):
            comparison_counts.append(self.size)
            return np.asarray(self) > bounds

    features, target = make_synthetic_data(400)
    _, model, _ = fit_trees(features, target, ModelConfig(n_trees=12))
    path_features = _extract_leaf_paths(model).feature
    shapley_values(model, features.view(ComparisonCountingArray))
    assert (
        path_features.shape[1] < np.count_nonzero(model.leaf_rows)
        and sum(comparison_counts) == len(features) * path_features.size
    )
