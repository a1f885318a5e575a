"""Tests for the gradient boosting calculations, checked against a brute-force split search."""

from __future__ import annotations

import math
from unittest.mock import Mock

import numpy as np
import pytest

from strikeline.config import ModelConfig
from strikeline.models import trees
from tests.support import mean_log_loss


def make_synthetic_data(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    features = np.column_stack(
        [rng.normal(size=(n_rows, 3)), rng.integers(-1, 2, n_rows), np.ones(n_rows)]
    )
    log_odds = features[:, 0] + features[:, 1] * features[:, 3] - 0.3
    return features, (rng.random(n_rows) < trees.probability(log_odds)).astype(float)


def fit_trees(features, target, config=ModelConfig()):
    prior = math.log(target.mean() / (1 - target.mean()))
    return prior, *trees.fit(features, target, prior, config)


def test_single_split_matches_manual_calculation():
    features = np.arange(40.0)[:, None]
    target = np.repeat([0.0, 1.0], 20)
    _, model, _ = fit_trees(features, target, ModelConfig(n_trees=1, max_depth=1))
    assert model.threshold.tolist() == [[19.5]]
    # Each leaf has gradient magnitude 20 * 0.5 and Hessian 20 * 0.25, with an L2 penalty of 20.
    assert model.leaf_value[0] == pytest.approx([-0.015 * 10 / 25, 0.015 * 10 / 25])


def test_second_split_uses_per_row_hessians():
    """The first tree predicts -20 / 10.01 for the 40 rows on the left and 0 for the 80 on the right.

    Each row on the left then has gradient 0.119 and Hessian 0.105, so repeating that split has gain
    4.78 ** 2 / 4.22 = 5.41. The other feature separates 40 rows with gradient -4 and Hessian 10, for a gain of
    4 ** 2 / 10.01 + 8.78 ** 2 / 14.22 = 7.02 if 24 are positive, but 2 ** 2 / 10.01 + 6.78 ** 2 / 14.22 = 3.63
    if 22 are. With a constant Hessian of 0.25 it would be selected in that case too, with gain 2.70 versus 2.28.
    """
    features = np.repeat([[0.0, 0.0], [1.0, 0.0], [1.0, 1.0]], 40, axis=0)
    config = ModelConfig(n_trees=2, max_depth=1, learning_rate=1.0, l2=0.01)
    for n_positive, second_feature in ((24, 1), (22, 0)):
        target = np.repeat(
            [0.0, 1.0, 0.0, 1.0],
            [40 + n_positive, 40 - n_positive, 40 - n_positive, n_positive],
        )
        model, _ = trees.fit(features, target, 0.0, config)
        assert model.split_feature.ravel().tolist() == [0, second_feature]
    np.testing.assert_allclose(
        model.leaf_value, [[-20 / 10.01, 0], [-4.78 / 4.22, 0]], atol=0.002
    )


@pytest.mark.parametrize("memo_bytes", [2**30, 0], ids=["remembering", "forgetting"])
def test_splits_are_optimal_and_leaf_values_are_newton_steps(monkeypatch, memo_bytes):
    monkeypatch.setattr(trees, "_MEMO_BYTES", memo_bytes)
    config = ModelConfig(n_trees=25, max_depth=3, learning_rate=0.1, l2=5.0)
    features, target = make_synthetic_data(500)
    prior, model, loss = fit_trees(features, target, config)
    edges = [
        trees.bin_edges(*np.unique(column, return_counts=True), config.max_bins)
        for column in features.T
    ]
    split_masks = np.array(
        [
            column <= edge
            for column, column_edges in zip(features.T, edges)
            for edge in column_edges
        ]
    )
    log_odds = np.full(len(target), prior)

    for split_feature, threshold, leaf_value, leaf_rows in zip(*model):
        prob_up = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = prob_up - target, prob_up * (1 - prob_up)

        def score(*node_masks, gradient=gradient, hessian=hessian):
            return sum(
                gradient[mask].sum() ** 2 / (hessian[mask].sum() + config.l2)
                for mask in node_masks
            )

        nodes = [np.ones(len(target), bool)]
        for feature, edge, rows in zip(split_feature, threshold, nodes):
            candidates = [(rows & mask, rows & ~mask) for mask in split_masks]
            best_score = max(
                [
                    score(rows),
                    *(
                        score(*split)
                        for split in candidates
                        if min(map(np.sum, split)) >= 20
                    ),
                ]
            )
            left = features[:, feature] <= edge
            nodes += [rows & left, rows & ~left]
            assert score(*nodes[-2:]) == pytest.approx(best_score)
        for value, n_rows, rows in zip(leaf_value, leaf_rows, nodes[len(threshold) :]):
            assert n_rows == rows.sum() and (
                n_rows == 0 or n_rows >= config.min_leaf_rows
            )
            assert value == pytest.approx(
                -0.1 * gradient[rows].sum() / (hessian[rows].sum() + config.l2)
            )
            log_odds[rows] += value

    np.testing.assert_allclose(prior + model.predict(features), log_odds)
    assert loss == pytest.approx(mean_log_loss(trees.probability(log_odds), target))


def test_predicts_base_rate_when_too_few_rows_to_split():
    features, target = make_synthetic_data(39)
    prior, model, loss = fit_trees(features, target)
    assert (model.split_feature == trees.NO_SPLIT).all()
    assert not model.predict(features).any()
    assert loss == pytest.approx(mean_log_loss(target.mean(), target), abs=1e-14)


def test_learns_synthetic_signal():
    features, target = make_synthetic_data(6000)
    prior, model, _ = fit_trees(features[:4000], target[:4000])
    prob_up = trees.probability(prior + model.predict(features[4000:]))
    assert (
        mean_log_loss(prob_up, target[4000:])
        < mean_log_loss(target[:4000].mean(), target[4000:]) - 0.08
    )


def test_bins_respect_max_bins_and_have_equal_frequency():
    values = np.arange(100_000.0)
    edges = trees.bin_edges(values, np.ones(len(values)), 255)
    assert len(edges) == 254
    assert np.ptp(np.bincount(trees.to_bins(values[:, None], [edges])[0])) <= 1


def test_bin_count_equals_distinct_values_up_to_max_bins():
    assert [
        len(trees.bin_edges(np.arange(float(n)), np.ones(n), 255)) + 1
        for n in (60, 255, 400)
    ] == [60, 255, 255]


def test_small_nodes_sum_over_rows_instead_of_all_bins(monkeypatch):
    features, target = make_synthetic_data(300)
    monkeypatch.setattr(np, "add", add_spy := Mock(wraps=np.add))
    fit_trees(features, target, ModelConfig(n_trees=20))
    input_sizes = [call.args[0].size for call in add_spy.accumulate.call_args_list]
    assert np.median(input_sizes) < features.shape[1] * 256 / 2


@pytest.mark.parametrize(
    "n_rows, max_bins, l2",
    [(90, 255, 0.01), (700, 256, 20), (6000, 256, 0.3), (4000, 3, 1)],
)
def test_single_task_fit_matches_histogram_based_fit(n_rows, max_bins, l2):
    config = ModelConfig(n_trees=8, learning_rate=0.2, max_bins=max_bins, l2=l2)
    features, target = make_synthetic_data(n_rows)
    # Duplicated and negated features create ties, which both implementations must break the same way.
    features = np.column_stack(
        [features, features[:, 3], features[:, 3], -features[:, 0]]
    )
    edges = [
        trees.bin_edges(*np.unique(column, return_counts=True), max_bins)
        for column in features.T
    ]
    bins = trees.to_bins(features, edges)
    expected = trees.BoostingState(edges, config)
    log_odds = np.zeros(n_rows)
    while not expected.finished:
        splits = np.zeros(15, np.intp)
        derivatives = trees.loss_derivatives(log_odds, target)
        for _ in range(config.max_depth):
            splits, sums = trees.find_best_splits(
                trees.build_histograms(bins, derivatives, splits, expected.n_slots),
                config,
            )
        leaf_values = expected.add_tree(splits, sums[0] + 1j * sums[1], sums[2])
        log_odds += leaf_values[trees.route_to_nodes(bins, splits, expected.n_slots)]
    np.testing.assert_equal(
        trees.fit(features, target, 0.0, config)[0], expected.trees()
    )


def test_nodes_with_same_rows_are_reused_regardless_of_split_order(monkeypatch):
    features, target = make_synthetic_data(600)
    monkeypatch.setattr(trees, "_Node", node_spy := Mock(wraps=trees._Node))
    fit_trees(features, target)
    row_sets = [tuple(call.args[0]) for call in node_spy.call_args_list]
    assert len(row_sets) == len(set(row_sets)) > 100


def test_only_smaller_child_materializes_row_indices(monkeypatch):
    features, target = make_synthetic_data(2000)
    nodes, node_cls = [], trees._Node

    def record_node(*fields):
        nodes.append(node_cls(*fields))
        return nodes[-1]

    monkeypatch.setattr(trees, "_Node", record_node)
    fit_trees(features, target)
    materialized_sizes = [len(node.rows) for node in nodes[1:] if node.rows is not None]
    assert (
        20 < len(materialized_sizes) < 0.6 * len(nodes)
        and max(materialized_sizes) <= len(target) / 2
    )


def test_loss_derivatives_match_closed_form_at_extreme_log_odds():
    log_odds = np.array([-1e4, -31.0, -0.3, 0.0, 2.5, 31.0, 1e4])
    target = np.array([1.0, 0, 1, 0, 1, 1, 0])
    prob_up = trees.probability(log_odds)
    expected = (
        np.rint((prob_up - target + 1j * prob_up * (1 - prob_up)) * 2**28) / 2**28
    )
    np.testing.assert_array_equal(trees.loss_derivatives(log_odds, target), expected)
