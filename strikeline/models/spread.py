"""Distributed training for keys too large for a single task, using histograms aggregated across tasks.

Binning, derivatives, split selection and leaf values match ``trees``, whose sums are exact in any order, so the model
is identical to a single-task fit. Each pass over the data builds histograms for a candidate structure of the next
tree, initialized from the previous tree. A pass finalizes at least one more level, and often all of them. All keys
are trained in the same passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from strikeline.cluster import (
    GroupStats,
    checkpoint,
    join_null_safe,
    max_group_rows,
    task_count,
)
from strikeline.config import ModelConfig
from strikeline.functions.numeric import is_false_or_null, is_finite
from strikeline.models import trees
from strikeline.models.storage import (
    MODEL_FIELDS,
    feature_matrix,
    keyed_schema,
    prior_log_odds,
    trees_to_columns,
)
from strikeline.operators.frames import lead
from strikeline.operators.scans import RunningSum, SeriesSum
from strikeline.operators.series import Series

_BLOCK_SCHEMA = "model int, bins binary, target binary, log_odds binary"
# Number of keys whose trees are held in driver memory at once, at about 100 KB per key.
_KEYS_PER_BATCH = 500
# Checkpoint interval for blocks. Each pass reapplies the trees added since the last checkpoint.
_PASSES_PER_CHECKPOINT = 40


class _FitState(NamedTuple):
    """Per-model state sent to tasks: the trees not yet applied to its blocks, and the next tree's candidate splits."""

    recent: list[tuple[np.ndarray, np.ndarray]]
    guess: np.ndarray
    n_slots: int
    config: ModelConfig


def max_rows_per_task(train_df: DataFrame, config: ModelConfig) -> float:
    """Return the row count above which a key needs distributed training, or infinity if ``max_train_rows`` is set."""
    return (
        math.inf
        if config.max_train_rows
        else max_group_rows(train_df.sparkSession, fair_share=1_000_000)
    )


def fit_distributed(
    train_df: DataFrame,
    keys: Sequence[str],
    config: ModelConfig,
    tuned_params: Sequence[str],
    extent: GroupStats,
) -> DataFrame:
    """Fit each key across multiple tasks and return the same model table as ``fit_models``.

    All keys must exceed ``max_rows_per_task`` and be bounded by ``extent``.
    """
    n_keys = min(extent.n_groups, extent.total // max_rows_per_task(train_df, config))
    n_batches = math.ceil(n_keys / _KEYS_PER_BATCH)
    batches = (
        train_df.where(F.pmod(F.xxhash64(*keys), F.lit(n_batches)) == index)
        for index in range(n_batches)
    )
    return reduce(
        DataFrame.union,
        (
            checkpoint(_fit_key_batch(checkpoint(df), keys, config, tuned_params))
            for df in batches
        ),
    )


def _fit_key_batch(
    train_df: DataFrame,
    keys: Sequence[str],
    config: ModelConfig,
    tuned_params: Sequence[str],
) -> DataFrame:
    spark = train_df.sparkSession
    schema = keyed_schema(train_df, keys, MODEL_FIELDS)
    has_invalid_features = F.bool_or(
        F.exists("features", lambda value: is_false_or_null(is_finite(value)))
    )
    summary = train_df.groupBy(*keys).agg(
        F.count("*").alias("n_train"),
        F.max("ts").alias("train_end"),
        F.avg("target").alias("base_rate"),
        F.when(has_invalid_features, "a feature is missing or not finite").alias(
            "error"
        ),
    )
    summary = summary.where("base_rate > 0 AND base_rate < 1").toArrow()
    models: list[dict[str, Any]] = summary.to_pylist()
    summary_with_ids = summary.append_column(
        "model", pa.array(range(len(models)), pa.int32())
    )
    model_lookup = (
        spark.createDataFrame(summary_with_ids)
        .where("error IS NULL")
        .select(*keys, "model", "n_train")
    )
    rows = join_null_safe(train_df, F.broadcast(model_lookup), keys)

    boosters = {
        model_id: trees.BoostingState(
            edges,
            replace(config, **{name: models[model_id][name] for name in tuned_params}),
        )
        for model_id, edges in _bin_edges(rows, config.max_bins).items()
    }
    priors = {
        model_id: prior_log_odds(models[model_id]["base_rate"]) for model_id in boosters
    }
    blocks = _build_binned_blocks(
        rows, boosters, priors, sum(model["n_train"] for model in models)
    )
    for model_id, loss in _boost(blocks, boosters).items():
        models[model_id] |= {
            "train_log_loss": loss / models[model_id]["n_train"],
            **trees_to_columns(boosters[model_id].trees()),
        }
    return spark.createDataFrame(
        pa.Table.from_pylist(models, to_arrow_schema(schema)), schema
    )


def _bin_edges(rows: DataFrame, max_bins: int) -> dict[int, list[np.ndarray]]:
    """Compute ``trees.bin_edges`` for each model and feature using a running count over its distinct values."""
    values = rows.select("model", F.posexplode("features").alias("feature", "value"))
    counts = checkpoint(
        values.groupBy("model", "feature", "value").agg(F.count("*").alias("n"))
    )
    ranked = (
        Series.of(counts, ["model", "feature"], ["value"])
        .numbered()
        .with_frames(following=lead("value"))
    )
    ranked = ranked.with_scans(
        so_far=RunningSum(F.col("n")), total=SeriesSum(F.col("n"))
    ).df
    n_filled, prev_n_filled = (
        F.expr(f"({count}) * {max_bins} div total")
        for count in ("so_far", "so_far - n")
    )
    last_value_fills_bin = (F.col("position") == F.col("series_rows") - 2) & (
        n_filled < max_bins - 1
    )
    is_bin_boundary = (
        (F.col("series_rows") <= max_bins)
        | (n_filled > prev_n_filled)
        | last_value_fills_bin
    )
    cut_points = F.sort_array(
        F.collect_list(
            F.when(is_bin_boundary, F.col("value") / 2 + F.col("following") / 2)
        )
    )
    edges: dict[int, list[np.ndarray]] = {}
    for model_id, _, feature_edges in sorted(
        ranked.groupBy("model", "feature").agg(cut_points).collect()
    ):
        edges.setdefault(model_id, []).append(np.array(feature_edges, float))
    return edges


def _build_binned_blocks(
    rows: DataFrame,
    boosters: Mapping[int, trees.BoostingState],
    priors: Mapping[int, float],
    n_rows: int,
) -> DataFrame:
    """Bin the rows once and pack them into blocks of raw arrays, so each pass reads 18 bytes per row."""
    edges = {model_id: booster.edges for model_id, booster in boosters.items()}
    max_rows = max_group_rows(rows.sparkSession)

    def to_block(shard: pa.Table) -> pa.Table:
        model_id = shard["model"][0].as_py()
        arrays = {
            "bins": trees.to_bins(feature_matrix(shard), edges[model_id]),
            "target": shard["target"].to_numpy().astype(np.uint8),
            "log_odds": np.full(len(shard), priors[model_id]),
        }
        return pa.table(
            {
                "model": shard["model"][:1],
                **{name: [array.tobytes()] for name, array in arrays.items()},
            }
        )

    salted = rows.withColumn(
        "block",
        F.pmod(F.xxhash64("symbol", "ts"), F.ceil(F.col("n_train") * 2 / max_rows)),
    )
    salted = salted.select("model", "block", "features", "target")
    salted = salted.repartition(
        task_count(rows.sparkSession, n_rows, max_rows, 20 * max_rows), "model", "block"
    )
    return salted.groupBy("model", "block").applyInArrow(to_block, _BLOCK_SCHEMA)


def _boost(
    blocks: DataFrame, boosters: Mapping[int, trees.BoostingState]
) -> dict[int, float]:
    """Run all boosting rounds and return each model's total training loss."""
    states = {
        model_id: _FitState(
            [], booster.splits[0].copy(), booster.n_slots, booster.config
        )
        for model_id, booster in boosters.items()
    }
    n_passes = 0
    while active_ids := [
        model_id for model_id, booster in boosters.items() if not booster.finished
    ]:
        if n_passes % _PASSES_PER_CHECKPOINT == 0:
            blocks = checkpoint(_update_log_odds(blocks, states))
            states = {
                model_id: state._replace(recent=[])
                for model_id, state in states.items()
            }
        for model_id, splits, leaf_sums in _find_best_splits(
            blocks, {model_id: states[model_id] for model_id in active_ids}
        ):
            state, splits, upper_levels = (
                states[model_id],
                np.array(splits),
                slice(len(splits) // 2),
            )
            if np.array_equal(splits[upper_levels], state.guess[upper_levels]):
                gradient, hessian, leaf_rows = np.reshape(leaf_sums, (3, -1))
                state.recent.append(
                    (
                        splits,
                        boosters[model_id].add_tree(
                            splits, gradient + 1j * hessian, leaf_rows
                        ),
                    )
                )
            states[model_id] = state._replace(guess=splits)
        n_passes += 1

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_id, _, target, log_odds in _iter_scored_blocks(batches, states):
            yield pa.record_batch(
                {
                    "model": [model_id],
                    "loss": [trees.log_losses(log_odds, target).sum()],
                }
            )

    return dict(
        blocks.mapInArrow(sum_losses, "model long, loss double")
        .groupBy("model")
        .sum("loss")
        .collect()
    )


def _iter_scored_blocks(
    batches: Iterator[pa.RecordBatch], states: Mapping[int, _FitState]
) -> Iterator[tuple]:
    """Yield the model ID, bins, targets and current log-odds of each block whose model is in ``states``."""
    for block in (
        block
        for batch in batches
        for block in batch.to_pylist()
        if block["model"] in states
    ):
        state = states[block["model"]]
        target = np.frombuffer(block["target"], np.uint8)
        bins = np.frombuffer(block["bins"], np.uint8).reshape(-1, len(target))
        log_odds = np.frombuffer(block["log_odds"])
        for splits, leaf_values in state.recent:
            log_odds = (
                log_odds
                + leaf_values[trees.route_to_nodes(bins, splits, state.n_slots)]
            )
        yield block["model"], bins, target, log_odds


def _update_log_odds(blocks: DataFrame, states: Mapping[int, _FitState]) -> DataFrame:
    schema = to_arrow_schema(blocks.schema)

    def rescore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for model_id, *arrays in _iter_scored_blocks(batches, states):
            yield pa.record_batch(
                [[model_id], *([array.tobytes()] for array in arrays)], schema=schema
            )

    return (
        blocks.mapInArrow(rescore, _BLOCK_SCHEMA)
        if any(state.recent for state in states.values())
        else blocks
    )


def _find_best_splits(
    blocks: DataFrame, states: Mapping[int, _FitState]
) -> list[tuple]:
    """Return the best split at each node of each model's candidate tree, along with the leaf sums.

    Only these results are collected to the driver.
    """

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for model_id, bins, target, log_odds in _iter_scored_blocks(batches, states):
            state = states[model_id]
            sums = trees.build_histograms(
                bins,
                trees.loss_derivatives(log_odds, target),
                state.guess,
                state.n_slots,
            )
            totals[model_id] = totals.get(model_id, 0) + sums
        for model_id, total in totals.items():
            yield pa.record_batch({"model": [model_id], "sums": [total.tobytes()]})

    def select_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for partial in (partial for batch in batches for partial in batch.to_pylist()):
            model_id = partial["model"]
            total = total + np.frombuffer(partial["sums"])
        state = states[model_id]
        splits, leaf_sums = trees.find_best_splits(
            total.reshape(3, len(state.guess) // 2 + 1, -1, state.n_slots), state.config
        )
        yield pa.record_batch(
            {"model": [model_id], "splits": [splits], "leaf_sums": [leaf_sums.ravel()]}
        )

    by_model = blocks.mapInArrow(
        build_partial_histograms, "model long, sums binary"
    ).groupBy("model")
    return by_model.applyInArrow(
        select_splits, "model long, splits array<long>, leaf_sums array<double>"
    ).collect()
