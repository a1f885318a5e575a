"""Train one gradient-boosted classifier per key, using the same algorithm regardless of data or cluster size."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from strikeline.cluster import (
    GroupStats,
    checkpoint,
    join_null_safe,
    max_group_rows,
    compute_group_stats,
    find_skewed_keys,
)
from strikeline.config import ModelConfig
from strikeline.models import trees
from strikeline.models.shards import model_tasks
from strikeline.models.splits import TEST, TRAIN, filter_split
from strikeline.models.spread import fit_distributed, max_rows_per_task
from strikeline.models.storage import (
    MODEL_FIELDS,
    feature_matrix,
    key_values,
    keyed_schema,
    prior_log_odds,
    trees_to_columns,
)

log = logging.getLogger(__name__)


def fit_models(
    train_df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    config: ModelConfig = ModelConfig(),
    tuned_params: Sequence[str] = (),
    extent: GroupStats | None = None,
) -> DataFrame:
    """Fit one model per key from ``symbol``, ``ts``, ``features`` and ``target`` columns, and return the model table.

    Keys are fitted in parallel, each within a single task. Keys too large for one task use distributed training, which
    produces the same model. Keys that do not have both classes are omitted.

    :param tuned_params: key columns that override the hyperparameter of the same name in ``config``.
    :param extent: precomputed upper bounds on the row counts, which avoid computing group statistics.
    """
    train_df = train_df.select(
        *dict.fromkeys((*keys, "symbol", "ts", "features", "target")), draw()
    )
    extent, max_rows = (
        extent or compute_group_stats(train_df, keys),
        config.max_train_rows,
    )
    if max_rows and extent.largest > max_rows:
        with_counts = join_null_safe(
            train_df, find_skewed_keys(train_df, keys, max_rows), keys, "left"
        )
        train_df = with_counts.where(
            sampling_prefilter(F.coalesce("group_rows", F.lit(0)), config)
        ).drop("group_rows")
    schema = keyed_schema(train_df, keys, MODEL_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def fit_group(group: pa.Table) -> pa.Table:
        key = key_values(group, keys)
        model = _fit_model_fields(
            group, replace(config, **{name: key[name] for name in tuned_params})
        )
        return pa.Table.from_pylist([key | model] if model else [], arrow_schema)

    def fit_within_tasks(df: DataFrame) -> DataFrame:
        partitioned = df.repartition(model_tasks(df.sparkSession, extent), *keys)
        return partitioned.groupBy(*keys).applyInArrow(fit_group, schema)

    if extent.largest <= (limit := max_rows_per_task(train_df, config)):
        return fit_within_tasks(train_df)
    skewed_keys = find_skewed_keys(train_df, keys, limit)
    large_df, small_df = (
        join_null_safe(train_df, skewed_keys, keys, how)
        for how in ("left_semi", "left_anti")
    )
    return fit_within_tasks(small_df).union(
        fit_distributed(large_df, keys, config, tuned_params, extent)
    )


def fit_and_hold_out(
    df: DataFrame, config: ModelConfig, extent: GroupStats
) -> tuple[DataFrame, DataFrame]:
    """Fit one model per symbol on the training split, as in ``fit_models``, and return the models and test rows.

    The test rows cover at least the symbols in the model table. ``df`` is evaluated once. If every symbol fits in a
    single task, each model is emitted together with its test rows, so the training rows are never materialized.
    """
    spark = df.sparkSession
    test_schema = df.drop("split").schema
    if extent.largest > max_group_rows(spark):
        df = checkpoint(df)
        return fit_models(
            filter_split(df, TRAIN), config=config, extent=extent
        ), filter_split(df, TEST).drop("split")
    schema = keyed_schema(
        df, ["symbol"], {**MODEL_FIELDS, "held_out": ArrayType(test_schema)}
    )
    arrow_schema = to_arrow_schema(schema)
    model_schema = arrow_schema.remove(len(schema) - 1)

    def fit_group(group: pa.Table) -> pa.Table:
        train, test = (
            group.filter(pc.equal(group["split"], split)) for split in (TRAIN, TEST)
        )
        if not (model := _fit_model_fields(train, config)):
            return arrow_schema.empty_table()
        model_row = pa.Table.from_pylist(
            [key_values(group, ["symbol"]) | model], model_schema
        )
        columns = [test[name].combine_chunks() for name in test_schema.names]
        held_out = pa.ListArray.from_arrays(
            [0, len(test)], pa.StructArray.from_arrays(columns, test_schema.names)
        )
        return pa.table([*model_row.columns, held_out], schema=arrow_schema)

    partitioned = df.select("*", draw()).repartition(
        model_tasks(spark, extent), "symbol"
    )
    models_with_holdout = checkpoint(
        partitioned.groupBy("symbol").applyInArrow(fit_group, schema)
    )
    return models_with_holdout.drop("held_out"), models_with_holdout.select(
        F.inline("held_out")
    )


def _fit_model_fields(table: pa.Table, config: ModelConfig) -> dict[str, Any] | None:
    model = fit_single_model(table, config)
    if model and "trees" in model:
        model.update(trees_to_columns(model.pop("trees")))
    return model


def fits_in_one_pass(
    train_df: DataFrame, config: ModelConfig, extent: GroupStats
) -> bool:
    """Return True if no key needs distributed training or downsampling, so fitting scans the input only once."""
    return extent.largest <= (
        config.max_train_rows or max_rows_per_task(train_df, config)
    )


def draw() -> Column:
    """Return ``draw``, a deterministic sampling key in [0, 1).

    When ``max_train_rows`` is set, each model is trained on the rows with the lowest values.
    """
    return (F.shiftrightunsigned(F.xxhash64("symbol", "ts"), 11) / 2.0**53).alias(
        "draw"
    )


def sampling_prefilter(n_rows: Column, config: ModelConfig) -> Column:
    """Return a pre-shuffle filter that drops rows whose ``draw`` is far too high to be sampled from ``n_rows`` rows."""
    return (
        F.col("draw") * n_rows < 2 * config.max_train_rows + 100
        if config.max_train_rows
        else F.lit(True)
    )


def fit_single_model(table: pa.Table, config: ModelConfig) -> dict[str, Any] | None:
    """Fit one model and return its metadata with ``trees`` on success or ``error`` on failure.

    Return None if the training data does not contain both classes.
    """
    if config.max_train_rows:
        table = table.sort_by("draw")[: config.max_train_rows]
    table = table.sort_by([("ts", "ascending"), ("symbol", "ascending")])
    target = table["target"].to_numpy().astype(float)
    if target.all() or not target.any():
        return None
    model = {
        "n_train": len(target),
        "train_end": table["ts"][-1].as_py(),
        "base_rate": target.mean(),
    }
    try:
        features = np.asarray_chkfinite(feature_matrix(table))
        model["trees"], model["train_log_loss"] = trees.fit(
            features, target, prior_log_odds(target.mean()), config
        )
    except Exception as exc:
        log.exception("fitting a model on %s failed", table["symbol"][0])
        model["error"] = repr(exc)
    return model


def log_failures(failed_df: DataFrame, n_named: int = 20) -> None:
    """Log a warning with the number of failed fits and the first ``n_named`` symbols.

    The executor logs contain every failure with its traceback.
    """
    if symbols := [
        row.symbol for row in failed_df.select("symbol").orderBy("symbol").head(n_named)
    ]:
        total = failed_df.count() if len(symbols) == n_named else len(symbols)
        log.warning(
            "no model for %d symbols, whose fits failed; the first are %s",
            total,
            ", ".join(symbols),
        )


def filter_successful_models(models: DataFrame) -> DataFrame:
    """Return the models that were fitted successfully."""
    return models.where(F.col("error").isNull())
