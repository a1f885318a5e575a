"""The signal run: refit every model on the price history and publish a list of sized option signals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, IntegerType, StructType

from strikeline.cluster import checkpoint, run_concurrently, max_group_rows
from strikeline.config import RunConfig
from strikeline.functions.clock import time_literal
from strikeline.models.scoring import score
from strikeline.models.shards import model_tasks
from strikeline.models.splits import feature_vector, percent_of_rows
from strikeline.models.spread import max_rows_per_task
from strikeline.models.storage import feature_matrix, prior_log_odds
from strikeline.models.training import (
    draw,
    fit_models,
    fit_single_model,
    log_failures,
    sampling_prefilter,
)
from strikeline.models.trees import probability
from strikeline.operators.bars import bar_series, newest_time, trailing
from strikeline.operators.features import (
    has_features,
    has_features_and_label,
    with_features,
)
from strikeline.operators.rows import latest_per_key
from strikeline.operators.scans import RunningSum, SeriesSum
from strikeline.operators.series import Series
from strikeline.operators.signals import evaluate_forecasts, rank_signals, to_signals
from strikeline.sources.documents import write_snapshot
from strikeline.sources.files import HadoopFileSystem
from strikeline.sources.inputs import Market, StoredBars
from strikeline.sources.schemas import (
    INTEGER,
    NUMBER,
    PLAN_FIELDS,
    SIGNAL_FIELDS,
    TEXT,
    TIME,
    make_struct,
)
from strikeline.sources.tables import save_table

DOCUMENT_NAME = "signals.json"

_DECISIONS_SCHEMA = make_struct(
    as_of=TIME,
    symbol=TEXT,
    n_bars=INTEGER,
    n_clean=INTEGER,
    n_train=INTEGER,
    ts=TIME,
    prob_up=NUMBER,
    status=TEXT,
)
_SIGNALS_SCHEMA = make_struct(
    symbol=TEXT,
    ts=TIME,
    prob_up=NUMBER,
    signal_rank=INTEGER,
    **SIGNAL_FIELDS,
    **PLAN_FIELDS,
)
_COUNT_FIELDS = {"n_bars": INTEGER, "n_clean": INTEGER, "n_train": INTEGER}
_MARKET_STATE_FIELDS = {
    "ts": TIME,
    "spot": NUMBER,
    "vix_level": NUMBER,
    "trend_alignment": IntegerType(),
}
_INPUT_COLUMNS = (
    *_MARKET_STATE_FIELDS,
    "log_return",
    "features",
    "target",
    "clean",
    "scorable",
)
_FORECAST_SCHEMA = make_struct(
    symbol=TEXT,
    **_COUNT_FIELDS,
    **_MARKET_STATE_FIELDS,
    sigma=NUMBER,
    trainable=BooleanType(),
    prob_up=NUMBER,
)
_DECISIONS_WITH_MARKET_SCHEMA = StructType(
    [*_DECISIONS_SCHEMA, *make_struct(spot=NUMBER, vix_level=NUMBER)]
)


class RunOutput(NamedTuple):
    """What a run leaves in its folder: the tables ``decisions`` and ``signals``, and ``signals.json``."""

    spark: SparkSession
    folder: str

    def decisions(self, with_market: bool = False) -> DataFrame:
        """Return one row per instrument; its status is the first check that failed, or ``signal`` if all passed.

        ``with_market`` adds the ``spot`` and ``vix_level`` of the scored bar.
        """
        schema = _DECISIONS_WITH_MARKET_SCHEMA if with_market else _DECISIONS_SCHEMA
        return self.spark.read.schema(schema).parquet(f"{self.folder}/decisions")

    def signals(self) -> DataFrame:
        """Return one ranked row per signal."""
        return self.spark.read.schema(_SIGNALS_SCHEMA).parquet(f"{self.folder}/signals")


def _build_model_inputs(
    bars: Series, vol_index: DataFrame, config: RunConfig
) -> Series:
    """Compute each bar's market state, features, target, and ``clean`` and ``scorable`` flags."""
    computed = with_features(bars, vol_index, config=config.features).with_columns(
        {
            "clean": F.coalesce(has_features_and_label(), F.lit(False)),
            "scorable": F.coalesce(
                has_features() if config.score_newest else has_features_and_label(),
                F.lit(False),
            ),
            "spot": F.col("close"),
            "features": feature_vector(config.model),
        }
    )
    return computed.only(*_INPUT_COLUMNS)


def _select_forecast_rows(inputs: Series, config: RunConfig) -> DataFrame:
    """Select each series' training rows (``trains``), its ``recent`` rows, and its first bar so it is never empty."""
    is_clean = F.col("clean")
    is_scorable = F.col("scorable")
    increments = {
        "bars": F.lit(1),
        "clean": is_clean.cast("int"),
        "scorable": is_scorable.cast("int"),
    }
    with_counts = inputs.with_scans(
        **{
            f"{name}_so_far": RunningSum(increment)
            for name, increment in increments.items()
        },
        **{f"n_{name}": SeriesSum(increment) for name, increment in increments.items()},
    )
    n_train = percent_of_rows(F.col("n_clean"), config.model.train_percent)
    split_columns = {
        "n_train": n_train,
        "trains": is_clean
        & (F.col("clean_so_far") <= n_train)
        & sampling_prefilter(n_train, config.model),
        "recent": is_scorable
        & (
            F.col("scorable_so_far")
            > F.col("n_scorable") - config.features.volatility_bars
        ),
    }
    selected = (
        with_counts.select("*", draw())
        .withColumns(split_columns)
        .where("trains OR recent OR bars_so_far = 1")
    )
    return selected.select(
        "symbol",
        *_COUNT_FIELDS,
        *_MARKET_STATE_FIELDS,
        "log_return",
        "features",
        "target",
        "draw",
        "trains",
        "recent",
    )


def forecast(
    bars: DataFrame,
    vol_index: DataFrame,
    config: RunConfig = RunConfig(),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Return row counts, the latest market state and ``prob_up`` (if a model was fitted) per symbol with a valid bar.

    A single shuffle co-locates each symbol's bars, so one task computes its features, fits its model and scores it.
    Only symbols with too many training rows for one task fall back to distributed training.

    :param sized_by: a table that is cheaper to count than ``bars`` and has at least as many rows per symbol.
    """
    schema = to_arrow_schema(_FORECAST_SCHEMA)
    sampling_columns = [draw()] if config.model.max_train_rows else []

    def fit_and_predict(
        record: dict[str, Any], train_rows: pa.Table, recent_rows: pa.Table
    ) -> pa.Table:
        model = fit_single_model(train_rows, config.model)
        if record["n_clean"]:
            latest_row = recent_rows[-1:]
            returns = recent_rows["log_return"].to_numpy()
            record.update(
                *latest_row.select(list(_MARKET_STATE_FIELDS)).to_pylist(),
                trainable=model is not None,
            )
            if len(returns) > 1:
                record["sigma"] = np.std(returns - returns[0], ddof=1) * math.sqrt(
                    config.features.bars_per_year
                )
            if model and "trees" in model:
                [record["prob_up"]] = probability(
                    prior_log_odds(model["base_rate"])
                    + model["trees"].predict(feature_matrix(latest_row))
                )
        return pa.Table.from_pylist([record], schema)

    def forecast_full_series(rows: pa.Table) -> pa.Table:
        time_order = rows["ts"].to_numpy().argsort(kind="stable")
        clean_idx, scorable_idx = (
            time_order[rows[flag].to_numpy()[time_order]]
            for flag in ("clean", "scorable")
        )
        n_train = math.floor(len(clean_idx) * config.model.train_percent / 100)
        record = {
            "symbol": rows["symbol"][0].as_py(),
            "n_bars": len(rows),
            "n_clean": len(clean_idx),
            "n_train": n_train,
        }
        return fit_and_predict(
            record,
            rows.take(clean_idx[:n_train]),
            rows.take(scorable_idx[-config.features.volatility_bars :]),
        )

    def forecast_prefiltered(rows: pa.Table) -> pa.Table:
        [record] = rows.select(["symbol", *_COUNT_FIELDS])[:1].to_pylist()
        return fit_and_predict(
            record,
            rows.filter(rows["trains"]),
            rows.filter(rows["recent"]).sort_by("ts"),
        )

    series = bar_series(
        bars, tasks_for=model_tasks, sized_by=bars if sized_by is None else sized_by
    )
    inputs = _build_model_inputs(series, vol_index, config)
    if series.extent.largest <= max_group_rows(bars.sparkSession):
        # Each series fits in one task, so count rows in the UDF to avoid a window and three totals on every bar.
        return (
            inputs.select("symbol", *_INPUT_COLUMNS, *sampling_columns)
            .groupBy("symbol")
            .applyInArrow(forecast_full_series, _FORECAST_SCHEMA)
        )

    rows, max_rows = _select_forecast_rows(inputs, config), max_rows_per_task(
        bars, config.model
    )
    if series.extent.largest <= max_rows:
        return rows.groupBy("symbol").applyInArrow(
            forecast_prefiltered, _FORECAST_SCHEMA
        )

    rows, is_large = checkpoint(rows), F.col("n_train") > max_rows
    models = checkpoint(
        fit_models(rows.where(is_large & F.col("trains")), config=config.model)
    )
    latest_rows = latest_per_key(
        rows.where(is_large & F.col("recent")).select("symbol", "ts", "features"),
        ["symbol"],
        ["ts"],
    )
    predictions = score(latest_rows, models).select(
        "symbol", F.col("prob_up").alias("answer")
    )
    predictions = models.select("symbol", F.lit(True).alias("fitted")).join(
        predictions, "symbol", "left"
    )
    remaining_rows = rows.where(~is_large | F.col("recent")).withColumn(
        "trains", F.col("trains") & ~is_large
    )
    repartitioned = remaining_rows.repartition(
        model_tasks(bars.sparkSession, series.extent), "symbol"
    )
    forecasts = (
        repartitioned.groupBy("symbol")
        .applyInArrow(forecast_prefiltered, _FORECAST_SCHEMA)
        .join(predictions, "symbol", "left")
    )
    merged_columns = {
        "trainable": F.coalesce("fitted", "trainable"),
        "prob_up": F.coalesce("answer", "prob_up"),
    }
    return forecasts.withColumns(merged_columns).select(_FORECAST_SCHEMA.names)


def compute_decisions(
    market: Market,
    as_of: datetime | None,
    config: RunConfig = RunConfig(),
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Fit, score and evaluate every instrument over the lookback window ending at ``as_of``, returning one row each.

    :param sized_by: a table that is cheaper to count than the bars and has the ``symbol`` and ``ts`` of each.
    """

    def filter_to_run(rows: DataFrame) -> DataFrame:
        return trailing(rows, as_of, config.lookback_days).join(
            market.instruments, "symbol", "left_semi"
        )

    vol_index = trailing(market.vol_index, as_of, config.lookback_days)
    forecasts = forecast(
        filter_to_run(market.bars),
        vol_index,
        config,
        None if sized_by is None else filter_to_run(sized_by),
    )
    instrument_forecasts = (
        market.instruments.select("symbol")
        .join(forecasts, "symbol", "left")
        .fillna(0, list(_COUNT_FIELDS))
    )
    status = (
        F.when((F.col("n_bars") == 0) | F.lit(vol_index.isEmpty()), "no_data")
        .when(F.col("n_clean") == 0, "no_clean_rows")
        .when(~F.col("trainable"), "single_class")
        .when(F.col("prob_up").isNull(), "model_error")
        .otherwise(F.col("status"))
    )
    # Checkpoint to truncate the plan. Otherwise an empty history constant-folds every trade column to null, and
    # Spark's constraint propagation across so many equal columns takes exponential time.
    return evaluate_forecasts(
        checkpoint(instrument_forecasts), market.instruments, config.trade
    ).withColumn("status", status)


def run_signals(
    market: Market,
    output_dir: str,
    as_of: datetime | None = None,
    config: RunConfig = RunConfig(),
    sized_by: DataFrame | None = None,
) -> RunOutput:
    """Run the signal job at ``as_of`` (default: the latest bar timestamp) and overwrite its outputs.

    The JSON document is written last. ``sized_by`` is passed to ``compute_decisions``.
    """
    spark, as_of = market.bars.sparkSession, as_of or newest_time(market.bars)
    decisions = checkpoint(compute_decisions(market, as_of, config, sized_by))

    def write_decisions() -> None:
        timestamped = decisions.withColumn("as_of", time_literal(as_of))
        save_table(
            timestamped.select(_DECISIONS_WITH_MARKET_SCHEMA.names),
            f"{output_dir}/decisions",
        )
        log_failures(decisions.where(F.col("status") == "model_error"))

    def write_signals() -> DataFrame:
        ranked = rank_signals(to_signals(decisions, config.trade))
        return save_table(ranked.select(_SIGNALS_SCHEMA.names), f"{output_dir}/signals")

    _, signals = run_concurrently(spark, write_decisions, write_signals)
    write_snapshot(signals, f"{output_dir}/{DOCUMENT_NAME}", as_of)
    return RunOutput(spark, output_dir)


def run_on_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    as_of: datetime | None = None,
    config: RunConfig = RunConfig(),
    instruments: DataFrame | None = None,
) -> RunOutput:
    """Run the signal job on a data folder, optionally overriding its universe with ``instruments``.

    Session partitions outside the lookback window are not listed.
    """
    stored_bars = StoredBars.of(spark, data_dir)
    as_of = as_of or stored_bars.newest_time()
    market = Market.read(
        spark, data_dir, stored_bars.trailing(as_of, config.lookback_days)
    )
    if instruments is not None:
        market = market._replace(instruments=instruments)
    return run_signals(market, output_dir, as_of, config)


def get_month_end_times(bars: DataFrame) -> list[datetime]:
    """Return the timestamp of the last bar of each calendar month, in ascending order."""
    month_ends = bars.groupBy(F.trunc(F.col("ts").cast("date"), "month")).agg(
        F.max("ts").alias("last")
    )
    return sorted(row["last"] for row in month_ends.collect())


def backfill(
    market: Market,
    output_dir: str,
    as_of_times: Sequence[datetime],
    config: RunConfig = RunConfig(),
    *,
    repeat: bool = False,
    concurrent_runs: int = 3,
) -> DataFrame:
    """Run the signal job for each as-of time, each into its own folder, and return the combined decisions.

    A run is complete once its JSON document exists, and is then skipped unless ``repeat`` is set. Several runs are
    submitted concurrently, so that the low-parallelism stages of one overlap with the highly parallel ones of another.
    """
    spark = market.bars.sparkSession
    folders = {
        as_of: f"{output_dir}/{as_of.isoformat().replace(':', '')}"
        for as_of in as_of_times
    }

    def run_if_needed(as_of: datetime) -> None:
        if repeat or not HadoopFileSystem(spark).exists(
            f"{folders[as_of]}/{DOCUMENT_NAME}"
        ):
            run_signals(market, folders[as_of], as_of, config)

    run_concurrently(
        spark,
        *(partial(run_if_needed, as_of) for as_of in folders),
        at_most=concurrent_runs,
    )
    return spark.read.schema(_DECISIONS_SCHEMA).parquet(
        *(f"{folder}/decisions" for folder in folders.values())
    )
