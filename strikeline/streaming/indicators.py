"""Streaming jobs that update indicators and model scores as bars arrive."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from strikeline.cluster import checkpoint, run_concurrently
from strikeline.config import FeatureConfig, RunConfig
from strikeline.functions.clock import time_literal
from strikeline.functions.numeric import is_false_or_null
from strikeline.jobs.champions import Champions
from strikeline.jobs.feature_store import FeatureStates
from strikeline.jobs.history import BarHistory, DownloadValidator
from strikeline.jobs.incremental import STATE, SessionStates
from strikeline.jobs.training import train_models
from strikeline.models.scoring import score
from strikeline.models.shards import model_tasks
from strikeline.models.splits import feature_vector
from strikeline.models.storage import load_models
from strikeline.operators import indicators
from strikeline.operators.bars import BAR_ORDER, newest_time, valid_bars
from strikeline.operators.features import has_features, has_features_and_label
from strikeline.operators.series import Series
from strikeline.sources.files import HadoopFileSystem
from strikeline.sources.schemas import BAR_KEY, INTEGER, NUMBER, TEXT, TIME, make_struct
from strikeline.sources.tables import single_partition
from strikeline.sources.versions import VersionedTable
from strikeline.streaming.runner import MarketJob, StreamJob

_CURRENT_INDICATORS_SCHEMA = make_struct(
    symbol=TEXT,
    ts=TIME,
    n_bars=INTEGER,
    close=NUMBER,
    atr_14=NUMBER,
    rsi_14=NUMBER,
    obv=INTEGER,
    vwap=NUMBER,
    ema_fast=NUMBER,
    ema_slow=NUMBER,
    trend_alignment=IntegerType(),
)
_BAR_SCORES_SCHEMA = make_struct(
    symbol=TEXT, ts=TIME, spot=NUMBER, trend_alignment=IntegerType(), prob_up=NUMBER
)


def _with_live_indicators(bars: Series, config: FeatureConfig) -> Series:
    return indicators.with_indicators(
        bars,
        indicators.bar_count(),
        indicators.atr(config.wilder_bars),
        indicators.rsi(config.wilder_bars),
        indicators.obv(),
        indicators.session_vwap(),
        indicators.ema_trend(config.fast_span, config.slow_span),
        state=STATE,
    )


class CurrentIndicators(StreamJob):
    """Maintains each symbol's indicators as of its latest bar. Late bars are applied in event-time order."""

    input_table = "bars"

    def __init__(
        self, spark: SparkSession, output_dir: str, config: RunConfig = RunConfig()
    ) -> None:
        super().__init__(spark, output_dir, config)
        self._history = BarHistory(spark, output_dir)
        compute_indicators = partial(_with_live_indicators, config=config.features)
        self._states = SessionStates(
            spark,
            f"{output_dir}/states",
            compute_indicators,
            looks_back=1,
            looks_ahead=0,
        )
        self._current = VersionedTable(
            spark,
            f"{output_dir}/indicators",
            _CURRENT_INDICATORS_SCHEMA,
            ["symbol"],
            single_partition(),
        )

    def apply(self, batch: DataFrame) -> None:
        self._history.add(batch)
        affected = self._states.advance(self._history, valid_bars(batch))
        self._current.upsert(affected.where(F.col("next_session").isNull()))

    def result(self) -> DataFrame:
        return self._current.read()


class BarScoring(MarketJob):
    """Scores downloaded bars that are newer than the historical market data, using models trained once on that data.

    A late or revised bar or index reading also corrects subsequent scores.
    """

    input_table = "raw_bars"
    _schema = _BAR_SCORES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        config: RunConfig = RunConfig(),
    ) -> None:
        super().__init__(spark, data_dir, output_dir, config)
        self._intake = DownloadValidator(spark, output_dir)
        self._history = BarHistory(spark, output_dir)
        self._scores = VersionedTable(
            spark, f"{output_dir}/scores", self._schema, BAR_KEY
        )
        self._files = HadoopFileSystem(spark)
        self._fitted_note = f"{output_dir}/models.fitted_until"

    def prepare(self) -> None:
        if not self._files.exists(self._fitted_note):
            bars = self.market().bars
            run_concurrently(
                self.spark,
                lambda: self._fit(self._first_features(bars)),
                lambda: self._history.seed(bars),
            )
            self._files.write_note(
                self._fitted_note, (newest_time(bars) or datetime.max).isoformat()
            )

    def _states(self) -> FeatureStates:
        return FeatureStates(
            self.output_dir, self.market().vol_index, self.config.features
        )

    def _first_features(self, bars: DataFrame) -> DataFrame:
        return self._states().start(bars).where(has_features_and_label())

    def _fit(self, features: DataFrame) -> None:
        series = Series.of(
            features,
            ["symbol"],
            BAR_ORDER,
            sized_by=self.market().bars,
            tasks_for=model_tasks,
        )
        train_models(series, self.output_dir, self.config.model)

    def apply(self, batch: DataFrame) -> None:
        valid_downloads = self._intake.screen(batch)
        self._history.merge(valid_downloads)
        self._states().advance(self._history, valid_downloads, self._score)

    def _score(self, affected: DataFrame) -> None:
        training_cutoff = datetime.fromisoformat(
            self._files.read_note(self._fitted_note)
        )
        affected = affected.where(F.col("ts") > time_literal(training_cutoff))
        scored = self._forecast(
            affected.where(has_features()).withColumn("spot", F.col("close"))
        )
        self._scores.upsert(
            scored, withdrawn=affected.where(is_false_or_null(has_features()))
        )

    def _forecast(self, features: DataFrame) -> DataFrame:
        model_input = features.select(
            *BAR_KEY, "spot", "trend_alignment", feature_vector(self.config.model)
        )
        return score(model_input, load_models(self.spark, f"{self.output_dir}/models"))

    def result(self) -> DataFrame:
        return self._scores.read()


class ChampionScoring(BarScoring):
    """Scores each new bar with the per-symbol or pooled model, whichever performed better on held-out bars.

    Symbols with too little history for their own model, or listed after training, are also scored.
    """

    _schema = StructType([*_BAR_SCORES_SCHEMA, *make_struct(model=TEXT)])

    def _champions(self) -> Champions:
        return Champions(self.spark, self.output_dir, self.config.model)

    def _fit(self, features: DataFrame) -> None:
        self._champions().fit(features)

    def _forecast(self, features: DataFrame) -> DataFrame:
        required_cols = dict.fromkeys(
            (*BAR_KEY, "spot", "trend_alignment", *self.config.model.features)
        )
        return self._champions().score(features.select(*required_cols))
