"""Build the feature table and refresh it incrementally as bars arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from strikeline.config import FeatureConfig
from strikeline.functions.clock import session_date
from strikeline.functions.numeric import is_false_or_null
from strikeline.jobs.history import BarHistory
from strikeline.jobs.incremental import STATE, SessionStates
from strikeline.operators import indicators
from strikeline.operators.bars import bar_series
from strikeline.operators.features import (
    FEATURE_COLUMNS,
    has_features_and_label,
    with_features,
)
from strikeline.operators.series import Series
from strikeline.sources.files import HadoopFileSystem
from strikeline.sources.schemas import (
    BAR_KEY,
    NUMBER,
    TABLE_SCHEMAS,
    TEXT,
    TIME,
    make_struct,
)
from strikeline.sources.tables import StoredTable, single_partition
from strikeline.sources.versions import VersionedTable

_FEATURE_TYPE_OVERRIDES = {
    "symbol": TEXT,
    "ts": TIME,
    "trend_alignment": IntegerType(),
    "target": IntegerType(),
}
FEATURE_SCHEMA = make_struct(
    **{name: _FEATURE_TYPE_OVERRIDES.get(name, NUMBER) for name in FEATURE_COLUMNS}
)
# Once files average at least this many rows, merging them is not worth a full shuffle.
_FILE_ROWS = 5_000


def feature_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the ``features`` table under ``folder``, partitioned by session."""
    return StoredTable(spark, f"{folder}/features", FEATURE_SCHEMA)


class FeatureStates:
    """State tables for incremental feature computation: ``feature_states`` and ``index_seen``.

    ``index_seen`` is the last processed snapshot of the volatility index. Any index row inserted, updated or deleted
    since that snapshot marks every bar at or after its timestamp as changed.
    """

    def __init__(
        self, folder: str, vol_index: DataFrame, config: FeatureConfig = FeatureConfig()
    ) -> None:
        def compute_features(series: Series) -> Series:
            return with_features(
                series, vol_index, indicators.bar_count(), config=config, state=STATE
            )

        spark = vol_index.sparkSession
        window_bounds = (config.warm_up_bars, config.horizon_bars)
        self._states = SessionStates(
            spark, f"{folder}/feature_states", compute_features, *window_bounds
        )
        self._index = vol_index.select(TABLE_SCHEMAS["vol_index"].names)
        self._seen = StoredTable(
            spark,
            f"{folder}/index_seen",
            TABLE_SCHEMAS["vol_index"],
            single_partition(),
        )

    def start(self, bars: DataFrame) -> DataFrame:
        """Initialise state and return features for each full series, including incomplete rows."""
        self._seen.replace(self._index)
        return self._states.start(bar_series(bars), FEATURE_COLUMNS)

    def advance(
        self,
        history: BarHistory,
        changed_bars: DataFrame,
        write_fn: Callable[[DataFrame], None],
    ) -> None:
        """Recompute rows affected by bar or index changes and pass them to ``write_fn``.

        ``history`` must already contain the changed bars.
        """
        prev_index = self._seen.read()
        changed_keys = changed_bars.select(*BAR_KEY)
        [min_changed_ts] = (
            self._index.subtract(prev_index)
            .union(prev_index.subtract(self._index))
            .agg(F.min("ts"))
            .first()
        )
        if min_changed_ts:
            changed_keys = changed_keys.union(
                history.between(min_changed_ts, None).select(*BAR_KEY)
            )
        write_fn(self._states.advance(history, changed_keys))
        if min_changed_ts:
            self._seen.replace(self._index)


class FeatureStore:
    """A feature table kept in sync with bar history and the volatility index, including corrections."""

    def __init__(
        self, folder: str, vol_index: DataFrame, config: FeatureConfig = FeatureConfig()
    ) -> None:
        self.table = VersionedTable(
            vol_index.sparkSession, f"{folder}/features", FEATURE_SCHEMA, BAR_KEY
        )
        self._states = FeatureStates(folder, vol_index, config)
        self._files = HadoopFileSystem(vol_index.sparkSession)
        self._built_note = f"{folder}/features.built"

    def is_built(self) -> bool:
        """Check whether a full build has completed, which is required before refreshing."""
        return self._files.read_note(self._built_note) == "yes"

    def build(self, bars: DataFrame) -> None:
        """Compute and overwrite the full table, repartitioning only when needed to avoid small files."""
        self._files.write_note(self._built_note, "no")
        features = self._states.start(bars).where(has_features_and_label())
        file_groups = features.select(
            F.spark_partition_id().alias("task"), session_date().alias("day")
        ).groupBy("task", "day")
        [rows_per_file] = file_groups.count().agg(F.avg("count")).first()
        self.table.replace(features, as_dealt=(rows_per_file or 0) >= _FILE_ROWS)
        self._files.write_note(self._built_note, "yes")

    def refresh(self, history: BarHistory, changed_bars: DataFrame) -> None:
        """Upsert or delete rows affected by bar or index changes. ``history`` must already contain the changed bars."""

        def upsert_features(affected: DataFrame) -> None:
            self.table.upsert(
                affected.where(has_features_and_label()),
                withdrawn=affected.where(is_false_or_null(has_features_and_label())),
            )

        self._states.advance(history, changed_bars, upsert_features)
