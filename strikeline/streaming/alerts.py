"""Alerts on signal changes, so desks do not have to diff their full signal boards after every batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.config import RunConfig
from strikeline.operators.signals import WATCH
from strikeline.sources.files import HadoopFileSystem
from strikeline.sources.schemas import INTEGER, NUMBER, TEXT, TIME, make_struct
from strikeline.sources.tables import single_partition
from strikeline.sources.versions import VersionedTable
from strikeline.streaming.signals import LiveSignals

# Fields that define an order. A change in only rank or confidence does not require a new order.
_SIGNAL_TERM_FIELDS = {
    "direction": TEXT,
    "contract": TEXT,
    "option_entry": NUMBER,
    "option_target": NUMBER,
    "option_stop": NUMBER,
    "required_lots": INTEGER,
}
_ALERT_SCHEMA = make_struct(
    sequence=INTEGER,
    desk_id=INTEGER,
    symbol=TEXT,
    alert=TEXT,
    ts=TIME,
    score_id=INTEGER,
    **_SIGNAL_TERM_FIELDS,
    **{f"{name}_before": data_type for name, data_type in _SIGNAL_TERM_FIELDS.items()},
)


def to_alerts(changes: DataFrame) -> DataFrame:
    """Build an alert with the old and new order terms for each signal whose ``before`` and ``after`` terms differ.

    ``alert`` is the first match among ``opened``, ``withdrawn``, ``reversed`` (direction changed), ``rolled`` (strike
    changed) and ``repriced`` (price levels or lots changed). ``ts`` and ``score_id`` identify the forecast behind the
    new terms and are null for a withdrawal.
    """
    before, after = F.col("before"), F.col("after")

    def has_changed(*fields: str) -> Column:
        old_values, new_values = (
            F.struct(*(row[name] for name in fields)) for row in (before, after)
        )
        return old_values != new_values

    alert_type = (
        F.when(before.isNull(), "opened")
        .when(after.isNull(), "withdrawn")
        .when(has_changed("direction"), "reversed")
        .when(has_changed("contract"), "rolled")
        .otherwise("repriced")
    )
    return changes.where(has_changed(*_SIGNAL_TERM_FIELDS)).select(
        *WATCH,
        alert_type.alias("alert"),
        *(after[name].alias(name) for name in ("ts", "score_id", *_SIGNAL_TERM_FIELDS)),
        *(before[name].alias(f"{name}_before") for name in _SIGNAL_TERM_FIELDS),
    )


class SignalAlerts(LiveSignals):
    """Maintains each desk's live signals and emits an alert whenever a batch opens, withdraws or updates one.

    Replaying the alerts in ``sequence`` order reconstructs the terms of the live signals. Each change is emitted
    exactly once across restarts, because ``sequence`` records the signals table revision published so far.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        config: RunConfig = RunConfig(),
    ) -> None:
        super().__init__(spark, data_dir, output_dir, config)
        self._alerts = VersionedTable(
            spark,
            f"{output_dir}/alerts",
            _ALERT_SCHEMA,
            ["sequence", *WATCH],
            single_partition(),
        )

    def apply(self, batch: DataFrame) -> None:
        super().apply(batch)
        # Check both: a batch without alerts leaves only the marker, and one interrupted before the marker only alerts.
        fs = HadoopFileSystem(self.spark)
        marker_path = f"{self.output_dir}/announced"
        marker_revision = int(fs.read_note(marker_path) or 0)
        [last_sequence] = (
            self._alerts.versions()
            .where(F.col("sequence") > marker_revision)
            .agg(F.max("sequence"))
            .first()
        )
        revision = self._live.revision()
        alerts = to_alerts(
            self._live.changes(last_sequence or marker_revision, revision)
        )
        self._alerts.append(
            alerts.withColumn("sequence", F.lit(revision).cast(INTEGER))
        )
        fs.write_note(marker_path, str(revision))

    def result(self) -> DataFrame:
        return self._alerts.read()
