"""Import provider files into a data folder and publish signals from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import checkpoint, run_concurrently
from strikeline.config import RunConfig
from strikeline.functions.clock import parse_provider_time
from strikeline.jobs.history import VERSION_COLUMNS, VERSIONED_BAR_FIELDS
from strikeline.jobs.signal_run import run_on_folder
from strikeline.operators.rows import latest_per_key
from strikeline.sources.inputs import VOL_INDEX_SYMBOL, vol_index_from_bars
from strikeline.sources.provider import (
    STATUS_OK,
    bar_status,
    normalize_columns,
    read_raw_fields,
)
from strikeline.sources.schemas import BAR_KEY, INTEGER, NUMBER, TEXT, TIME, make_struct
from strikeline.sources.tables import by_month, single_partition
from strikeline.sources.versions import VersionedTable

_DEDUP_ORDER_COLUMNS = (*VERSION_COLUMNS, "file_time")
_BAR_SCHEMA = make_struct(**VERSIONED_BAR_FIELDS, file_time=INTEGER)
_VOL_INDEX_SCHEMA = make_struct(
    seq=INTEGER,
    ts=TIME,
    vix_close=NUMBER,
    fetched_at=TIME,
    row_id=INTEGER,
    file_time=INTEGER,
)
_QUARANTINE_SCHEMA = make_struct(
    digest=TEXT, **VERSIONED_BAR_FIELDS, time_text=TEXT, status=TEXT
)


class ImportedData:
    """A data folder maintained by imports, containing the ``bars``, ``vol_index`` and ``quarantine`` tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.bars = VersionedTable(
            spark,
            f"{folder}/bars.parquet",
            _BAR_SCHEMA,
            BAR_KEY,
            newest_by=_DEDUP_ORDER_COLUMNS,
        )
        self.vol_index = VersionedTable(
            spark,
            f"{folder}/vol_index.parquet",
            _VOL_INDEX_SCHEMA,
            ["ts", "seq"],
            by_month(),
            _DEDUP_ORDER_COLUMNS,
        )
        self.quarantine = VersionedTable(
            spark,
            f"{folder}/quarantine",
            _QUARANTINE_SCHEMA,
            ["digest"],
            single_partition(),
        )

    def add_files(
        self,
        input_dir: str,
        index_symbol: str = VOL_INDEX_SYMBOL,
        multi_line: bool = False,
    ) -> None:
        """Merge provider files into the tables. This operation is idempotent.

        Rows without a symbol, a timestamp, four positive prices or a volume are quarantined with the reason, and never
        replace a valid bar. Valid versions of a bar are deduplicated by latest ``Fetched``, then highest ``Row``, then
        newest file and last line. Rows of ``index_symbol`` form the volatility index and require only a timestamp.
        """
        rows = normalize_columns(
            read_raw_fields(self._spark, input_dir, multi_line),
            parse_provider_time(F.col("Fetched"), fractions=True).alias("fetched_at"),
            F.col("Row").try_cast(INTEGER).alias("row_id"),
            F.coalesce("Datetime", "Date").alias("time_text"),
            "place.file_time",
            "place",
        )
        # As in all ingestion paths, downloads need whole-second timestamps. Only exported history may be sub-second.
        ts = F.when(
            F.col("fetched_at").isNull() | ~F.col("time_text").contains("."),
            F.col("ts"),
        )
        rows = rows.withColumn("ts", ts).withColumn("status", bar_status())
        rows = checkpoint(
            rows.withColumn(
                "time_text", F.when(F.col("status") != STATUS_OK, F.col("time_text"))
            )
        )
        is_index_row = (
            F.col("symbol").eqNullSafe(index_symbol) & F.col("ts").isNotNull()
        )
        rejected = (
            rows.where(~is_index_row & (F.col("status") != STATUS_OK))
            .drop("file_time", "place")
            .distinct()
        )

        def merge_latest(table: VersionedTable, valid_rows: DataFrame) -> None:
            table.merge(
                latest_per_key(
                    valid_rows,
                    table.key,
                    [*VERSION_COLUMNS, "place"],
                    columns=table.schema.names,
                )
            )

        index_rows = vol_index_from_bars(
            rows.where(is_index_row), index_symbol, F.coalesce("row_id", F.lit(0))
        )
        digest = F.sha2(
            F.to_json(
                F.struct(
                    F.col("fetched_at").cast(TEXT), *rejected.drop("fetched_at").columns
                )
            ),
            256,
        )
        run_concurrently(
            self._spark,
            lambda: merge_latest(
                self.bars, rows.where(~is_index_row & (F.col("status") == STATUS_OK))
            ),
            lambda: merge_latest(self.vol_index, index_rows),
            lambda: self.quarantine.merge(rejected.withColumn("digest", digest)),
        )


def run_provider_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    index_symbol: str = VOL_INDEX_SYMBOL,
    instruments: DataFrame | None = None,
    config: RunConfig = RunConfig(),
    multi_line: bool = False,
) -> DataFrame:
    """Import files into ``output_dir``, publish a signal run there, and return a report with one row per instrument.

    ``instruments`` defaults to the folder's own table, falling back to the standard universe. Each row has the stored
    and rejected bar counts, the market state at the scored bar, and the run's decision.
    """
    data = ImportedData(spark, output_dir)
    data.add_files(input_dir, index_symbol, multi_line)
    run = run_on_folder(
        spark, output_dir, output_dir, config=config, instruments=instruments
    )
    report = run.decisions(with_market=True)
    for name, table in (("n_stored", data.bars), ("n_rejected", data.quarantine)):
        counts = table.read().groupBy("symbol").agg(F.count("*").alias(name))
        report = report.join(counts, "symbol", "left").fillna(0, [name])
    count_columns = ("n_stored", "n_rejected", "n_bars", "n_clean", "n_train")
    return report.select(
        "symbol", *count_columns, "ts", "spot", "vix_level", "prob_up", "status"
    )
