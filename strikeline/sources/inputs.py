"""Readers for input tables, each stored at ``<data_dir>/<name>.parquet`` as a file, directory or versioned table."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.functions.clock import to_exchange_time, lookback_start
from strikeline.operators.bars import newest_time, trailing
from strikeline.sources.files import HadoopFileSystem
from strikeline.sources.schemas import BAR_COLUMNS, TABLE_SCHEMAS
from strikeline.sources.tables import PartitionedTable, partition_values
from strikeline.sources.versions import REVISION, VersionedTable

# The provider's symbol for the market's volatility index.
VOL_INDEX_SYMBOL = "^INDIAVIX"

# The standard universe in trading order: symbol, lot size and, for indices, strike step and display name.
STANDARD_UNIVERSE = (
    ("^NSEI", 25, 50, "NIFTY"),
    ("^NSEBANK", 15, 100, "BANKNIFTY"),
    ("RELIANCE.NS", 250, None, None),
    ("HDFCBANK.NS", 550, None, None),
    ("ICICIBANK.NS", 700, None, None),
    ("SBIN.NS", 1500, None, None),
    ("INFY.NS", 400, None, None),
    ("TCS.NS", 175, None, None),
    ("ITC.NS", 1600, None, None),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    if not VersionedTable.is_at(spark, path):
        return reader.parquet(path).select(TABLE_SCHEMAS[name].names)
    table = VersionedTable.open(spark, path)
    return table.read().select(TABLE_SCHEMAS[name].names) if table else reader.parquet()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


class StoredBars(PartitionedTable):
    """Historical bars in any file format. Lookback reads use partition pruning if partitioned by ``session``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        **options: str,
    ) -> None:
        super().__init__(spark, path, TABLE_SCHEMAS["bars"])
        self._format, self._options = file_format, options
        self._is_versioned = VersionedTable.is_at(spark, self.path)
        self._versions = (
            VersionedTable.open(spark, self.path) if self._is_versioned else None
        )

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> StoredBars:
        """Open the ``bars`` table in ``data_dir``."""
        return cls(spark, f"{data_dir}/bars.parquet")

    def partitions(self) -> list[str]:
        if self._versions:
            return self._versions.partitions()
        partition_paths = self._files.glob(f"{self.path}/session=*")
        return sorted(
            partition_values(
                [path.rpartition("/")[2] for path in partition_paths], "session"
            )
        )

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all). An unpartitioned table is read in full and has no ``session``."""
        reader = (
            self.spark.read.schema(self.schema)
            .format(self._format)
            .options(**self._options)
        )
        if self._versions:
            return self._versions.scan(partitions).select(*BAR_COLUMNS, "session")
        if self._is_versioned:
            return reader.load([])
        if partitions is None or not (stored_sessions := self.partitions()):
            return reader.load(self.path)
        partition_paths = [
            f"{self.path}/session={session}"
            for session in stored_sessions
            if session in partitions
        ]
        return reader.option("basePath", self.path).load(partition_paths)

    def newest_time(self) -> datetime | None:
        return super().newest_time() if self.partitions() else newest_time(self.scan())

    def trailing(self, as_of: datetime | None, lookback_days: int) -> DataFrame:
        """Return the bars in the lookback window ending at ``as_of``, or no rows if ``as_of`` is None."""
        bounds = (
            (lookback_start(as_of, lookback_days), to_exchange_time(as_of))
            if as_of
            else (datetime.max, datetime.min)
        )
        start_date, end_date = (bound.date().isoformat() for bound in bounds)
        sessions = [
            session
            for session in self.partitions()
            if start_date <= session <= end_date
        ]
        return trailing(self.scan(sessions), as_of, lookback_days).select(*BAR_COLUMNS)


class Market(NamedTuple):
    """The input tables for a signal run."""

    bars: DataFrame
    vol_index: DataFrame
    instruments: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, bars: DataFrame | None = None
    ) -> Market:
        """Read the inputs from ``data_dir``, using ``bars`` if given. Instruments default to the standard universe.

        Partitioned bars keep their ``session`` column so that each run can prune partitions to its lookback window.
        """
        bars = StoredBars.of(spark, data_dir).scan() if bars is None else bars
        vol_index = read_table(spark, data_dir, "vol_index")
        has_instruments = HadoopFileSystem(spark).exists(
            f"{data_dir}/instruments.parquet"
        )
        instruments = (
            read_table(spark, data_dir, "instruments")
            if has_instruments
            else standard_instruments(spark)
        )
        return cls(bars, vol_index, instruments)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 32 * 2**30,
) -> DataFrame:
    """Read an input table as a file stream, limiting each micro-batch to ``max_bytes_per_trigger``.

    A versioned table emits every version of a row, with its ``revision``.
    """
    path = f"{data_dir}/{name}.parquet"
    # The streaming file source accepts a single file only as a glob, so use one that matches just that file.
    pattern = (
        f"{data_dir}/{{{name}}}.parquet"
        if HadoopFileSystem(spark).is_file(path)
        else path
    )
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    stream = reader.option("recursiveFileLookup", True).parquet(pattern)
    revision = F.regexp_extract(
        "_metadata.file_path", rf".*/{REVISION}=(\d+)/", 1
    ).cast("long")
    return (
        stream.withColumn(REVISION, revision)
        if VersionedTable.is_at(spark, path)
        else stream
    )


def scan_bars(
    spark: SparkSession,
    path: str,
    as_of: datetime | None = None,
    *,
    file_format: str = "parquet",
    symbols: Sequence[str] | None = None,
    lookback_days: int = 60,
    **options: str,
) -> DataFrame:
    """Read the lookback window ending at ``as_of`` (default: the latest bar), optionally filtered by symbol.

    Both the time and symbol filters are pushed down to the scan.
    """
    table = StoredBars(spark, path, file_format, **options)
    bars = table.trailing(as_of or table.newest_time(), lookback_days)
    return bars if symbols is None else bars.where(F.col("symbol").isin(list(symbols)))


def vol_index_from_bars(
    bars: DataFrame, index_symbol: str = VOL_INDEX_SYMBOL, seq: Column | int = 0
) -> DataFrame:
    """Extract the index rows and add the ``vol_index`` columns, for providers that serve the index as a bar series."""
    index_bars = bars.where(F.col("symbol") == index_symbol)
    return index_bars.withColumns(
        {"seq": F.lit(seq).cast("long"), "vix_close": F.col("close")}
    ).distinct()


def standard_instruments(spark: SparkSession) -> DataFrame:
    """Build the default ``instruments`` table from the standard universe."""
    rows = [
        (symbol, order, *attributes)
        for order, (symbol, *attributes) in enumerate(STANDARD_UNIVERSE)
    ]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["instruments"])
