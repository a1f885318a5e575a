"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from strikeline.sources.schemas import TABLE_SCHEMAS

MARKET_OPEN = datetime(2025, 11, 3, 9, 15)


def bar_times(count: int, opening: datetime = MARKET_OPEN) -> list[datetime]:
    """Return consecutive five-minute bar timestamps, 75 per day."""
    return [
        opening + timedelta(days=slot // 75, minutes=5 * (slot % 75))
        for slot in range(count)
    ]


def make_bars(
    symbol: str,
    closes: Iterable[float],
    volume: int = 100,
    opening: datetime = MARKET_OPEN,
) -> list[tuple]:
    """Build OHLCV rows for the bars table from the given close prices."""
    closes = [float(close) for close in closes]
    return [
        (
            symbol,
            ts,
            close,
            close * 1.002,
            close * 0.997,
            close,
            volume * (1 + index % 7),
        )
        for index, (ts, close) in enumerate(
            zip(bar_times(len(closes), opening), closes)
        )
    ]


def generate_trending_closes(count: int, seed: int, level: float = 900.0) -> np.ndarray:
    """Generate a random walk with positively autocorrelated returns, so a model has a pattern to learn."""
    log_returns = np.convolve(
        np.random.default_rng(seed).normal(0, 0.001, count + 7), np.ones(8), "valid"
    )
    return np.round(level * np.exp(log_returns.cumsum()), 2)


def make_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def table(spark: SparkSession, table_name: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def add_file(data_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Append a Parquet part file to the named table in a data directory."""
    table_path = data_dir / f"{table_name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_path / f"part-{len(list(table_path.iterdir()))}.parquet")


def count_rows_by_file(directory: str | Path) -> dict[Path, int]:
    """Return the row count of each Parquet file under a directory."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("*.parquet")
        if file.is_file()
    }


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of shuffle records written by its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


def read_input(data_dir: str | Path, table_name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").cast(
        to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the directory's tables registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_pandas(data: DataFrame | pa.Table, *sort_cols: str) -> pd.DataFrame:
    """Convert a result to pandas, sorting by the given columns if any."""
    pandas_df = (data.toArrow() if isinstance(data, DataFrame) else data).to_pandas()
    return (
        pandas_df.sort_values(list(sort_cols), ignore_index=True)
        if sort_cols
        else pandas_df
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [f for f in actual.schema if not pa.types.is_list(f.type)]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_list(actual_col.type):
            actual_col = actual_col.combine_chunks().flatten()
            expected_col = expected_col.combine_chunks().flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                np.array(actual_col),
                np.array(expected_col),
                rtol=1e-10,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def black_scholes(
    option_type: str | None,
    spot: float,
    strike: float,
    years: float,
    rate: float,
    sigma: float,
) -> float:
    """Return the Black-Scholes price, using the C library's erfc for calls and put-call parity for puts."""
    total_vol = sigma * math.sqrt(years)
    discounted_strike = strike * math.exp(-rate * years)
    d1 = math.log(spot / discounted_strike) / total_vol + total_vol / 2
    call = (
        spot * math.erfc(-d1 / math.sqrt(2))
        - discounted_strike * math.erfc((total_vol - d1) / math.sqrt(2))
    ) / 2
    return call if option_type == "CE" else call - spot + discounted_strike


def pairwise_auc(prob_up: Sequence[float], target: Sequence[int]) -> float:
    """Compute brute-force AUC: the fraction of (positive, negative) pairs ranked correctly, with ties as 0.5."""
    prob_up = np.asarray(prob_up)
    is_positive = np.asarray(target) == 1
    if is_positive.all() or not is_positive.any():
        return math.nan
    return float(
        (np.sign(prob_up[is_positive][:, None] - prob_up[~is_positive]).mean() + 1) / 2
    )


def mean_log_loss(prob_up: Sequence[float] | float, target: Sequence[int]) -> float:
    return float(
        -np.log(
            np.where(np.asarray(target) == 1, prob_up, 1 - np.asarray(prob_up))
        ).mean()
    )
