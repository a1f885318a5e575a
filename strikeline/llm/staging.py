"""Stage intermediate tables and files in shared storage, where they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strikeline.cluster import broadcast_if_small, new_work_folder, unique_column_name
from strikeline.sources.files import HadoopFileSystem

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as a new Parquet table in the shared folder, and read it back."""
    return write_and_reload(df, new_work_folder(df.sparkSession, name))


def write_and_reload(
    df: DataFrame, output_dir: str, partition_col: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet to ``output_dir``, which must not already exist, and read it back.

    Upstream shuffle files are no longer needed after the write, so shuffle cleanup is enabled to free them immediately.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(output_dir, partitionBy=partition_col, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(output_dir)


def stage_once(
    spark: SparkSession, staging_dir: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table committed under ``staging_dir``, or compute it with ``build_df`` and stage it if there is none.

    Each attempt writes to its own subdirectory, and the ``finished`` marker file records the one that succeeded.
    """
    hadoop_fs = HadoopFileSystem(spark)
    marker_path = f"{staging_dir}/finished"
    if committed_attempt := hadoop_fs.read_note(marker_path):
        return spark.read.parquet(f"{staging_dir}/{committed_attempt}")
    attempt = f"attempt-{uuid.uuid4().hex}"
    staged = write_and_reload(build_df(), f"{staging_dir}/{attempt}")
    hadoop_fs.write_note(marker_path, attempt)
    return staged


def claim_folder(spark: SparkSession, work_dir: str, input_dir: str) -> None:
    """Record or validate the input path of ``work_dir``, so staged tables are never reused for a different corpus."""
    hadoop_fs = HadoopFileSystem(spark)
    marker_path = f"{work_dir}/input"
    recorded_input = hadoop_fs.read_note(marker_path)
    requested_input = hadoop_fs.qualified(input_dir)
    if recorded_input is None:
        hadoop_fs.write_note(marker_path, requested_input)
    elif recorded_input != requested_input:
        raise ValueError(
            f"{work_dir} holds work on {recorded_input}, not on {requested_input}"
        )


def with_row_position(df: DataFrame, output_col: str = "position") -> DataFrame:
    """Add a zero-based row index in the Parquet table's write order, which a scan does not preserve.

    Only per-file row counts are shuffled. If ``df`` is not backed by a Parquet table, it is staged first. The output
    column overwrites any existing column of the same name.
    """
    file_col, row_index_col, offset_col = (
        unique_column_name(name, df) for name in ("file", "row", "first")
    )

    def with_file_metadata(source_df: DataFrame) -> DataFrame:
        metadata = source_df.metadataColumn("_metadata")
        return source_df.withColumns(
            {file_col: metadata["file_path"], row_index_col: metadata["row_index"]}
        )

    try:
        indexed = with_file_metadata(df)
    except AnalysisException:
        indexed = with_file_metadata(stage_table(df, "ordered"))
    partition_id = F.regexp_extract(file_col, r"/part-(\d+)[^/]*$", 1).try_cast("long")
    row_counts = indexed.groupBy(file_col).agg(
        (F.max(row_index_col) + 1).alias("n_rows")
    )
    n_preceding_rows = F.sum("n_rows").over(
        Window.orderBy(partition_id, F.length(file_col), file_col)
    ) - F.col("n_rows")
    file_offsets = broadcast_if_small(
        stage_table(
            row_counts.select(file_col, n_preceding_rows.alias(offset_col)),
            "file-starts",
        ),
        len(indexed.inputFiles()),
    )
    return (
        indexed.join(file_offsets, file_col)
        .withColumn(output_col, F.col(offset_col) + F.col(row_index_col))
        .drop(file_col, row_index_col, offset_col)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key(scope_col: str = "doc_id", content_col: str = "text") -> Column:
    """Build a compact, non-null key for joining results back to their rows, even if ids are null or duplicated."""
    return F.struct(
        F.xxhash64(scope_col).alias("scope"), F.xxhash64(content_col).alias("content")
    )


def qualified(spark: SparkSession, location: str) -> str:
    """Fully qualify a location for use in tasks. Paths without a scheme use the session's default file system."""
    location = HadoopFileSystem(spark).qualified(location)
    return get_local_path(location) or location


def get_local_path(location: str) -> str | None:
    """Return the OS path of a qualified location, or None if it is not on a mounted file system."""
    scheme = urlsplit(location).scheme
    if scheme == "file":
        return "/" + location.removeprefix("file:").lstrip("/")
    return None if scheme else location


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a location, so tasks can stream formats Spark does not support."""
    path = get_local_path(location)
    return (
        (fs.LocalFileSystem(), path)
        if path
        else fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, path = resolve_file_system(location)
    return file_system.open_input_file(path)


def create_file(location: str) -> pa.NativeFile:
    """Open a file for writing, creating its parent directory if needed."""
    file_system, path = resolve_file_system(location)
    file_system.create_dir(path.rpartition("/")[0])
    return file_system.open_output_stream(path, compression=None)
