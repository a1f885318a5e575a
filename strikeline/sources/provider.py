"""Normalise provider downloads and files to the bar schema and the exchange time zone."""

from __future__ import annotations

import io
import logging
from collections.abc import Iterator, Mapping
from functools import reduce
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import broadcast_if_small, checkpoint
from strikeline.functions.clock import parse_provider_time
from strikeline.functions.numeric import all_of, is_false_or_null
from strikeline.operators.bars import has_valid_prices, with_finite_prices
from strikeline.operators.series import with_rank
from strikeline.sources.schemas import BAR_VALUE_FIELDS, TEXT, make_struct

log = logging.getLogger(__name__)

STATUS_OK = "ok"

# Supported provider fields. The last two, the download time and row number, distinguish versions of the same bar.
FIELDS = (
    "Symbol",
    "Datetime",
    "Date",
    "Open",
    "High",
    "Low",
    "Close",
    "Volume",
    "Fetched",
    "Row",
)
# The label repeated across the second row of a two-level header.
SUBHEADER_LABEL = "Ticker"

_JSON_FILE_PATTERN = r"(?i)\.(nd)?jsonl?(\.[^/]*)?$"
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
# Extensions of compressed files that only Hadoop can read.
_HADOOP_CODECS = (".deflate", ".lz4", ".snappy")
# RFC 4180 escapes quotes by doubling them. The null marker never occurs, so only unquoted empty fields are null.
_CSV_OPTIONS = {"header": "true", "escape": '"', "nullValue": "\0"}


def bar_status() -> Column:
    """Return a bar's validation status: ``ok``, or the first rejection reason."""
    return (
        F.when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("ts").isNull(), "bad_time")
        .when(is_false_or_null(has_valid_prices()), "bad_price")
        .when(is_false_or_null(F.col("volume") >= 0), "bad_volume")
        .otherwise(STATUS_OK)
    )


def validate_downloads(raw_bars: DataFrame) -> DataFrame:
    """Add the parsed timestamp ``ts`` and the validation ``status`` to each downloaded bar."""
    parsed_bars = with_finite_prices(raw_bars).withColumn(
        "ts", parse_provider_time(F.coalesce("datetime_text", "date_text"))
    )
    return parsed_bars.withColumn("status", bar_status())


def read_raw_fields(
    spark: SparkSession, path: str, multi_line: bool = False
) -> DataFrame:
    """Read ``FIELDS`` as strings from all CSV and JSON Lines files under a path, with a source-order key ``place``.

    Columns are matched by name per file, in any order; extra columns are ignored and missing ones are null. Reading
    strings prevents a malformed field from affecting the others. ``multi_line`` lets quoted CSV fields span lines,
    but each file is then read by a single task. All CSV files are read in one scan, even if their headers differ.
    """
    headers, is_json = find_column_positions(spark, path), F.col("is_json")
    format_stats = headers.groupBy(
        is_json, F.col("file_path").rlike(_JSON_FILE_PATTERN).alias("named_json")
    ).agg(
        F.count("*").alias("n_files"),
        F.max(F.greatest(F.lit(0), *FIELDS)).alias("width"),
        F.count_if(~is_json & F.col("Symbol").isNull()).alias("n_untitled"),
    )
    format_stats = format_stats.collect()
    if n_missing_symbol := sum(row.n_untitled for row in format_stats):
        log.warning(
            "%d files under %s have no Symbol column; do they lack headers?",
            n_missing_symbol,
            path,
        )
    # Every row stores the ordering key, so use the file's rank instead of its long path.
    headers = with_rank(headers, "file_rank", [F.col("file_path")])
    headers = broadcast_if_small(headers, sum(row.n_files for row in format_stats))

    def scan_files(
        file_format: str, column_names: list[str], **options: object
    ) -> DataFrame:
        """Read files of one format, pruning by extension where possible, else by the format of their first line."""
        reader = spark.read.schema(
            make_struct(**dict.fromkeys(column_names, TEXT))
        ).options(recursiveFileLookup=True, **options)
        file_path = F.col("_metadata.file_path")
        expect_json = file_format == "json"
        path_filter = file_path.rlike(_JSON_FILE_PATTERN).isin(
            [row.named_json for row in format_stats if row.is_json == expect_json]
        )
        df = reader.format(file_format).load(path).where(path_filter)
        df = df.select(
            F.struct(*column_names).alias("line"),
            file_path,
            F.unix_micros("_metadata.file_modification_time").alias("file_time"),
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("number"),
        )
        order_key = F.struct("file_time", "file_rank", "file_block_start", "number")
        return df.join(headers.where(is_json == expect_json), "file_path").withColumn(
            "place", order_key
        )

    # An extra column that is never selected makes the parser accept rows with any number of fields.
    *data_columns, _ = csv_columns = [
        f"column_{index}"
        for index in range(max([1, *(row.width for row in format_stats)]) + 1)
    ]
    mapped_columns = [
        F.elt(field, *(f"line.{name}" for name in data_columns)).alias(field)
        for field in FIELDS
    ]
    csv_records = scan_files(
        "csv", csv_columns, **_CSV_OPTIONS, multiLine=multi_line
    ).select(*mapped_columns, "place")
    is_subheader = all_of(
        *(F.coalesce(field, *FIELDS) == SUBHEADER_LABEL for field in FIELDS)
    )
    return csv_records.where(is_false_or_null(is_subheader)).union(
        scan_files("json", list(FIELDS)).select("line.*", "place")
    )


def find_column_positions(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``file_path`` with an ``is_json`` flag and, for CSV, the 1-based position of each of ``FIELDS``.

    Tasks read only the first non-blank line of each file, so the cost is independent of file size. A Spark scan
    cannot stop early in each file, so it is only a fallback for file systems or codecs that tasks can't open directly.
    """
    file_paths = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "_metadata.file_path"
    )
    lines = checkpoint(
        file_paths.mapInArrow(_append_first_lines, "file_path string, line string")
    )
    if not lines.where(F.col("line").isNull()).isEmpty():
        lines = spark.read.text(path, recursiveFileLookup=True).where(
            "_metadata.file_block_start = 0"
        )
        lines = lines.select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("number"),
        )
        first_line = F.min_by("value", "number").alias("line")
        lines = checkpoint(
            lines.where(F.trim("value") != "").groupBy("file_path").agg(first_line)
        )

    is_json = F.col("line").rlike(r"^\ufeff?\s*\{")
    column_names = F.split(F.when(~is_json, F.lower("line")), _COMMA_OUTSIDE_QUOTES)
    column_names = F.transform(
        column_names, lambda name: F.btrim(name, F.lit('\ufeff" \t'))
    )
    headers = lines.where(F.col("line") != "").select(
        "file_path", is_json.alias("is_json"), column_names.alias("titles")
    )
    positions = [
        F.nullifzero(F.array_position("titles", field.lower())).cast("int").alias(field)
        for field in FIELDS
    ]
    return headers.select("file_path", "is_json", *positions)


def normalize_columns(raw_bars: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Rename and cast provider string fields to the bar schema. ``ts`` uses ``Datetime``, falling back to ``Date``."""
    value_columns = [
        F.col(name.capitalize()).try_cast(data_type).alias(name)
        for name, data_type in BAR_VALUE_FIELDS.items()
    ]
    ts = parse_provider_time(F.coalesce("Datetime", "Date"), fractions=True)
    return with_finite_prices(
        raw_bars.select(
            F.col("Symbol").alias("symbol"),
            ts.alias("ts"),
            *value_columns,
            *extra_columns,
        )
    )


def read_provider_files(
    spark: SparkSession, paths: Mapping[str, str], multi_line: bool = False
) -> DataFrame:
    """Read and union the bars under each path, setting ``layout`` to the path's key in ``paths``."""
    tables = [
        normalize_columns(
            read_raw_fields(spark, path, multi_line), F.lit(layout).alias("layout")
        )
        for layout, path in paths.items()
    ]
    return reduce(DataFrame.unionByName, tables)


def _append_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "line",
            pa.array(
                map(_read_first_line, batch["file_path"].to_pylist()), pa.string()
            ),
        )


def _read_first_line(uri: str) -> str | None:
    """Return the first non-blank line, an empty string for a blank file, or None if PyArrow can't read the file."""
    if uri.endswith(_HADOOP_CODECS):
        return None
    try:
        if uri.startswith("file:"):
            filesystem, path = fs.LocalFileSystem(), unquote(urlsplit(uri).path)
        else:
            filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
        with io.TextIOWrapper(
            filesystem.open_input_stream(path), "utf-8-sig", "replace"
        ) as stream:
            return next(filter(str.strip, stream), "").rstrip("\n")
    except (OSError, pa.ArrowException):
        return None
