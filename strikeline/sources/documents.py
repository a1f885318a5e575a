"""Write, read and parse published JSON snapshot documents."""

from __future__ import annotations

import json
import secrets
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from strikeline.functions.clock import format_run_stamp
from strikeline.sources.files import HadoopFileSystem
from strikeline.sources.schemas import (
    DOCUMENT_SCHEMA,
    PLAN_FIELDS,
    SIGNAL_FIELDS,
    TEXT,
    make_struct,
)

_SENTINEL = secrets.token_hex(16)
_SCHEMA_WITH_SENTINEL = ArrayType(
    StructType([*DOCUMENT_SCHEMA, *make_struct(seal=TEXT)])
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def write_snapshot(signals: DataFrame, path: str, as_of: datetime | None) -> None:
    """Overwrite the JSON document at ``path`` with the ranked ``signals``, which may be empty.

    Dashboards fetch a single file, so a single task writes it, one line per signal. The file is staged and then
    renamed into place so that readers never see a partial document.
    """
    spark = signals.sparkSession
    signal_json = F.to_json(
        F.struct(*SIGNAL_FIELDS, F.struct(*PLAN_FIELDS).alias("execution_plan"))
    )
    [last_rank] = signals.agg(F.max("signal_rank")).first()
    separator = F.when(F.col("signal_rank") == last_rank, "").otherwise(",")
    signal_lines = signals.select(
        F.lit(1).alias("part"),
        "signal_rank",
        F.concat(signal_json, separator).alias("line"),
    )
    header = f'{{"meta": {json.dumps({"timestamp_ist": format_run_stamp(as_of)})}, "signals": ['
    header_and_footer = spark.range(1, numPartitions=1).select(
        F.stack(*map(F.lit, (2, 0, 0, header, 2, 0, "]}")))
    )
    lines = (
        signal_lines.union(header_and_footer)
        .repartition(1)
        .sortWithinPartitions("part", "signal_rank")
        .select("line")
    )

    fs = HadoopFileSystem(spark)
    with fs.draft_folder(path) as staging_dir:
        lines.write.text(staging_dir, compression="none")
        [part_file] = [
            name for name in fs.names(staging_dir) if name.startswith("part-")
        ]
        fs.move_over(f"{staging_dir}/{part_file}", path)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read each snapshot file as a row with ``file`` and ``body`` columns, ready for ``parse_documents``."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("body")
    )


def parse_documents(raw_documents: DataFrame) -> DataFrame:
    """Replace ``body`` with ``meta``, ``signals`` and ``complete`` (true if the body is exactly one JSON object).

    Spark's parser returns partial results for truncated input and ignores trailing text. To detect both, each body
    is wrapped in a two-element array ending in a sentinel, which is parsed only if neither occurred. The sentinel is
    a random per-process token, so a body cannot forge it. The parser also tolerates a missing bracket, which the
    ``json_array_length`` check catches.
    """
    wrapped = raw_documents.withColumn(
        "body", F.concat(F.lit("["), "body", F.lit(f',{{"seal":"{_SENTINEL}"}}]'))
    )
    parsed = F.when(
        F.json_array_length("body") == 2,
        F.from_json("body", _SCHEMA_WITH_SENTINEL, _STRICT_JSON_OPTIONS),
    )
    document = F.when(F.get("_parsed", 1)["seal"] == _SENTINEL, F.get("_parsed", 0))
    other_columns = [column for column in raw_documents.columns if column != "body"]
    # Explode a single-element array so that downstream filters don't parse the body again.
    return wrapped.select(
        *other_columns, F.explode(F.array(parsed)).alias("_parsed")
    ).select(
        *other_columns,
        document.isNotNull().alias("complete"),
        document["meta"].alias("meta"),
        document["signals"].alias("signals"),
    )


def signal_count() -> Column:
    """Return the size of a parsed document's ``signals`` array, or 0 if it is null."""
    return F.coalesce(F.array_size("signals"), F.lit(0))
