"""Convert legacy ARC files to WARC with payload deduplication, and read WARC files.

Files are streamed record by record, one file per task. Payloads are never shuffled: a first pass computes their
digests, Spark identifies the duplicate captures, and a second pass writes the files.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import join_aggregates, task_count
from strikeline.llm import warc_records
from strikeline.llm.arc import ArcReader, open_archive
from strikeline.llm.staging import (
    create_file,
    resolve_file_system,
    qualified,
    stage_table,
    write_and_reload,
)
from strikeline.llm.tasks import ddl_to_arrow_schema
from strikeline.llm.warc_records import RecordReference

Row = dict[str, Any]

_PAYLOAD_SCHEMA = (
    "http_headers map<string, string>, payload_bytes long, payload_digest string"
)
_CAPTURE_SCHEMA = f"path string, offset long, arc_version int, record_id string, url string, date string, {_PAYLOAD_SCHEMA}"
_RECORD_SCHEMA = f"path string, record_id string, record_type string, url string, date string, refers_to string, {_PAYLOAD_SCHEMA}"
_MANIFEST_SCHEMA = """path string, arc_path string, n_captures long, n_revisits long, n_truncated long, n_skipped_bytes long,
    n_broken_members long, error string"""
_BATCH_ROWS, _BATCH_BYTES = 2000, 8 << 20


def list_archives(
    spark: SparkSession, folder: str, pattern: str = "*.{arc,arc.gz}"
) -> DataFrame:
    """Recursively list the ``path`` of every file under ``folder`` whose name matches the glob ``pattern``."""
    files = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter=pattern)
        .load(folder)
    )
    return stage_table(files.select("path"), "archive-paths")


def scan_arc(files: DataFrame) -> DataFrame:
    """Return one row per capture in the ARC files listed in ``path``, with its location, metadata and payload digest."""

    def read_captures(file: Row) -> Iterator[Row]:
        with open_archive(file["path"]) as stream:
            for record in ArcReader(stream):
                if not record.is_version_block:
                    location = {
                        "path": file["path"],
                        "offset": record.offset,
                        "arc_version": record.version,
                    }
                    reference = warc_records.make_record_reference(
                        record, file["path"]
                    )._asdict()
                    yield location | reference | _build_payload_fields(
                        *warc_records.split_http_block(record.block)
                    )

    return _flat_map_files(_distinct_paths(files), read_captures, _CAPTURE_SCHEMA)


def convert_arc_to_warc(
    files: DataFrame,
    folder: str,
    order_by: Column | str = "date",
    min_revisit_bytes: int = 100,
    compression_level: int = 4,
) -> DataFrame:
    """Write a ``.warc.gz`` file to ``folder`` for each ARC file listed in ``path``, and return the ``manifest`` table.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first capture by ``order_by``, an expression over
    the ``scan_arc`` columns, keeps the payload and the rest become revisit records. Nulls sort last, and ties are broken
    by file and offset. Shorter payloads, including empty ones, are always kept, and long ones are never truncated.

    Every intact record in a corrupt file is converted. The file's manifest row counts truncated records, skipped bytes
    and corrupt gzip members, and reports the first error. Null paths, duplicate paths and other columns are ignored.
    Empty input produces an empty manifest. Output files become visible only when complete, and task retries are
    idempotent. Fails if the folder already contains a manifest.
    """
    files, folder = _distinct_paths(files), qualified(files.sparkSession, folder)
    captures = scan_arc(files).where(F.col("payload_bytes") >= min_revisit_bytes)
    sort_key = F.col(order_by) if isinstance(order_by, str) else order_by
    capture = F.struct(
        sort_key.isNull().alias("unranked"),
        sort_key.alias("rank"),
        "path",
        "offset",
        *RecordReference._fields,
    )
    captures = stage_table(
        captures.select("payload_digest", capture.alias("capture")), "captures"
    )
    originals = captures.groupBy("payload_digest").agg(
        F.min("capture").alias("original"), F.count("*").alias("n")
    )
    duplicates = join_aggregates(captures, originals.where("n > 1"), ["payload_digest"])
    revisit = F.struct(
        "capture.offset", *(f"original.{name}" for name in RecordReference._fields)
    )
    revisits = (
        duplicates.where("capture.record_id != original.record_id")
        .groupBy(F.col("capture.path").alias("path"))
        .agg(F.collect_list(revisit).alias("revisits"))
    )

    def convert(file: Row) -> Iterator[Row]:
        originals_by_offset = {
            revisit.pop("offset"): RecordReference(**revisit)
            for revisit in file["revisits"] or []
        }
        yield _convert_file(
            file["path"], folder, originals_by_offset, compression_level
        )

    files_with_revisits = stage_table(files.join(revisits, "path", "left"), "revisits")
    return write_and_reload(
        _flat_map_files(files_with_revisits, convert, _MANIFEST_SCHEMA),
        f"{folder}/manifest",
    )


def read_warc(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Return one row per record in the WARC files listed in ``path``, validating lengths and SHA-256 block digests.

    Payload lengths and digests are computed from the stored bytes. A revisit has no payload, so its row has the
    declared digest, and ``refers_to`` holds the ``record_id`` of the record that stores the payload.
    """

    def read_records(file: Row) -> Iterator[Row]:
        with open_archive(file["path"]) as stream:
            for fields, block in warc_records.parse(stream):
                row = _build_payload_fields(*warc_records.split_http_block(block)) | {
                    "path": file["path"],
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                    "date": fields.get("warc-date"),
                    "refers_to": fields.get("warc-refers-to"),
                }
                if row["record_type"] == "revisit":
                    row |= {
                        "payload": None,
                        "payload_bytes": None,
                        "payload_digest": fields.get("warc-payload-digest"),
                    }
                yield row

    return _flat_map_files(
        _distinct_paths(files),
        read_records,
        f"{_RECORD_SCHEMA}, payload binary" if with_payload else _RECORD_SCHEMA,
    )


def _convert_file(
    source_path: str,
    folder: str,
    originals_by_offset: dict[int, RecordReference],
    compression_level: int,
) -> Row:
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", source_path.rpartition("/")[2])
    file_name = (
        f"{stem}-{hashlib.sha256(source_path.encode()).hexdigest()[:16]}.warc.gz"
    )
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    warcinfo_fields = {}
    counts = Counter(n_captures=0, n_revisits=0, n_truncated=0)
    with open_archive(source_path) as stream, create_file(temp_path) as out:
        reader = ArcReader(stream)
        for record in reader:
            if record.is_version_block:
                converted = warc_records.from_version_block(
                    record, source_path, file_name
                )
                warcinfo_fields = {
                    "WARC-Warcinfo-ID": converted.fields["WARC-Record-ID"]
                }
            else:
                converted = warc_records.from_capture(
                    record, source_path, originals_by_offset.get(record.offset)
                )
                converted.fields.update(warcinfo_fields)
                counts.update(
                    n_captures=1,
                    n_revisits=record.offset in originals_by_offset,
                    n_truncated=record.is_truncated,
                )
            out.write(warc_records.serialize(converted, compression_level))
    fs, fs_path = resolve_file_system(temp_path)
    fs.move(fs_path, f"{fs_path.rpartition('/')[0]}/{file_name}")
    manifest_row = {
        "path": f"{folder}/{file_name}",
        "arc_path": source_path,
        "n_skipped_bytes": reader.n_skipped_bytes,
    }
    return {
        **manifest_row,
        **counts,
        "n_broken_members": reader.n_broken_members,
        "error": reader.error,
    }


def _build_payload_fields(header_bytes: bytes, payload: bytes) -> Row:
    return {
        "http_headers": list(warc_records.parse_http_headers(header_bytes).items()),
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": warc_records.digest(payload),
    }


def _distinct_paths(files: DataFrame) -> DataFrame:
    return files.select("path").dropna().distinct()


def _flat_map_files(
    files: DataFrame, process_file: Callable[[Row], Iterator[Row]], ddl: str
) -> DataFrame:
    """Run ``process_file`` with one task per file, and emit the resulting rows in size-bounded batches."""
    schema = ddl_to_arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in process_file(file)
        ):
            rows.append(row)
            n_bytes += row.get("payload_bytes") or 0
            if len(rows) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.repartition(
        task_count(files.sparkSession, files.count(), 1, 1)
    ).mapInArrow(run, ddl)
