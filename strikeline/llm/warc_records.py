"""WARC 1.1 records: conversion from ARC, serialization and parsing."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from strikeline.llm.arc import ArcRecord

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = re.compile(rb"\n\r?\n")
_INVALID_URI_BYTES = re.compile(rb"[^\x21-\x7e]")
_INVALID_FIELD_BYTES = re.compile(rb"[^\x20-\x7e]")
# Maps ARC header fields to the WARC fields that preserve their values.
_ARC_TO_WARC_FIELDS = {
    "ip": "WARC-IP-Address",
    "content_type": "ARC-Content-Type",
    "result_code": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
_NULL_PLACEHOLDERS = (b"-", b"0.0.0.0", b"no-type")


class WarcRecord(NamedTuple):
    """A WARC record's header fields and content block."""

    fields: dict[str, str]
    block: bytes


class RecordReference(NamedTuple):
    """A reference from a revisit record to the original record that stores the payload."""

    record_id: str
    url: str
    date: str


def split_http_block(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its header section and payload. A non-HTTP block is treated as all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def parse_http_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse HTTP response headers into a dict keyed by lowercase name. Duplicate headers keep the last value."""
    lines = (
        line.partition(":") for line in header_bytes.decode("latin-1").split("\n")[1:]
    )
    return {
        name.strip().lower(): value.strip() for name, colon, value in lines if colon
    }


def digest(data: bytes) -> str:
    """Return the SHA-256 hex digest, prefixed with ``sha256:``."""
    return "sha256:" + hashlib.sha256(data).hexdigest()


def make_record_reference(record: ArcRecord, source_path: str) -> RecordReference:
    """Build a reference to a record. The id is derived from the file and offset, so it is stable across reruns."""
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{source_path}#{record.offset}")
    return RecordReference(
        f"<{record_id.urn}>",
        _percent_encode(_INVALID_URI_BYTES, record.fields["url"]),
        f"{record.date.isoformat()}Z",
    )


def from_version_block(
    record: ArcRecord, source_path: str, file_name: str
) -> WarcRecord:
    """Convert an ARC file's version block to a ``warcinfo`` record."""
    reference = make_record_reference(record, source_path)
    metadata = {
        "format": "WARC File Format 1.1",
        "software": "strikeline",
        "converted-from": reference.url,
        "arc-version": _percent_encode(
            _INVALID_FIELD_BYTES, record.block.partition(b"\n")[0]
        ),
    }
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": reference.record_id,
        "WARC-Date": reference.date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return WarcRecord(fields, _serialize_fields(metadata))


def from_capture(
    record: ArcRecord, source_path: str, original: RecordReference | None
) -> WarcRecord:
    """Convert a capture to a ``revisit`` of ``original`` if given, else a ``response`` (HTTP, DNS) or ``resource``."""
    reference, (header_bytes, payload) = make_record_reference(
        record, source_path
    ), split_http_block(record.block)
    mapped_fields = {
        warc_name: _percent_encode(_INVALID_FIELD_BYTES, value)
        for arc_name, warc_name in _ARC_TO_WARC_FIELDS.items()
        if (value := record.fields.get(arc_name, b"-")) not in _NULL_PLACEHOLDERS
    }
    arc_content_type = mapped_fields.get("ARC-Content-Type", "application/octet-stream")
    fields = {
        "WARC-Type": (
            "response"
            if header_bytes or reference.url.startswith("dns:")
            else "resource"
        ),
        "WARC-Record-ID": reference.record_id,
        "WARC-Date": reference.date,
        "WARC-Target-URI": reference.url,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": (
            "application/http;msgtype=response" if header_bytes else arc_content_type
        ),
        **mapped_fields,
    }
    if record.is_truncated:
        fields["WARC-Truncated"] = "unspecified"
    if original is None:
        return WarcRecord(fields, record.block)
    fields["WARC-Type"], fields["WARC-Profile"] = "revisit", _IDENTICAL_PAYLOAD_PROFILE
    (
        fields["WARC-Refers-To"],
        fields["WARC-Refers-To-Target-URI"],
        fields["WARC-Refers-To-Date"],
    ) = original
    return WarcRecord(fields, header_bytes)


def serialize(record: WarcRecord, compression_level: int) -> bytes:
    """Serialize a record as a separate gzip member, so readers can seek directly to it."""
    fields = {
        **record.fields,
        "WARC-Block-Digest": digest(record.block),
        "Content-Length": str(len(record.block)),
    }
    content = b"".join(
        [b"WARC/1.1\r\n", _serialize_fields(fields), b"\r\n", record.block, b"\r\n\r\n"]
    )
    return zlib.compress(content, compression_level, wbits=zlib.MAX_WBITS | 16)


def parse(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield records from an uncompressed stream, with lowercase field names. Corrupt input raises ``ValueError``."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record can't start with {line[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", ""))
        block = stream.read(length)
        expected_digest = fields.get("warc-block-digest", "")
        if (
            len(block) != length
            or re.fullmatch("sha256:[0-9a-f]{64}", expected_digest)
            and expected_digest != digest(block)
        ):
            raise ValueError(
                f"the block of WARC record {fields.get('warc-record-id')} is damaged"
            )
        yield WarcRecord(fields, block)


def _serialize_fields(fields: dict[str, str]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()


def _percent_encode(invalid_pattern: re.Pattern[bytes], value: bytes) -> str:
    return invalid_pattern.sub(lambda match: b"%%%02X" % match[0][0], value).decode()
