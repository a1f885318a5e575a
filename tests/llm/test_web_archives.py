"""Tests for ARC to WARC conversion using synthetic crawls, some deliberately corrupted."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from strikeline.llm import warc_records
from strikeline.llm.arc import ArcReader, open_archive
from strikeline.llm.web_archives import convert_arc_to_warc, list_archives, read_warc

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
PAGE = (
    b"<p>"
    + b"same " * 30
    + b"\nhttp://fake.example/ 1.1.1.1 19990101000000 text/html 3\n"
)


def make_arc_record(
    version: int,
    url: str,
    block: bytes,
    date: str = "19961104142103",
    length: int | None = None,
) -> bytes:
    v2_fields = " 200 abc123 - 0 crawl.arc" if version == 2 else ""
    return (
        f"{url} 10.0.0.1 {date} text/html{v2_fields} {length or len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version: int) -> bytes:
    return make_arc_record(
        version,
        "filedesc://crawl.arc",
        f"{version} 0 Test\nURL IP-address and so on\n".encode(),
    )


def test_parses_version_specific_header_fields():
    parts = [
        part
        for v in (1, 2)
        for part in (
            make_version_block(v),
            make_arc_record(v, "http://a.example/a b", HTTP_HEADER + PAGE),
        )
    ]
    _, first, _, second = ArcReader(io.BytesIO(b"".join(parts)))
    assert (first.version, second.version, second.offset) == (
        1,
        2,
        sum(map(len, parts[:3])),
    )
    assert first.block == second.block == HTTP_HEADER + PAGE

    converted = warc_records.from_capture(second, "crawl.arc", None)
    assert converted == warc_records.from_capture(second, "crawl.arc", None)
    assert (
        converted.fields.pop("WARC-Record-ID")
        != warc_records.make_record_reference(first, "crawl.arc").record_id
    )
    assert converted.fields == {
        "WARC-Type": "response",
        "WARC-Date": "1996-11-04T14:21:03Z",
        "WARC-Target-URI": "http://a.example/a%20b",
        "WARC-Payload-Digest": "sha256:" + hashlib.sha256(PAGE).hexdigest(),
        "WARC-IP-Address": "10.0.0.1",
        "Content-Type": "application/http;msgtype=response",
        "ARC-Content-Type": "text/html",
        "ARC-Result-Code": "200",
        "ARC-Checksum": "abc123",
    }


def test_conversion_preserves_very_long_url(spark, tmp_path):
    url = "http://a.example/" + "x" * 70_000
    (tmp_path / "crawl.arc").write_bytes(
        make_version_block(2) + make_arc_record(2, url, HTTP_HEADER + PAGE)
    )
    warc_df = read_warc(
        convert_arc_to_warc(list_archives(spark, str(tmp_path)), str(tmp_path / "warc"))
    )
    assert [row.url for row in warc_df.where("record_type = 'response'").collect()] == [
        url
    ]


def test_reader_recovers_from_invalid_length_or_date():
    parts = [
        make_arc_record(1, "http://a/", b"12345678", length=3),
        make_arc_record(1, "http://b/", b"", date="19961399000000"),
    ]
    parts += [
        make_arc_record(1, "http://c/", b"fine", date="199611041421"),
        make_arc_record(1, "http://d/", b"cut", length=10**15),
    ]
    reader = ArcReader(io.BytesIO(make_version_block(1) + b"".join(parts)))
    assert [(r.block, r.is_truncated) for r in reader][1:] == [
        (b"123", False),
        (b"fine", False),
        (b"cut\n", True),
    ]
    assert reader.n_skipped_bytes == len(b"45678\n") + len(parts[1]) - 1


def round_trip_archive(path: Path, content: bytes) -> tuple[list[bytes], ArcReader]:
    path.write_bytes(content)
    with open_archive(str(path)) as stream:
        reader = ArcReader(stream)
        return [
            record.block for record in reader if not record.is_version_block
        ], reader


CORRUPTIONS = {
    "flipped": lambda member, offset: member[:offset]
    + bytes([member[offset] ^ 0xFF])
    + member[offset + 1 :],
    "cut": lambda member, offset: member[:offset],
    "beheaded": lambda member, offset: member[offset:],
}


@pytest.mark.parametrize("damage", CORRUPTIONS)
@pytest.mark.parametrize("size", [300, 40_000])
def test_reader_skips_only_the_corrupt_gzip_member(tmp_path, damage, size):
    rng = random.Random(size)
    blocks = [
        rng.randbytes(size) if n % 2 else rng.randbytes(size).hex().encode()
        for n in range(5)
    ]
    members = [
        gzip.compress(make_arc_record(1, f"http://{n}/", block), mtime=0)
        for n, block in enumerate(blocks)
    ]
    for corrupt_idx in [*range(5)] * 10:
        parts = [*members]
        parts[corrupt_idx] = CORRUPTIONS[damage](
            parts[corrupt_idx], rng.randrange(10, len(parts[corrupt_idx]) - 12)
        )
        actual, reader = round_trip_archive(
            tmp_path / "a.arc.gz",
            b"".join([gzip.compress(make_version_block(1)), *parts]),
        )
        assert actual == blocks[:corrupt_idx] + blocks[corrupt_idx + 1 :]
        assert reader.n_broken_members == 1 and "gzip member at byte" in reader.error


def test_single_member_gzip_is_read_up_to_truncation(tmp_path):
    blocks = [random.Random(n).randbytes(1_000_000) for n in range(7)]
    compressed = gzip.compress(
        make_version_block(1)
        + b"".join(make_arc_record(1, "http://a/", block) for block in blocks),
        1,
    )
    actual, reader = round_trip_archive(
        tmp_path / "padded.arc.gz", compressed + bytes(20_000)
    )
    assert actual == blocks and reader.error is None
    actual, reader = round_trip_archive(tmp_path / "cut.arc.gz", compressed[:-500])
    assert actual == blocks[:-1] and "cut off" in reader.error


def test_parse_detects_corrupt_block():
    serialized = gzip.decompress(
        warc_records.serialize(
            warc_records.WarcRecord({"WARC-Type": "resource"}, b"abc!"), 1
        )
    )
    assert serialized.startswith(b"WARC/1.1\r\n") and serialized.endswith(
        b"Content-Length: 4\r\n\r\nabc!\r\n\r\n"
    )
    with pytest.raises(ValueError, match="damaged"):
        list(warc_records.parse(io.BytesIO(serialized.replace(b"abc!", b"abc?"))))


def test_conversion_deduplicates_payloads_across_archives(spark, tmp_path):
    large_payload = bytes(range(256)) * 12_000
    v1_records = [
        make_arc_record(1, "http://late/", HTTP_HEADER + PAGE, "20010101000000"),
        make_arc_record(1, "http://small/", HTTP_HEADER + PAGE[:99]),
    ]
    v1_records += [
        make_arc_record(1, "ftp://file/", large_payload),
        make_arc_record(1, "http://empty/", HTTP_HEADER),
        make_arc_record(1, "dns:a.example", b"1.2.3.4"),
    ]
    v2_records = [
        make_arc_record(2, f"http://{name}/", HTTP_HEADER + PAGE)
        for name in ("first", "tied")
    ]
    v2_records += [make_arc_record(2, "http://small2/", HTTP_HEADER + PAGE[:99])]
    crawl_dir = tmp_path / "old crawl"
    crawl_dir.mkdir()
    (crawl_dir / "a.arc").write_bytes(b"".join([make_version_block(1), *v1_records]))
    (crawl_dir / "b.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [make_version_block(2), *v2_records]))
        + b"\x1f\x8b\x08"
    )
    (crawl_dir / "notes.txt").write_text("no archive")

    files_df = list_archives(spark, str(crawl_dir))
    files_df = (
        files_df.union(files_df)
        .union(spark.sql("SELECT NULL"))
        .withColumn("revisits", F.lit(1))
    )
    manifest_df = convert_arc_to_warc(files_df, str(tmp_path / "warc"))
    summary_df = manifest_df.orderBy("arc_path").select(
        "n_captures", "n_revisits", F.col("error").isNotNull()
    )
    assert summary_df.collect() == [(5, 1, False), (3, 1, True)]
    assert all(
        gzip.decompress(Path(row.path).read_bytes()).startswith(b"WARC/1.1")
        for row in manifest_df.collect()
    )

    records = read_warc(manifest_df).collect()
    urls = {row.record_id: row.url for row in records}
    assert (
        len(urls) == 10 and sum(row.record_type == "warcinfo" for row in records) == 2
    )
    assert {
        row.url: (row.record_type, row.payload, urls.get(row.refers_to))
        for row in records
        if row.url
    } == {
        "http://first/": ("response", PAGE, None),
        "http://tied/": ("revisit", None, "http://first/"),
        "http://late/": ("revisit", None, "http://first/"),
        "http://small/": ("response", PAGE[:99], None),
        "http://small2/": ("response", PAGE[:99], None),
        "http://empty/": ("response", b"", None),
        "dns:a.example": ("response", b"1.2.3.4", None),
        "ftp://file/": ("resource", large_payload, None),
    }
