"""Tests for closed syncmers against a brute-force scan of every k-mer."""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from strikeline.llm.syncmers import (
    encode_fingerprint,
    closed_syncmers,
    decode_fingerprint,
    jaccard_similarity,
    positional_matches,
    update_syncmers,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_sentence


@pytest.mark.parametrize(("k", "s"), [(40, 8), (16, 5)])
def test_anchors_match_brute_force_closed_syncmers(spark, capsys, k, s):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (size, generate_sentence(2000, 1)[:size])
            for size in (39, 40, 41, 71, 4000, 9000)
        ),
    ]
    texts = {(text or "").encode() for _, text in rows}
    smers = {
        text[start : start + s] for text in texts for start in range(len(text) - s + 1)
    }
    smer_hashes = dict(
        spark.createDataFrame([(smer,) for smer in smers], "part binary")
        .select("part", F.hash("part"))
        .collect()
    )

    def compute_expected_anchors(text: bytes) -> list[int]:
        hashes = [
            smer_hashes[text[start : start + s]] for start in range(len(text) - s + 1)
        ]
        offsets = [
            i
            for i in range(len(text) - k + 1)
            if min(hashes[i : i + k - s + 1]) in (hashes[i], hashes[i + k - s])
        ]
        assert np.diff(offsets).max(initial=0) <= k - s
        syncmers = [(offset, text[offset : offset + k]) for offset in offsets] or [
            (0, text)
        ]
        return [
            offset << 32 | xxhash.xxh64_intdigest(kmer, 42) & 0xFFFFFFFF
            for offset, kmer in syncmers
        ]

    result_df = with_fingerprint(
        make_documents_df(spark, rows, "anchors", "fingerprint"), k, s
    )
    collected = result_df.withColumn(
        "parsed", decode_fingerprint(F.col("fingerprint"))
    ).collect()
    assert len(collected) == len(rows)
    for row in collected:
        assert row.anchors == compute_expected_anchors((row.text or "").encode())
        assert row.parsed == [
            next(run)
            for _, run in groupby(row.anchors, lambda anchor: anchor & 0xFFFFFFFF)
        ]
        assert set(row.text or "") != {"z"} or len(row.fingerprint) <= 8
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_fingerprint_is_under_half_text_size_and_round_trips_large_offsets(spark):
    [row] = with_fingerprint(
        make_documents_df(spark, [(1, generate_sentence(5000, 1))])
    ).collect()
    assert len(row.fingerprint) < 0.46 * len(row.text.encode())

    anchors = [
        1024 << 32,
        2047 << 32 | 0xFFFFFFFF,
        2048 << 32 | 1,
        (2**31 - 1) << 32 | 0xFFFFFFFE,
    ]
    encoded = encode_fingerprint(F.lit(anchors))
    assert spark.range(1).select(decode_fingerprint(encoded)).collect() == [(anchors,)]


def test_shifted_passage_matches_at_new_offset(spark):
    passage = generate_sentence(300, "passage")
    prefix = generate_sentence(100, "before")
    pairs = [
        (passage, prefix + passage),
        (passage, passage),
        (passage, prefix),
        (None, ""),
        ("short", "shirt"),
    ]
    left, right = (closed_syncmers(F.col(name)) for name in "ab")
    comparison_df = spark.createDataFrame(pairs, "a string, b string").select(
        jaccard_similarity(left, right), positional_matches(left, right)
    )
    similarities, (shifted, _, unrelated, *_) = zip(*comparison_df.collect())
    assert (
        similarities == (pytest.approx(0.75, abs=0.06), 1, 0, 1, 0) and unrelated == []
    )
    assert len(shifted) > 100 and {m.right_offset - m.left_offset for m in shifted} == {
        len(prefix.encode())
    }


def test_incremental_update_matches_full_recompute(spark):
    text = generate_sentence(60, "old")
    offsets = range(0, 400, 7)
    edits = [
        (text[: i + extra], text[:i], text[:i] + suffix)
        for i in offsets
        for extra in (0, 90)
        for suffix in ("", text)
    ]
    edits = spark.createDataFrame(edits, "old string, same string, new string")
    updated = update_syncmers(
        F.col("new"), closed_syncmers(F.col("old")), F.octet_length("same")
    )
    assert edits.where(~updated.eqNullSafe(closed_syncmers(F.col("new")))).isEmpty()
