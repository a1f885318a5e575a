"""Test suffix sorting and substring deduplication against brute-force implementations."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strikeline.llm.disk_queue import DiskQueue, Workspace
from strikeline.llm.induced_sort import sorted_suffixes
from strikeline.llm.passages import remove_repeated_passages
from strikeline.llm.queries import repeated_bytes
from strikeline.llm.repeats import (
    RepeatSearchConfig,
    find_duplicate_spans,
    bytes_outside_spans,
    remove_duplicate_spans,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_documents_table,
    make_documents_df,
    replace_words,
    normalize_rows,
    generate_sentence,
)

RUNS = st.lists(
    st.tuples(st.lists(st.integers(1, 3), min_size=1, max_size=6), st.integers(1, 12)),
    min_size=1,
    max_size=8,
)


@settings(max_examples=60, deadline=None, database=None)
@given(RUNS, st.sampled_from([1, 5, 400]), st.sampled_from([2, 16, 4096]))
def test_suffix_and_lcp_arrays_match_naive_sort(runs, max_lcp, batch_size):
    text = [symbol for pattern, n_repeats in runs for symbol in pattern * n_repeats] + [
        0
    ]
    batches = list(
        sorted_suffixes(
            np.array(text, np.uint16), 4, max_lcp, Workspace(None, batch=batch_size)
        )
    )
    order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    lcp = [
        min(max_lcp, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in zip(order, order[1:])
    ]
    assert np.concatenate([suffixes.position for suffixes in batches]).tolist() == order
    assert np.concatenate([suffixes.common for suffixes in batches]).tolist() == [
        0,
        *lcp,
    ]


def test_disk_queue_merges_are_stable(tmp_path):
    queue = DiskQueue(Workspace(str(tmp_path), spill_bytes=100, batch=7))
    rng = np.random.default_rng(0)
    runs = [
        np.column_stack([np.sort(rng.integers(0, 9, 5)), np.full(5, run_id)])
        for run_id in range(150)
    ]
    for run in runs:
        queue.push_sorted(run.astype(np.int32))
    assert np.concatenate(list(queue.drain())).tolist() == sorted(
        np.concatenate(runs).tolist()
    )
    assert not list(tmp_path.iterdir())


def test_shard_sort_peak_memory_is_below_half_of_suffix_array_size(tmp_path):
    text = np.append(np.random.default_rng(0).integers(1, 5, 400_000), 0).astype(
        np.uint16
    )
    text[300_000:300_500] = text[1_000:1_500]
    workspace = Workspace(str(tmp_path), spill_bytes=10_000, batch=1024)
    n_repeats = 0
    tracemalloc.start()
    for suffixes in sorted_suffixes(text, 5, 500, workspace):
        n_repeats += np.count_nonzero(
            (suffixes.common == 500) & np.isin(suffixes.position, [1_000, 300_000])
        )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_repeats == 1 and peak_bytes < 8 * len(text) / 2


def find_repeats_brute_force(
    rows: list[tuple], n: int, keep_first: bool = False
) -> list[tuple]:
    """Return each document's ID, duplicate spans and remaining bytes. `keep_first` requires sorted rows."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + n]
        for text in texts
        for start in range(len(text) - n + 1)
        if not keep_first
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        covered = bytearray(len(text))
        for start in range(len(text) - n + 1):
            counts[text[start : start + n]] += keep_first
            if counts[text[start : start + n]] > 1:
                covered[start : start + n] = b"\1" * n
        spans = [match.span() for match in re.finditer(b"\1+", covered)]
        results.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, covered)
                    if not is_duplicate
                ),
            )
        )
    return results


def collect_repeats(docs, search: RepeatSearchConfig) -> list[tuple]:
    rows = (
        find_duplicate_spans(docs, search)
        .select("doc_id", "spans", bytes_outside_spans(F.col("spans")))
        .collect()
    )
    return [
        (doc_id, list(map(tuple, spans)), bytes(remaining))
        for doc_id, spans, remaining in rows
    ]


def test_spans_match_brute_force_at_threshold_and_on_edge_case_rows(spark):
    at_threshold, below_threshold = (
        random.Random(size).randbytes(size).hex()[:size] for size in (400, 399)
    )
    base = generate_sentence(900, "base")
    half = random.Random(0).randbytes(150).hex()
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        "a" * 400,
        "b" * 401,
        "ab " * 500,
        base,
    ]
    texts += [
        replace_words(base, 6, 1),
        replace_words(base, 12, 2),
        generate_sentence(99, 3) * 2,
        half,
        half[::-1],
        half + half[::-1],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = make_documents_df(spark, rows, "key", "spans", "data", "first")
    assert normalize_rows(
        collect_repeats(docs, RepeatSearchConfig(spill_bytes=1000))
    ) == normalize_rows(find_repeats_brute_force(rows, 400))


@pytest.mark.parametrize("keep_first", [False, True])
def test_hot_key_splitting_preserves_spans_at_every_length_threshold(spark, keep_first):
    passage = generate_sentence(12, "everywhere")
    base = generate_sentence(40, "base")
    texts = [
        f"{generate_sentence(9, n)} {passage} {generate_sentence(9, -n)}"
        for n in range(1, 60)
    ] + [base] * 30
    rows = list(
        enumerate(
            [
                *texts,
                *(replace_words(base, 2, n) for n in range(40)),
                *("=" * n for n in range(38, 70)),
            ]
        )
    )
    hot_key_config = RepeatSearchConfig(
        min_bytes=48, max_route_passages=10, keep_first=keep_first
    )
    result = find_duplicate_spans(
        make_documents_df(spark, rows[::-1]), hot_key_config, longer=60, longest=130
    )
    result = result.orderBy("doc_id").collect()
    for column, n in (("spans", 48), ("longer", 60), ("longest", 130)):
        assert [row[column] for row in result] == [
            spans for _, spans, _ in find_repeats_brute_force(rows, n, keep_first)
        ]


def test_report_counts_duplicates_and_hashes_remaining_bytes(spark, tmp_path):
    base = generate_sentence(900, "base")
    passage = " ".join(f"p{n:03}" for n in range(55))
    rows = [
        (1, base),
        (2, replace_words(base, 12, 1)),
        (3, f"Before {passage} after."),
        (4, f"{passage}\nAlone."),
        *EDGE_CASE_ROWS,
    ]
    pq.write_table(to_documents_table(rows), tmp_path / "documents.parquet")
    report = repeated_bytes(spark, str(tmp_path)).collect()
    sizes = [len((text or "").encode()) for _, text in rows]
    assert normalize_rows(row[:5] for row in report) == normalize_rows(
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for size, (doc_id, spans, remaining) in zip(
            sizes, find_repeats_brute_force(rows, 400)
        )
    )
    assert sorted(
        (row.n_removed, row.text) for row in report if row.doc_id in (3, 4)
    ) == [
        (0, "Alone."),
        (0, "Before\nafter."),
    ]


def test_passage_deduplication_keeps_one_occurrence_and_respects_word_boundaries(spark):
    passage = generate_sentence(60, "passage")
    base = generate_sentence(400, "base")
    cjk_text = "".join(map(chr, range(0x4E00, 0x4E70)))
    texts = {
        n: f"{generate_sentence(20, n)} {n}x{passage}y{n} {generate_sentence(20, -n)}"
        for n in (3, 1, 2)
    }
    texts |= {
        4: base,
        5: base.replace("dorne", "dorxe"),
        6: f"一{cjk_text}",
        7: f"двa{cjk_text}три",
        8: None,
    }
    cleaned = dict(
        remove_repeated_passages(make_documents_df(spark, texts.items(), "_spans"))
        .select("doc_id", "text")
        .collect()
    )
    assert [
        n
        for n, text in cleaned.items()
        if " ".join(passage.split()[1:-1]) in (text or "")
    ] == [1]
    assert (
        all(cleaned[n] == texts[n] for n in (1, 4, 6, 8))
        and len(cleaned[5]) < len(base) / 2
        and cleaned[7] == "двa\nтри"
    )
    assert all(set(cleaned[n].split()) < set(texts[n].split()) for n in (2, 3, 5))


def test_span_removal_respects_utf8_boundaries_and_preserves_columns(spark):
    """The accented characters before the passage share their last UTF-8 byte; those after it share their first."""
    passage = generate_sentence(20, "shared")
    docs = make_documents_df(
        spark, [(1, f"aé{passage}ób"), (2, f"cũ{passage}öd"), (3, None)], "spans"
    )
    cleaned_df = remove_duplicate_spans(docs, RepeatSearchConfig(min_bytes=50))
    assert cleaned_df.columns == docs.columns
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: "ab",
        2: "cd",
        3: None,
    }


def test_rejects_invalid_config():
    with pytest.raises(ValueError, match="positive"):
        RepeatSearchConfig(min_bytes=0)
