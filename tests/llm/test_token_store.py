"""Tests for the token store against the tokenizers library and the store's raw shard files."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from strikeline.llm.perfect_hash import ENTRY, build_index, look_up
from strikeline.llm.queries import WORD_VOCABULARY, get_tokenizer_path
from strikeline.llm.text_encoder import TextEncoder
from strikeline.llm.token_store import write_token_store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_sentence,
)

FRAGMENTS = [
    "It",
    "'s",
    "'",
    "word",
    " ",
    "\n",
    ".",
    "!?",
    "42",
    "<|endoftext|>",
    "İ",
    "ΑΣ",
    "é",
    "́",
    "\xa0",
    "\x1c",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
    "".join
)
ROWS = [*EDGE_CASE_ROWS, *((7 * n, generate_sentence(n % 40, n)) for n in range(300))]


@cache
def encoders(name: str) -> tuple[TextEncoder, Tokenizer]:
    return TextEncoder(get_tokenizer_path(name)), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def encode_with_reference_tokenizer(
    text: str | None, name: str = WORD_VOCABULARY
) -> list[int]:
    return encoders(name)[1].encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(TEXTS, min_size=1, max_size=4),
    st.sampled_from([WORD_VOCABULARY] * 3 + ["byte_bpe_50k.json"]),
)
def test_cached_word_encoding_matches_reference_tokenizer(texts, name):
    ids, offsets = encoders(name)[0].encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_with_reference_tokenizer(text, name) for text in texts
    ]


@pytest.mark.parametrize("n_keys", [1, 2, 3, 50, 20_000])
def test_index_is_minimal_perfect_hash_and_lookup_reads_constant_bytes(n_keys):
    hashes, fingerprints, missing_keys = np.random.default_rng(n_keys).integers(
        0, 2**64, (3, n_keys), np.uint64
    )
    entries = np.zeros(n_keys, ENTRY)
    entries["fingerprint"], entries["offset"] = fingerprints, np.arange(n_keys)
    index = build_index(hashes, entries)
    assert len(index) <= 20 + (ENTRY.itemsize + 2) * n_keys
    stored, found = look_up(pa.BufferReader(index), hashes, fingerprints)
    assert found.all() and (stored == entries).all()
    assert not look_up(pa.BufferReader(index), missing_keys, missing_keys)[1].any()

    class CountingFile:
        n_bytes = 0

        def read_at(self, size: int, offset: int) -> bytes:
            self.n_bytes += size
            return index[offset : offset + size]

    file = CountingFile()
    assert look_up(file, hashes[-1:], fingerprints[-1:])[1].all() and file.n_bytes == 44


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    docs_df = make_documents_df(spark, ROWS, "shard", "offset", "occurrence")
    return write_token_store(
        docs_df,
        str(tmp_path_factory.mktemp("ids") / "store"),
        get_tokenizer_path(WORD_VOCABULARY),
        2,
        3,
    )


def test_shard_files_contain_all_rows_sorted_by_doc_id(store):
    rows = sorted(store.fetch(store.keys()).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*encode_with_reference_tokenizer(text), 2]) for doc_id, text in ROWS
    ]
    assert normalize_rows(
        (row.doc_id, row.token_ids) for row in rows
    ) == normalize_rows(expected)
    keys = [(row.doc_id is not None, row.doc_id, row.occurrence) for row in rows]
    assert keys == sorted(set(keys))
    raw_ids = np.concatenate(
        [
            np.fromfile(file, "<u2")
            for file in sorted(Path(store.folder, "ids").iterdir())
        ]
    )
    assert len(raw_ids) == sum(row.n_tokens for row in rows)
    assert all(
        raw_ids[row.start : row.start + row.n_tokens].tolist() == row.token_ids
        for row in rows
    )


def test_fetch_handles_duplicate_and_missing_keys(spark, store):
    fetched_df = store.fetch(
        spark.createDataFrame([(70,), (70,), (71,), (700,)], "doc_id long"), packed=True
    )
    packed = {
        doc_id: np.array(
            [*encode_with_reference_tokenizer(dict(ROWS)[doc_id]), 2], "<u4"
        ).tobytes()
        for doc_id in (70, 700)
    }
    assert fetched_df.orderBy("doc_id").select("token_ids").collect() == [
        (packed.get(n),) for n in (70, 70, 71, 700)
    ]


def test_skewed_key_is_distributed_across_shards(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(1, "first"), *[(5, "again")] * 600, (9, "last")]
    ).repartition(12)
    token_store = write_token_store(
        docs_df, str(tmp_path / "store"), get_tokenizer_path(WORD_VOCABULARY), 2, 4
    )
    shard_sizes = [
        file.stat().st_size for file in Path(token_store.folder, "ids").iterdir()
    ]
    assert max(shard_sizes) < sum(shard_sizes) / 2
    rows = token_store.fetch(token_store.keys()).orderBy("start").collect()
    assert [row[:2] for row in rows] == [(1, 0), *((5, n) for n in range(600)), (9, 0)]
    assert all(
        row.token_ids == [*encode_with_reference_tokenizer("again"), 2]
        for row in rows[1:-1]
    )


def test_write_fails_if_store_already_exists(spark, store):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            make_documents_df(spark, [(1, "a")]),
            store.folder,
            get_tokenizer_path(WORD_VOCABULARY),
            2,
        )


def test_shard_count_depends_on_corpus_size_not_shuffle_partitions(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.shuffle.partitions", 2)
    docs_df = make_documents_df(
        spark,
        [
            (n, generate_sentence(40, n).encode("ascii", "replace").decode()[:99])
            for n in range(120)
        ],
    )
    token_store = write_token_store(
        docs_df, str(tmp_path), get_tokenizer_path(WORD_VOCABULARY), 2, shard_bytes=2000
    )
    assert len(list(tmp_path.glob("ids/*.bin"))) == 120 * 100 // 2000
    fetched = {
        row.doc_id: row.token_ids
        for row in token_store.fetch(token_store.keys()).collect()
    }
    assert fetched == {
        row.doc_id: [*encode_with_reference_tokenizer(row.text), 2]
        for row in docs_df.collect()
    }
