"""Test the pipeline end to end on a synthetic corpus with injected cases, and every operator on an empty corpus."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strikeline.llm import queries
from strikeline.llm.mixing import schedule_mix, tempered_weights
from strikeline.llm.pieces import decode_pieces
from strikeline.llm.staging import stage_table, with_row_position
from strikeline.llm.syncmers import with_fingerprint
from strikeline.llm.web_archives import convert_arc_to_warc, list_archives, read_warc
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_documents_table,
    make_documents_df,
    replace_words,
    normalize_rows,
    generate_sentence,
    generate_words,
)


def test_each_stage_changes_only_targeted_documents(spark):
    passage = generate_sentence(51, "passage")
    clean = {n: generate_sentence(150, n) for n in range(10, 70)}
    injected = {
        1: " | ".join(generate_words(80, "menu")),
        2: f"Home | About | Shop\n{generate_sentence(100, 2)}",
        3: f"{generate_sentence(100, 3)}\n{passage}\n1 {generate_sentence(20, -3)}",
        4: f"{generate_sentence(100, 4)}!\n{passage}\n2 {generate_sentence(20, -4)}",
        80: clean[10],
        81: replace_words(clean[11], 2, 0),
    }
    rows = [
        (n, text, "xx", "large" if n >= 10 else "small")
        for n, text in (clean | injected).items()
    ]
    docs = input_df = make_documents_df(
        spark, [*rows, *EDGE_CASE_ROWS], "kept", "key", "spans", "in_mix", "token_ids"
    )
    outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        docs = stage_table(transform(spark, docs, "unused"), name)
        outputs[name] = docs.collect()
        assert name == "sentencepiece" or docs.columns == input_df.columns

    def get_texts(name: str) -> dict:
        assert all(row.n_chars == len(row.text) for row in outputs[name])
        return {row.doc_id: row.text for row in outputs[name] if row.source}

    expected = {
        n: text
        for n, text in (clean | injected | {2: generate_sentence(100, 2)}).items()
        if n != 1
    }
    assert get_texts("quality_rules") == expected
    expected = {n: text for n, text in expected.items() if n < 80}
    assert get_texts("near_dedup") == expected
    assert [
        sum(row.source is None for row in outputs[name])
        for name in ("quality_rules", "near_dedup")
    ] == [5, 4]
    assert get_texts("suffix_array_dedup") == expected | {
        4: expected[4].replace(f"\n{passage}", "")
    }
    assert get_texts("source_mixing").items() < get_texts("suffix_array_dedup").items()
    source_counts = Counter(row.source for row in outputs["source_mixing"])
    assert source_counts["small"] == 3 and source_counts["large"] < 60

    decoded_df = decode_pieces(
        docs, queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    ).select("doc_id", "text", "round_trip")
    assert normalize_rows(decoded_df.collect()) == normalize_rows(
        (row.doc_id, row.text, True) for row in outputs["source_mixing"]
    )


def test_removes_51_word_repeat_but_keeps_50_word_repeat_of_equal_length(spark):
    # The words are synthetic. The passage's first and last words are attached to non-repeated text, so they are kept.
    passage, notice = (
        " ".join(f"{letter}{n:02}" for n in range(count))
        for letter, count in (("p", 51), ("n", 50))
    )
    notice += " " * 4
    assert len(passage) == len(notice) == 203
    texts = {
        1: f"één é{passage}éup",
        2: f"two ĩ{passage}èdown",
        3: f"a{notice}",
        4: f"b{notice}",
    }
    deduplicated_df = corpus_pipeline.cut_repeats(
        spark, make_documents_df(spark, texts.items()), "unused"
    )
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == texts | {
        2: "two ĩp00\np50èdown"
    }


def test_each_stage_handles_unfiltered_edge_case_rows(spark):
    docs = make_documents_df(
        spark, EDGE_CASE_ROWS, "row", "_key", "_kept", "stream"
    ).withColumn("n_chars", F.lit(None).cast("long"))
    docs = stage_table(docs, "odd")
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda stage: stage[1](spark, docs, "unused").collect(),
            corpus_pipeline.STAGES,
        )
        cleaned, near_deduplicated, passage_deduplicated, mixed, encoded = results

    def count_ids(rows: list) -> Counter:
        assert all(
            row[name] == "theirs"
            for row in rows
            for name in ("row", "_key", "_kept", "stream", "odd.name")
        )
        return Counter(row.doc_id for row in rows)

    longest_doc_id = 2**63 - 1
    one_word_doc_id = -(2**63)
    assert count_ids(cleaned) == {None: 1, -4: 3, longest_doc_id: 1}
    assert count_ids(near_deduplicated) == {
        None: 1,
        -3: 1,
        -4: 2,
        -5: 1,
        longest_doc_id: 1,
        one_word_doc_id: 1,
    }
    assert count_ids(passage_deduplicated) == {
        None: 1,
        -4: 3,
        -5: 1,
        longest_doc_id: 1,
        one_word_doc_id: 1,
    }
    assert (
        count_ids(mixed)
        == count_ids(encoded)
        == Counter(doc_id for doc_id, _ in EDGE_CASE_ROWS)
    )
    assert (
        all(row.round_trip for row in encoded)
        and sum(row.n_tokens == 0 for row in encoded) == 3
    )


def test_encoded_row_positions_match_mix_order(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.files.maxRecordsPerFile", 4)
    rows = [
        (n, generate_sentence(8000 if n % 20 == 0 else 10 + n, n), "xx", "aabac"[n % 5])
        for n in range(60)
    ]
    docs = make_documents_df(spark, rows, "position", "_metadata", "_file", "n_rows")
    schedule_df = (
        schedule_mix(docs, tempered_weights(docs))
        .where("in_mix")
        .select("doc_id", "mix_position")
    )
    encoded_df = corpus_pipeline.encode(
        spark,
        stage_table(corpus_pipeline.mix(spark, docs, "unused"), "mixed"),
        "unused",
    )
    assert sorted(encoded_df.select("doc_id", "position").collect()) == sorted(
        schedule_df.collect()
    )


def test_assigns_row_positions_to_unstaged_dataframe(spark):
    indexed_df = with_row_position(spark.range(0, 40, numPartitions=12))
    assert sorted(indexed_df.collect()) == [(n, n) for n in range(40)]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    for name in ("data", "other"):
        (tmp_path / name).mkdir()
        pq.write_table(
            to_documents_table([(1, "a"), (2, "b")]),
            tmp_path / name / "documents.parquet",
        )
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.where("doc_id = 2")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.withColumn(
            "text",
            F.upper("text") if len(calls) > 2 else F.raise_error("lost").cast("string"),
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    data_dir, other_data_dir, work_dir = (
        str(tmp_path / name) for name in ("data", "other", "work")
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, data_dir, work_dir)
    for _ in range(2):
        assert [
            row.text for row in corpus_pipeline.run(spark, data_dir, work_dir).collect()
        ] == ["B"]
    assert calls == ["first", "second", "second"]
    with pytest.raises(ValueError, match="holds work on"):
        corpus_pipeline.run(spark, other_data_dir, work_dir)


def test_empty_corpus_returns_empty_results(spark, tmp_path):
    pq.write_table(to_documents_table([]), tmp_path / "documents.parquet")
    jobs = [
        corpus_pipeline.run,
        queries.near_duplicates,
        queries.license_findings,
        queries.repeated_bytes,
        queries.piece_ids,
        queries.quality_verdicts,
        queries.predicted_languages,
        queries.source_mix,
        queries.stored_token_ids,
        queries.membership_proofs,
        queries.spelling_variants,
        lambda spark, data_dir: with_fingerprint(
            queries.read_documents(spark, data_dir)
        ),
        lambda spark, data_dir: read_warc(
            convert_arc_to_warc(list_archives(spark, data_dir), f"{data_dir}/warc")
        ),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert list(
            pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs)
        ) == [[]] * len(jobs)
