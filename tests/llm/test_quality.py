"""Test line-level cleaning followed by document filtering. All pages and low-quality text are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from strikeline.llm.quality import QualityRules, clean_documents, evaluate_quality
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    normalize_rows,
    generate_sentence,
    generate_words,
)

BODY = generate_sentence(60, "body")


def compute_reference_stats(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_dup_lines = sum(
        bool(line.strip(" \t\x0b\x0c\r")) and line in lines[:n]
        for n, line in enumerate(lines)
    )
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_dup_lines,
        len(covered),
        failed,
    )


def test_statistics_match_reference_implementation(spark):
    rng, fragments = random.Random(0), [
        "a",
        "b",
        "é#",
        "\n",
        "\n",
        " ",
        " ",
        "\x0b",
        "\r",
        "<|>",
        " ",
        "a b c d e f\n",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate("".join(rng.choices(fragments, k=size)) for size in range(150)),
    ]
    quality_df = evaluate_quality(
        make_documents_df(spark, rows, "n_words", "KEPT", "line")
    )
    result_df = quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert normalize_rows(result_df.collect()) == normalize_rows(
        (doc_id, *compute_reference_stats(text or "")) for doc_id, text in rows
    )
    assert quality_df.where("kept AND base_failed OR line != 'theirs'").isEmpty()


def test_each_rule_removes_only_matching_lines(spark):
    failing = {
        "Home | News | Sport | Weather.": (1, 0, 0),
        "» Sign in": (1, 0, 0),
        "This site uses cookies.": (0, 1, 0),
        "Read on.": (0, 1, 0),
        "a heading without a stop": (0, 0, 1),
        "BUY!! NOW!! CHEAP$$$ !": (0, 0, 1),
    }
    passing = [
        "",
        "“Is it so?”",
        "これは文です。",
        "Either a | b holds.",
        f"{generate_sentence(20, 1)} (Staff report)",
    ]
    passing += [f"{generate_sentence(30, 2)} The privacy policy says otherwise."]
    texts = [f"Read on.\n{line}\n{BODY}" for line in [*failing, *passing]]
    quality_df = evaluate_quality(make_documents_df(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    result_df = quality_df.select(
        "kept",
        "clean_text",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
    )
    cleaned = [(True, f"Read on.\n{BODY}", *counts) for counts in failing.values()]
    assert result_df.collect() == cleaned + [
        (True, text, 0, 0, 0) for text in texts[len(failing) :]
    ]


def test_drops_document_when_removed_fraction_exceeds_threshold(spark):
    n_chars = len(BODY.replace(" ", ""))
    texts = [
        f"{BODY}\n{'x' * n_chars}",
        f"{BODY}\n{'x' * (n_chars + 1)}",
        " | ".join(generate_words(50, 1)),
        "Too short.",
        None,
    ]
    docs = make_documents_df(spark, enumerate(texts), "kept", "clean_text")
    cleaned_df = clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    assert cleaned_df.select("doc_id", "text", "kept").collect() == [
        (0, BODY, "theirs")
    ]
    assert (
        clean_documents(
            docs, QualityRules(boilerplate_phrases=(), max_lost_share=0.6)
        ).count()
        == 2
    )
