"""Test spelling variant grouping against a brute-force search of all single edits. The words are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strikeline.llm import spelling
from strikeline.llm.edit_tiles import find_neighbours_in_groups
from strikeline.llm.spelling import VariantRules, extract_words, group_variants
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, normalize_rows


def single_edits(word: str, alphabet: set[str]) -> set[str]:
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        prefix + letter + suffix[skip:]
        for prefix, suffix in splits
        for letter in ("", *alphabet)
        for skip in (0, 1)
    }
    return edits - {word}


def compute_reference_variants(
    counts: dict[str, int], rules: VariantRules = VariantRules()
) -> list[tuple]:
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= rules.min_length and n >= rules.min_count
    }
    alphabet = set("".join(counts))
    forms = {}
    neighbour_counts = {}
    for word, n in counts.items():
        neighbours = sorted(
            single_edits(word, alphabet) & counts.keys(),
            key=lambda other: (-counts[other], other),
        )
        neighbour_counts[word] = len(neighbours)
        forms[word] = (
            neighbours[0]
            if neighbours and counts[neighbours[0]] >= rules.min_ratio * n
            else None
        )

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            neighbour_counts[word],
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]


def make_occurrences_df(spark, counts: dict[str | None, int]):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return counts_df.withColumn("n", F.explode(F.sequence(F.lit(1), "n")))


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 5), st.integers(1, 7), st.data())
def test_tiled_search_finds_exactly_the_single_edit_neighbours(
    width, block_words, data
):
    words = data.draw(
        st.lists(
            st.text("a\0😀", min_size=width - 1, max_size=width),
            min_size=1,
            unique=True,
        )
    )
    zeros = np.zeros(len(words), int)
    result = find_neighbours_in_groups(
        words, width, zeros, (zeros, zeros + width), block_words
    )
    for word, count, first_neighbour in zip(words, *result):
        edits = single_edits(word, set("a\0😀"))
        neighbours = [
            i
            for i, other in enumerate(words)
            if other in edits and width in (len(word), len(other))
        ]
        assert (count, first_neighbour) == (
            len(neighbours),
            min(neighbours, default=len(words)),
        )


@pytest.mark.parametrize(
    ("group_words", "block_words"), [(512, 192), (3, 2)], ids=["halves", "divided"]
)
def test_variants_match_brute_force_on_dense_vocabulary(
    spark, group_words, block_words
):
    rng = random.Random(1)
    words = {"".join(rng.choices("aab￿😀", k=rng.randint(1, 7))) for _ in range(3_000)}
    counts = {word: rng.choice([1, 2, 2, 4, 9, 20, 45]) for word in sorted(words)}
    rules = VariantRules(1, 2, 2, group_words, block_words)
    expected = compute_reference_variants(counts, rules)
    assert any(form and root != form for _, form, root, *_ in expected)
    assert normalize_rows(
        group_variants(make_occurrences_df(spark, counts), rules).collect()
    ) == normalize_rows(expected)


def test_candidate_group_size_is_bounded_for_long_common_prefix(spark):
    words_df = spark.range(10_000).selectExpr(
        "concat('international', lpad(string(id), 4, '0')) AS word", "1L AS n"
    )
    group_sizes_df = (
        spelling._build_candidate_groups(words_df, 64)
        .groupBy("width", "start", "stop", "outside")
        .count()
    )
    assert group_sizes_df.agg(F.max("count")).first()[0] <= 64


def test_very_long_words_and_nulls(spark):
    long_word = "ab" * 10_000
    counts = {
        long_word: 25,
        long_word[:9_999] + long_word[10_000:]: 5,
        long_word[2:]: 5,
        None: 9,
        "": 9,
    }
    rows = sorted(
        group_variants(make_occurrences_df(spark, counts)).collect(),
        key=lambda row: len(row.word),
    )
    assert [(row.root == long_word, row.n_near, row.form_n) for row in rows] == [
        (0, 1, None),
        (1, 2, 25),
        (1, 1, None),
    ]


def test_extracts_words_from_edge_case_documents(spark):
    rows = [*EDGE_CASE_ROWS, (1, "ÉCOLE Straße×2 naïve_ŁÓDŹ don't")]
    ascii_lowercase_map = str.maketrans(
        {chr(code): chr(code + 32) for code in range(65, 91)}
    )
    expected = Counter(
        (doc_id, word.translate(ascii_lowercase_map))
        for doc_id, text in rows
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    words_df = extract_words(make_documents_df(spark, rows, "run", "word"))
    assert (
        Counter(map(tuple, words_df.collect())) == expected
        and expected[1, "École"] == 1
    )


def test_empty_corpus_has_no_variants(spark):
    variants_df = group_variants(extract_words(make_documents_df(spark, [])))
    assert (
        variants_df.columns == ["word", "form", "root", "n", "n_near", "form_n"]
        and variants_df.isEmpty()
    )
    with pytest.raises(ValueError, match="min_ratio"):
        VariantRules(min_ratio=1)
