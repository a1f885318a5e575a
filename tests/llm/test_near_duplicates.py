"""Test ProbMinHash and near-duplicate clustering against exact all-pairs probability Jaccard similarity."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from strikeline.llm.components import connected_components
from strikeline.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from strikeline.llm.probminhash import (
    compute_signatures,
    verified_links,
    weighted_shingles,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    normalize_rows,
    generate_sentence,
    generate_words,
)


def weights(text: str | None) -> dict[tuple, float]:
    tokens = (text or "").lower().encode().split()
    counts = Counter(
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(left: dict, right: dict) -> float:
    if left.keys().isdisjoint(right.keys()):
        return 0.0
    x, y = np.array(
        [(left.get(shingle, 0), right.get(shingle, 0)) for shingle in left | right]
    ).T
    return sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in np.flatnonzero(x * y))


BASE_TEXT = generate_sentence(120, "base")
PAIRS = [
    (BASE_TEXT, replace_words(BASE_TEXT, 3, 1)),
    (BASE_TEXT, f"{BASE_TEXT} {BASE_TEXT[:300] * 6}"),
    ("a b c d e f", "a b c d e"),
    (BASE_TEXT, "other"),
]


@pytest.mark.parametrize(
    "pair", PAIRS, ids=["edited", "reweighted", "tiny", "unrelated"]
)
def test_signature_collision_rate_matches_exact_similarity(pair):
    shingles = weighted_shingles(pa.array(pair), 5)
    exact = similarity(*map(weights, pair))
    left_signature, right_signature = compute_signatures(shingles, 20_000)
    assert np.mean(left_signature == right_signature) == pytest.approx(exact, abs=0.012)
    linked = [
        bool(
            verified_links(shingles, np.array([0]), np.arange(2), max(exact + d, 1e-6))
        )
        for d in (0, 1e-6)
    ]
    assert linked == [exact > 0, False]


def test_signatures_are_independent_of_batching():
    texts = pa.array(["", "one", BASE_TEXT, generate_sentence(5000, 1)])
    unbatched = [
        compute_signatures(weighted_shingles(texts[n : n + 1], 5), 125)[0]
        for n in range(4)
    ]
    np.testing.assert_array_equal(
        compute_signatures(weighted_shingles(texts, 5), 125), unbatched
    )


def test_shuffled_chain_and_star_form_two_components(spark):
    chain = random.Random(0).sample(range(12), 12)
    edges = [*itertools.pairwise(chain), (99, 50), (99, 51), (52, 99), (70, 70)]
    roots = dict(
        connected_components(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 12), 0) | dict.fromkeys([51, 52, 99], 50)


def test_classes_match_brute_force_connected_components(spark):
    words = generate_words(400, "drifting")
    passage = generate_sentence(70, "common")
    texts = [
        BASE_TEXT,
        BASE_TEXT.upper(),
        *(replace_words(BASE_TEXT, 1 + n % 4, n) for n in range(24)),
    ]
    texts += [
        " ".join(words[start : start + 100])
        for start in random.Random(1).sample(range(0, 160, 8), 20)
    ]
    texts += [f"{passage} {generate_sentence(16, n)}" for n in range(15)] + [
        "just three words",
        "just three others",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]

    doc_weights, classes = [weights(text) for _, text in rows], [
        {index} for index in range(len(rows))
    ]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if (
            classes[a] is not classes[b]
            and similarity(doc_weights[a], doc_weights[b]) >= 0.8 - 1e-9
        ):
            merged = classes[a] | classes[b]
            classes = [
                merged if index in merged else members
                for index, members in enumerate(classes)
            ]
    class_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in classes
    ]
    expected = [
        (row[0], class_id, len(members))
        for row, class_id, members in zip(rows, class_ids, classes)
    ]

    result = near_duplicate_classes(
        make_documents_df(spark, rows, "node", "key", "keep"),
        NearDuplicateConfig(tile_size=4),
    ).collect()
    assert normalize_rows(row[:3] for row in result) == normalize_rows(expected)
    representatives = [row for row in result if row.keep]
    assert len(representatives) == len(set(map(id, classes))) and all(
        row.doc_id == row.class_id for row in representatives
    )


def test_deduplication_keeps_one_complete_row_per_class(spark):
    docs = make_documents_df(
        spark,
        [
            (3, BASE_TEXT),
            (2, replace_words(BASE_TEXT, 1, 0)),
            (7, "alone"),
            (7, "alone"),
        ],
        "key",
        "keep",
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(deduplicated_df.select("doc_id", "keep").collect()) == [
        (2, "theirs"),
        (7, "theirs"),
    ]
