"""Test the Pitman-Yor model on synthetic text against enumerated seating arrangements and a sequential Gibbs sampler."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strikeline.llm.arrays import mix64
from strikeline.llm.parcels import MESSAGE_SCHEMA, Inbox, build_messages
from strikeline.llm.perplexity import score_texts
from strikeline.llm.pitman_yor import (
    LanguageModel,
    PitmanYorConfig,
    train_language_model,
)
from strikeline.llm.queries import language_model_scores
from strikeline.llm.seating import (
    MAX_EXACT_CUSTOMERS,
    sample_table_counts,
    log_stirling,
)
from strikeline.llm.tasks import ddl_to_arrow_schema, to_record_batch
from tests.llm.corpus import EDGE_CASE_ROWS, to_documents_table, make_documents_df

TRIGRAM_MODEL = PitmanYorConfig(
    order=3, discount=0.7, strength=2.0, burn_in=2, n_samples=2, task_tokens=4_000
)
VOCABULARY = [f"w{index}" for index in range(150)]


def tokenize_text(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def generate_markov_text(seed: int) -> str:
    """Generate text in which most words depend on the previous two."""
    rng, word_ids = random.Random(seed), [0, 0]
    for _ in range(rng.randint(0, 60)):
        next_id = (7 * word_ids[-1] + word_ids[-2] % 2 + rng.choice([1, 1, 2])) % 40
        word_ids.append(
            next_id
            if rng.random() < 0.7
            else min(int(rng.paretovariate(0.5)), len(VOCABULARY)) - 1
        )
    return " ".join(VOCABULARY[word_id] for word_id in word_ids[2:])


TRAINING_ROWS = [(doc_id, generate_markov_text(doc_id)) for doc_id in range(500)]
HELD_OUT_ROWS = [(doc_id, generate_markov_text(doc_id)) for doc_id in range(500, 650)]


class ReferenceFranchiseSampler:
    """Standard Chinese restaurant franchise Gibbs sampler that tracks the size of every table."""

    def __init__(self, settings: PitmanYorConfig, n_words: int):
        self.settings = settings
        self.base = 1 / (n_words + 1)
        self.rng = random.Random(0)
        self.tables = defaultdict(list)
        self.seated = Counter()
        self.opened = Counter()

    def events(self, text: str) -> list[tuple]:
        padded = ["start"] * (self.settings.order - 1) + tokenize_text(text)
        return list(zip(*(padded[offset:] for offset in range(self.settings.order))))

    def new_table(self, ngram: tuple) -> float:
        return (
            self.settings.strength + self.settings.discount * self.opened[ngram[:-1]]
        ) * self.probability(ngram[1:])

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return self.base
        discounted_count = sum(self.tables[ngram]) - self.settings.discount * len(
            self.tables[ngram]
        )
        return (discounted_count + self.new_table(ngram)) / (
            self.settings.strength + self.seated[ngram[:-1]]
        )

    def seat(self, ngram: tuple) -> None:
        sizes = self.tables[ngram]
        weights = [size - self.settings.discount for size in sizes] + [
            self.new_table(ngram)
        ]
        [table] = self.rng.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            self.opened[ngram[:-1]] += 1
            if ngram[1:]:
                self.seat(ngram[1:])
        sizes[table] += 1
        self.seated[ngram[:-1]] += 1

    def unseat(self, ngram: tuple) -> None:
        sizes = self.tables[ngram]
        [table] = self.rng.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        self.seated[ngram[:-1]] -= 1
        if not sizes[table]:
            del sizes[table]
            self.opened[ngram[:-1]] -= 1
            if ngram[1:]:
                self.unseat(ngram[1:])


def enumerate_seatings(n_customers: int) -> list[list[int]]:
    """Return the table sizes for every set partition of `n_customers` customers."""
    if not n_customers:
        return [[]]
    previous = enumerate_seatings(n_customers - 1)
    joined_existing = [
        [*sizes[:i], sizes[i] + 1, *sizes[i + 1 :]]
        for sizes in previous
        for i in range(len(sizes))
    ]
    return joined_existing + [[*sizes, 1] for sizes in previous]


def sample_table_count_distribution(
    n_customers: int, weight: float, discount: float, n_draws: int
) -> np.ndarray:
    random_bits = mix64(np.arange(1, n_draws + 1, dtype=np.uint64))
    table_counts = sample_table_counts(
        np.full(n_draws, n_customers), np.full(n_draws, weight), discount, random_bits
    )
    return np.bincount(table_counts, minlength=n_customers + 1) / n_draws


@pytest.mark.parametrize("discount", [0.3, 0.8])
@pytest.mark.parametrize(
    ("n_customers", "weight"), [(0, 1), (1, 9), (2, 0.1), (7, 1.5)]
)
def test_table_count_distribution_matches_enumerated_seatings(
    n_customers, weight, discount
):
    expected = np.zeros(n_customers + 1)
    for sizes in enumerate_seatings(n_customers):
        expected[len(sizes)] += math.prod(
            weight * math.prod(n - discount for n in range(1, size)) for size in sizes
        )
    empirical = sample_table_count_distribution(n_customers, weight, discount, 50_000)
    np.testing.assert_allclose(empirical, expected / expected.sum(), atol=0.01)


@pytest.mark.parametrize("discount", [0.3, 0.8])
@pytest.mark.parametrize("weight", [1e-4, 2.0, 60.0, 500.0, 5_000.0])
def test_table_counts_for_frequent_ngrams_approximate_exact_distribution(
    weight, discount
):
    n_customers = MAX_EXACT_CUSTOMERS + 1
    log_weights = log_stirling(discount, n_customers)[-1] + np.arange(
        n_customers + 1
    ) * math.log(weight)
    exact = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    assert (
        np.abs(
            np.cumsum(
                sample_table_count_distribution(n_customers, weight, discount, 4_000)
                - exact
            )
        ).max()
        < 0.08
    )


def test_small_compressible_and_incompressible_messages_are_read_in_sender_order(spark):
    sent = {
        2: np.arange(3),
        0: np.arange(50_000),
        1: mix64(np.arange(50_000, dtype=np.uint64)).view(np.int64),
    }
    batches = [
        to_record_batch(
            build_messages("keys", sender, 0 * keys, keys),
            ddl_to_arrow_schema(MESSAGE_SCHEMA),
        )
        for sender, keys in sent.items()
    ]
    assert batches[1].nbytes < sent[0].nbytes / 2
    keys, senders = Inbox(pa.Table.from_batches(batches)).records(
        "keys", np.dtype("<i8")
    )
    assert list(zip(senders, keys)) == [
        (sender, key) for sender in sorted(sent) for key in sent[sender]
    ]


def test_sorted_keys_are_delta_encoded(spark):
    sent = np.sort(np.random.default_rng(0).integers(2**62, 2**62 + 2**56, 100_000))
    batch = to_record_batch(
        build_messages("keys", 0, 0 * sent, sent), ddl_to_arrow_schema(MESSAGE_SCHEMA)
    )
    assert batch.nbytes < 0.7 * sent.nbytes
    np.testing.assert_array_equal(
        Inbox(pa.table(batch)).records("keys", sent.dtype)[0], sent
    )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> LanguageModel:
    model_dir = str(tmp_path_factory.mktemp("language") / "model")
    train_language_model(
        make_documents_df(spark, TRAINING_ROWS), model_dir, TRIGRAM_MODEL
    )
    return LanguageModel.load(spark, model_dir)


def test_perplexity_matches_reference_sampler(spark, model):
    reference = ReferenceFranchiseSampler(TRIGRAM_MODEL, model.n_words)
    training, held_out = (
        [ngram for _, text in rows for ngram in reference.events(text)]
        for rows in (TRAINING_ROWS, HELD_OUT_ROWS)
    )
    samples = []
    for sweep in range(8):
        for ngram in training:
            if sweep:
                reference.unseat(ngram)
            reference.seat(ngram)
        samples.append([reference.probability(ngram) for ngram in held_out])
    expected = np.log10(np.mean(samples[-2:], axis=0)).sum()

    score, base_score = (
        score_texts(make_documents_df(spark, HELD_OUT_ROWS), model)
        .groupBy()
        .sum("score", "base_score")
        .first()
    )
    assert score == pytest.approx(expected, rel=0.005) and score > 0.8 * base_score
    assert model.root[-1][0] == pytest.approx(reference.seated[()], rel=0.05)


def test_probabilities_of_all_texts_sum_to_one(spark):
    words = [*{word for _, text in TRAINING_ROWS for word in text.split()}, "unknown"]
    bigram_model = train_language_model(
        make_documents_df(spark, TRAINING_ROWS),
        settings=PitmanYorConfig(burn_in=0, n_samples=1),
    )
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    scores = dict(
        score_texts(make_documents_df(spark, enumerate(texts)), bigram_model)
        .select("doc_id", "score")
        .collect()
    )
    probs = 10 ** np.array([scores[doc_id] for doc_id in range(len(texts))])
    one_word_probs = probs[1 : len(words) + 1]
    two_word_probs = probs[len(words) + 1 :].reshape(len(words), -1)
    # Appending a given word scales a text's probability by a factor that depends only on the preceding word.
    probs_by_last_word = one_word_probs @ np.linalg.inv(
        np.eye(len(words)) - two_word_probs / one_word_probs[:, None]
    )
    assert probs[0] + probs_by_last_word.sum() == pytest.approx(1, abs=1e-4)


def test_scores_are_independent_of_row_order_and_task_size(spark, model):
    other_model = train_language_model(
        make_documents_df(spark, TRAINING_ROWS[::-1]),
        settings=replace(TRIGRAM_MODEL, task_tokens=10**6),
    )
    assert other_model.n_shards < model.n_shards
    docs = make_documents_df(spark, HELD_OUT_ROWS * 12)
    assert sorted(score_texts(docs, model).collect()) == sorted(
        score_texts(docs, other_model).collect()
    )


def test_counts_and_base_scores_for_edge_case_rows(spark):
    training = [*EDGE_CASE_ROWS, (1, "The THE the É é")]
    rows = [*training, (2, "tHe\x0bunseen\x1cword"), (3, "É é")]
    counts = Counter(token for _, text in training for token in tokenize_text(text))
    settings = PitmanYorConfig(order=1, burn_in=0, n_samples=1, task_tokens=20_000)
    model = train_language_model(
        make_documents_df(spark, training, "kind", "shard"), settings=settings
    )
    assert (model.n_tokens, model.n_words) == (counts.total(), len(counts))

    def build_expected_row(doc_id: int | None, text: str | None) -> tuple:
        token_counts = [counts[token] for token in tokenize_text(text)]
        base_score = sum(
            math.log10((n + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
            for n in token_counts
        )
        return (
            str(doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score),
        )

    scored = score_texts(
        make_documents_df(spark, rows, "score", "data"), model
    ).collect()
    assert sorted((str(row.doc_id), *row[1:4]) for row in scored) == sorted(
        (build_expected_row(*row) for row in rows), key=lambda row: row[:3]
    )
    assert all(
        row.score < 0
        and row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scored
    )


def test_report_excludes_held_out_split_from_training(spark, tmp_path):
    pq.write_table(
        to_documents_table((n, f"common own{n}") for n in range(40)),
        tmp_path / "documents.parquet",
    )
    held_out = [zlib.crc32(str(n).encode()) % 5 == 1 for n in range(40)]
    expected = [
        (n, is_held_out, 3, 3 - is_held_out, 3 * held_out.count(False))
        for n, is_held_out in enumerate(held_out)
    ]
    assert (
        sorted(row[:5] for row in language_model_scores(spark, str(tmp_path)).collect())
        == expected
    )


def test_scoring_and_training_handle_empty_input(spark, model):
    assert score_texts(make_documents_df(spark, []), model).isEmpty()
    empty_model = train_language_model(
        make_documents_df(spark, []), settings=PitmanYorConfig(burn_in=0, n_samples=1)
    )
    assert score_texts(
        make_documents_df(spark, [(1, "any words")]), empty_model
    ).collect() == [(1, 3, 0, 0.0, 0.0, 1.0)]
