"""Tests for source mixing against a slot-by-slot reference scheduler and the guaranteed error bound."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from strikeline.cluster import MAX_GROUP_ROWS
from strikeline.llm.mixing import (
    weights_to_tickets,
    mix_sources,
    schedule_mix,
    tempered_weights,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, normalize_rows


def make_source_rows(**sizes: int) -> list[tuple]:
    return [
        (n, f"text {n}", None, source)
        for n, source in enumerate(Counter(sizes).elements())
    ]


def earliest_deadline_first(shares: dict[str, Fraction], n_slots: int) -> list[str]:
    order = []
    for slot in range(n_slots):
        block_counts = Counter(order)
        released = [
            name
            for name in sorted(shares)
            if math.floor(block_counts[name] / shares[name]) <= slot
        ]
        order.append(
            min(
                released,
                key=lambda name: math.ceil((block_counts[name] + 1) / shares[name]),
            )
        )
    return order


def test_every_prefix_is_within_one_block_of_target_shares(spark, capsys):
    """With skewed weights, deadlines without release times would let the highest-weight source exceed its share."""
    weights = {"heavy": 23, "a": 1, "b": 1, "c": 2, "d": 3, "e": 7}
    shares = {name: Fraction(weight, 37) for name, weight in weights.items()}
    docs = make_documents_df(
        spark,
        make_source_rows(heavy=900, a=30, b=21, c=60, d=90, e=200),
        "slot",
        "mix_slot",
        "row",
    )
    scheduled = schedule_mix(docs, weights, block_docs=3)
    rows = sorted(scheduled.collect(), key=lambda row: row.mix_position)
    mix = [row for row in rows if row.in_mix]
    order = [row.source for row in mix[::3]]

    assert len(rows) == 1301 and [row.mix_position for row in mix] == list(
        range(len(mix))
    )
    assert [*order, "b"] == earliest_deadline_first(
        shares, len(order) + 1
    ) and order.count("b") == 7
    assert all(
        abs(order[:t].count(name) - share * t) < 1
        for t in range(len(order))
        for name, share in shares.items()
    )
    assert all(
        row.mix_release <= row.mix_slot < row.mix_deadline and row.slot == "theirs"
        for row in rows
    )
    scheduled.explain()
    assert "Python" not in capsys.readouterr().out


def test_schedule_preserves_edge_case_rows_and_unlisted_sources(spark):
    rows = [*EDGE_CASE_ROWS, *make_source_rows(a=30, unlisted=2, muted=3)]
    scheduled = schedule_mix(
        make_documents_df(spark, rows), {"a": 0.4, None: 0.4, "muted": 0, "absent": 0.2}
    ).collect()
    assert normalize_rows(
        (row.doc_id, row.text) for row in scheduled
    ) == normalize_rows(row[:2] for row in rows)
    assert Counter(row.source for row in scheduled if row.in_mix) == {
        "a": 14,
        None: 11,
        "unlisted": 2,
    }
    assert {
        (row.mix_weight, row.mix_slot) for row in scheduled if row.source == "muted"
    } == {(0, None)}
    assert len({row.mix_position for row in scheduled}) == 43 + 1


def test_skewed_duplicates_are_split_across_partitions_without_changing_mix(
    spark, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates = [(None, None, None, "a")] * 900 + [(7, "again", None, "b")] * 300
    docs = make_documents_df(spark, [*make_source_rows(a=400, b=200), *duplicates])
    weights = {"a": 2, "b": 1}

    def run_schedule() -> tuple[list[str], int]:
        rows = (
            schedule_mix(docs, weights)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
        return normalize_rows(row[:-1] for row in rows), max(
            Counter(row.task for row in rows).values()
        )

    unsplit_rows, unsplit_max_partition_size = run_schedule()
    set_conf(MAX_GROUP_ROWS, 10)
    split_rows, split_max_partition_size = run_schedule()
    assert (
        split_rows == unsplit_rows
        and split_max_partition_size < 700 < 900 < unsplit_max_partition_size
    )


def test_small_source_is_repeated_across_epochs(spark):
    docs = make_documents_df(
        spark, make_source_rows(large=50, small=2), "in_mix", "row"
    )
    mixed = mix_sources(docs, {"large": 2 / 3, "small": 1 / 3}, epochs=2)
    rows = mixed.collect()
    assert mixed.columns == docs.columns
    assert [row.source for row in rows] == ["large", "large", "small"] * 4 + [
        "large"
    ] * 2
    assert Counter(Counter(row.doc_id for row in rows).values()) == {1: 10, 2: 2}


def test_mix_matches_schedule_when_ties_span_partitions(spark, set_conf):
    set_conf(MAX_GROUP_ROWS, 10)
    edge_cases = [(doc_id, text, None, "theirs") for doc_id, text in EDGE_CASE_ROWS]
    rows = [
        *edge_cases,
        *[(1, "same", "twins", "theirs")] * 120,
        *((n, "web", "web", str(n)) for n in range(400)),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, position string"
    )
    weights = {None: 1}
    weights |= {"twins": 10, "web": 3}
    scheduled = (
        schedule_mix(docs, weights, block_docs=2, epochs=2)
        .where("in_mix")
        .orderBy("mix_position")
    )
    mixed = mix_sources(docs, weights, block_docs=2, epochs=2).collect()
    assert len(mixed) > 200 and mixed == scheduled.select(docs.columns).collect()


def test_tempering_downweights_large_source_and_keeps_small_sources(spark):
    docs = make_documents_df(
        spark,
        [*make_source_rows(large=1600, small=396, one=1, two=1), (1, "a"), (2, "b")],
    )
    # The large source's weight is 2,000 rows * 40 / (40 + 19.9 + 1 + 1 + 1.41).
    assert dict(tempered_weights(docs).collect()) == {
        "large": 1264,
        "small": 396,
        "one": 1,
        "two": 1,
        None: 2,
    }


def test_tempering_keeps_long_tail_and_caps_hot_source_at_sqrt_share(spark):
    tail_sizes = {f"site{n}": 2 for n in range(1100)}
    docs = make_documents_df(spark, make_source_rows(hot=1100, **tail_sizes))
    source_counts = Counter(
        row.source for row in mix_sources(docs, tempered_weights(docs)).collect()
    )
    assert (
        abs(source_counts.pop("hot") - 3300 * 1100**0.5 / (1100**0.5 + 1100 * 2**0.5))
        < 2
    )
    assert source_counts == tail_sizes


def test_long_period_with_many_sources_matches_reference_scheduler(spark, set_conf):
    set_conf(MAX_GROUP_ROWS, 2048)
    weights = {
        "heavy": 5003,
        "middle": 701,
        **{f"site{n}": 1 + n * n % 13 for n in range(1200)},
    }
    period = sum(weights.values())
    jobs_by_release = defaultdict(list)
    ready_queue = []
    expected = []
    for name, weight in weights.items():
        for block in range(weight):
            jobs_by_release[block * period // weight].append(
                (math.ceil(Fraction((block + 1) * period, weight)), name)
            )
    for slot in range(period):
        for job in jobs_by_release[slot]:
            heapq.heappush(ready_queue, job)
        expected.append((slot, *heapq.heappop(ready_queue)))

    rows = schedule_mix(
        make_documents_df(spark, make_source_rows(**weights)), weights
    ).collect()
    assert (
        sorted((row.mix_slot, row.mix_deadline, row.source) for row in rows) == expected
    )
    assert all(
        row.in_mix and row.mix_release <= row.mix_slot < row.mix_deadline
        for row in rows
    )


@pytest.mark.parametrize(
    "small_weight", [0.000005, math.pi / 500_000], ids=["a long period", "no period"]
)
def test_small_corpus_matches_requested_weights(spark, small_weight):
    weights = {
        "large": 0.99,
        "faint": 1e-30,
        **{f"site{n}": small_weight for n in range(2_000)},
    }
    sizes = dict.fromkeys(weights, 1) | {
        "large": 8_000,
        "faint": 0 if small_weight == 0.000005 else 2_000,
    }
    rows = schedule_mix(
        make_documents_df(spark, make_source_rows(**sizes)), weights
    ).collect()
    mix = sorted((row for row in rows if row.in_mix), key=lambda row: row.mix_slot)
    share = 0.99 / sum(weights.values())
    running_counts = list(accumulate(row.source == "large" for row in mix))
    assert len(rows) == sum(sizes.values()) and [row.mix_slot for row in mix] == list(
        range(len(mix))
    )
    assert running_counts[-1] == 8_000 and all(
        abs(n - share * slots) < 1 for slots, n in enumerate(running_counts, 1)
    )
    assert mix[0].mix_weight == pytest.approx(share, rel=1e-12)


@pytest.mark.parametrize(
    ("weights", "tickets"),
    [
        ([0.5, 0.3, 0.2, 0], [5, 3, 2, 0]),
        ([1, 1, 1], [1, 1, 1]),
        ([1, 1e-9], [10**9, 1]),
        ([0], [0]),
    ],
)
def test_weights_to_tickets_preserves_exact_ratios(weights, tickets):
    assert weights_to_tickets(weights) == tickets


def test_tempering_includes_all_rows_from_smallest_sources(spark):
    source = (
        F.when(F.col("id") < 8, "tiny")
        .when(F.col("id") < 46, "small")
        .otherwise("large")
    )
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("").alias("text"), source.alias("source")
    )
    source_counts = dict(
        mix_sources(docs, tempered_weights(docs)).groupBy("source").count().collect()
    )
    assert source_counts["tiny"] == 8 and source_counts["small"] == 38
    # The mix spans two periods of 9,401 + 19 + 4 slots, plus the slots before the small source is next scheduled.
    assert 0 <= source_counts["large"] - 2 * 9401 < 9424 / 19
