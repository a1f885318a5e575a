"""Test the Bloom filter used to prefilter joins against exact set membership."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from strikeline.cluster import MAX_BROADCAST_ROWS
from strikeline.llm.sieve import prefilter_by_key


@pytest.mark.parametrize(
    ("most_blocks", "fewest", "most"),
    [(1000, 0, 0.01), (20, 0.05, 0.3), (10, 1, 1), (0, 1, 1)],
)
def test_no_false_negatives_at_any_filter_size(
    spark, set_conf, most_blocks, fewest, most
):
    set_conf(MAX_BROADCAST_ROWS, most_blocks)
    splits = prefilter_by_key(spark.range(20_000), spark.range(0, 20_000, 10), "id")
    candidate_ids, unmatched_ids = (
        split_df.toArrow()["id"].to_pylist() for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000)) and all(
        key % 10 for key in unmatched_ids
    )
    assert fewest <= (len(candidate_ids) - 2000) / 18_000 <= most


def test_preserves_null_keys_duplicate_rows_and_conflicting_column_names(spark):
    rows = [(None, "a", 1), (None, "a", 1), (1, None, 2), (2, "b", 3)]
    df = spark.createDataFrame(rows, "id long, _block string, _words int")
    candidates_df, unmatched_df = prefilter_by_key(
        df, df.where("_words < 3"), "id", "_block"
    )
    assert candidates_df.columns == unmatched_df.columns == df.columns
    assert (
        Counter(map(tuple, candidates_df.collect())) == Counter(rows[:3])
        and unmatched_df.collect() == rows[3:]
    )


def test_empty_key_set_returns_no_candidates(spark):
    assert [
        split_df.count()
        for split_df in prefilter_by_key(spark.range(50), spark.range(0), "id")
    ] == [0, 50]


def test_preserves_input_partitioning(spark):
    df = spark.range(0, 1000, 1, 5).withColumn("task", F.spark_partition_id())
    for split_df in prefilter_by_key(df, spark.range(0, 1000, 3), "id"):
        assert set(split_df.select("task", F.spark_partition_id()).collect()) == {
            (partition_id, partition_id) for partition_id in range(5)
        }
