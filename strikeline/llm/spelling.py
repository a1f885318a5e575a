"""Cluster the spelling variants in a corpus under their canonical forms.

Words are compared in dense tiles (see ``edit_tiles``), but only within candidate groups. A single edit affects one
half of a word and leaves the rest unchanged, so words are grouped by the prefix and suffix around that range, the gap.
Oversized groups have their gap halved repeatedly, until they are small enough or the gap is one code point. The gaps
cover each position once, so every pair at edit distance 1 is counted in exactly one group. Tasks return per-word
aggregates; pairs are never materialised.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikeline.cluster import join_aggregates, repartition_to_cores
from strikeline.llm.arrays import run_starts
from strikeline.llm.components import compress_paths
from strikeline.llm.edit_tiles import find_neighbours_in_groups
from strikeline.llm.staging import get_shuffle_partitions, stage_table
from strikeline.llm.tasks import sanitize_text

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Blocking key: words of ``width`` or ``width - 1`` code points share a group if they match outside [start, stop).
_GROUP_KEY = ("width", "start", "stop", "outside")
_FEWEST_TASK_WORDS = 10_000
_MOST_TASK_WORDS = 200_000


@dataclass(frozen=True)
class VariantRules:
    """Length and count thresholds for words, and the minimum frequency ratio of a canonical form to its variant.

    Groups larger than ``group_words`` are split, and each tile compares two blocks of ``block_words`` words. Neither
    setting affects the result.
    """

    min_length: int = 6
    min_count: int = 5
    min_ratio: float = 5
    group_words: int = 512
    block_words: int = 192

    def __post_init__(self) -> None:
        if (
            self.min_ratio <= 1
            or min(self.min_length, self.group_words, self.block_words) < 1
        ):
            raise ValueError(
                "min_ratio must be above 1, and min_length and both sizes positive"
            )


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Tokenise the full text into one (``doc_id``, ``word``) row per maximal run of ``letters``, lowercasing A to Z.

    Null and empty texts produce no rows, and duplicate rows produce duplicate words. Other columns are not read.
    """
    tokens = F.regexp_extract_all(
        sanitize_text(), F.lit(f"[{letters}]{{{min_length},}}+"), 0
    )
    token = F.col("run")
    # ASCII fast path: ``lower`` gives the same result as ``translate`` and is many times faster.
    lowercased = F.when(F.length(token) == F.octet_length(token), F.lower(token))
    lowercased = lowercased.otherwise(
        F.translate(token, ascii_uppercase, ascii_lowercase)
    )
    exploded = repartition_to_cores(docs.select("doc_id", "text")).select(
        "doc_id", F.explode(tokens).alias("run")
    )
    return exploded.select("doc_id", lowercased.alias("word"))


def group_variants(
    occurrences: DataFrame, rules: VariantRules = VariantRules()
) -> DataFrame:
    """Map each distinct ``word`` that meets the length and count thresholds to its canonical spelling.

    Two words are neighbours if their Levenshtein distance, measured in code points, is 1. Output columns:

    - ``word``, its occurrence count ``n``, and its neighbour count ``n_near``;
    - ``form`` and ``form_n``: the most frequent neighbour and its count, or null unless it is at least ``min_ratio``
      times as frequent as the word. Ties are broken by ascending code-point order;
    - ``root``: the last word in the chain of ``form`` links. A word without a form is its own root.

    Null words are dropped, so empty or all-null input produces no rows. Long words are compared without truncation.
    Other columns are not read.
    """
    word_counts = (
        occurrences.where(F.length("word") >= rules.min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = stage_table(word_counts.where(F.col("n") >= rules.min_count), "words")
    top_neighbour = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near"))
    neighbours = _compare(
        _build_candidate_groups(words, rules.group_words), rules.block_words
    )
    neighbours = neighbours.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), top_neighbour.alias("best")
    )

    form_count = -F.col("best.rarity")
    is_variant = form_count >= rules.min_ratio * F.col("n")
    forms = words.join(neighbours, "word", "left").select(
        "word",
        F.when(is_variant, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, form_count).alias("form_n"),
    )
    forms = stage_table(forms, "forms")
    roots = compress_paths(
        forms.where(F.col("form").isNotNull())
        .select("word", "form")
        .toDF("node", "root")
    )
    forms_with_roots = forms.join(roots.toDF("word", "root"), "word", "left")
    return forms_with_roots.select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _build_candidate_groups(words: DataFrame, max_group_size: int) -> DataFrame:
    """Assign words to groups, dropping singletons. Groups still over ``max_group_size`` are bounded by alphabet size."""
    length = F.length("word")
    members = words.withColumn("width", F.explode(F.array(length, length + 1)))
    members = members.withColumns({"start": F.lit(0), "stop": F.col("width")})
    final_groups = []
    should_split = (F.col("count") > max_group_size) & (
        F.col("stop") - F.col("start") > 1
    )
    while not final_groups or not members.isEmpty():
        members = _with_halved_gaps(members)
        group_sizes = members.groupBy(*_GROUP_KEY).count().where(F.col("count") > 1)
        members_with_size = stage_table(
            join_aggregates(members, group_sizes, _GROUP_KEY), "word-groups"
        )
        final_groups.append(members_with_size.where(~should_split).drop("count"))
        members = members_with_size.where(should_split)
    return reduce(DataFrame.union, final_groups)


def _with_halved_gaps(members: DataFrame) -> DataFrame:
    start, stop = F.col("start"), F.col("stop")
    midpoint = start + F.shiftright(stop - start, 1)
    halves = F.array(
        F.struct(start, midpoint.alias("stop")), F.struct(midpoint.alias("start"), stop)
    )
    halved = members.select("word", "n", "width", F.inline(halves)).where(start < stop)
    return halved.withColumn(
        "outside",
        F.xxhash64(F.left("word", start), F.right("word", F.col("width") - stop)),
    )


def _compare(members: DataFrame, block_size: int) -> DataFrame:
    """Return the neighbour count and most frequent neighbour (``near``) per word and group, omitting zero counts."""

    def compare_bucket(bucket):
        sort_keys = [(name, "ascending") for name in _GROUP_KEY] + [
            ("n", "descending"),
            ("word", "ascending"),
        ]
        bucket = bucket.sort_by(sort_keys)
        width, start, stop, affix_hash = (
            bucket[name].to_numpy() for name in _GROUP_KEY
        )
        group_ids = np.cumsum(
            run_starts(start) | run_starts(stop) | run_starts(affix_hash)
        )
        neighbour_counts, top_indices = find_neighbours_in_groups(
            bucket["word"].to_pylist(),
            int(width[0]),
            group_ids,
            (start, stop),
            block_size,
        )
        matched_indices = np.flatnonzero(neighbour_counts)
        words = bucket["word"].take(matched_indices)
        top_neighbours = bucket.take(top_indices[matched_indices])
        return pa.table(
            {
                "word": words,
                "n_near": neighbour_counts[matched_indices],
                "near": top_neighbours["word"],
                "near_n": top_neighbours["n"],
            }
        )

    n_members = members.count()
    min_partitions = min(
        get_shuffle_partitions(members.sparkSession),
        math.ceil(n_members / _FEWEST_TASK_WORDS),
    )
    n_partitions = max(min_partitions, math.ceil(n_members / _MOST_TASK_WORDS), 1)
    n_buckets = max(n_partitions, get_shuffle_partitions(members.sparkSession))
    partitioned = members.withColumn(
        "bundle", F.pmod("outside", F.lit(n_buckets))
    ).repartition(n_partitions, "width", "bundle")
    return partitioned.groupBy("width", "bundle").applyInArrow(
        compare_bucket, "word string, n_near long, near string, near_n long"
    )
