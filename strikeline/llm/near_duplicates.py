"""Near-duplicate detection: ProbMinHash LSH generates candidates and exact probability Jaccard verifies them.

Two texts share an edge if their similarity meets the threshold, and duplicate classes are the connected components.
Every edge between texts in the same bucket is accounted for, without enumerating all pairs in the bucket:

1. Exact duplicates are collapsed into one node.
2. The smallest node in a bucket is its leader and the rest are followers. Each leader-follower pair is compared once,
   however many buckets it shares. This connects most groups, regardless of size, in linear work.
3. Where a leader's followers still span several classes, texts that share too little shingle weight with all other
   classes combined are pruned. This eliminates the large candidate groups caused by shared boilerplate.
4. Remaining texts outside a group's largest class are compared with the rest of the group, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikeline.cluster import join_aggregates, unique_column_name
from strikeline.llm import arrays
from strikeline.llm.components import connected_components, with_root
from strikeline.llm.probminhash import (
    ROUNDING_TOLERANCE,
    band_keys,
    compute_signatures,
    verified_links,
    weighted_shingles,
)
from strikeline.llm.sieve import prefilter_by_key
from strikeline.llm.staging import row_key, get_shuffle_partitions, stage_table
from strikeline.llm.tasks import Columns, map_batches, apply_text_kernel, sanitize_text

# When sizing tiles, a text adds one unit of load per this many bytes.
_BYTES_PER_LOAD = 1 << 14


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares a bucket with probability ``1 - (1 - s ** band_size) ** n_bands``: by default
    0.99995 at the threshold. ``tile_size`` limits how many texts a task compares at once and doesn't affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_size: int = 5
    tile_size: int = 128

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_size, self.tile_size) < 1
        ):
            raise ValueError("threshold must be in (0, 1], and all sizes positive")


def near_duplicate_classes(
    docs: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Group rows into near-duplicate classes, returning ``doc_id``, ``class_id``, ``class_size`` and ``keep`` per row.

    The class id is the smallest id in the class, and is null only if all ids are null. Exactly one row per class is
    kept: the one with that id, with ties broken by a hash of the text. Identical rows count as duplicates. Texts are
    compared in full. A text shorter than one shingle only matches texts with the same words, so null and empty texts
    form one class. Other columns are not read.
    """
    return _assign_classes(docs, search).drop("key")


def drop_near_duplicates(
    docs: DataFrame, search: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to the one row per class that ``near_duplicate_classes`` keeps, preserving all columns.

    Only rows that might be dropped are shuffled.
    """
    key_col = unique_column_name("key", docs)
    rank_col = unique_column_name("rank", docs)
    keep_flags = stage_table(
        _assign_classes(docs, search).select(F.col("key").alias(key_col), "keep"),
        "verdicts",
    )
    candidates, passthrough = prefilter_by_key(
        docs.withColumn(key_col, row_key()), keep_flags.where("NOT keep"), key_col
    )
    # Spark reduces duplicate rows to one before the shuffle.
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(F.lit(0)))
    deduplicated = (
        candidates.withColumn(rank_col, row_number)
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return passthrough.unionByName(
        deduplicated.join(keep_flags.where("keep"), key_col, "left_semi")
    ).drop(key_col)


def _assign_classes(docs: DataFrame, search: NearDuplicateConfig) -> DataFrame:
    buckets = apply_text_kernel(
        partial(_compute_lsh_buckets, search=search),
        "buckets array<long>",
        sanitize_text(),
    )["buckets"]
    load = 1 + F.floor(F.octet_length(sanitize_text()) / _BYTES_PER_LOAD)
    signatures = docs.select(
        "doc_id", row_key().alias("key"), load.alias("load"), buckets.alias("buckets")
    )
    signatures = signatures.withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "text_key": row_key("buckets", "key.content"),
        }
    )
    signatures = stage_table(signatures, "signatures")

    precedence = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "row"
    )
    nodes = signatures.groupBy("text_key", "buckets", "load").agg(
        F.min(precedence).alias("first"), F.count("*").alias("n_rows")
    )
    nodes = stage_table(nodes.withColumn("node", F.col("first.row")), "distinct-texts")

    followers = _pair_with_leaders(nodes)
    candidates = followers.select(
        F.explode(F.array("leader", "node")).alias("node")
    ).distinct()
    candidate_keys = stage_table(
        nodes.join(candidates, "node").select("node", "first.key"), "candidates"
    )
    texts = prefilter_by_key(
        docs.select(row_key().alias("key"), sanitize_text().alias("text")),
        candidate_keys,
        "key",
    ).candidates
    texts = stage_table(
        texts.join(candidate_keys, "key").select("node", "text").distinct(),
        "candidate-texts",
    )

    roots = connected_components(
        _verify_candidates(
            _build_leader_tiles(followers, search.tile_size), texts, search
        )
    )
    nodes = with_root(nodes.drop("buckets", "load"), roots)
    unresolved = _find_unresolved_groups(
        with_root(followers.where("has_company"), roots)
    )
    if not unresolved.isEmpty():
        unresolved = _find_unresolved_groups(
            unresolved.join(_filter_candidates(unresolved, texts, search), "node")
        )
    if not unresolved.isEmpty():
        merged_roots = connected_components(
            _verify_candidates(
                _build_cross_tiles(unresolved, search.tile_size), texts, search
            )
        )
        nodes = with_root(
            nodes.drop("node").withColumnRenamed("root", "node"), merged_roots
        )

    nodes = stage_table(nodes, "classes")
    classes = nodes.groupBy("root").agg(
        F.min("first").alias("keeper"), F.sum("n_rows").alias("class_size")
    )
    labels = join_aggregates(nodes.select("text_key", "root"), classes, ["root"])
    keep = F.col("row") == F.col("keeper.row")
    return signatures.join(labels, "text_key").select(
        "key",
        "doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        keep.alias("keep"),
    )


def _compute_lsh_buckets(texts: pa.Array, search: NearDuplicateConfig) -> Columns:
    signatures = compute_signatures(
        weighted_shingles(texts, search.shingle_words),
        search.n_bands * search.band_size,
    )
    keys = band_keys(signatures, search.n_bands)
    return {
        "buckets": arrays.as_lists(
            keys.ravel(), np.arange(len(texts) + 1) * search.n_bands
        )
    }


def _pair_with_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of each of its buckets.

    Each pair also records the maximum load of its buckets and whether any of them has more than two members.
    """
    members = nodes.select(F.explode("buckets").alias("bucket"), "node", "load")
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        F.count("*").alias("n_members"),
        F.sum("load").alias("bucket_load"),
    )
    followers = join_aggregates(
        members, buckets.where("n_members > 1"), ["bucket"]
    ).where("node != leader")
    pairs = followers.groupBy("leader", "node", "load").agg(
        F.max("bucket_load").alias("bucket_load"),
        (F.max("n_members") > 2).alias("has_company"),
    )
    return stage_table(pairs, "followers")


def _build_leader_tiles(followers: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that compare a leader with its followers, splitting large buckets across multiple tiles."""
    n_tiles = F.ceil(F.col("bucket_load") / tile_size)
    pairs = followers.withColumn("tile", _tile_id(n_tiles, _hash_partition(n_tiles)))
    tile_members = pairs.select(
        "tile", F.posexplode(F.array("leader", "node")).alias("seat", "node")
    ).distinct()
    return tile_members.select(
        "tile", "node", F.col("node").alias("root"), (F.col("seat") == 0).alias("probe")
    )


def _find_unresolved_groups(followers: DataFrame) -> DataFrame:
    """Return the followers of each leader whose followers span multiple classes.

    Each row includes the group's largest class (``main``) and the total load outside that class.
    """
    members = followers.select("leader", "node", "root", "load")
    classes = members.groupBy("leader", "root").agg(F.sum("load").alias("load"))
    groups = classes.groupBy("leader").agg(
        F.max(F.struct("load", "root")).alias("main"),
        (F.sum("load") - F.max("load")).alias("outside_load"),
    )
    return stage_table(
        join_aggregates(members, groups.where("outside_load > 0"), ["leader"]),
        "unsettled",
    )


def _filter_candidates(
    members: DataFrame, texts: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Return the nodes that could match another class, using shared shingle weight as an upper bound on similarity."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in arrays.batch_slices(
                arrays.flatten_bytes(batch["text"])[1], 1 << 20
            ):
                hashes, weights, offsets = weighted_shingles(
                    batch["text"][row_slice], search.shingle_words
                )
                shingle_nodes = batch.select(["node", "root"])[row_slice].take(
                    arrays.segment_ids(offsets)
                )
                yield {
                    "node": shingle_nodes["node"],
                    "root": shingle_nodes["root"],
                    "shingle": hashes,
                    "weight": weights,
                }

    node_texts = members.select("node", "root").distinct().join(texts, "node")
    shingles = map_batches(
        node_texts,
        explode_shingles,
        "node long, root long, shingle long, weight double",
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("root") != F.max("root")).alias("shared"))
        .where("shared")
    )
    shared_weights = (
        join_aggregates(shingles, shared_shingles, ["shingle"])
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"))
    )
    return stage_table(
        shared_weights.where(
            F.col("weight") >= search.threshold - ROUNDING_TOLERANCE
        ).select("node"),
        "contenders",
    )


def _build_cross_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Build tiles that pair each block of texts outside a group's main class with itself and every later block."""
    n_outside = F.ceil(F.col("outside_load") / tile_size)
    n_main = F.ceil(F.col("main.load") / tile_size)
    is_outside = F.col("root") != F.col("main.root")
    block = F.when(is_outside, _hash_partition(n_outside)).otherwise(
        n_outside + _hash_partition(n_main)
    )
    last_partner = F.when(is_outside, n_outside + n_main).otherwise(n_outside) - 1
    tile_members = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), last_partner))
    )
    tile = _tile_id(
        n_outside, F.greatest(block, "partner") * n_outside + F.least(block, "partner")
    )
    return tile_members.select(
        tile.alias("tile"), "node", "root", (block <= F.col("partner")).alias("probe")
    )


def _hash_partition(n_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_partitions)


def _tile_id(tiling: Column, index: Column) -> Column:
    """Number a leader's tiles consecutively, so they are assigned to tasks round-robin and avoid random skew."""
    return F.shiftright(F.xxhash64("leader", tiling), 1) + index


def _verify_candidates(
    tile_members: DataFrame, texts: DataFrame, search: NearDuplicateConfig
) -> DataFrame:
    """Compare each tile's probes with its other texts by exact similarity, and return edges between matching roots."""

    def find_edges(tile):
        shingles = weighted_shingles(
            tile["text"].combine_chunks(), search.shingle_words
        )
        roots = tile["root"].to_numpy()
        probes = np.flatnonzero(tile["probe"].to_numpy())
        edges = roots[
            np.array(
                verified_links(shingles, probes, roots, search.threshold), np.int64
            )
        ]
        return pa.table({"node": edges.ravel()[::2], "other": edges.ravel()[1::2]})

    n_tasks = get_shuffle_partitions(tile_members.sparkSession)
    tile_texts = tile_members.join(texts, "node").withColumn(
        "task", F.pmod("tile", F.lit(n_tasks)).cast("int")
    )
    return (
        tile_texts.repartitionById(n_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(find_edges, "node long, other long")
    )
