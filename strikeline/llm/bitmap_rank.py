"""Rank ids within each group using compressed bitmaps with popcount directories (Jacobson, 1989).

A group's bitmap stores only its non-empty 64-bit words. Tasks set the bits of the ids they read, and the shuffle merges
words by OR. The directory counts the bits before each word, in levels of 1,024 entries, so a rank is one lookup and one
popcount. The rows need no global sort, and no step co-locates more of a group than one directory node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikeline.llm.staging import stage_table
from strikeline.operators.series import Series

_WORD_BITS = 6
_NODE_BITS = 10


def with_positions(
    rows: DataFrame, tie_breakers: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add each row's ``position`` by ``doc_id`` in its ``group`` and the group ``size``; also return the maximum size.

    ``rows`` is read several times, and ``group`` must not be null. Null ids sort first. A bitmap cannot represent null
    or duplicate ids, so rows in a word that has any are ordered by id and then ``tie_breakers``, which must be unique.
    """
    word_idx = F.shiftright("doc_id", _WORD_BITS)
    bit_mask = F.expr("shiftleft(1L, int(doc_id & 63))")
    bitmaps = rows.groupBy("group", word_idx.alias("word")).agg(
        F.coalesce(F.bit_or(bit_mask), F.lit(0)).alias("bits"),
        F.count("*").alias("n_rows"),
    )
    bitmaps = stage_table(
        bitmaps.withColumn("crowded", F.col("n_rows") > F.bit_count("bits")), "bitmaps"
    )
    min_word, max_word, has_collisions = (
        x or 0
        for x in bitmaps.agg(F.min("word"), F.max("word"), F.max("crowded")).first()
    )

    entry = F.coalesce(F.col("word") - min_word + 1, F.lit(0))
    directory = _build_rank_directory(
        bitmaps.withColumn("entry", entry), (max_word - min_word + 1).bit_length()
    )
    directory = stage_table(
        directory.select("group", "entry", "bits", "crowded", "before", "size"),
        "bitmap-directory",
    )
    joined = (
        rows.withColumn("word", word_idx)
        .withColumn("entry", entry)
        .join(directory, ["group", "entry"])
    )
    ranked = joined.where(~F.col("crowded")).withColumn(
        "position", F.bit_count(F.expr("shiftleft(bits, int(63 - (doc_id & 63)))")) - 1
    )
    if has_collisions:
        collisions = Series.of(
            stage_table(joined.where("crowded"), "shared-ids"),
            ["group", "entry"],
            ["doc_id", *tie_breakers],
        )
        ranked = ranked.unionByName(collisions.numbered().df.drop("series_rows"))
    position = (F.col("before") + F.col("position")).alias("position")
    return (
        ranked.select(*rows.columns, position, "size"),
        directory.agg(F.max("size")).first()[0] or 0,
    )


def _build_rank_directory(entries: DataFrame, entry_bits: int) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``n_rows`` by ``entry`` within a group, and the group ``size``."""
    entries = entries.withColumn("node", F.shiftright("entry", _NODE_BITS))
    node_window = Window.partitionBy("group", "node")
    offset_in_node = F.sum("n_rows").over(node_window.orderBy("entry")) - F.col(
        "n_rows"
    )
    if entry_bits <= _NODE_BITS:
        return entries.withColumns(
            {"before": offset_in_node, "size": F.sum("n_rows").over(node_window)}
        )
    nodes = entries.groupBy("group", F.col("node").alias("entry")).agg(
        F.sum("n_rows").alias("n_rows")
    )
    parent_level = _build_rank_directory(nodes, entry_bits - _NODE_BITS).select(
        "group", F.col("entry").alias("node"), "before", "size"
    )
    return entries.join(parent_level, ["group", "node"]).withColumn(
        "before", F.col("before") + offset_in_node
    )
