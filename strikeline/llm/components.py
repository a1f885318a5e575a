"""Connected components of an edge table, using minimum-neighbour hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strikeline.llm.staging import stage_table


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to its component's ``root``, given edges between the integer columns ``node`` and ``other``.

    The root is the smallest node in its component and has no output row. Every step is a partial aggregation or a
    plain join that Spark can split, so components of any size are supported. The number of steps is logarithmic in
    the component size.
    """
    edges = stage_table(_orient_edges(input_edges), "edges")
    roots = None
    while True:
        parents = edges.groupBy("node").agg(F.min("other").alias("root"))
        roots = compress_paths(parents if roots is None else roots.union(parents))
        relabelled = with_root(edges, roots).select(
            F.col("other").alias("node"), F.col("root").alias("other")
        )
        cross_edges = _orient_edges(
            with_root(relabelled, roots).select(F.col("root").alias("node"), "other")
        )
        edges = stage_table(cross_edges.distinct(), "edges")
        if edges.isEmpty():
            return roots


def with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each ``node``, defaulting to the node itself if it has no match in ``roots``."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.where(F.col("node") != F.col("other"))
    return non_loop_edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )


def compress_paths(parents: DataFrame) -> DataFrame:
    """Point each ``node`` of a forest directly at its tree's root. On input, ``root`` holds the node's parent."""
    while True:
        ancestors = parents.join(parents.toDF("root", "above"), "root", "left")
        ancestors = stage_table(
            ancestors.select(
                "node", F.coalesce("above", "root").alias("root"), "above"
            ),
            "roots",
        )
        parents = ancestors.drop("above")
        if ancestors.where(F.col("above").isNotNull()).isEmpty():
            return parents
