"""Merkle tree manifests: a root digest for a whole corpus, and a compact inclusion proof for each document.

Each source has a subtree over its documents ordered by id, and a top-level tree combines these subroots. An internal
node is the SHA-256 of up to 16 concatenated child digests, in lowercase hex. Bitmap ranks assign each leaf a position,
which determines its sibling group (``run``) and its index in that group, so each level takes a single group-by.
Proofs are built top-down by joining on the same keys.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.cluster import broadcast_if_small, join_aggregates
from strikeline.llm.bitmap_rank import with_positions
from strikeline.llm.expressions import div
from strikeline.llm.staging import stage_table, write_and_reload
from strikeline.operators.series import Series
from strikeline.sources.files import HadoopFileSystem

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16
_DIGEST_CHARS = 64


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row's fields with SHA-256, encoding nulls as ``-`` and other values as ``<UTF-8 byte length>:<value>``."""
    values = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and the ``left`` and ``right`` siblings at each step of its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""
        ),
        256,
    )


def write_manifest(
    docs: DataFrame, path: str, fields: Sequence[str] = LEAF_FIELDS
) -> Manifest:
    """Build Merkle trees over the ``fields`` of every row and write them to a directory that must not exist yet.

    Sources are sorted by their UTF-8 bytes, nulls first. Null and empty fields hash differently. Texts are hashed in
    full and never shuffled. Every row becomes a leaf, including duplicates: null ids sort first, and ties on id are
    broken by leaf digest. A source with one leaf uses it as the subroot, and an empty table has no root. Other columns
    are not read, and the result is independent of row order.
    """
    source_key = F.concat(F.lit(b"\x01"), F.col("source").cast("string").cast("binary"))
    rows = docs.select(
        F.coalesce(source_key, F.lit(b"")).alias("group"),
        F.col("doc_id").cast("long"),
        leaf_digest(fields).alias("digest"),
        F.monotonically_increasing_id().alias("row"),
    )
    ranked_leaves, max_leaves = with_positions(
        stage_table(rows, "leaves"), ["digest", "row"]
    )
    leaves = write_and_reload(ranked_leaves.drop("row"), f"{path}/leaves")
    subroots, source_levels = _build_tree_levels(
        leaves, max_leaves, f"{path}/source-levels"
    )

    ordered_subroots = Series.of(
        subroots.select(F.col("group").alias("source"), "digest"), (), ["source"]
    )
    sources = (
        ordered_subroots.numbered()
        .df.withColumnRenamed("series_rows", "size")
        .withColumn("group", F.lit(b""))
    )
    root_node, root_levels = _build_tree_levels(
        write_and_reload(sources, f"{path}/sources"),
        ordered_subroots.extent.total,
        f"{path}/root-levels",
    )

    root = next((row["digest"] for row in root_node.collect()), None)
    summary = {
        "root": root,
        "fields": list(fields),
        "source_levels": source_levels,
        "root_levels": root_levels,
    }
    HadoopFileSystem(docs.sparkSession).write_note(
        f"{path}/manifest.json", json.dumps(summary)
    )
    return Manifest(docs.sparkSession, path)


class Manifest:
    """A fully written Merkle manifest. ``root`` is the digest to publish."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        summary = HadoopFileSystem(spark).read_note(f"{path}/manifest.json")
        if summary is None:
            raise FileNotFoundError(f"{path} holds no finished manifest")
        self._spark = spark
        self._folder = path
        self._summary = json.loads(summary)
        self.root: str | None = self._summary["root"]

    def proofs(self) -> DataFrame:
        """Return the ``doc_id``, ``leaf``, ``subroot``, ``root`` and inclusion ``proof`` of each manifest row."""
        return self._with_proof(self._table("leaves")).select(
            "doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify some or all documents, returning the columns of ``proofs`` plus ``folded_root`` and ``verified``.

        Each row is matched to the first leaf with the same digest, falling back to the first with the same id
        (null-safe). It is verified if the root recomputed from its own digest equals the manifest root. Rows with an
        unknown id get null proof columns and fail verification.
        """
        leaves = self._table("leaves")
        first_leaf = F.min(F.struct("group", "position", "digest"))
        # Wrap the id in a struct to get a null-safe join key: null struct fields compare as equal.
        id_key = F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("name")
        rows = docs.select(id_key, leaf_digest(self._summary["fields"]).alias("found"))
        by_digest = leaves.groupBy(F.col("digest").alias("found")).agg(
            first_leaf.alias("same")
        )
        rows = join_aggregates(rows, by_digest, ["found"], "left")
        rows = join_aggregates(
            rows,
            leaves.groupBy(id_key).agg(first_leaf.alias("namesake")),
            ["name"],
            "left",
        )
        matched = rows.select(
            "name.doc_id", "found", F.coalesce("same", "namesake").alias("place")
        )
        with_proofs = self._with_proof(matched.select("doc_id", "found", "place.*"))
        with_proofs = with_proofs.withColumn(
            "folded_root", folded_root(F.col("found"), F.col("proof"))
        )
        verified = F.coalesce(
            F.col("folded_root") == F.col("root"), F.lit(False)
        ).alias("verified")
        return with_proofs.select(
            "doc_id", "leaf", "subroot", "root", "proof", "folded_root", verified
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of each manifest row with no matching digest in ``docs``."""
        doc_digests = docs.select(
            leaf_digest(self._summary["fields"]).alias("leaf")
        ).distinct()
        leaves = self._table("leaves").select("doc_id", F.col("digest").alias("leaf"))
        return join_aggregates(leaves, doc_digests, ["leaf"], "left_anti").select(
            "doc_id", "leaf"
        )

    def changes_since(self, baseline: Manifest) -> DataFrame:
        """Return each ``doc_id`` that differs from the ``baseline`` manifest, without reading any document text.

        ``n_added`` and ``n_removed`` count leaves per id, so changes in the number of duplicates are also reported.
        Null is treated as its own id. ``change`` is ``added``, ``removed``, or ``changed`` if both counts are nonzero.
        Sources with an unchanged subroot are skipped. Raises ``ValueError`` if the manifests cover different fields.
        """
        if self._summary["fields"] != baseline._summary["fields"]:
            raise ValueError(
                f"{self._folder} and {baseline._folder} commit to different fields"
            )

        def union_with_signs(table_name: str) -> DataFrame:
            current_rows = self._table(table_name)
            baseline_rows = baseline._table(table_name)
            return current_rows.withColumn("net", F.lit(1)).unionByName(
                baseline_rows.withColumn("net", F.lit(-1))
            )

        def compute_net_changes(nodes: DataFrame, *keys: str) -> DataFrame:
            return (
                nodes.groupBy(*keys, "digest")
                .agg(F.sum("net").alias("net"))
                .where(F.col("net") != 0)
            )

        changed_sources = compute_net_changes(
            union_with_signs("sources"), "source"
        ).select(F.col("source").alias("group"))
        changed_sources = stage_table(changed_sources.distinct(), "changed-sources")
        leaves = union_with_signs("leaves").join(
            broadcast_if_small(changed_sources, changed_sources.count()),
            "group",
            "left_semi",
        )
        n_added, n_removed = (
            F.sum(F.greatest(sign * F.col("net"), F.lit(0))) for sign in (1, -1)
        )
        change = (
            F.when(n_removed == 0, "added")
            .when(n_added == 0, "removed")
            .otherwise("changed")
        )
        changes_by_id = compute_net_changes(leaves, "group", "doc_id").groupBy("doc_id")
        return changes_by_id.agg(
            change.alias("change"),
            n_added.alias("n_added"),
            n_removed.alias("n_removed"),
        )

    def _with_proof(self, leaves: DataFrame) -> DataFrame:
        """Add an inclusion proof to each leaf.

        Full proofs are assembled after the last join, so only their upper levels are shuffled, once per sibling group.
        """
        empty_proof = (
            F.array().cast("array<struct<left: string, right: string>>").alias("proof")
        )
        root_node = self._table(
            f"root-levels/level={self._summary['root_levels'] - 1}"
        ).select("group", empty_proof)
        sources = self._descend(root_node, "root", self._table("sources"))
        subroots = sources.select(
            F.col("source").alias("group"), F.col("digest").alias("subroot"), "proof"
        )
        with_proofs = self._descend(subroots, "source", leaves)
        return with_proofs.withColumns(
            {"leaf": F.col("digest"), "root": F.lit(self.root).cast("string")}
        )

    def _descend(self, roots: DataFrame, tree: str, leaves: DataFrame) -> DataFrame:
        """Propagate the columns of each group's root down to its ``leaves``, extending ``proof`` at each level."""
        parents = roots.withColumn("run", F.lit(0).cast("long"))
        for level in reversed(range(1, self._summary[f"{tree}_levels"])):
            sibling_groups = self._table(f"{tree}-levels/level={level}").join(
                parents, ["group", "run"]
            )
            start = F.col("run") * FAN_OUT
            nodes = sibling_groups.withColumn(
                "position",
                F.explode(F.sequence(start, F.least(start + FAN_OUT, "size") - 1)),
            )
            parents = _extend_proof(nodes).select(
                *roots.columns, F.col("position").alias("run")
            )
        sibling_groups = self._table(f"{tree}-levels/level=0").join(
            parents, ["group", "run"]
        )
        nodes = leaves.drop("size").withColumn("run", div(F.col("position"), FAN_OUT))
        return _extend_proof(
            join_aggregates(nodes, sibling_groups, ["group", "run"], "left")
        )

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}")


def _build_tree_levels(
    nodes: DataFrame, max_nodes: int, path: str
) -> tuple[DataFrame, int]:
    """Write the tree levels bottom-up, and return the root node of each ``group`` and the number of levels.

    Each node has a ``group``, ``position``, ``digest`` and ``size`` (the group's node count at that level). Once a
    group has a single node, its digest is promoted to the next level without rehashing.
    """
    n_levels = 0
    child_index = (F.col("position") % FAN_OUT).cast("int")
    while max_nodes > 1 or not n_levels:
        grouped = nodes.groupBy(
            "group", div(F.col("position"), FAN_OUT).alias("run"), "size"
        ).agg(
            F.map_from_entries(F.collect_list(F.struct(child_index, "digest"))).alias(
                "slots"
            )
        )
        children = F.concat_ws(
            "", *(F.col("slots")[index] for index in range(FAN_OUT))
        ).alias("children")
        sibling_groups = write_and_reload(
            grouped.select("group", "run", "size", children), f"{path}/level={n_levels}"
        )
        nodes = sibling_groups.select(
            "group",
            F.col("run").alias("position"),
            div(F.col("size") + FAN_OUT - 1, FAN_OUT).alias("size"),
            F.when(F.col("size") == 1, F.col("children"))
            .otherwise(F.sha2("children", 256))
            .alias("digest"),
        )
        max_nodes = -(-max_nodes // FAN_OUT)
        n_levels = n_levels + 1
    return nodes, n_levels


def _extend_proof(nodes: DataFrame) -> DataFrame:
    """Prepend each node's left and right siblings, sliced from ``children``, to its parent's ``proof``."""
    children = F.col("children").cast("binary")
    offset = (F.col("position") % FAN_OUT).cast("int") * _DIGEST_CHARS
    left = F.substring(children, 1, offset)
    right = F.substr(children, offset + _DIGEST_CHARS + 1)
    step = F.struct(
        left.cast("string").alias("left"), right.cast("string").alias("right")
    )
    return nodes.withColumn(
        "proof",
        F.when(F.col("size") > 1, F.concat(F.array(step), "proof")).otherwise(
            nodes.proof
        ),
    )
