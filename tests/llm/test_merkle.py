"""Tests for Merkle manifests against a pure-Python reference, using synthetic and deliberately tampered documents."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from strikeline.cluster import MAX_GROUP_ROWS
from strikeline.llm.bitmap_rank import with_positions
from strikeline.llm.merkle import LEAF_FIELDS, Manifest, proof_digest, write_manifest
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_documents_table,
    make_documents_df,
    normalize_rows,
)


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: dict) -> str:
    values = map(row.get, LEAF_FIELDS)
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof path: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    chunks = [nodes[start : start + 16] for start in range(0, len(nodes), 16)]
    root, parent_paths = tree([sha256(*chunk) for chunk in chunks])
    steps = [
        [("".join(chunk[:i]), "".join(chunk[i + 1 :])) for i in range(len(chunk))]
        for chunk in chunks
    ]
    return root, [
        [step, *path]
        for chunk_steps, path in zip(steps, parent_paths)
        for step in chunk_steps
    ]


def build_reference_manifest(rows: list[dict]) -> list[dict]:
    """Return each row with its expected leaf hash, subroot, root and proof."""
    rows = sorted(
        (row | {"leaf": hash_leaf(row)} for row in rows),
        key=lambda row: (
            (row["source"] is not None, (row["source"] or "").encode()),
            (row["doc_id"] is not None, row["doc_id"] or 0),
            row["leaf"],
        ),
    )
    source_groups = [
        list(source_rows) for _, source_rows in groupby(rows, lambda row: row["source"])
    ]
    subtrees = [
        tree([row["leaf"] for row in source_rows]) for source_rows in source_groups
    ]
    root, subroot_paths = tree([subroot for subroot, _ in subtrees])
    return [
        row | {"subroot": subroot, "root": root, "proof": path + subroot_path}
        for source_rows, (subroot, paths), subroot_path in zip(
            source_groups, subtrees, subroot_paths
        )
        for row, path in zip(source_rows, paths)
    ]


def make_corpus_rows() -> list[tuple]:
    """Build rows with varied tree shapes, dense, sparse and negative IDs, and names that sort differently in UTF-16."""
    rng = random.Random(0)
    sources = ["", "a", "B", "é", "￿", "😀", *(f"s{n}" for n in range(12))]
    sizes = [1, 2, 16, 17, 257, 600, *[1] * 12]
    id_spans = [1_000, 2**62] * 9
    rows = [
        (
            (
                rng.randrange(-span, span) // 32 * 32 + index
                if span > 1_000
                else 32 * n + index
            ),
            f"Text {n}",
            "en",
            source,
        )
        for index, (source, size, span) in enumerate(zip(sources, sizes, id_spans))
        for n in range(size)
    ]
    return rng.sample(rows, len(rows)) + EDGE_CASE_ROWS


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory) -> Manifest:
    manifest_dir = str(tmp_path_factory.mktemp("merkle") / "manifest")
    write_manifest(
        make_documents_df(
            spark, make_corpus_rows(), "group", "digest", "row", "position"
        ),
        manifest_dir,
    )
    return Manifest(spark, manifest_dir)


def test_leaves_subroots_and_proofs_match_reference_implementation(manifest):
    expected = build_reference_manifest(
        to_documents_table(make_corpus_rows()).to_pylist()
    )
    proofs = (
        manifest.proofs().withColumn("digest", proof_digest(F.col("proof"))).collect()
    )
    assert manifest.root == expected[0]["root"]
    assert normalize_rows(
        (*row[:4], list(map(tuple, row.proof)), row.digest) for row in proofs
    ) == normalize_rows(
        (
            *(row[name] for name in ("doc_id", "leaf", "subroot", "root", "proof")),
            sha256(*map("".join, row["proof"])),
        )
        for row in expected
    )


def test_detects_altered_added_and_removed_documents(spark, manifest):
    altered, moved, removed, *unchanged = make_corpus_rows()
    tampered = [
        (altered[0], "forged", *altered[2:]),
        (*moved[:3], "elsewhere"),
        (31, "never committed", "en", "a"),
    ]
    docs = make_documents_df(
        spark, unchanged + tampered, "found", "name", "proof", "verified"
    )
    results = manifest.verify(docs).collect()
    assert len(results) == len(unchanged) + 3
    failed = {row.doc_id: row for row in results if not row.verified}
    assert set(failed) == {altered[0], moved[0], 31} and failed[31].folded_root is None

    node = hash_leaf(to_documents_table(tampered).to_pylist()[0])
    for left, right in failed[altered[0]].proof:
        node = sha256(left, node, right)
    assert failed[altered[0]].folded_root == node != manifest.root
    assert {row.doc_id for row in manifest.missing(docs).collect()} == {
        altered[0],
        moved[0],
        removed[0],
    }


def test_single_leaf_is_root_and_empty_corpus_has_no_root(spark, tmp_path):
    docs = make_documents_df(spark, [(7, "only")])
    [row] = write_manifest(docs, str(tmp_path / "one")).verify(docs).collect()
    assert (
        row.leaf == row.subroot == row.root == row.folded_root
        and row.proof == []
        and row.verified
    )

    empty_manifest = write_manifest(
        make_documents_df(spark, []), str(tmp_path / "none")
    )
    assert empty_manifest.root is None and empty_manifest.proofs().isEmpty()
    assert [row.verified for row in empty_manifest.verify(docs).collect()] == [False]
    with pytest.raises(FileNotFoundError):
        Manifest(spark, str(tmp_path))


def test_positions_match_sort_order_with_skewed_ids(spark, set_conf):
    set_conf(MAX_GROUP_ROWS, 50)
    ids = (
        [None] * 300
        + [5] * 300
        + [*range(-130, 130), 2**63 - 1, -(2**63), 2**16 - 1, 2**16, 2**26]
    )
    rows = [
        (group, doc_id, index)
        for index, doc_id in enumerate(ids)
        for group in "ab"[: 1 + index % 2]
    ]
    ranked, max_group_size = with_positions(
        spark.createDataFrame(rows, "group string, doc_id long, row long"), ["row"]
    )

    expected = []
    for group in "ab":
        group_rows = sorted(
            (row for row in rows if row[0] == group),
            key=lambda row: (row[1] is not None, *row[1:]),
        )
        expected += [
            (*row, position, len(group_rows)) for position, row in enumerate(group_rows)
        ]
    assert normalize_rows(ranked.collect()) == normalize_rows(
        expected
    ) and max_group_size == len(ids)


def test_changes_since_reports_added_removed_and_changed_documents(spark, tmp_path):
    unchanged = [
        (1, "kept", "en", "a"),
        (2, "kept too", "en", "untouched"),
        (3, "twice", "en", None),
    ]
    old_rows = [
        *unchanged,
        (4, "gone", "en", "closed"),
        (5, "", "en", "a"),
        (6, "moved", "en", "a"),
    ]
    new_rows = [
        *unchanged,
        unchanged[2],
        (5, None, "en", "a"),
        (6, "moved", "en", "b"),
        (None, "no id", "en", "a"),
    ]
    empty_manifest, old_manifest, new_manifest = (
        write_manifest(make_documents_df(spark, rows, "net"), str(tmp_path / name))
        for name, rows in {"empty": [], "old": old_rows, "new": new_rows}.items()
    )
    expected = [
        (3, "added", 1, 0),
        (4, "removed", 0, 1),
        (5, "changed", 1, 1),
        (6, "changed", 1, 1),
    ]
    assert normalize_rows(
        new_manifest.changes_since(old_manifest).collect()
    ) == normalize_rows([*expected, (None, "added", 1, 0)])
    assert new_manifest.changes_since(new_manifest).isEmpty()
    assert sorted(empty_manifest.changes_since(old_manifest).collect()) == [
        (row[0], "removed", 0, 1) for row in old_rows
    ]
