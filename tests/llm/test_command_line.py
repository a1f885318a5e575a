"""Tests for the corpus report CLI, using synthetic documents."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from strikeline.llm import __main__ as command_line
from tests.llm.corpus import to_documents_table, generate_sentence


def test_writes_report_and_refuses_to_overwrite_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    pq.write_table(
        to_documents_table([(1, generate_sentence(50, 1)), (2, None)]),
        tmp_path / "documents.parquet",
    )
    arguments = [
        "quality",
        "--input",
        str(tmp_path),
        "--output",
        str(tmp_path / "verdicts"),
    ]
    command_line.main(arguments)
    with pytest.raises(SystemExit):
        command_line.main(arguments)
    assert dict(
        spark.read.parquet(arguments[-1]).select("doc_id", "kept").collect()
    ) == {1: True, 2: False}
