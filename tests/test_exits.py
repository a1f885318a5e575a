"""Tests for the trade exit search when a session spans many pages of bars."""

from __future__ import annotations

from collections import Counter

from strikeline.operators import exits
from strikeline.plans.forecasts import signal_exit_outcomes


def test_multilevel_page_search_matches_flat_search(spark, tiny_dir, monkeypatch):
    expected = signal_exit_outcomes(spark, tiny_dir).collect()
    assert {"target", "stop", "session_end"} <= {row.outcome for row in expected}
    monkeypatch.setattr(exits, "_PAGE_BITS", 2)
    assert Counter(signal_exit_outcomes(spark, tiny_dir).collect()) == Counter(expected)
