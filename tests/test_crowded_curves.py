"""Tests for skew handling in charging curves: a stuck session's readings must not be shuffled to a single task."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.made_up import write_feeds
from tests.settings import temporary_settings
from wattshed.models import curves
from wattshed.session import materialize
from wattshed.sources.feeds import Feeds


def count_shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by the exchanges in an executed physical plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(node.children().apply(n))
        for n in range(node.children().size())
    )


def test_skewed_session_is_aggregated_before_shuffle(spark, tmp_path, monkeypatch):
    start = datetime(2024, 3, 1)
    readings = [
        {
            "id": session_id,
            "timestamp": f"{(start + timedelta(minutes=n)).isoformat()}Z",
            "energy": n / 8,
            "power": 7.5,
        }
        for session_id, count in ((1, 30_000), (2, 24))
        for n in range(count)
    ]
    readings += [
        {"id": 1, "timestamp": "n/a", "energy": 1e9},
        {**readings[0], "energy": None, "power": 1e9},
    ]
    feeds = Feeds.from_folder(spark, write_feeds(tmp_path, meter_readings=readings))
    sessions = materialize(curves.metered_sessions(feeds), "sessions")
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        curves_df = curves.charging_curves(feeds, sessions)
        skew_aware_rows = sorted(curves_df.collect())
    assert count_shuffled_rows(curves_df._jdf.queryExecution().executedPlan()) < 200
    assert [row.power_kw for row in skew_aware_rows] == [7.5] * 2 * curves.STAGES

    monkeypatch.setattr(curves, "CROWDED_SESSION", len(readings))
    baseline_rows = sorted(curves.charging_curves(feeds, sessions).collect())
    assert [tuple(row) for row in skew_aware_rows] == [
        pytest.approx(tuple(row)) for row in baseline_rows
    ]
