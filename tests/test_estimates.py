"""Check sketch-based estimates against exact results."""

from __future__ import annotations

import math
from datetime import timedelta

import pytest

from tests.compare import run_sql
from wattshed.reports import estimates
from wattshed.sources.feeds import Feeds
from wattshed.sql import minutes, month, build_statement


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_users(spark, folder):
    starts_sql = "SELECT started::DATE AS day, userId FROM current_sessions WHERE day IS NOT NULL AND userId <> 0"
    sessions = run_sql(build_statement(starts_sql), folder).to_pandas()
    days = estimates.approx_active_users(spark, folder).collect()
    assert {
        row.id_day: row.session_count for row in days
    } == sessions.day.value_counts().to_dict()
    for row in days:
        for estimate, window_days in ((row.users_day, 1), (row.users_30d, 30)):
            exact = sessions[
                sessions.day.between(
                    row.id_day - timedelta(days=window_days - 1), row.id_day
                )
            ].userId.nunique()
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_session_quantiles(spark, folder):
    exact_sql = build_statement(
        f"""
        SELECT coalesce(current_type, 'unknown') AS kind, {month("started")} AS month_start,
            list_sort(list({minutes("started", "stopped")})) AS duration_min,
            list_sort(list(wh / 1000) FILTER (wh IS NOT NULL)) AS energy_kwh
        FROM current_sessions LEFT JOIN socket_sites USING (evseId) WHERE stopped > started GROUP BY ALL"""
    )
    groups = {
        (group["kind"], group["month_start"], measure): group[measure]
        for group in run_sql(exact_sql, folder).to_pylist()
        for measure in ("duration_min", "energy_kwh")
        if group[measure]
    }
    rows = estimates.approx_session_quantiles(spark, folder).collect()
    assert {row[:3]: row.value_count for row in rows} == {
        key: len(values) for key, values in groups.items()
    }
    for row in rows:
        values, count = groups[row[:3]], row.value_count
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = max(1, math.floor((quantile - 0.005) * count))
            high = min(count, math.ceil((quantile + 0.005) * count + 1))
            assert values[low - 1] <= estimate <= values[high - 1]


def assert_frequent_cards(rows: list, counts: dict[str, int]) -> None:
    total = sum(counts.values())
    assert {card for card, count in counts.items() if count >= 0.002 * total} <= {
        row.card_id for row in rows
    }
    for card, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[card] >= 0.0015 * total
        assert abs(estimate - counts[card]) <= max(1, 0.0005 * total)


def test_frequent_cards(spark, folder):
    exact_sql = build_statement(
        "SELECT upper(idTagUid), count(*) FROM current_authorizations WHERE idTagUid <> '' GROUP BY 1"
    )
    counts = dict(zip(*run_sql(exact_sql, folder).to_pydict().values()))
    assert_frequent_cards(
        estimates.approx_frequent_cards(spark, folder).collect(), counts
    )


def test_frequent_cards_when_cardinality_exceeds_sketch_capacity(spark):
    # Every sixth record uses a repeated card. Card -n appears about 8n times, so the counts span both
    # frequency thresholds. All other cards appear once.
    records_df = spark.range(300_000, numPartitions=6).selectExpr(
        "id",
        "STRING(IF(id % 6 = 0, -floor(sqrt(id / 24)), id)) AS idTagUid",
        *(
            f"STRING(NULL) AS {name}"
            for name in ("lastUpdatedAt", "createdAt", "rejectionReason", "source")
        ),
        "1 AS userId",
        "named_struct('platformId', 1) AS roaming",
        "TIMESTAMP_NTZ '2024-03-01' AS fetched_at",
    )
    rows = estimates.approx_frequent_cards(spark, Feeds(lambda _: records_df)).collect()
    assert rows
    assert_frequent_cards(rows, dict(records_df.groupBy("idTagUid").count().collect()))
