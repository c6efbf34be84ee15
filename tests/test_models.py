"""Tests for model accuracy on held-out data and for data leakage."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import run_sql
from tests.made_up import record, write_feeds
from wattshed.models.curves import charging_curve_anomalies
from wattshed.models.demand import location_demand_forecast
from wattshed.models.energy import session_energy_model
from wattshed.models.outages import socket_outage_risk
from wattshed.models.segments import charger_usage_segments
from wattshed.sources import catalog
from wattshed.sources.feeds import Feeds
from wattshed.sql import build_statement


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_patterns(folder, sample_folder):
    """Whether the data has a learnable signal. Edge-case data is pure noise, so only result shape can be checked."""
    return folder == sample_folder


def run_reference_query(query: str, folder: str) -> pd.DataFrame:
    return run_sql(build_statement(query), folder).to_pandas()


def test_energy_model(spark, folder, has_patterns):
    sessions = run_reference_query(
        "SELECT id, wh / 1000 AS kwh, started < '2024-04-01' AS past FROM current_sessions WHERE stopped >= started",
        folder,
    )
    result = session_energy_model(spark, folder).toPandas()
    assert sorted(result.session_id) == sorted(
        sessions[~sessions.past | sessions.kwh.isna()].id
    )
    assert np.isfinite(result.predicted_kwh).all() and (result.predicted_kwh >= 0).all()
    if has_patterns:
        held_out = result[result.actual_kwh >= 0]
        median = sessions[sessions.past & (sessions.kwh >= 0)].kwh.median()
        baseline_mae = (held_out.actual_kwh - median).abs().mean()
        assert (
            held_out.actual_kwh - held_out.predicted_kwh
        ).abs().mean() < 0.7 * baseline_mae


def test_demand_forecast(spark, folder, has_patterns):
    locations = run_reference_query(
        """
        SELECT location_id, count(*) FILTER (start_clock::DATE BETWEEN '2023-12-01' AND '2024-03-31') / 122 AS usual,
            count(*) FILTER (start_clock::DATE BETWEEN '2024-04-01' AND '2024-04-30') AS april
        FROM current_sessions JOIN socket_sites USING (evseId)
        WHERE location_id IS NOT NULL GROUP BY location_id HAVING usual > 0""",
        folder,
    ).set_index("location_id")
    result = location_demand_forecast(spark, folder).toPandas()
    assert len(result) == 30 * len(locations)
    assert (
        result.groupby("location_id").actual_sessions.sum().to_dict()
        == locations.april.to_dict()
    )
    assert (
        np.isfinite(result.predicted_sessions).all()
        and (result.predicted_sessions >= 0).all()
    )
    if has_patterns:
        baseline_mse = (
            (result.actual_sessions - result.location_id.map(locations.usual)) ** 2
        ).mean()
        assert (
            (result.actual_sessions - result.predicted_sessions) ** 2
        ).mean() < 0.85 * baseline_mse


def test_usage_segments(spark, folder, has_patterns):
    start_hours = run_reference_query(
        "SELECT charger_id, hour(start_clock) AS hour FROM current_sessions JOIN socket_sites USING (evseId)",
        folder,
    )
    counts = pd.crosstab(start_hours.charger_id, start_hours.hour)
    counts = counts[counts.sum(axis=1) >= 10]
    result = (
        charger_usage_segments(spark, folder)
        .toPandas()
        .set_index("charger_source_id")
        .sort_index()
    )
    assert result.session_count.to_dict() == counts.sum(axis=1).to_dict()
    assert result.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.segment.values).mean()
    assigned_sq_dist = (
        (profiles.values - centroids.loc[result.segment].values) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.95
    if has_patterns:
        assert set(result.segment) == {0, 1, 2, 3}
        assert (
            assigned_sq_dist.sum()
            < 0.6 * ((profiles - profiles.mean()) ** 2).values.sum()
        )


def test_outage_risk(spark, folder, has_patterns):
    sockets = run_reference_query(
        """
        SELECT id, EXISTS (
            FROM current_periods WHERE evseId = s.id AND type = 'downtime' AND strftime(started, '%Y-%m') = '2024-04'
        ) AS failed FROM current_sockets s""",
        folder,
    )
    result = socket_outage_risk(spark, folder).toPandas()
    assert sorted(zip(result.evse_id, result.had_outage)) == sorted(
        zip(sockets.id, sockets.failed)
    )
    assert result.risk.between(0, 1).all()
    if has_patterns:
        failed_risks = result.risk[result.had_outage].values
        healthy_risks = result.risk[~result.had_outage].values
        assert (1 + np.sign(failed_risks[:, None] - healthy_risks).mean()) / 2 > 0.68
        assert result.risk.mean() == pytest.approx(result.had_outage.mean(), abs=0.08)


def test_old_outages_still_increase_risk(spark, tmp_path):
    outages = [
        record(n, evseId=1, type="downtime", startedAt=f"2022-0{n}-01T00:00:00Z")
        for n in range(1, 6)
    ]
    sockets = [record(socket_id, charge_point_id=socket_id) for socket_id in (1, 2)]
    result = socket_outage_risk(
        spark, write_feeds(tmp_path, downtime_periods=outages, evses=sockets)
    )
    failing, healthy = result.orderBy("evse_id").collect()
    assert failing.risk > healthy.risk > 0


def _halve_april_energy(sessions):
    is_april = F.col("startedAt") >= "2024-04-02"
    return sessions.withColumn(
        "energy", F.when(is_april, F.col("energy") / 2).otherwise(F.col("energy"))
    )


def _move_april_to_may(sessions):
    return sessions.withColumn(
        "startedAt", F.regexp_replace("startedAt", "^2024-04", "2024-05")
    )


@pytest.mark.parametrize(
    ("query", "truth", "feed", "alter"),
    [
        (session_energy_model, "actual_kwh", catalog.SESSIONS, _halve_april_energy),
        (
            location_demand_forecast,
            "actual_sessions",
            catalog.SESSIONS,
            _move_april_to_may,
        ),
        (
            socket_outage_risk,
            "had_outage",
            catalog.DOWNTIME,
            lambda df: df.where("fetched_at < '2024-04-01'"),
        ),
    ],
)
def test_future_data_does_not_leak_into_predictions(
    spark, sample_folder, query, truth, feed, alter
):
    feeds = Feeds.from_folder(spark, sample_folder)
    altered_feeds = Feeds(
        lambda spec: alter(feeds.records(spec)) if spec == feed else feeds.records(spec)
    )
    results = [query(spark, source) for source in (feeds, altered_feeds)]
    baseline, altered = (
        result.orderBy(*result.drop(truth).columns).toPandas() for result in results
    )
    pd.testing.assert_frame_equal(
        baseline.drop(columns=truth), altered.drop(columns=truth)
    )
    assert not baseline[truth].equals(altered[truth])


def test_flags_only_injected_meter_faults(spark, tmp_path):
    # Synthetic faults by session ID. Each transforms the energy and power of the nth reading.
    faults = {
        1: lambda n, kwh, kw: (kwh * 1000, kw),
        2: lambda n, kwh, kw: (kwh - 12 if n > 6 else kwh, kw),
        3: lambda n, kwh, kw: (kwh * 0.4, kw),
        4: lambda n, kwh, kw: (0.0, kw),
        5: lambda n, kwh, kw: (kwh * 9, kw * 9),
    }
    rng = random.Random(1)
    start = datetime(2024, 3, 1, 10)
    readings = []
    for session in range(1, 201):
        power = rng.uniform(9, 11)
        target_kwh = rng.uniform(18, 40)
        for n in range(1, 13):
            kwh, kw = min(target_kwh, power * n / 4), power * rng.uniform(
                0.95, 1.05
            ) * (power * n / 4 < target_kwh)
            kwh, kw = faults[session](n, kwh, kw) if session in faults else (kwh, kw)
            timestamp = (start + timedelta(minutes=15 * n)).isoformat() + "Z"
            readings.append(
                {"id": session, "timestamp": timestamp, "energy": kwh, "power": kw}
            )
        readings += [
            readings[-1],
            {"id": session, "timestamp": "n/a", "energy": 1e6},
            {**readings[-2], "energy": None},
        ]
    readings += [
        {"id": 201, "timestamp": f"2024-03-01T10:0{n}:00Z", "energy": kwh}
        for n, kwh in ((6, 1.0), (7, 0.1))
    ]
    times = {"startedAt": "2024-03-01T10:00:00Z", "stoppedAt": "2024-03-01T13:00:00Z"}
    sessions = [record(session, evseId=1, **times) for session in range(1, 202)]
    sessions[1]["stoppedAt"] = None
    folder = write_feeds(
        tmp_path,
        meter_readings=readings,
        charging_sessions=sessions,
        evses=[
            record(
                1,
                charge_point_id=1,
                currentType="ac",
                powerOptions={"maxPower": "11000"},
            )
        ],
    )
    result = charging_curve_anomalies(spark, folder).toPandas().set_index("session_id")
    assert (len(result), set(result.socket_kind)) == (201, {"AC 11 kW"})
    assert result[result.is_anomaly].symptom.to_dict() == {
        1: "power_mismatch",
        2: "counter_fell",
        3: "power_mismatch",
        4: "power_mismatch",
        5: "too_fast",
        201: "counter_fell",
    }


def test_curve_scores_are_finite_and_anomaly_rate_is_low(spark, folder, has_patterns):
    result = charging_curve_anomalies(spark, folder).toPandas()
    assert sorted(result.session_id) == sorted(
        set(pd.read_parquet(f"{folder}/meter_readings.parquet").id)
    )
    assert np.isfinite(result.score).all()
    if has_patterns:
        assert 0 < result.is_anomaly.mean() < 0.05
