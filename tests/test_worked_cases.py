"""Tests with expected results calculated by hand from each query's rules, independently of its reference SQL."""

from __future__ import annotations

import math
from datetime import date, datetime

from tests.compare import collect_sorted
from tests.made_up import record, write_feeds
from wattshed.quality.arrivals import lookback_missed_updates
from wattshed.quality.meters import daily_split_discrepancies, meter_faults
from wattshed.reports.access import authorization_funnel
from wattshed.reports.energy import location_daily_energy
from wattshed.reports.revenue import partner_monthly_revenue
from wattshed.streaming.meters import stream_meter_windows

NETWORK = {
    "partners": [record(1, vatNo="PT1")],
    "locations": [record(1)],
    "charge_points": [
        record(1, locationId=1, partner={"id": 1}),
        record(2, locationId=9, partner={"id": 9}),
    ],
    "evses": [
        record(10, charge_point_id=1),
        record(11, charge_point_id=1),
        record(20, charge_point_id=2),
    ],
}


def session(source_id: int, start: str, stop: str | None, **fields) -> dict:
    return record(
        source_id,
        startedAt=f"2024-{start}:00Z",
        stoppedAt=stop and f"2024-{stop}:00Z",
        **fields,
    )


def reading(
    source_id: int,
    time: str,
    energy: float | None = None,
    power: float | None = None,
    offset="Z",
) -> dict:
    return {
        "id": source_id,
        "timestamp": f"2024-{time}:00{offset}",
        "energy": energy,
        "power": power,
    }


def test_revenue_is_attributed_to_month_of_local_stop_time(spark, tmp_path):
    prices = {"amount": 6.0, "totalAmount": {"withoutTax": 5.0}}
    sessions = [
        record(
            1, evseId=10, stoppedAt="2024-04-01T00:30:00+02:00", energy=2000.0, **prices
        ),
        session(
            2, "04-02T10:00", "04-02T11:00", evseId=11, energy=math.nan, amount=-1.0
        ),
        session(
            3, "04-03T10:00", "04-03T11:00", evseId=10, energy=500.0, amount=math.nan
        ),
        session(4, "04-04T10:00", None, evseId=10, amount=50.0),
        session(5, "03-01T10:00", "03-01T11:00", evseId=20, amount=2.0),
        session(6, "03-01T10:00", "03-01T11:00", amount=3.0),
    ]
    assert collect_sorted(
        partner_monthly_revenue(
            spark, write_feeds(tmp_path, charging_sessions=sessions, **NETWORK)
        )
    ) == [
        (None, date(2024, 3, 1), None, 2, 0, 0.0, 5.0, 0.0),
        (1, date(2024, 4, 1), "PT1", 3, 1, 2.5, 5.0, 5.0),
    ]


def test_location_energy_aggregates_evses_with_seven_day_rolling_total(spark, tmp_path):
    sessions = [
        session(1, "03-01T23:00", "03-02T00:30", evseId=10, energy=99_000.0),
        session(2, "03-02T10:00", "03-02T10:10", evseId=11, energy=1000.0),
        session(3, "03-08T10:00", "03-08T10:05", evseId=10),
        session(4, "03-02T10:00", "03-02T11:00", evseId=20, energy=5000.0),
    ]
    readings = [reading(1, "03-01T23:59", 4.0), reading(1, "03-02T00:30", 6.0)]
    feeds_dir = write_feeds(
        tmp_path, charging_sessions=sessions, meter_readings=readings, **NETWORK
    )
    assert collect_sorted(location_daily_energy(spark, feeds_dir)) == [
        (1, date(2024, 3, 1), 1, 60.0, 4.0, 4.0),
        (1, date(2024, 3, 2), 2, 40.0, 3.0, 7.0),
        (1, date(2024, 3, 8), 1, 5.0, 0.0, 3.0),
    ]


def test_authorization_funnel_counts_each_granted_request_once(spark, tmp_path):
    reasons = [None, "", None, "Expired", "EXPIRED", "blocked", "Blocked", "unknown"]
    request_fields = {"createdAt": "2024-03-02T00:30:00+02:00", "source": "RFID"}
    requests = [
        record(n, rejectionReason=reason, **request_fields)
        for n, reason in enumerate(reasons, start=1)
    ]
    requests += [record(20, createdAt="2024-03-02T12:00:00Z"), record(21, source="app")]
    auth_usage = [(1, 500.0), (1, 700.0), (2, 0.0), (4, 900.0)]
    sessions = [
        record(n, authorizationId=auth_id, energy=energy)
        for n, (auth_id, energy) in enumerate(auth_usage, start=1)
    ]
    feeds_dir = write_feeds(
        tmp_path, authorizations=requests, charging_sessions=sessions
    )
    assert collect_sorted(authorization_funnel(spark, feeds_dir)) == [
        (date(2024, 3, 1), "rfid", 8, 5, 2, 1, "blocked"),
        (date(2024, 3, 2), "unknown", 1, 0, 0, 0, None),
    ]


def test_meter_faults_are_counted_across_midnight(spark, tmp_path):
    readings = [
        reading(1, "03-01T23:00", 5.0),
        reading(1, "03-02T01:00", 7.0, offset="+02:00"),
    ]
    readings += [*[reading(1, "03-02T01:30", 6.0)] * 2, reading(1, "03-02T01:40", 6.0)]
    readings += [
        reading(1, "03-02T09:00", math.nan),
        reading(1, "02-30T00:00", 1.0),
        reading(2, "03-01T10:00"),
    ]
    assert collect_sorted(
        meter_faults(spark, write_feeds(tmp_path, meter_readings=readings))
    ) == [
        (1, 7, 2, 3, 1, 1, 150.0),
        (2, 1, 1, 0, 0, 0, None),
    ]


def test_lookback_misses_updates_at_or_before_cutoff_on_first_arrival(spark, tmp_path):
    sessions = [
        record(1, "2024-03-10"),
        record(1, "2024-03-10", "2024-03-25"),
        record(2, "2024-03-06", "2024-03-11"),
    ]
    sessions += [
        record(3, "2024-03-07", "2024-03-11"),
        record(4, "2024-03-01", "2024-03-20"),
        record(4, "2024-03-20"),
    ]
    feeds_dir = write_feeds(
        tmp_path,
        charging_sessions=sessions,
        authorizations=[record(1, "2021-12-31", "2024-03-30")],
    )
    cutoff = datetime(2024, 3, 6, 12)
    assert collect_sorted(lookback_missed_updates(spark, feeds_dir)) == [
        (
            "authorizations",
            1,
            datetime(2021, 12, 31, 12),
            date(2024, 3, 30),
            datetime(2022, 1, 1),
            False,
        ),
        ("sessions", 2, cutoff, date(2024, 3, 11), cutoff, False),
        ("sessions", 4, datetime(2024, 3, 1, 12), date(2024, 3, 20), cutoff, True),
    ]


def test_readings_are_deduplicated_and_assigned_to_four_sliding_windows(
    spark, tmp_path
):
    readings = [
        reading(1, "03-01T10:00", power=6.0),
        reading(1, "03-01T12:00", 3.0, 6.0, "+02:00"),
    ]
    readings += [
        reading(2, "03-01T10:29", power=0.0),
        reading(3, "03-01T10:00", power=math.nan),
    ]
    windows = collect_sorted(
        stream_meter_windows(spark, write_feeds(tmp_path, meter_readings=readings))
    )
    assert [(start.strftime("%H:%M"), *metrics) for start, *metrics in windows] == [
        ("09:15", 1, 1, 6.0, 6.0),
        *((start, 2, 1, 3.0, 6.0) for start in ("09:30", "09:45", "10:00")),
        ("10:15", 1, 0, 0.0, 0.0),
    ]


def test_daily_split_discrepancies_are_classified_by_cause(spark, tmp_path):
    closing_kwh = {
        1: (4.0, 10.1),
        2: (4000.0, 10_000.0),
        3: (4.0, 1.0),
        4: (4.0,),
        5: (4.0, 10.5),
        6: (),
    }
    sessions = [
        session(n, "03-01T23:00", "03-02T01:00", energy=10_000.0) for n in closing_kwh
    ]
    times = ("03-01T23:59", "03-02T01:00")
    readings = [
        reading(n, time, kwh)
        for n, values in closing_kwh.items()
        for time, kwh in zip(times, values)
    ]
    feeds_dir = write_feeds(
        tmp_path, charging_sessions=sessions, meter_readings=readings
    )
    assert collect_sorted(
        daily_split_discrepancies(spark, feeds_dir), "session_id", "split_kwh", "cause"
    ) == [
        (2, 10_000.0, "unit_mismatch"),
        (3, 1.0, "meter_reset"),
        (4, 4.0, "partly_metered"),
        (5, 10.5, "meter_disagrees"),
    ]
