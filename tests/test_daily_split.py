"""Hand-calculated cases for splitting sessions at midnight. Every session is billed 30 kWh and dated 2024."""

from __future__ import annotations

from dataclasses import dataclass, field

import pytest

from tests.compare import collect_sorted
from wattshed.sources import catalog
from wattshed.transforms.meters import clean_readings
from wattshed.transforms.sessions import (
    clean_sessions,
    filter_multi_day_sessions,
    session_daily,
)


@dataclass
class Case:
    start: str | None
    stop: str | None
    minutes: list[float]
    kwh: list[float]
    readings: list[tuple[str, float | None]] = field(default_factory=list)
    kwh_by_date: list[float] | None = None
    offset: str = "Z"


CASES = {
    "single day ignores the meter": Case(
        "03-01T10:00:00", "03-01T10:30:20", [30.33], [30], [("03-01T10:15:00", 7.0)]
    ),
    "overnight": Case(
        "03-01T22:00:00",
        "03-02T02:00:00",
        [120, 120],
        [12, 18],
        [
            ("03-01T23:00:00", 15.0),
            ("03-01T23:55:00", 12.0),
            ("03-02T02:00:00", 30.0),
            ("later", 99.0),
        ],
    ),
    "tied readings": Case(
        "03-01T22:00:00",
        "03-02T02:00:00",
        [120, 120],
        [12, 0],
        [("03-01T23:00:00", 5.0), ("03-01T23:00:00", 12.0), ("03-01T23:00:00", None)],
    ),
    "no readings": Case(
        "03-01T22:00:00", "03-03T02:00:00", [120, 1440, 120], [30, 0, 0]
    ),
    "silent middle day": Case(
        "03-01T22:00:00",
        "03-03T02:00:00",
        [120, 1440, 120],
        [12, 18, 0],
        [("03-01T23:00:00", 12.0), ("03-03T01:00:00", 30.0)],
        kwh_by_date=[12, 0, 18],
    ),
    "silent first day": Case(
        "03-01T23:50:00",
        "03-02T02:00:00",
        [10, 120],
        [30, 0],
        [("03-02T01:00:00", 30.0)],
        kwh_by_date=[0, 30],
    ),
    "null reading": Case(
        "03-01T22:00:00",
        "03-03T02:00:00",
        [120, 1440, 120],
        [12, 0, 30],
        [("03-01T23:00:00", 12.0), ("03-02T23:00:00", None), ("03-03T01:00:00", 30.0)],
        kwh_by_date=[12, 0, 18],
    ),
    "reading outside the session": Case(
        "03-01T22:00:00",
        "03-02T02:00:00",
        [120, 120],
        [4, 0],
        [("02-20T01:00:00", 4.0)],
        kwh_by_date=[30, 0],
    ),
    "meter reset": Case(
        "03-01T22:00:00",
        "03-02T02:00:00",
        [120, 120],
        [12, -8],
        [("03-01T23:00:00", 12.0), ("03-02T01:00:00", 4.0)],
    ),
    "ends at midnight": Case("03-01T23:00:00", "03-02T00:00:00", [60, 0], [30, 0]),
    "still open": Case("03-01T10:00:00", None, [0], [30]),
    "reversed within a day": Case("03-01T10:00:00", "03-01T09:00:00", [-60], [30]),
    "reversed dates": Case("03-03T10:00:00", "03-01T10:00:00", [], []),
    "no start": Case(None, "03-01T10:00:00", [], []),
    "days are those on site": Case(
        "03-01T23:30:00", "03-02T00:30:00", [30, 30], [30, 0], offset="+02:00"
    ),
    "a month later": Case(
        "01-15T00:00:00", "02-15T00:00:00", [1440] * 31 + [0], [30] + [0] * 31
    ),
}


def format_timestamp(case: Case, timestamp: str | None) -> str | None:
    return timestamp and f"2024-{timestamp}{case.offset}"


@pytest.fixture(scope="module")
def sessions(spark):
    records = [
        {
            "id": n,
            "startedAt": format_timestamp(case, case.start),
            "stoppedAt": format_timestamp(case, case.stop),
            "energy": 30_000.0,
        }
        for n, case in enumerate(CASES.values())
    ]
    return clean_sessions(spark.createDataFrame(records, catalog.SESSIONS.table_schema))


@pytest.fixture(scope="module")
def readings(spark):
    records = [
        {"id": n, "timestamp": format_timestamp(case, timestamp), "energy": kwh}
        for n, case in enumerate(CASES.values())
        for timestamp, kwh in case.readings
    ]
    return spark.createDataFrame(records, catalog.READINGS.table_schema)


@pytest.fixture(scope="module", params=["ordinal", "date"])
def split(request, sessions, readings):
    daily_df = session_daily(sessions, clean_readings(readings), request.param)
    return request.param, daily_df.orderBy("id_day").collect()


@pytest.mark.parametrize("name", CASES)
def test_minutes_and_energy_per_day(split, name):
    (align, all_days), case, session_id = split, CASES[name], list(CASES).index(name)
    days = [day for day in all_days if day.session_id == session_id]
    assert [day.total_duration_min for day in days] == case.minutes
    assert [day.total_energy_kwh for day in days] == (
        (align == "date" and case.kwh_by_date) or case.kwh
    )
    assert [day.sub_session_id for day in days] == [
        f"{session_id}_{n + 1:02d}" for n in range(len(days))
    ]
    assert all(day.session_days == len(days) for day in days)


def test_converts_watt_hour_readings_to_kwh(sessions, readings):
    converted_df = clean_readings(
        readings.withColumn("energy", readings.energy * 1000), kwh_per_unit=0.001
    )
    overnight_df = sessions.where(sessions.session_id == list(CASES).index("overnight"))
    assert collect_sorted(
        session_daily(overnight_df, converted_df), "total_energy_kwh"
    ) == [(12,), (18,)]


def test_day_of_month_filter_misses_month_long_session(sessions):
    missed_df = filter_multi_day_sessions(sessions).subtract(
        filter_multi_day_sessions(sessions, by="day_of_month")
    )
    assert collect_sorted(missed_df, "session_id") == [
        (list(CASES).index("a month later"),)
    ]
