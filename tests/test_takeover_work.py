"""Tests that loads avoid unnecessary work on a large warehouse created by another application."""

from __future__ import annotations

from bisect import bisect_left

import pytest

from tests.compare import collect_sorted
from tests.made_up import SYSTEM_IDS, record, write_feeds
from wattshed.operators import numbering
from wattshed.plans import jobs
from wattshed.plans.run import Run
from wattshed.warehouse import tables


def test_first_load_into_legacy_warehouse_skips_readings_of_old_sessions(
    spark, tmp_path, monkeypatch
):
    day_row = {
        "id": 1,
        "source_system_id": SYSTEM_IDS["PLATFORM_A"],
        "sub_session_id": "1_01",
        "session_serial_id": 9,
    }
    legacy_df = spark.createDataFrame([day_row], tables.SESSION_DAYS.schema).drop(
        "created_by_run", "written_by_run"
    )
    legacy_df.write.parquet(str(tmp_path / tables.SESSION_DAYS.name))
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        charging_sessions=[
            record(
                2, startedAt="2024-03-01T22:00:00Z", stoppedAt="2024-03-02T02:00:00Z"
            )
        ],
        meter_readings=[
            {"id": key, "timestamp": "2024-03-01T23:00:00Z", "energy": 3.0}
            for key in (1, 2)
        ],
    )
    read_session_ids = []
    original_session_daily = jobs.session_daily

    def spy_session_daily(sessions, readings, align):
        read_session_ids.extend(collect_sorted(readings, "session_id"))
        return original_session_daily(sessions, readings, align)

    monkeypatch.setattr(jobs, "session_daily", spy_session_daily)
    run = Run.from_folder(spark, feeds_dir, str(tmp_path))
    jobs.run_jobs(run, ["sessions"])
    daily_rows = collect_sorted(
        run.stored(tables.SESSION_DAYS), "sub_session_id", "total_energy_kwh"
    )
    assert daily_rows == [("1_01", None), ("2_01", 3.0), ("2_02", 0.0)]
    assert read_session_ids == [(2,)]


@pytest.mark.parametrize("count", [0, 8, 9, 16, 200])
def test_range_index_matches_bisect_left(spark, count):
    cut_points = list(range(0, 3 * count, 3))
    values = range(-2, 3 * count + 2)
    df = spark.createDataFrame([(value,) for value in (None, *values)], "value BIGINT")
    actual = dict(
        numbering.with_range_index(df, "range", "value", cut_points).collect()
    )
    assert actual == {
        None: 0,
        **{value: bisect_left(cut_points, value) for value in values},
    }


def test_lookup_over_many_ranges_avoids_interpreted_lambdas(spark):
    numbered_df = numbering.number_rows(
        spark.range(90), ["id"], "number", cuts=range(0, 90, 9)
    )
    assert (
        "lambdafunction"
        not in numbered_df._jdf.queryExecution().executedPlan().toString()
    )
