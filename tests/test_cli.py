"""Tests for the CLI and the output that its commands and queries write."""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import pytest

from tests.compare import collect_sorted
from tests.made_up import to_api_record, page, record, write_feeds, write_table
from wattshed import cli
from wattshed.cli import main
from wattshed.quality.sessions import session_validation
from wattshed.queries import all_queries
from wattshed.sources import catalog
from wattshed.sources.api import Service
from wattshed.sources.landing import land_pages
from wattshed.sources.paging import Pager
from wattshed.streaming.launch import STREAM_NAMES
from wattshed.streaming.meters import METER_DAYS
from wattshed.streaming.sessions import LIVE_SESSION_DAYS
from wattshed.transforms.sessions import DAILY_COLUMNS
from wattshed.warehouse import tables
from wattshed.warehouse.parquet import ParquetWarehouse


def test_load_backfill_and_status(spark, odd_folder, tmp_path, capsys):
    common_args = [
        "--feeds",
        odd_folder,
        "--warehouse",
        str(tmp_path),
        "--system",
        "PLATFORM_A",
    ]
    main(["load", *common_args, "--job", "partners"])
    main(["backfill", *common_args, "--started-after", "2024-04-01"])
    assert {path.name for path in tmp_path.iterdir()} == {
        "partners",
        "ev_charger_session",
        "ev_charger_session_daily",
    }
    main(["status", *common_args])
    assert "|partners|4|NULL|" in capsys.readouterr().out.replace(" ", "")


def test_meter_unit_and_alignment_options_apply_to_daily_rows(spark, tmp_path):
    session = record(
        1,
        startedAt="2024-03-01T23:50:00Z",
        stoppedAt="2024-03-02T02:00:00Z",
        energy=9000.0,
    )
    reading = {"id": 1, "timestamp": "2024-03-02T01:00:00Z", "energy": 8000.0}
    feeds = write_feeds(
        tmp_path / "feeds", charging_sessions=[session], meter_readings=[reading]
    )
    common_args = [
        "--feeds",
        feeds,
        "--warehouse",
        str(tmp_path),
        "--system",
        "PLATFORM_A",
    ]
    main(
        [
            "load",
            *common_args,
            "--job",
            "sessions",
            "--meter-unit",
            "Wh",
            "--align",
            "date",
        ]
    )
    daily_df = ParquetWarehouse(spark, str(tmp_path)).table(tables.SESSION_DAYS).read()
    assert collect_sorted(daily_df, "sub_session_id", "total_energy_kwh") == [
        ("1_01", 0.0),
        ("1_02", 8.0),
    ]

    for name, feed, row in (
        ("session-days", catalog.SESSIONS, session),
        ("meter-days", catalog.READINGS, reading),
    ):
        write_table(tmp_path / "inbox" / feed.name / "first.parquet", feed.name, [row])
        path_args = [
            "--inbox",
            str(tmp_path / "inbox"),
            "--checkpoint",
            str(tmp_path / name),
        ]
        main(
            [
                "stream",
                name,
                *common_args,
                *path_args,
                "--meter-unit",
                "Wh",
                "--align",
                "date",
            ]
        )
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    assert collect_sorted(
        warehouse.table(LIVE_SESSION_DAYS).read(), *DAILY_COLUMNS
    ) == collect_sorted(daily_df, *DAILY_COLUMNS)
    assert collect_sorted(warehouse.table(METER_DAYS).read(), "supplied_kwh") == [
        (8.0,)
    ]


@pytest.fixture
def from_landing(odd_folder, tmp_path):
    return [
        *(
            "--landing",
            str(tmp_path / "landing"),
            "--warehouse",
            str(tmp_path / "warehouse"),
        ),
        *(
            "--system",
            "PLATFORM_B",
            "--status-codes",
            f"{odd_folder}/status_codes.parquet",
        ),
    ]


@pytest.fixture
def land(spark, tmp_path):
    return lambda *pages: land_pages(
        spark.createDataFrame(list(pages), catalog.PAGE_SCHEMA),
        str(tmp_path / "landing"),
    )


def test_session_includes_readings_landed_before_cutoff(
    spark, tmp_path, from_landing, land
):
    session = to_api_record(
        record(
            1,
            startedAt="2024-03-01T22:00:00Z",
            stoppedAt="2024-03-02T02:00:00Z",
            energy=10_000.0,
        )
    )
    readings = [
        {"timestamp": "2024-03-01T23:59:00Z", "energy": 4},
        {"timestamp": "2024-03-02T02:00:00Z", "energy": 10},
    ]
    land(
        page(1, "sessions", [session, {**session, "id": 2}]),
        page(2, "consumption", readings, parent_ref="1"),
    )
    for file in (tmp_path / "landing").rglob("*.json"):
        os.utime(file, (0, 0))
    failed_page = page(4, "consumption", "", parent_ref="1", pull_id=3, http_status=500)
    land(page(3, "sessions", [session], pull_id=2), failed_page)
    main(
        [
            "load",
            *from_landing,
            "--job",
            "sessions",
            "--landed-since",
            "2020-01-01",
            "--allow-incomplete",
        ]
    )
    daily_df = (
        ParquetWarehouse(spark, str(tmp_path / "warehouse"))
        .table(tables.SESSION_DAYS)
        .read()
    )
    assert collect_sorted(daily_df, "sub_session_id", "total_energy_kwh") == [
        ("1_01", 4.0),
        ("1_02", 6.0),
    ]


def test_load_rejects_incomplete_pull(tmp_path, from_landing, land):
    land(
        page(1, "partners", [{"id": 1}]),
        page(2, "sessions", [{"id": 1}], "more", pull_id=2),
    )
    with pytest.raises(SystemExit, match="incomplete pulls of sessions"):
        main(["load", *from_landing])
    assert not (tmp_path / "warehouse").exists()


def test_ingest_then_load(spark, from_landing, tmp_path, monkeypatch, capsys):
    # Stub the service to return a single partner.
    pager = Pager(
        lambda url, params: (
            200,
            '{"data": [{"id": 5, "name": "Volt", "city": "Porto"}]}',
        )
    )
    monkeypatch.setattr(
        cli, "Service", lambda urls, concurrency: Service(urls, pager, concurrency)
    )
    (tmp_path / "urls.json").write_text(
        json.dumps({"partners": "https://service.example/partners"})
    )
    main(
        [
            "ingest",
            *from_landing,
            "--urls",
            str(tmp_path / "urls.json"),
            "--concurrency",
            "2",
        ]
    )
    main(
        [
            "add-columns",
            "partners",
            "city STRING",
            "--warehouse",
            str(tmp_path / "warehouse"),
        ]
    )
    main(["load", *from_landing, "--job", "partners"])
    partners_df = (
        ParquetWarehouse(spark, str(tmp_path / "warehouse"))
        .table(tables.PARTNERS)
        .read()
    )
    assert collect_sorted(
        partners_df, "source_id", "source_system_id", "name", "city"
    ) == [(5, 7, "Volt", "Porto")]
    for expected_unused_count in (0, 1):
        capsys.readouterr()
        main(["unused", "--warehouse", str(tmp_path / "warehouse")])
        assert capsys.readouterr().out.count("/partners/") == expected_unused_count
        main(["compact", "partners", "--warehouse", str(tmp_path / "warehouse")])
    assert (
        ParquetWarehouse(spark, str(tmp_path / "warehouse"))
        .table(tables.PARTNERS)
        .read()
        .first()
        == partners_df.first()
    )


@pytest.mark.parametrize("name", STREAM_NAMES)
def test_each_stream_starts_with_empty_inbox(spark, empty_folder, tmp_path, name):
    for feed in catalog.FEEDS:
        (tmp_path / "inbox" / feed.name).mkdir(parents=True)
    path_args = {
        f"--{option}={tmp_path / option}"
        for option in ("inbox", "warehouse", "checkpoint")
    }
    main(
        ["stream", name, "--feeds", empty_folder, "--system", "PLATFORM_A", *path_args]
    )
    assert list((tmp_path / "checkpoint").rglob("metadata"))
    assert not spark.streams.active


def test_query_command_lists_and_runs_queries_and_rejects_unknown_names(
    spark, odd_folder, tmp_path, capsys
):
    main(["query"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    main(
        [
            "query",
            "orphan_references",
            "--feeds",
            odd_folder,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--feeds", odd_folder])


def test_validation_stores_every_session_exactly_once(spark, odd_folder, tmp_path):
    invalid_ids = {
        row.session_id
        for row in session_validation(
            spark, odd_folder, str(tmp_path / "out")
        ).collect()
    }
    clean_ids, quarantined_ids = (
        [
            row.id
            for row in spark.read.parquet(
                str(tmp_path / "out" / f"verdict={verdict}")
            ).collect()
        ]
        for verdict in ("clean", "quarantine")
    )
    assert set(quarantined_ids) == invalid_ids
    assert sorted(clean_ids + quarantined_ids) == list(range(1, 121))
