"""Test how loads read from the landing folder. All pages are synthetic."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrameReader

from tests.compare import collect_sorted
from tests.made_up import to_api_record, page, record, write_table
from wattshed import cli
from wattshed.plans.ingest import landed_backlog
from wattshed.plans.landing import build_request_backlog
from wattshed.sources import catalog
from wattshed.sources.api import Service
from wattshed.sources.feeds import Feeds
from wattshed.sources.landing import (
    land_pages,
    read_landed_children,
    read_landed_stream,
    read_landed,
)
from wattshed.sources.paging import Pager
from wattshed.streaming.sessions import LIVE_SESSION_DAYS
from wattshed.warehouse import tables
from wattshed.warehouse.parquet import ParquetWarehouse


@pytest.fixture
def pages(spark):
    return lambda *rows: spark.createDataFrame(list(rows), catalog.PAGE_SCHEMA)


@pytest.fixture
def parents(spark):
    return lambda *ids: spark.createDataFrame(
        [(value,) for value in ids], "parent BIGINT"
    )


def overnight(session_id, updated="2024-03-10"):
    times = {"startedAt": "2024-03-01T22:00:00Z", "stoppedAt": "2024-03-02T02:00:00Z"}
    return to_api_record(record(session_id, updated, energy=10_000.0, **times))


def readings(first_kwh):
    kwh_by_timestamp = {"2024-03-01T23:59:00Z": first_kwh, "2024-03-02T02:00:00Z": 10}
    return [
        {"timestamp": timestamp, "energy": kwh}
        for timestamp, kwh in kwh_by_timestamp.items()
    ]


def make_child_page(page_id, endpoint, parent_id, body, **columns):
    return page(
        page_id,
        endpoint,
        body,
        **{"pull_id": page_id, "parent_ref": str(parent_id), **columns},
    )


def options(folder, odd_folder):
    return [
        *(
            "--landing",
            str(folder / "landing"),
            "--warehouse",
            str(folder / "warehouse"),
        ),
        *(
            "--system",
            "PLATFORM_B",
            "--status-codes",
            f"{odd_folder}/status_codes.parquet",
        ),
    ]


def stored(spark, folder, table, *columns):
    return collect_sorted(
        ParquetWarehouse(spark, str(folder / "warehouse")).table(table).read(), *columns
    )


def get_scanned_ranges(df):
    return {
        int(range_id)
        for uri in df.inputFiles()
        for range_id in re.findall(r"parent_range=(-?\d+)", uri)
    }


def test_incremental_load_reads_same_bytes_as_landing_grows(
    spark, tmp_path, odd_folder, pages, monkeypatch
):
    def measure_load(history_days):
        """Run an incremental load and return the bytes read and the total landing size.

        Session 7 and charger 2 have only old child pages; the other parents have child pages fetched today.
        """
        folder, history = tmp_path / str(history_days), []
        for day in range(history_days):
            session_ids = range(1000 * day, 1000 * day + 1000)
            history += [
                make_child_page(n, "consumption", n, readings(4)) for n in session_ids
            ]
            history += [
                make_child_page(
                    50_000 + day,
                    "evses",
                    3001,
                    [{"id": 30, "physicalReference": "old"}],
                )
            ]
            history += [
                page(
                    60_000 + day,
                    "sessions",
                    list(map(overnight, session_ids)),
                    pull_id=day,
                )
            ]
        land_pages(
            pages(*history, make_child_page(70_000, "evses", 2, [{"id": 20}])),
            str(folder / "landing"),
        )
        for file in folder.rglob("*.json"):
            os.utime(file, (0, 0))
        today_df = pages(
            page(
                80_000, "sessions", [overnight(7), overnight(1500), overnight(90_000)]
            ),
            page(
                80_001,
                "charge_points",
                [{"id": 2, "name": "B"}, {"id": 3001, "name": "C"}],
            ),
            make_child_page(80_002, "consumption", 1500, readings(3)),
            make_child_page(80_003, "consumption", 90_000, readings(2)),
            make_child_page(
                80_004, "evses", 3001, [{"id": 30, "physicalReference": "new"}]
            ),
        )
        land_pages(today_df, str(folder / "landing"))
        scanned_files.clear()
        job_args = ["--job", "inventory", "--job", "sessions"]
        cli.main(
            [
                "load",
                *options(folder, odd_folder),
                *job_args,
                "--landed-since",
                "2020-01-01",
            ]
        )
        assert stored(spark, folder, tables.SOCKETS, "socket_id") == [
            ("B_None",),
            ("C_new",),
        ]
        assert stored(
            spark, folder, tables.SESSION_DAYS, "session_id", "total_energy_kwh"
        ) == [
            *(
                (7, 4.0),
                (7, 6.0),
                (1500, 3.0),
                (1500, 7.0),
                (90_000, 2.0),
                (90_000, 8.0),
            )
        ]
        return [
            sum(file.stat().st_size for file in files)
            for files in (scanned_files, (folder / "landing").rglob("*.json"))
        ]

    def read_json_spy(*args):
        df = read_json(*args)
        scanned_files.update(
            Path(unquote(urlparse(uri).path)) for uri in df.inputFiles()
        )
        return df

    scanned_files = set()
    read_json = DataFrameReader.json
    monkeypatch.setattr(DataFrameReader, "json", read_json_spy)
    (small_bytes_read, small_total_bytes), (large_bytes_read, large_total_bytes) = (
        measure_load(2),
        measure_load(21),
    )
    assert large_total_bytes > 10 * small_total_bytes
    assert large_bytes_read == small_bytes_read < small_total_bytes / 2


def test_prunes_partitions_to_requested_parent_ranges(
    tmp_path, pages, parents, monkeypatch
):
    refs = [1, 9, 10, "025", 31, 47, -15, 2**63 - 1, 2**63, "none"]
    landed_df = pages(
        *(make_child_page(n, "evses", ref, []) for n, ref in enumerate(refs)),
        make_child_page(99, "consumption", 9, []),
    )
    land_pages(landed_df, str(tmp_path), parents_per_range=10)
    land_pages(
        pages(make_child_page(50, "evses", 9, [])), str(tmp_path), parents_per_range=3
    )
    parents_df = parents(9, 9, 25, -15, 2**63 - 1, 500, None)
    children_df = read_landed_children(str(tmp_path), catalog.EVSES, parents_df)
    assert collect_sorted(children_df, "page_id") == [(1,), (3,), (6,), (7,), (50,)]
    assert get_scanned_ranges(children_df) == {-1, 0, 2, (2**63 - 1) // 10}
    assert read_landed_children(str(tmp_path), catalog.EVSES, parents()).isEmpty()

    monkeypatch.setattr("wattshed.sources.landing._MOST_NAMED_RANGES", 2)
    fallback_df = read_landed_children(str(tmp_path), catalog.EVSES, parents_df)
    assert collect_sorted(fallback_df) == collect_sorted(children_df)
    assert re.search(
        r"PartitionFilters: \[[^\]]*parent_range",
        fallback_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_incremental_and_full_reads_return_same_children(
    spark, tmp_path, pages, parents
):
    older_df = pages(
        *(
            make_child_page(parent_id, "evses", parent_id, [{"id": 10 * parent_id}])
            for parent_id in range(1, 7)
        ),
        make_child_page(7, "evses", 5, [{"id": 51}], next_cursor="a"),
    )
    latest_df = pages(
        make_child_page(11, "evses", 1, [{"id": 11}], next_cursor="a"),
        make_child_page(12, "evses", 1, [{"id": 12}], pull_id=11, request_cursor="a"),
        make_child_page(13, "evses", 2, "<html>"),
        make_child_page(14, "evses", 3, [{"id": 31}], next_cursor="never answered"),
        make_child_page(15, "evses", 4, []),
        make_child_page(16, "evses", 5, [{"id": 52}], pull_id=7, request_cursor="a"),
    )
    for batch_df in (older_df, latest_df):
        land_pages(batch_df, str(tmp_path), parents_per_range=2)
    expected = [(1, 11), (1, 12), (2, 20), (3, 30), (5, 51), (5, 52), (6, 60)]
    full = Feeds.from_landing(spark, str(tmp_path))
    incremental = Feeds.from_landing(spark, str(tmp_path), latest_df)
    assert (
        collect_sorted(full.records(catalog.EVSES), "charge_point_id", "id") == expected
    )
    for feeds in (full, incremental, incremental.fetched(since=datetime(2024, 1, 1))):
        assert (
            collect_sorted(
                feeds.children(catalog.EVSES, parents(*range(9))),
                "charge_point_id",
                "id",
            )
            == expected
        )


def test_landing_without_range_partitions_is_readable_and_compaction_adds_them(
    spark, tmp_path, pages, parents
):
    flat_dir = str(tmp_path / "flat")
    partitioned_dir = str(tmp_path / "ranged")
    legacy_writer = pages(
        make_child_page(1, "evses", 5, [{"id": 1}]), page(2, "users", [])
    ).write.partitionBy("endpoint")
    legacy_writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(
        flat_dir
    )
    land_pages(
        pages(make_child_page(3, "evses", 6, []), make_child_page(4, "evses", 15, [])),
        flat_dir,
    )
    assert collect_sorted(
        read_landed_children(flat_dir, catalog.EVSES, parents(5, 6)), "page_id"
    ) == [(1,), (3,)]

    cli.main(
        ["compact-landing", flat_dir, partitioned_dir, "--parents-per-range", "10"]
    )
    assert collect_sorted(read_landed(spark, partitioned_dir)) == collect_sorted(
        read_landed(spark, flat_dir)
    )
    assert (
        len(
            read_landed_children(
                partitioned_dir, catalog.EVSES, parents(5, 6)
            ).inputFiles()
        )
        == 1
    )
    with pytest.raises(FileExistsError):
        cli.main(["compact-landing", flat_dir, partitioned_dir])


def test_backlog_reasons(pages):
    def noon_on(day):
        return datetime(2024, 3, day, 12)

    same_day = {**overnight(6), "stoppedAt": "2024-03-01T23:00:00Z"}
    reversed_dates = {
        **overnight(7),
        "stoppedAt": "2024-02-01T22:00:00Z",
        "lastUpdatedAt": "soon",
    }
    landed_df = pages(
        page(
            1,
            "sessions",
            [
                *map(overnight, range(1, 6)),
                same_day,
                reversed_dates,
                overnight(6, "2024-03-01"),
            ],
        ),
        page(2, "charge_points", [{"id": 1}, {"id": 2}, {}]),
        make_child_page(3, "evses", 1, []),
        make_child_page(4, "consumption", 2, "", http_status=500),
        make_child_page(5, "consumption", 2, "<html>"),
        make_child_page(6, "consumption", 3, [], fetched_at=noon_on(11)),
        make_child_page(7, "consumption", 3, [], fetched_at=noon_on(9)),
        make_child_page(8, "consumption", 3, "<html>", fetched_at=noon_on(12)),
        make_child_page(9, "consumption", 4, [], fetched_at=noon_on(10)),
        make_child_page(10, "consumption", 5, [], fetched_at=noon_on(11)),
    )
    assert collect_sorted(build_request_backlog(landed_df)) == [
        ("consumption", 1, "never_asked", 0, noon_on(10), None),
        ("consumption", 2, "failed", 2, noon_on(10), None),
        ("consumption", 3, "stale", 3, noon_on(10), noon_on(9)),
        ("consumption", 7, "never_asked", 0, None, None),
        ("evses", 2, "never_asked", 0, None, None),
    ]


def test_backlog_counts_historical_attempts_for_recent_parents(spark, tmp_path, pages):
    history = [
        page(1, "charge_points", [{"id": 9}]),
        make_child_page(2, "evses", 1, []),
        make_child_page(3, "evses", 2, "<html>"),
    ]
    land_pages(pages(*history), str(tmp_path))
    for file in tmp_path.rglob("*.json"):
        os.utime(file, (0, 0))
    land_pages(
        pages(
            page(4, "charge_points", [{"id": 1}, {"id": 2}]),
            make_child_page(5, "evses", 2, ""),
        ),
        str(tmp_path),
    )
    backlog_df = landed_backlog(spark, str(tmp_path), since=datetime(2020, 1, 1))
    assert collect_sorted(backlog_df, "parent_id", "reason", "attempt_count") == [
        (2, "failed", 2)
    ]


def test_stream_can_start_on_empty_landing_folder(spark, tmp_path, pages):
    (tmp_path / "landing").mkdir()
    landed_df = pages(page(1, "users", []), make_child_page(2, "evses", 7, []))
    writer = (
        read_landed_stream(spark, str(tmp_path / "landing"))
        .writeStream.format("memory")
        .queryName("early_stream")
    )
    query = writer.start(checkpointLocation=str(tmp_path / "progress"))
    try:
        land_pages(landed_df, str(tmp_path / "landing"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(
        spark.table("early_stream"), *landed_df.columns
    ) == collect_sorted(landed_df)


def test_backlog_fetch_recovers_from_failed_child_request(
    spark, tmp_path, odd_folder, monkeypatch, capsys
):
    def mock_api(responses):
        bodies = {
            url: json.dumps({"data": records}) for url, records in responses.items()
        }
        pager = Pager(
            lambda url, params: (200, bodies[url]) if url in bodies else (404, "")
        )
        monkeypatch.setattr(
            cli, "Service", lambda urls, concurrency: Service(urls, pager, 2)
        )

    (tmp_path / "urls.json").write_text(
        json.dumps({"sessions": "sessions", "consumption": "readings/{parent}"})
    )
    common_args = options(tmp_path, odd_folder)
    url_args = ["--urls", str(tmp_path / "urls.json")]
    mock_api({"sessions": [overnight(1), overnight(2)], "readings/1": readings(1)})
    with pytest.raises(RuntimeError, match="incomplete pulls of consumption"):
        cli.main(["ingest", *common_args, *url_args, "--load"])
    cli.main(["backlog", *common_args[:2]])
    assert "|consumption|2|failed|1|" in capsys.readouterr().out.replace(" ", "")

    mock_api({"readings/2": readings(2)})
    cli.main(["backlog", *common_args[:2], *url_args])
    assert "failed" not in capsys.readouterr().out
    cli.main(["load", *common_args, "--job", "sessions"])
    assert stored(spark, tmp_path, tables.SESSION_DAYS, "total_energy_kwh") == [
        (1.0,),
        (2.0,),
        (8.0,),
        (9.0,),
    ]

    mock_api({"sessions": [overnight(1, "2024-03-11")], "readings/1": readings(5)})
    cli.main(["ingest", *common_args, *url_args, "--load"])
    assert stored(spark, tmp_path, tables.SESSION_DAYS, "total_energy_kwh") == [
        (2.0,),
        (5.0,),
        (5.0,),
        (8.0,),
    ]


def test_audit_rejects_landed_since_option(tmp_path, odd_folder, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["audit", *options(tmp_path, odd_folder), "--landed-since", "2024-03-01"]
        )
    assert "unrecognized arguments: --landed-since" in capsys.readouterr().err


def test_stream_looks_up_landed_readings_per_batch_and_commands_clean_up_checkpoints(
    spark, tmp_path, odd_folder, pages
):
    def list_checkpoints():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*"))

    landed_pages = [
        page(1, "sessions", [overnight(1)]),
        make_child_page(2, "consumption", 1, readings(1)),
    ]
    land_pages(
        pages(*landed_pages, make_child_page(3, "consumption", 5000, readings(2))),
        str(tmp_path / "landing"),
    )
    before = list_checkpoints()
    cli.main(["load", *options(tmp_path, odd_folder)])
    for file in (tmp_path / "landing").glob("*/parent_range=0/*.json"):
        file.write_text("fails its checksum if it is opened")
    new_session = {**overnight(5000), "fetched_at": datetime(2024, 3, 11)}
    write_table(
        tmp_path / "inbox" / catalog.SESSIONS.name / "first.parquet",
        catalog.SESSIONS.name,
        [new_session],
    )
    stream_args = [
        "--inbox",
        str(tmp_path / "inbox"),
        "--checkpoint",
        str(tmp_path / "progress"),
    ]
    cli.main(["stream", "session-days", *options(tmp_path, odd_folder), *stream_args])
    assert stored(
        spark, tmp_path, LIVE_SESSION_DAYS, "session_id", "total_energy_kwh"
    ) == [(5000, 2.0), (5000, 8.0)]
    assert list_checkpoints() == before
