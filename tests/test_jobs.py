"""Integration tests for the warehouse jobs: reruns, failures, restarts, and alternative backends and sources."""

from __future__ import annotations

import uuid
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.compare import collect_sorted
from tests.made_up import (
    to_api_record,
    generate_edge_case_feeds,
    page,
    record,
    write_feeds,
)
from wattshed.plans import jobs
from wattshed.plans.loads import (
    inventory_load_sockets,
    split_runs,
    warehouse_build_from_pages,
)
from wattshed.plans.previews import preview_touched_sockets
from wattshed.plans.run import Run
from wattshed.plans.status import count_orphan_keys, table_sizes
from wattshed.sources import catalog
from wattshed.sources.feeds import Feeds
from wattshed.sources.systems import (
    SourceSystem,
    UnknownSourceSystemError,
    union_status_dictionaries,
)
from wattshed.warehouse import tables
from wattshed.warehouse.jdbc import JdbcWarehouse
from wattshed.warehouse.parquet import ParquetWarehouse


def snapshot_tables(run: Run, *ignored_cols: str) -> dict[str, list[tuple]]:
    return {
        table.name: collect_sorted(
            run.stored(table).drop("written_by_run", *ignored_cols)
        )
        for table in tables.TABLES
    }


def make_failing_feeds(feeds: Feeds, failing_feed: catalog.Feed) -> Feeds:
    def read_records(feed):
        if feed == failing_feed:
            raise OSError("feed unavailable")
        return feeds.records(feed)

    return Feeds(read_records)


def overnight(source_id: int, updated: str, nights: int = 1) -> dict:
    times = {
        "startedAt": "2024-03-01T22:00:00Z",
        "stoppedAt": f"2024-03-0{1 + nights}T02:00:00Z",
    }
    return record(source_id, updated, energy=1000.0, **times)


@pytest.fixture(scope="module")
def built(spark, odd_folder):
    run = Run.from_folder(spark, odd_folder, ParquetWarehouse(spark, narrowest_range=4))
    jobs.run_jobs(run)
    return run


@pytest.fixture
def database(spark):
    return JdbcWarehouse(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


def test_all_tables_are_populated_without_orphan_keys(built):
    assert all(row.row_count for row in table_sizes(built).collect())
    assert [row.dangling for row in count_orphan_keys(built).collect()] == [0] * 12


def test_rerun_is_idempotent(built):
    before = snapshot_tables(built)
    # Outages are deduplicated only within a run, so a rerun from a later cutoff may insert a duplicate.
    jobs.run_jobs(built.next(), [name for name in jobs.JOB_NAMES if name != "downtime"])
    assert snapshot_tables(built) == before


def test_jdbc_warehouse_matches_parquet_warehouse(spark, built, odd_folder, database):
    run = Run.from_folder(spark, odd_folder, database)
    jobs.run_jobs(run)
    assert snapshot_tables(run, "created_by_run") == snapshot_tables(
        built, "created_by_run"
    )


def test_build_from_pages_matches_build_from_feeds(spark, built, tmp_path):
    feeds = generate_edge_case_feeds(seed=1)
    pages = []
    for feed in catalog.LIST_FEEDS:
        sorted_rows = sorted(feeds[feed.name], key=lambda row: row["fetched_at"])
        pages.append(
            page(len(pages), feed.endpoint, [to_api_record(row) for row in sorted_rows])
        )
    sockets = [
        row.asDict(recursive=True)
        for row in built.feeds.current(catalog.EVSES).collect()
    ]
    for feed, rows in (
        (catalog.EVSES, sockets),
        (catalog.READINGS, feeds["meter_readings"]),
    ):
        for parent_id in {row[feed.parent_key] for row in rows}:
            children = [
                to_api_record(row, feed.parent_key)
                for row in rows
                if row[feed.parent_key] == parent_id
            ]
            pages.append(
                page(len(pages), feed.endpoint, children, parent_ref=str(parent_id))
            )
    pages.append(page(len(pages), "users", "<html>"))
    folder = write_feeds(tmp_path, api_pages=pages)
    warehouse = ParquetWarehouse(spark)
    sizes_df = warehouse_build_from_pages(
        spark, folder, warehouse, system=built.system.name
    )
    assert collect_sorted(sizes_df) == collect_sorted(table_sizes(built))
    assert collect_sorted(
        warehouse.table(tables.QUARANTINED_PAGES).read(), "body", "reason"
    ) == [("<html>", "malformed")]
    ignored_cols = ("created_by_run", "fetched_at")
    assert snapshot_tables(
        Run.from_folder(spark, folder, warehouse), *ignored_cols
    ) == snapshot_tables(built, *ignored_cols)


def test_failed_job_blocks_downstream_jobs(spark, odd_folder):
    run = Run.from_folder(spark, odd_folder)
    with pytest.raises(OSError, match="feed unavailable"):
        jobs.run_jobs(run.next(make_failing_feeds(run.feeds, catalog.LOCATIONS)))
    populated_tables = {
        row.table_name for row in table_sizes(run).collect() if row.row_count
    }
    assert populated_tables == {"partners", "users", "user_group", "user_group_user"}


def test_rejects_unknown_systems_and_jobs(spark, built, odd_folder):
    with pytest.raises(UnknownSourceSystemError):
        Run.from_folder(spark, odd_folder, system="NOBODY")
    with pytest.raises(ValueError, match="unknown jobs"):
        jobs.run_jobs(built, ["billing"])


def test_next_run_completes_daily_split_after_failure(spark, tmp_path):
    sessions = [
        overnight(1, "2024-03-02"),
        overnight(2, "2024-03-05"),
        overnight(3, "2024-03-30"),
    ]
    run = Run.from_folder(spark, write_feeds(tmp_path, charging_sessions=sessions))
    jobs.sessions_job(run.next(run.feeds.fetched(before=date(2024, 3, 3))))
    with pytest.raises(OSError):
        jobs.sessions_job(run.next(make_failing_feeds(run.feeds, catalog.READINGS)))
    assert (
        run.stored(tables.SESSIONS).count(),
        run.stored(tables.SESSION_DAYS).count(),
    ) == (3, 2)
    jobs.sessions_job(run.next())
    days = collect_sorted(
        run.stored(tables.SESSION_DAYS), "id", "session_serial_id", "sub_session_id"
    )
    assert days == [
        (1, 1, "1_01"),
        (2, 1, "1_02"),
        (3, 2, "2_01"),
        (4, 2, "2_02"),
        (5, 3, "3_01"),
        (6, 3, "3_02"),
    ]


def test_backfill_loads_late_records_outside_lookback_window(spark, tmp_path):
    late_session = {**overnight(2, "2024-03-05"), "fetched_at": datetime(2024, 4, 5)}
    run = Run.from_folder(
        spark,
        write_feeds(
            tmp_path, charging_sessions=[overnight(1, "2024-03-30"), late_session]
        ),
    )
    jobs.sessions_job(run.next(run.feeds.fetched(before=date(2024, 4, 1))))
    jobs.sessions_job(run.next())
    assert run.stored(tables.SESSION_DAYS).count() == 2
    jobs.backfill_job(run.next(), date(2024, 3, 1))
    assert run.stored(tables.SESSION_DAYS).count() == 4


def test_cutoffs_are_tracked_per_source_system(spark, built, odd_folder):
    other_run = Run.from_folder(spark, odd_folder, built.warehouse, "PLATFORM_B")
    assert (
        other_run.cutoff(tables.SESSIONS)
        == datetime(2022, 1, 1)
        < built.cutoff(tables.SESSIONS)
    )


def test_charger_with_reverted_name_resolves_to_original_row(spark, tmp_path):
    versions = [
        record(1, f"2024-03-0{day}", name=name)
        for day, name in enumerate("ABA", start=1)
    ]
    sockets = [record(5, "2024-03-01", charge_point_id=1, physicalReference="1")]
    requests = [record(9, chargePointId="[1]", evseId="5.0")]
    run = Run.from_folder(
        spark,
        write_feeds(
            tmp_path, charge_points=versions, evses=sockets, authorizations=requests
        ),
    )
    for day in (2, 3, 4):
        jobs.inventory_job(run.next(run.feeds.fetched(before=date(2024, 3, day))))
    jobs.authorizations_job(run.next())
    assert collect_sorted(
        run.stored(tables.SOCKETS), "id", "socket_id", "charger_id"
    ) == [(1, "A_1", 1), (2, "B_1", 2)]
    assert collect_sorted(
        run.stored(tables.AUTHORIZATIONS), "charger_id", "socket_id"
    ) == [(1, 1)]


def test_rejected_chargers_and_duplicate_sockets_are_recorded(spark, tmp_path):
    chargers = [
        record(1, name="A"),
        record(2, name="A"),
        record(3),
        record(4, name="A"),
    ]
    sockets = [
        record(10 + charger_id, charge_point_id=charger_id) for charger_id in (1, 2, 3)
    ]
    run = Run.from_folder(
        spark, write_feeds(tmp_path, charge_points=chargers, evses=sockets)
    )
    jobs.inventory_job(run)
    assert collect_sorted(run.stored(tables.CHARGERS), "source_id") == [(2,)]
    assert collect_sorted(
        run.stored(tables.REJECTED_CHARGERS), "source_id", "reason"
    ) == [(1, "shared_name"), (3, "no_name")]
    assert collect_sorted(
        run.stored(tables.DUPLICATE_SOCKETS), "source_id", "socket_id"
    ) == [(11, "A_None"), (12, "A_None")]


@pytest.mark.parametrize("store", ["folder", "database"])
def test_extra_source_fields_populate_matching_existing_columns(
    spark, tmp_path, database, store
):
    folder = write_feeds(tmp_path)
    source_record = record(
        1, city="Porto", floors=3, doors=["a"], fax="none", postcode="4000"
    )
    pq.write_table(pa.Table.from_pylist([source_record]), tmp_path / "partners.parquet")
    run = Run.from_folder(spark, folder, database if store == "database" else None)
    extra_schema = StructType.fromDDL(
        "city STRING, floors STRING, doors STRING, postcode STRING, FAX STRING"
    )
    run.warehouse.table(tables.PARTNERS).add_columns(extra_schema)
    jobs.run_jobs(run, ["partners"])
    assert collect_sorted(run.stored(tables.PARTNERS), *extra_schema.names) == [
        ("Porto", "3", '["a"]', None, None)
    ]


def test_socket_load_stores_chargers_with_foreign_keys(spark, odd_folder, built):
    warehouse = ParquetWarehouse(spark)
    key_cols = ("source_id", "local", "partner")
    inventory_load_sockets(spark, odd_folder, warehouse)
    assert collect_sorted(
        warehouse.table(tables.CHARGERS).read(), *key_cols
    ) == collect_sorted(built.stored(tables.CHARGERS), *key_cols)


def test_preview_matches_sockets_affected_by_load(spark, tmp_path):
    sessions = [
        {**overnight(1, "2024-03-10"), "evseId": 1},
        record(2, "2024-03-30", evseId=2),
    ]
    sessions.append(
        {**overnight(3, "2024-03-15"), "evseId": 3, "fetched_at": datetime(2024, 4, 2)}
    )
    sockets = [record(source_id, charge_point_id=1) for source_id in (1, 2, 3)]
    folder = write_feeds(tmp_path, charging_sessions=sessions, evses=sockets)
    for run in split_runs(Run.from_folder(spark, folder), date(2024, 4, 1)):
        jobs.load_sessions(run, run.cutoff(tables.SESSIONS))
    written_ids = collect_sorted(
        run.written_since(tables.SESSIONS, run.number), "source_id"
    )
    assert (
        collect_sorted(preview_touched_sockets(spark, folder), "source_id")
        == written_ids
        == [(1,), (3,)]
    )


def test_status_codes_load_from_separate_tables(spark):
    systems_df = spark.createDataFrame(
        [(1, "ONE"), (2, "TWO")], "id BIGINT, source_name STRING"
    )
    user_status_df = spark.createDataFrame(
        [(5, "Active", 1)], "id BIGINT, source_status STRING, source_entity BIGINT"
    )
    codes_df = union_status_dictionaries(systems_df, {"user_status": user_status_df})
    assert collect_sorted(
        SourceSystem.named(codes_df, "ONE").dictionary("user_status")
    ) == [(5, "Active")]
    assert SourceSystem.named(codes_df, "TWO").id == 2
