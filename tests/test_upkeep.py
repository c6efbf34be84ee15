"""Tests for migrating legacy tables and for auditing and repairing inconsistencies left by incremental loads."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime

import pytest

from tests.compare import collect_sorted
from tests.made_up import SYSTEM_IDS, record, write_feeds
from wattshed.cli import main
from wattshed.plans import jobs
from wattshed.plans.exports import export_session_days, denormalize_session_days
from wattshed.plans.run import Run
from wattshed.plans.status import stored_keys
from wattshed.plans.upkeep import audit, late_reference_repair, surplus_daily_rows
from wattshed.warehouse import tables
from wattshed.warehouse.jdbc import JdbcWarehouse
from wattshed.warehouse.takeover import IncompatibleSchemaError

OVERNIGHT_SESSION = {
    "startedAt": "2024-03-01T22:00:00Z",
    "stoppedAt": "2024-03-02T02:00:00Z",
}


@pytest.mark.parametrize("store", ["folder", "database"])
def test_legacy_tables_without_audit_columns_preserve_rows_and_ids(
    spark, tmp_path, store
):
    start = datetime(2024, 2, 1, 10)
    system_id = SYSTEM_IDS["PLATFORM_A"]
    session = {
        "source_id": 1,
        "session_id": 1,
        "source_system_id": system_id,
        "start_date": start,
    }
    legacy_rows = {
        tables.SESSIONS: {
            "id": 1,
            **session,
            "last_update_date": datetime(2024, 3, 20),
        },
        tables.SESSION_DAYS: {
            "id": 1,
            "sub_session_id": "1_01",
            "session_serial_id": 1,
            "total_energy_kwh": 4.0,
        },
    }
    database = JdbcWarehouse(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")
    for table, row in legacy_rows.items():
        missing_columns = {
            "created_by_run",
            "written_by_run",
            "source_system_id",
        } - row.keys()
        legacy_df = spark.createDataFrame([row], table.schema).drop(*missing_columns)
        if store == "folder":
            legacy_df.write.parquet(str(tmp_path / table.name))
        else:
            database.table(replace(table, columns=legacy_df.schema.toDDL())).upsert(
                legacy_df
            )
    sessions = [
        record(2, "2024-03-02", **OVERNIGHT_SESSION),
        record(3, "2024-03-19", **OVERNIGHT_SESSION),
    ]
    feeds_dir = write_feeds(tmp_path / "feeds", charging_sessions=sessions)
    run = Run.from_folder(
        spark, feeds_dir, database if store == "database" else str(tmp_path)
    )
    assert collect_sorted(
        denormalize_session_days(run.warehouse, run.system), "sub_session_id"
    ) == [("1_01",)]
    jobs.run_jobs(run, ["sessions"])
    assert collect_sorted(stored_keys(run).drop("table_name")) == [
        ("1", None, False, 1),
        ("1_01", "1", False, 1),
        ("3", None, True, 2),
        ("3_01", "3", True, 2),
        ("3_02", "3", True, 3),
    ]
    assert collect_sorted(
        run.stored(tables.SESSION_DAYS).where("id = 1"), "total_energy_kwh"
    ) == [(4.0,)]


def test_table_missing_key_column_is_rejected_before_any_write(
    spark, odd_folder, tmp_path
):
    spark.sql("SELECT 1L AS id, 1L AS source_id, 3L AS source_system_id").write.parquet(
        str(tmp_path / "partners")
    )
    spark.sql("SELECT 1L AS id, 1L AS source_id").write.parquet(str(tmp_path / "users"))
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(IncompatibleSchemaError, match="lacks users.source_system_id$"):
        jobs.run_jobs(Run.from_folder(spark, odd_folder, str(tmp_path)))
    assert set(tmp_path.rglob("*")) == files_before


def test_late_reference_repair_is_idempotent_and_uses_stored_version(spark, tmp_path):
    late_fetch_date = "2024-04-02"
    requests = [
        record(1, "2024-03-01", userId=7),
        record(1, "2024-03-01", late_fetch_date, userId=8),
    ]
    requests += [
        record(2, "2024-03-30", userId=99),
        record(3, "2024-03-02", late_fetch_date, userId=8),
    ]
    sessions = [
        record(1, "2024-03-02", authorizationId=3, **OVERNIGHT_SESSION),
        record(2, "2024-03-30", **OVERNIGHT_SESSION),
    ]
    users = [record(7, fetched=late_fetch_date), record(8)]
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        authorizations=requests,
        charging_sessions=sessions,
        app_users=users,
    )
    assert collect_sorted(late_reference_repair(spark, feeds_dir, str(tmp_path))) == [
        ("authorizations_history", 1, "user", 7),
        ("ev_charger_session", 1, "authorization", 3),
    ]
    run = Run.from_folder(spark, feeds_dir, str(tmp_path))
    history = collect_sorted(
        run.stored(tables.AUTHORIZATIONS), "id", "source_id", "user_id"
    )
    assert history == [(1, 1, 2), (2, 2, None), (3, 3, 1)]
    main(
        [
            "repair",
            "--feeds",
            feeds_dir,
            f"--warehouse={tmp_path}",
            "--system=PLATFORM_A",
            f"--output={tmp_path}/again",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "again")).isEmpty()
    assert collect_sorted(audit(run)) == [
        ("authorizations_history", 1, "changed", "user_source_id")
    ]


def test_shortened_session_leaves_stale_daily_row(spark, tmp_path):
    shortened = {**OVERNIGHT_SESSION, "stoppedAt": "2024-03-01T23:00:00Z"}
    sessions = [
        record(1, **OVERNIGHT_SESSION),
        record(1, "2024-04-02", **shortened),
        record(2, **OVERNIGHT_SESSION),
        record(2, "2024-04-02"),
    ]
    stale_df = surplus_daily_rows(
        spark, write_feeds(tmp_path, charging_sessions=sessions)
    )
    assert collect_sorted(
        stale_df, "sub_session_id", "current_days", "total_duration_min"
    ) == [("1_02", 1, 120)]


def test_export_joins_on_foreign_keys_overwrites_output_and_leaves_warehouse_unchanged(
    spark, tmp_path, capsys
):
    overnight = record(
        1,
        evseId=5,
        authorizationId=9,
        userId=77,
        status="ACTIVE",
        amount=12.5,
        energy=8000.0,
        **OVERNIGHT_SESSION,
    )
    feeds_dir = write_feeds(
        tmp_path / "feeds",
        partners=[record(2, name="Volt")],
        locations=[
            record(3, country="PT", name=[{"locale": "PT", "translation": "Cais"}])
        ],
        charge_points=[
            record(4, name="C", locationId=3, partner={"id": 2}),
            record(7, name=None, locationId=3),
        ],
        evses=[
            record(5, charge_point_id=4, currentType="dc", physicalReference="A"),
            record(6, charge_point_id=7),
        ],
        authorizations=[record(9, source="app")],
        charging_sessions=[
            overnight,
            record(
                2,
                evseId=6,
                status="odd",
                amount=-1.0,
                startedAt=OVERNIGHT_SESSION["startedAt"],
            ),
        ],
    )
    run = Run.from_folder(spark, feeds_dir, str(tmp_path / "warehouse"))
    output_dir = str(tmp_path / "exports")
    assert export_session_days(run.warehouse, run.system, output_dir).isEmpty()
    jobs.run_jobs(run)
    jobs.run_jobs(
        Run.from_folder(spark, feeds_dir, run.warehouse, "PLATFORM_B"), ["sessions"]
    )
    files_before = set((tmp_path / "warehouse").rglob("*"))
    common_args = [
        "--feeds",
        feeds_dir,
        "--warehouse",
        run.warehouse.folder,
        "--system",
        "PLATFORM_A",
    ]
    for _ in range(2):
        capsys.readouterr()
        main(["export", *common_args, "--output", output_dir])
    exported_df = spark.read.parquet(capsys.readouterr().out.strip()).drop(
        "session_id", "id_day"
    )
    dimension_values = ("Active", "app", "C_A", "DC", "C", "Cais", "PT", "Volt")
    assert collect_sorted(exported_df) == [
        ("1_01", 120.0, 8.0, 12.5, 77, *dimension_values),
        ("1_02", 120.0, 0.0, None, 77, *dimension_values),
        ("2_01", 0.0, None, -1.0, *[None] * 9),
    ]
    assert set((tmp_path / "warehouse").rglob("*")) == files_before
