"""Tests for bookmark-based incremental loads. All pages are synthetic."""

from __future__ import annotations

import pytest

from tests.compare import collect_sorted
from tests.made_up import page
from wattshed import cli
from wattshed.files import FileSystemClient
from wattshed.plans.bookmarks import loaded_until, unloaded_pages
from wattshed.plans.run import Run
from wattshed.sources import catalog
from wattshed.sources.journal import WriteJournal
from wattshed.sources.landing import land_pages
from wattshed.warehouse import tables
from wattshed.warehouse.jdbc import embedded_url
from wattshed.warehouse.parquet import ParquetWarehouse


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def land_partner(spark, landing):
    def land(partner_id):
        partner_page = page(
            partner_id, "partners", [{"id": partner_id}], pull_id=partner_id
        )
        land_pages(spark.createDataFrame([partner_page], catalog.PAGE_SCHEMA), landing)

    return land


def take(run, landing, *jobs):
    with unloaded_pages(run, landing, jobs) as pages:
        return [page_id for (page_id,) in collect_sorted(pages, "page_id")]


@pytest.mark.parametrize("in_database", [False, True])
def test_each_job_resumes_from_last_successful_load(
    spark, odd_folder, landing, land_partner, in_database
):
    run = Run.from_folder(spark, odd_folder, embedded_url() if in_database else None)
    land_partner(1)
    assert take(run, landing, "partners") == [1]
    land_partner(2)
    with pytest.raises(OSError), unloaded_pages(run, landing, ["partners"]):
        raise OSError("the load fails")
    assert take(run, f"{landing}/", "partners", "partners") == [2]
    assert take(run, landing, "partners", "users") == [1, 2]
    assert loaded_until(run, f"{landing}-of-another-platform", ["partners"]) is None


def test_write_concurrent_with_load_is_not_skipped(
    spark, odd_folder, landing, land_partner, monkeypatch
):
    run = Run.from_folder(spark, odd_folder)
    land_partner(1)
    with WriteJournal(FileSystemClient(spark), landing).noting([]):
        assert take(run, landing, "partners") == [1]
    with monkeypatch.context() as patch:
        patch.setattr("wattshed.sources.landing.sleep", lambda seconds: land_partner(2))
        assert take(run, landing, "partners") == [1]
    assert take(run, landing, "partners") == [1, 2]


def test_incremental_load_does_not_reread_pages(
    spark, tmp_path, odd_folder, landing, land_partner
):
    warehouse = str(tmp_path / "warehouse")
    command = [
        "load",
        "--new",
        "--job",
        "partners",
        "--landing",
        landing,
        "--warehouse",
        warehouse,
    ]
    command += [
        "--system",
        "PLATFORM_B",
        "--status-codes",
        f"{odd_folder}/status_codes.parquet",
    ]
    for partner_id in (1, 2):
        land_partner(partner_id)
        cli.main(command)
        for file in (tmp_path / "landing").rglob("*.json"):
            file.with_name(f".{file.name}.crc").write_bytes(
                b"crc\0\0\0\2\0" + bytes(64)
            )
    cli.main(command)
    assert collect_sorted(
        ParquetWarehouse(spark, warehouse).table(tables.PARTNERS).read(), "source_id"
    ) == [(1,), (2,)]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        cli.main([arg for arg in command if arg != "--new"])


def test_all_jobs_handle_empty_incremental_load(
    spark, tmp_path, odd_folder, landing, land_partner
):
    land_partner(1)
    path_args = ["--landing", landing, "--warehouse", str(tmp_path / "warehouse")]
    system_args = [
        "--system",
        "PLATFORM_B",
        "--status-codes",
        f"{odd_folder}/status_codes.parquet",
    ]
    cli.main(
        ["load", "--new", "--landed-since", "2999-01-01", *path_args, *system_args]
    )
    get_table = ParquetWarehouse(spark, path_args[-1]).table
    assert (
        get_table(tables.PARTNERS).read().isEmpty()
        and get_table(tables.LANDING_BOOKMARKS).read().count() == 6
    )
