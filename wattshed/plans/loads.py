"""Queries that run a job over a folder of feeds and return the resulting warehouse table.

`warehouse` is a folder, a JDBC URL or a `Warehouse`; if omitted, a new one is created in scratch space.
Each query first loads the tables that its foreign keys reference, and maps those keys back to source ids
in the result.

Incremental jobs run twice to simulate two nightly loads: first over the rows fetched before
`first_run_at`, then over all rows.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.functions.times import time_literal
from wattshed.operators.lookups import lookup
from wattshed.plans import jobs
from wattshed.plans.run import Run
from wattshed.plans.status import (
    stored_authorizations,
    stored_outages,
    stored_sessions,
    table_sizes,
)
from wattshed.session import new_scratch_path
from wattshed.sources import catalog
from wattshed.sources.feeds import Feeds, read_pages
from wattshed.sources.landing import land_pages
from wattshed.sources.pages import materialize_page_chunks
from wattshed.sources.systems import FEED_SYSTEM, PAGE_SYSTEM
from wattshed.transforms.sessions import DAILY_COLUMNS
from wattshed.warehouse import tables
from wattshed.warehouse.stores import Destination

FIRST_RUN_AT = date(2024, 4, 1)


def split_runs(run: Run, first_run_at: date) -> tuple[Run, Run]:
    """Return two consecutive runs: one over the rows fetched before `first_run_at`, and one over all rows."""
    first_run = run.next(run.feeds.fetched(before=first_run_at))
    return first_run, first_run.next(run.feeds)


def load_inventory(run: Run) -> None:
    """Run the inventory job after loading the partners that its chargers reference."""
    jobs.run_jobs(run, ["partners", "inventory"])


def partners_load(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = FEED_SYSTEM,
) -> DataFrame:
    """Run a full refresh of partners and return the stored rows."""
    run = Run.from_folder(spark, folder, warehouse, system)
    jobs.partners_job(run)
    stored = run.stored(tables.PARTNERS)
    return stored.select(
        "id", "source_id", "source_system_id", "name", "vat_number", "contact_person"
    )


def inventory_load_locations(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = FEED_SYSTEM,
) -> DataFrame:
    """Load and return locations, with name and address in their country's language."""
    run = Run.from_folder(spark, folder, warehouse, system)
    jobs.load_locations(run)
    return run.stored(tables.LOCATIONS).select(
        "id", "source_id", "source_system_id", "local", "address", "country"
    )


def inventory_load_chargers(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = FEED_SYSTEM,
) -> DataFrame:
    """Load and return chargers, with socket summary, coordinates, location, partner and status codes."""
    run = Run.from_folder(spark, folder, warehouse, system)
    chargers_only_job = jobs.JOBS["inventory"]._replace(
        load=partial(jobs.inventory_job, with_sockets=False)
    )
    jobs.run_jobs(
        run, ["partners", "inventory"], {**jobs.JOBS, "inventory": chargers_only_job}
    )
    return run.read_back(
        tables.CHARGERS, {"local": "location_source_id", "partner": "partner_source_id"}
    ).select(
        "id",
        "charger_id",
        "source_id",
        "network",
        "start_operation_date",
        "type",
        "max_power",
        "no_socket",
        "latitude",
        "longitude",
        "location_source_id",
        "partner_source_id",
        *tables.CHARGERS.statuses,
    )


def inventory_load_sockets(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = FEED_SYSTEM,
) -> DataFrame:
    """Load and return sockets, each with its composite key and its stored charger's source id."""
    run = Run.from_folder(spark, folder, warehouse, system)
    load_inventory(run)
    return run.read_back(tables.SOCKETS, {"charger_id": "charger_source_id"}).select(
        "id",
        "socket_id",
        "source_id",
        "charger_source_id",
        "type",
        "max_power",
        "physical_reference",
        *tables.SOCKETS.statuses,
    )


def inventory_refresh(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    first_run_at: date = date(2024, 2, 1),
) -> DataFrame:
    """Return the chargers after a second full refresh, with each row's upsert outcome.

    Chargers are keyed by name and never deleted, so a renamed charger has multiple rows. ``is_current``
    marks the most recently written row, which its sockets reference.
    """
    first_run, second_run = split_runs(
        Run.from_folder(spark, folder, warehouse), first_run_at
    )
    load_inventory(first_run)
    load_inventory(second_run)
    chargers = second_run.stored(tables.CHARGERS)
    last_writes = chargers.groupBy("source_id").agg(
        F.max("written_by_run").alias("last_write")
    )
    is_current = (F.col("written_by_run") == F.col("last_write")).alias("is_current")
    return lookup(chargers, last_writes, "source_id").select(
        "id",
        "charger_id",
        "source_id",
        "network",
        "no_socket",
        second_run.outcome(),
        is_current,
    )


def users_load(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = FEED_SYSTEM,
) -> DataFrame:
    """Run a full refresh of user accounts and return them with typed flags and status codes."""
    run = Run.from_folder(spark, folder, warehouse, system)
    jobs.load_users(run)
    return run.stored(tables.USERS).select(
        "id",
        "source_id",
        "source_system_id",
        "first_name",
        "last_name",
        "email_verified",
        "receive_news_and_promotions",
        "created_at",
        "status",
    )


def users_load_memberships(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = FEED_SYSTEM,
) -> DataFrame:
    """Load and return the bridge table between users and their known groups."""
    run = Run.from_folder(spark, folder, warehouse, system)
    jobs.users_job(run)
    groups = run.stored(tables.USER_GROUPS).selectExpr(
        "id AS user_group_id", "source_id AS group_source_id", "name AS group_name"
    )
    memberships = run.read_back(tables.MEMBERSHIPS, {"user_id": "user_source_id"})
    return lookup(memberships, groups, "user_group_id").select(
        "user_source_id", "group_source_id", "group_name", "source_system_id"
    )


def authorizations_load(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = FEED_SYSTEM,
    first_run_at: date = FIRST_RUN_AT,
) -> DataFrame:
    """Load and return the latest version of each authorization, with its charger, socket and user resolved."""
    run = Run.from_folder(spark, folder, warehouse, system)
    run.side_by_side(load_inventory, jobs.load_users)
    for nightly_run in split_runs(run, first_run_at):
        jobs.authorizations_job(nightly_run)
    return stored_authorizations(run)


def sessions_load(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = FEED_SYSTEM,
    first_run_at: date = FIRST_RUN_AT,
) -> DataFrame:
    """Load and return sessions, with energy, duration, prices, socket, authorization and status."""
    run = Run.from_folder(spark, folder, warehouse, system)
    nightly_runs = split_runs(run, first_run_at)
    load_inventory(run)
    for nightly_run in nightly_runs:
        jobs.authorizations_job(nightly_run)
    for nightly_run in nightly_runs:
        jobs.load_sessions(nightly_run, nightly_run.cutoff(tables.SESSIONS))
    return stored_sessions(run)


def sessions_load_daily(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = FEED_SYSTEM,
) -> DataFrame:
    """Run an initial load and return the minutes and kWh per session and calendar day."""
    run = Run.from_folder(spark, folder, warehouse, system)
    jobs.sessions_job(run)
    return run.stored(tables.SESSION_DAYS).select(*DAILY_COLUMNS)


def sessions_load_restart(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    first_run_at: date = FIRST_RUN_AT,
) -> DataFrame:
    """Simulate failure recovery on an empty warehouse and return the daily session rows.

    Run 2 stops after writing the sessions and is restarted with no state other than the warehouse
    location. The result matches that of two uninterrupted runs.
    """
    warehouse = warehouse or new_scratch_path(spark, "warehouse")
    first_run, second_run = split_runs(
        Run.from_folder(spark, folder, warehouse), first_run_at
    )
    jobs.sessions_job(first_run)
    jobs.load_sessions(second_run, second_run.cutoff(tables.SESSIONS))
    restarted_run = Run.from_folder(spark, folder, warehouse)
    jobs.sessions_job(restarted_run)
    last_run = F.when(F.col("written_by_run") == first_run.number, 1).otherwise(2)
    return restarted_run.stored(tables.SESSION_DAYS).select(
        *DAILY_COLUMNS, last_run.alias("written_by_run")
    )


def sessions_load_from_pages(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = PAGE_SYSTEM,
) -> DataFrame:
    """Load sessions from raw API responses and return the daily rows. Invalid pages go to the quarantine table."""
    endpoints = [catalog.SESSIONS.endpoint, catalog.READINGS.endpoint]
    pages = materialize_page_chunks(
        read_pages(spark, folder).where(F.col("endpoint").isin(endpoints))
    )
    run = Run.from_folder(spark, folder, warehouse, system).next(
        Feeds.from_pages(pages)
    )
    sessions = jobs.read_session_batch(run)
    run.side_by_side(
        partial(jobs.load_with_days, sessions=sessions),
        partial(jobs.quarantine_pages, pages=pages),
    )
    return run.stored(tables.SESSION_DAYS).select(*DAILY_COLUMNS)


def sessions_load_from_landing(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = PAGE_SYSTEM,
    first_run_at: date = FIRST_RUN_AT,
) -> DataFrame:
    """Land and incrementally load two nightly batches of API responses, and return the daily session rows.

    Each run takes a session's readings from its own batch if present, and otherwise scans only the range of
    the landing folder that can contain older readings.
    """
    pages = read_pages(spark, folder)
    landing_path = new_scratch_path(spark, "landing")
    run = Run.from_folder(spark, folder, warehouse, system)
    is_early = F.col("fetched_at") < time_literal(first_run_at)
    for batch in (pages.where(is_early), pages.where(~is_early)):
        land_pages(batch, landing_path)
        run = run.next(Feeds.from_landing(spark, landing_path, batch))
        jobs.sessions_job(run)
    return run.stored(tables.SESSION_DAYS).select(*DAILY_COLUMNS, run.outcome())


def sessions_backfill_by_start(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    started_after: date = date(2024, 3, 1),
    first_run_at: date = FIRST_RUN_AT,
) -> DataFrame:
    """Return the sessions after backfilling those that started after `started_after`, regardless of update time."""
    first_run, backfill_run = split_runs(
        Run.from_folder(spark, folder, warehouse), first_run_at
    )
    jobs.load_sessions(first_run)
    jobs.load_sessions(backfill_run, started_after=started_after)
    return backfill_run.stored(tables.SESSIONS).select(
        "source_id",
        "start_date",
        "end_date",
        "total_energy_kwh",
        "total_price",
        backfill_run.outcome(),
    )


def downtime_load(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = FEED_SYSTEM,
    first_run_at: date = FIRST_RUN_AT,
) -> DataFrame:
    """Load and return the outages on known sockets, with their duration."""
    run = Run.from_folder(spark, folder, warehouse, system)
    load_inventory(run)
    for nightly_run in split_runs(run, first_run_at):
        jobs.downtime_job(nightly_run)
    return stored_outages(run)


def two_source_systems_load(
    spark: SparkSession, folder: str, warehouse: Destination = None
) -> DataFrame:
    """Load two source systems with overlapping ids and return each user with their authorization count."""
    feed_run = Run.from_folder(spark, folder, warehouse)
    target = feed_run.warehouse
    page_run = Run.from_folder(spark, folder, target, PAGE_SYSTEM).next(
        Feeds.from_pages(read_pages(spark, folder))
    )
    for run in (feed_run, page_run):
        jobs.load_users(run)
        jobs.load_authorizations(run)
    counts = (
        target.table(tables.AUTHORIZATIONS)
        .read()
        .groupBy(F.col("user_id").alias("id"))
        .count()
    )
    users = target.table(tables.USERS).read().join(counts, "id", "left")
    authorization_count = F.coalesce("count", F.lit(0)).alias("authorization_count")
    return users.select(
        "source_system_id", "source_id", "last_name", "status", authorization_count
    )


def warehouse_build(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = FEED_SYSTEM,
    job_names: Collection[str] = jobs.JOB_NAMES,
) -> DataFrame:
    """Run the selected jobs (all six by default), and report the size and next cutoff of the eleven tables."""
    run = Run.from_folder(spark, folder, warehouse, system)
    jobs.run_jobs(run, job_names)
    return table_sizes(run)


def warehouse_build_from_pages(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = PAGE_SYSTEM,
) -> DataFrame:
    """Like `warehouse_build`, but from raw API responses. Invalid pages go to the quarantine table."""
    pages = materialize_page_chunks(read_pages(spark, folder))
    run = Run.from_folder(spark, folder, warehouse, system).next(
        Feeds.from_pages(pages)
    )
    run.side_by_side(jobs.run_jobs, partial(jobs.quarantine_pages, pages=pages))
    return table_sizes(run)


def undeclared_fields_load(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    first_run_at: date = FIRST_RUN_AT,
) -> DataFrame:
    """Load authorizations from API responses, adding string columns to the table before each of two runs.

    These columns are undeclared. Each is populated from the field of the same name, unless it is excluded from storage.
    """
    run = Run.from_folder(spark, folder, warehouse, PAGE_SYSTEM)
    feeds = Feeds.from_pages(read_pages(spark, folder))
    batches_by_ddl = {
        "reference STRING": feeds.fetched(before=first_run_at),
        "emsp STRING, platformRole STRING": feeds.fetched(since=first_run_at),
    }
    for columns_ddl, batch in batches_by_ddl.items():
        run.warehouse.table(tables.AUTHORIZATIONS).add_columns(
            StructType.fromDDL(columns_ddl)
        )
        jobs.load_authorizations(run.next(batch))
    return run.stored(tables.AUTHORIZATIONS).selectExpr(
        "id",
        "source_id",
        "card_id",
        "reference AS roaming_reference",
        "emsp AS roaming_emsp",
        "platformRole AS platform_role",
    )
