"""The six warehouse load jobs. Each is idempotent and safe to rerun after a failure."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattshed.operators.incremental import filter_changed_since
from wattshed.operators.versions import find_duplicate_keys
from wattshed.plans.run import Run
from wattshed.session import run_concurrently, with_thread_context, materialize
from wattshed.sources import catalog
from wattshed.sources.pages import bad_pages
from wattshed.transforms import accounts, inventory
from wattshed.transforms.authorizations import clean_authorizations
from wattshed.transforms.downtime import clean_downtime, deduplicate_outages
from wattshed.transforms.meters import clean_readings, closing_readings
from wattshed.transforms.sessions import session_daily, build_session_facts
from wattshed.warehouse import tables
from wattshed.warehouse.takeover import migrate_warehouse


def partners_job(run: Run) -> None:
    """Run a full refresh of partners."""
    run.load(
        tables.PARTNERS,
        accounts.clean_partners(run.batch(catalog.PARTNERS, tables.PARTNERS)),
    )


def inventory_job(run: Run, with_sockets: bool = True) -> None:
    """Run a full refresh of locations, chargers and sockets, reading each feed once. Depends on partners.

    Only chargers with sockets are loaded, deduplicated by name. Chargers with a missing or duplicate
    name are written to an audit table, as are all sockets with a duplicate key.
    """
    locations, sockets, candidate_chargers = run.input(_read_inventory)
    chargers = inventory.deduplicate_chargers(candidate_chargers)

    def load_dimensions() -> None:
        run.load(tables.LOCATIONS, locations)
        run.load(
            tables.CHARGERS, inventory.add_charger_coordinates(chargers, locations)
        )
        if with_sockets:
            loaded_chargers = run.written_since(tables.CHARGERS, run.number)
            run.load(
                tables.SOCKETS, inventory.deduplicate_sockets(sockets, loaded_chargers)
            )

    def write_audit_tables() -> None:
        run.write(
            tables.REJECTED_CHARGERS,
            inventory.get_rejected_chargers(candidate_chargers),
        )
        if with_sockets:
            run.write(
                tables.DUPLICATE_SOCKETS,
                find_duplicate_keys(
                    inventory.add_socket_keys(sockets, candidate_chargers),
                    ["socket_id"],
                ),
            )

    run_concurrently(run.spark, load_dimensions, write_audit_tables)


def users_job(run: Run) -> None:
    """Run a full refresh of users and groups, then of the membership bridge table."""
    run.side_by_side(load_users, load_user_groups)
    run.load(
        tables.MEMBERSHIPS,
        accounts.explode_memberships(run.feeds.current(catalog.USERS)),
    )


def authorizations_job(run: Run) -> None:
    """Incrementally load authorizations. Depends on inventory and users."""
    run.load(tables.AUTHORIZATIONS, run.input(_read_authorizations))


def sessions_job(run: Run) -> None:
    """Incrementally load sessions and their daily rows. Depends on inventory and authorizations."""
    load_with_days(run, run.input(_read_sessions))


def backfill_job(run: Run, started_after: date) -> None:
    """Backfill sessions that started after the given UTC time, regardless of their update time."""
    migrate_warehouse(run.warehouse)
    load_with_days(run, read_session_batch(run, started_after=started_after))


def downtime_job(run: Run) -> None:
    """Incrementally load outages for known sockets. Depends on inventory."""
    periods = run.batch(catalog.DOWNTIME, tables.DOWNTIME, run.cutoff(tables.DOWNTIME))
    run.load(tables.DOWNTIME, deduplicate_outages(clean_downtime(periods)))


def _read_inventory(run: Run) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return locations, sockets and chargers that have sockets, each materialized for reuse."""

    def read_equipment(_: Run) -> tuple[DataFrame, DataFrame]:
        sockets = materialize(
            inventory.clean_sockets(run.batch(catalog.EVSES, tables.SOCKETS)), "sockets"
        )
        chargers = inventory.clean_chargers(
            run.batch(catalog.CHARGE_POINTS, tables.CHARGERS)
        )
        return sockets, materialize(
            inventory.join_socket_summary(chargers, sockets), "chargers"
        )

    locations, equipment = run.side_by_side(
        lambda _: materialize(_read_locations(run), "locations"), read_equipment
    )
    return locations, *equipment


def _read_authorizations(run: Run) -> DataFrame:
    table = tables.AUTHORIZATIONS
    return clean_authorizations(
        run.batch(catalog.AUTHORIZATIONS, table, run.cutoff(table))
    )


def _read_sessions(run: Run) -> DataFrame:
    return read_session_batch(run, run.cutoff(tables.SESSIONS))


class Job(NamedTuple):
    """A job's load function, upstream dependencies, and optional reader to prefetch its input while they run."""

    load: Callable[[Run], None]
    needs: tuple[str, ...] = ()
    read: Callable[[Run], object] | None = None


JOBS = {
    "partners": Job(partners_job),
    "inventory": Job(inventory_job, ("partners",), _read_inventory),
    "users": Job(users_job),
    "authorizations": Job(
        authorizations_job, ("inventory", "users"), _read_authorizations
    ),
    "downtime": Job(downtime_job, ("inventory",)),
    "sessions": Job(sessions_job, ("inventory", "authorizations"), _read_sessions),
}
JOB_NAMES = tuple(JOBS)


def run_jobs(
    run: Run, names: Collection[str] = JOB_NAMES, jobs: Mapping[str, Job] = JOBS
) -> None:
    """Check the warehouse with `migrate_warehouse`, then run each named job as soon as its dependencies finish.

    While a job waits, its feeds are prefetched into scratch storage. If a job fails, its downstream jobs
    are skipped and the exception is re-raised.
    """
    unknown = sorted(set(names) - set(jobs))
    if unknown:
        raise ValueError(f"unknown jobs {unknown}; the jobs are {list(jobs)}")
    migrate_warehouse(run.warehouse)
    input_futures: dict[Callable, Future] = {}
    job_futures: dict[str, Future] = {}

    def prefetch_input(job: Job) -> object:
        job_input = job.read(run)
        return (
            materialize(job_input, "batch")
            if isinstance(job_input, DataFrame)
            else job_input
        )

    def run_after_dependencies(name: str) -> None:
        for dependency in jobs[name].needs:
            job_futures[dependency].result()
        if name in names:
            jobs[name].load(replace(run, read_ahead=input_futures))

    with ThreadPoolExecutor(2 * len(jobs)) as pool:
        for name, job in jobs.items():
            if (
                name in names
                and job.read
                and any(dependency in names for dependency in job.needs)
            ):
                input_futures[job.read] = pool.submit(
                    with_thread_context(run.spark, prefetch_input), job
                )
            job_futures[name] = pool.submit(
                with_thread_context(run.spark, run_after_dependencies), name
            )
    for future in job_futures.values():
        future.result()


def quarantine_pages(run: Run, pages: DataFrame) -> None:
    """Write pages that cannot be decoded to the quarantine table, with their body and failure reason."""
    run.write(tables.QUARANTINED_PAGES, bad_pages(pages))


def _read_locations(run: Run) -> DataFrame:
    return inventory.clean_locations(run.batch(catalog.LOCATIONS, tables.LOCATIONS))


def load_locations(run: Run) -> None:
    """Load locations. Their coordinates are stored in the chargers table instead."""
    run.load(tables.LOCATIONS, _read_locations(run))


def load_users(run: Run) -> None:
    """Load user accounts, without their group memberships."""
    run.load(tables.USERS, accounts.clean_users(run.batch(catalog.USERS, tables.USERS)))


def load_user_groups(run: Run) -> None:
    """Load user groups (fleets and clubs)."""
    run.load(
        tables.USER_GROUPS,
        accounts.clean_user_groups(run.batch(catalog.USER_GROUPS, tables.USER_GROUPS)),
    )


def load_authorizations(run: Run, updated_after: date | None = None) -> None:
    """Load the current authorization versions, optionally only those updated after the given UTC time."""
    versions = run.batch(catalog.AUTHORIZATIONS, tables.AUTHORIZATIONS, updated_after)
    run.load(tables.AUTHORIZATIONS, clean_authorizations(versions))


def read_session_batch(
    run: Run, updated_after: date | None = None, started_after: date | None = None
) -> DataFrame:
    """Return the current versions of loadable sessions, optionally filtered by UTC update and start time."""
    sessions = run.batch(catalog.SESSIONS, tables.SESSIONS, updated_after)
    return build_session_facts(
        filter_changed_since(sessions, "startedAt", started_after)
    )


def load_sessions(
    run: Run, updated_after: date | None = None, started_after: date | None = None
) -> None:
    """Load the sessions returned by `read_session_batch`, without their daily rows."""
    run.load(tables.SESSIONS, read_session_batch(run, updated_after, started_after))


def load_with_days(run: Run, sessions: DataFrame) -> None:
    """Load cleaned sessions, then build daily rows for every session written since daily rows were last loaded.

    Pending sessions are derived from the two warehouse tables rather than the feed. If a run fails
    between the two writes, the next run therefore picks up its sessions regardless of the cutoff.
    """

    def get_readings() -> DataFrame:
        return clean_readings(run.feeds.records(catalog.READINGS), run.kwh_per_unit)

    def load_and_get_pending() -> DataFrame:
        run.load(tables.SESSIONS, sessions)
        return run.written_since(tables.SESSIONS, min(last_split_run + 1, run.number))

    last_split_run = run.greatest(tables.SESSION_DAYS, "written_by_run") or 0
    # Externally written daily rows have no run number, so a missing run number does not imply an initial load.
    if (
        last_split_run
        or run.feeds.find_children
        or not run.stored(tables.SESSION_DAYS).isEmpty()
    ):
        pending = load_and_get_pending()
        readings = run.readings_for(pending)
    else:
        # An initial load needs all readings, so compute the closing readings while the sessions are written.
        pending, readings = run_concurrently(
            run.spark,
            load_and_get_pending,
            lambda: materialize(closing_readings(get_readings()), "closings"),
        )
    days = session_daily(
        pending.withColumnRenamed("id", "session_serial_id"), readings, run.align
    )
    run.write(tables.SESSION_DAYS, days)
