"""Detect and repair incremental load issues: missing rows, null foreign keys and surplus daily rows.

`repair_foreign_keys`, `audit` and `surplus_days` work on any warehouse. The other queries first populate
one with two nightly loads, like the queries in `wattshed.plans.loads`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.times import instant, time_literal
from wattshed.functions.values import null_if_zero
from wattshed.operators.columns import union_batches
from wattshed.operators.incremental import INITIAL_CUTOFF
from wattshed.operators.lookups import lookup
from wattshed.operators.merge import MergeRule
from wattshed.plans import jobs
from wattshed.plans.loads import FIRST_RUN_AT, load_inventory, split_runs
from wattshed.plans.run import Run
from wattshed.plans.status import (
    SOURCE_ID_COLUMNS,
    stored_authorizations,
    stored_outages,
    stored_sessions,
)
from wattshed.session import materialize, materialize_for_join
from wattshed.sources import catalog
from wattshed.sources.feeds import get_latest_versions
from wattshed.transforms.authorizations import clean_authorizations
from wattshed.transforms.sessions import clean_sessions
from wattshed.warehouse import tables
from wattshed.warehouse.base import TableSpec
from wattshed.warehouse.parquet import ParquetWarehouse
from wattshed.warehouse.stores import Destination
from wattshed.warehouse.takeover import migrate_warehouse

_AUDITED_TABLES = {
    tables.AUTHORIZATIONS: stored_authorizations,
    tables.SESSIONS: stored_sessions,
    tables.DOWNTIME: stored_outages,
}


def _backfill_foreign_keys(
    run: Run,
    table: TableSpec,
    feed: catalog.Feed,
    clean_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Backfill a table's null foreign keys using the exact source version of each stored record."""
    fk_columns = list(table.foreign_keys)
    stored = run.stored(table)
    fetched_at = F.col("fetched_at") if "fetched_at" in stored.columns else F.lit(None)
    null_fk_rows = stored.where(
        " OR ".join(f"{fk} IS NULL" for fk in fk_columns)
    ).select(
        F.col("source_id").alias("id"),
        F.struct("last_update_date", fetched_at.alias("arrival"), *fk_columns).alias(
            "stored"
        ),
    )
    versions = lookup(run.feeds.records(feed), null_fk_rows, "id", "inner").where(
        instant("lastUpdatedAt").eqNullSafe(F.col("stored.last_update_date"))
        & (F.col("fetched_at") == F.coalesce("stored.arrival", "fetched_at"))
    )
    unresolved = (
        F.when(F.col(f"stored.{fk}").isNull(), null_if_zero(fk)).alias(fk)
        for fk in fk_columns
    )
    references = clean_fn(get_latest_versions(versions)).select(
        "source_id", "stored", *unresolved
    )
    # Most keys are null because the source record has no reference, so they need no lookup.
    references = materialize(
        references.dropna(how="all", subset=fk_columns), "references"
    )
    resolved = run.resolve(replace(table, statuses={}), references)
    filled_fk_names = (
        F.when(F.col(f"stored.{fk}").isNull() & F.col(fk).isNotNull(), fk)
        for fk in fk_columns
    )
    changes = resolved.select(
        "source_id",
        F.lit(run.system.id).alias("source_system_id"),
        F.array_compact(F.array(*filled_fk_names)).alias("filled"),
        *(F.coalesce(f"stored.{fk}", fk).alias(fk) for fk in fk_columns),
    )
    changes = materialize(changes.where(F.size("filled") > 0), "links")
    run.warehouse.table(table).upsert(
        changes, MergeRule(keep_missing=True, check_keys=False)
    )

    backfilled = run.stored(table).join(
        changes.select("source_id", F.explode("filled").alias("link")), "source_id"
    )
    target_source_id = F.coalesce(
        *(F.when(F.col("link") == fk, F.col(f"behind_{fk}")) for fk in fk_columns)
    )
    return run.read_back(
        table, {fk: f"behind_{fk}" for fk in fk_columns}, backfilled
    ).select(
        F.lit(table.name).alias("table_name"),
        "source_id",
        F.substring_index("link", "_id", 1).alias("link"),
        target_source_id.alias("target_source_id"),
    )


def repair_foreign_keys(run: Run) -> DataFrame:
    """Load authorizations missed by the lookback window, then backfill foreign keys to late-arriving records.

    Other values, ids and cutoffs are unchanged, so the repair is idempotent. Returns one row per foreign key
    backfilled in an existing row: ``table_name``, ``source_id``, ``link`` and the referenced ``target_source_id``.
    """
    migrate_warehouse(run.warehouse)
    auth_table = tables.AUTHORIZATIONS
    stored_ids = run.stored(auth_table).select(F.col("source_id").alias("wanted"))
    missing_ids = run.feeds.ids(catalog.AUTHORIZATIONS, "wanted").join(
        stored_ids, "wanted", "left_anti"
    )
    backfill_run = replace(
        run, feeds=run.feeds.among(materialize_for_join(missing_ids, "absent-ids"))
    )
    authorizations = clean_authorizations(
        backfill_run.batch(catalog.AUTHORIZATIONS, auth_table, INITIAL_CUTOFF)
    )
    run.load(
        auth_table,
        authorizations.where(
            F.col("last_update_date") <= time_literal(run.cutoff(auth_table))
        ),
    )
    return _backfill_foreign_keys(
        run, auth_table, catalog.AUTHORIZATIONS, clean_authorizations
    ).union(
        _backfill_foreign_keys(run, tables.SESSIONS, catalog.SESSIONS, clean_sessions)
    )


def _load_incrementally(run: Run, nightly_runs: Sequence[Run]) -> None:
    """Load inventory and users once, then load the audited tables for each nightly run."""

    def load_authorizations_and_sessions(_: Run) -> None:
        for nightly_run in nightly_runs:
            jobs.authorizations_job(nightly_run)
        for nightly_run in nightly_runs:
            jobs.load_sessions(nightly_run, nightly_run.cutoff(tables.SESSIONS))

    def load_outages(_: Run) -> None:
        for nightly_run in nightly_runs:
            jobs.downtime_job(nightly_run)

    run.side_by_side(load_inventory, jobs.load_users)
    run.side_by_side(load_authorizations_and_sessions, load_outages)


def _find_mismatched_keys(
    runs_by_side: Mapping[str, Run], parent_table: TableSpec, df: DataFrame, fk: str
) -> DataFrame:
    """Return the distinct (stored, fresh) key pairs in struct column `fk` that resolve to different source ids."""
    key_pairs = df.select(f"{fk}.*").distinct()
    for side, run in runs_by_side.items():
        key_pairs = lookup(
            key_pairs,
            run.stored(parent_table).selectExpr(
                f"id AS {side}", f"source_id AS behind_{side}"
            ),
            side,
        )
    mismatched_keys = key_pairs.where("NOT behind_stored <=> behind_fresh").select(
        F.struct(*runs_by_side).alias(fk)
    )
    return materialize_for_join(mismatched_keys, "parting-keys")


def _diff_table(run: Run, fresh: Run, table: TableSpec) -> DataFrame:
    """Diff one table for `audit`. Rows are joined once, and only distinct key pairs are looked up."""
    runs_by_side = {"stored": run, "fresh": fresh}
    fk_columns = SOURCE_ID_COLUMNS[table]
    columns = sorted(_AUDITED_TABLES[table](run).drop("id", "source_id").columns)
    value_columns = [name for name in columns if name not in fk_columns.values()]
    stored, rebuilt = (
        side_run.stored(table).select(
            "source_id", F.struct(*value_columns, *fk_columns).alias(side)
        )
        for side, side_run in runs_by_side.items()
    )
    finding = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("fresh"), "obsolete")
        .otherwise("changed")
    )
    compared = stored.join(rebuilt, "source_id", "full").select(
        "source_id",
        finding.alias("finding"),
        *(
            F.expr(f"NOT stored.{name} <=> fresh.{name}").alias(name)
            for name in value_columns
        ),
        *(
            F.struct(*(F.col(side)[fk].alias(side) for side in runs_by_side)).alias(fk)
            for fk in fk_columns
        ),
    )
    diff = compared = materialize(compared, "compared")
    for fk, name in fk_columns.items():
        mismatched_keys = _find_mismatched_keys(
            runs_by_side, table.foreign_keys[fk], compared, fk
        )
        diff = lookup(diff, mismatched_keys.withColumn(name, F.lit(True)), fk)
    changed_columns = F.concat_ws(",", *(F.when(F.col(name), name) for name in columns))
    return diff.select(
        F.lit(table.name).alias("table_name"),
        "source_id",
        "finding",
        F.when(F.col("finding") == "changed", changed_columns).alias("changed_columns"),
    ).where("finding != 'changed' OR changed_columns != ''")


def audit(run: Run) -> DataFrame:
    """Compare the incremental tables with a full rebuild in scratch storage, without modifying the warehouse.

    Returns the ``table_name`` and ``source_id`` of each differing row. The ``finding`` is ``missing``
    (only in the rebuild), ``obsolete`` (only in the warehouse) or ``changed`` (see ``changed_columns``).
    Foreign keys are compared by source id.
    """
    fresh = replace(run, warehouse=ParquetWarehouse(run.spark))
    _load_incrementally(fresh, [fresh])
    return union_batches(
        run.side_by_side(
            *(
                partial(_diff_table, fresh=fresh, table=table)
                for table in _AUDITED_TABLES
            )
        )
    )


def surplus_days(run: Run) -> DataFrame:
    """Return stored daily rows whose day number exceeds the stored session's length, ``current_days``."""
    day_count = (
        F.datediff(
            F.coalesce("end_date", "start_date").cast("date"),
            F.col("start_date").cast("date"),
        )
        + 1
    )
    session_lengths = run.stored(tables.SESSIONS).select(
        F.col("id").alias("session_serial_id"),
        F.greatest(day_count, F.lit(0)).cast("bigint").alias("current_days"),
    )
    daily_rows = lookup(
        run.warehouse.table(tables.SESSION_DAYS).read(),
        session_lengths,
        "session_serial_id",
        "inner",
    )
    return daily_rows.where(
        F.substring_index("sub_session_id", "_", -1).try_cast("bigint")
        > F.col("current_days")
    ).select(
        "sub_session_id",
        "session_id",
        "id_day",
        "session_days",
        "current_days",
        "total_duration_min",
        "total_energy_kwh",
    )


def late_reference_repair(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    first_run_at: date = FIRST_RUN_AT,
) -> DataFrame:
    """Return the foreign keys backfilled for late-arriving chargers, sockets, users and authorizations."""
    for nightly_run in split_runs(
        Run.from_folder(spark, folder, warehouse), first_run_at
    ):
        nightly_run.side_by_side(load_inventory, jobs.load_users)
        jobs.authorizations_job(nightly_run)
        jobs.load_sessions(nightly_run, nightly_run.cutoff(tables.SESSIONS))
    return repair_foreign_keys(nightly_run.next())


def warehouse_drift_audit(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    first_run_at: date = FIRST_RUN_AT,
) -> DataFrame:
    """Run two incremental loads and return the rows that differ from a single full load."""
    run = Run.from_folder(spark, folder, warehouse)
    _load_incrementally(run, split_runs(run, first_run_at))
    return audit(run)


def surplus_daily_rows(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    first_run_at: date = FIRST_RUN_AT,
) -> DataFrame:
    """Return surplus daily rows of sessions shortened by the second load. They remain because loads never delete."""
    for nightly_run in split_runs(
        Run.from_folder(spark, folder, warehouse), first_run_at
    ):
        jobs.sessions_job(nightly_run)
    return surplus_days(nightly_run)
