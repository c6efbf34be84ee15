"""Migrate a warehouse populated by another program to the schema the jobs require, without data loss."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.operators.lookups import lookup
from wattshed.operators.merge import MergeRule
from wattshed.warehouse.base import TableSpec, Warehouse
from wattshed.warehouse.tables import SESSIONS, TABLES

AUDIT_COLUMNS = ("fetched_at", "created_by_run", "written_by_run")

# Columns that the daily split reads from the sessions table.
_SPLIT_COLUMNS = ("session_id", "start_date", "end_date", "total_energy_kwh")


class IncompatibleSchemaError(ValueError):
    """An existing table is missing a required column that cannot be backfilled."""


def _get_required_columns(table: TableSpec) -> set[str]:
    is_parent = any(table in other.foreign_keys.values() for other in TABLES)
    required = [
        *table.keys,
        *table.id_order,
        table.cutoff_column,
        *(("id", "source_id") if is_parent else ()),
    ]
    return set(
        filter(None, [*required, *(_SPLIT_COLUMNS if table is SESSIONS else ())])
    )


def _backfill_source_system(warehouse: Warehouse, table: TableSpec) -> None:
    """Backfill null ``source_system_id`` values from each row's parent."""
    foreign_key, parent = next(iter(table.foreign_keys.items()))
    target = warehouse.table(table)
    target.add_columns(StructType([table.schema["source_system_id"]]))
    backfill_df = (
        target.read()
        .where(F.col("source_system_id").isNull())
        .select(*{*table.keys, *table.id_order})
    )
    parent_df = (
        warehouse.table(parent)
        .read()
        .select(F.col("id").alias(foreign_key), "source_system_id")
    )
    target.upsert(
        lookup(backfill_df.dropna(subset=table.keys), parent_df, foreign_key, "inner"),
        MergeRule(keep_missing=True),
    )


def migrate_warehouse(warehouse: Warehouse) -> None:
    """Validate all table schemas before adding any missing audit columns.

    Raises `IncompatibleSchemaError` if a key or other required column is missing. The run columns are added
    last, so rerunning completes an interrupted migration. No rows are read if there is nothing to add.
    """
    existing = {table: set(warehouse.table(table).columns().names) for table in TABLES}
    missing = [
        f"{table.name}.{name}"
        for table in TABLES
        for name in sorted(_get_required_columns(table) - existing[table])
    ]
    if missing:
        raise IncompatibleSchemaError(f"the warehouse lacks {', '.join(missing)}")
    for table in TABLES:
        audit_schema = StructType(
            [column for column in table.schema if column.name in AUDIT_COLUMNS]
        )
        if not existing[table].issuperset(("source_system_id", *audit_schema.names)):
            if "source_system_id" not in table.keys:
                _backfill_source_system(warehouse, table)
            warehouse.table(table).add_columns(audit_schema)
