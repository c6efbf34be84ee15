"""Status queries over a source system's rows in the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.operators.columns import union_batches
from wattshed.operators.incremental import lookback_cutoff
from wattshed.operators.lookups import lookup
from wattshed.plans.run import Run
from wattshed.warehouse import tables
from wattshed.warehouse.base import TableSpec
from wattshed.warehouse.tables import TABLES

# Natural key columns for tables not keyed by source id, and the foreign key to each table's parent.
_NATURAL_KEYS = {
    tables.CHARGERS: "charger_id",
    tables.SOCKETS: "socket_id",
    tables.SESSION_DAYS: "sub_session_id",
}
_PARENT_FOREIGN_KEYS = {
    tables.CHARGERS: "local",
    tables.SOCKETS: "charger_id",
    tables.SESSION_DAYS: "session_serial_id",
    **dict.fromkeys(
        (tables.AUTHORIZATIONS, tables.SESSIONS, tables.DOWNTIME), "socket_id"
    ),
}

# Maps each incremental table's foreign keys to the output columns that hold the referenced source ids.
SOURCE_ID_COLUMNS = {
    table: {fk: f"{fk.removesuffix('_id')}_source_id" for fk in table.foreign_keys}
    for table in (tables.AUTHORIZATIONS, tables.SESSIONS, tables.DOWNTIME)
}


def table_sizes(run: Run) -> DataFrame:
    """Return each table's ``row_count`` and, for incremental tables, the ``next_cutoff`` in UTC.

    With a database backend, the count is pushed down to the database.
    """

    def compute_table_stats(table: TableSpec) -> DataFrame:
        cutoff = (
            lookback_cutoff(F.max(table.cutoff_column))
            if table.cutoff_column
            else F.lit(None)
        )
        return run.stored(table).agg(
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            cutoff.cast("timestamp_ntz").alias("next_cutoff"),
        )

    return union_batches(map(compute_table_stats, TABLES))


def count_orphan_keys(run: Run) -> DataFrame:
    """Count each foreign key's distinct non-null values that have no matching parent row. All counts should be 0."""
    return union_batches(
        run.stored(table)
        .select(F.col(fk).alias("id"))
        .dropna()
        .distinct()
        .join(run.stored(parent), "id", "left_anti")
        .agg(
            F.lit(f"{table.name}.{fk}").alias("foreign_key"),
            F.count("*").alias("dangling"),
        )
        for table in TABLES
        for fk, parent in table.foreign_keys.items()
    )


def _with_row_key(run: Run, table: TableSpec) -> DataFrame:
    if table is tables.MEMBERSHIPS:
        memberships_df = run.read_back(
            table, {"user_id": "user_source_id", "user_group_id": "group_source_id"}
        )
        return memberships_df.withColumn(
            "row_key", F.concat_ws("_", "user_source_id", "group_source_id")
        )
    return run.stored(table).withColumn(
        "row_key", F.col(_NATURAL_KEYS.get(table, "source_id")).cast("string")
    )


def stored_keys(run: Run) -> DataFrame:
    """Return each stored row's table, natural key, parent key and surrogate id, and whether this run inserted it."""
    key_dfs = []
    for table in TABLES:
        df = _with_row_key(run, table)
        fk = _PARENT_FOREIGN_KEYS.get(table)
        if fk:
            parent_df = _with_row_key(run, table.foreign_keys[fk])
            df = lookup(
                df,
                parent_df.select(
                    F.col("id").alias(fk), F.col("row_key").alias("parent_key")
                ),
                fk,
            )
        key_dfs.append(
            df.select(
                F.lit(table.name).alias("table_name"),
                "row_key",
                (F.col("parent_key") if fk else F.lit(None).cast("string")).alias(
                    "parent_key"
                ),
                F.col("created_by_run").eqNullSafe(run.number).alias("is_new"),
                "id",
            )
        )
    return union_batches(key_dfs)


def stored_authorizations(run: Run) -> DataFrame:
    """Return the stored authorizations with their foreign keys resolved to source ids."""
    source_id_columns = SOURCE_ID_COLUMNS[tables.AUTHORIZATIONS]
    return run.read_back(tables.AUTHORIZATIONS, source_id_columns).select(
        "id",
        "source_id",
        "last_update_date",
        "card_id",
        "rejection_reason",
        "source_type",
        "roaming_reference",
        *source_id_columns.values(),
    )


def stored_sessions(run: Run) -> DataFrame:
    """Return the stored sessions with their foreign keys resolved to source ids."""
    source_id_columns = SOURCE_ID_COLUMNS[tables.SESSIONS]
    return run.read_back(tables.SESSIONS, source_id_columns).select(
        "id",
        "source_id",
        "start_date",
        "end_date",
        "start_hour",
        "last_update_date",
        "total_duration_min",
        "total_energy_kwh",
        "total_price",
        "total_price_without_taxes",
        "user_id",
        "status",
        *source_id_columns.values(),
    )


def stored_outages(run: Run) -> DataFrame:
    """Return the stored outages with the socket foreign key resolved to its source id."""
    return run.read_back(tables.DOWNTIME, SOURCE_ID_COLUMNS[tables.DOWNTIME]).select(
        "id",
        "source_id",
        "socket_source_id",
        "start_date",
        "end_date",
        "total_downtime_minutes",
        "total_downtime_seconds",
    )
