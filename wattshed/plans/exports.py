"""Export warehouse data as a single denormalized table for reporting tools."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.lookups import lookup
from wattshed.plans import jobs
from wattshed.plans.run import Run
from wattshed.sources.systems import FEED_SYSTEM, SourceSystem
from wattshed.warehouse import tables
from wattshed.warehouse.base import TableSpec, Warehouse
from wattshed.warehouse.parquet import ParquetWarehouse
from wattshed.warehouse.stores import Destination

SESSION_DAY_REPORT = TableSpec(
    "session_day_report",
    "sub_session_id STRING, session_id BIGINT, id_day DATE, total_duration_min DOUBLE, total_energy_kwh DOUBLE, "
    "total_price DOUBLE, user_id BIGINT, status_text STRING, source_type STRING, socket_id STRING, "
    "current_type STRING, charger_name STRING, location_name STRING, country STRING, partner_name STRING",
    keys=("sub_session_id",),
)


def denormalize_session_days(warehouse: Warehouse, system: SourceSystem) -> DataFrame:
    """Return one row per stored session day of a source system, joined to its session's dimensions.

    A null foreign key yields nulls in all columns joined through it. The price appears only on a session's first
    day to avoid double counting. Inventory is joined first and daily rows last, so the largest table shuffles once.
    """

    def join_dimension(
        df: DataFrame, key: str, table: TableSpec, *columns: str
    ) -> DataFrame:
        return lookup(
            df, warehouse.table(table).read().selectExpr(f"id AS {key}", *columns), key
        ).drop(key)

    sockets = warehouse.table(tables.SOCKETS).read()
    inventory = sockets.selectExpr(
        "id AS socket", "socket_id", "type AS current_type", "charger_id AS charger"
    )
    inventory = join_dimension(
        inventory,
        "charger",
        tables.CHARGERS,
        "charger_id AS charger_name",
        "local AS location",
        "partner",
    )
    inventory = join_dimension(
        inventory, "location", tables.LOCATIONS, "local AS location_name", "country"
    )
    inventory = join_dimension(
        inventory, "partner", tables.PARTNERS, "name AS partner_name"
    )

    statuses = system.dictionary(tables.SESSIONS.statuses["status"]).groupBy(
        F.col("id").alias("status")
    )
    sessions = (
        warehouse.table(tables.SESSIONS)
        .read()
        .where(F.col("source_system_id") == system.id)
    )
    sessions = sessions.selectExpr(
        "id AS session_serial_id",
        "total_price",
        "user_id",
        "status",
        "authorization_id",
        "socket_id AS socket",
    )
    sessions = join_dimension(
        sessions, "authorization_id", tables.AUTHORIZATIONS, "source_type"
    )
    sessions = lookup(
        sessions, statuses.agg(F.min("source_status").alias("status_text")), "status"
    )
    sessions = lookup(sessions, inventory, "socket")

    # In an externally populated warehouse, a daily row's source system is only available through its session.
    days = warehouse.table(tables.SESSION_DAYS).read()
    if "source_system_id" in days.columns:
        days = days.where(F.col("source_system_id") == system.id)
        join_type = "left"
    else:
        join_type = "inner"
    day_columns = [
        "sub_session_id",
        "session_id",
        "id_day",
        "total_duration_min",
        "total_energy_kwh",
    ]
    denormalized = lookup(
        days.select(*day_columns, "session_serial_id"),
        sessions,
        "session_serial_id",
        join_type,
    )
    first_day_price = F.when(
        F.col("sub_session_id").endswith("_01"), F.col("total_price")
    )
    return denormalized.withColumn("total_price", first_day_price).select(
        SESSION_DAY_REPORT.schema.names
    )


def export_session_days(
    warehouse: Warehouse, system: SourceSystem, output: str | None = None
) -> DataFrame:
    """Write the denormalized session days to ``session_day_report_<system id>`` under `output` and return them.

    The export is one folder of plain Parquet files. A rerun overwrites it atomically. The warehouse is not modified.
    """
    spec = replace(SESSION_DAY_REPORT, name=f"{SESSION_DAY_REPORT.name}_{system.id}")
    report = ParquetWarehouse(warehouse.spark, output).table(spec)
    report.overwrite(denormalize_session_days(warehouse, system))
    return report.read()


def warehouse_reporting_export(
    spark: SparkSession,
    folder: str,
    warehouse: Destination = None,
    system: str = FEED_SYSTEM,
    output: str | None = None,
) -> DataFrame:
    """Build the warehouse and export its session days with socket, charger, location, partner, channel and status."""
    run = Run.from_folder(spark, folder, warehouse, system)
    jobs.run_jobs(run, set(jobs.JOB_NAMES) - {"downtime"})
    return export_session_days(run.warehouse, run.system, output)
