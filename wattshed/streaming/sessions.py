"""Streaming jobs that maintain the sessions table and its daily split from session updates."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattshed.operators.versions import latest_per_key
from wattshed.plans.run import Run
from wattshed.session import cached, materialize, new_scratch_path, short_lived_scratch
from wattshed.sources import catalog
from wattshed.sources.feeds import Source, get_latest_versions, open_feeds
from wattshed.streaming.runner import (
    AVAILABLE_NOW,
    NEWEST_WINS,
    Trigger,
    replay,
    start_batches,
)
from wattshed.transforms.meters import clean_readings, closing_readings
from wattshed.transforms.sessions import (
    DAILY_COLUMNS,
    Alignment,
    clean_sessions,
    readings_for,
    session_daily,
    build_session_facts,
)
from wattshed.warehouse import tables
from wattshed.warehouse.base import TableSpec
from wattshed.warehouse.parquet import ParquetWarehouse

SESSION_VERSIONS = TableSpec(
    "session_versions",
    "session_id BIGINT, last_update_date TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ, start_date TIMESTAMP_NTZ, "
    "end_date TIMESTAMP_NTZ, total_energy_kwh DOUBLE",
    keys=("session_id",),
    bucket_by="session_id",
)
LIVE_SESSION_DAYS = TableSpec(
    "live_session_daily",
    "sub_session_id STRING, session_id BIGINT, id_day DATE, session_days BIGINT, total_duration_min DOUBLE, "
    "total_energy_kwh DOUBLE",
    keys=("session_id", "id_day"),
    bucket_by="session_id",
)


def start_sessions_upsert(
    sessions: DataFrame, run: Run, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert session versions into the warehouse. Versions with no start time are dropped before deduplication."""

    def process_batch(batch: DataFrame, _: int) -> None:
        latest = latest_per_key(
            build_session_facts(batch), ["source_id"], NEWEST_WINS.newest_by
        )
        run.next().load(tables.SESSIONS, latest, NEWEST_WINS)

    return start_batches(sessions, process_batch, checkpoint, trigger)


def stream_sessions_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the sessions feed and return the resulting sessions table."""
    run = Run.from_folder(spark, folder)
    checkpoint = new_scratch_path(spark, "checkpoint")
    replay(
        [run.feeds.records(catalog.SESSIONS)],
        lambda stream: start_sessions_upsert(stream, run, checkpoint),
    )
    return run.stored(tables.SESSIONS).select(
        "id",
        "source_id",
        "start_date",
        "end_date",
        "last_update_date",
        "total_duration_min",
        "total_energy_kwh",
        "total_price",
        "status",
    )


def start_session_daily(
    sessions: DataFrame,
    get_readings: Callable[[DataFrame], DataFrame],
    warehouse: ParquetWarehouse,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    align: Alignment = "ordinal",
) -> StreamingQuery:
    """Replace a session's daily rows whenever a version of it arrives.

    `get_readings` returns the cleaned readings for the given sessions. Daily rows are computed from the latest
    stored version rather than the batch, so a retry after a failure between the two writes is idempotent.
    """
    versions = warehouse.table(SESSION_VERSIONS)
    daily_table = warehouse.table(LIVE_SESSION_DAYS)

    def process_batch(batch: DataFrame, _: int) -> None:
        versions.upsert(clean_sessions(get_latest_versions(batch)), NEWEST_WINS)
        session_ids = batch.selectExpr("id AS session_id").distinct()
        with cached(versions.owned_by(session_ids)) as current, short_lived_scratch():
            daily_table.replace(
                current, session_daily(current, get_readings(current), align)
            )

    return start_batches(sessions, process_batch, checkpoint, trigger)


def stream_session_daily(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the sessions feed and return the daily rows, excluding days removed by later corrections."""
    feeds = open_feeds(spark, source)
    warehouse = ParquetWarehouse(spark)
    checkpoint = new_scratch_path(spark, "checkpoint")
    # The daily split only needs closing readings, so materialize them once and reuse them across batches.
    closings = materialize(
        closing_readings(clean_readings(feeds.records(catalog.READINGS))),
        "closing-readings",
    )
    inputs = [feeds.records(catalog.SESSIONS)]
    get_readings = partial(readings_for, readings=closings)
    replay(
        inputs,
        lambda stream: start_session_daily(stream, get_readings, warehouse, checkpoint),
    )
    return warehouse.table(LIVE_SESSION_DAYS).read().select(*DAILY_COLUMNS)
