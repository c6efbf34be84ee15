"""Launch a streaming job by name to process files arriving in an inbox directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattshed.plans.run import Run
from wattshed.sources.catalog import AUTHORIZATIONS, DOWNTIME, READINGS, SESSIONS, Feed
from wattshed.sources.landing import read_landed_stream
from wattshed.streaming import authorizations, meters, outages, pages, sessions
from wattshed.streaming.runner import AVAILABLE_NOW, Trigger, read_feed_stream
from wattshed.warehouse.parquet import ParquetWarehouse
from wattshed.warehouse.takeover import migrate_warehouse

STREAM_NAMES = (
    "sessions",
    "session-days",
    "authorizations",
    "session-matches",
    "meter-days",
    "power-windows",
    "open-outages",
    "pages",
)


def start_stream(
    name: str, inbox: str, run: Run, checkpoint: str, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Start one of `STREAM_NAMES`, writing to the run's warehouse and using the run's feeds as static tables.

    `inbox` has one subfolder of Parquet files per feed name; for ``pages`` it is a landing folder.
    """

    def read_stream(feed: Feed) -> DataFrame:
        return read_feed_stream(run.spark, f"{inbox}/{feed.name}", feed)

    warehouse = run.warehouse
    query_args = (checkpoint, trigger)
    if name != "sessions" and not isinstance(warehouse, ParquetWarehouse):
        raise ValueError(f"the {name} stream needs a Parquet warehouse")
    match name:
        case "sessions":
            migrate_warehouse(warehouse)
            return [
                sessions.start_sessions_upsert(read_stream(SESSIONS), run, *query_args)
            ]
        case "session-days":
            return [
                sessions.start_session_daily(
                    read_stream(SESSIONS),
                    run.readings_for,
                    warehouse,
                    *query_args,
                    run.align,
                )
            ]
        case "authorizations":
            table = warehouse.table(authorizations.LIVE_AUTHORIZATIONS)
            valid_ids = authorizations.known_ids(run.feeds)
            return [
                authorizations.start_authorizations_upsert(
                    read_stream(AUTHORIZATIONS), valid_ids, table, *query_args
                )
            ]
        case "session-matches":
            streams = read_stream(AUTHORIZATIONS), read_stream(SESSIONS)
            return [
                authorizations.start_session_match(*streams, warehouse, *query_args)
            ]
        case "meter-days":
            return [
                meters.start_meter_daily_energy(
                    read_stream(READINGS), warehouse, *query_args, run.kwh_per_unit
                )
            ]
        case "power-windows":
            return [
                meters.start_meter_windows(
                    read_stream(READINGS), warehouse, *query_args
                )
            ]
        case "open-outages":
            return [
                outages.start_open_outages(
                    read_stream(DOWNTIME), warehouse, *query_args
                )
            ]
        case "pages":
            return pages.start_page_ingest(
                read_landed_stream(run.spark, inbox),
                f"{warehouse.folder}/raw",
                *query_args,
            )
    raise ValueError(f"unknown stream {name!r}; the streams are {list(STREAM_NAMES)}")
