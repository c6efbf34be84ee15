"""Dry runs that return the rows the jobs would load, without writing to the warehouse.

Foreign keys are still source ids and statuses are still strings. Use these queries to inspect a new batch,
or to feed a sink that the library doesn't support.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.incremental import INITIAL_CUTOFF, lookback_cutoff
from wattshed.operators.lookups import key_semi_join
from wattshed.sources import catalog
from wattshed.sources.feeds import Source, open_feeds
from wattshed.transforms import accounts, inventory
from wattshed.transforms.authorizations import clean_authorizations
from wattshed.transforms.downtime import clean_downtime, deduplicate_outages
from wattshed.transforms.meters import clean_readings
from wattshed.transforms.sessions import (
    DAILY_COLUMNS,
    clean_sessions,
    session_daily,
    build_session_facts,
)


def _read_current_records(
    spark: SparkSession, source: Source, feed: catalog.Feed
) -> DataFrame:
    return open_feeds(spark, source).current(feed).drop("fetched_at")


def preview_partners(spark: SparkSession, source: Source) -> DataFrame:
    """Return partners with the warehouse's column names."""
    return accounts.clean_partners(
        _read_current_records(spark, source, catalog.PARTNERS)
    )


def preview_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return locations with their coordinates and localized name and address."""
    return inventory.clean_locations(
        _read_current_records(spark, source, catalog.LOCATIONS)
    )


def preview_chargers(spark: SparkSession, source: Source) -> DataFrame:
    """Return chargers that have sockets, with socket summary and coordinates, before names are made unique."""
    chargers = inventory.clean_chargers(
        _read_current_records(spark, source, catalog.CHARGE_POINTS)
    )
    enriched = inventory.join_socket_summary(
        chargers,
        inventory.clean_sockets(_read_current_records(spark, source, catalog.EVSES)),
    )
    return inventory.add_charger_coordinates(enriched, preview_locations(spark, source))


def preview_sockets(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sockets of known chargers with their composite key, before keys are made unique."""
    chargers = inventory.clean_chargers(
        _read_current_records(spark, source, catalog.CHARGE_POINTS)
    )
    return inventory.add_socket_keys(
        inventory.clean_sockets(_read_current_records(spark, source, catalog.EVSES)),
        chargers,
    )


def preview_users(spark: SparkSession, source: Source) -> DataFrame:
    """Return users with typed flags and sign-up time."""
    return accounts.clean_users(_read_current_records(spark, source, catalog.USERS))


def preview_user_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Return user groups (fleets and clubs)."""
    return accounts.clean_user_groups(
        _read_current_records(spark, source, catalog.USER_GROUPS)
    )


def preview_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Return all user-group pairs, including those that reference unknown groups."""
    return accounts.explode_memberships(
        _read_current_records(spark, source, catalog.USERS)
    )


def preview_authorizations(spark: SparkSession, source: Source) -> DataFrame:
    """Return flattened authorizations with normalized ids."""
    return clean_authorizations(
        _read_current_records(spark, source, catalog.AUTHORIZATIONS)
    )


def preview_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return sessions that have a start time, with energy, duration, prices and start hour."""
    return build_session_facts(_read_current_records(spark, source, catalog.SESSIONS))


def preview_session_days(spark: SparkSession, source: Source) -> DataFrame:
    """Return the daily rows of all current sessions, regardless of update time."""
    readings = clean_readings(open_feeds(spark, source).records(catalog.READINGS))
    return session_daily(
        clean_sessions(_read_current_records(spark, source, catalog.SESSIONS)), readings
    ).select(*DAILY_COLUMNS)


def preview_downtime(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated outages with their duration, including those on unknown sockets."""
    return deduplicate_outages(
        clean_downtime(_read_current_records(spark, source, catalog.DOWNTIME))
    )


def preview_touched_sockets(
    spark: SparkSession, source: Source, last_run_at: date = date(2024, 4, 1)
) -> DataFrame:
    """Return the sockets referenced by the sessions in the next incremental load.

    Assumes the previous load processed the rows fetched before `last_run_at`. Per-socket aggregates
    need refreshing only for these sockets.
    """
    feeds = open_feeds(spark, source)
    loaded_sessions = build_session_facts(
        feeds.fetched(before=last_run_at).changed(catalog.SESSIONS, INITIAL_CUTOFF)
    )
    cutoff = loaded_sessions.agg(lookback_cutoff(F.max("last_update_date"))).first()[0]
    sockets = inventory.clean_sockets(
        _read_current_records(spark, source, catalog.EVSES)
    )
    affected = key_semi_join(
        sockets,
        build_session_facts(feeds.changed(catalog.SESSIONS, cutoff)),
        "socket_id",
    )
    return affected.select("source_id", "charge_point_source_id", "type", "max_power")
