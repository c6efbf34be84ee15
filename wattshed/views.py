"""Typed views over the latest feed records, shared by reports, checks and models.

All ids are source ids, and unset foreign keys are null. ``start`` and ``end`` are epoch microseconds,
as the interval operators expect. Column pruning ensures that unused columns are never read.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.text import null_if_empty
from wattshed.functions.times import epoch_micros, parse_epoch_micros, wall_clock
from wattshed.functions.values import (
    decimal_number,
    finite_or_null,
    null_if_zero,
    to_kilo,
)
from wattshed.operators.lookups import lookup
from wattshed.operators.versions import latest_per_key
from wattshed.sources import catalog
from wattshed.sources.feeds import Feeds
from wattshed.transforms.downtime import OUTAGE_TYPE

# Default as-of date for reports, used as the end time of open outages.
REPORT_TIME = date(2024, 5, 1)

# Maps each charger status column to its source field.
CHARGER_STATUS_FIELDS = {
    "status": "status",
    "status_connectivity": "networkStatus",
    "status_hardware": "hardwareStatus",
}


def sessions(feeds: Feeds) -> DataFrame:
    """Return sessions. ``start_clock`` and ``end_clock`` are local times; ``net_amount`` excludes tax."""
    return feeds.current(
        catalog.SESSIONS,
        F.col("id").alias("session_id"),
        null_if_zero("evseId").alias("evse_id"),
        null_if_zero("userId").alias("user_id"),
        null_if_zero("authorizationId").alias("authorization_id"),
        null_if_zero("extendingSessionId").alias("parent_id"),
        parse_epoch_micros("startedAt").alias("start"),
        parse_epoch_micros("stoppedAt").alias("end"),
        wall_clock("startedAt").alias("start_clock"),
        wall_clock("stoppedAt").alias("end_clock"),
        finite_or_null("energy").alias("energy_wh"),
        to_kilo("energy").alias("energy_kwh"),
        finite_or_null("amount").alias("amount"),
        finite_or_null("totalAmount.withoutTax").alias("net_amount"),
    )


def positive_duration_sessions(feeds: Feeds) -> DataFrame:
    """Return sessions whose end time is after their start time."""
    return sessions(feeds).where(F.col("end") > F.col("start"))


def readings(feeds: Feeds) -> DataFrame:
    """Return all meter readings, with the timestamp in epoch microseconds as ``at``."""
    return feeds.records(catalog.READINGS).select(
        F.col("id").alias("session_id"),
        parse_epoch_micros("timestamp").alias("at"),
        finite_or_null("energy").alias("kwh"),
        finite_or_null("power").alias("power_kw"),
    )


def authorizations(feeds: Feeds) -> DataFrame:
    """Return authorizations with the raw ``card`` and uppercased ``card_id``. ``refusal`` is null if granted."""
    return feeds.current(
        catalog.AUTHORIZATIONS,
        F.col("id").alias("authorization_id"),
        null_if_zero("userId").alias("user_id"),
        parse_epoch_micros("createdAt").alias("at"),
        null_if_empty("idTagUid").alias("card"),
        F.upper(null_if_empty("idTagUid")).alias("card_id"),
        F.lower(null_if_empty("rejectionReason")).alias("refusal"),
        F.lower("source").alias("channel"),
        F.col("roaming.platformId").alias("platform_id"),
    )


def outage_records(feeds: Feeds) -> DataFrame:
    """Return outage periods that have a socket id, as reported. ``start`` and ``end`` may be null."""
    periods = feeds.current(
        catalog.DOWNTIME,
        F.col("id").alias("downtime_id"),
        null_if_zero("evseId").alias("evse_id"),
        "type",
        parse_epoch_micros("startedAt").alias("start"),
        parse_epoch_micros("endedAt").alias("end"),
    )
    return periods.where(
        (F.col("type") == OUTAGE_TYPE) & F.col("evse_id").isNotNull()
    ).drop("type")


def outages(feeds: Feeds, as_of: date = REPORT_TIME) -> DataFrame:
    """Return outages with a positive duration. Open outages are flagged ``is_open`` and end at `as_of`."""
    bounded = outage_records(feeds).withColumns(
        {
            "is_open": F.col("end").isNull(),
            "end": F.coalesce("end", F.lit(epoch_micros(as_of))),
        }
    )
    return bounded.where(F.col("end") > F.col("start"))


def sockets(feeds: Feeds) -> DataFrame:
    """Return sockets. ``charger_id`` may reference a missing charger; ``max_power_w`` is null if non-numeric."""
    return feeds.current(
        catalog.EVSES,
        F.col("id").alias("evse_id"),
        F.col("charge_point_id").alias("charger_id"),
        F.upper("currentType").alias("current_type"),
        finite_or_null(decimal_number("powerOptions.maxPower")).alias("max_power_w"),
    )


def chargers(feeds: Feeds) -> DataFrame:
    """Return chargers. ``location_id`` and ``partner_id`` may reference missing records."""
    return feeds.current(
        catalog.CHARGE_POINTS,
        F.col("id").alias("charger_id"),
        F.col("name").alias("charger_name"),
        null_if_zero("locationId").alias("location_id"),
        null_if_zero("partner.id").alias("partner_id"),
    )


def charger_versions(feeds: Feeds) -> DataFrame:
    """Return one row per charger and update time (``version_at``), with its partner and lowercased statuses."""
    versions = feeds.records(catalog.CHARGE_POINTS).select(
        F.col("id").alias("charger_id"),
        parse_epoch_micros("lastUpdatedAt").alias("version_at"),
        "fetched_at",
        F.col("partner.id").alias("partner_source_id"),
        *(F.lower(field).alias(name) for name, field in CHARGER_STATUS_FIELDS.items()),
    )
    valid_versions = versions.dropna(subset=["version_at"])
    return latest_per_key(
        valid_versions, ["charger_id", "version_at"], ["fetched_at"]
    ).drop("fetched_at")


def locations(feeds: Feeds) -> DataFrame:
    """Return locations with their raw coordinates, which may be null or invalid."""
    return feeds.current(
        catalog.LOCATIONS,
        F.col("id").alias("location_id"),
        "country",
        "geoposition.latitude",
        "geoposition.longitude",
    )


def sockets_with_charger(feeds: Feeds) -> DataFrame:
    """Join sockets to their charger, dropping unmatched sockets."""
    return lookup(sockets(feeds), chargers(feeds), "charger_id", "inner")


def sockets_with_location(feeds: Feeds) -> DataFrame:
    """Join sockets to their charger and location, dropping unmatched sockets."""
    return lookup(sockets_with_charger(feeds), locations(feeds), "location_id", "inner")


def socket_countries(feeds: Feeds) -> DataFrame:
    """Return every socket's ``current_type`` and ``country`` (null if no charger or location matches)."""
    countries = lookup(
        chargers(feeds), locations(feeds), "location_id", "inner"
    ).select("charger_id", "country")
    return lookup(sockets(feeds), countries, "charger_id").select(
        "evse_id", "current_type", "country"
    )
