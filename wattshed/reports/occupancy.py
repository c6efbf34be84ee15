"""Reports on socket and location occupancy, session activity and nearby alternative locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.times import DAY, MINUTE, from_micros, utc_date
from wattshed.functions.values import total
from wattshed.operators.graphs import find_roots
from wattshed.operators.intervals import count_active_intervals, join_single_interval
from wattshed.operators.lookups import lookup
from wattshed.operators.spatial import nearest_neighbours
from wattshed.operators.timelines import join_as_of
from wattshed.session import materialize
from wattshed.sources import catalog
from wattshed.sources.feeds import Source, open_feeds


def socket_daily_utilization(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of each UTC day that each known socket was occupied, counting overlaps once."""
    feeds = open_feeds(spark, source)
    daily_occupancy = (
        count_active_intervals(
            views.positive_duration_sessions(feeds).dropna(subset=["evse_id"]),
            ["evse_id"],
        )
        .groupBy("evse_id", "slot")
        .agg(
            F.sum("entered").alias("session_count"),
            F.sum(F.col("end") - F.col("start")).alias("occupied"),
        )
    )
    return daily_occupancy.join(feeds.ids(catalog.EVSES, "evse_id"), "evse_id").select(
        "evse_id",
        utc_date("slot").alias("id_day"),
        "session_count",
        (F.col("occupied") / MINUTE).alias("occupied_minutes"),
        (F.col("occupied") / DAY).alias("utilization"),
    )


def location_peak_concurrency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each location's peak concurrent sessions and total time at or above its socket capacity."""
    feeds = open_feeds(spark, source)
    sockets = views.sockets_with_location(feeds).select("evse_id", "location_id")
    concurrency_levels = (
        count_active_intervals(
            lookup(
                views.positive_duration_sessions(feeds), sockets, "evse_id", "inner"
            ),
            ["location_id"],
        )
        .groupBy("location_id", "active")
        .agg(
            F.min("start").alias("first_reached"),
            F.sum(F.col("end") - F.col("start")).alias("length"),
        )
    )
    socket_counts = sockets.groupBy("location_id").agg(
        F.count("*").alias("socket_count")
    )
    time_at_capacity = total(
        F.when(F.col("active") >= F.col("socket_count"), F.col("length"))
    )
    return (
        lookup(concurrency_levels, socket_counts, "location_id", "inner")
        .groupBy("location_id", "socket_count")
        .agg(
            F.max("active").alias("peak_sessions"),
            from_micros(F.max_by("first_reached", "active")).alias("peak_at"),
            (time_at_capacity / MINUTE).alias("full_minutes"),
        )
    )


def session_idle_time(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each session's idle time, from the first occurrence of its peak meter reading to its end."""
    feeds = open_feeds(spark, source)
    sessions = views.positive_duration_sessions(feeds).select(
        "session_id", "start", "end"
    )
    readings = join_single_interval(
        views.readings(feeds).dropna(subset=["kwh"]), sessions, "session_id", "at"
    )
    peak_expr = F.min(F.struct(-F.col("kwh"), "at", "kwh")).alias("peak")
    peak_readings = readings.groupBy("session_id", "start", "end").agg(peak_expr)
    return peak_readings.select(
        "session_id",
        F.col("peak.kwh").alias("peak_kwh"),
        from_micros("peak.at").alias("charged_at"),
        ((F.col("peak.at") - F.col("start")) / MINUTE).alias("charging_minutes"),
        ((F.col("end") - F.col("peak.at")) / MINUTE).alias("idle_minutes"),
    )


def charger_status_at_session_start(spark: SparkSession, source: Source) -> DataFrame:
    """Join each session to its charger's owner and status as of the session start."""
    feeds = open_feeds(spark, source)
    sessions = lookup(
        views.sessions(feeds).dropna(subset=["start"]), views.sockets(feeds), "evse_id"
    )
    charger_versions = views.charger_versions(feeds).drop("status")
    session_starts = materialize(
        sessions.select("session_id", "charger_id", "start"), "session-starts"
    )
    return join_as_of(
        session_starts, charger_versions, "charger_id", "start", "version_at"
    ).select(
        "session_id",
        F.col("charger_id").alias("charger_source_id"),
        from_micros("version_at").alias("version_at"),
        "partner_source_id",
        "status_connectivity",
        "status_hardware",
    )


def session_extension_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each session to the root of its extension chain and add the chain's totals.

    Sessions whose parent links lead into a cycle have a null root and null totals.
    """
    sessions = views.sessions(open_feeds(spark, source))
    nodes = materialize(
        sessions.selectExpr("session_id AS node", "parent_id AS parent", "energy_kwh"),
        "sessions",
    )
    edges = lookup(
        nodes.dropna(subset=["parent"]),
        nodes.selectExpr("node AS parent"),
        "parent",
        "inner",
    )
    with_roots = nodes.join(
        find_roots(edges).withColumn("is_linked", F.lit(True)), "node", "left"
    ).selectExpr(
        "node AS session_id",
        "IF(is_linked, root, node) AS root_session_id",
        "INT(IF(is_linked, depth, 0)) AS depth",
        "energy_kwh",
    )
    chain_totals = with_roots.groupBy("root_session_id").agg(
        F.count("*").alias("stay_sessions"),
        total("energy_kwh").alias("stay_energy_kwh"),
    )
    with_totals = lookup(with_roots.drop("energy_kwh"), chain_totals, "root_session_id")
    return with_totals.withColumn("in_loop", F.isnull("root_session_id"))


def nearest_alternative_locations(
    spark: SparkSession, source: Source, count: int = 3, within_m: int = 5000
) -> DataFrame:
    """Find the nearest neighbours of each location with valid coordinates, as alternatives during an outage."""
    locations = views.locations(open_feeds(spark, source)).selectExpr(
        "location_id AS id", "latitude", "longitude"
    )
    geolocated = locations.where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    return nearest_neighbours(geolocated, count, within_m).toDF(
        "location_id", "place", "alternative_id", "distance_m"
    )
