"""Energy delivery reports by location, country, charger and time period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.times import DAY, HOUR, from_micros, month_start
from wattshed.functions.values import total
from wattshed.operators.incremental import INITIAL_CUTOFF
from wattshed.operators.intervals import split_periods
from wattshed.operators.lookups import lookup
from wattshed.operators.versions import top_per_key
from wattshed.sources import catalog
from wattshed.sources.feeds import Source, open_feeds
from wattshed.transforms.meters import clean_readings
from wattshed.transforms.sessions import clean_sessions, session_daily


def location_daily_energy(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate the warehouse's daily session rows by location and add a 7-day rolling energy total."""
    feeds = open_feeds(spark, source)
    sessions = clean_sessions(feeds.changed(catalog.SESSIONS, INITIAL_CUTOFF))
    socket_locations = views.sockets_with_location(feeds).selectExpr(
        "evse_id AS socket_id", "location_id"
    )
    daily_sessions = session_daily(
        sessions, clean_readings(feeds.records(catalog.READINGS))
    )
    socket_totals = daily_sessions.groupBy("socket_id", "id_day").agg(
        F.count("*").alias("session_count"),
        total("total_duration_min").alias("duration_min"),
        total("total_energy_kwh").alias("energy_kwh"),
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("session_count", "duration_min", "energy_kwh")
    )
    totals = (
        lookup(socket_totals, socket_locations, "socket_id", "inner")
        .groupBy("location_id", "id_day")
        .agg(*sums)
    )
    window_7d = (
        Window.partitionBy("location_id")
        .orderBy(F.unix_date("id_day"))
        .rangeBetween(-6, 0)
    )
    return totals.withColumn("energy_kwh_7d", F.sum("energy_kwh").over(window_7d))


def energy_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up session count, distinct users and energy by country, current type and month.

    ``depth`` is the number of columns a row is grouped by; rolled-up columns are set to ``all``.
    """
    feeds = open_feeds(spark, source)
    dims = ["country", "current_type", "start_month"]
    sessions = (
        lookup(
            views.sessions(feeds).dropna(subset=["start_clock"]),
            views.socket_countries(feeds),
            "evse_id",
        )
        .fillna("unknown", ["country", "current_type"])
        .withColumn("start_month", month_start("start_clock"))
    )
    # Pre-aggregate by user to shrink the input to the rollup, which expands each row into four.
    per_user = sessions.groupBy(*dims, "user_id").agg(
        F.count("*").alias("sessions"), F.sum("energy_kwh").alias("kwh")
    )
    rollup = per_user.rollup(*dims).agg(
        (len(dims) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("sessions").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
        total("kwh").alias("energy_kwh"),
    )
    labelled = rollup.withColumn(
        "start_month", F.date_format("start_month", "yyyy-MM")
    ).fillna("all", dims)
    return labelled.select("depth", *dims, "session_count", "user_count", "energy_kwh")


def hourly_load_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Compute electricity demand per country and UTC hour, prorating each session's energy over its duration."""
    feeds = open_feeds(spark, source)
    sessions = views.positive_duration_sessions(feeds).where(F.col("energy_kwh") >= 0)
    duration = F.col("end") - F.col("start")
    rates = lookup(sessions, views.socket_countries(feeds), "evse_id").withColumn(
        "rate", F.col("energy_kwh") / duration
    )
    # Pre-aggregate so that sessions spanning the same full day become one row before the hourly split.
    daily_segments = (
        split_periods(rates.fillna("unknown", ["country"]), DAY)
        .groupBy("country", "start", "end")
        .agg(F.count("*").alias("sessions"), F.sum("rate").alias("rate"))
    )
    hourly_totals = (
        split_periods(daily_segments, HOUR)
        .groupBy("country", "slot")
        .agg(
            F.sum("sessions").alias("session_count"),
            F.sum(F.col("rate") * duration).alias("energy_kwh"),
        )
    )
    return hourly_totals.select(
        "country",
        from_micros("slot").alias("hour_start"),
        "session_count",
        "energy_kwh",
    )


def top_chargers_by_country(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top `count` chargers by energy delivered per country and month, with their share of the total."""
    feeds = open_feeds(spark, source)
    group_cols = ["country", "month_start"]
    socket_totals = (
        views.sessions(feeds)
        .where(F.col("start_clock").isNotNull() & (F.col("energy_wh") > 0))
        .groupBy("evse_id", month_start("start_clock").alias("month_start"))
        .agg(F.sum("energy_wh").alias("wh"))
    )
    charger_totals = (
        socket_totals.join(
            views.sockets_with_location(feeds).dropna(subset=["country"]), "evse_id"
        )
        .groupBy(*group_cols, "charger_id", "charger_name")
        .agg(F.sum("wh").alias("wh"))
    )
    country_totals = charger_totals.groupBy(*group_cols).agg(
        F.sum("wh").alias("market_wh")
    )
    top_chargers = top_per_key(
        charger_totals, group_cols, [F.round("wh").desc(), "charger_id"], count
    )
    return top_chargers.join(country_totals, group_cols).selectExpr(
        *group_cols,
        "place",
        "charger_id AS charger_source_id",
        "charger_name",
        "wh / 1000 AS energy_kwh",
        "wh / market_wh AS energy_share",
    )
