"""Queries that extract or transform a feed for downstream use, without loading it into the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.columns import scrub_text, union_batches
from wattshed.operators.lookups import lookup
from wattshed.operators.numbering import find_cut_points, number_rows_per_key
from wattshed.operators.selection import fetch, named_aggregates
from wattshed.sources import catalog
from wattshed.sources.feeds import Source, open_feeds
from wattshed.transforms.accounts import clean_users
from wattshed.transforms.inventory import clean_sockets, summarize_sockets
from wattshed.transforms.meters import (
    clean_readings,
    closing_readings,
    add_daily_deltas,
)
from wattshed.transforms.sessions import (
    clean_sessions,
    filter_multi_day_sessions,
    session_daily,
)


def warehouse_fetch_distinct(spark: SparkSession, source: Source) -> DataFrame:
    """Return distinct (socket, user, status) rows for finished or failed card sessions that extend no other session."""
    sessions = open_feeds(spark, source).records(catalog.SESSIONS)
    conditions = {
        "paymentType": "card",
        "status": ["finished", "failed"],
        "extendingSessionId": None,
    }
    distinct_rows = fetch(
        sessions, ["evseId", "userId", "status"], conditions, distinct=True
    )
    return distinct_rows.toDF("evse_id", "user_id", "status")


def warehouse_named_aggregates(
    spark: SparkSession,
    source: Source,
    payment_types: Sequence[str] = ("card", "barter"),
) -> DataFrame:
    """Compute control totals over all session rows per payment type, including types with no rows."""
    sessions = open_feeds(spark, source).records(catalog.SESSIONS)
    aggregations = {
        "id": "count",
        "energy": "sum",
        "amount": "avg",
        "status": "min",
        "fetched_at": "max",
    }
    return union_batches(
        named_aggregates(sessions, aggregations, {"paymentType": payment_type}).select(
            F.lit(payment_type).alias("payment_type"), "*"
        )
        for payment_type in payment_types
    )


def scrub_user_text(spark: SparkSession, source: Source) -> DataFrame:
    """Strip control characters from user names and statuses, and count the characters removed."""
    users = clean_users(open_feeds(spark, source).current(catalog.USERS))
    return scrub_text(
        users.select("source_id", "first_name", "last_name", "status"),
        count_as="removed_count",
    )


def socket_numbering(spark: SparkSession, source: Source) -> DataFrame:
    """Number each charger's sockets by id to get a label-independent key, and flag the highest-power socket."""
    feeds = open_feeds(spark, source)
    sockets = clean_sockets(feeds.current(catalog.EVSES))
    cut_points = find_cut_points(feeds.records(catalog.EVSES), "id")
    numbered = number_rows_per_key(
        sockets, "charge_point_source_id", "source_id", "socket_number", cut_points
    )
    summary = summarize_sockets(sockets).drop("type", "max_power")
    return lookup(numbered, summary, "charge_point_source_id").select(
        "source_id",
        F.col("charge_point_source_id").alias("charger_source_id"),
        F.col("socket_number").cast("int"),
        "no_socket",
        "max_power",
        (F.col("source_id") == F.col("strongest_socket")).alias("is_strongest"),
    )


def cross_day_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return closed sessions that start and stop on different dates, flagging those with meter readings."""
    feeds = open_feeds(spark, source)
    sessions = filter_multi_day_sessions(
        clean_sessions(feeds.current(catalog.SESSIONS))
    )
    metered_ids = feeds.ids(catalog.READINGS, "session_id").withColumn(
        "has_readings", F.lit(True)
    )
    return sessions.join(metered_ids, "session_id", "left").select(
        "session_id",
        F.col("start_date").cast("date").alias("start_day"),
        F.col("end_date").cast("date").alias("stop_day"),
        (F.dayofmonth("start_date") == F.dayofmonth("end_date")).alias(
            "same_day_of_month"
        ),
        F.col("has_readings").isNotNull().alias("has_readings"),
    )


def meter_daily_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Return each session's closing meter reading per date and the energy supplied since the previous one."""
    deltas = add_daily_deltas(
        closing_readings(
            clean_readings(open_feeds(spark, source).records(catalog.READINGS))
        )
    )
    return deltas.selectExpr(
        "session_id",
        "id_day",
        "day_no",
        "read_at AS closed_at",
        "kwh AS closing_kwh",
        "supplied_kwh",
    )


def session_daily_by_date(spark: SparkSession, source: Source) -> DataFrame:
    """Split sessions at midnight, attributing metered energy to the date it was measured."""
    feeds = open_feeds(spark, source)
    sessions = clean_sessions(feeds.current(catalog.SESSIONS))
    days = session_daily(
        sessions, clean_readings(feeds.records(catalog.READINGS)), align="date"
    )
    return days.select(
        "session_id",
        "id_day",
        "segment_start",
        "segment_end",
        "metered",
        F.col("total_energy_kwh").alias("energy_kwh"),
    )
