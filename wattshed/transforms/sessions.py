"""Transforms that clean charging sessions and split them by calendar day."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.text import sub_session_key
from wattshed.functions.times import MINUTE, duration, hour_label, instant, wall_clock
from wattshed.functions.values import finite_or_null, nested_field, to_kilo
from wattshed.operators.columns import reshape
from wattshed.operators.incremental import build_id_range_filter
from wattshed.operators.intervals import split_by_day
from wattshed.transforms.meters import closing_readings, add_daily_deltas

Alignment = Literal["ordinal", "date"]

DAILY_COLUMNS = [
    "sub_session_id",
    "session_id",
    "id_day",
    "session_days",
    "total_duration_min",
    "total_energy_kwh",
]


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Map sessions to the warehouse column names and units.

    Start and end are local timestamps because day boundaries follow the site's local time. Duration is
    computed in UTC, so it stays correct across daylight saving time (DST) transitions.
    """
    renames = {
        "id": "source_id",
        "evseId": "socket_id",
        "authorizationId": "authorization_id",
        "userId": "user_id",
    }
    derived = sessions.withColumns(
        {
            "session_id": F.col("id"),
            "start_date": wall_clock("startedAt"),
            "end_date": wall_clock("stoppedAt"),
            "start_hour": hour_label(wall_clock("startedAt")),
            "last_update_date": instant("lastUpdatedAt"),
            "total_duration_min": duration("startedAt", "stoppedAt", MINUTE),
            "total_energy_kwh": to_kilo("energy"),
            "total_price": finite_or_null("amount"),
            "total_price_without_taxes": finite_or_null(
                nested_field("totalAmount", "withoutTax")
            ),
        }
    )
    raw_columns = [
        "startedAt",
        "stoppedAt",
        "lastUpdatedAt",
        "energy",
        "amount",
        "totalAmount",
    ]
    return reshape(
        derived, renames, drop=[*raw_columns, "extendingSessionId", "paymentType"]
    )


def build_session_facts(sessions: DataFrame) -> DataFrame:
    """Clean sessions for loading, dropping those without a start time."""
    return clean_sessions(sessions).dropna(subset=["start_date"])


def filter_multi_day_sessions(
    sessions: DataFrame, by: Literal["date", "day_of_month"] = "date"
) -> DataFrame:
    """Return completed sessions that start and end on different days. Only these need meter readings.

    ``day_of_month`` ignores the month and year, so it misses a session from 15 January to 15 February.
    """
    to_day = {
        "date": lambda name: F.col(name).cast("date"),
        "day_of_month": F.dayofmonth,
    }[by]
    return sessions.where(to_day("start_date") != to_day("end_date"))


def readings_for(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    """Filter cleaned readings to the id ranges of the multi-day sessions.

    Session ids increase over time, so in an incremental load this predicate lets the scan skip
    historical files. It is only an optimization and never changes the daily rows.
    """
    return readings.where(
        build_id_range_filter(filter_multi_day_sessions(sessions), "session_id")
    )


def _align_readings_by_ordinal(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    # With few sessions Spark pushes this semi join down to the scan; with many, only closing readings are shuffled.
    closings = closing_readings(readings).join(
        filter_multi_day_sessions(sessions), "session_id", "left_semi"
    )
    deltas = add_daily_deltas(closings).select("session_id", "day_no", "supplied_kwh")
    daily = split_by_day(sessions, "start_date", "end_date").join(
        deltas, ["session_id", "day_no"], "left"
    )
    return daily.withColumn("metered", F.col("supplied_kwh").isNotNull())


def _align_readings_by_date(sessions: DataFrame, readings: DataFrame) -> DataFrame:
    closings = closing_readings(readings.dropna(subset=["kwh"]))
    ranges = filter_multi_day_sessions(sessions).select(
        "session_id", "start_date", "end_date"
    )
    in_range = F.col("id_day").between(
        F.col("start_date").cast("date"), F.col("end_date").cast("date")
    )
    # At most one entry per date, so the map size is bounded by the number of days in the session.
    kwh_by_date = F.map_from_entries(
        F.collect_list(F.struct("id_day", "supplied_kwh"))
    ).alias("_by_date")
    deltas = (
        add_daily_deltas(closings.join(ranges, "session_id").where(in_range))
        .groupBy("session_id")
        .agg(kwh_by_date)
    )
    daily = split_by_day(
        sessions.join(deltas, "session_id", "left"), "start_date", "end_date"
    )
    supplied_kwh = F.coalesce(F.try_element_at("_by_date", "id_day"), F.lit(0.0))
    return daily.withColumns(
        {"metered": F.col("_by_date").isNotNull(), "supplied_kwh": supplied_kwh}
    ).drop("_by_date")


def session_daily(
    sessions: DataFrame, readings: DataFrame, align: Alignment = "ordinal"
) -> DataFrame:
    """Split cleaned sessions at midnight and compute each day's duration in minutes and energy.

    Multi-day sessions derive their daily energy from the cleaned meter `readings`. Where meter data
    is missing, and for single-day sessions, the billed total is allocated to the first day.

    align: ``ordinal`` matches the session's nth day to its nth day *with readings*, so a gap in the
        readings shifts later energy to earlier days; this is what the warehouse stores. ``date``
        allocates energy to the date it was measured and fills days without readings with 0.
    """
    daily = {"ordinal": _align_readings_by_ordinal, "date": _align_readings_by_date}[
        align
    ](sessions, readings)
    energy = (
        F.when(F.col("metered"), F.col("supplied_kwh"))
        .when(F.col("day_no") == 1, F.col("total_energy_kwh"))
        .otherwise(0.0)
    )
    return daily.withColumns(
        {
            "sub_session_id": sub_session_key("session_id", "day_no"),
            "session_days": F.col("day_count").cast("bigint"),
            "total_duration_min": F.col("segment_minutes"),
            "total_energy_kwh": energy,
        }
    ).drop("day_count", "segment_minutes", "supplied_kwh")
