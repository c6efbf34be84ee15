"""Checks for faulty meter readings and discrepancies between metered and billed energy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.times import DAY, MINUTE, floor_to
from wattshed.sources import catalog
from wattshed.sources.feeds import Source, open_feeds
from wattshed.transforms.meters import clean_readings
from wattshed.transforms.sessions import (
    clean_sessions,
    filter_multi_day_sessions,
    session_daily,
)

_COUNT_COLUMNS = (
    "row_count",
    "unusable_count",
    "point_count",
    "conflict_count",
    "reset_count",
)


def session_energy_reconciliation(
    spark: SparkSession, source: Source, tolerance_wh: int = 100
) -> DataFrame:
    """Reconcile each closed session's billed energy with its last meter reading and assign a ``verdict``."""
    feeds = open_feeds(spark, source)
    last_reading = F.max(
        F.when(
            F.col("at").isNotNull() & F.col("kwh").isNotNull(), F.struct("at", "kwh")
        )
    )
    metered_totals = (
        views.readings(feeds)
        .groupBy("session_id")
        .agg(last_reading["kwh"].alias("metered_kwh"))
    )
    billed_totals = (
        views.sessions(feeds)
        .dropna(subset=["end"])
        .selectExpr("session_id", "energy_kwh AS billed_kwh")
    )
    billed_kwh = F.col("billed_kwh")
    metered_kwh = F.col("metered_kwh")
    verdict = (
        F.when(metered_kwh.isNull(), "no_readings")
        .when(billed_kwh.isNull(), "no_total")
        .when(F.round(F.abs(billed_kwh - metered_kwh) * 1000) <= tolerance_wh, "match")
        .when(billed_kwh > metered_kwh, "overbilled")
        .otherwise("underbilled")
    )
    return billed_totals.join(metered_totals, "session_id", "left").withColumn(
        "verdict", verdict
    )


def daily_split_discrepancies(
    spark: SparkSession, source: Source, tolerance_wh: int = 100
) -> DataFrame:
    """Return sessions whose daily rows don't sum to the billed energy in the sessions table.

    The ``cause`` is ``unit_mismatch`` if the meter appears to report Wh, ``meter_reset`` if a day's metered
    energy is negative, ``partly_metered`` if a day has no reading, and ``meter_disagrees`` otherwise.
    """
    feeds = open_feeds(spark, source)
    sessions = filter_multi_day_sessions(
        clean_sessions(feeds.current(catalog.SESSIONS))
    )
    billed_sessions = sessions.withColumn("billed_kwh", F.col("total_energy_kwh"))
    split_kwh = F.sum("total_energy_kwh")
    billed_kwh = F.col("billed_kwh")
    cause = (
        F.when((billed_kwh > 0) & (split_kwh > 100 * billed_kwh), "unit_mismatch")
        .when(
            F.bool_or(F.col("metered") & (F.col("total_energy_kwh") < 0)), "meter_reset"
        )
        .when(~F.bool_and("metered"), "partly_metered")
        .otherwise("meter_disagrees")
    )
    return (
        session_daily(billed_sessions, clean_readings(feeds.records(catalog.READINGS)))
        .groupBy("session_id", "session_days", "billed_kwh")
        .agg(split_kwh.alias("split_kwh"), cause.alias("cause"))
        .where(F.round(F.abs(F.col("split_kwh") - billed_kwh) * 1000) > tolerance_wh)
    )


def _merge_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive time series segments per key, accounting for the gaps and resets between them."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    is_reset = F.col("first_kwh") < F.lag("last_kwh").over(window)
    with_boundary_stats = segments.withColumns(
        {
            "reset_count": F.col("reset_count") + F.when(is_reset, 1).otherwise(0),
            "longest_gap": F.greatest(
                "longest_gap", F.col("first_at") - F.lag("last_at").over(window)
            ),
        }
    )
    return with_boundary_stats.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("longest_gap").alias("longest_gap"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.min_by("first_kwh", "first_at").alias("first_kwh"),
        F.max_by("last_kwh", "last_at").alias("last_kwh"),
    )


def meter_faults(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each session's unusable readings, conflicting values, counter resets and longest gap.

    Aggregates by timestamp, then day, then session to limit skew, so no single task processes
    all the readings from a stuck meter.
    """
    reading_time = F.when(F.col("kwh").isNotNull(), F.col("at")).alias("at")
    readings_by_time = (
        views.readings(open_feeds(spark, source))
        .groupBy("session_id", reading_time)
        .agg(
            F.count("*").alias("row_count"),
            F.min("kwh").alias("lowest"),
            F.max("kwh").alias("kwh"),
        )
    )
    points = readings_by_time.withColumn("day", floor_to("at", DAY)).selectExpr(
        "session_id",
        "day",
        "row_count",
        "IF(at IS NULL, row_count, 0) AS unusable_count",
        "INT(at IS NOT NULL) AS point_count",
        "INT(at IS NOT NULL AND lowest < kwh) AS conflict_count",
        "0 AS reset_count",
        "BIGINT(NULL) AS longest_gap",
        "at AS first_at",
        "at AS last_at",
        "kwh AS first_kwh",
        "kwh AS last_kwh",
    )
    session_stats = _merge_segments(
        _merge_segments(points, ["session_id", "day"]), ["session_id"]
    )
    return session_stats.select(
        "session_id",
        *_COUNT_COLUMNS,
        (F.col("longest_gap") / MINUTE).alias("longest_gap_minutes"),
    )
