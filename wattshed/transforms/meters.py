"""Transforms that derive daily energy from cumulative meter readings.

Readings are by far the largest feed, and a single stuck session can cause heavy data skew. They are
therefore pre-aggregated to one row per session and day before any shuffle or join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.times import wall_clock
from wattshed.functions.values import finite_or_null


def clean_readings(readings: DataFrame, kwh_per_unit: float = 1.0) -> DataFrame:
    """Return ``session_id``, ``read_at`` (local time) and ``kwh``. Set `kwh_per_unit` to 0.001 for Wh meters."""
    return readings.select(
        F.col("id").alias("session_id"),
        wall_clock("timestamp").alias("read_at"),
        (finite_or_null("energy") * kwh_per_unit).alias("kwh"),
    )


def closing_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per session and date (``id_day``), even if its energy is null.

    Ties are broken by highest energy. Readings without a timestamp are ignored.
    """
    grouped = readings.groupBy(
        "session_id", F.col("read_at").cast("date").alias("id_day")
    )
    closing = grouped.agg(F.max(F.struct("read_at", "kwh")).alias("closing"))
    # Filter after aggregating to avoid parsing each timestamp twice.
    return closing.select("session_id", "id_day", "closing.*").where(
        F.col("read_at").isNotNull()
    )


def add_daily_deltas(closings: DataFrame) -> DataFrame:
    """Add ``day_no`` and ``supplied_kwh``, the closing reading minus the previous one (0 if missing or null).

    Dates without readings are not numbered, and a meter reset produces a negative delta.
    """
    window = Window.partitionBy("session_id").orderBy("id_day")
    previous_kwh = F.coalesce(F.lag("kwh").over(window), F.lit(0.0))
    return closings.withColumns(
        {
            "day_no": F.row_number().over(window),
            "supplied_kwh": F.col("kwh") - previous_kwh,
        }
    )
