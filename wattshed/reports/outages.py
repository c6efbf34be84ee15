"""Incident, daily downtime and availability reports. Open outages are treated as ending at `open_until`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.times import DAY, MINUTE, SECOND, from_micros, month_start
from wattshed.operators.intervals import (
    count_active_intervals,
    join_containing_intervals,
    merge_intervals,
    split_by_day,
    split_periods,
)
from wattshed.operators.lookups import lookup
from wattshed.operators.timelines import with_previous
from wattshed.operators.versions import first_per_key, group_size
from wattshed.sources import catalog
from wattshed.sources.feeds import Source, open_feeds
from wattshed.views import REPORT_TIME


def _with_outage_times(intervals: DataFrame) -> DataFrame:
    return intervals.withColumns(
        {
            "started_at": from_micros("start"),
            "ended_at": from_micros("end"),
            "down_minutes": (F.col("end") - F.col("start")) / MINUTE,
        }
    )


def merged_outages(
    spark: SparkSession, source: Source, open_until: date = REPORT_TIME
) -> DataFrame:
    """Merge each socket's duplicate, overlapping and adjacent outages into incidents."""
    outages = views.outages(open_feeds(spark, source), open_until)
    with_counts = outages.withColumns(
        {"outage_count": F.lit(1), "open_count": F.col("is_open").cast("int")}
    )
    incidents = merge_intervals(
        with_counts, ["evse_id"], sums=["outage_count", "open_count"]
    )
    return _with_outage_times(
        with_previous(incidents, ["evse_id"], "start", ["end"])
    ).select(
        "evse_id",
        "started_at",
        "ended_at",
        "down_minutes",
        "outage_count",
        (F.col("open_count") > 0).alias("is_open"),
        ((F.col("start") - F.col("previous.end")) / MINUTE).alias(
            "minutes_since_previous"
        ),
    )


def downtime_daily_minutes(
    spark: SparkSession, source: Source, open_until: date = REPORT_TIME
) -> DataFrame:
    """Split outages of known sockets at UTC midnight, deduplicating identical intervals but keeping other overlaps."""
    feeds = open_feeds(spark, source)
    deduplicated = first_per_key(
        views.outages(feeds, open_until), ["evse_id", "start", "end"], ["downtime_id"]
    )
    matched_outages = lookup(
        deduplicated, feeds.ids(catalog.EVSES, "evse_id"), "evse_id", "inner"
    )
    return split_by_day(
        _with_outage_times(matched_outages), "started_at", "ended_at"
    ).selectExpr(
        "downtime_id", "id_day", "day_no", "evse_id", "segment_minutes AS down_minutes"
    )


def socket_monthly_availability(
    spark: SparkSession,
    source: Source,
    first_month: date = date(2023, 12, 1),
    last_month: date = date(2024, 4, 1),
    open_until: date = REPORT_TIME,
) -> DataFrame:
    """Compute uptime per socket and UTC month, with the count and mean duration of incidents starting that month."""
    feeds = open_feeds(spark, source)
    duration = F.col("end") - F.col("start")
    incidents = merge_intervals(views.outages(feeds, open_until), ["evse_id"])
    daily_segments = split_periods(
        incidents.withColumns({"began": F.col("start"), "whole": duration / MINUTE}),
        DAY,
    )
    repair_time = F.when(F.col("start") == F.col("began"), F.col("whole"))
    monthly_downtime = daily_segments.groupBy(
        "evse_id", month_start(from_micros("slot")).alias("month_start")
    ).agg(
        F.sum(duration).alias("down"),
        F.count(repair_time).alias("incident_count"),
        F.avg(repair_time).alias("mean_repair_minutes"),
    )
    months = F.sequence(
        month_start(F.lit(first_month)), F.lit(last_month), F.expr("INTERVAL 1 MONTH")
    )
    socket_months = feeds.ids(catalog.EVSES, "evse_id").withColumn(
        "month_start", F.explode(months)
    )
    month_duration = F.dayofmonth(F.last_day("month_start")) * DAY
    return (
        socket_months.join(monthly_downtime, ["evse_id", "month_start"], "left")
        .fillna(0, ["down", "incident_count"])
        .select(
            "evse_id",
            "month_start",
            (F.col("down") / MINUTE).alias("down_minutes"),
            (1 - F.col("down") / month_duration).alias("availability"),
            "incident_count",
            "mean_repair_minutes",
        )
    )


def charger_full_outages(
    spark: SparkSession, source: Source, open_until: date = REPORT_TIME
) -> DataFrame:
    """Return the contiguous intervals during which all of a charger's sockets were down."""
    feeds = open_feeds(spark, source)
    group_cols = ["charger_id", "socket_count"]
    sockets = group_size(
        views.sockets_with_charger(feeds).select("evse_id", "charger_id"),
        ["charger_id"],
        "socket_count",
    )
    # Each socket's intervals are disjoint, so a charger's active interval count is its number of sockets down.
    socket_downtime = count_active_intervals(
        views.outages(feeds, open_until), ["evse_id"]
    ).select("evse_id", "start", "end")
    charger_segments = count_active_intervals(
        lookup(socket_downtime, sockets, "evse_id", "inner"), group_cols
    )
    full_outages = merge_intervals(
        charger_segments.where(F.col("active") == F.col("socket_count")), group_cols
    )
    return _with_outage_times(full_outages).selectExpr(
        "charger_id AS charger_source_id",
        "started_at",
        "ended_at",
        "down_minutes",
        "socket_count",
    )


def sessions_during_downtime(
    spark: SparkSession, source: Source, open_until: date = REPORT_TIME
) -> DataFrame:
    """Join sessions to overlapping outages on the same socket.

    An outage that starts during a session indicates an interruption. A session that starts during
    an outage (``began_while_down``) suggests that the outage was reported incorrectly.
    """
    feeds = open_feeds(spark, source)
    sessions = (
        views.positive_duration_sessions(feeds)
        .dropna(subset=["evse_id"])
        .select("session_id", "evse_id", "start", "end")
    )
    outages = views.outages(feeds, open_until).select(
        "downtime_id", "evse_id", "start", "end"
    )

    def range_join_on_start(later: DataFrame, earlier: DataFrame) -> DataFrame:
        renamed = later.withColumnsRenamed({"start": "later_start", "end": "later_end"})
        return join_containing_intervals(renamed, earlier, ["evse_id"], "later_start")

    started_during_outage = range_join_on_start(sessions, outages).withColumn(
        "began_while_down", F.lit(True)
    )
    interrupted = range_join_on_start(outages, sessions).where(
        F.col("later_start") > F.col("start")
    )
    overlap_seconds = (F.least("end", "later_end") - F.col("later_start")) / SECOND
    return started_during_outage.unionByName(
        interrupted.withColumn("began_while_down", F.lit(False))
    ).select(
        "session_id",
        "downtime_id",
        "evse_id",
        overlap_seconds.alias("overlap_seconds"),
        "began_while_down",
    )
