"""Validation rules and overlap detection for charging sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.times import SECOND, from_micros, parse_epoch_micros
from wattshed.functions.values import finite_or_null
from wattshed.operators.intervals import join_containing_intervals
from wattshed.operators.lookups import lookup
from wattshed.session import new_scratch_path
from wattshed.sources import catalog
from wattshed.sources.feeds import Source, open_feeds


def check_sessions(sessions: DataFrame, sockets: DataFrame) -> DataFrame:
    """Validate session records using the sockets view, listing any violations in a ``broken_rules`` column."""
    known_sockets = sockets.where(F.col("evse_id") != 0).selectExpr(
        "evse_id AS evseId", "max_power_w", "true AS is_known"
    )
    parsed = sessions.withColumns(
        {
            "start": parse_epoch_micros("startedAt"),
            "end": parse_epoch_micros("stoppedAt"),
        }
    )
    duration_seconds = (F.col("end") - F.col("start")) / SECOND
    energy = finite_or_null("energy")
    amount = finite_or_null("amount")
    max_power = F.col("max_power_w")
    rules = {
        "no_start": F.col("start").isNull(),
        "stop_before_start": duration_seconds < 0,
        "bad_energy": energy.isNull() | (energy < 0),
        "bad_amount": amount.isNull() | (amount < 0),
        "unknown_socket": F.col("is_known").isNull(),
        "impossible_energy": (duration_seconds > 0)
        & (max_power > 0)
        & (energy * 3600 > max_power * duration_seconds),
    }
    violations = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in rules.items()))
    )
    return lookup(parsed, known_sockets, "evseId").select(
        *sessions.columns, violations.alias("broken_rules")
    )


def session_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Partition sessions into ``verdict=clean`` and ``verdict=quarantine``, and return their rule violations.

    Both partitions are saved to a new folder in a single write, so each session is in exactly one of them.
    """
    feeds = open_feeds(spark, source)
    output = output or new_scratch_path(spark, "validated-sessions")
    verdict = F.when(F.size("broken_rules") > 0, "quarantine").otherwise("clean")
    validated = check_sessions(
        feeds.current(catalog.SESSIONS), views.sockets(feeds)
    ).withColumn("verdict", verdict)
    validated.write.partitionBy("verdict").parquet(output)
    quarantined = (
        spark.read.schema(validated.schema)
        .parquet(output)
        .where(F.col("verdict") == "quarantine")
    )
    return quarantined.select(
        F.col("id").alias("session_id"), F.explode("broken_rules").alias("rule_name")
    )


def overlapping_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of sessions that overlap on the same socket, with the lower id first."""
    sessions = views.positive_duration_sessions(open_feeds(spark, source)).dropna(
        subset=["evse_id"]
    )
    intervals = sessions.select("evse_id", "session_id", "start", "end")
    later_intervals = intervals.toDF("evse_id", "later_id", "later_start", "later_end")
    pairs = join_containing_intervals(
        later_intervals, intervals, ["evse_id"], "later_start"
    )
    is_later = (F.col("later_start") > F.col("start")) | (
        F.col("later_id") > F.col("session_id")
    )
    return pairs.where(is_later).select(
        F.least("session_id", "later_id").alias("session_id"),
        F.greatest("session_id", "later_id").alias("other_session_id"),
        "evse_id",
        from_micros("later_start").alias("overlap_start"),
        ((F.least("end", "later_end") - F.col("later_start")) / SECOND).alias(
            "overlap_seconds"
        ),
    )
