"""Approximate reports built on sketches, whose size is bounded regardless of the input row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.times import MINUTE, from_micros, month_start, utc_date
from wattshed.operators.lookups import lookup
from wattshed.session import new_scratch_path, write_and_read
from wattshed.sources.feeds import Feeds, Source, open_feeds

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_USER_SKETCH_BITS = 14
# Limits the relative rank error of each quantile to 1/2,000.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_user_sketches(feeds: Feeds) -> DataFrame:
    """Count sessions that have a user ID and build a HyperLogLog sketch (``users``) per UTC start date."""
    return (
        views.sessions(feeds)
        .dropna(subset=["start", "user_id"])
        .groupBy(utc_date("start").alias("id_day"))
        .agg(
            F.count("*").alias("session_count"),
            F.hll_sketch_agg("user_id", _USER_SKETCH_BITS).alias("users"),
        )
    )


def trailing_active_users(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct users for each date in `sketches` and for the `days`-day window ending on that date."""
    exploded = sketches.select(
        F.explode(F.sequence("id_day", F.date_add("id_day", days - 1))).alias("id_day"),
        "users",
    )
    trailing = exploded.groupBy("id_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias(f"users_{days}d")
    )
    daily = sketches.select(
        "id_day", "session_count", F.hll_sketch_estimate("users").alias("users_day")
    )
    return daily.join(trailing, "id_day")


def approx_active_users(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write daily user sketches to a new directory and use them to estimate daily and 30-day active users."""
    sketches = daily_user_sketches(open_feeds(spark, source))
    return trailing_active_users(
        write_and_read(sketches, output or new_scratch_path(spark, "user-sketches"))
    )


def approx_session_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 of session duration and energy per current type and UTC month."""
    feeds = open_feeds(spark, source)
    group_cols = ["current_type", "month_start"]
    sessions = lookup(
        views.positive_duration_sessions(feeds), views.sockets(feeds), "evse_id"
    ).select(
        F.coalesce("current_type", F.lit("unknown")).alias("current_type"),
        month_start(from_micros("start")).alias("month_start"),
        ((F.col("end") - F.col("start")) / MINUTE).alias("duration_min"),
        "energy_kwh",
    )
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        sessions.unpivot(group_cols, ["duration_min", "energy_kwh"], "measure", "value")
        .dropna()
        .groupBy(*group_cols, "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def approx_frequent_cards(
    spark: SparkSession, source: Source, share: float = 0.002
) -> DataFrame:
    """Find cards that account for at least `share` of card authorizations, without shuffling by card.

    Each task builds a frequent-items sketch whose count error is less than 3.5 / capacity of the
    total row count. The capacity keeps that error below `share` / 8, so there are no false negatives
    and no card below 75% of `share` is returned.
    """
    capacity = math.ceil(32 / share)
    top_k = math.ceil(2 / share)
    card_authorizations = views.authorizations(open_feeds(spark, source)).dropna(
        subset=["card_id"]
    )
    top_cards = F.call_function(
        "approx_top_k", F.col("card_id"), F.lit(top_k), F.lit(capacity)
    )
    summary = card_authorizations.agg(
        top_cards.alias("leaders"), F.count("*").alias("total_count")
    )
    estimates = summary.select(
        F.inline("leaders").alias("card_id", "estimated_count"), "total_count"
    )
    return estimates.where(
        F.col("estimated_count") >= F.col("total_count") * (share * 7 / 8)
    )
