"""Checks on how daily incremental loads handle late, repeated and out-of-order records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattshed.functions.times import instant, parse_epoch_micros
from wattshed.operators.columns import union_batches
from wattshed.operators.incremental import LOOKBACK, lookback_cutoff
from wattshed.operators.lookups import lookup
from wattshed.session import materialize
from wattshed.sources import catalog
from wattshed.sources.feeds import Source, open_feeds

_MIN_TIMESTAMP = -(2**63)


def daily_load_change_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the new, updated, unchanged and stale ids in each daily session load."""
    updated_at = F.coalesce(parse_epoch_micros("lastUpdatedAt"), F.lit(_MIN_TIMESTAMP))
    loads = (
        open_feeds(spark, source)
        .records(catalog.SESSIONS)
        .groupBy("id", F.col("fetched_at").cast("date").alias("load_date"))
        .agg(F.count("*").alias("rows"), F.max(updated_at).alias("newest"))
    )
    prior_loads_window = (
        Window.partitionBy("id")
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_update = F.col("newest")
    prior_update = F.col("known")
    return (
        loads.withColumn("known", F.max("newest").over(prior_loads_window))
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("rows_read"),
            F.count_if(prior_update.isNull()).alias("new_ids"),
            F.count_if(latest_update > prior_update).alias("newer_ids"),
            F.count_if(latest_update == prior_update).alias("same_ids"),
            F.count_if(latest_update < prior_update).alias("stale_ids"),
        )
    )


def lookback_missed_updates(
    spark: SparkSession, source: Source, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return late-arriving updates that daily loads would miss with the given lookback window.

    Updates not ``superseded`` by a newer one are permanently lost.
    """
    feeds = open_feeds(spark, source)
    arrivals = union_batches(
        feeds.records(feed).select(
            F.lit(feed.endpoint).alias("feed"),
            F.col("id").alias("source_id"),
            instant("lastUpdatedAt").alias("updated_at"),
            F.col("fetched_at").cast("date").alias("arrival_date"),
        )
        for feed in (catalog.SESSIONS, catalog.AUTHORIZATIONS)
    )
    first_arrivals = arrivals.groupBy("feed", "source_id", "updated_at").agg(
        F.min("arrival_date").alias("arrival_date")
    )
    updates = materialize(first_arrivals, "updates")
    prior_loads_window = (
        Window.partitionBy("feed")
        .orderBy("arrival_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cutoffs = (
        updates.groupBy("feed", "arrival_date")
        .agg(F.max("updated_at").alias("newest"))
        .select(
            "feed",
            "arrival_date",
            lookback_cutoff(F.max("newest").over(prior_loads_window), lookback).alias(
                "cutoff"
            ),
        )
    )
    missed_updates = lookup(updates, cutoffs, ["feed", "arrival_date"], "inner").where(
        F.col("updated_at") <= F.col("cutoff")
    )
    latest_updates = updates.groupBy("feed", "source_id").agg(
        F.max("updated_at").alias("latest")
    )
    joined = lookup(missed_updates, latest_updates, ["feed", "source_id"], "inner")
    return joined.withColumn("superseded", F.col("latest") > F.col("updated_at")).drop(
        "latest"
    )
