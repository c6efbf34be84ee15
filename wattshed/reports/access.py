"""Authorization reports: conversion to charging sessions, card rejection bursts and shared cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.times import SECOND, from_micros, utc_date
from wattshed.functions.values import total
from wattshed.operators.graphs import connected_components
from wattshed.operators.lookups import lookup
from wattshed.operators.timelines import label_bursts
from wattshed.session import materialize
from wattshed.sources.feeds import Source, open_feeds


def authorization_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count attempts, rejections and grants that started a session or delivered energy, per UTC day and channel."""
    feeds = open_feeds(spark, source)
    charge_counts = (
        views.sessions(feeds)
        .groupBy("authorization_id")
        .agg(F.count_if(F.col("energy_wh") > 0).alias("charges"))
    )
    requests = (
        views.authorizations(feeds).dropna(subset=["at"]).fillna("unknown", ["channel"])
    )
    is_granted = F.col("refusal").isNull()
    outcome_counts = (
        requests.join(charge_counts, "authorization_id", "left")
        .groupBy(utc_date("at").alias("id_day"), "channel", "refusal")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(is_granted & F.col("charges").isNotNull()).alias("started"),
            F.count_if(is_granted & (F.col("charges") > 0)).alias("charged"),
        )
    )
    return outcome_counts.groupBy("id_day", "channel").agg(
        F.sum("attempts").alias("attempt_count"),
        total(F.when(~is_granted, F.col("attempts"))).alias("refused_count"),
        F.sum("started").alias("started_count"),
        F.sum("charged").alias("charged_count"),
        F.min(F.when(~is_granted, F.struct(-F.col("attempts"), "refusal")))[
            "refusal"
        ].alias("top_reason"),
    )


def card_rejection_bursts(
    spark: SparkSession, source: Source, gap_seconds: int = 600, min_rejections: int = 3
) -> DataFrame:
    """Find bursts of rejections for the same card, which may indicate misuse or a user having trouble."""
    rejections = (
        views.authorizations(open_feeds(spark, source))
        .select("card_id", "at", "refusal")
        .dropna()
    )
    bursts = (
        label_bursts(rejections, "card_id", "at", gap_seconds * SECOND)
        .groupBy("card_id", from_micros("burst_start").alias("started_at"))
        .agg(
            from_micros(F.max("at")).alias("ended_at"),
            F.count("*").alias("refusal_count"),
            F.count_distinct("refusal").alias("reason_count"),
        )
    )
    return bursts.where(F.col("refusal_count") >= min_rejections)


def shared_card_user_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster accounts that share cards, such as households and duplicates, labeled by their lowest user id.

    Each user of a card is linked only to that card's lowest user id, its ``holder``. This connects them
    all with one edge per user, and lets each card be counted once.
    """
    user_cards = (
        views.authorizations(open_feeds(spark, source))
        .select("user_id", "card_id")
        .dropna()
        .distinct()
    )
    card_holders = user_cards.groupBy("card_id").agg(F.min("user_id").alias("holder"))
    edges = materialize(
        lookup(user_cards, card_holders, "card_id", "inner").select(
            "user_id", "holder"
        ),
        "card-links",
    )
    components = connected_components(edges.toDF("a", "b")).toDF("user_id", "component")
    users = (
        edges.groupBy("user_id")
        .agg(F.count_if(F.col("user_id") == F.col("holder")).alias("cards_held"))
        .join(components, "user_id", "left")
        .withColumn("cluster_id", F.coalesce("component", "user_id"))
    )
    cluster_sizes = users.groupBy("cluster_id").agg(
        F.count("*").alias("user_count"), F.sum("cards_held").alias("card_count")
    )
    return lookup(
        users.select("user_id", "cluster_id"), cluster_sizes, "cluster_id", "inner"
    )
