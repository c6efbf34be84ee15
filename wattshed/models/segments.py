"""K-means clustering of chargers by usage pattern, such as commuter, shopping and overnight."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import views
from wattshed.operators.lookups import lookup
from wattshed.session import materialize_with_metric
from wattshed.sources.feeds import Feeds, Source, open_feeds


def start_hour_profiles(feeds: Feeds, min_sessions: int) -> DataFrame:
    """Compute ``profile``, the share of sessions per local start hour, for chargers with at least `min_sessions`."""
    sessions_df = (
        views.sessions(feeds)
        .dropna(subset=["start_clock"])
        .withColumn("hour", F.hour("start_clock"))
    )
    hourly_counts = F.array(*(F.count_if(F.col("hour") == hour) for hour in range(24)))
    chargers_df = (
        lookup(sessions_df, views.sockets_with_charger(feeds), "evse_id", "inner")
        .groupBy(F.col("charger_id").alias("charger_source_id"))
        .agg(F.count("*").alias("session_count"), hourly_counts.alias("counts"))
    )
    return chargers_df.where(F.col("session_count") >= min_sessions).select(
        "charger_source_id",
        "session_count",
        (F.array_position("counts", F.array_max("counts")) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.transform("counts", lambda count: count / F.col("session_count")).alias(
            "profile"
        ),
    )


def charger_usage_segments(
    spark: SparkSession,
    source: Source,
    segments: int = 4,
    min_sessions: int = 10,
    restarts: int = 2,
) -> DataFrame:
    """Cluster chargers by their session start hours, using the lowest-cost model out of `restarts` fits."""
    profiles_df = start_hour_profiles(open_feeds(spark, source), min_sessions)
    profiles_df, charger_count = materialize_with_metric(
        profiles_df, "profiles", F.count("*")
    )
    if charger_count < 2:
        return profiles_df.withColumn("segment", F.lit(0)).drop("profile")
    profiles_df = profiles_df.withColumn("profile", array_to_vector(F.col("profile")))
    kmeans = KMeans(
        featuresCol="profile", predictionCol="segment", k=segments, maxIter=50, tol=1e-3
    )
    models = (kmeans.setSeed(seed).fit(profiles_df) for seed in range(restarts))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(profiles_df)
        .drop("profile")
    )
