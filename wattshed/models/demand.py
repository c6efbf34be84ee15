"""Daily demand forecast per location, combining its level and weekly seasonality with the network trend."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.values import total
from wattshed.models.pooling import smoothed_mean
from wattshed.operators.lookups import lookup
from wattshed.session import materialize
from wattshed.sources.feeds import Feeds, Source, open_feeds

# Weight, in sessions, of the network-wide prior on each location's weekly seasonality.
_SEASONALITY_PRIOR_SESSIONS = 25
# Lower bound on the trend as a fraction of the mean, so a declining trend never reaches zero.
_MIN_TREND = 0.25


def daily_sessions(feeds: Feeds) -> DataFrame:
    """Count ``sessions`` per known location and local start date."""
    sessions_df = views.sessions(feeds).dropna(subset=["start_clock"])
    joined_df = lookup(
        sessions_df, views.sockets_with_location(feeds), "evse_id", "inner"
    )
    grouped = joined_df.groupBy(
        "location_id", F.col("start_clock").cast("date").alias("id_day")
    )
    return grouped.agg(F.count("*").alias("sessions"))


def forecast_sessions(
    daily_df: DataFrame, train_from: date, first_day: date, last_day: date
) -> DataFrame:
    """Forecast ``predicted_sessions`` from `first_day` to `last_day` for locations with sessions since `train_from`."""
    n_train = (first_day - train_from).days
    if n_train < 14:
        raise ValueError(
            "a weekly rhythm and a trend need at least two weeks to train on"
        )
    train_df = daily_df.where(
        (F.col("id_day") >= train_from) & (F.col("id_day") < first_day)
    )

    # Fit the network trend to the daily totals, one value per calendar day.
    calendar = [
        train_from + timedelta(days=n) for n in range((last_day - train_from).days + 1)
    ]
    daily_totals = dict(train_df.groupBy("id_day").agg(F.sum("sessions")).collect())
    network_totals = (
        np.array([daily_totals.get(day, 0) for day in calendar[:n_train]], dtype=float)
        + 1e-9
    )
    linear_fit = np.polyval(
        np.polyfit(np.arange(n_train), network_totals, 1), np.arange(len(calendar))
    )
    trend = np.maximum(linear_fit, _MIN_TREND * network_totals.mean())
    weekdays = np.array([day.weekday() for day in calendar])
    seasonality = np.bincount(weekdays[:n_train], network_totals) / network_totals.sum()
    # Weight each forecast day by its trend relative to the summed trend of training days on the same weekday.
    weights = (
        trend[n_train:]
        / np.bincount(weekdays[:n_train], trend[:n_train])[weekdays[n_train:]]
    )

    weekday = F.weekday("id_day")
    weekday_totals = F.array(
        *(total(F.when(weekday == index, F.col("sessions"))) for index in range(7))
    )
    locations_df = train_df.groupBy("location_id").agg(
        F.sum("sessions").alias("sessions"), weekday_totals.alias("by_weekday")
    )
    forecast_df = locations_df.select(
        "*", F.posexplode(F.lit(weights.tolist())).alias("offset", "weight")
    )
    prior_share = F.get(F.lit(seasonality.tolist()), weekday)
    share = smoothed_mean(
        F.get("by_weekday", weekday),
        F.col("sessions"),
        prior_share,
        _SEASONALITY_PRIOR_SESSIONS,
    )
    return forecast_df.withColumn(
        "id_day", F.date_add(F.lit(first_day), "offset")
    ).select(
        "location_id",
        "id_day",
        (F.col("sessions") * share * F.col("weight")).alias("predicted_sessions"),
    )


def location_demand_forecast(
    spark: SparkSession,
    source: Source,
    train_from: date = date(2023, 12, 1),
    first_day: date = date(2024, 4, 1),
    last_day: date = date(2024, 4, 30),
) -> DataFrame:
    """Return predicted and actual session counts per location and day."""
    daily_df = materialize(daily_sessions(open_feeds(spark, source)), "daily-sessions")
    joined_df = forecast_sessions(daily_df, train_from, first_day, last_day).join(
        daily_df, ["location_id", "id_day"], "left"
    )
    actual_sessions = F.coalesce("sessions", F.lit(0)).alias("actual_sessions")
    return joined_df.select(
        "location_id", "id_day", actual_sessions, "predicted_sessions"
    )
