"""Estimate each socket's outage probability over a forecast period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.times import DAY, epoch_micros, floor_to
from wattshed.models.pooling import smoothed_mean
from wattshed.operators.lookups import lookup
from wattshed.session import materialize_with_metric
from wattshed.sources.feeds import Feeds, Source, open_feeds

# Prior weights, in outage days, for the network rate and the rate of the charger's other sockets.
_NETWORK_WEIGHT = 1.0
_CHARGER_WEIGHT = 2.0


def _get_outage_days(feeds: Feeds, before: date) -> DataFrame:
    """Return each socket's distinct UTC outage start days, so repeated reports count once."""
    outages_df = views.outage_records(feeds).where(
        F.col("start") < epoch_micros(before)
    )
    return outages_df.select("evse_id", floor_to("start", DAY).alias("day")).distinct()


def outage_risk(feeds: Feeds, as_of: date, until: date) -> DataFrame:
    """Estimate each socket's outage ``risk`` from `as_of` up to `until`, using only reports fetched before `as_of`.

    Failures are modelled as a Poisson process with a gamma-distributed rate. A socket's rate is
    estimated from its own history and shrunk towards that of its charger's other sockets, which in turn
    is shrunk towards the network rate. The full history is used. The observation period is estimated as
    twice the median failure age, which is robust to a few very old records.
    """
    median_age_expr = F.percentile(epoch_micros(as_of) - F.col("day"), 0.5)
    days_df, median_age = materialize_with_metric(
        _get_outage_days(feeds.fetched(before=as_of), as_of),
        "bad-days",
        median_age_expr,
    )
    counts_df = days_df.groupBy("evse_id").agg(F.count("*").alias("bad_days"))
    sockets_df = (
        views.sockets(feeds)
        .select("evse_id", "charger_id")
        .join(counts_df, "evse_id", "left")
        .fillna(0, ["bad_days"])
    )
    sockets_df, network_rate = materialize_with_metric(
        sockets_df, "socket-history", F.avg("bad_days")
    )
    if not network_rate:
        return sockets_df.select("evse_id", F.lit(0.0).alias("risk"))
    chargers_df = sockets_df.groupBy("charger_id").agg(
        F.sum("bad_days").alias("all_bad_days"), F.count("*").alias("size")
    )
    outage_days = F.col("bad_days")
    sibling_rate = smoothed_mean(
        F.col("all_bad_days") - outage_days,
        F.col("size") - 1,
        network_rate,
        _NETWORK_WEIGHT / network_rate,
    )
    horizon_ratio = (epoch_micros(until) - epoch_micros(as_of)) / (2 * median_age)
    expected_outages = (
        smoothed_mean(outage_days, 1, sibling_rate, _CHARGER_WEIGHT / sibling_rate)
        * horizon_ratio
    )
    return lookup(sockets_df, chargers_df, "charger_id").select(
        "evse_id", (1 - F.exp(-expected_outages)).alias("risk")
    )


def socket_outage_risk(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2024, 4, 1),
    until: date = date(2024, 5, 1),
) -> DataFrame:
    """Return each socket's predicted outage risk for a period and whether an outage occurred."""
    feeds = open_feeds(spark, source)
    actual_df = (
        _get_outage_days(feeds, until)
        .where(F.col("day") >= epoch_micros(as_of))
        .groupBy("evse_id")
        .count()
    )
    joined_df = outage_risk(feeds, as_of, until).join(actual_df, "evse_id", "left")
    return joined_df.select("evse_id", F.isnotnull("count").alias("had_outage"), "risk")
