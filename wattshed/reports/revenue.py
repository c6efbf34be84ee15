"""Monthly statements for partners, fleets and roaming platforms, plus user cohort retention.

Sessions are pre-aggregated by socket, user or authorization to avoid skewed joins: a hot key, such as
a guest account or a shared authorization, contributes only one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.times import from_micros, instant, month_start
from wattshed.functions.values import total
from wattshed.operators.lookups import lookup
from wattshed.sources import catalog
from wattshed.sources.feeds import Feeds, Source, open_feeds
from wattshed.transforms.accounts import explode_memberships


def _monthly_totals(feeds: Feeds, key: str, timestamp: Column) -> DataFrame:
    """Aggregate sessions by `key` and month of `timestamp`, excluding rows where `timestamp` is null."""
    return (
        views.sessions(feeds)
        .where(timestamp.isNotNull())
        .groupBy(key, month_start(timestamp).alias("month_start"))
        .agg(
            F.count("*").alias("session_count"),
            F.count_if(F.col("amount").isNull()).alias("unpriced_count"),
            total("energy_kwh").alias("energy_kwh"),
            total("amount").alias("total_price"),
            total("net_amount").alias("net_revenue"),
        )
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def partner_monthly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate session count, energy and revenue by charger owner and month of the local end time.

    Sessions with no matching owner are kept under a null ``partner_id``, so the totals reconcile.
    """
    feeds = open_feeds(spark, source)
    partners = feeds.current(
        catalog.PARTNERS,
        F.col("id").alias("partner_id"),
        F.col("vatNo").alias("vat_number"),
    )
    socket_owners = lookup(
        views.sockets_with_charger(feeds), partners, "partner_id", "inner"
    )
    return (
        _monthly_totals(feeds, "evse_id", F.col("end_clock"))
        .join(socket_owners, "evse_id", "left")
        .groupBy("partner_id", "month_start", "vat_number")
        .agg(
            *_sum_columns(
                "session_count",
                "unpriced_count",
                "energy_kwh",
                "total_price",
                "net_revenue",
            )
        )
        .withColumnRenamed("total_price", "gross_revenue")
    )


def user_group_monthly_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly usage and cost per fleet or club. A session counts towards each of its user's groups."""
    feeds = open_feeds(spark, source)
    memberships = explode_memberships(feeds.current(catalog.USERS)).toDF(
        "user_id", "group_id"
    )
    groups = feeds.current(
        catalog.USER_GROUPS,
        F.col("id").alias("group_id"),
        F.col("name").alias("group_name"),
    )
    member_counts = memberships.groupBy("group_id").agg(
        F.count("*").alias("member_count")
    )
    usage = (
        _monthly_totals(feeds, "user_id", F.col("start_clock"))
        .join(memberships, "user_id")
        .groupBy("group_id", "month_start")
        .agg(
            F.count("*").alias("active_members"),
            *_sum_columns("session_count", "energy_kwh", "total_price"),
        )
    )
    return usage.join(groups.join(member_counts, "group_id"), "group_id").select(
        "group_id",
        "month_start",
        "group_name",
        "member_count",
        "active_members",
        "session_count",
        "energy_kwh",
        "total_price",
    )


def roaming_settlement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the amount to bill each roaming platform for its users' sessions, by UTC month of the end time."""
    feeds = open_feeds(spark, source)
    roaming_authorizations = views.authorizations(feeds).dropna(subset=["platform_id"])
    return (
        _monthly_totals(feeds, "authorization_id", from_micros("end"))
        .join(roaming_authorizations, "authorization_id")
        .groupBy("platform_id", "month_start")
        .agg(
            *_sum_columns("session_count"),
            F.count_distinct("card").alias("card_count"),
            total(F.when(F.col("refusal").isNotNull(), F.col("session_count"))).alias(
                "refused_count"
            ),
            *_sum_columns("energy_kwh", "total_price"),
        )
    )


def user_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the fraction of each monthly sign-up cohort with a session in each UTC month from sign-up onwards."""
    feeds = open_feeds(spark, source)
    cohort_month = month_start(instant("createdAt")).alias("cohort_month")
    users = feeds.current(
        catalog.USERS, F.col("id").alias("user_id"), cohort_month
    ).dropna()
    cohort_sizes = users.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    active_user_counts = (
        _monthly_totals(feeds, "user_id", from_micros("start"))
        .join(users, "user_id")
        .where(F.col("month_start") >= F.col("cohort_month"))
        .groupBy("cohort_month", "month_start")
        .agg(F.count("*").alias("active_users"))
    )
    return active_user_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        F.months_between("month_start", "cohort_month")
        .cast("int")
        .alias("months_since"),
        "cohort_size",
        "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )
