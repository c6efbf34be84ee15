"""Find key collisions, stale rows and lost history in tables keyed by name, updated in place and never pruned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed import views
from wattshed.functions.times import from_micros, instant
from wattshed.operators.lookups import lookup
from wattshed.operators.timelines import with_next, with_previous
from wattshed.operators.versions import find_duplicate_keys
from wattshed.session import new_scratch_path, write_and_read
from wattshed.sources import catalog
from wattshed.sources.feeds import Source, open_feeds
from wattshed.transforms.accounts import explode_memberships
from wattshed.transforms.inventory import clean_chargers, clean_sockets, add_socket_keys


def duplicate_socket_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return all sockets with a duplicate natural key (charger name and socket label)."""
    feeds = open_feeds(spark, source)
    sockets = clean_sockets(feeds.current(catalog.EVSES))
    chargers = clean_chargers(feeds.current(catalog.CHARGE_POINTS))
    return find_duplicate_keys(
        add_socket_keys(sockets, chargers), ["socket_id"]
    ).selectExpr(
        "source_id",
        "socket_id",
        "charge_point_source_id AS charger_source_id",
        "key_count",
    )


def stale_memberships(spark: SparkSession, source: Source) -> DataFrame:
    """Return users' former memberships in known groups. These are never deleted from the bridge table."""
    feeds = open_feeds(spark, source)
    key_columns = ["user_source_id", "group_source_id"]
    versions = feeds.records(catalog.USERS).withColumn(
        "updated_at", instant("lastUpdatedAt")
    )
    membership_history = versions.select(
        "id", F.explode("userGroupIds"), "updated_at"
    ).toDF(*key_columns, "updated_at")
    all_memberships = membership_history.groupBy(*key_columns).agg(
        F.max("updated_at").alias("last_listed_at")
    )
    former_memberships = all_memberships.join(
        explode_memberships(feeds.current(catalog.USERS)).toDF(*key_columns),
        key_columns,
        "left_anti",
    )
    return lookup(
        former_memberships,
        feeds.ids(catalog.USER_GROUPS, "group_source_id"),
        "group_source_id",
        "left_semi",
    )


def charger_renames(spark: SparkSession, source: Source) -> DataFrame:
    """Return each charger's former names. Each name becomes a separate row in a table keyed by name."""
    feeds = open_feeds(spark, source)
    current_names = feeds.current(
        catalog.CHARGE_POINTS,
        F.col("id").alias("source_id"),
        F.col("name").alias("current_name"),
    )
    name_history = (
        feeds.records(catalog.CHARGE_POINTS)
        .dropna(subset=["name"])
        .groupBy(F.col("id").alias("source_id"), F.col("name").alias("former_name"))
        .agg(F.max(instant("lastUpdatedAt")).alias("last_used_at"))
    )
    former_names = lookup(name_history, current_names, "source_id").where(
        ~F.col("former_name").eqNullSafe(F.col("current_name"))
    )
    ids_by_name = current_names.groupBy(F.col("current_name").alias("former_name")).agg(
        F.max("source_id").alias("now_used_by")
    )
    return lookup(former_names, ids_by_name, "former_name").select(
        "source_id", "former_name", "current_name", "last_used_at", "now_used_by"
    )


def charger_status_history(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write each charger's status history (SCD Type 2) to a new folder. Current rows have a null ``valid_to``."""
    versions = views.charger_versions(open_feeds(spark, source))
    lagged = with_previous(
        versions, ["charger_id"], "version_at", list(views.CHARGER_STATUS_FIELDS)
    )
    changes = lagged.where(
        ~F.col("previous").eqNullSafe(F.struct(*views.CHARGER_STATUS_FIELDS))
    )
    history = with_next(changes, ["charger_id"], "version_at", ["version_at"]).select(
        F.col("charger_id").alias("source_id"),
        from_micros("version_at").alias("valid_from"),
        from_micros("next.version_at").alias("valid_to"),
        *views.CHARGER_STATUS_FIELDS,
    )
    return write_and_read(history, output or new_scratch_path(spark, "charger-history"))
