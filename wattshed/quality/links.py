"""Checks for orphaned references and unmapped statuses, which the loads would store as null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.columns import union_batches
from wattshed.operators.lookups import parse_id_column, distinct_valid_ids
from wattshed.sources import catalog
from wattshed.sources.feeds import Feeds, Source, open_feeds, read_status_codes
from wattshed.sources.systems import FEED_SYSTEM, SourceSystem

# For each feed, its foreign key fields and the feeds they reference.
FOREIGN_KEYS = {
    catalog.CHARGE_POINTS: {
        "locationId": catalog.LOCATIONS,
        "partner.id": catalog.PARTNERS,
    },
    catalog.EVSES: {"charge_point_id": catalog.CHARGE_POINTS},
    catalog.AUTHORIZATIONS: {
        "chargePointId": catalog.CHARGE_POINTS,
        "evseId": catalog.EVSES,
        "userId": catalog.USERS,
    },
    catalog.SESSIONS: {
        "evseId": catalog.EVSES,
        "userId": catalog.USERS,
        "authorizationId": catalog.AUTHORIZATIONS,
    },
    catalog.DOWNTIME: {"evseId": catalog.EVSES},
}

# For each feed, its status fields and the dictionaries that map them to status codes.
STATUS_FIELDS = {
    catalog.CHARGE_POINTS: {
        "status": "charger_status",
        "networkStatus": "charger_connection_status",
        "hardwareStatus": "charger_hardware_status",
    },
    catalog.EVSES: {
        "status": "charger_socket_status",
        "hardwareStatus": "charger_socket_hardware_status",
    },
    catalog.USERS: {"status": "user_status"},
    catalog.SESSIONS: {"status": "session_status"},
}


def referenced_source_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct charger, socket and user ids in any authorization row, and whether each exists."""
    feeds = open_feeds(spark, source)
    authorizations = feeds.records(catalog.AUTHORIZATIONS)
    entity_dfs = []
    for entity, field in {
        "charger": "chargePointId",
        "socket": "evseId",
        "user": "userId",
    }.items():
        known_ids = feeds.ids(
            FOREIGN_KEYS[catalog.AUTHORIZATIONS][field], "source_id"
        ).withColumn("known", F.lit(True))
        referenced_ids = distinct_valid_ids(authorizations, field).join(
            known_ids, "source_id", "left"
        )
        entity_dfs.append(referenced_ids.withColumn("entity", F.lit(entity)))
    return union_batches(entity_dfs).select(
        "entity", "source_id", F.isnotnull("known").alias("is_known")
    )


def _get_referenced_ids(feeds: Feeds, feed: catalog.Feed) -> DataFrame:
    """Return one row per current record and foreign key (``link``), with the referenced ``target`` feed and ``id``."""
    records = feeds.records(feed)
    ids = F.array(*(parse_id_column(records, field) for field in FOREIGN_KEYS[feed]))
    return (
        feeds.current(feed, ids.alias("ids"))
        .select(F.posexplode("ids").alias("position", "id"))
        .select(
            F.get(
                F.lit([f"{feed.name}.{field}" for field in FOREIGN_KEYS[feed]]),
                "position",
            ).alias("link"),
            F.get(
                F.lit([target.name for target in FOREIGN_KEYS[feed].values()]),
                "position",
            ).alias("target"),
            "id",
        )
    )


def orphan_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the missing and orphaned references for each foreign key between feeds."""
    feeds = open_feeds(spark, source)
    reference_counts = (
        union_batches(_get_referenced_ids(feeds, feed) for feed in FOREIGN_KEYS)
        .groupBy("link", "target", "id")
        .count()
    )
    targets = dict.fromkeys(
        target for fk_fields in FOREIGN_KEYS.values() for target in fk_fields.values()
    )
    known_ids = union_batches(
        feeds.records(feed).select(F.lit(feed.name).alias("target"), "id")
        for feed in targets
    )
    joined = reference_counts.join(
        known_ids.distinct().withColumn("known", F.lit(True)), ["target", "id"], "left"
    )
    # Report every foreign key, even if its feed is empty.
    fk_names = [
        f"{feed.name}.{field}"
        for feed, fk_fields in FOREIGN_KEYS.items()
        for field in fk_fields
    ]
    zero_counts = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(fk_names)).alias("link"), F.lit(0).alias("count")
    )
    is_orphan = F.col("id").isNotNull() & F.col("known").isNull()
    return (
        union_batches([joined, zero_counts])
        .groupBy("link")
        .agg(
            F.sum("count").alias("record_count"),
            F.sum(F.when(F.col("id").isNull(), F.col("count"))).alias("missing_count"),
            F.sum(F.when(is_orphan, F.col("count")).otherwise(0)).alias("orphan_count"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )


def unmapped_statuses(
    spark: SparkSession, folder: str, system: str = FEED_SYSTEM
) -> DataFrame:
    """Return the lowercased statuses missing from the source system's dictionaries, with record counts."""
    feeds = Feeds.from_folder(spark, folder)
    statuses = union_batches(
        feeds.current(
            feed,
            "id",
            *(F.lower(field).alias(dictionary) for field, dictionary in fields.items()),
        ).unpivot("id", list(fields.values()), "dictionary", "status_text")
        for feed, fields in STATUS_FIELDS.items()
    )
    counts = statuses.groupBy("dictionary", "status_text").agg(
        F.count("*").alias("record_count"), F.min("id").alias("lowest_source_id")
    )
    codes = SourceSystem.named(read_status_codes(spark, folder), system).status_codes
    join_condition = (
        counts.dictionary == codes.dictionary
    ) & counts.status_text.eqNullSafe(F.lower(codes.source_status))
    return counts.join(codes, join_condition, "left_anti")
