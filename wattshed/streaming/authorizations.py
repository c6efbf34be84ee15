"""Streaming jobs that maintain authorization history and match authorizations to sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattshed.functions.text import null_if_empty
from wattshed.functions.times import SECOND, floor_to, from_micros, parse_epoch_micros
from wattshed.operators.columns import union_batches
from wattshed.operators.lookups import lookup, resolve_key
from wattshed.session import materialize, new_scratch_path
from wattshed.sources import catalog
from wattshed.sources.feeds import Feeds, Source, get_latest_versions, open_feeds
from wattshed.streaming.log import BatchLog
from wattshed.streaming.runner import (
    AVAILABLE_NOW,
    NEWEST_WINS,
    Trigger,
    replay,
    start_batches,
)
from wattshed.transforms.authorizations import clean_authorizations
from wattshed.warehouse.base import Table, TableSpec
from wattshed.warehouse.parquet import ParquetWarehouse

LIVE_AUTHORIZATIONS = TableSpec(
    "live_authorizations",
    "source_id BIGINT, last_update_date TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ, card_id STRING, "
    "rejection_reason STRING, source_type STRING, charger_source_id BIGINT, socket_source_id BIGINT, "
    "user_source_id BIGINT",
    keys=("source_id",),
    bucket_by="source_id",
)
MATCH_SCHEMA = (
    "authorization_id BIGINT, session_id BIGINT, granted_at TIMESTAMP_NTZ, started_at TIMESTAMP_NTZ, "
    "wait_seconds DOUBLE"
)

_EVENT_SCHEMA = "is_grant BOOLEAN, id BIGINT, authorization_id BIGINT, at BIGINT"
_LINKED_FEEDS = {
    "charger": catalog.CHARGE_POINTS,
    "socket": catalog.EVSES,
    "user": catalog.USERS,
}


def known_ids(feeds: Feeds) -> DataFrame:
    """Materialize every ``source_id`` of each ``entity`` that authorizations reference, for reuse across batches."""
    ids = (
        feeds.ids(feed, "source_id").withColumn("entity", F.lit(name))
        for name, feed in _LINKED_FEEDS.items()
    )
    return materialize(union_batches(ids), "known-ids")


def start_authorizations_upsert(
    authorizations: DataFrame,
    valid_ids: DataFrame,
    table: Table,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert authorization versions, keeping only charger, socket and user ids in `valid_ids` (see `known_ids`)."""

    def process_batch(batch: DataFrame, _: int) -> None:
        rows = clean_authorizations(get_latest_versions(batch))
        for entity in _LINKED_FEEDS:
            ids = valid_ids.where(F.col("entity") == entity).withColumn(
                "id", F.col("source_id")
            )
            rows = resolve_key(rows, f"{entity}_id", ids).withColumnRenamed(
                f"{entity}_id", f"{entity}_source_id"
            )
        table.upsert(rows, NEWEST_WINS)

    return start_batches(authorizations, process_batch, checkpoint, trigger)


def stream_authorizations_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the full feed through the upsert job and return the authorization history."""
    feeds = open_feeds(spark, source)
    checkpoint = new_scratch_path(spark, "checkpoint")
    table = ParquetWarehouse(spark).table(LIVE_AUTHORIZATIONS)
    valid_ids = known_ids(feeds)
    inputs = [feeds.records(catalog.AUTHORIZATIONS)]
    replay(
        inputs,
        lambda stream: start_authorizations_upsert(
            stream, valid_ids, table, checkpoint
        ),
    )
    return table.read().drop("fetched_at")


def _union_grant_and_start_events(
    authorizations: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Union both streams into one event stream so that they share a batch id."""
    granted = authorizations.where(null_if_empty("rejectionReason").isNull())
    grants = granted.selectExpr(
        "true AS is_grant", "id", "id AS authorization_id", "createdAt AS at"
    )
    starts = sessions.selectExpr(
        "false AS is_grant",
        "id",
        "authorizationId AS authorization_id",
        "startedAt AS at",
    )
    return grants.unionByName(starts).withColumn("at", parse_epoch_micros("at"))


def _join_grants_to_starts(
    grant_events: DataFrame, start_events: DataFrame, max_wait: int
) -> DataFrame:
    """Join grants to their sessions that start at most `max_wait` microseconds later.

    The join key includes a time bucket to reduce skew from authorizations with many sessions.
    """
    bucket = floor_to("at", max_wait)
    grants = grant_events.where("is_grant").select(
        "authorization_id",
        F.explode(F.array(bucket, bucket + max_wait)).alias("slot"),
        F.col("at").alias("granted"),
    )
    starts = start_events.where(~F.col("is_grant")).withColumn("slot", bucket)
    wait = F.col("at") - F.col("granted")
    pairs = lookup(starts, grants, ["authorization_id", "slot"], "inner").where(
        wait.between(0, max_wait)
    )
    return pairs.select(
        "authorization_id",
        F.col("id").alias("session_id"),
        from_micros("granted").alias("granted_at"),
        from_micros("at").alias("started_at"),
        (wait / SECOND).alias("wait_seconds"),
    )


def session_matches(warehouse: ParquetWarehouse) -> BatchLog:
    """Return the output table of `start_session_match`."""
    return BatchLog(
        warehouse.spark, f"{warehouse.folder}/session_matches", MATCH_SCHEMA
    )


def start_session_match(
    authorizations: DataFrame,
    sessions: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    within_seconds: int = 600,
) -> StreamingQuery:
    """Match granted authorizations to sessions that reference them and start up to `within_seconds` later.

    Each match is appended exactly once. All record versions are considered, so a match is never retracted.
    Either side may arrive first: the match is emitted in the batch where the second one arrives.
    """
    max_wait = within_seconds * SECOND
    event_log = BatchLog(
        warehouse.spark, f"{warehouse.folder}/grants_and_starts", _EVENT_SCHEMA, "at"
    )
    matches = session_matches(warehouse)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = event_log.append_unseen(batch_id, batch)
        candidates = event_log.read_around(new_events, max_wait)
        prior_events = candidates.where(F.col("batch") < batch_id)
        matches.append(
            batch_id,
            _join_grants_to_starts(new_events, candidates, max_wait).union(
                _join_grants_to_starts(prior_events, new_events, max_wait)
            ),
        )

    return start_batches(
        _union_grant_and_start_events(authorizations, sessions),
        process_batch,
        checkpoint,
        trigger,
    )


def stream_authorization_session_match(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Replay both feeds and return the matches, with the wait time from authorization to session start."""
    warehouse = ParquetWarehouse(spark)
    checkpoint = new_scratch_path(spark, "checkpoint")
    feeds = open_feeds(spark, source)
    inputs = [
        feeds.records(catalog.AUTHORIZATIONS).select(
            "id", "createdAt", "rejectionReason", "fetched_at"
        ),
        feeds.records(catalog.SESSIONS).select(
            "id", "authorizationId", "startedAt", "fetched_at"
        ),
    ]
    replay(
        inputs, lambda *streams: start_session_match(*streams, warehouse, checkpoint)
    )
    return session_matches(warehouse).read().drop("batch")
