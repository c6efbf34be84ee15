"""Streaming job that tracks sockets with open outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattshed.functions.times import instant
from wattshed.functions.values import null_if_zero
from wattshed.operators.versions import latest_per_key
from wattshed.session import cached, new_scratch_path
from wattshed.sources import catalog
from wattshed.sources.feeds import Source, get_latest_versions, open_feeds
from wattshed.streaming.runner import (
    AVAILABLE_NOW,
    NEWEST_WINS,
    Trigger,
    replay,
    start_batches,
)
from wattshed.transforms.downtime import OUTAGE_TYPE
from wattshed.warehouse.base import TableSpec
from wattshed.warehouse.parquet import ParquetWarehouse

# Closed periods keep only their version, as a tombstone, so a late-arriving older version cannot reopen them.
PERIOD_VERSIONS = TableSpec(
    "downtime_versions",
    "downtime_id BIGINT, last_update_date TIMESTAMP_NTZ, fetched_at TIMESTAMP_NTZ, evse_id BIGINT, "
    "down_since TIMESTAMP_NTZ",
    keys=("downtime_id",),
    bucket_by="downtime_id",
)
OPEN_PERIODS = TableSpec(
    "open_periods",
    "evse_id BIGINT, downtime_id BIGINT, down_since TIMESTAMP_NTZ",
    keys=("evse_id", "downtime_id"),
    bucket_by="evse_id",
)
SOCKETS_DOWN = TableSpec(
    "sockets_down",
    "evse_id BIGINT, open_count BIGINT, down_since TIMESTAMP_NTZ, first_downtime_id BIGINT",
    keys=("evse_id",),
    bucket_by="evse_id",
)


def _aggregate_by_socket(open_periods: DataFrame) -> DataFrame:
    return open_periods.groupBy("evse_id").agg(
        F.count("*").alias("open_count"),
        F.min("down_since").alias("down_since"),
        F.min(F.struct("down_since", "downtime_id"))["downtime_id"].alias(
            "first_downtime_id"
        ),
    )


def start_open_outages(
    periods: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the table of sockets with open outages as periods open, close, or change socket or type.

    Each micro-batch recomputes only the sockets on which its periods were or are open. Versions are
    written last, so a batch retried after a failure can still look up its periods' previous sockets.
    """
    versions, open_periods, sockets_down = map(
        warehouse.table, (PERIOD_VERSIONS, OPEN_PERIODS, SOCKETS_DOWN)
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        is_open = (F.col("type") == OUTAGE_TYPE) & instant("endedAt").isNull()
        updates = get_latest_versions(
            batch,
            F.col("id").alias("downtime_id"),
            instant("lastUpdatedAt").alias("last_update_date"),
            "fetched_at",
            F.when(is_open, null_if_zero("evseId")).alias("evse_id"),
            F.when(is_open, instant("startedAt")).alias("down_since"),
        )
        with cached(updates), cached(
            versions.owned_by(updates).unionByName(updates)
        ) as combined:
            affected_sockets = combined.select("evse_id").dropna()
            latest = latest_per_key(
                combined, ["downtime_id"], NEWEST_WINS.newest_by
            ).select(*OPEN_PERIODS.schema.names)
            unchanged = open_periods.owned_by(affected_sockets).join(
                updates, "downtime_id", "left_anti"
            )
            open_periods.replace(
                affected_sockets, unchanged.unionByName(latest.dropna())
            )
            sockets_down.replace(
                affected_sockets,
                _aggregate_by_socket(open_periods.owned_by(affected_sockets)),
            )
            versions.upsert(updates, NEWEST_WINS)

    return start_batches(periods, process_batch, checkpoint, trigger)


def stream_open_outages(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the downtime feed and return the sockets that still have an open outage."""
    warehouse = ParquetWarehouse(spark)
    checkpoint = new_scratch_path(spark, "checkpoint")
    inputs = [open_feeds(spark, source).records(catalog.DOWNTIME)]
    replay(inputs, lambda stream: start_open_outages(stream, warehouse, checkpoint))
    return warehouse.table(SOCKETS_DOWN).read()
