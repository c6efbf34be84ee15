"""Streaming jobs that aggregate meter readings into daily energy per session and network-wide power."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattshed.functions.times import (
    HOUR,
    MINUTE,
    floor_to,
    from_micros,
    parse_epoch_micros,
)
from wattshed.functions.values import finite_or_null
from wattshed.operators.merge import MergeRule
from wattshed.session import cached, new_scratch_path
from wattshed.sources import catalog
from wattshed.sources.feeds import Source, open_feeds
from wattshed.streaming.log import BatchLog
from wattshed.streaming.runner import AVAILABLE_NOW, Trigger, replay, start_batches
from wattshed.transforms.meters import (
    clean_readings,
    closing_readings,
    add_daily_deltas,
)
from wattshed.warehouse.base import TableSpec
from wattshed.warehouse.parquet import ParquetWarehouse

METER_DAYS = TableSpec(
    "meter_daily_energy",
    "session_id BIGINT, id_day DATE, read_at TIMESTAMP_NTZ, kwh DOUBLE, supplied_kwh DOUBLE",
    keys=("session_id", "id_day"),
    bucket_by="session_id",
)
POWER_WINDOWS = TableSpec(
    "power_windows",
    "window_start TIMESTAMP_NTZ, reading_count BIGINT, charging_count BIGINT, sum_power_kw DOUBLE, "
    "max_power_kw DOUBLE, last_batch BIGINT",
    keys=("window_start",),
)

_POWER_SCHEMA = "id BIGINT, at BIGINT, power_kw DOUBLE"
_WINDOW, _SLIDE = HOUR, 15 * MINUTE


def start_meter_daily_energy(
    readings: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
    kwh_per_unit: float = 1.0,
) -> StreamingQuery:
    """Maintain the closing reading and supplied energy for each session and day.

    The stored closing readings are the only state. For the sessions in a batch, they are merged with the
    incoming readings and the daily deltas are recomputed, so a late reading also corrects the next day.
    """
    table = warehouse.table(METER_DAYS)

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(
            closing_readings(clean_readings(batch, kwh_per_unit).dropna(subset=["kwh"]))
        ) as incoming:
            existing = table.owned_by(incoming).select(*incoming.columns)
            table.replace(
                incoming, add_daily_deltas(closing_readings(existing.union(incoming)))
            )

    return start_batches(readings, process_batch, checkpoint, trigger)


def stream_meter_daily_energy(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all readings in arbitrary order and return the energy per session and day."""
    warehouse = ParquetWarehouse(spark)
    checkpoint = new_scratch_path(spark, "checkpoint")
    inputs = [open_feeds(spark, source).records(catalog.READINGS).drop("power")]
    replay(
        inputs, lambda stream: start_meter_daily_energy(stream, warehouse, checkpoint)
    )
    return (
        warehouse.table(METER_DAYS)
        .read()
        .selectExpr("session_id", "id_day", "kwh AS closing_kwh", "supplied_kwh")
    )


def _aggregate_windows(windows: DataFrame, start: str) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("reading_count", "charging_count", "sum_power_kw")
    )
    return windows.groupBy(start).agg(
        *sums, F.max("max_power_kw").alias("max_power_kw")
    )


def _compute_window_increments(readings: DataFrame) -> DataFrame:
    """Compute each window's increments, pre-aggregating per slide so that only the aggregates are exploded."""
    reading_metrics = readings.withColumn("slide", floor_to("at", _SLIDE)).selectExpr(
        "slide",
        "1 AS reading_count",
        "INT(power_kw > 0) AS charging_count",
        "power_kw AS sum_power_kw",
        "power_kw AS max_power_kw",
    )
    starts = F.array(
        *(from_micros(F.col("slide") - offset) for offset in range(0, _WINDOW, _SLIDE))
    )
    return (
        _aggregate_windows(reading_metrics, "slide")
        .withColumn("window_start", F.explode(starts))
        .drop("slide")
    )


def start_meter_windows(
    readings: DataFrame,
    warehouse: ParquetWarehouse,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain power metrics over deduplicated readings in one-hour windows that slide every 15 minutes.

    Each window stores the id of the last batch applied to it, which makes replays idempotent. The tables
    and the checkpoint must therefore be kept or reset together.
    """
    table = warehouse.table(POWER_WINDOWS)
    reading_log = BatchLog(
        warehouse.spark, f"{warehouse.folder}/power_readings", _POWER_SCHEMA, "at"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select(
            "id",
            parse_epoch_micros("timestamp").alias("at"),
            finite_or_null("power").alias("power_kw"),
        )
        with cached(
            _compute_window_increments(reading_log.append_unseen(batch_id, parsed))
        ) as increments:
            existing = (
                table.read()
                .join(increments, "window_start", "left_semi")
                .drop("last_batch")
            )
            windows = _aggregate_windows(
                increments.unionByName(existing), "window_start"
            ).withColumn("last_batch", F.lit(batch_id))
            table.upsert(
                windows, MergeRule(newest_by=("last_batch",), check_keys=False)
            )

    return start_batches(readings, process_batch, checkpoint, trigger)


def read_power_windows(warehouse: ParquetWarehouse) -> DataFrame:
    """Return the stored windows with their mean power."""
    mean = "sum_power_kw / reading_count AS mean_power_kw"
    windows = warehouse.table(POWER_WINDOWS).read()
    return windows.selectExpr(
        "window_start", "reading_count", "charging_count", mean, "max_power_kw"
    )


def stream_meter_windows(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all readings and return the network's charging power in sliding UTC windows."""
    warehouse = ParquetWarehouse(spark)
    checkpoint = new_scratch_path(spark, "checkpoint")
    inputs = [open_feeds(spark, source).records(catalog.READINGS).drop("energy")]
    replay(inputs, lambda stream: start_meter_windows(stream, warehouse, checkpoint))
    return read_power_windows(warehouse)
