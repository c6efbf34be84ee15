"""Helpers for reading streams, starting streaming queries and replaying stored feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattshed.files import FileSystemClient
from wattshed.functions.times import time_literal
from wattshed.operators.merge import MergeRule
from wattshed.session import new_scratch_path
from wattshed.sources.catalog import Feed

Trigger = Mapping[str, object]

# Process all available data, then stop. Pass ``{"processingTime": "1 minute"}`` to keep running.
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})

# For deduplicated batches: overwrite a stored row only with a newer version, regardless of arrival order.
NEWEST_WINS = MergeRule(newest_by=("last_update_date", "fetched_at"), check_keys=False)


def read_feed_stream(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read a feed's Parquet files from a folder as a stream."""
    return spark.readStream.schema(feed.table_schema).parquet(folder)


def start_batches(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call `batch_fn` with each micro-batch and its id. The last batch may be reprocessed after a failure."""
    return (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


def start_parquet_append(
    stream: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: Trigger,
    partition_by: Sequence[str] = (),
) -> StreamingQuery:
    """Append each row exactly once to a Parquet folder."""
    writer = stream.writeStream.format("parquet").partitionBy(*partition_by)
    return (
        writer.option("checkpointLocation", checkpoint).trigger(**trigger).start(folder)
    )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _delivery(feed: DataFrame, num_deliveries: int) -> Column:
    """Assign rows to deliveries of similar size, by ``fetched_at`` quantile if available, otherwise at random."""
    if "fetched_at" not in feed.columns:
        return F.floor(F.rand(0) * num_deliveries)
    quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    upper_bounds = (
        feed.agg(F.percentile_approx("fetched_at", quantiles, 100)).first()[0] or []
    )
    return sum(
        (
            (F.col("fetched_at") > time_literal(bound)).cast("int")
            for bound in upper_bounds[:-1]
        ),
        F.lit(0),
    )


def replay(
    feeds: Sequence[DataFrame],
    start: Callable[..., StreamingQuery | list[StreamingQuery]],
    num_deliveries: int = 3,
) -> None:
    """Replay stored feeds through a streaming job in several incremental deliveries.

    `start` receives one stream per feed and is called once per delivery. Like a scheduled job, each
    run resumes from its checkpoint and stops once the delivery is processed.
    """
    spark = feeds[0].sparkSession
    fs = FileSystemClient(spark)
    folders = [new_scratch_path(spark, "replay") for _ in feeds]
    for feed, folder in zip(feeds, folders):
        staged = feed.withColumn("delivery", _delivery(feed, num_deliveries))
        staged.write.partitionBy("delivery").parquet(f"{folder}/waiting")
    streams = [
        spark.readStream.schema(f.schema).parquet(f"{folder}/arrived/*")
        for f, folder in zip(feeds, folders)
    ]
    for delivery in range(num_deliveries):
        for folder in folders:
            if fs.exists(f"{folder}/waiting/delivery={delivery}"):
                fs.move(
                    f"{folder}/waiting/delivery={delivery}",
                    f"{folder}/arrived/{delivery}",
                )
        queries = start(*streams)
        await_all(queries if isinstance(queries, list) else [queries])
