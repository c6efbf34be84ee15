"""Streaming ingestion of raw API response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType

from wattshed.session import new_scratch_path
from wattshed.sources.feeds import read_pages
from wattshed.sources.pages import (
    json_field,
    explode_records,
    parse_pages,
    cast_variant,
)
from wattshed.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    replay,
    start_parquet_append,
)

RECORD_SCHEMA = (
    "page_id BIGINT, parent_ref STRING, record_no INT, record_id STRING, record STRING, endpoint STRING, "
    "fetch_date DATE"
)
PAGE_LOG_SCHEMA = (
    "page_id BIGINT, pull_id BIGINT, endpoint STRING, fetch_date DATE, parent_ref STRING, request_cursor STRING, "
    "http_status INT, reason STRING, body STRING, verdict STRING"
)

_PARTITION_COLUMNS = ["endpoint", "fetch_date"]
# Write consecutive pages together to limit small files on low-volume days and keep parallelism on high-volume days.
_PAGES_PER_GROUP = 4096


def start_page_ingest(
    pages: DataFrame,
    output_path: str,
    checkpoint: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append each record as JSON to ``records`` and each page to ``pages``, with exactly-once semantics.

    Records are partitioned by endpoint and fetch date. Invalid pages are written with their body to
    ``pages/verdict=quarantine``.
    """
    parsed = parse_pages(
        pages.withColumn("fetch_date", F.col("fetched_at").cast("date"))
    )
    records = explode_records(parsed).select(
        "page_id",
        "parent_ref",
        "record_no",
        cast_variant(json_field("record", "id"), StringType()).alias("record_id"),
        F.to_json("record").alias("record"),
        *_PARTITION_COLUMNS,
    )
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = records.repartition(
        num_partitions,
        *_PARTITION_COLUMNS,
        F.floor(F.col("page_id") / _PAGES_PER_GROUP),
    )
    is_invalid = F.col("reason").isNotNull()
    page_log = parsed.select(
        "page_id",
        "pull_id",
        *_PARTITION_COLUMNS,
        "parent_ref",
        "request_cursor",
        "http_status",
        "reason",
        F.when(is_invalid, F.col("body")).alias("body"),
        F.when(is_invalid, "quarantine").otherwise("good").alias("verdict"),
    )
    return [
        start_parquet_append(
            grouped,
            f"{output_path}/records",
            f"{checkpoint}/records",
            trigger,
            _PARTITION_COLUMNS,
        ),
        start_parquet_append(
            page_log,
            f"{output_path}/pages",
            f"{checkpoint}/pages",
            trigger,
            ["verdict"],
        ),
    ]


def summarize_ingest(spark: SparkSession, output_path: str) -> DataFrame:
    """Count the ingested pages, records and distinct record ids per endpoint and fetch date."""
    page_counts = (
        spark.read.schema(PAGE_LOG_SCHEMA)
        .parquet(f"{output_path}/pages")
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count_if(F.col("reason").isNull()).alias("good_pages"),
            F.count("reason").alias("bad_pages"),
        )
    )
    record_counts = (
        spark.read.schema(RECORD_SCHEMA)
        .parquet(f"{output_path}/records")
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("record_id").alias("distinct_ids"),
        )
    )
    return page_counts.join(record_counts, _PARTITION_COLUMNS, "left").fillna(
        0, ["record_count", "distinct_ids"]
    )


def stream_page_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all pages and return the ingestion counts per endpoint and fetch date."""
    output_path = new_scratch_path(spark, "raw")
    checkpoint = new_scratch_path(spark, "checkpoint")
    replay(
        [read_pages(spark, folder)],
        lambda stream: start_page_ingest(stream, output_path, checkpoint),
    )
    return summarize_ingest(spark, output_path)
