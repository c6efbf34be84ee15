"""The landing directory: raw API responses stored as JSON Lines, partitioned so a load reads only what it needs.

Pages are stored in ``endpoint=<name>/parent_range=<number>``. A child page's range is its parent id divided by the
directory's `parents_per_range`; list pages have no range. Ids increase over time, so new data adds partitions
while old ones keep their size, and the cost of looking up a parent's pages doesn't grow with history.
A partition only keeps growing if its parents are fetched repeatedly, as chargers are; `compact_landing` can drop
their superseded responses. A `WriteJournal` tracks recently modified partitions, so the others aren't even listed.

A directory written without ranges or a journal still works, but without pruning until `compact_landing` copies it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from contextlib import nullcontext
from datetime import date, datetime, timedelta, timezone
from time import sleep
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.files import FileSystemClient
from wattshed.functions.times import SECOND, as_utc
from wattshed.operators.incremental import build_id_range_filter
from wattshed.session import empty_dataframe, materialize_for_join
from wattshed.sources.catalog import PAGE_SCHEMA, Feed
from wattshed.sources.journal import WriteJournal
from wattshed.sources.pages import (
    find_completed_parents,
    parent_id,
    materialize_page_chunks,
    find_superseded_pulls,
)

# Aim for about one day of new ids, or fewer if their pages exceed a few hundred MB.
PARENTS_PER_RANGE = 1_000

# Spark puts partition columns last. A stream that starts on an empty directory must already use that column order.
_PAGE_COLUMNS = PAGE_SCHEMA.replace(" endpoint STRING,", "")
# Only compacted pages have ``landed_micros``. For the rest, the landing time is the file's modification time.
_LANDED_SCHEMA = (
    f"{_PAGE_COLUMNS}, landed_micros BIGINT, endpoint STRING, parent_range BIGINT"
)
_LAYOUT_COLUMNS = ("landed_micros", "parent_range")
# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_LAYOUT_FILE = "_layout"
# Maximum number of partitions to read by explicit path. Above this, the endpoint directory is listed and filtered.
_MOST_NAMED_RANGES = 10_000


class _Layout(NamedTuple):
    """The layout settings of a landing directory, fixed at its first write."""

    parents_per_range: int | None = None
    has_journal: bool = False


def _layout(fs: FileSystemClient, landing_dir: str) -> _Layout:
    path = f"{landing_dir}/{_LAYOUT_FILE}"
    return _Layout(**json.loads(fs.read_text(path))) if fs.exists(path) else _Layout()


def _range_partition_column(parent: Column, width: int) -> Column:
    return F.call_function("div", parent, F.lit(width)).alias("parent_range")


def _landing_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.schema(_LANDED_SCHEMA).options(**_JSON_OPTIONS)


def _read_paths(
    spark: SparkSession, landing_dir: str, paths: Iterable[str], **options: str
) -> DataFrame:
    """Read the given partition paths, skipping any that don't exist."""
    if existing_paths := list(filter(FileSystemClient(spark).exists, paths)):
        return (
            _landing_reader(spark)
            .options(basePath=landing_dir, **options)
            .json(existing_paths)
        )
    return empty_dataframe(spark, StructType.fromDDL(_LANDED_SCHEMA))


def _get_partition_paths(pages: DataFrame) -> list[str] | None:
    """Return the target partition paths of `pages`, or None if there are too many or Spark might escape a name."""
    partitions = (
        pages.select("endpoint", "parent_range").distinct().take(_MOST_NAMED_RANGES + 1)
    )
    if len(partitions) > _MOST_NAMED_RANGES or not all(
        re.fullmatch(r"[a-z_]+", endpoint or "") for endpoint, _ in partitions
    ):
        return None
    return [
        f"endpoint={endpoint}/parent_range={_NULL_PARTITION if range_id is None else range_id}"
        for endpoint, range_id in partitions
    ]


def land_pages(
    pages: DataFrame, landing_dir: str, parents_per_range: int = PARENTS_PER_RANGE
) -> None:
    """Append pages to a landing directory in one write. `parents_per_range` only applies to a new directory."""
    if parents_per_range < 1:
        raise ValueError("parents_per_range must be positive")
    fs = FileSystemClient(pages.sparkSession)
    if is_first_write := not fs.names(landing_dir) and not fs.exists(
        f"{landing_dir}/{_LAYOUT_FILE}"
    ):
        fs.publish_text(
            f"{landing_dir}/{_LAYOUT_FILE}",
            json.dumps(_Layout(parents_per_range, True)._asdict()),
        )
    layout = _layout(fs, landing_dir)
    partition_columns = ["endpoint"]
    partition_paths = None
    if layout.parents_per_range:
        partition_columns.append("parent_range")
        pages = pages.select(
            "*", _range_partition_column(parent_id(), layout.parents_per_range)
        )
        partition_paths = (
            _get_partition_paths(pages)
            if layout.has_journal and not is_first_write
            else None
        )
        # Rebalance so that tasks don't each write a file to every partition. Large partitions are still split.
        pages = pages.hint("rebalance", *partition_columns)
    with (
        WriteJournal(fs, landing_dir).noting(partition_paths)
        if layout.has_journal
        else nullcontext()
    ):
        pages.write.mode("append").options(**_JSON_OPTIONS).partitionBy(
            *partition_columns
        ).json(landing_dir)


def read_landed(
    spark: SparkSession, landing_dir: str, since: date | None = None
) -> DataFrame:
    """Read all pages in a landing directory, or only those that landed after `since` (UTC).

    With `since`, older files aren't opened and unmodified partitions aren't listed. Files added by other
    programs aren't recorded in the journal, so only a read without `since` is guaranteed to find them.
    """
    if since is None:
        return _landing_reader(spark).json(landing_dir).drop(*_LAYOUT_COLUMNS)
    fs = FileSystemClient(spark)
    cutoff = as_utc(since).replace(microsecond=0)
    read_options = {"modifiedAfter": cutoff.isoformat(), "timeZone": "UTC"}
    modified_partitions = (
        WriteJournal(fs, landing_dir).touched_since(cutoff)
        if _layout(fs, landing_dir).has_journal
        else None
    )
    if modified_partitions is None or len(modified_partitions) > _MOST_NAMED_RANGES:
        pages = _landing_reader(spark).options(**read_options).json(landing_dir)
    else:
        pages = _read_paths(
            spark,
            landing_dir,
            (f"{landing_dir}/{partition}" for partition in modified_partitions),
            **read_options,
        )
    is_after_cutoff = (
        F.col("landed_micros")
        > int(cutoff.replace(tzinfo=timezone.utc).timestamp()) * SECOND
    )
    return pages.where(F.isnull("landed_micros") | is_after_cutoff).drop(
        *_LAYOUT_COLUMNS
    )


def read_landed_snapshot(
    spark: SparkSession, landing_dir: str, since: date | None = None
) -> tuple[DataFrame, datetime | None]:
    """Return the pages from `read_landed` and a watermark to pass as `since` to read exactly the later pages.

    The watermark always falls between writes. It is None if a write was in progress or there is no journal.
    """
    journal = WriteJournal(FileSystemClient(spark), landing_dir)
    end_times = journal.latest_ends()
    pages = read_landed(spark, landing_dir, since)
    if not end_times:
        return pages, None
    # Spark's filter and some file systems have one-second precision, so the next write must not start any sooner.
    sleep(2)
    watermark = as_utc(max(end_times)).replace(microsecond=0) + timedelta(seconds=1)
    return pages, watermark if journal.latest_ends() == end_times else None


def read_landed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the pages in a landing directory as a streaming DataFrame."""
    return (
        spark.readStream.schema(_LANDED_SCHEMA)
        .options(**_JSON_OPTIONS)
        .json(landing_dir)
        .drop(*_LAYOUT_COLUMNS)
    )


def read_landed_children(landing_dir: str, feed: Feed, parents: DataFrame) -> DataFrame:
    """Read all landed pages of a child endpoint for the ids in the ``parent`` column, pruning other partitions."""
    spark = parents.sparkSession
    paths, partition_filter = [f"{landing_dir}/endpoint={feed.endpoint}"], F.lit(True)
    if width := _layout(FileSystemClient(spark), landing_dir).parents_per_range:
        ranges = (
            parents.select(_range_partition_column(F.col("parent"), width))
            .dropna()
            .distinct()
        )
        range_rows = ranges.take(_MOST_NAMED_RANGES + 1)
        if len(range_rows) <= _MOST_NAMED_RANGES:
            paths = [
                f"{paths[0]}/parent_range={range_id}" for (range_id,) in range_rows
            ]
        else:
            partition_filter = build_id_range_filter(ranges, "parent_range")
    pages = (
        _read_paths(spark, landing_dir, paths)
        .where(partition_filter)
        .drop(*_LAYOUT_COLUMNS)
    )
    return pages.join(
        parents.select("parent"), parent_id() == F.col("parent"), "left_semi"
    )


def resolve_child_pages(
    landing_dir: str,
    feed: Feed,
    parents: DataFrame,
    latest_pages: DataFrame | None = None,
) -> DataFrame:
    """Return the parsed pages that `scan_pages` needs to extract the child records of each ``parent``.

    `latest_pages` are the most recently landed pages. Parents with a complete pull there need no older pages, so
    the directory is only searched for the remaining parents. None remain after an ingest without failures.
    """
    parent_ids = parents.select("parent").distinct()
    if latest_pages is None:
        return materialize_page_chunks(
            read_landed_children(
                landing_dir, feed, materialize_for_join(parent_ids, "parents")
            )
        )
    latest_pages = materialize_page_chunks(
        latest_pages.where(F.col("endpoint") == feed.endpoint)
    )
    completed_parents = find_completed_parents(latest_pages).withColumn(
        "is_answered", F.lit(True)
    )
    parent_ids = materialize_for_join(
        parent_ids.join(completed_parents, "parent", "left"), "parents"
    )
    historical_pages = materialize_page_chunks(
        read_landed_children(landing_dir, feed, parent_ids.where("is_answered IS NULL"))
    )
    return latest_pages.join(
        parent_ids.where("is_answered"), parent_id() == F.col("parent"), "left_semi"
    ).unionByName(historical_pages)


def compact_landing(
    spark: SparkSession,
    landing_dir: str,
    target_dir: str,
    parents_per_range: int = PARENTS_PER_RANGE,
    drop_superseded: bool = False,
) -> None:
    """Copy all pages to a new landing directory, compacting the small files that each ingest adds to a partition.

    This can also add range partitioning or change the range width. Pages keep their original landing time.
    `drop_superseded` omits the pulls returned by `find_superseded_pulls`, whose records no load uses.
    The source directory is left unchanged.
    """
    if FileSystemClient(spark).names(target_dir):
        raise FileExistsError(f"{target_dir} is not empty")
    landed_micros = F.coalesce(
        "landed_micros", F.unix_micros("_metadata.file_modification_time")
    )
    pages = (
        _landing_reader(spark)
        .json(landing_dir)
        .withColumn("landed_micros", landed_micros)
        .drop("parent_range")
    )
    if drop_superseded:
        superseded_pulls = materialize_for_join(
            find_superseded_pulls(pages), "superseded", F.octet_length("parent_ref")
        )
        pages = pages.join(
            superseded_pulls, ["endpoint", "parent_ref", "pull_id"], "left_anti"
        )
    land_pages(pages, target_dir, parents_per_range)
