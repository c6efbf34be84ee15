"""A common interface for reading a source system's records, regardless of how they are stored."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructType

from wattshed.functions.times import parse_epoch_micros, time_literal
from wattshed.functions.values import ColumnOrName, quoted
from wattshed.operators.incremental import filter_changed_since, build_id_range_filter
from wattshed.operators.versions import latest_per_key
from wattshed.sources.catalog import (
    PAGE_SCHEMA,
    PARENT_FEEDS,
    STATUS_CODES_SCHEMA,
    Feed,
)
from wattshed.sources.landing import resolve_child_pages, read_landed
from wattshed.sources.pages import scan_pages


def _read_table(
    spark: SparkSession, source_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{source_dir}/{name}.parquet")


def _read_feed(spark: SparkSession, source_dir: str, feed: Feed) -> DataFrame:
    """Read a feed with its declared schema. Extra fields are read in their stored types and then cast."""
    if not feed.further:
        return _read_table(spark, source_dir, feed.name, feed.table_schema)
    path = f"{source_dir}/{feed.name}.parquet"
    read_schema = StructType.fromDDL(feed.table_schema)
    file_schema = spark.read.option("mergeSchema", True).parquet(path).schema
    nested_schema = (
        file_schema[feed.lifted].dataType
        if feed.lifted in file_schema.names
        else StructType()
    )
    select_exprs = [F.col(name) for name in read_schema.names]
    for field in feed.further:
        expr, source_field = F.lit(None), None
        if field.name in file_schema.names:
            expr = F.col(quoted(field.name))
            source_field = file_schema[field.name]
            read_schema.add(source_field)
        elif field.name in nested_schema.names:
            expr = F.col(feed.lifted)[field.name]
            source_field = nested_schema[field.name]
            if field.name not in read_schema[feed.lifted].dataType.names:
                read_schema[feed.lifted].dataType.add(source_field)
        if (
            source_field
            and isinstance(field.dataType, StringType)
            and not isinstance(source_field.dataType, AtomicType)
        ):
            expr = F.to_json(expr)
        select_exprs.append(expr.try_cast(field.dataType).alias(field.name))
    return spark.read.schema(read_schema).parquet(path).select(*select_exprs)


def read_status_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the combined status code lookup table for all source systems."""
    return _read_table(spark, source_dir, "status_codes", STATUS_CODES_SCHEMA)


def read_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw API responses stored in a feed directory."""
    return _read_table(spark, source_dir, "api_pages", PAGE_SCHEMA)


def get_latest_versions(records: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the latest version of each id by ``lastUpdatedAt`` (nulls last), breaking ties by latest arrival.

    `columns` are computed before the shuffle, so that parsed values are shuffled instead of raw strings.
    By default all columns are kept.
    """
    arrival_order = (
        ["page_id", "record_no"] if "page_id" in records.columns else ["fetched_at"]
    )
    sort_keys = {
        "_updated": parse_epoch_micros("lastUpdatedAt"),
        **{f"_{name}": F.col(name) for name in arrival_order},
    }
    versions = records.select(
        *(columns or ["*"]),
        F.col("id").alias("_id"),
        *(expr.alias(name) for name, expr in sort_keys.items()),
    )
    return latest_per_key(versions, ["_id"], list(sort_keys)).drop("_id", *sort_keys)


@dataclass(frozen=True)
class Feeds:
    """Reads the feeds of one source system.

    records: returns all rows of a feed, including every version.
    find_children: returns the rows of a child feed for the given parents, if the source supports that lookup.
    """

    records: Callable[[Feed], DataFrame]
    find_children: Callable[[Feed, DataFrame], DataFrame] | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, source_dir: str) -> Feeds:
        """Read feeds stored as ``<source_dir>/<feed name>.parquet``."""
        return cls(lambda feed: _read_feed(spark, source_dir, feed))

    @classmethod
    def from_pages(cls, pages: DataFrame, follow_cursors: bool = False) -> Feeds:
        """Parse feeds from API pages with `scan_pages`. Records without an id are skipped."""
        return cls(
            lambda feed: scan_pages(pages, feed, follow_cursors).dropna(subset=["id"])
        )

    @classmethod
    def from_landing(
        cls,
        spark: SparkSession,
        landing_dir: str,
        latest_pages: DataFrame | None = None,
    ) -> Feeds:
        """Parse feeds from the contents of a landing directory at read time.

        `latest_pages` are the most recently landed pages, raw or parsed. If given, list feeds are limited to those
        pages and child feeds to the parents they list. Child records are found regardless of when they landed.
        """

        def find_children(feed: Feed, parents: DataFrame) -> DataFrame:
            return cls.from_pages(
                resolve_child_pages(landing_dir, feed, parents, latest_pages),
                follow_cursors=True,
            ).records(feed)

        def read_records(feed: Feed) -> DataFrame:
            landed_feeds = cls.from_pages(
                (
                    read_landed(spark, landing_dir)
                    if latest_pages is None
                    else latest_pages
                ),
                follow_cursors=True,
            )
            if latest_pages is None or not feed.parent_key:
                return landed_feeds.records(feed)
            return find_children(feed, landed_feeds.ids(PARENT_FEEDS[feed], "parent"))

        return cls(read_records, find_children)

    def fetched(
        self, *, since: date | None = None, before: date | None = None
    ) -> Feeds:
        """Filter to versions fetched in ``[since, before)``. Meter readings have no fetch time and are all kept."""

        def read_in_period(
            reader: Callable[..., DataFrame], feed: Feed, *parents: DataFrame
        ) -> DataFrame:
            df = reader(feed, *parents)
            if feed.versioned and since:
                df = df.where(F.col("fetched_at") >= time_literal(since))
            if feed.versioned and before:
                df = df.where(F.col("fetched_at") < time_literal(before))
            return df

        return Feeds(
            partial(read_in_period, self.records),
            self.find_children and partial(read_in_period, self.find_children),
        )

    def among(self, ids: DataFrame) -> Feeds:
        """Filter to records whose id is in the ``wanted`` column of `ids`, keeping all their versions."""
        join_condition = F.col("id").eqNullSafe(ids["wanted"])
        return Feeds(
            lambda feed: self.records(feed).join(ids, join_condition, "left_semi")
        )

    def children(self, feed: Feed, parents: DataFrame) -> DataFrame:
        """Return a child feed's rows for the ids in the ``parent`` column. May include some rows of other parents."""
        if self.find_children:
            return self.find_children(feed, parents)
        parent_ids = parents.select(F.col("parent").alias(feed.parent_key))
        return self.records(feed).where(
            build_id_range_filter(parent_ids, feed.parent_key)
        )

    def current(self, feed: Feed, *columns: ColumnOrName) -> DataFrame:
        return get_latest_versions(self.records(feed), *columns)

    def changed(self, feed: Feed, cutoff: date | None) -> DataFrame:
        """Return the latest version of each record updated after `cutoff`, or of every record if it is None."""
        return get_latest_versions(
            filter_changed_since(self.records(feed), "lastUpdatedAt", cutoff)
        )

    def ids(self, feed: Feed, column_name: str) -> DataFrame:
        """Return the feed's distinct ids, aliased as `column_name`."""
        return self.records(feed).select(F.col("id").alias(column_name)).distinct()


Source = str | Feeds


def open_feeds(spark: SparkSession, source: Source) -> Feeds:
    """Open a directory of Parquet feeds, or return `source` unchanged if it is already a `Feeds`."""
    return source if isinstance(source, Feeds) else Feeds.from_folder(spark, source)
