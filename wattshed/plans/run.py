"""Run context and load logic shared by all jobs."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.values import null_if_zero
from wattshed.operators.incremental import INITIAL_CUTOFF, LOOKBACK
from wattshed.operators.lookups import lookup, resolve_key, resolve_status
from wattshed.operators.merge import MergeRule
from wattshed.operators.versions import latest_per_key
from wattshed.session import broadcast_if_small, run_concurrently
from wattshed.sources.catalog import READINGS, Feed
from wattshed.sources.feeds import Feeds, read_status_codes
from wattshed.sources.systems import FEED_SYSTEM, SourceSystem
from wattshed.transforms.meters import clean_readings
from wattshed.transforms.sessions import Alignment, filter_multi_day_sessions
from wattshed.warehouse.base import TableSpec, Warehouse
from wattshed.warehouse.stores import Destination, open_warehouse

_log = logging.getLogger(__name__)


def _next_run_number() -> int:
    return time.time_ns() // 1000


@dataclass(frozen=True)
class Run:
    """Execution context for jobs that load one source system's feeds into one warehouse.

    number: the run number recorded on written rows; must not decrease between runs. Defaults to the
        current epoch time in microseconds.
    kwh_per_unit: the factor that converts the system's meter readings to kWh; 0.001 if they are in Wh.
    align: how metered energy is aligned with a session's days; see `session_daily`.
    read_ahead: futures for the prefetched inputs of later jobs, keyed by reader function.
    """

    feeds: Feeds
    warehouse: Warehouse
    system: SourceSystem
    number: int = field(default_factory=_next_run_number)
    kwh_per_unit: float = 1.0
    align: Alignment = "ordinal"
    read_ahead: Mapping[Callable, Future] = field(default_factory=dict)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        warehouse: Destination = None,
        system: str = FEED_SYSTEM,
    ) -> Run:
        """Create a run over a folder of Parquet feeds. Defaults to a new warehouse in scratch space."""
        source_system = SourceSystem.named(read_status_codes(spark, folder), system)
        return cls(
            Feeds.from_folder(spark, folder),
            open_warehouse(spark, warehouse),
            source_system,
        )

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def next(self, feeds: Feeds | None = None) -> Run:
        """Create a subsequent run against the same warehouse."""
        return replace(
            self,
            feeds=feeds or self.feeds,
            number=max(_next_run_number(), self.number + 1),
        )

    def input[Rows](self, reader: Callable[[Run], Rows]) -> Rows:
        """Return the prefetched result of `reader`, or call it on this run if it was not prefetched."""
        return (
            self.read_ahead[reader].result()
            if reader in self.read_ahead
            else reader(self)
        )

    def side_by_side(self, *steps: Callable[[Run], object]) -> list:
        """Run independent steps concurrently to make use of idle executors."""
        return run_concurrently(self.spark, *(partial(step, self) for step in steps))

    def stored(self, table: TableSpec) -> DataFrame:
        """Read a table, filtered to this source system."""
        return self._own(self.warehouse.table(table).read())

    def greatest(self, table: TableSpec, column: str) -> object:
        """Return the maximum of a monotonically increasing column for this source system, or None."""
        return self.warehouse.table(table).greatest(
            column, {"source_system_id": self.system.id}
        )

    def written_since(self, table: TableSpec, run_number: int) -> DataFrame:
        """Return this source system's rows that were last written by run `run_number` or later."""
        return self._own(
            self.warehouse.table(table).read_from("written_by_run", run_number)
        )

    def cutoff(self, table: TableSpec) -> datetime:
        """Return the cutoff timestamp for this source system's next incremental load of a table."""
        watermark = self.greatest(table, table.cutoff_column)
        cutoff = INITIAL_CUTOFF if watermark is None else watermark - LOOKBACK
        _log.info(
            "%s needs the changes of %s after %s", table.name, self.system.name, cutoff
        )
        return cutoff

    def batch(
        self, feed: Feed, table: TableSpec, updated_after: date | None = None
    ) -> DataFrame:
        """Read a feed's current records, with an extra field for each undeclared column of the stored table."""
        extra_fields = [
            col
            for col in self.warehouse.table(table).columns()
            if col.name not in table.schema.names
        ]
        return self.feeds.changed(feed.with_further(extra_fields), updated_after)

    def readings_for(self, sessions: DataFrame) -> DataFrame:
        """Return the cleaned meter readings needed to split cleaned sessions by day. May return a superset."""
        parent_ids = filter_multi_day_sessions(sessions).selectExpr(
            "session_id AS parent"
        )
        return clean_readings(
            self.feeds.children(READINGS, parent_ids), self.kwh_per_unit
        )

    def resolve(self, table: TableSpec, batch: DataFrame) -> DataFrame:
        """Resolve source ids to foreign keys and status strings to codes, according to the table spec."""
        df = batch
        for column, parent in table.foreign_keys.items():
            source_ids = batch.select(null_if_zero(column).alias("source_id"))
            keys = self._keys(parent, source_ids)
            if table.bucket_by and not parent.bucket_by:
                # Without a broadcast hint, Spark shuffles the whole batch before detecting that the dimension is small.
                keys = broadcast_if_small(keys, self.stored(parent).count())
            df = resolve_key(df, column, keys)
        for column, dictionary in table.statuses.items():
            df = resolve_status(df, column, self.system.dictionary(dictionary))
        return df.dropna(subset=list(table.required)) if table.required else df

    def write(
        self, table: TableSpec, df: DataFrame, rule: MergeRule = MergeRule()
    ) -> None:
        """Add source system and run audit columns, then upsert the rows. Keys must be unique in `df`."""
        audit = {
            "source_system_id": self.system.id,
            "created_by_run": self.number,
            "written_by_run": self.number,
        }
        with_audit = df.withColumns(
            {name: F.lit(value) for name, value in audit.items()}
        )
        target = self.warehouse.table(table)
        insert_only_columns = {"created_by_run"}.intersection(target.columns().names)
        target.upsert(
            with_audit,
            replace(
                rule,
                protected=(*rule.protected, *insert_only_columns),
                check_keys=False,
            ),
        )
        _log.info("run %d loaded %s for %s", self.number, table.name, self.system.name)

    def load(
        self, table: TableSpec, df: DataFrame, rule: MergeRule = MergeRule()
    ) -> None:
        self.write(table, self.resolve(table, df), rule)

    def outcome(self) -> Column:
        """Return a column with each row's outcome in this run: ``inserted``, ``updated`` or ``untouched``."""
        return (
            F.when(F.col("created_by_run") == self.number, "inserted")
            .when(F.col("written_by_run") == self.number, "updated")
            .otherwise("untouched")
            .alias("outcome")
        )

    def read_back(
        self, table: TableSpec, aliases: Mapping[str, str], df: DataFrame | None = None
    ) -> DataFrame:
        """Add a source id column for each foreign key in `aliases` to `df`, which defaults to the stored rows."""
        df = self.stored(table) if df is None else df
        for column, alias in aliases.items():
            parents = self.stored(table.foreign_keys[column])
            df = lookup(
                df,
                parents.select(
                    F.col("id").alias(column), F.col("source_id").alias(alias)
                ),
                column,
            )
        return df

    def _keys(self, table: TableSpec, source_ids: DataFrame) -> DataFrame:
        """Return one stored row per source id, covering at least `source_ids`.

        For tables that grow over time, only the relevant buckets are read. Tables keyed by name have a
        row for every historical name of an id, so they are deduplicated to the most recently written row.
        """
        if table.bucket_by == "source_id":
            return self._own(self.warehouse.table(table).read_near(source_ids))
        if "source_id" in table.keys:
            return self.stored(table)
        return latest_per_key(
            self.stored(table), ["source_id"], ["written_by_run", "id"]
        )

    def _own(self, df: DataFrame) -> DataFrame:
        return df.where(F.col("source_system_id") == self.system.id)
