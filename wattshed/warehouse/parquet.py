"""Parquet warehouse backend with atomic writes.

Each table is range-partitioned on an id that tends to increase over time. Partitions are narrow for recent
ids, which most batches affect, and wider for older ones. A write stores the changed partitions in a new folder,
then commits a small numbered version file containing the schema and the path of each partition.
Readers use the latest version, so they never see a partial write, and an existing DataFrame is unaffected by
later commits. Unaffected partitions are neither read nor copied. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from bisect import bisect_left
from collections import deque
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from posixpath import dirname

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattshed.files import FileSystemClient
from wattshed.functions.times import epoch_micros
from wattshed.operators.columns import conform_schema
from wattshed.operators.merge import MergeRule, check_batch, get_changed_keys, upsert
from wattshed.operators.numbering import find_cut_points, range_index, with_range_index
from wattshed.operators.selection import Conditions, max_value
from wattshed.session import cached, empty_dataframe, new_scratch_path
from wattshed.warehouse.base import TableSpec

# Approximate number of ids in the narrowest and widest range partitions.
NARROWEST_RANGE = 1_000
WIDEST_RANGE = 1_000_000

# Fractions of a batch, measured from its highest id, at which the last partition may be split.
_NEWEST_SHARES = [3.0**-power for power in range(1, 8)]
# Up to this many partitions, pruning or repartitioning costs more than it saves.
_FEW_RANGES = 8
_PLAIN_FILES = "*.parquet"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _TableSnapshot:
    """Metadata for one committed version of a table.

    cuts: the inclusive upper id bound of each partition except the last.
    paths: the path of each partition, or None if it is empty.
    highest: for each write still referenced, the maximum value of each column that increases over time.
    """

    schema: dict
    number: int = 0
    last_id: int | None = 0
    cuts: list[int] = field(default_factory=list)
    paths: list[str | None] = field(default_factory=lambda: [None])
    highest: dict[str, dict[str, int]] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def ceilings(self, column: str) -> dict[int, float]:
        """Return an upper bound on `column` for each stored partition, or infinity if it has no statistics."""
        partition_stats = {
            index: self.highest.get(dirname(path), {})
            for index, path in enumerate(self.paths)
            if path
        }
        return {
            index: stats.get(column, math.inf)
            for index, stats in partition_stats.items()
        }


def _as_number(value: object) -> int:
    return epoch_micros(value) if isinstance(value, date) else value


class ParquetTable:
    """A versioned table in a folder. Plain Parquet files written there by another program are its initial data.

    The stored schema takes precedence over the spec and may have more or fewer columns.
    """

    def __init__(self, warehouse: ParquetWarehouse, spec: TableSpec):
        self.spark = warehouse.spark
        self.folder = f"{warehouse.folder}/{spec.name}"
        self.spec = spec
        self._warehouse = warehouse
        self._files = FileSystemClient(self.spark)

    def columns(self) -> StructType:
        return self._newest().columns

    def add_columns(self, columns: StructType) -> None:
        version = self._newest()
        new_columns = [
            column for column in columns if column.name not in version.columns.names
        ]
        if new_columns:
            self._publish(
                replace(
                    version,
                    schema=StructType([*version.columns, *new_columns]).jsonValue(),
                )
            )

    def read(self) -> DataFrame:
        version = self._newest()
        return self._read(version, range(len(version.paths)))

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        version = self._newest()
        partitions = range(len(version.paths))
        return self._read(
            version,
            (
                self._ranges_of(version, keys_df)
                if len(partitions) > _FEW_RANGES
                else partitions
            ),
        )

    def read_from(self, column: str, lower_bound: int) -> DataFrame:
        version = self._newest()
        partitions = [
            index
            for index, upper_bound in version.ceilings(column).items()
            if upper_bound >= lower_bound
        ]
        return self._read(version, partitions).where(F.col(column) >= lower_bound)

    def greatest(self, column: str, where: Conditions | None = None) -> object:
        """Return the maximum of `column`. Scan the write with the highest bound, then any that may exceed the result."""
        version = self._newest()
        upper_bounds = version.ceilings(column)
        if not upper_bounds:
            return None

        def scan_max(threshold: float) -> object:
            df = self._read(
                version,
                [index for index, bound in upper_bounds.items() if bound >= threshold],
            )
            return max_value(df, column, where)

        max_bound = max(upper_bounds.values())
        candidate = scan_max(max_bound)
        lower_bound = -math.inf if candidate is None else _as_number(candidate)
        return (
            scan_max(lower_bound)
            if any(lower_bound < bound < max_bound for bound in upper_bounds.values())
            else candidate
        )

    def owned_by(self, keys_df: DataFrame) -> DataFrame:
        """Return exactly the rows whose ``bucket_by`` value occurs in `keys_df`."""
        return self.read_near(keys_df).join(keys_df, self.spec.bucket_by, "left_semi")

    def upsert(self, batch: DataFrame, rule: MergeRule = MergeRule()) -> None:
        """Upsert a batch by key. New keys get consecutive ids; an empty batch changes nothing."""
        version, spec = self._newest(), self.spec
        has_ids = "id" in version.columns.names
        if has_ids and version.last_id is None:
            version = replace(
                version, last_id=self.read().agg(F.max("id")).first()[0] or 0
            )
        with cached(conform_schema(batch.drop("id"), version.columns)) as source_df:
            check_batch(source_df, spec.keys, rule)
            affected, new_cuts, row_count = self._measure(version, source_df)
            if rule.newest_by and len(affected) > 1:
                affected = self._ranges_of(
                    version,
                    get_changed_keys(
                        self._read(version, affected), source_df, spec.keys, rule
                    ),
                )
                source_df = source_df.where(
                    range_index(self._id(), version.cuts).isin(affected)
                )
            _log.info(
                "merging %d rows into %d ranges of %s",
                row_count,
                len(affected),
                spec.name,
            )
            cuts = (
                find_cut_points(source_df, spec.id_order[0], row_count)
                if has_ids
                else None
            )
            target_df = self._read(version, affected)
            is_large = bool(cuts) or len(affected) > _FEW_RANGES
            by_range = has_ids and is_large and spec.bucket_by == spec.id_order[0]
            if by_range:
                cuts = sorted({*cuts, *find_cut_points(target_df, spec.bucket_by)})
                by_range = bool(cuts)
            id_options = {
                "id_order": spec.id_order,
                "last_id": version.last_id,
                "cuts": cuts,
            }
            merged_df = upsert(
                target_df, source_df, spec.keys, rule, by_range=by_range, **id_options
            )
            self._write(version, merged_df, affected, new_cuts, grouped=by_range)

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace all rows matching `keys_df` with `df`. Row counts may differ, and no ids are generated."""
        version = self._newest()
        affected, new_cuts, _ = self._measure(version, keys_df)
        unmatched_df = self._read(version, affected).join(
            keys_df, self.spec.bucket_by, "left_anti"
        )
        merged_df = unmatched_df.unionByName(
            conform_schema(df, version.columns), allowMissingColumns=True
        )
        self._write(version, merged_df, affected, new_cuts)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with `df` and recompute the partition boundaries. No ids are generated."""
        version = replace(self._newest(), cuts=[], paths=[None])
        df = self._read(version, []).unionByName(
            conform_schema(df, version.columns), allowMissingColumns=True
        )
        self._write(
            version,
            df,
            [0],
            self._measure(version, df)[1] if self.spec.bucket_by else [],
        )

    def unused_folders(self) -> list[str]:
        """List folders of superseded partitions and failed writes. They can be deleted while no job uses the table."""
        active_paths = set(filter(None, self._newest().paths))
        active_dirs, unused = set(map(dirname, active_paths)), []
        for write_dir in (
            f"data/{name}" for name in self._files.names(f"{self.folder}/data")
        ):
            paths = (
                f"{write_dir}/{name}"
                for name in self._files.names(f"{self.folder}/{write_dir}")
            )
            unused += (
                [path for path in paths if path not in active_paths]
                if write_dir in active_dirs
                else [write_dir]
            )
        return [f"{self.folder}/{path}" for path in unused]

    def _id(self) -> Column:
        return (
            F.col(self.spec.bucket_by) if self.spec.bucket_by else F.lit(None)
        ).cast("bigint")

    def _ranges_of(self, version: _TableSnapshot, df: DataFrame) -> list[int]:
        return df.agg(F.collect_set(range_index(self._id(), version.cuts))).first()[0]

    def _measure(
        self, version: _TableSnapshot, df: DataFrame
    ) -> tuple[list[int], list[int], int]:
        """Compute the affected partitions, new cut points and row count of `df` in a single pass.

        Sampling cut points by id hash bounds the partition sizes regardless of how the ids are distributed.
        """
        min_range_size = self._warehouse.narrowest_range

        def sample_ids(modulus: int) -> Column:
            return F.when(F.xxhash64(self._id()) % modulus == 0, self._id())

        if not self.spec.bucket_by:
            row_count = df.count()
            return list(range(len(version.paths))) if row_count else [], [], row_count
        affected, row_count, cuts, max_sampled_id, quantiles = (
            with_range_index(df, "id_range", self._id(), version.cuts)
            .agg(
                F.collect_set("id_range"),
                F.count("*"),
                F.collect_set(sample_ids(WIDEST_RANGE)),
                F.max(sample_ids(min_range_size)),
                F.percentile_approx(
                    self._id(), [1 - fraction for fraction in _NEWEST_SHARES]
                ),
            )
            .first()
        )
        tail_cuts = [
            cut
            for cut, fraction in zip(quantiles or [], _NEWEST_SHARES)
            if row_count * fraction >= min_range_size
        ] or [max_sampled_id]
        cuts += [
            cut
            for cut in tail_cuts
            if cut is not None and bisect_left(version.cuts, cut) == len(version.cuts)
        ]
        return affected, cuts, row_count

    def _version_file(self, number: int) -> str:
        return f"{self.folder}/versions/{number:012d}.json"

    def _newest(self) -> _TableSnapshot:
        """Load the latest snapshot. Version numbers have no gaps, so a binary search avoids listing the folder."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
        if latest_number:
            return _TableSnapshot(
                **json.loads(self._files.read_text(self._version_file(latest_number)))
            )
        if any(name.endswith(".parquet") for name in self._files.names(self.folder)):
            unversioned_df = self.spark.read.option("mergeSchema", True).parquet(
                f"{self.folder}/{_PLAIN_FILES}"
            )
            return _TableSnapshot(
                unversioned_df.schema.jsonValue(), last_id=None, paths=[_PLAIN_FILES]
            )
        return _TableSnapshot(self.spec.schema.jsonValue())

    def _read(self, version: _TableSnapshot, partitions: Iterable[int]) -> DataFrame:
        folders = [
            f"{self.folder}/{version.paths[index]}"
            for index in partitions
            if version.paths[index]
        ]
        if not folders:
            return empty_dataframe(self.spark, version.columns)
        return self.spark.read.schema(version.columns).parquet(*folders)

    def _write(
        self,
        base: _TableSnapshot,
        df: DataFrame,
        affected: Collection[int],
        new_cuts: Iterable[int],
        grouped: bool = False,
    ) -> None:
        """Overwrite the `affected` partitions with `df`, splitting them at `new_cuts`.

        Set `grouped` if `df` is already clustered by id range, so it produces few files without another shuffle.
        """
        if base.number and not affected:
            return
        affected = set(affected)
        cuts = sorted(
            {
                *base.cuts,
                *(cut for cut in new_cuts if bisect_left(base.cuts, cut) in affected),
            }
        )
        base_indices = [bisect_left(base.cuts, cut) for cut in (*cuts, math.inf)]
        df = with_range_index(df, "id_range", self._id(), cuts)
        if (
            not grouped
            and sum(base_index in affected for base_index in base_indices) > _FEW_RANGES
        ):
            df = df.hint("rebalance", "id_range")
        write_dir = f"data/{uuid.uuid4().hex}"
        observation = Observation()
        stats_columns = [
            name
            for name in ("id", "written_by_run", self.spec.cutoff_column)
            if name in df.columns
        ]
        if stats_columns:
            df = df.observe(
                observation, *(F.max(name).alias(name) for name in stats_columns)
            )
        df.write.partitionBy("id_range").parquet(f"{self.folder}/{write_dir}")

        partition_dirs = self._files.names(f"{self.folder}/{write_dir}")
        new_paths = {
            int(name.removeprefix("id_range=")): f"{write_dir}/{name}"
            for name in partition_dirs
        }
        if any(base_indices[index] not in affected for index in new_paths):
            raise ValueError(
                f"rows for {self.spec.name} lie outside the ranges that were to be replaced"
            )
        paths = [
            new_paths.get(index) if base_index in affected else base.paths[base_index]
            for index, base_index in enumerate(base_indices)
        ]
        max_values = {
            name: _as_number(value)
            for name, value in (observation.get if stats_columns else {}).items()
            if value is not None
        }
        active_dirs = {dirname(path) for path in paths if path}
        stats = {
            name: values
            for name, values in {**base.highest, write_dir: max_values}.items()
            if name in active_dirs
        }
        last_id = max(base.last_id or 0, max_values.get("id", 0))
        self._publish(
            replace(base, last_id=last_id, cuts=cuts, paths=paths, highest=stats)
        )
        self._warehouse.prune(self.folder, new_paths.values(), paths)

    def _publish(self, snapshot: _TableSnapshot) -> None:
        """Commit `snapshot` as the next version. Fails if another write was committed since its base was read."""
        version = replace(snapshot, number=snapshot.number + 1)
        self._files.publish_text(
            self._version_file(version.number), json.dumps(asdict(version))
        )


class ParquetWarehouse:
    """A warehouse with one subfolder per table. `folder` defaults to a new folder in scratch space.

    If `keep_versions` is set, partitions both written and superseded through this instance are deleted
    that many writes later, so a streaming job does not accumulate stale copies. Nothing else is ever deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        narrowest_range: int = NARROWEST_RANGE,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "warehouse")
        self.narrowest_range = narrowest_range
        self.keep_versions = keep_versions
        self._own_ranges: dict[str, tuple[set[str], deque[set[str]]]] = {}

    def table(self, spec: TableSpec) -> ParquetTable:
        return ParquetTable(self, spec)

    def unused_folders(self) -> list[str]:
        """List the unused folders of all tables."""
        specs = (
            TableSpec(name, "id BIGINT", ("id",))
            for name in FileSystemClient(self.spark).names(self.folder)
        )
        return [
            folder for spec in specs for folder in self.table(spec).unused_folders()
        ]

    def prune(
        self,
        table_folder: str,
        new_paths: Iterable[str],
        active_paths: Iterable[str | None],
    ) -> None:
        """Track a table's newly written partitions and delete tracked ones superseded `keep_versions` writes ago."""
        if self.keep_versions is None:
            return
        tracked_paths, superseded = self._own_ranges.setdefault(
            table_folder, (set(), deque())
        )
        superseded.append(tracked_paths.difference(active_paths))
        tracked_paths -= superseded[-1]
        tracked_paths.update(new_paths)
        if len(superseded) > self.keep_versions:
            for path in superseded.popleft():
                FileSystemClient(self.spark).remove(f"{table_folder}/{path}")
