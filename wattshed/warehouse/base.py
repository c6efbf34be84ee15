"""Table specifications and interfaces shared by all storage backends."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattshed.operators.merge import MergeRule
from wattshed.operators.selection import Conditions


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Schema and load settings for a warehouse table.

    columns: the schema as a DDL string. An ``id`` column is a surrogate key generated by the backend.
    keys: the natural key used for upserts.
    id_order: the sort order for assigning surrogate keys to new rows. The first column must be an integer.
    bucket_by: an integer key column that generally increases over time. Parquet tables are
        range-partitioned on it, so a load rewrites only the affected ranges.
    foreign_keys: columns whose source ids are resolved to surrogate keys of the referenced table.
    required: columns that must be non-null for a row to be loaded.
    statuses: string columns that are stored as codes from the given status dictionary.
    cutoff_column: the timestamp column used as the high-water mark for incremental loads.
    """

    name: str
    columns: str
    keys: tuple[str, ...]
    id_order: tuple[str, ...] = ("source_id",)
    bucket_by: str | None = None
    foreign_keys: Mapping[str, TableSpec] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    statuses: Mapping[str, str] = field(default_factory=dict)
    cutoff_column: str | None = None

    def __post_init__(self) -> None:
        if self.bucket_by and self.bucket_by not in self.keys:
            raise ValueError(
                f"{self.name} must be bucketed by a key column, or updates could move its rows"
            )

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


class Table(Protocol):
    def columns(self) -> StructType:
        """Return the stored schema, or the declared schema if the table has not been written yet."""

    def add_columns(self, columns: StructType) -> None:
        """Add any of the given columns that are missing from the table. They are null in existing rows."""

    def read(self) -> DataFrame:
        """Read all rows. Return an empty DataFrame with the table's schema if it has not been written yet."""

    def read_near(self, keys: DataFrame) -> DataFrame:
        """Read at least the rows whose ``bucket_by`` value occurs in `keys`, pruning others where worthwhile."""

    def read_from(self, column: str, lower_bound: int) -> DataFrame:
        """Read rows where `column` is at least `lower_bound`. The column must increase across writes."""

    def greatest(self, column: str, where: Conditions | None = None) -> object:
        """Return the maximum of `column` over matching rows, or None. The column must increase across writes."""

    def upsert(self, batch: DataFrame, rule: MergeRule = MergeRule()) -> None:
        """Project the batch onto the table's columns and atomically merge it by key.

        Raises `DuplicateKeyError` and leaves the table unchanged if the batch contains duplicate keys.
        """


class Warehouse(Protocol):
    spark: SparkSession

    def table(self, spec: TableSpec) -> Table:
        """Return the table for the given spec."""
