"""Source systems and their status dictionaries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.operators.columns import union_batches

# Default source system names for the Parquet feeds and the API pages.
FEED_SYSTEM = "PLATFORM_A"
PAGE_SYSTEM = "PLATFORM_B"


def union_status_dictionaries(
    systems: DataFrame, dictionaries: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the status codes from a warehouse that has a `systems` table and one table per dictionary.

    `systems` has ``id`` and ``source_name``; each dictionary has ``id``, ``source_status`` and
    ``source_entity``. Systems with no entries are still included.
    """
    entries = union_batches(
        table.select(
            "id", F.lit(name).alias("dictionary"), "source_status", "source_entity"
        )
        for name, table in dictionaries.items()
    )
    return entries.join(
        systems.selectExpr("id AS source_entity", "source_name"),
        "source_entity",
        "right",
    )


class UnknownSourceSystemError(LookupError):
    """Raised when a source system is not found in the status codes."""


@dataclass(frozen=True)
class SourceSystem:
    """An upstream platform that produces records. Ids and status strings are scoped to each system."""

    id: int
    name: str
    status_codes: DataFrame

    @classmethod
    def named(cls, status_codes: DataFrame, name: str) -> SourceSystem:
        """Look up a system by name, using the lowest matching ``source_entity`` as its id."""
        entries = status_codes.where(F.col("source_name") == name)
        first = entries.select("source_entity").orderBy("source_entity").first()
        if first is None:
            raise UnknownSourceSystemError(f"unknown source system {name!r}")
        return cls(
            first.source_entity,
            name,
            status_codes.where(F.col("source_entity") == first.source_entity),
        )

    def dictionary(self, name: str) -> DataFrame:
        """Return this system's entries in the given status dictionary."""
        return self.status_codes.where(F.col("dictionary") == name).select(
            "id", "source_status"
        )
