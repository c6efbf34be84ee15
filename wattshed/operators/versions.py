"""Per-key ranking, deduplication and duplicate detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.values import ColumnOrName, as_column
from wattshed.operators.lookups import lookup


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per key, sorted by `order_by`, with a 1-based row number in `rank_col`.

    For limits up to 1,000, Spark applies the limit in each input partition before the shuffle, so a
    hot key shuffles at most `limit` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted by `order_by`. Null keys are treated as equal."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the highest `order_by` values per key, ranking nulls last."""
    return first_per_key(
        df, keys, [as_column(column).desc_nulls_last() for column in order_by]
    )


def group_size(
    df: DataFrame, keys: Sequence[str], count_col: str, at_least: int = 1
) -> DataFrame:
    """Add each group's row count as `count_col` and drop groups smaller than `at_least`. Keys must not be null.

    Counts are aggregated and joined back, since a window would shuffle an entire group to one task.
    """
    counts = df.groupBy(*keys).agg(F.count("*").alias(count_col))
    return lookup(df, counts.where(F.col(count_col) >= at_least), keys, "inner")


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key, with the number of occurrences in ``key_count``."""
    return group_size(df, keys, "key_count", at_least=2)
