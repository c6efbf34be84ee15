"""Many-to-one lookup joins: source ids to warehouse keys, and status strings to codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.values import loose_id, null_if_zero


def _mask_partitioning(column: str) -> Column:
    """Wrap a column in an identity expression that no existing partitioning satisfies."""
    return F.greatest(column, column)


def lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on identically named columns whose values may be heavily skewed in `df`.

    No broadcast hint is used: Spark broadcasts `table` if its measured size is small and shuffles
    otherwise. Adaptive query execution then splits skewed partitions, but only if both sides
    come directly from a shuffle and no later step relies on the join's partitioning. A table that
    was just deduplicated by the join key breaks the first condition, and a subsequent ``groupBy`` the
    second. Wrapping the join keys in `_mask_partitioning` preserves both.
    """
    key_aliases = {
        name: f"_match_{name}" for name in ([on] if isinstance(on, str) else on)
    }
    condition = [
        _mask_partitioning(name) == _mask_partitioning(alias)
        for name, alias in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def resolve_key(df: DataFrame, column: str, keys_df: DataFrame) -> DataFrame:
    """Replace the source ids in `column` with warehouse ids; null, 0 and unknown ids become null.

    `keys_df` must have one row per ``source_id`` with its warehouse ``id``.
    """
    mapping_df = keys_df.where(F.col("source_id") != 0).select(
        F.col("source_id").alias(column), F.col("id").alias("_key")
    )
    return lookup(df, mapping_df, column).withColumn(column, F.col("_key")).drop("_key")


def resolve_status(df: DataFrame, column: str, statuses_df: DataFrame) -> DataFrame:
    """Replace the status strings in `column` with the lowest matching ``id`` in `statuses_df`.

    Matching is case-insensitive but whitespace-sensitive. Null matches a null ``source_status``, and
    unmatched statuses become null.
    """
    codes_df = statuses_df.groupBy(F.lower("source_status").alias("_text")).agg(
        F.min("id").alias("_code")
    )
    joined_df = df.join(codes_df, F.lower(column).eqNullSafe(F.col("_text")), "left")
    return joined_df.withColumn(column, F.col("_code")).drop("_text", "_code")


def parse_id_column(df: DataFrame, column: str) -> Column:
    """Parse a numeric or string column as ids, returning null where there is no valid id."""
    is_string = df.select(column).dtypes[0][1] == "string"
    return loose_id(column) if is_string else null_if_zero(column)


def distinct_valid_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct valid ids in `column` as ``source_id``, parsing each distinct raw value only once."""
    raw_ids_df = df.select(F.col(column).alias("source_id")).distinct()
    return (
        raw_ids_df.select(parse_id_column(raw_ids_df, "source_id").alias("source_id"))
        .dropna()
        .distinct()
    )


def key_semi_join(dimension_df: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Return the dimension rows whose ``source_id`` is referenced by `column` in the batch."""
    return dimension_df.join(
        distinct_valid_ids(batch, column), "source_id", "left_semi"
    )
