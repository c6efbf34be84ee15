"""Gap-free row numbering at any scale, without a single-partition sort.

An integer column is split into ranges of similar size. Rows are numbered within their range and
offset by the row count of the preceding ranges. The result does not depend on the cut points, and
because they are fixed values rather than partition ids, it is also deterministic across task retries.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.values import ColumnOrName, as_column

SMALLEST_RANGE = 50_000
MOST_RANGES = 20_000
_SAMPLES_PER_RANGE = 100
# Up to this many cut points, a linear scan is faster than a binary search, which lacks codegen support.
_FEW_CUTS = 8


def find_cut_points(
    df: DataFrame,
    column: str,
    size: int | None = None,
    min_range_rows: int | None = None,
) -> list[int]:
    """Return ascending cut points that split a column into one range per shuffle partition, or fewer for small inputs.

    Cut points only affect load balancing, so they are estimated from a bounded sample. Pass the row count
    as `size` if it is known. For wide rows, pass `min_range_rows` to lower the minimum rows per range.
    """
    size = df.count() if size is None else size
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(
        num_partitions, MOST_RANGES, size // (min_range_rows or SMALLEST_RANGE)
    )
    if num_ranges < 2:
        return []
    sample_df = df.select(column).sample(
        min(1.0, _SAMPLES_PER_RANGE * num_ranges / size), seed=0
    )
    quantiles = _array_literal(
        [index / num_ranges for index in range(1, num_ranges)], "double"
    )
    return sorted(
        set(
            sample_df.agg(
                F.percentile_approx(column, quantiles, 10 * num_ranges)
            ).first()[0]
            or []
        )
    )


def _array_literal(values: Sequence[float], element_type: str = "bigint") -> Column:
    """Build an array literal that is sent to the JVM in one call regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def range_index(column: ColumnOrName, cuts: Sequence[int]) -> Column:
    """Count the cut points below the value, using binary search if there are many. Null maps to range 0."""
    value = as_column(column)
    if len(cuts) <= _FEW_CUTS:
        return sum((F.when(value > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    cuts_array = _array_literal(cuts)
    strides = _array_literal(
        [1 << bit for bit in reversed(range(len(cuts).bit_length()))], "int"
    )

    def advance_index(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(cuts_array, index + stride - 1) < value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance_index)


def with_range_index(
    df: DataFrame, name: str, column: ColumnOrName, cuts: Sequence[int]
) -> DataFrame:
    """Add the `range_index` as a column. Each binary search step is a projection, so Spark can use codegen."""
    if len(cuts) <= _FEW_CUTS:
        return df.withColumn(name, range_index(column, cuts))
    cuts_array = _array_literal(cuts)
    index = F.col(name)
    indexed_df = df.withColumn(name, F.lit(0))
    for stride in (1 << bit for bit in reversed(range(len(cuts).bit_length()))):
        step = F.when(
            F.get(cuts_array, index + (stride - 1)) < as_column(column), stride
        ).otherwise(0)
        indexed_df = indexed_df.withColumn(name, index + step)
    return indexed_df


def repartition_by_range(df: DataFrame, column: str, cuts: Sequence[int]) -> DataFrame:
    """Create one partition per range, indexed by ``_range``. Joins and windows on that column then need no shuffle."""
    return with_range_index(df, "_range", column, cuts).repartitionById(
        len(cuts) + 1, "_range"
    )


def global_row_number(
    df: DataFrame, order_cols: Sequence[str], cuts: Sequence[int], after: int = 0
) -> Column:
    """Build the row number expression used by `number_rows`. Apply it to the same rows after `repartition_by_range`."""
    range_counts = (
        dict(
            with_range_index(df, "_range", order_cols[0], cuts)
            .groupBy("_range")
            .count()
            .collect()
        )
        if cuts
        else {}
    )
    offsets = accumulate(
        (range_counts.get(index, 0) for index in range(len(cuts))), initial=after
    )
    return F.get(_array_literal(list(offsets)), "_range") + F.row_number().over(
        Window.partitionBy("_range").orderBy(*order_cols)
    )


def number_rows(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str,
    *,
    after: int = 0,
    cuts: Sequence[int] | None = None,
) -> DataFrame:
    """Number all rows ``after + 1, after + 2, ...`` by `order_cols`, the first of which must be an integer column.

    `order_cols` must uniquely identify each row. Pass `cuts` to skip the pass that computes them.
    """
    cuts = find_cut_points(df, order_cols[0]) if cuts is None else cuts
    row_number = global_row_number(df, order_cols, cuts, after)
    return (
        repartition_by_range(df, order_cols[0], cuts)
        .withColumn(name, row_number)
        .drop("_range")
    )


def number_rows_per_key(
    df: DataFrame,
    key: str,
    order_col: str,
    name: str,
    cuts: Sequence[int] | None = None,
) -> DataFrame:
    """Number the rows of each non-null key from 1, ordered by an integer column that is unique within the key.

    To handle skew, a key's rows are distributed across ranges; only its per-range counts go to a single task.
    """
    cuts = find_cut_points(df, order_col) if cuts is None else cuts
    indexed_df = df.withColumn("_range", range_index(order_col, cuts))
    offset = F.sum("count").over(Window.partitionBy(key).orderBy("_range")) - F.col(
        "count"
    )
    offsets_df = (
        indexed_df.groupBy(key, "_range")
        .count()
        .select(key, "_range", offset.alias("_offset"))
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(key, "_range").orderBy(order_col)
    )
    numbered_df = indexed_df.join(offsets_df, [key, "_range"]).withColumn(
        name, F.col("_offset") + local_row_number
    )
    return numbered_df.select(*df.columns, name)
