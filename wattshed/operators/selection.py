"""Parameterized table reads for callers that supply column names and filter values at runtime.

For database tables, work is pushed down so that only the result is transferred. Operations where a database
may differ from Spark, such as the minimum of a string column, run in Spark so that all backends agree.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DatetimeType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
)

from wattshed.functions.values import prevent_pushdown
from wattshed.operators.columns import check_columns

Conditions = Mapping[str, object]

_MOMENTS = ("avg", "var_pop", "var_samp", "stddev_pop", "stddev_samp")


def _build_predicate(name: str, value: object) -> Column:
    if value is None:
        return F.col(name).isNull()
    if isinstance(value, (list, tuple, set, frozenset)):
        values = [item for item in value if item is not None]
        return F.col(name).isin(*values) if values else F.lit(False)
    return F.col(name) == value


def apply_filters(df: DataFrame, conditions: Conditions | None) -> DataFrame:
    """Return rows matching all conditions: ``=`` for a scalar, ``IN`` for a collection, ``IS NULL`` for None."""
    conditions = conditions or {}
    check_columns(df, conditions)
    for name, value in conditions.items():
        df = df.where(_build_predicate(name, value))
    return df


def fetch(
    table: DataFrame,
    columns: Sequence[str],
    where: Conditions | None = None,
    *,
    distinct: bool = False,
) -> DataFrame:
    """Select `columns` from the matching rows. Projection, filters and `distinct` are pushed down to the source."""
    if not columns:
        raise ValueError("choose at least one column")
    check_columns(table, columns)
    selected = apply_filters(table, where).select(*columns)
    return selected.distinct() if distinct else selected


def _aggregate_argument(func: str, name: str, kind: DataType) -> Column:
    """Build an aggregate's input expression, allowing pushdown only where the database result matches Spark's."""
    value = F.col(name)
    if isinstance(kind, (DoubleType, FloatType)):
        # Use finite bounds because some databases cannot represent infinity.
        value = F.when(value.between(-sys.float_info.max, sys.float_info.max), value)
    if func == "count" or (
        func in ("min", "max") and isinstance(kind, (NumericType, DatetimeType))
    ):
        return value
    if func in ("sum", *_MOMENTS) and isinstance(
        kind, (IntegralType, DoubleType, FloatType)
    ):
        # Widen the type: a database may aggregate in the column's type, overflowing sums and truncating averages.
        return value.cast(
            "bigint" if func == "sum" and isinstance(kind, IntegralType) else "double"
        )
    return prevent_pushdown(value)


def named_aggregates(
    table: DataFrame, aggregations: Mapping[str, str], where: Conditions | None = None
) -> DataFrame:
    """Return one row with a ``<function>_<column>`` column per aggregation, ignoring nulls, NaN and infinity.

    `aggregations` maps columns to any single-argument Spark SQL aggregate, such as ``{"energy": "sum"}``.
    Counts, numeric and datetime min/max, sums, means and variances are pushed down to the database. If any
    other aggregate is requested, only the filters are pushed down.
    """
    if not aggregations:
        raise ValueError("choose at least one aggregate")
    df = fetch(table, list(aggregations), where)
    agg_exprs = [
        F.call_function(
            func, _aggregate_argument(func.lower(), name, df.schema[name].dataType)
        ).alias(f"{func}_{name}")
        for name, func in aggregations.items()
    ]
    try:
        return df.agg(*agg_exprs)
    except AnalysisException as error:
        raise ValueError(
            f"not every one of {dict(aggregations)} is an aggregate that suits its column"
        ) from error


def max_value(table: DataFrame, column: str, where: Conditions | None = None) -> object:
    """Return the maximum of `column` over the matching rows, or None if there is no value."""
    return named_aggregates(table, {column: "max"}, where).first()[0]
