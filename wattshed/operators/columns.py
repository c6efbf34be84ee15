"""Column transformations that require no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from wattshed.functions.text import without_controls
from wattshed.functions.values import finite_or_null, quoted


def check_columns(df: DataFrame, required_columns: Iterable[str]) -> None:
    missing_columns = sorted(set(required_columns) - set(df.columns))
    if missing_columns:
        raise ValueError(
            f"unknown columns {missing_columns}; the columns are {df.columns}"
        )


def reshape(
    df: DataFrame, renames: Mapping[str, str], drop: Sequence[str] = ()
) -> DataFrame:
    """Drop columns, then rename others. Missing columns are ignored and unlisted columns are unchanged."""
    return df.drop(*drop).withColumnsRenamed(dict(renames))


def flatten_struct(df: DataFrame, column: str, drop: Sequence[str] = ()) -> DataFrame:
    """Flatten a struct column, if present, into columns named ``<column>_<field>``."""
    if column not in df.columns:
        return df
    fields = [name for name in df.schema[column].dataType.names if name not in drop]
    return df.withColumns(
        {f"{column}_{name}": F.col(column)[name] for name in fields}
    ).drop(column)


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every floating-point column."""
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name in columns_of_type(df, DoubleType, FloatType)
        }
    )


def scrub_text(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Remove control characters from every string column, optionally counting them in column `count_as`."""
    column_exprs = {
        name: without_controls(name) for name in columns_of_type(df, StringType)
    }
    if count_as:
        raw_text = F.concat_ws("", *column_exprs)
        cleaned_text = F.concat_ws("", *column_exprs.values())
        column_exprs[count_as] = (F.length(raw_text) - F.length(cleaned_text)).cast(
            "bigint"
        )
    return df.withColumns(column_exprs)


def conform_schema(batch: DataFrame, schema: StructType) -> DataFrame:
    """Select the batch columns present in `schema` and cast them to its types, replacing NaN and infinity with null."""
    batch_columns = batch.columns
    target_types = {
        quoted(field.name): field.dataType.simpleString()
        for field in schema
        if field.name in batch_columns
    }
    if not target_types:
        raise ValueError(
            f"the batch shares no column with the table: {batch_columns} against {schema.names}"
        )
    return normalize_nulls(batch).selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in target_types.items())
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union one or more batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
