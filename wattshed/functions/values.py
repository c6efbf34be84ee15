"""Lenient parsers for the numbers, ids, flags and nested values in the feeds.

Invalid values become null instead of failing the job, whether or not ANSI mode is on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_DECIMAL_PATTERN = r"^(-?\d+)(?:\.\d+)?\z"
_FIRST_ELEMENT_PATTERN = r'(?s)^\[\s*("?)([^\s",\]]*)\1\s*(?:,.*)?\]\z'


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name for SQL. SQL strings are a cheap way to build an expression for every column."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def prevent_pushdown(value: ColumnOrName) -> Column:
    """Wrap a value in an identity expression that blocks predicate and aggregate pushdown."""
    return F.element_at(F.array(value), 1)


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < float("inf"), as_column(number))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a plain decimal string such as ``7400.0``; return null for ``22 kW``, ``1e3`` or ``NaN``."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def to_kilo(number: ColumnOrName) -> Column:
    """Convert watts to kilowatts, or watt-hours to kilowatt-hours."""
    return finite_or_null(number) / 1000


def null_if_zero(number: ColumnOrName) -> Column:
    """Replace 0, the feeds' sentinel for a missing id, with null."""
    return F.nullif(number, F.lit(0))


def first_or_scalar(text: ColumnOrName) -> Column:
    """Extract the first element of a JSON array of scalars (empty string if none); leave other text unchanged."""
    text = as_column(text)
    return F.when(
        text.startswith("["), F.regexp_extract(text, _FIRST_ELEMENT_PATTERN, 2)
    ).otherwise(text)


def normalize_id(text: ColumnOrName) -> Column:
    """Parse a decimal string as an id, truncating any fraction; return null for 0 or invalid input."""
    digits = F.nullif(F.regexp_extract(text, _DECIMAL_PATTERN, 1), F.lit(""))
    return null_if_zero(digits.try_cast("bigint"))


def loose_id(text: ColumnOrName) -> Column:
    """Parse an id in any format the feeds use: ``7``, ``7.0`` and ``[7,8]`` all yield 7."""
    return normalize_id(first_or_scalar(text))


def nullable_boolean(text: ColumnOrName) -> Column:
    """Parse exactly ``true`` or ``false`` as a boolean; return null for anything else."""
    text = as_column(text)
    return F.when(text.isin("true", "false"), text == "true")


def nested_field(struct_col: ColumnOrName, name: str, default: object = None) -> Column:
    """Return a struct field, or `default` if the struct or the field is null."""
    field = as_column(struct_col).getField(name)
    return field if default is None else F.coalesce(field, F.lit(default))


def total(number: ColumnOrName) -> Column:
    """Sum a column, returning 0 for a group that contains only nulls."""
    return F.coalesce(F.sum(number), F.lit(0))
