"""Per-key time series operators: lag/lead, as-of joins and gap-based sessionization.

Times are in microseconds. A plain window would sort all rows of a key in one task. To avoid that skew,
rows are split into time buckets, and only one or two rows per bucket enter the key-wide window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.times import HOUR, MINUTE, floor_to
from wattshed.operators.lookups import lookup


def _with_adjacent_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Column,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    values = F.struct(*columns)
    window = Window.partitionBy(*keys, "_block").orderBy(order_by)
    bucketed = df.withColumn("_block", floor_to(time_col, HOUR)).withColumns(
        {
            output_col: F.lag(values).over(window),
            "_followed": F.lead(time_col).over(window).isNotNull(),
        }
    )
    # Move each bucket's first and last rows to a shared null bucket so that lag works across bucket boundaries.
    is_interior = F.col(output_col).isNotNull() & F.col("_followed")
    rebucketed = bucketed.withColumn("_block", F.when(is_interior, F.col("_block")))
    return rebucketed.withColumn(
        output_col, F.coalesce(output_col, F.lag(values).over(window))
    ).drop("_block", "_followed")


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with `columns` from the key's preceding row. Times must be unique per key."""
    return _with_adjacent_row(df, keys, time_col, F.asc(time_col), columns, "previous")


def with_next(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Add a ``next`` struct with `columns` from the key's following row. Times must be unique per key."""
    return _with_adjacent_row(df, keys, time_col, F.desc(time_col), columns, "next")


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, time_col: str, valid_from: str
) -> DataFrame:
    """Left join each event to the latest version of its key at or before the event time.

    `valid_from` must be unique per key. To avoid sorting events, the versions in effect during each minute
    that has events are collected into a small array, which is joined to the events on key and minute.
    """
    fields = [
        valid_from,
        *(name for name in versions.columns if name not in (key, valid_from)),
    ]
    events = events.withColumn("_minute", floor_to(time_col, MINUTE))
    changes = versions.where(F.col(valid_from).isNotNull()).select(
        key,
        floor_to(valid_from, MINUTE).alias("_minute"),
        F.struct(*fields).alias("_version"),
    )
    minute_buckets = (
        changes.unionByName(
            events.select(key, "_minute").dropna(), allowMissingColumns=True
        )
        .groupBy(key, "_minute")
        .agg(F.sort_array(F.collect_list("_version")).alias("_versions"))
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_version = F.last(
        F.try_element_at("_versions", F.lit(-1)), ignorenulls=True
    ).over(preceding_window)
    effective = minute_buckets.withColumn(
        "_versions", F.concat(F.array(prior_version), "_versions")
    )
    eligible = F.filter(
        "_versions", lambda version: version[valid_from] <= F.col(time_col)
    )
    matched = lookup(events, effective, [key, "_minute"]).withColumn(
        "_version", F.try_element_at(eligible, F.lit(-1))
    )
    return matched.select("*", "_version.*").drop("_minute", "_versions", "_version")


def label_bursts(events: DataFrame, key: str, time_col: str, max_gap: int) -> DataFrame:
    """Sessionize events into bursts and add ``burst_start``, the time of each burst's first event.

    A burst continues while consecutive events of a key are at most `max_gap` apart. Events in a bucket
    of that width always share a burst, so the window runs over buckets rather than individual events.
    """
    events = events.withColumn("_block", floor_to(time_col, max_gap))
    buckets = events.groupBy(key, "_block").agg(
        F.min(time_col).alias("first"), F.max(time_col).alias("last")
    )
    window = Window.partitionBy(key).orderBy("_block")
    gap = F.col("first") - F.lag("last").over(window)
    with_starts = buckets.withColumn(
        "opening", F.when(gap.isNull() | (gap > max_gap), F.col("first"))
    )
    labels = with_starts.select(
        key, "_block", F.max("opening").over(window).alias("burst_start")
    )
    return lookup(events, labels, [key, "_block"], "inner").drop("_block")
