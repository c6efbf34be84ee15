"""Splitting, merging, counting and joining time intervals.

Except in `split_by_day`, an *interval* is a row with an inclusive ``start`` and an exclusive ``end``,
both in microseconds. Data is partitioned by key *and* time, so the intervals of a hot key are
distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattshed.functions.times import DAY, HOUR, MINUTE, SECOND, floor_to, micros_between
from wattshed.operators.lookups import lookup

# Cell widths of the time grids used for point-in-interval joins, each about 32 times the previous one.
_CELL_WIDTHS = (8 * SECOND, 4 * MINUTE, 2 * HOUR, 64 * HOUR)
_CELLS_PER_INTERVAL = 4
_STEPS_PER_BLOCK = 1024


def _explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column, step: Column
) -> DataFrame:
    """Explode each row into one row per value from `first` to `last`, or no rows if `first` is null.

    The range is exploded in blocks so that an end in the year 9999 does not build an array of millions of values.
    """
    block_size = step * _STEPS_PER_BLOCK
    blocks_df = df.withColumn("_block", F.explode(F.sequence(first, last, block_size)))
    block_values = F.sequence(
        "_block", F.least(last, F.col("_block") + block_size - step), step
    )
    return blocks_df.withColumn(output_col, F.explode(block_values)).drop("_block")


def split_by_day(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Split each row into one row per calendar date between two ``timestamp_ntz`` columns, inclusive.

    Adds ``id_day``, ``day_no`` (1-based), ``day_count``, the bounds ``segment_start`` and
    ``segment_end`` clipped to the date, and ``segment_minutes`` rounded to two decimals. A null end defaults
    to the start, and an end at midnight produces a zero-length final segment. A null start or an end
    on an earlier date produces no rows.
    """
    end_ts = F.coalesce(end_col, start_col)
    start_date = F.col(start_col).cast("date")
    end_date = end_ts.cast("date")
    day_count_df = df.withColumn("day_count", F.datediff(end_date, start_date) + 1)
    day = F.date_add(start_date, F.col("day_no") - 1)
    exploded_df = _explode_range(
        day_count_df,
        "day_no",
        F.when(F.col("day_count") > 0, 1),
        F.col("day_count"),
        F.lit(1),
    )
    segments_df = exploded_df.withColumns(
        {
            "id_day": day,
            "segment_start": F.greatest(start_col, day.cast("timestamp_ntz")),
            "segment_end": F.least(end_ts, F.date_add(day, 1).cast("timestamp_ntz")),
        }
    )
    minutes = micros_between("segment_start", "segment_end") / MINUTE
    return segments_df.withColumn("segment_minutes", F.round(minutes, 2))


def split_periods(intervals_df: DataFrame, period: int) -> DataFrame:
    """Split intervals into non-empty segments at each multiple of `period`.

    ``start`` and ``end`` become the segment's bounds, and ``slot`` is the start of its period.
    """
    valid_df = intervals_df.where(F.col("end") > F.col("start"))
    segments_df = _explode_range(
        valid_df,
        "slot",
        floor_to("start", period),
        F.col("end") - 1,
        F.lit(period).cast("bigint"),
    )
    return segments_df.withColumns(
        {
            "start": F.greatest("start", "slot"),
            "end": F.least("end", F.col("slot") + period),
        }
    )


def count_active_intervals(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count concurrent intervals per key, as disjoint segments within UTC days.

    Returns the keys, ``slot`` (the day), ``start``, ``end``, ``active`` (at least 1) and
    ``entered``, the number of intervals that start with the segment or carry over from the previous
    day. Events at the same timestamp are aggregated before the shuffle, and the sweep line runs per day.
    """
    events = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")),
    )
    deltas_df = (
        split_periods(intervals_df, DAY)
        .select(*keys, "slot", F.inline(events))
        .groupBy(*keys, "slot", "at")
        .agg(
            F.sum("change").alias("net"),
            F.count_if(F.col("change") > 0).alias("entered"),
        )
    )
    window = Window.partitionBy(*keys, "slot").orderBy("at")
    segments_df = deltas_df.select(
        *keys,
        "slot",
        F.col("at").alias("start"),
        F.lead("at").over(window).alias("end"),
        F.sum("net").over(window).alias("active"),
        "entered",
    )
    return segments_df.where(F.col("active") > 0)


def _merge_within_groups(
    intervals_df: DataFrame, group_cols: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Merge overlapping and adjacent intervals within each group."""
    window = Window.partitionBy(*group_cols).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    merged_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    labelled_df = intervals_df.withColumn("_opening", merged_start).withColumn(
        "start", F.max("_opening").over(window)
    )
    return _aggregate_by_start(labelled_df, group_cols, sums)


def _aggregate_by_start(
    intervals_df: DataFrame, group_cols: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in sums)
    return intervals_df.groupBy(*group_cols, "start").agg(
        F.max("end").alias("end"), *sum_exprs
    )


def merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], sums: Sequence[str] = ()
) -> DataFrame:
    """Merge overlapping and adjacent intervals per key, summing the columns in `sums`.

    Intervals are first merged within each day. Only those touching midnight, at most two rows per
    key and day, are then merged across days.
    """
    segments_df = split_periods(intervals_df.withColumn("_origin", F.col("start")), DAY)
    is_first_segment = F.col("start") == F.col("_origin")
    segments_df = segments_df.withColumns(
        {name: F.when(is_first_segment, F.col(name)).otherwise(0) for name in sums}
    )
    daily_df = _merge_within_groups(
        _aggregate_by_start(segments_df, [*keys, "slot"], sums), [*keys, "slot"], sums
    )
    inside_day = (F.col("start") > F.col("slot")) & (F.col("end") < F.col("slot") + DAY)
    return _merge_within_groups(
        daily_df.withColumn("slot", F.when(inside_day, F.col("slot"))),
        [*keys, "slot"],
        sums,
    ).drop("slot")


def join_single_interval(
    points_df: DataFrame, intervals_df: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each point to its key's single interval if `time_col` is within it, both bounds inclusive.

    Joining on key and day distributes the points of a long interval across many tasks.
    """
    valid_df = intervals_df.where(F.col("end") >= F.col("start"))
    daily_df = _explode_range(
        valid_df, "_day", floor_to("start", DAY), F.col("end"), F.lit(DAY)
    )
    joined_df = lookup(
        points_df.withColumn("_day", floor_to(time_col, DAY)),
        daily_df,
        [key, "_day"],
        "inner",
    )
    # Without eqNullSafe, Spark would infer a null check that evaluates `time_col` a second time.
    return joined_df.where(
        F.col(time_col).between(F.col("start"), F.col("end")).eqNullSafe(True)
    ).drop("_day")


def _cell(timestamp: Column) -> Column:
    return timestamp - F.pmod(timestamp, "_width")


def join_containing_intervals(
    points_df: DataFrame, intervals_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each point to the intervals with the same key that contain its `time_col`.

    Two intervals overlap if and only if one contains the other's start, so this also finds overlaps.
    Each interval is binned into a few cells of the grid that suits its length, and each point probes
    its own cell in every grid. A pair is therefore produced at most once, and compared only if the point
    is within a few interval lengths, however many rows share the key.
    """
    length = F.col("end") - F.col("start")
    candidate_widths = [
        F.when(length <= _CELLS_PER_INTERVAL * width, width)
        for width in _CELL_WIDTHS[:-1]
    ]
    with_width_df = intervals_df.where(length > 0).withColumn(
        "_width", F.coalesce(*candidate_widths, F.lit(_CELL_WIDTHS[-1]))
    )
    binned_df = _explode_range(
        with_width_df, "_cell", _cell(F.col("start")), F.col("end") - 1, F.col("_width")
    )
    probes_df = points_df.withColumn(
        "_width", F.explode(F.array(*map(F.lit, _CELL_WIDTHS)))
    )
    joined_df = lookup(
        probes_df.withColumn("_cell", _cell(F.col(time_col))),
        binned_df,
        [*keys, "_width", "_cell"],
        "inner",
    )
    return joined_df.where(
        (F.col(time_col) >= F.col("start")) & (F.col(time_col) < F.col("end"))
    ).drop("_width", "_cell")
