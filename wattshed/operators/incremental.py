"""Cutoffs and filters for incremental loads."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from heapq import nlargest
from itertools import batched, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.times import as_utc, instant, time_literal, wall_clock
from wattshed.functions.values import ColumnOrName, as_column, quoted

# Each load re-reads four days to catch late-arriving changes; the initial load starts from 2022.
LOOKBACK = timedelta(days=4)
INITIAL_CUTOFF = datetime(2022, 1, 1)

_ID_BLOCKS = 10_000
_MAX_ID_RANGES = 64


def lookback_cutoff(
    watermark: ColumnOrName,
    lookback: timedelta = LOOKBACK,
    initial_cutoff: date = INITIAL_CUTOFF,
) -> Column:
    """Return the high watermark minus `lookback`, or `initial_cutoff` if nothing has been loaded."""
    return F.coalesce(
        as_column(watermark) - F.lit(lookback), time_literal(initial_cutoff)
    )


def filter_changed_since(
    df: DataFrame, timestamp_col: str, cutoff: date | None
) -> DataFrame:
    """Return rows whose timestamp string is strictly after the UTC cutoff, or all rows if it is None.

    UTC offsets are always less than a day, so a string comparison is enough for most rows.
    That predicate is pushed down to the scan, which can then skip older files.
    """
    if cutoff is None:
        return df
    lower_bound, upper_bound = (
        (as_utc(cutoff) + timedelta(days=days)).isoformat() for days in (-1, 1)
    )
    raw_ts = F.col(timestamp_col)
    is_after = F.when(raw_ts > upper_bound, wall_clock(raw_ts).isNotNull()).otherwise(
        instant(raw_ts) > time_literal(cutoff)
    )
    return df.where((raw_ts > lower_bound) & is_after)


def build_id_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate on an integer column that matches all its values in `df` and few others.

    The predicate is a short list of ranges excluding the widest gaps, so it can be pushed down. Ids increase
    over time, so this keeps one old id among recent ones from forcing a scan of all the files in between.
    """
    id_col = F.col(column).cast("bigint")
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return F.lit(False)
    block = F.shiftright(id_col, ((max_id - min_id) // _ID_BLOCKS).bit_length())
    block_ranges = sorted(
        row[1:]
        for row in df.groupBy(block)
        .agg(F.min(id_col), F.max(id_col))
        .dropna()
        .collect()
    )
    gaps = [
        (prev[1], curr[0])
        for prev, curr in pairwise(block_ranges)
        if curr[0] - prev[1] > 1
    ]
    widest_gaps = sorted(
        nlargest(_MAX_ID_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [min_id, *(bound for gap in widest_gaps for bound in gap), max_id]
    quoted_name = quoted(column)
    return F.expr(
        " OR ".join(
            f"{quoted_name} >= {low}L AND {quoted_name} <= {high}L"
            for low, high in batched(bounds, 2)
        )
    )
