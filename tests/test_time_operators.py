"""Compare interval and timeline operators with brute-force results for timestamps near time bucket boundaries."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted
from wattshed.functions.times import DAY, HOUR, MINUTE, SECOND
from wattshed.operators.intervals import (
    count_active_intervals,
    join_containing_intervals,
    join_single_interval,
    merge_intervals,
    split_by_day,
)
from wattshed.operators.timelines import (
    join_as_of,
    label_bursts,
    with_next,
    with_previous,
)

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

keys = st.sampled_from([1, 1, 1, 2, 3])
spans = st.builds(
    lambda count, unit, jitter: count * unit + jitter,
    st.integers(-2, 6),
    st.sampled_from([SECOND, MINUTE, 10 * MINUTE, HOUR, 12 * HOUR, DAY, 9 * DAY]),
    st.sampled_from([0, 0, 0, -1, 1]),
)
events = st.lists(st.tuples(keys, spans), min_size=30, max_size=60)
interval = st.builds(
    lambda key, start, duration: (key, start, start + duration), keys, spans, spans
)
intervals = st.lists(interval, min_size=20, max_size=40)

INTERVALS_SCHEMA = "key INT, start BIGINT, end BIGINT"


@few_examples
@given(st.lists(st.tuples(spans, spans), min_size=20, max_size=40))
def test_split_by_day_covers_interval_without_gaps_or_overlaps(spark, offsets):
    origin = datetime(2024, 3, 9)
    bounds = [
        (
            origin + timedelta(microseconds=a),
            origin + timedelta(microseconds=a + abs(b)),
        )
        for a, b in offsets
    ]
    rows = [(n, *pair) for n, pair in enumerate(bounds)]
    df = spark.createDataFrame(rows, "n INT, a TIMESTAMP_NTZ, b TIMESTAMP_NTZ")
    segments = collect_sorted(
        split_by_day(df, "a", "b"),
        "n",
        "day_no",
        "id_day",
        "segment_start",
        "segment_end",
    )
    for interval_id, (start, end) in enumerate(bounds):
        _, day_numbers, days, starts, ends = zip(
            *(row for row in segments if row[0] == interval_id)
        )
        assert day_numbers == tuple(range(1, (end.date() - start.date()).days + 2))
        assert (*starts, end) == (start, *ends)
        assert days == tuple(ts.date() for ts in starts)


@few_examples
@given(intervals)
def test_merge_intervals(spark, rows):
    expected = []
    for key, start, end in sorted(row for row in rows if row[2] > row[1]):
        if expected and expected[-1][0] == key and start <= expected[-1][2]:
            expected[-1] = (
                key,
                expected[-1][1],
                max(end, expected[-1][2]),
                expected[-1][3] + 1,
            )
        else:
            expected.append((key, start, end, 1))
    df = spark.createDataFrame(rows, INTERVALS_SCHEMA).selectExpr("*", "1 AS members")
    assert collect_sorted(merge_intervals(df, ["key"], ["members"])) == expected


@few_examples
@given(intervals)
def test_count_active_intervals(spark, rows):
    segments_df = count_active_intervals(
        spark.createDataFrame(rows, INTERVALS_SCHEMA), ["key"]
    )
    durations = Counter()
    for key, start, end, active_count in collect_sorted(
        segments_df.drop("slot", "entered")
    ):
        for ts in (start, end - 1):
            assert active_count == sum(
                other_key == key and low <= ts < high for other_key, low, high in rows
            )
        durations[key] += active_count * (end - start)
    assert durations == sum(
        (Counter({key: end - start}) for key, start, end in rows if end > start),
        Counter(),
    )


@few_examples
@given(events, intervals)
def test_join_containing_intervals(spark, points, rows):
    expected = [
        (key, ts, start, end)
        for key, ts in points
        for other_key, start, end in rows
        if key == other_key and start <= ts < end
    ]
    dfs = spark.createDataFrame(points, "key INT, at BIGINT"), spark.createDataFrame(
        rows, INTERVALS_SCHEMA
    )
    assert collect_sorted(join_containing_intervals(*dfs, ["key"], "at")) == sorted(
        expected
    )


@few_examples
@given(events, intervals)
def test_join_single_interval(spark, points, rows):
    bounds = {key: (start, end) for key, start, end in rows}
    points = points + [(key, ts) for key in bounds for ts in bounds[key]]
    joined_rows = [(key, ts, *bounds[key]) for key, ts in points if key in bounds]
    expected = [
        (key, ts, start, end)
        for key, ts, start, end in joined_rows
        if start <= ts <= end
    ]
    dfs = (
        spark.createDataFrame([(1, None), *points], "key INT, at BIGINT"),
        spark.createDataFrame(
            [(key, *pair) for key, pair in bounds.items()], INTERVALS_SCHEMA
        ),
    )
    assert collect_sorted(join_single_interval(*dfs, "key", "at")) == sorted(expected)


@few_examples
@given(events)
def test_with_previous_and_with_next(spark, points):
    rows = sorted(set(points))
    df = spark.createDataFrame(rows, "key INT, at BIGINT")
    result_df = with_next(
        with_previous(df, ["key"], "at", ["at"]), ["key"], "at", ["at"]
    )
    assert collect_sorted(result_df, "key", "at", "previous.at", "next.at") == [
        (
            key,
            ts,
            max(
                (
                    other_ts
                    for other_key, other_ts in rows
                    if other_key == key and other_ts < ts
                ),
                default=None,
            ),
            min(
                (
                    other_ts
                    for other_key, other_ts in rows
                    if other_key == key and other_ts > ts
                ),
                default=None,
            ),
        )
        for key, ts in rows
    ]


@few_examples
@given(events, events)
def test_join_as_of(spark, points, changes):
    states = {
        (key, valid_from): valid_from % 3 or None
        for key, valid_from in changes
        if key != 3
    }
    versions = [(1, None, 9), *((*version, state) for version, state in states.items())]
    expected = [(None, 0, None, None)]
    for key, ts in sorted(points):
        valid_from = max(
            (
                other_ts
                for other_key, other_ts in states
                if other_key == key and other_ts <= ts
            ),
            default=None,
        )
        expected.append((key, ts, valid_from, states.get((key, valid_from))))
    dfs = (
        spark.createDataFrame([(None, 0), *points], "key INT, at BIGINT"),
        spark.createDataFrame(versions, "key INT, since BIGINT, state INT"),
    )
    assert collect_sorted(join_as_of(*dfs, "key", "at", "since")) == expected


@few_examples
@given(events)
def test_label_bursts(spark, points):
    expected = []
    for key, ts in sorted(points):
        is_same_burst = (
            expected and expected[-1][0] == key and ts - expected[-1][1] <= 10 * MINUTE
        )
        expected.append((key, ts, expected[-1][2] if is_same_burst else ts))
    df = spark.createDataFrame(points, "key INT, at BIGINT")
    assert collect_sorted(label_bursts(df, "key", "at", 10 * MINUTE)) == expected


def test_split_by_day_handles_end_date_in_year_9999(spark):
    far_future_df = spark.sql(
        "SELECT TIMESTAMP_NTZ '2024-03-01 10:00:00' AS a, TIMESTAMP_NTZ '9999-12-30 10:00:00' AS b"
    )
    num_days = (datetime(9999, 12, 30) - datetime(2024, 3, 1)).days + 1
    totals_df = split_by_day(far_future_df, "a", "b").selectExpr(
        "count(*)", "sum(day_no)"
    )
    assert collect_sorted(totals_df) == [(num_days, num_days * (num_days + 1) // 2)]
