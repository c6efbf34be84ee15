"""Tests for the reshape, selection, lookup, row numbering and merge operators."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from tests.compare import collect_sorted
from wattshed.operators import columns, lookups, numbering, selection, versions
from wattshed.operators.incremental import filter_changed_since, lookback_cutoff
from wattshed.operators.merge import MergeRule, upsert


@pytest.fixture
def table(spark):
    rows = [(1, "a", 1.0), (2, "a", math.nan), (3, "b", 5.0), (4, None, None)]
    return spark.createDataFrame(rows, "id BIGINT, kind STRING, value DOUBLE")


def test_reshape_drops_columns_before_renaming(table):
    reshaped_df = columns.reshape(
        table, {"value": "kind", "absent": "x"}, drop=["kind", "missing"]
    )
    assert reshaped_df.dtypes == [("id", "bigint"), ("kind", "double")]


def test_flatten_struct(spark, table):
    nested_df = spark.createDataFrame(
        [(1, (5, "x")), (2, None)], "id INT, roaming STRUCT<id: INT, route: STRING>"
    )
    flat_df = columns.flatten_struct(nested_df, "roaming", drop=["route"])
    assert (flat_df.columns, collect_sorted(flat_df)) == (
        ["id", "roaming_id"],
        [(1, 5), (2, None)],
    )
    assert columns.flatten_struct(table, "roaming") is table


def test_scrub_text_skips_non_string_columns_and_is_idempotent(spark):
    # Synthetic strings containing control characters.
    dirty_df = spark.createDataFrame(
        [(1, "a\x00", "\x01\x02"), (2, None, "b")], "id INT, first STRING, last STRING"
    )
    assert collect_sorted(columns.scrub_text(dirty_df, "removed")) == [
        (1, "a", "", 3),
        (2, None, "b", 0),
    ]
    assert collect_sorted(
        columns.scrub_text(columns.scrub_text(dirty_df), "removed"), "removed"
    ) == [(0,), (0,)]


def test_conform_schema(table):
    result = columns.conform_schema(
        table, StructType.fromDDL("value DECIMAL(5,1), other INT")
    )
    assert (result.dtypes, collect_sorted(result)) == (
        [("value", "decimal(5,1)")],
        [(None,), (None,), (1,), (5,)],
    )
    with pytest.raises(ValueError, match="shares no column"):
        columns.conform_schema(table, StructType.fromDDL("other INT"))


def test_union_fills_missing_columns(spark):
    union_df = columns.union_batches(
        [spark.sql("SELECT 1 AS a"), spark.sql("SELECT 'x' AS b, 2 AS a")]
    )
    assert collect_sorted(union_df) == [(1, None), (2, "x")]


@pytest.mark.parametrize(
    ("where", "ids"),
    [
        ({"kind": "a"}, [1, 2]),
        ({"kind": None}, [4]),
        ({"kind": {"a", "b"}, "id": (2, 3, 4)}, [2, 3]),
        ({"id": []}, []),
    ],
)
def test_fetch_applies_filters(table, where, ids):
    assert collect_sorted(selection.fetch(table, ["id"], where)) == [
        (value,) for value in ids
    ]


@pytest.mark.parametrize(
    ("names", "where"), [([], None), (["nothing"], None), (["id"], {"nothing": 1})]
)
def test_fetch_rejects_unknown_columns_or_empty_selection(table, names, where):
    with pytest.raises(ValueError):
        selection.fetch(table, names, where)


def test_aggregates_skip_nan(table):
    row = selection.named_aggregates(table, {"value": "max", "id": "count"}).first()
    assert row.asDict() == {"max_value": 5.0, "count_id": 4}
    assert selection.max_value(table, "value", {"kind": "z"}) is None


@pytest.mark.parametrize(
    "functions", [{}, {"nothing": "max"}, {"id": "no_such_function"}, {"kind": "upper"}]
)
def test_aggregates_reject_invalid_specs(table, functions):
    with pytest.raises(ValueError):
        selection.named_aggregates(table, functions)


def test_latest_per_key_ranks_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, 9), (1, 5, 1), (1, 5, 2), (None, None, 3)],
        "id INT, time INT, arrival INT",
    )
    assert collect_sorted(versions.latest_per_key(df, ["id"], ["time", "arrival"])) == [
        (None, None, 3),
        (1, 5, 2),
    ]


def test_find_duplicate_keys_returns_all_rows_sharing_a_key(table):
    assert collect_sorted(
        versions.find_duplicate_keys(table, ["kind"]), "id", "key_count"
    ) == [(1, 2), (2, 2)]


def test_resolve_key_preserves_all_rows(spark):
    df = spark.createDataFrame(
        [(1, 5), (2, 5), (3, 6), (4, 0), (5, None)], "id INT, owner BIGINT"
    )
    keys_df = spark.createDataFrame(
        [(100, 5), (101, 0), (102, None)], "id BIGINT, source_id BIGINT"
    )
    assert collect_sorted(lookups.resolve_key(df, "owner", keys_df)) == [
        (1, 100),
        (2, 100),
        (3, None),
        (4, None),
        (5, None),
    ]


def test_resolve_status(spark):
    df = spark.createDataFrame(
        [(1, "ACTIVE"), (2, " active"), (3, None)], "id INT, status STRING"
    )
    lookup_df = spark.createDataFrame(
        [(8, "active"), (7, "Active"), (9, None)], "id BIGINT, source_status STRING"
    )
    assert collect_sorted(lookups.resolve_status(df, "status", lookup_df)) == [
        (1, 7),
        (2, None),
        (3, 9),
    ]


def test_key_semi_join(spark):
    batch = spark.createDataFrame(
        [("1",), ("1.0",), ("[2]",), ("0",), (None,)], "charger STRING"
    )
    assert collect_sorted(
        lookups.key_semi_join(spark.range(5).toDF("source_id"), batch, "charger")
    ) == [(1,), (2,)]


def test_cutoff_applies_lookback_window(spark):
    df = spark.createDataFrame(
        [(datetime(2024, 3, 10, 12),), (None,)], "moment TIMESTAMP_NTZ"
    )
    assert collect_sorted(df.select(lookback_cutoff("moment"))) == [
        (datetime(2022, 1, 1),),
        (datetime(2024, 3, 6, 12),),
    ]


def test_filter_changed_since_is_exclusive_and_timezone_aware(spark):
    after = [
        "2024-03-05T18:00:01-18:00",
        "2024-03-06T12:00:00.000001Z",
        "2024-03-07T12:00:00Z",
        "2025-01-01T00:00:00Z",
    ]
    excluded = [
        "2024-03-06T12:00:00Z",
        "2024-03-07T06:00:00+18:00",
        "2021-01-01T00:00:00Z",
        "2025-02-30T00:00:00Z",
    ]
    df = spark.createDataFrame(
        [(text,) for text in (*after, *excluded, "n/a", None)], "text STRING"
    )
    assert collect_sorted(
        filter_changed_since(df, "text", datetime(2024, 3, 6, 12))
    ) == [(text,) for text in after]


EDGE_CASE_VALUES = [
    -(2**63),
    2**63 - 1,
    2**53 + 1,
    *random.Random(1).sample(range(-200, 200), 150),
]
RANGE_BOUNDARIES = [[], [0], [-500, 500], list(range(-100, 100, 7)), None]


@pytest.mark.parametrize("cuts", RANGE_BOUNDARIES)
def test_row_numbers_are_independent_of_range_boundaries(spark, cuts):
    df = spark.createDataFrame(
        [(value,) for value in [*EDGE_CASE_VALUES, None]], "value BIGINT"
    )
    numbered_df = numbering.number_rows(df, ["value"], "number", after=2**40, cuts=cuts)
    assert collect_sorted(numbered_df, "number", "value") == list(
        enumerate([None, *sorted(EDGE_CASE_VALUES)], start=2**40 + 1)
    )


@pytest.mark.parametrize("cuts", RANGE_BOUNDARIES)
def test_row_numbers_per_key_are_independent_of_range_boundaries(spark, cuts):
    rows = [(min(value % 5, 2), value) for value in EDGE_CASE_VALUES]
    key_counts = Counter()
    expected = []
    for key, value in sorted(rows):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    df = spark.createDataFrame(rows, "key INT, value BIGINT")
    assert (
        collect_sorted(
            numbering.number_rows_per_key(df, "key", "value", "number", cuts)
        )
        == expected
    )


def test_large_input_is_numbered_in_balanced_ranges(spark):
    df = spark.range(400_000).selectExpr("id", "id * id AS value")
    boundaries = numbering.find_cut_points(df, "value")
    positions = [0, *map(math.isqrt, boundaries), 400_000]
    sizes = [end - start for start, end in zip(positions, positions[1:])]
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sizes == pytest.approx([400_000 / num_partitions] * num_partitions, rel=0.3)
    assert (
        numbering.number_rows(df, ["value"], "number")
        .where("number != id + 1")
        .isEmpty()
    )


@pytest.mark.parametrize(
    ("rule", "updated"),
    [
        (MergeRule(), (2, 20, None, None)),
        (MergeRule(keep_missing=True), (2, 20, None, "kept")),
        (MergeRule(protected=("value",)), (2, 20, "y", None)),
        (MergeRule(newest_by=("value",)), (2, 20, "y", "kept")),
    ],
)
def test_upsert_is_idempotent_under_every_rule(spark, rule, updated):
    target_rows = [(1, 10, "x", "kept"), (2, 20, "y", "kept")]
    target = spark.createDataFrame(
        target_rows, "id BIGINT, source_id BIGINT, value STRING, note STRING"
    )
    batch = spark.createDataFrame(
        [(40, "w"), (20, None), (5, "z")], "source_id BIGINT, value STRING"
    )
    merged_df = upsert(target, batch, ["source_id"], rule)
    assert collect_sorted(merged_df) == [
        target_rows[0],
        updated,
        (3, 5, "z", None),
        (4, 40, "w", None),
    ]
    assert collect_sorted(
        upsert(merged_df, batch, ["source_id"], rule)
    ) == collect_sorted(merged_df)
