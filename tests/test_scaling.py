"""Tests for the physical plan properties that the library relies on to scale on a cluster."""

from __future__ import annotations

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.settings import temporary_settings
from wattshed.operators.incremental import build_id_range_filter
from wattshed.operators.lookups import lookup
from wattshed.operators.numbering import number_rows
from wattshed.operators.versions import latest_per_key
from wattshed.plans.extracts import warehouse_fetch_distinct
from wattshed.plans.previews import preview_session_days
from wattshed.queries import all_queries
from wattshed.session import cached, new_scratch_path
from wattshed.sources import catalog
from wattshed.sources.feeds import Feeds, read_pages
from wattshed.sources.pages import (
    parse_page_chunks,
    materialize_page_chunks,
    scan_pages,
)

REPORTS = {
    name: query
    for name, query in all_queries().items()
    if re.search("quality|reports", query.__module__)
}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


@pytest.mark.parametrize("name", REPORTS)
def test_reports_need_no_broadcast_cross_join_python_udf_or_global_window(
    spark, odd_folder, name
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(REPORTS[name](spark, odd_folder))
    assert not re.search("Broadcast|CartesianProduct|EvalPython|InPandas|InArrow", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)


@pytest.fixture
def hot_lookup(spark):
    """Yield a skewed lookup join: a third of the rows share one key, and the lookup table can't be broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
    }
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 1, 1, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = latest_per_key(
        spark.range(90_000).selectExpr("id AS key", "id AS version"),
        ["key"],
        ["version"],
    )
    with temporary_settings(spark, settings):
        yield lookup(skewed_df, lookup_df, "key")


def test_skewed_join_is_split_between_dedup_and_aggregation_on_join_key(hot_lookup):
    aggregated_df = hot_lookup.groupBy("key").agg(F.max("value"), F.max("version"))
    assert len(aggregated_df.collect()) == 60_001
    assert "skew=true" in get_executed_plan(aggregated_df)


def test_skewed_join_is_split_in_cached_batch(hot_lookup):
    with cached(hot_lookup) as batch:
        hot_key_counts = dict(
            batch.groupBy(F.spark_partition_id())
            .agg(F.count_if(F.col("key") == 1))
            .collect()
        )
    assert (
        sum(hot_key_counts.values()) == 30_000 and max(hot_key_counts.values()) < 9_000
    )


def test_number_rows_uses_one_shuffle_and_one_partition_per_range(spark):
    numbered_df = number_rows(spark.range(90), ["id"], "number", cuts=[29, 59])
    assert get_executed_plan(numbered_df).count("Exchange") == 1
    assert dict(
        numbered_df.groupBy(F.spark_partition_id()).agg(F.max("number")).collect()
    ) == {0: 30, 1: 60, 2: 90}


def test_versions_are_partially_deduplicated_before_shuffle(spark, odd_folder):
    plan = get_executed_plan(
        Feeds.from_folder(spark, odd_folder).current(catalog.SESSIONS)
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


def test_readings_are_parsed_once_and_partially_aggregated_before_shuffle(
    spark, odd_folder
):
    plan = get_executed_plan(preview_session_days(spark, odd_folder))
    assert "ReadSchema: struct<timestamp:string,energy:double,id:bigint>" in plan
    assert plan.count("regexp_extract(timestamp") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_max", plan)


def test_readings_are_parsed_once_when_joined_to_sessions(spark, odd_folder):
    assert (
        get_executed_plan(REPORTS["session_idle_time"](spark, odd_folder)).count(
            "RLIKE(timestamp"
        )
        == 1
    )


def count_body_parses(plan: str) -> float:
    """Count the body parses in a plan. Each has one from_json call plus two fallbacks for bodies that fail it."""
    return plan.count("from_json(") / 3


def test_list_pages_are_parsed_once(spark, odd_folder):
    plan = get_executed_plan(
        scan_pages(read_pages(spark, odd_folder), catalog.SESSIONS)
    )
    assert count_body_parses(plan) == 1
    assert "EqualTo(endpoint,sessions)" in plan


def test_child_pages_are_parsed_once_and_selected_without_reading_entries(
    spark, odd_folder
):
    pages = read_pages(spark, odd_folder)
    plan = get_executed_plan(
        scan_pages(materialize_page_chunks(pages), catalog.READINGS)
    )
    assert (
        count_body_parses(get_executed_plan(parse_page_chunks(pages))) == 1
        and count_body_parses(plan) == 0
    )
    assert "EqualTo(endpoint,consumption)" in plan
    assert sorted(
        "entries" in read_schema for read_schema in re.findall("ReadSchema: .*", plan)
    ) == [False, True]


def test_child_pages_are_filtered_by_parent_before_parsing(spark, odd_folder):
    readings = scan_pages(
        read_pages(spark, odd_folder), catalog.READINGS, follow_cursors=True
    )
    plan = get_executed_plan(readings.where("id >= 777 AND id <= 888 OR id = 999"))
    assert (
        len(re.findall(r"from_json.*\n.*Filter .*>= 777", plan))
        == count_body_parses(plan)
        == 2
    )


def test_id_range_filter_uses_separate_range_for_outlier(spark, odd_folder):
    ids = [5, *range(10**9, 10**9 + 500, 2)]
    condition = build_id_range_filter(
        spark.createDataFrame([(value,) for value in [*ids, None]], "id BIGINT"), "id"
    )
    assert (
        spark.range(0, 10**6)
        .union(spark.range(10**9, 10**9 + 10**6))
        .where(condition)
        .count()
        == 500
    )
    readings = Feeds.from_folder(spark, odd_folder).records(catalog.READINGS)
    assert (
        "Or(And(GreaterThanOrEqual(id,5),LessThanOrEqual(id,5))"
        in get_executed_plan(readings.where(condition))
    )
    sparse_ids_df = spark.range(5000).select(F.xxhash64("id").alias("id"))
    assert (
        sparse_ids_df.where(build_id_range_filter(sparse_ids_df, "id")).count() == 5000
    )


def test_filters_are_pushed_down_to_scan(spark, odd_folder):
    filters = re.search(
        r"PushedFilters: .*",
        get_executed_plan(warehouse_fetch_distinct(spark, odd_folder)),
    )[0]
    assert all(
        part in filters
        for part in (
            "EqualTo(paymentType,card)",
            "In(status",
            "IsNull(extendingSessionId)",
        )
    )
    assert "energy" not in filters


def test_incremental_load_pushes_down_cutoff_filter(spark, odd_folder):
    changes = Feeds.from_folder(spark, odd_folder).changed(
        catalog.SESSIONS, date(2024, 3, 6)
    )
    assert "GreaterThan(lastUpdatedAt,2024-03-05T00:00:00)" in get_executed_plan(
        changes
    )


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "work")
