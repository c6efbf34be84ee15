"""Tests that large merges and foreign key repairs minimize data movement."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import collect_sorted
from tests.made_up import record, write_feeds
from tests.settings import temporary_settings
from wattshed.operators import numbering
from wattshed.operators.merge import MergeRule, upsert
from wattshed.plans import jobs, upkeep
from wattshed.plans.loads import FIRST_RUN_AT, split_runs
from wattshed.plans.run import Run
from wattshed.warehouse import parquet
from wattshed.warehouse.base import TableSpec


@pytest.mark.parametrize(
    "rule",
    [
        MergeRule(),
        MergeRule(keep_missing=True),
        MergeRule(protected=("value",)),
        MergeRule(newest_by=("value",)),
    ],
)
def test_range_partitioned_upsert_matches_default_upsert(spark, rule):
    target_rows = [
        (1, 10, "x", "a"),
        (2, 20, "y", "b"),
        (3, 20, "a", "c"),
        (4, None, "n", "d"),
        (5, 50, "v", "e"),
    ]
    target = spark.createDataFrame(
        target_rows, "id BIGINT, source_id BIGINT, value STRING, note STRING"
    )
    batch_rows = [(40, "w"), (20, "m"), (5, "z"), (None, "o"), (50, None)]
    batch = spark.createDataFrame(batch_rows, "source_id BIGINT, value STRING")
    range_merged_df = upsert(
        target, batch, ["source_id"], rule, cuts=[10, 30], by_range=True
    )
    assert collect_sorted(range_merged_df) == collect_sorted(
        upsert(target, batch, ["source_id"], rule)
    )
    with pytest.raises(ValueError, match="no key column"):
        upsert(target, batch, ["value"], rule, by_range=True)


def test_large_batch_upsert_avoids_hash_partitioning(spark, monkeypatch):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(numbering, "SMALLEST_RANGE", 10)
    monkeypatch.setattr(parquet, "WIDEST_RANGE", 10)
    spec = TableSpec(
        "things",
        "id BIGINT, source_id BIGINT, night INT",
        keys=("source_id",),
        bucket_by="source_id",
    )
    table = parquet.ParquetWarehouse(spark).table(spec)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.upsert(spark.range(150).selectExpr("id AS source_id", "1 AS night"))
        table.upsert(spark.range(50, 200).selectExpr("id AS source_id", "2 AS night"))
    assert collect_sorted(table.read()) == [
        (key + 1, key, 1 if key < 50 else 2) for key in range(200)
    ]
    assert ["hashpartitioning" in plan for plan in plans] == [False, False]


def test_repair_looks_up_only_missed_rows_and_unresolved_foreign_keys(
    spark, tmp_path, monkeypatch
):
    authorizations = [record(key, "2024-03-30") for key in range(10, 40)]
    authorizations += [
        record(1, "2024-03-01", userId=7),
        record(2, "2024-03-02", "2024-04-02", userId=7),
    ]
    feeds = write_feeds(tmp_path, authorizations=authorizations, app_users=[record(7)])
    first_run, second_run = split_runs(Run.from_folder(spark, feeds), FIRST_RUN_AT)
    jobs.authorizations_job(first_run)
    jobs.load_users(second_run)
    batches, original_resolve = [], Run.resolve

    def resolve_spy(run, table, batch):
        batches.append(collect_sorted(batch, "source_id"))
        return original_resolve(run, table, batch)

    monkeypatch.setattr(Run, "resolve", resolve_spy)
    assert collect_sorted(upkeep.repair_foreign_keys(second_run)) == [
        ("authorizations_history", 1, "user", 7)
    ]
    assert batches == [[(2,)], [(1,)], []]
