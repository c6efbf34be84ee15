"""Tests for shared and backend-specific behavior of Parquet and JDBC warehouse tables."""

from __future__ import annotations

import math
import random
import shutil
import uuid
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import collect_sorted
from wattshed.files import FileSystemClient
from wattshed.operators.merge import DuplicateKeyError, MergeRule
from wattshed.operators.numbering import find_cut_points
from wattshed.warehouse import parquet
from wattshed.warehouse.base import TableSpec
from wattshed.warehouse.jdbc import JdbcWarehouse
from wattshed.warehouse.parquet import ParquetWarehouse

THINGS = TableSpec(
    "things",
    "id BIGINT, source_id BIGINT, name STRING, size DOUBLE, seen TIMESTAMP_NTZ",
    keys=("source_id",),
    bucket_by="source_id",
)
PARTS = TableSpec(
    "parts",
    "source_id BIGINT, name STRING",
    keys=("source_id", "name"),
    bucket_by="source_id",
)


@pytest.fixture
def folder(spark, tmp_path):
    return ParquetWarehouse(spark, str(tmp_path), narrowest_range=1)


@pytest.fixture
def database(spark):
    return JdbcWarehouse(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")


@pytest.fixture(params=["folder", "database"])
def table(request):
    return request.getfixturevalue(request.param).table(THINGS)


@pytest.fixture
def batch(spark):
    return lambda *rows, columns="name STRING": spark.createDataFrame(
        list(rows), f"source_id BIGINT, {columns}"
    )


def read_rows(table) -> list[tuple]:
    return collect_sorted(table.read(), "id", "source_id", "name")


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [
        (field.name, field.dataType.simpleString()) for field in THINGS.schema
    ]
    assert read_rows(table) == []


def test_upsert_preserves_existing_ids_and_assigns_new_ids_sequentially(table, batch):
    table.upsert(batch((25, "b"), (5, "a")))
    for _ in range(2):
        table.upsert(batch((30, "d"), (25, None), (1, "c")))
        assert read_rows(table) == [
            (1, 5, "a"),
            (2, 25, None),
            (3, 1, "c"),
            (4, 30, "d"),
        ]


def test_upsert_conforms_batch_to_table_schema(table, batch):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    table.upsert(batch((1, "a"), (2, "b")))
    table.upsert(
        batch(
            (1, math.nan, timestamp, 9, 9),
            columns="size DOUBLE, seen TIMESTAMP_NTZ, id INT, extra INT",
        )
    )
    table.upsert(batch((2, 4.0), columns="size DOUBLE"), MergeRule(keep_missing=True))
    assert collect_sorted(table.read()) == [
        (1, 1, None, None, timestamp),
        (2, 2, "b", 4.0, None),
    ]


def test_protected_columns_are_not_overwritten_even_when_null(table, batch):
    table.upsert(batch((1, None)))
    table.upsert(batch((1, "later"), (2, "first")), MergeRule(protected=("name",)))
    assert read_rows(table) == [(1, 1, None), (2, 2, "first")]


def test_only_newer_rows_overwrite(table, batch):
    rule = MergeRule(newest_by=("size", "name"))
    columns = "size DOUBLE, name STRING"
    table.upsert(
        batch(
            (1, 2.0, "b"), (2, 2.0, "b"), (3, None, "b"), (4, 2.0, "b"), columns=columns
        ),
        rule,
    )
    table.upsert(
        batch(
            (1, 1.0, "c"), (2, 2.0, "c"), (3, 1.0, "a"), (4, None, "c"), columns=columns
        ),
        rule,
    )
    assert collect_sorted(table.read(), "source_id", "name") == [
        (1, "b"),
        (2, "c"),
        (3, "a"),
        (4, "b"),
    ]


def test_empty_invalid_and_failed_batches_leave_table_unchanged(spark, table, batch):
    table.upsert(batch((1, "a")))
    table.upsert(batch())
    with pytest.raises(DuplicateKeyError):
        table.upsert(batch((1, "x"), (2, "y"), (2, "y")))
    with pytest.raises(ValueError, match="shares no column"):
        table.upsert(spark.sql("SELECT 1 AS other"))
    with pytest.raises(ValueError, match="source_id"):
        table.upsert(spark.sql("SELECT 'x' AS name"))
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            batch((1, "x")).withColumn("name", F.raise_error("lost").cast("string"))
        )
    assert read_rows(table) == [(1, 1, "a")]


def test_null_keys_never_conflict(table, batch):
    table.upsert(batch((None, "a"), (None, "b")))
    table.upsert(batch((None, "a")))
    assert collect_sorted(table.read(), "name") == [("a",), ("a",), ("b",)]
    assert collect_sorted(table.read(), "id") == [(1,), (2,), (3,)]


def numbered(spark, start: int, end: int, name: str = "old"):
    return spark.range(start, end).select(
        F.col("id").alias("source_id"), F.lit(name).alias("name")
    )


def count_rows_written(table, write_fn) -> int:
    files_before = set(table.read().inputFiles())
    write_fn()
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(table.read().inputFiles()) - files_before
    )


@pytest.mark.parametrize("history", [30_000, 300_000])
def test_upsert_of_recent_keys_rewrites_few_rows_regardless_of_table_size(
    spark, history
):
    table = ParquetWarehouse(spark).table(THINGS)
    table.upsert(numbered(spark, 0, history))
    snapshot_df = table.read()
    for end in range(history + 1000, history + 5000, 1000):
        assert (
            count_rows_written(
                table, lambda: table.upsert(numbered(spark, end - 1100, end, "new"))
            )
            < 5000
        )
    assert snapshot_df.where("name = 'old'").count() == history
    assert collect_sorted(
        table.read().where("id = source_id + 1").groupBy("name").count()
    ) == [
        ("new", 4100),
        ("old", history - 100),
    ]


def test_unchanged_ranges_are_not_rewritten(spark, batch):
    table = ParquetWarehouse(spark, narrowest_range=10).table(THINGS)
    rule = MergeRule(newest_by=("name",))
    table.upsert(numbered(spark, 0, 90, "b"))
    assert (
        count_rows_written(
            table, lambda: table.upsert(batch((0, "a"), (1, "b"), (89, "c")), rule)
        )
        <= 10
    )
    assert collect_sorted(table.read().groupBy("name").count()) == [("b", 89), ("c", 1)]


def test_upsert_and_range_pruning_with_sparse_keys(spark, folder, batch, monkeypatch):
    monkeypatch.setattr(parquet, "WIDEST_RANGE", 10)
    table = folder.table(THINGS)
    keys = random.Random(0).sample(range(-(2**62), 2**62 - 1), 400)
    table.upsert(batch(*((key, "old") for key in keys[:300])))
    table.upsert(batch(*((key, "new") for key in keys[290:])))
    expected = sorted(
        (key, "old" if index < 290 else "new") for index, key in enumerate(keys)
    )
    assert collect_sorted(table.read(), "source_id", "name") == expected
    scanned_keys = collect_sorted(table.read_near(batch((keys[0], None))), "source_id")
    assert (keys[0],) in scanned_keys and len(scanned_keys) < 80


def test_adding_or_removing_spec_columns_preserves_stored_values(spark, folder, batch):
    folder.table(THINGS).upsert(batch((1, "keep")))
    for key, columns in enumerate(
        ["id BIGINT, source_id BIGINT", f"{THINGS.columns}, more INT"], start=2
    ):
        ParquetWarehouse(spark, folder.folder).table(
            replace(THINGS, columns=columns)
        ).upsert(batch((key, "new")))
    assert read_rows(folder.table(THINGS)) == [
        (1, 1, "keep"),
        (2, 2, "new"),
        (3, 3, "new"),
    ]
    assert folder.table(THINGS).columns() == THINGS.schema


def test_added_columns_are_null_until_written(table, batch):
    table.upsert(batch((1, "a")))
    table.add_columns(StructType.fromDDL("name STRING, more INT"))
    table.upsert(batch((2, 7), columns="more INT"))
    assert collect_sorted(table.read(), "name", "more") == [(None, 7), ("a", None)]


def test_high_water_mark_skips_old_files_and_can_decrease(spark, folder, batch):
    def make_dated_batch(*key_days):
        return batch(
            *((key, datetime(2024, 3, day)) for key, day in key_days),
            columns="seen TIMESTAMP_NTZ",
        )

    table = folder.table(replace(THINGS, cutoff_column="seen"))
    assert table.greatest("seen") is None
    table.upsert(make_dated_batch((1, 5), (2, 2)))
    old_files = table.read().inputFiles()
    table.upsert(make_dated_batch((3, 9)))
    assert table.greatest("seen", {"source_id": 2}).day == 2
    table.upsert(make_dated_batch((3, 4)))
    assert table.greatest("seen").day == 5
    table.upsert(make_dated_batch((4, 8)))
    for uri in old_files:
        Path(urlparse(uri).path).write_text("unreadable")
    assert table.greatest("seen").day == 8


def test_retention_only_deletes_ranges_written_and_superseded_by_this_process(
    spark, folder, batch
):
    folder.table(THINGS).upsert(batch((1, "earlier")))
    warehouse = ParquetWarehouse(spark, folder.folder, keep_versions=1)
    for name in "abcd":
        previous_df = warehouse.table(THINGS).read()
        warehouse.table(THINGS).upsert(batch((1, name)))
        assert previous_df.count() == 1
    remaining_names = [
        pq.read_table(file)["name"][0].as_py()
        for file in Path(folder.folder).rglob("*.parquet")
    ]
    assert sorted(remaining_names) == ["c", "d", "earlier"]
    for unused_dir in warehouse.unused_folders():
        shutil.rmtree(unused_dir)
    assert read_rows(warehouse.table(THINGS)) == [(1, 1, "d")]
    assert len(list(Path(folder.folder).rglob("*.parquet"))) == 1


def test_uncommitted_write_is_not_visible(folder, batch, monkeypatch):
    def failing_move(*_):
        raise OSError("stopped")

    table = folder.table(THINGS)
    table.upsert(batch((1, "a")))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystemClient, "move", failing_move)
        table.upsert(batch((1, "lost"), (2, "lost")))
    assert read_rows(table) == [(1, 1, "a")]
    table.upsert(batch((3, "c")))
    assert read_rows(table) == [(1, 1, "a"), (2, 3, "c")]


def test_ids_are_deterministic_after_task_retries_and_cache_eviction(
    spark, tmp_path, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def find_cut_points_and_clear_cache(*args):
        cut_points = find_cut_points(*args)
        spark.catalog.clearCache()
        return cut_points

    monkeypatch.setattr(parquet, "find_cut_points", find_cut_points_and_clear_cache)
    table = ParquetWarehouse(spark, str(tmp_path), narrowest_range=10_000).table(THINGS)
    for step in (2, 1):
        keys_df = spark.range(0, 240_000, step, numPartitions=3).toDF("source_id")
        table.upsert(keys_df.mapInArrow(fail_first_attempt, keys_df.schema))
    has_expected_id = "id = source_id DIV 2 + IF(source_id % 2 = 0, 1, 120001)"
    assert (
        table.read().count()
        == table.read().where(has_expected_id).distinct().count()
        == 240_000
    )


def test_concurrent_write_fails_on_commit_conflict(folder, batch, monkeypatch):
    table = folder.table(THINGS)
    original_publish = FileSystemClient.publish_text

    def publish_after_concurrent_write(fs, path, text):
        monkeypatch.undo()
        table.upsert(batch((2, "faster")))
        original_publish(fs, path, text)

    monkeypatch.setattr(
        FileSystemClient, "publish_text", publish_after_concurrent_write
    )
    with pytest.raises(FileExistsError):
        table.upsert(batch((1, "slower")))
    assert read_rows(table) == [(1, 2, "faster")]


def test_read_returns_latest_table_version(spark, folder):
    table = folder.table(PARTS)
    for version in range(9):
        table.overwrite(spark.sql(f"SELECT {version} AS source_id, 'a' AS name"))
        assert collect_sorted(table.read()) == [(version, "a")]


def test_replace_can_empty_a_range(folder, batch):
    table = folder.table(PARTS)
    table.upsert(batch((15, "a")))
    table.upsert(batch((1, "a"), (1, "b"), (2, "a"), (25, "a")))
    keys_df = batch((1, None), (15, None))
    assert collect_sorted(table.owned_by(keys_df)) == [(1, "a"), (1, "b"), (15, "a")]
    table.replace(keys_df, batch((1, "c")))
    assert collect_sorted(table.read()) == [(1, "c"), (2, "a"), (25, "a")]
    with pytest.raises(ValueError, match="outside the ranges"):
        table.replace(keys_df, batch((26, "not theirs")))
    table.overwrite(batch())
    assert collect_sorted(table.read()) == []


def test_failed_merge_rolls_back_and_drops_staging_table(database, batch):
    table = database.table(THINGS)
    table.upsert(batch((1, "a")))
    database.execute("""ALTER TABLE "things" ADD CHECK ("name" <> 'refused')""")
    with pytest.raises(Exception, match="check constraint"):
        table.upsert(batch((1, "updated"), (2, "refused")))
    assert read_rows(table) == [(1, 1, "a")]
    with database.connection() as connection:
        assert (
            not connection.getMetaData().getTables(None, None, "staging%", None).next()
        )
