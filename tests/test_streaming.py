"""Tests for streaming jobs with out-of-order rows and batches that are retried after being applied."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_sorted
from tests.made_up import page, record, write_table
from wattshed.files import FileSystemClient
from wattshed.functions.times import DAY
from wattshed.plans.run import Run
from wattshed.queries import all_queries
from wattshed.sources import catalog
from wattshed.sources.landing import land_pages, read_landed_stream
from wattshed.streaming import (
    authorizations,
    meters,
    outages,
    pages,
    runner,
    sessions,
    sql,
)
from wattshed.streaming.log import BatchLog
from wattshed.warehouse import tables
from wattshed.warehouse.parquet import ParquetTable, ParquetWarehouse


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name.startswith("stream_")]
)
def test_out_of_order_and_replayed_batches_match_reference_sql(
    spark, odd_folder, monkeypatch, name
):
    def start_batches_with_replay(stream, process_batch, checkpoint, trigger):
        def replay_batch(batch_df, batch_id):
            for df in (batch_df, batch_df, batch_df.limit(0)):
                process_batch(df, batch_id)

        return runner.start_batches(stream, replay_batch, checkpoint, trigger)

    monkeypatch.setattr(
        runner, "_delivery", lambda feed, num_batches: F.floor(F.rand(5) * num_batches)
    )
    for module in (authorizations, meters, outages, sessions):
        monkeypatch.setattr(module, "start_batches", start_batches_with_replay)
    assert_matches_sql(
        all_queries()[name](spark, odd_folder).drop("id"),
        getattr(sql, name.upper()),
        odd_folder,
    )


def test_upsert_preserves_ids_across_restarts_and_ignores_stale_versions(
    spark, empty_folder, tmp_path
):
    def make_session(source_id: int, updated_at: str, amount: float) -> dict:
        return record(
            source_id, updated_at, startedAt="2024-03-01T10:00:00Z", amount=amount
        )

    run = Run.from_folder(spark, empty_folder)
    input_dir = tmp_path / "inbox"
    batches = [
        ([make_session(5, "2024-03-02", 2.0)], [(1, 5, 2.0)]),
        (
            [make_session(5, "2024-03-01", 1.0), make_session(4, "2024-03-01", 1.0)],
            [(1, 5, 2.0), (2, 4, 1.0)],
        ),
        (
            [make_session(4, "2024-03-03", 3.0), record(5, "2024-03-09")],
            [(1, 5, 2.0), (2, 4, 3.0)],
        ),
    ]
    for batch_id, (rows, expected) in enumerate(batches):
        write_table(input_dir / f"{batch_id}.parquet", catalog.SESSIONS.name, rows)
        stream = runner.read_feed_stream(spark, str(input_dir), catalog.SESSIONS)
        sessions.start_sessions_upsert(
            stream, run, str(tmp_path / "checkpoint")
        ).awaitTermination()
        assert (
            collect_sorted(
                run.stored(tables.SESSIONS), "id", "source_id", "total_price"
            )
            == expected
        )


def test_restart_recovers_from_failure_between_writes(spark, tmp_path, monkeypatch):
    def failing_replace(table, keys_df, df, original_replace=ParquetTable.replace):
        if table.spec is outages.SOCKETS_DOWN:
            raise OSError("stopped")
        original_replace(table, keys_df, df)

    def run_stream():
        stream = runner.read_feed_stream(
            spark, str(tmp_path / "inbox"), catalog.DOWNTIME
        )
        outages.start_open_outages(
            stream, warehouse, str(tmp_path / "checkpoint")
        ).awaitTermination()
        return collect_sorted(
            warehouse.table(outages.SOCKETS_DOWN).read(), "evse_id", "open_count"
        )

    warehouse = ParquetWarehouse(spark)
    outage = {"evseId": 3, "type": "downtime", "startedAt": "2024-03-01T10:00:00Z"}
    closed = record(1, "2024-03-02", endedAt="2024-03-02T10:00:00Z", **outage)
    for name, version, expected in [
        ("opened", record(1, "2024-03-01", **outage), [(3, 1)]),
        ("closed", closed, []),
    ]:
        write_table(
            tmp_path / "inbox" / f"{name}.parquet", catalog.DOWNTIME.name, [version]
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(ParquetTable, "replace", failing_replace)
            run_stream()
        assert run_stream() == expected


def test_batch_log_prunes_day_partitions_and_ignores_uncommitted_writes(
    spark, tmp_path, monkeypatch
):
    def make_events(*days: float):
        return spark.createDataFrame([(int(day * DAY),) for day in days], "at BIGINT")

    def failing_publish(*_):
        raise OSError("stopped")

    log = BatchLog(spark, str(tmp_path), "at BIGINT", "at")
    log.append(0, make_events(*range(-1, 9)))
    input_files = log.read_around(make_events(-0.75, 7.75), DAY // 4).inputFiles()
    assert {path.split("/")[-3] for path in input_files} == {"day=-1", "day=7", "day=8"}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(FileSystemClient, "publish_text", failing_publish)
        log.append(1, make_events(2.5))
    for _ in range(2):
        assert collect_sorted(
            log.append_unseen(1, make_events(2, 2.5, 20))
        ) == collect_sorted(make_events(2.5, 20))
    assert collect_sorted(log.read().groupBy("batch").count()) == [(0, 10), (1, 2)]


def test_page_ingest_is_idempotent_on_batch_replay(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    output_dir = str(tmp_path / "raw")
    checkpoint = tmp_path / "checkpoint"
    page_rows = [
        page(1, "users", [{"id": 1}, {"id": 1}]),
        page(2, "users", None, http_status=504),
    ]
    land_pages(spark.createDataFrame(page_rows, catalog.PAGE_SCHEMA), landing_dir)
    for _ in range(2):
        for query in pages.start_page_ingest(
            read_landed_stream(spark, landing_dir), output_dir, str(checkpoint)
        ):
            query.awaitTermination()
        assert collect_sorted(
            pages.summarize_ingest(spark, output_dir).drop("fetch_date")
        ) == [("users", 1, 1, 2, 1)]
        # Delete the checkpoint's commit files to simulate a crash just before the commit.
        for commit_file in list(checkpoint.glob("*/commits/*")):
            commit_file.unlink()
