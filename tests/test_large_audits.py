"""Check that an audit's loads and comparison do not shuffle full rows once per foreign key."""

from __future__ import annotations

import pytest

from tests.compare import collect_sorted
from tests.made_up import record, write_feeds
from tests.settings import temporary_settings
from wattshed import session
from wattshed.plans import jobs
from wattshed.plans.loads import FIRST_RUN_AT, split_runs
from wattshed.plans.run import Run
from wattshed.plans.upkeep import audit
from wattshed.warehouse import tables


@pytest.mark.parametrize("keys_are_few", [True, False])
def test_foreign_keys_compare_by_source_id_and_small_lookups_avoid_shuffle(
    spark, tmp_path, monkeypatch, keys_are_few
):
    if not keys_are_few:
        monkeypatch.setattr(session, "MOST_BROADCAST_BYTES", -1)
    late_date = "2024-04-02"
    # User 8 is stored with surrogate key 1, which a full rebuild assigns to user 7.
    users = [record(7, fetched=late_date), record(8)]
    requests = [
        record(1, userId=8),
        record(2),
        record(3, userId=7),
        record(4, userId=8),
        record(4, late_date, userId=7),
    ]
    folder = write_feeds(
        tmp_path, app_users=users, authorizations=[*requests, record(5, late_date)]
    )
    first_run, second_run = split_runs(Run.from_folder(spark, folder), FIRST_RUN_AT)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        jobs.load_users(first_run)
        jobs.authorizations_job(first_run)
        findings_df = audit(second_run)
        for df in (
            findings_df,
            first_run.resolve(
                tables.AUTHORIZATIONS, first_run.stored(tables.AUTHORIZATIONS)
            ),
        ):
            assert (
                "hashpartitioning"
                not in df._jdf.queryExecution().executedPlan().toString()
            ) == keys_are_few
        assert collect_sorted(
            findings_df, "source_id", "finding", "changed_columns"
        ) == [
            (3, "changed", "user_source_id"),
            (4, "changed", "last_update_date,user_source_id"),
            (5, "missing", None),
        ]
