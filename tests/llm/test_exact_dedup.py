from __future__ import annotations

import hashlib
import re

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, collect_sorted
from tests.llm.samples import documents, sort_rows, edge_case_rows
from wattshed import session
from wattshed.llm import queries, sql
from wattshed.llm.corpus import read_table
from wattshed.llm.exact_dedup import DigestIndex, drop_exact_duplicates, text_digest

RESULT_COLUMNS = ("doc_id", "keep_id", "kept", "group_size")


def test_sample_matches_sql(spark, sample_folder):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, sample_folder),
        sql.EXACT_DUPLICATE_GROUPS,
        sample_folder,
    )


def test_digest_lowercases_only_ascii_letters(spark):
    rows = [*edge_case_rows(), (7, "ABC"), (8, "ÉCOLE K")]
    digests = [
        (hashlib.sha256((text or "").encode().lower()).digest(),) for _, text in rows
    ]
    assert collect_sorted(documents(spark, rows).select(text_digest())) == sorted(
        digests
    )


def test_index_persists_batches_and_add_is_idempotent(spark, tmp_path):
    index_dir = str(tmp_path / "it's an index")
    first_result = DigestIndex(spark, index_dir, buckets=3).add(
        documents(spark, [(1, "a"), (2, "A"), (3, "b")]), "monday"
    )
    assert collect_sorted(first_result, *RESULT_COLUMNS) == [
        (1, 2, False, 2),
        (2, 2, True, 2),
        (3, 3, True, 1),
    ]
    for _ in range(2):
        new_session = spark.newSession()
        index = DigestIndex(new_session, index_dir)
        second_result = index.add(
            documents(new_session, [(9, "a"), (4, "c"), (5, "c")]), "tuesday"
        )
        assert collect_sorted(second_result, *RESULT_COLUMNS) == [
            (4, 5, False, 2),
            (5, 5, True, 2),
            (9, 2, False, 1),
        ]
    expected_entries = [(2, "monday"), (3, "monday"), (5, "tuesday")]
    assert (index.buckets, collect_sorted(index.entries(), "keep_id", "batch")) == (
        3,
        expected_entries,
    )

    assert (
        collect_sorted(
            index.compact_to(str(tmp_path / "copy"), buckets=1).entries(),
            "keep_id",
            "batch",
        )
        == expected_entries
    )
    (file,) = (tmp_path / "copy" / "digests").glob("*.parquet")
    stored_digests = pq.read_table(file)["digest"].to_pylist()
    assert stored_digests == sorted(stored_digests)


def test_previously_kept_row_is_retained_after_append(spark, tmp_path):
    def append_and_run(*rows):
        documents(spark, rows).write.mode("append").parquet(
            str(tmp_path / "documents.parquet")
        )
        return collect_sorted(
            queries.exact_duplicate_groups(
                spark, str(tmp_path), str(tmp_path / "index")
            ),
            *RESULT_COLUMNS,
        )

    assert append_and_run((1, "a")) == [(1, 1, True, 1)]
    assert append_and_run((2, "a"), (1, "A"), (3, "b")) == [
        (1, 1, False, 3),
        (1, 1, True, 3),
        (2, 1, False, 3),
        (3, 3, True, 1),
    ]


def test_retry_is_idempotent_and_conflicting_batch_is_rejected(spark, tmp_path):
    def deduplicate(rows, batch=None):
        return collect_sorted(
            drop_exact_duplicates(documents(spark, rows), str(tmp_path), batch),
            "doc_id",
        )

    rows = [(1, "a"), (2, "a"), (None, "b")]
    assert deduplicate(rows) == deduplicate(rows[::-1]) == [(None,), (2,)]
    assert (
        deduplicate([*rows, (3, "c")], "monday")
        == deduplicate([(3, "c"), *rows], "monday")
        == [(3,)]
    )
    with pytest.raises(ValueError, match="'monday' was added .* with other rows"):
        deduplicate([*rows, (4, "c")], "monday")


def test_incremental_dedup_in_descending_id_order_matches_single_batch(
    spark, sample_folder, tmp_path
):
    docs = read_table(spark, sample_folder, "documents")
    batches = [
        docs.where(condition)
        for condition in ("doc_id >= 600", "doc_id BETWEEN 200 AND 599", "doc_id < 200")
    ]
    incremental_rows = [
        row
        for batch in batches
        for row in collect_sorted(drop_exact_duplicates(batch, str(tmp_path)))
    ]
    assert sorted(incremental_rows) == collect_sorted(drop_exact_duplicates(docs))
    assert len(incremental_rows) < sum(
        batch.select(text_digest()).distinct().count() for batch in batches
    )


def test_index_join_shuffles_only_the_batch(spark, capsys):
    index = DigestIndex(spark, buckets=3)
    index.add(documents(spark, [(1, "a")]))
    index.unseen(
        documents(spark, [(2, "b")]).select(text_digest().alias("digest"))
    ).explain()
    plan = capsys.readouterr().out
    assert re.search("SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("most_broadcast", [session.MOST_BROADCAST_BYTES, 0])
def test_edge_case_rows_are_deduplicated_by_text(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(session, "MOST_BROADCAST_BYTES", most_broadcast)
    docs = documents(spark, edge_case_rows())
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted(deduped_df, "doc_id", "text") == sort_rows(
        {row[1] or "": row for row in sort_rows(edge_case_rows())}.values()
    )
