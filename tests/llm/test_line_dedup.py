from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted
from tests.llm.samples import documents, sort_rows, edge_case_rows
from wattshed.llm import queries
from wattshed.llm.line_dedup import drop_repeated_lines, winnow


def reference_line_dedup(rows, min_lines=3, min_words=50, max_lines=12):
    """Deduplicate lines by brute force, tracking every run of up to `max_lines` lines. Rows must already be sorted."""
    seen = set()
    for doc_id, text in rows:
        lines = (text or "").encode().split(b"\n")
        nonblank_indices, removed_indices = [
            i for i, line in enumerate(lines) if line.strip()
        ], set()
        for start in range(len(nonblank_indices)):
            for end in range(start, min(start + max_lines, len(nonblank_indices))):
                run = tuple(lines[i].strip() for i in nonblank_indices[start : end + 1])
                if run in seen and (
                    len(run) >= min_lines or len(b" ".join(run).split()) >= min_words
                ):
                    removed_indices.update(
                        range(nonblank_indices[start], nonblank_indices[end] + 1)
                    )
                seen.add(run)
        yield doc_id, text and b"\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ).decode(), len(removed_indices)


def test_winnowing_covers_every_window_with_low_density():
    hashes = random.Random(0).sample(range(10**9), 3000)
    selected_positions = set(winnow(hashes, [1] * 3000, 9, 50))
    assert all(
        selected_positions.intersection(range(start, start + 9))
        for start in range(2992)
    )
    assert len(selected_positions) < 0.25 * 3000


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 50), (5, 7), (1, 50)])
def test_low_cardinality_lines_match_brute_force(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    line_pool = ["a", " a\r", "b", "c", "d e", "f g h i", "", "  ", "1 2 3 4 5 6 7 8"]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(15))))
        for doc_id in range(200)
    ]
    result = drop_repeated_lines(documents(spark, rows), min_lines, min_words)
    assert collect_sorted(result, "doc_id", "text", "removed_lines") == list(
        reference_line_dedup(rows, min_lines, min_words)
    )


def test_edge_case_rows_match_brute_force(spark, either_join):
    docs = documents(spark, edge_case_rows())
    distinct_rows = sorted(
        set(edge_case_rows()), key=lambda row: (row[0] is None, row[0] or 0)
    )
    expected = dict(
        zip(distinct_rows, reference_line_dedup(distinct_rows, min_words=40))
    )
    result = drop_repeated_lines(docs, min_words=40)
    assert sorted(result.columns) == sorted(docs.columns)
    assert collect_sorted(result, "doc_id", "text", "removed_lines") == sort_rows(
        map(expected.get, edge_case_rows())
    )
    assert drop_repeated_lines(docs.limit(0)).collect() == []


def test_column_names_are_case_insensitive(spark):
    docs = spark.createDataFrame(
        [(1, "a\nb\nc", 5), (2, "own\na\nb\nc", 9)],
        "Doc_ID INT, Text STRING, N_Chars INT",
    )
    result = drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "removed_lines"]
    assert collect_sorted(result) == [(1, "a\nb\nc", 5, 0), (2, "own", 3, 3)]


@pytest.mark.parametrize("lengths", [(), (1, 50), (2, 8)])
def test_sample_matches_brute_force(spark, sample_folder, lengths):
    table = pq.read_table(f"{sample_folder}/documents.parquet").sort_by("doc_id")
    expected = reference_line_dedup(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist()), *lengths
    )
    assert collect_sorted(
        queries.documents_without_repeated_lines(spark, sample_folder, *lengths)
    ) == list(expected)
