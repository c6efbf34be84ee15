from __future__ import annotations

import pytest

from tests.llm.samples import documents
from wattshed.llm import queries

QUERIES = [
    queries.quality_scores,
    queries.packed_pieces,
    queries.document_licences,
    queries.documents_without_repeated_lines,
    queries.near_duplicate_groups,
    queries.sentencepiece_ids,
    queries.exact_duplicate_groups,
    queries.secret_findings,
    queries.importance_draw,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    for table in ("documents", "benchmark"):
        documents(spark, []).write.parquet(str(tmp_path / f"{table}.parquet"))
    spark.createDataFrame([], "doc_id BIGINT, quality INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result = query(spark, str(tmp_path))
    assert result.columns[0] == "doc_id" and result.collect() == []
