"""Compare each exact query with its DuckDB reference SQL on sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.compare import assert_matches_sql
from wattshed.queries import all_queries

QUERIES = all_queries()
STATEMENTS = {
    name.lower(): statement
    for package in ("plans", "quality", "reports", "streaming")
    for name, statement in vars(import_module(f"wattshed.{package}.sql")).items()
    if name.isupper() and not name.startswith("_")
}
# Columns omitted from the reference SQL because they depend on micro-batch boundaries.
NONDETERMINISTIC_COLUMNS = {"stream_sessions_upsert": ["id"]}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""

    def compare(name: str, folder: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, folder).drop(*NONDETERMINISTIC_COLUMNS.get(name, [])),
            STATEMENTS[name],
            folder,
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    folders = {
        case["data"]: request.getfixturevalue(f"{case['data']}_folder")
        for case in cases
    }
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            compare, case["name"], folders[case["data"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_handles_empty_input(spark, empty_folder, name):
    rows = QUERIES[name](spark, empty_folder).collect()
    assert all(row.asDict().get("row_count") == 0 for row in rows)
