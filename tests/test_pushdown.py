"""Tests for JDBC pushdown: which operations reach the database, and that the results match Spark's."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.compare import collect_sorted
from tests.made_up import record, write_table
from wattshed.cli import main
from wattshed.operators import selection
from wattshed.operators.selection import fetch, named_aggregates
from wattshed.plans import jobs
from wattshed.plans.run import Run
from wattshed.plans.status import table_sizes
from wattshed.sources.catalog import SESSIONS
from wattshed.streaming.launch import start_stream
from wattshed.streaming.runner import await_all
from wattshed.warehouse import tables
from wattshed.warehouse.base import TableSpec
from wattshed.warehouse.jdbc import JdbcWarehouse, embedded_url

COLUMNS = "source_id BIGINT, kind INT, amount INT, size DOUBLE, name STRING, is_new BOOLEAN, seen TIMESTAMP_NTZ"
THINGS = TableSpec("things", f"id BIGINT, {COLUMNS}", keys=("source_id",))
NAMES = ["a ", "a", "B", "it's", "\ufffd", "🙂", "", None]
# 02:30 on this date falls in the daylight saving gap of the session time zone.
START = datetime(2024, 3, 10, 2, 30)


@pytest.fixture(scope="module")
def things(spark):
    rows = [
        (
            n,
            n % 3 or None,
            2**31 - 1 - n % 2,
            n / 4 if n % 5 else None,
            NAMES[n % 8],
            n > 9,
            START - timedelta(hours=n),
        )
        for n in range(300)
    ]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def table(spark, things):
    jdbc_table = JdbcWarehouse(spark, embedded_url(), connections=3).table(THINGS)
    jdbc_table.upsert(things)
    return jdbc_table


@pytest.fixture(params=[1, 3], ids=["one connection", "three connections"])
def connections(request, monkeypatch):
    monkeypatch.setattr(
        "wattshed.warehouse.jdbc._ROWS_PER_CONNECTION", 300 // request.param
    )
    return request.param


def collect_scan_pushdowns(df):
    """Run a query and return the pushdown metadata and output row count of each scan."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    scans = []
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "RowDataSourceScanExec":
            scans.append(
                (
                    node.metadata().toString(),
                    node.metrics().apply("numOutputRows").value(),
                )
            )
        elif node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        stack += map(children.apply, range(children.size()))
    return scans


def test_new_table_has_cutoff_index(spark):
    warehouse = JdbcWarehouse(spark, embedded_url())
    for _ in range(2):
        warehouse.table(tables.DOWNTIME)
    with warehouse.connection() as connection:
        result_set = connection.getMetaData().getIndexInfo(
            None, None, tables.DOWNTIME.name, False, True
        )
        indexes = {}
        while result_set.next():
            indexes.setdefault(result_set.getString("INDEX_NAME"), []).append(
                result_set.getString("COLUMN_NAME")
            )
    assert indexes["socket_downtime_cutoff"] == ["source_system_id", "start_date"]


def test_cutoff_pushes_down_filtered_max_and_returns_one_row(
    spark, odd_folder, monkeypatch
):
    jdbc_run, parquet_run = (
        Run.from_folder(spark, odd_folder, url) for url in (embedded_url(), None)
    )
    for run in (jdbc_run, parquet_run):
        jobs.load_sessions(run)
    assert collect_sorted(table_sizes(jdbc_run)) == collect_sorted(
        table_sizes(parquet_run)
    )
    assert [
        row_count for _, row_count in collect_scan_pushdowns(table_sizes(jdbc_run))
    ] == [1] * len(tables.TABLES)

    def aggregates_spy(*args):
        captured_dfs.append(named_aggregates(*args))
        return captured_dfs[-1]

    captured_dfs = []
    monkeypatch.setattr(selection, "named_aggregates", aggregates_spy)
    assert jdbc_run.cutoff(tables.SESSIONS) == parquet_run.cutoff(tables.SESSIONS)
    ((pushdown, row_count),) = collect_scan_pushdowns(captured_dfs[0])
    assert (
        "MAX(last_update_date)" in pushdown
        and "source_system_id = 3" in pushdown
        and row_count == 1
    )


@pytest.mark.parametrize(
    ("functions", "where"),
    [
        (
            {"seen": "max", "source_id": "min", "is_new": "count"},
            {"source_id": [0, 3, 7]},
        ),
        ({"source_id": "sum", "size": "sum", "kind": "count"}, None),
        (
            {"amount": "avg", "size": "avg", "seen": "min"},
            {"kind": None, "is_new": True},
        ),
        ({"size": "max", "source_id": "count"}, {"kind": 7}),
    ],
)
def test_aggregates_are_pushed_down_per_partition(
    table, things, connections, functions, where
):
    result = named_aggregates(table.read(), functions, where)
    assert collect_sorted(result) == collect_sorted(
        named_aggregates(things, functions, where)
    )
    ((pushdown, row_count),) = collect_scan_pushdowns(result)
    assert row_count == connections, pushdown


def test_variance_and_stddev_match_spark(table, things, connections):
    functions = {"source_id": "var_samp", "size": "stddev_pop"}
    for where in (None, {"source_id": 1}):
        (result,) = collect_sorted(named_aggregates(table.read(), functions, where))
        assert result == pytest.approx(
            tuple(named_aggregates(things, functions, where).first())
        )


def test_distinct_is_pushed_down(table, things, connections):
    result = fetch(table.read(), ["kind", "amount"], {"is_new": True}, distinct=True)
    assert collect_sorted(result) == collect_sorted(
        fetch(things, ["kind", "amount"], {"is_new": True}, distinct=True)
    )
    assert [row_count for _, row_count in collect_scan_pushdowns(result)] == [
        6 * connections
    ]


@pytest.mark.parametrize(
    "read",
    [
        lambda df: named_aggregates(df, {"name": "max", "is_new": "min"}),
        lambda df: named_aggregates(df, {"amount": "sum"}),
        lambda df: named_aggregates(
            df, {"size": "median", "source_id": "count"}, {"kind": 1}
        ),
        lambda df: named_aggregates(
            df, {"source_id": "count"}, {"name": ["a", "it's"]}
        ),
        lambda df: named_aggregates(df, {"source_id": "max"}, {"kind": []}),
        lambda df: named_aggregates(df, {"source_id": "max"}, {"kind": [None, 1]}),
        lambda df: fetch(
            df, ["source_id"], {"seen": ["2024-03-10T02:30:00", "2024-03-09T02:30:00"]}
        ),
        lambda df: fetch(df, ["source_id"], {"seen": "2024-03-10T02:30:00"}),
        lambda df: fetch(df, ["name"], distinct=True),
    ],
)
def test_string_and_edge_case_queries_preserve_spark_semantics(table, things, read):
    assert collect_sorted(read(table.read())) == collect_sorted(read(things)) != []


def test_credentials_are_not_left_in_session_config(spark):
    # Dummy password; the embedded database doesn't check it.
    assert (
        JdbcWarehouse(spark, embedded_url(), {"password": "made-up"})
        .table(THINGS)
        .greatest("seen")
        is None
    )
    assert not [
        key for key in spark.conf.getAll if key.startswith("spark.sql.catalog.database")
    ]


def test_fetch_command(spark, odd_folder, capsys):
    url = embedded_url()
    jobs.partners_job(Run.from_folder(spark, odd_folder, url))
    base_args = ["fetch", "partners", "--warehouse", url]
    main(
        [
            *base_args,
            "--aggregate",
            "source_id=max",
            "id=count",
            "--where",
            "source_id=[1,3,9]",
            "source_system_id=3",
        ]
    )
    main([*base_args, "--columns", "source_system_id", "--distinct"])
    output_lines = [
        line
        for line in capsys.readouterr().out.replace(" ", "").split()
        if line.startswith("|")
    ]
    assert output_lines == [
        "|max_source_id|count_id|",
        "|3|2|",
        "|source_system_id|",
        "|3|",
    ]


def test_stream_resolves_keys_over_jdbc_from_its_own_spark_session(
    spark, odd_folder, tmp_path
):
    run = Run.from_folder(spark, odd_folder, embedded_url())
    jobs.load_authorizations(run)
    session = record(1, startedAt="2024-03-01T22:00:00Z", authorizationId=3)
    write_table(
        tmp_path / "inbox" / SESSIONS.name / "first.parquet", SESSIONS.name, [session]
    )
    await_all(
        start_stream(
            "sessions", str(tmp_path / "inbox"), run, str(tmp_path / "progress")
        )
    )
    assert collect_sorted(
        run.read_back(tables.SESSIONS, {"authorization_id": "asked"}),
        "source_id",
        "asked",
    ) == [(1, 3)]
