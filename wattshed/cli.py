"""Load and query a charging network's data."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattshed.operators.selection import fetch, named_aggregates
from wattshed.plans import jobs
from wattshed.plans.bookmarks import unloaded_pages
from wattshed.plans.exports import export_session_days
from wattshed.plans.ingest import (
    IncompleteIngestError,
    get_feed_cutoffs,
    ingest,
    ingest_backlog,
    summarize_ingest,
    landed_backlog,
    require_complete,
)
from wattshed.plans.landing import TRIAL_PAGE_LIMITS
from wattshed.plans.run import Run
from wattshed.plans.status import count_orphan_keys, table_sizes
from wattshed.plans.upkeep import audit, repair_foreign_keys, surplus_days
from wattshed.queries import all_queries
from wattshed.session import build_session, short_lived_scratch
from wattshed.sources import catalog
from wattshed.sources.api import DEFAULT_CONCURRENCY, Service, build_list_pulls
from wattshed.sources.feeds import Feeds, read_status_codes
from wattshed.sources.landing import PARENTS_PER_RANGE, compact_landing, read_landed
from wattshed.sources.pages import materialize_page_chunks
from wattshed.sources.systems import SourceSystem, union_status_dictionaries
from wattshed.streaming.launch import STREAM_NAMES, start_stream
from wattshed.streaming.runner import AVAILABLE_NOW, await_all
from wattshed.warehouse import tables
from wattshed.warehouse.base import Warehouse
from wattshed.warehouse.jdbc import JdbcWarehouse
from wattshed.warehouse.parquet import ParquetWarehouse
from wattshed.warehouse.stores import open_warehouse
from wattshed.warehouse.takeover import migrate_warehouse

_KWH_PER_UNIT = {"kWh": 1.0, "Wh": 0.001}
_TABLES = {table.name: table for table in tables.TABLES}


def _get_spark_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _read_status_codes(
    warehouse: Warehouse, arguments: argparse.Namespace
) -> DataFrame:
    if arguments.status_codes:
        return warehouse.spark.read.schema(catalog.STATUS_CODES_SCHEMA).parquet(
            arguments.status_codes
        )
    if arguments.feeds:
        return read_status_codes(warehouse.spark, arguments.feeds)
    if not isinstance(warehouse, JdbcWarehouse):
        raise SystemExit(
            "--status-codes is needed unless the feeds or the database hold them"
        )
    names = [
        dictionary for table in tables.TABLES for dictionary in table.statuses.values()
    ]
    return union_status_dictionaries(
        warehouse.read("source_system"), {name: warehouse.read(name) for name in names}
    )


def _open_warehouse(arguments: argparse.Namespace) -> tuple[Warehouse, SourceSystem]:
    warehouse = open_warehouse(_get_spark_session(), arguments.warehouse)
    return warehouse, SourceSystem.named(
        _read_status_codes(warehouse, arguments), arguments.system
    )


def _build_run(arguments: argparse.Namespace) -> Run:
    if arguments.feeds:
        return Run(
            Feeds.from_folder(_get_spark_session(), arguments.feeds),
            *_open_warehouse(arguments),
        )
    return Run(
        Feeds.from_landing(_get_spark_session(), arguments.landing),
        *_open_warehouse(arguments),
    )


def _with_split_options(run: Run, arguments: argparse.Namespace) -> Run:
    return replace(
        run, kwh_per_unit=_KWH_PER_UNIT[arguments.meter_unit], align=arguments.align
    )


def _with_latest_pages(run: Run, landing: str, pages: DataFrame) -> Run:
    """Migrate the warehouse, quarantine invalid pages and return a run over the latest landed pages."""
    migrate_warehouse(run.warehouse)
    jobs.quarantine_pages(run, pages)
    return run.next(Feeds.from_landing(run.spark, landing, pages))


def _build_load_run(arguments: argparse.Namespace) -> Run:
    """Build a run for commands that write to the warehouse."""
    run = _build_run(arguments)
    if not arguments.landing:
        return run
    return _with_validated_pages(
        run,
        arguments,
        read_landed(run.spark, arguments.landing, arguments.landed_since),
    )


def _with_validated_pages(
    run: Run, arguments: argparse.Namespace, pages: DataFrame
) -> Run:
    """Return a run over the given landed pages, parsing them once and checking for incomplete pulls."""
    pages = materialize_page_chunks(pages)
    if not arguments.allow_incomplete:
        try:
            require_complete(pages)
        except IncompleteIngestError as error:
            raise SystemExit(
                f"{error}; ingest again, and give --landed-since to leave them behind"
            ) from error
    return _with_latest_pages(run, arguments.landing, pages)


def _parse_assignment(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _output_result(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=False)


def _build_service(arguments: argparse.Namespace) -> Service:
    return Service(
        json.loads(Path(arguments.urls).read_text()), concurrency=arguments.concurrency
    )


def ingest_command(arguments: argparse.Namespace) -> None:
    """Ingest new and updated API records into the landing directory, and optionally load them."""
    if not arguments.landing:
        raise SystemExit("ingest needs --landing")
    if arguments.load and (arguments.trial or arguments.started_after):
        raise SystemExit(
            "--load would move the cutoffs past records that a trial or a backfill doesn't pull"
        )
    run = _build_run(arguments)
    service = _build_service(arguments)
    pulls = build_list_pulls(
        run.spark,
        [feed for feed in catalog.LIST_FEEDS if feed.endpoint in service.urls],
        updated_after=None if arguments.started_after else get_feed_cutoffs(run),
        slice_by=(
            timedelta(hours=arguments.slice_hours) if arguments.slice_hours else None
        ),
        started_after=arguments.started_after,
        max_pages=TRIAL_PAGE_LIMITS if arguments.trial else None,
    )
    pages = materialize_page_chunks(
        ingest(pulls, service, arguments.landing, arguments.parents_per_range)
    )
    summarize_ingest(pages).orderBy("endpoint").show()
    if not arguments.trial:
        require_complete(pages)
    if arguments.load:
        jobs.run_jobs(
            _with_split_options(
                _with_latest_pages(run, arguments.landing, pages), arguments
            )
        )


def backlog_command(arguments: argparse.Namespace) -> None:
    """List the chargers and sessions whose sockets or readings are missing or stale; with --urls, fetch those."""
    read_backlog = partial(
        landed_backlog, _get_spark_session(), arguments.landing, arguments.landed_since
    )
    if arguments.urls:
        summarize_ingest(
            ingest_backlog(read_backlog(), _build_service(arguments), arguments.landing)
        ).orderBy("endpoint").show()
    _output_result(read_backlog(), arguments.output)


def compact_landing_command(arguments: argparse.Namespace) -> None:
    """Write a compacted copy of a landing directory, with child pages partitioned by parent id range."""
    paths = arguments.landing, arguments.copy
    compact_landing(
        _get_spark_session(),
        *paths,
        arguments.parents_per_range,
        arguments.drop_superseded,
    )


def load_command(arguments: argparse.Namespace) -> None:
    """Run all warehouse jobs, or only those selected with --job."""
    job_names = arguments.job or jobs.JOB_NAMES
    if not arguments.new:
        jobs.run_jobs(
            _with_split_options(_build_load_run(arguments), arguments), job_names
        )
        return
    if not arguments.landing:
        raise SystemExit("--new needs --landing")
    run = _with_split_options(_build_run(arguments), arguments)
    with unloaded_pages(
        run, arguments.landing, job_names, arguments.landed_since
    ) as pages:
        jobs.run_jobs(_with_validated_pages(run, arguments, pages), job_names)


def backfill_command(arguments: argparse.Namespace) -> None:
    """Reload the sessions that started after a date, and their daily rows."""
    jobs.backfill_job(
        _with_split_options(_build_load_run(arguments), arguments),
        arguments.started_after,
    )


def repair_command(arguments: argparse.Namespace) -> None:
    """Insert missing authorizations, resolve foreign keys to late-arriving rows, and list the repairs."""
    _output_result(repair_foreign_keys(_build_load_run(arguments)), arguments.output)


def audit_command(arguments: argparse.Namespace) -> None:
    """List the rows that differ from a full rebuild, or the stale daily rows of shortened sessions."""
    _output_result(
        (surplus_days if arguments.surplus_days else audit)(_build_run(arguments)),
        arguments.output,
    )


def export_command(arguments: argparse.Namespace) -> None:
    """Export the stored session days as a denormalized table for reporting, and print the output directory."""
    for directory in set(
        map(
            dirname,
            export_session_days(
                *_open_warehouse(arguments), arguments.output
            ).inputFiles(),
        )
    ):
        print(directory)


def fetch_command(arguments: argparse.Namespace) -> None:
    """Select columns or aggregates from a warehouse table. For a database, the query is pushed down."""
    df = (
        open_warehouse(_get_spark_session(), arguments.warehouse)
        .table(_TABLES[arguments.table])
        .read()
    )
    if arguments.aggregate:
        _output_result(
            named_aggregates(df, dict(arguments.aggregate), dict(arguments.where)),
            arguments.output,
        )
    else:
        _output_result(
            fetch(
                df,
                arguments.columns,
                dict(arguments.where),
                distinct=arguments.distinct,
            ),
            arguments.output,
        )


def add_columns_command(arguments: argparse.Namespace) -> None:
    """Add columns to a table. Subsequent loads populate each from the API field of the same name."""
    table = open_warehouse(_get_spark_session(), arguments.warehouse).table(
        _TABLES[arguments.table]
    )
    table.add_columns(StructType.fromDDL(arguments.columns))


def compact_command(arguments: argparse.Namespace) -> None:
    """Compact a Parquet table, merging the narrow range partitions created by small batches."""
    table = ParquetWarehouse(_get_spark_session(), arguments.warehouse).table(
        _TABLES[arguments.table]
    )
    table.overwrite(table.read())


def unused_command(arguments: argparse.Namespace) -> None:
    """Print the unreferenced directories of a Parquet warehouse, one per line, for cleanup."""
    for directory in ParquetWarehouse(
        _get_spark_session(), arguments.warehouse
    ).unused_folders():
        print(directory)


def stream_command(arguments: argparse.Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in the inbox directory."""
    trigger = (
        {"processingTime": f"{arguments.every} seconds"}
        if arguments.every
        else AVAILABLE_NOW
    )
    run = _with_split_options(_build_run(arguments), arguments)
    if isinstance(run.warehouse, ParquetWarehouse):
        run.warehouse.keep_versions = arguments.keep_versions
    await_all(
        start_stream(
            arguments.name, arguments.inbox, run, arguments.checkpoint, trigger
        )
    )


def status_command(arguments: argparse.Namespace) -> None:
    """Show each table's size and next cutoff, and check its foreign keys."""
    run = _build_run(arguments)
    table_sizes(run).show(truncate=False)
    count_orphan_keys(run).show(truncate=False)


def query_command(arguments: argparse.Namespace) -> None:
    """Run a query over a feed directory, or list the available queries if no name is given."""
    queries = all_queries()
    if not arguments.name:
        print(
            "\n".join(
                f"{name}: {query.__doc__.splitlines()[0]}"
                for name, query in queries.items()
            )
        )
        return
    if arguments.name not in queries or not arguments.feeds:
        raise SystemExit(
            "give --feeds and one of the names that 'wattshed query' lists"
        )
    _output_result(
        queries[arguments.name](_get_spark_session(), arguments.feeds), arguments.output
    )


def _build_parser() -> argparse.ArgumentParser:
    utc_time = {"type": datetime.fromisoformat, "metavar": "UTC_TIME"}
    warehouse_opts = argparse.ArgumentParser(add_help=False)
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="folder, or JDBC URL of a database"
    )
    warehouse_opts.add_argument(
        "--system", required=True, help="name of the source system"
    )
    warehouse_opts.add_argument(
        "--status-codes", help="Parquet table of source systems and status dictionaries"
    )
    run_opts = argparse.ArgumentParser(add_help=False, parents=[warehouse_opts])
    source_group = run_opts.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--feeds", help="folder of Parquet feeds")
    source_group.add_argument("--landing", help="folder of landed API pages")
    since_opts = argparse.ArgumentParser(add_help=False)
    since_opts.add_argument(
        "--landed-since", help="read only the lists landed after this time", **utc_time
    )
    range_opts = argparse.ArgumentParser(add_help=False)
    range_opts.add_argument(
        "--parents-per-range",
        type=int,
        default=PARENTS_PER_RANGE,
        help="for a new landing folder",
    )
    api_opts = argparse.ArgumentParser(add_help=False)
    api_opts.add_argument(
        "--concurrency",
        type=int,
        default=DEFAULT_CONCURRENCY,
        help="most requests in flight",
    )
    split_opts = argparse.ArgumentParser(add_help=False)
    split_opts.add_argument(
        "--meter-unit",
        choices=_KWH_PER_UNIT,
        default="kWh",
        help="unit of the meter readings",
    )
    split_opts.add_argument(
        "--align",
        choices=["ordinal", "date"],
        default="ordinal",
        help="how readings meet days",
    )
    load_opts = argparse.ArgumentParser(add_help=False, parents=[run_opts, since_opts])
    load_opts.add_argument(
        "--allow-incomplete",
        action="store_true",
        help="load trial or broken pulls all the same",
    )
    output_opts = argparse.ArgumentParser(add_help=False)
    output_opts.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )

    parser = argparse.ArgumentParser("wattshed", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    ingest_parser = add_command(
        "ingest", ingest_command, run_opts, api_opts, range_opts, split_opts
    )
    ingest_parser.add_argument(
        "--urls", required=True, help="JSON file with the URL of each endpoint to pull"
    )
    ingest_parser.add_argument(
        "--slice-hours",
        type=float,
        help="pull slices of update time this long in parallel",
    )
    ingest_parser.add_argument(
        "--started-after",
        help="pull sessions by their start, for a backfill",
        **utc_time,
    )
    ingest_parser.add_argument(
        "--trial",
        action="store_true",
        help="pull only the first pages, for a throwaway warehouse",
    )
    ingest_parser.add_argument(
        "--load",
        action="store_true",
        help="then run all jobs on just the pages that were pulled",
    )
    backlog_parser = add_command(
        "backlog", backlog_command, since_opts, api_opts, output_opts
    )
    backlog_parser.add_argument(
        "--landing", required=True, help="folder of landed API pages"
    )
    backlog_parser.add_argument(
        "--urls",
        help="JSON file with the URL of each endpoint; without it no request is sent",
    )
    compact_landing_parser = add_command(
        "compact-landing", compact_landing_command, range_opts
    )
    compact_landing_parser.add_argument("landing", help="folder of landed API pages")
    compact_landing_parser.add_argument("copy", help="new folder")
    compact_landing_parser.add_argument(
        "--drop-superseded",
        action="store_true",
        help="leave out child pages that later pulls replace",
    )
    load_parser = add_command("load", load_command, load_opts, split_opts)
    load_parser.add_argument("--job", action="append", choices=jobs.JOB_NAMES)
    load_parser.add_argument(
        "--new",
        action="store_true",
        help="read only the lists landed since the last load with --new",
    )
    add_command("backfill", backfill_command, load_opts, split_opts).add_argument(
        "--started-after", required=True, **utc_time
    )
    add_command("repair", repair_command, load_opts, output_opts)
    add_command("audit", audit_command, run_opts, output_opts).add_argument(
        "--surplus-days", action="store_true"
    )
    stream_parser = add_command("stream", stream_command, run_opts, split_opts)
    stream_parser.add_argument("name", choices=STREAM_NAMES)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder per feed, or a landing folder",
    )
    stream_parser.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder in which this stream notes its progress",
    )
    stream_parser.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running instead of catching up once",
    )
    stream_parser.add_argument(
        "--keep-versions",
        type=int,
        help="remove this run's replaced files after so many writes",
    )
    add_command("status", status_command, run_opts)
    export_parser = add_command("export", export_command, warehouse_opts)
    export_parser.add_argument(
        "--feeds",
        help="folder of Parquet feeds, of which only the status codes are read",
    )
    export_parser.add_argument(
        "--output",
        required=True,
        help="folder of exports; each replaces the last of its system",
    )
    fetch_parser = add_command("fetch", fetch_command, output_opts)
    fetch_parser.add_argument("table", choices=_TABLES)
    fetch_parser.add_argument(
        "--warehouse", required=True, help="folder, or JDBC URL of a database"
    )
    select_group = fetch_parser.add_mutually_exclusive_group(required=True)
    select_group.add_argument("--columns", nargs="+")
    select_group.add_argument(
        "--aggregate", nargs="+", type=_parse_assignment, metavar="COLUMN=FUNCTION"
    )
    fetch_parser.add_argument(
        "--where",
        nargs="+",
        type=_parse_assignment,
        default=[],
        metavar="COLUMN=VALUE",
        help="or JSON",
    )
    fetch_parser.add_argument("--distinct", action="store_true")
    add_columns_parser = add_command("add-columns", add_columns_command)
    add_columns_parser.add_argument("table", choices=_TABLES)
    add_columns_parser.add_argument(
        "columns", help="names and types, such as 'email STRING, city STRING'"
    )
    add_columns_parser.add_argument(
        "--warehouse", required=True, help="folder, or JDBC URL of a database"
    )
    compact_parser = add_command("compact", compact_command)
    compact_parser.add_argument("table", choices=_TABLES)
    compact_parser.add_argument(
        "--warehouse", required=True, help="folder of Parquet tables"
    )
    add_command("unused", unused_command).add_argument(
        "--warehouse", required=True, help="folder of Parquet tables"
    )
    query_parser = add_command("query", query_command, output_opts)
    query_parser.add_argument("name", nargs="?")
    query_parser.add_argument("--feeds", help="folder of Parquet feeds")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wattshed").setLevel(logging.INFO)
    with short_lived_scratch():
        arguments.command(arguments)
