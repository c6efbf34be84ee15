"""The ingest job: fetch the list endpoints, then the child resources of the returned records."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.operators.columns import union_batches
from wattshed.plans.landing import check_pulls, needed_children, build_request_backlog
from wattshed.plans.run import Run
from wattshed.sources import catalog
from wattshed.sources.api import Service, child_pulls, fetch_pages
from wattshed.sources.feeds import Feeds
from wattshed.sources.landing import (
    PARENTS_PER_RANGE,
    land_pages,
    read_landed_children,
    read_landed,
)
from wattshed.sources.pages import (
    validate_pages,
    parse_page_chunks,
    materialize_page_chunks,
)
from wattshed.warehouse import tables

_INCREMENTAL_TABLES = {
    catalog.AUTHORIZATIONS: tables.AUTHORIZATIONS,
    catalog.SESSIONS: tables.SESSIONS,
    catalog.DOWNTIME: tables.DOWNTIME,
}


class IncompleteIngestError(RuntimeError):
    """Raised when pages are missing, so a load would advance the cutoffs past records that were never received."""


def get_feed_cutoffs(run: Run) -> dict[catalog.Feed, datetime]:
    """Return the update-time cutoff from which each incremental feed must be fetched."""
    return {feed: run.cutoff(table) for feed, table in _INCREMENTAL_TABLES.items()}


def ingest(
    pulls: DataFrame,
    service: Service,
    landing: str,
    parents_per_range: int = PARENTS_PER_RANGE,
) -> DataFrame:
    """Fetch and land the list `pulls`, each listed charger's sockets, and each overnight session's readings.

    All pages land in a single write, so a load never sees parent records whose children were not requested.
    """
    list_pages = fetch_pages(pulls, service)
    pages = list_pages.unionByName(
        fetch_pages(child_pulls(needed_children(Feeds.from_pages(list_pages))), service)
    )
    land_pages(pages, landing, parents_per_range)
    return pages


def landed_backlog(
    spark: SparkSession, landing: str, since: date | None = None
) -> DataFrame:
    """Build the request backlog for a landing folder. `since` filters the parents but not their child pages."""
    pages = read_landed(spark, landing, since)
    if since is None:
        return build_request_backlog(pages)
    list_pages = materialize_page_chunks(
        pages.where(
            F.col("endpoint").isin(
                [feed.endpoint for feed in catalog.PARENT_FEEDS.values()]
            )
        )
    )
    feeds = Feeds.from_pages(list_pages)
    child_batches = (
        read_landed_children(landing, feed, feeds.ids(parent, "parent"))
        for feed, parent in catalog.PARENT_FEEDS.items()
    )
    return build_request_backlog(
        list_pages.unionByName(parse_page_chunks(union_batches(child_batches)))
    )


def ingest_backlog(backlog: DataFrame, service: Service, landing: str) -> DataFrame:
    """Send only the child requests in a backlog and land the responses."""
    return fetch_pages(child_pulls(backlog), service, landing)


def summarize_ingest(pages: DataFrame) -> DataFrame:
    """Count pulls, requests, responses, requests with no valid response, and records per endpoint."""
    requests = (
        validate_pages(pages)
        .groupBy("endpoint", "pull_id", "request_cursor")
        .agg(
            F.count("*").alias("responses"),
            F.bool_or(F.col("reason").isNull()).alias("answered"),
            F.sum("record_count").alias("records"),
        )
    )
    return requests.groupBy("endpoint").agg(
        F.count_if(F.col("request_cursor").isNull()).alias("pull_count"),
        F.count("*").alias("request_count"),
        F.sum("responses").alias("response_count"),
        F.count_if(~F.col("answered")).alias("unanswered_count"),
        F.sum("records").alias("record_count"),
    )


def require_complete(pages: DataFrame) -> None:
    """Raise `IncompleteIngestError` if any pull was interrupted, truncated for a trial run, or hit a pagination loop.

    Only the latest pull per parent is checked, so a failed child request can be resolved by retrying it.
    """
    pulls = pages.groupBy("pull_id", "endpoint", "parent_ref").agg(
        F.max("page_id").alias("page_id")
    )
    list_pull_id = F.when(F.isnull("parent_ref"), F.col("pull_id"))
    outcomes = pulls.join(check_pulls(pages), ["pull_id", "endpoint"]).groupBy(
        "endpoint", "parent_ref", list_pull_id
    )
    incomplete = outcomes.agg(F.max_by("outcome", "page_id").alias("outcome")).where(
        "outcome IN ('broken', 'loop')"
    )
    endpoints = sorted(
        row.endpoint for row in incomplete.select("endpoint").distinct().collect()
    )
    if endpoints:
        raise IncompleteIngestError(f"incomplete pulls of {', '.join(endpoints)}")
