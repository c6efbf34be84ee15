"""Fetch from a platform's REST API on the executors and land every response.

A *pull* is one paginated call to an endpoint, including all its pages. Cursor pagination is
sequential, so work is parallelized across pulls: by endpoint, by parent for child endpoints, and
by update-time slice for large list endpoints.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wattshed.functions.times import as_utc, from_micros
from wattshed.operators.numbering import number_rows
from wattshed.session import materialize
from wattshed.sources import catalog, paging
from wattshed.sources.catalog import Feed
from wattshed.sources.landing import land_pages
from wattshed.sources.paging import RESPONSE_SCHEMA, HttpTransport, Pager

cloudpickle.register_pickle_by_value(paging)

PULL_SCHEMA = (
    "endpoint STRING, parent_ref STRING, params MAP<STRING, STRING>, max_pages INT"
)
DEFAULT_CONCURRENCY = 16

# The API's maximum page size and its time filter parameters.
PAGE_SIZE = 100
UPDATED_AFTER = "filter[lastUpdatedAfter]"
UPDATED_BEFORE = "filter[lastUpdatedBefore]"
STARTED_AFTER = "filter[startedAfter]"

_OVERLAP = timedelta(seconds=1)


@dataclass(frozen=True)
class Service:
    """Connection settings for a platform's API.

    urls: the URL of each endpoint. Child endpoint URLs use a ``{parent}`` placeholder for the parent id.
    concurrency: the maximum number of concurrent requests, to stay within the platform's rate limit.
    """

    urls: Mapping[str, str]
    pager: Pager = Pager(HttpTransport())
    concurrency: int = DEFAULT_CONCURRENCY


def _format_filter_timestamp(timestamp: date) -> str:
    return as_utc(timestamp).replace(tzinfo=timezone.utc).isoformat()


def _build_update_filters(
    cutoff: date, slice_by: timedelta | None
) -> Iterator[dict[str, str]]:
    """Yield filters that together cover all updates after the cutoff. Adjacent slices overlap by one second."""
    slice_start = as_utc(cutoff)
    now = as_utc(datetime.now(timezone.utc))
    while slice_by and slice_start + slice_by < now:
        yield {
            UPDATED_AFTER: _format_filter_timestamp(slice_start),
            UPDATED_BEFORE: _format_filter_timestamp(slice_start + slice_by + _OVERLAP),
        }
        slice_start += slice_by
    yield {UPDATED_AFTER: _format_filter_timestamp(slice_start)}


def build_list_pulls(
    spark: SparkSession,
    feeds: Iterable[Feed] = catalog.LIST_FEEDS,
    *,
    updated_after: Mapping[Feed, date] | None = None,
    slice_by: timedelta | None = None,
    started_after: date | None = None,
    max_pages: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build one pull per list endpoint, or one per time slice if the endpoint is sliced.

    updated_after: the cutoff for each incremental feed.
    slice_by: split the time since each cutoff into pulls of this duration, which run in parallel.
        Requires the platform to support the `UPDATED_BEFORE` filter.
    started_after: filters sessions by start time, for a backfill.
    max_pages: the page limit per endpoint, for a trial load.
    """
    if slice_by is not None and slice_by <= timedelta(0):
        raise ValueError("slices must have a positive length")
    pulls = []
    for feed in feeds:
        params = {"per_page": str(PAGE_SIZE)}
        if feed.first_cursor:
            params["cursor"] = feed.first_cursor
        if started_after and feed == catalog.SESSIONS:
            params[STARTED_AFTER] = _format_filter_timestamp(started_after)
        cutoff = (updated_after or {}).get(feed) if feed.incremental else None
        for filters in _build_update_filters(cutoff, slice_by) if cutoff else [{}]:
            pulls.append(
                (
                    feed.endpoint,
                    None,
                    params | filters,
                    (max_pages or {}).get(feed.endpoint),
                )
            )
    return spark.createDataFrame(pulls, PULL_SCHEMA)


def child_pulls(parents: DataFrame) -> DataFrame:
    """Build one pull for each distinct pair of child ``endpoint`` and ``parent_id``."""
    return (
        parents.select("endpoint", "parent_id")
        .distinct()
        .select(
            "endpoint",
            F.col("parent_id").cast("string").alias("parent_ref"),
            F.lit(None).cast("MAP<STRING, STRING>").alias("params"),
            F.lit(None).cast("int").alias("max_pages"),
        )
    )


def fetch_pages(
    pulls: DataFrame, service: Service, landing_dir: str | None = None
) -> DataFrame:
    """Execute the pulls and return one page per response, appending them to `landing_dir` if given.

    Responses are materialized before they are read, so requests are only re-executed if a task fails.
    """
    url_map = F.create_map(
        *(F.lit(part) for pair in service.urls.items() for part in pair)
    )
    url = F.coalesce(
        F.try_element_at(url_map, "endpoint"),
        F.raise_error(F.concat(F.lit("no URL for "), "endpoint")),
    )
    stop_on_empty_endpoints = [
        feed.endpoint for feed in catalog.FEEDS if feed.stops_when_empty
    ]
    requests = pulls.withColumns(
        {
            "pull_id": F.xxhash64(
                F.lit(uuid.uuid4().hex), "endpoint", "parent_ref", F.to_json("params")
            ),
            "url": F.replace(
                url, F.lit("{parent}"), F.coalesce("parent_ref", F.lit(""))
            ),
            "stops_when_empty": F.col("endpoint").isin(stop_on_empty_endpoints),
        }
    )
    responses = requests.repartition(service.concurrency).mapInArrow(
        service.pager, from_arrow_schema(RESPONSE_SCHEMA)
    )
    # Offset page ids by the current time so they increase across runs without reading landed data.
    arrival_order = ["received_micros", "pull_id", "response_no"]
    numbered_df = number_rows(
        materialize(responses, "responses"),
        arrival_order,
        "page_id",
        after=time.time_ns(),
    )
    pages = numbered_df.withColumn("fetched_at", from_micros("received_micros"))
    pages = pages.select(*StructType.fromDDL(catalog.PAGE_SCHEMA).names)
    if landing_dir:
        land_pages(pages, landing_dir)
    return pages
