"""Queries over landed API pages: parsing, quarantining invalid pages and validating pagination."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wattshed.functions.times import instant
from wattshed.functions.values import finite_or_null
from wattshed.operators.graphs import walk
from wattshed.operators.lookups import lookup
from wattshed.operators.versions import latest_per_key, top_per_key
from wattshed.session import materialize, new_scratch_path
from wattshed.sources import catalog
from wattshed.sources.feeds import Feeds, read_pages
from wattshed.sources.landing import land_pages, read_landed
from wattshed.sources.pages import (
    good_pages,
    json_field,
    json_type,
    validate_pages,
    explode_records,
    materialize_page_chunks,
    parse_pages,
    scan_pages,
    find_superseded_pulls,
    cast_variant,
)
from wattshed.transforms.authorizations import clean_authorizations
from wattshed.transforms.inventory import clean_sockets
from wattshed.transforms.sessions import clean_sessions, filter_multi_day_sessions

# Maximum number of pages per pull in a trial load, by endpoint.
TRIAL_PAGE_LIMITS = MappingProxyType(
    {catalog.SESSIONS.endpoint: 20, catalog.AUTHORIZATIONS.endpoint: 3}
)

_PULL_KEYS = ["pull_id", "endpoint"]


def page_scan_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Land the session pages as JSON files, then parse those files into one row per record."""
    landing_path = new_scratch_path(spark, "landing")
    land_pages(
        read_pages(spark, folder).where(F.col("endpoint") == catalog.SESSIONS.endpoint),
        landing_path,
    )
    return scan_pages(read_landed(spark, landing_path), catalog.SESSIONS).select(
        "page_id",
        "record_no",
        F.col("id").alias("session_id"),
        F.col("evseId").alias("evse_id"),
        "status",
        F.col("startedAt").alias("started_at"),
        F.col("stoppedAt").alias("stopped_at"),
        finite_or_null("energy").alias("energy_wh"),
        finite_or_null("totalAmount.withoutTax").alias("net_amount"),
    )


def page_child_sockets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sockets from each listed charger's latest valid child page, with the charger id."""
    pages = read_pages(spark, folder)
    chargers = Feeds.from_pages(pages).ids(catalog.CHARGE_POINTS, "charge_point_id")
    child_pages = materialize_page_chunks(
        pages.where(F.col("endpoint") == catalog.EVSES.endpoint)
    )
    sockets = clean_sockets(
        lookup(
            scan_pages(child_pages, catalog.EVSES),
            chargers,
            "charge_point_id",
            "left_semi",
        )
    )
    return sockets.selectExpr(
        "charge_point_source_id AS charge_point_id",
        "record_no",
        "source_id AS evse_id",
        "physical_reference",
        "type AS current_type",
        "max_power AS max_power_kw",
    )


def page_authorizations_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the latest version of each authorization from pages with varying fields and JSON types."""
    current = Feeds.from_pages(read_pages(spark, folder)).current(
        catalog.AUTHORIZATIONS
    )
    return clean_authorizations(current).selectExpr(
        "source_id",
        "last_update_date",
        "charger_id AS charger_source_id",
        "socket_id AS socket_source_id",
        "user_id AS user_source_id",
        "card_id",
        "rejection_reason",
        "roaming_reference",
        "roaming_emsp",
    )


def page_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's size and validation result: a failure reason, or the record count and next cursor."""
    body_bytes = F.octet_length("body").cast("bigint").alias("body_bytes")
    return validate_pages(read_pages(spark, folder)).select(
        "page_id", "endpoint", body_bytes, "reason", "record_count", "next_cursor"
    )


def write_pages_by_verdict(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to ``verdict=good`` or ``verdict=quarantine`` in a new folder, by endpoint.

    It is a single write, so each page ends up in exactly one place. Returns them as stored.
    """
    verdict = F.when(F.col("reason").isNull(), "good").otherwise("quarantine")
    classified = parse_pages(pages).select(
        *pages.columns, "reason", verdict.alias("verdict")
    )
    classified.write.partitionBy("verdict", "endpoint").parquet(folder)
    return pages.sparkSession.read.schema(classified.schema).parquet(folder)


def page_quarantine(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine and return invalid pages, flagged ``recovered`` if another attempt at the request succeeded."""
    stored = write_pages_by_verdict(
        read_pages(spark, folder), output or new_scratch_path(spark, "pages")
    )
    # Use a struct as a null-safe join key: nulls inside it compare as equal.
    stored = stored.withColumn(
        "request", F.struct(*_PULL_KEYS, "parent_ref", "request_cursor")
    )
    success_counts = stored.where(F.col("verdict") == "good").groupBy("request").count()
    return lookup(
        stored.where(F.col("verdict") == "quarantine"), success_counts, "request"
    ).select(
        "page_id",
        *_PULL_KEYS,
        "http_status",
        "reason",
        F.col("count").isNotNull().alias("recovered"),
    )


def _link_responses(pages: DataFrame) -> DataFrame:
    """Return the latest valid page per request, with its ``successor`` and the outcome if pagination ends there."""
    valid_pages = good_pages(pages).select(
        "page_id", *_PULL_KEYS, "request_cursor", "next_cursor", "record_count"
    )
    responses = materialize(
        latest_per_key(valid_pages, [*_PULL_KEYS, "request_cursor"], ["page_id"]),
        "answers",
    )
    requests = responses.selectExpr(
        *_PULL_KEYS, "request_cursor AS next_cursor", "page_id AS successor"
    )
    stop_on_empty_endpoints = [
        feed.endpoint for feed in catalog.FEEDS if feed.stops_when_empty
    ]
    should_stop = (F.col("record_count") == 0) & F.col("endpoint").isin(
        stop_on_empty_endpoints
    )
    outcome = (
        F.when(should_stop, "empty_page")
        .when(F.col("next_cursor").isNull(), "complete")
        .when(F.col("successor").isNull(), "broken")
        .otherwise("loop")
    )
    linked = lookup(responses, requests, [*_PULL_KEYS, "next_cursor"])
    return linked.withColumns(
        {"outcome": outcome, "successor": F.when(~should_stop, F.col("successor"))}
    )


def check_pulls(pages: DataFrame) -> DataFrame:
    """Traverse each pull's cursor chain and report its pagination outcome and page and record counts.

    ``outcome`` is ``complete`` or ``empty_page`` if pagination finished, ``loop`` if a
    cursor repeats, and ``broken`` if a request has no valid response.
    """
    responses = _link_responses(pages).withColumnRenamed("page_id", "node")
    visited = walk(
        responses.withColumn("is_start", F.col("request_cursor").isNull())
    ).join(responses, "node")
    pull_stats = visited.groupBy(*_PULL_KEYS).agg(
        F.max_by("outcome", "step").alias("outcome"),
        F.count("*").alias("page_count"),
        F.sum("record_count").alias("record_count"),
        F.max_by("node", "step").alias("last_page_id"),
    )
    pulls = pages.select(*_PULL_KEYS).distinct()
    return pulls.join(pull_stats, _PULL_KEYS, "left").fillna(
        {"outcome": "broken", "page_count": 0, "record_count": 0}
    )


def page_cursor_walk(spark: SparkSession, folder: str) -> DataFrame:
    """Check each landed pull of a list endpoint for completeness; see `check_pulls`."""
    child_endpoints = [feed.endpoint for feed in catalog.FEEDS if feed.parent_key]
    return check_pulls(
        read_pages(spark, folder).where(~F.col("endpoint").isin(child_endpoints))
    )


def needed_children(feeds: Feeds) -> DataFrame:
    """Return the ``endpoint``, ``parent_id`` and parent's last update time for each required child request."""
    chargers = feeds.current(
        catalog.CHARGE_POINTS,
        F.lit(catalog.EVSES.endpoint),
        "id",
        instant("lastUpdatedAt"),
    )
    multi_day_sessions = filter_multi_day_sessions(
        clean_sessions(feeds.current(catalog.SESSIONS))
    )
    sessions = multi_day_sessions.select(
        F.lit(catalog.READINGS.endpoint), "session_id", "last_update_date"
    )
    return chargers.union(sessions).toDF("endpoint", "parent_id", "parent_updated_at")


def build_request_backlog(pages: DataFrame) -> DataFrame:
    """Return the outstanding child requests for the parent records in `pages`, without sending them.

    Every charger requires sockets, and every multi-day session requires readings. The ``reason`` is
    ``never_asked`` if a parent has no child page, ``failed`` if all its pages are invalid, and ``stale`` if its
    latest valid page was fetched before the parent's last update.
    """
    child_pages = validate_pages(
        pages.where(
            F.col("endpoint").isin([feed.endpoint for feed in catalog.PARENT_FEEDS])
        )
    )
    attempts = child_pages.groupBy("endpoint", "parent_ref").agg(
        F.count("*").alias("attempt_count"),
        F.max_by("fetched_at", F.when(F.isnull("reason"), F.col("page_id"))).alias(
            "last_good_at"
        ),
    )
    required = needed_children(Feeds.from_pages(pages)).withColumn(
        "parent_ref", F.col("parent_id").cast("string")
    )
    reason = (
        F.when(F.col("attempt_count") == 0, "never_asked")
        .when(F.isnull("last_good_at"), "failed")
        .when(F.col("last_good_at") < F.col("parent_updated_at"), "stale")
    )
    request_stats = required.join(attempts, ["endpoint", "parent_ref"], "left").fillna(
        {"attempt_count": 0}
    )
    return request_stats.select(
        "endpoint",
        "parent_id",
        reason.alias("reason"),
        "attempt_count",
        "parent_updated_at",
        "last_good_at",
    ).dropna(subset=["reason"])


def child_request_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chargers and multi-day sessions whose sockets or readings are missing or stale."""
    return build_request_backlog(read_pages(spark, folder))


def page_superseded_pulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the socket and reading requests superseded by a later response, with their reclaimable bytes."""
    return find_superseded_pulls(read_pages(spark, folder))


def page_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each endpoint's fields and JSON types, with record counts and first and last seen times."""
    records = explode_records(parse_pages(read_pages(spark, folder)))
    fields = F.posexplode_outer(F.col("record").cast("MAP<STRING, VARIANT>")).alias(
        "position", "field_name", "value"
    )
    # Count each record on its first field (a null field if it is empty) to avoid a second scan for the totals.
    profile = (
        records.select("endpoint", "fetched_at", fields)
        .groupBy("endpoint", "field_name", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("opened"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    profile = materialize(profile, "fields")
    totals = profile.groupBy("endpoint").agg(F.sum("opened").alias("endpoint_records"))
    return lookup(profile.dropna(subset=["field_name"]), totals, "endpoint").select(
        "endpoint",
        "field_name",
        "json_type",
        "record_count",
        "endpoint_records",
        "first_seen",
        "last_seen",
    )


def head_pages(
    pages: DataFrame, limits: Mapping[str, int] = TRIAL_PAGE_LIMITS
) -> DataFrame:
    """Return each pull's first valid pages up to its endpoint's limit, one per request, with ``page_no``."""
    pages = pages.where(F.col("endpoint").isin(*limits))
    requests = (
        good_pages(pages)
        .groupBy(*_PULL_KEYS, "request_cursor")
        .agg(F.min("page_id").alias("page_id"))
    )
    ranked = top_per_key(
        requests, _PULL_KEYS, ["page_id"], max(limits.values()), "page_no"
    )
    limit = F.coalesce(
        *(
            F.when(F.col("endpoint") == endpoint, count)
            for endpoint, count in limits.items()
        )
    )
    return pages.join(
        ranked.where(F.col("page_no") <= limit).select("page_id", "page_no"), "page_id"
    )


def page_trial_load(
    spark: SparkSession, folder: str, limits: Mapping[str, int] = TRIAL_PAGE_LIMITS
) -> DataFrame:
    """Return the records that a trial load would ingest from the first pages of each pull."""
    records = explode_records(
        parse_pages(head_pages(read_pages(spark, folder), limits))
    )
    source_id = cast_variant(json_field("record", "id"), LongType())
    return records.select(
        "endpoint", "pull_id", "page_no", "record_no", source_id.alias("source_id")
    )
