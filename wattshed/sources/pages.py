"""Validate API responses and decode them into records.

A page is valid if it has HTTP status 200 and a well-formed body, as defined in `wattshed.sources.envelopes`.
Its records are the entries that are JSON objects. Records are parsed once, as variants, so an unexpected
JSON type affects only that field and an invalid page loses only its own records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType

from wattshed.functions.values import ColumnOrName, as_column, loose_id
from wattshed.session import materialize
from wattshed.sources.catalog import AUTHORIZATIONS, PARENT_FEEDS, Feed
from wattshed.sources.envelopes import read_envelope

# Fields that the API sends as a number or a numeric string, and ids that may also arrive as a list.
_NUMERIC_STRING_FIELDS = {"maxPower"}
_MIXED_TYPE_ID_FIELDS = {
    (AUTHORIZATIONS.endpoint, name) for name in ("userId", "chargePointId", "evseId")
}

_ENTRIES_PER_CHUNK = 10_000


def _is_object(value: ColumnOrName) -> Column:
    return as_column(value).try_cast("STRUCT<>").isNotNull()


def parent_id() -> Column:
    """Parse the parent id from a child page's ``parent_ref``; null if it is not an integer."""
    # Avoid conditionals here so Spark can push a parent filter down to the scans, ahead of parsing.
    return F.regexp_extract("parent_ref", r"^-?\d+\z", 0).try_cast("bigint")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each response body, regardless of size, and add the results as columns.

    ``reason`` is null for a valid page, else ``http_error``, ``empty_body``, ``malformed``, or ``oversized`` if
    a single entry exceeds 128 MB. ``entries`` is the ``data`` list, ``record_count`` is the number of objects
    in it, and ``next_cursor`` is the cursor of the next page, or null if there is none.
    """
    envelope = F.when(F.col("http_status") == 200, read_envelope(pages.sparkSession))
    reason = (
        F.when(
            F.col("_envelope").isNotNull(),
            F.when(F.col("_envelope.is_oversized"), "oversized"),
        )
        .when(F.col("http_status") != 200, "http_error")
        .when(F.coalesce("body", F.lit("")) == "", "empty_body")
        .otherwise("malformed")
    )
    parsed_fields = F.struct(
        reason.alias("reason"),
        F.col("_envelope.entries"),
        F.coalesce(
            F.array_size(F.filter("_envelope.entries", _is_object)), F.lit(0)
        ).alias("record_count"),
        F.col("_envelope.next_cursor"),
    )
    # The generator blocks predicate pushdown, so filtering on these columns doesn't re-parse the body.
    return pages.withColumn("_envelope", envelope).select(
        *pages.columns, F.inline(F.array(parsed_fields))
    )


def parse_page_chunks(pages: DataFrame) -> DataFrame:
    """Parse pages and split ``entries`` into bounded chunks, one per row, with the offset in ``skipped``.

    Every page has at least one chunk, and only invalid pages keep their body. Input that is already
    chunked is returned unchanged.
    """
    if "skipped" in pages.columns:
        return pages
    parsed = parse_pages(pages).withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))
    )
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.array_size("entries"), F.lit(1)),
        F.lit(_ENTRIES_PER_CHUNK),
    )
    chunks = F.posexplode_outer(
        F.transform(starts, lambda start: F.slice("entries", start, _ENTRIES_PER_CHUNK))
    )
    chunked = parsed.select(
        *parsed.drop("entries").columns, chunks.alias("skipped", "entries")
    )
    return chunked.withColumn("skipped", F.col("skipped") * _ENTRIES_PER_CHUNK)


def materialize_page_chunks(pages: DataFrame) -> DataFrame:
    """Materialize `parse_page_chunks` as a scratch table that later steps can reuse in place of the raw pages."""
    return (
        pages
        if "skipped" in pages.columns
        else materialize(parse_page_chunks(pages), "pages")
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page with the `parse_pages` columns except ``entries``. Accepts pages or chunks."""
    return (
        pages.where("skipped = 0") if "skipped" in pages.columns else parse_pages(pages)
    ).drop("skipped", "entries")


def good_pages(pages: DataFrame) -> DataFrame:
    """Return the valid pages from `validate_pages`."""
    return validate_pages(pages).where(F.col("reason").isNull())


def bad_pages(pages: DataFrame) -> DataFrame:
    """Return the invalid pages with their body and failure ``reason``."""
    return (
        validate_pages(pages)
        .where(F.col("reason").isNotNull())
        .drop("record_count", "next_cursor")
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode parsed pages or chunks into one row per ``record`` (a variant), with a 1-based ``record_no``."""
    page_columns = [name for name in parsed.columns if name not in ("body", "entries")]
    entries = parsed.select(
        *page_columns, F.posexplode("entries").alias("record_no", "record")
    )
    position = (
        F.col("record_no")
        + 1
        + (F.col("skipped") if "skipped" in parsed.columns else 0)
    )
    return (
        entries.where(_is_object("record"))
        .withColumn("record_no", position)
        .drop("skipped")
    )


def json_field(value: ColumnOrName, name: str) -> Column:
    """Extract a JSON field as a variant; null if the field is missing or the value is not an object."""
    return F.try_variant_get(value, f"$['{name}']", "variant")


def json_type(value: ColumnOrName) -> Column:
    """Return the JSON type of a variant: string, number, boolean, array, object or null."""
    kind = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(kind.isin("string", "boolean", "array", "object"), kind)
        .when(kind == "void", "null")
        .otherwise("number")
    )


def _expand_scientific_notation(value: Column) -> Column:
    """Format a JSON number such as ``1.2e7`` as a plain decimal string; null for any other value."""
    return F.when(
        F.schema_of_variant(value) == "DOUBLE",
        F.format_string("%.20f", value.try_cast("double")),
    )


def cast_variant(value: Column, data_type: DataType, field_name: str = "") -> Column:
    """Cast a variant to the declared type.

    Numeric types accept only JSON numbers, except in `_NUMERIC_STRING_FIELDS`. Any value can be cast to string.
    """
    if field_name in _NUMERIC_STRING_FIELDS:
        return F.coalesce(
            _expand_scientific_notation(value), value.try_cast("string")
        ).try_cast(data_type)
    if isinstance(data_type, StructType):
        fields = (
            cast_variant(
                json_field(value, field.name), field.dataType, field.name
            ).alias(field.name)
            for field in data_type
        )
        return F.when(_is_object(value), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value.try_cast("ARRAY<VARIANT>"),
            lambda element: cast_variant(element, data_type.elementType),
        )
    if isinstance(data_type, NumericType):
        return F.when(
            ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
            value.try_cast(data_type),
        )
    return value.try_cast(data_type)


def decode_records(parsed: DataFrame, feed: Feed) -> DataFrame:
    """Decode the records of parsed pages using the feed's schema, keeping the page metadata columns."""
    fields = {}
    for field in StructType.fromDDL(feed.record_schema):
        value = json_field("record", field.name)
        fields[field.name] = cast_variant(value, field.dataType)
        if (feed.endpoint, field.name) in _MIXED_TYPE_ID_FIELDS:
            first_value = F.coalesce(F.try_variant_get(value, "$[0]", "variant"), value)
            id_text = F.coalesce(
                _expand_scientific_notation(first_value), value.try_cast("string")
            )
            fields[field.name] = (
                loose_id(id_text)
                if isinstance(field.dataType, NumericType)
                else id_text
            )
    for field in feed.further:
        json_objects = [
            "record",
            *([json_field("record", feed.lifted)] if feed.lifted else []),
        ]
        fields[field.name] = F.coalesce(
            *(json_field(obj, field.name) for obj in json_objects)
        ).try_cast(field.dataType)
    records = explode_records(parsed)
    return records.select(
        *records.drop("record").columns,
        *(value.alias(name) for name, value in fields.items()),
    )


def _get_latest_child_pages(
    valid_pages: DataFrame, parent_key: str, follow_cursors: bool
) -> DataFrame:
    """Return each parent's latest ``page_id``, or with `follow_cursors` all those of its latest completed pull."""
    if not follow_cursors:
        return valid_pages.groupBy(parent_key).agg(F.max("page_id").alias("page_id"))
    responses = valid_pages.groupBy(parent_key, "pull_id", "request_cursor").agg(
        F.max("page_id").alias("page_id"),
        F.max_by(F.col("next_cursor").isNull(), "page_id").alias("is_last"),
    )
    latest_pull = F.max_by("pull_id", F.when(F.col("is_last"), F.col("page_id"))).over(
        Window.partitionBy(parent_key)
    )
    return (
        responses.withColumn("finished", latest_pull)
        .where("pull_id = finished")
        .select(parent_key, "page_id")
    )


def find_completed_parents(pages: DataFrame) -> DataFrame:
    """Return each ``parent`` that has a completed pull in one endpoint's pages.

    A parent is excluded if any of its pulls has its last page in the input but not its first.
    """
    pulls = (
        good_pages(pages)
        .groupBy(parent_id().alias("parent"), "pull_id")
        .agg(
            F.bool_or(F.isnull("request_cursor")).alias("starts"),
            F.bool_or(F.isnull("next_cursor")).alias("ends"),
        )
    )
    return (
        pulls.where("ends")
        .groupBy("parent")
        .agg(F.bool_and("starts").alias("whole"))
        .where("whole")
        .drop("whole")
    )


def find_superseded_pulls(pages: DataFrame) -> DataFrame:
    """Return the child pulls that stopped before a later, completed pull of the same parent started.

    The result has ``endpoint``, ``parent_ref``, ``pull_id``, ``page_count`` and total ``body_bytes``. It never
    includes a parent's latest completed pull, a pull that overlaps it, or one that fails after it.
    """
    parent_keys = ["endpoint", "parent_ref"]
    child_pages = pages.where(
        F.col("endpoint").isin([feed.endpoint for feed in PARENT_FEEDS])
    )
    validated = validate_pages(
        child_pages.withColumn(
            "body_bytes", F.coalesce(F.octet_length("body"), F.lit(0))
        )
    )
    requests = validated.groupBy(*parent_keys, "pull_id", "request_cursor").agg(
        F.count("*").alias("page_count"),
        F.sum("body_bytes").alias("body_bytes"),
        F.min("page_id").alias("first_page"),
        F.max("page_id").alias("last_page"),
        F.max_by(
            F.isnull("next_cursor"), F.when(F.isnull("reason"), F.col("page_id"))
        ).alias("is_last"),
    )
    pulls = requests.groupBy(*parent_keys, "pull_id").agg(
        *(F.sum(name).alias(name) for name in ("page_count", "body_bytes")),
        F.min("first_page").alias("first_page"),
        F.max("last_page").alias("last_page"),
        F.bool_or("is_last").alias("ends"),
    )
    pulls = materialize(pulls, "child-pulls")
    latest_completed = (
        pulls.where("ends")
        .groupBy(*parent_keys)
        .agg(F.max("first_page").alias("answered_from"))
    )
    superseded = pulls.join(latest_completed, parent_keys).where(
        "last_page < answered_from"
    )
    return superseded.select(*parent_keys, "pull_id", "page_count", "body_bytes")


def scan_pages(pages: DataFrame, feed: Feed, follow_cursors: bool = False) -> DataFrame:
    """Extract a feed's records from pages or chunks, with ``page_id``, ``record_no`` and ``fetched_at``.

    For a list endpoint, records come from all valid pages. For a child endpoint, they are tagged with the
    parent id and come from each parent's latest valid page, or with `follow_cursors` from all pages of its
    latest completed pull. This scans the pages twice, so pass in the result of `materialize_page_chunks`.
    """
    feed_pages = pages.where(F.col("endpoint") == feed.endpoint)
    columns = ["page_id", "fetched_at", "skipped", "entries"]
    if not feed.parent_key:
        parsed = (
            feed_pages
            if "skipped" in pages.columns
            else parse_pages(feed_pages).withColumn("skipped", F.lit(0))
        )
        return decode_records(parsed.select(*columns), feed)
    chunks = (
        parse_page_chunks(feed_pages)
        .where(F.col("reason").isNull())
        .withColumn(feed.parent_key, parent_id())
    )
    latest = _get_latest_child_pages(chunks, feed.parent_key, follow_cursors)
    return decode_records(
        chunks.select(feed.parent_key, *columns).join(
            latest, latest.columns, "left_semi"
        ),
        feed,
    )
