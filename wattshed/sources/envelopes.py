"""Parse API response envelopes, applying the same rules to bodies of any size.

A body is *well-formed* if it is exactly one strict JSON object, within the parser's limits of about 1,000 levels
of nesting and 50,000 characters per key. For duplicate keys, the last value is used. Entries come from ``data``
if it is an array, and the cursor comes from ``meta.next_cursor``.

The parser streams through the body and creates one variant per entry rather than one for the whole body, so
Spark's 128 MB variant limit only applies to individual entries.
"""

from __future__ import annotations

import uuid
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wattshed.functions.values import evaluate_once

# Randomized so that a response body can't spoof the sentinel.
_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_ENVELOPE_FIELDS = "data: ARRAY<VARIANT>, meta: VARIANT"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "fault",
}
_BRACKET_AFTER_QUOTE = r'"(?=\[|\\u005[bB])'


def _parse_strict_object(body: Column, fields_ddl: str) -> Column:
    """Parse the given fields from a body. Return null if it is malformed or a value doesn't match its type.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the body is wrapped in
    an array with a sentinel, which is the second and last element only if the body is exactly one value.
    """
    wrapped_body = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), body, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')
    )
    schema = f"{_SENTINEL_KEY} ARRAY<STRUCT<{fields_ddl}, {_SENTINEL_KEY}: BOOLEAN>>, fault STRING"

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["fault"].isNull()
            & (F.array_size(parsed[_SENTINEL_KEY]) == 2)
            & F.get(parsed[_SENTINEL_KEY], 1)[_SENTINEL_KEY]
        )
        return F.when(is_valid, F.get(parsed[_SENTINEL_KEY], 0))

    return evaluate_once(
        F.from_json(wrapped_body, schema, _STRICT_JSON_OPTIONS), unwrap
    )


def _envelope(parsed: Column, is_data_array: Column) -> Column:
    cursor = F.try_variant_get(parsed["meta"], "$.next_cursor", "string")
    return F.struct(
        F.when(is_data_array, parsed["data"]).alias("entries"),
        F.when(cursor != "", cursor).alias("next_cursor"),
        (is_data_array & parsed["data"].isNull()).alias("is_oversized"),
    )


def _parse_fallback_envelope(body: Column) -> Column:
    """Parse the envelope of a body in which some ``data`` value isn't an array. Return null if it is malformed.

    With duplicate keys, the parser skips a value of the wrong type and keeps an earlier one. Reading ``data`` as a
    string shows whether the last value is an array. Strings starting with ``[`` get a leading space to rule them out.
    """
    parsed_as_string = _parse_strict_object(
        F.regexp_replace(body, _BRACKET_AFTER_QUOTE, '" '), "data: STRING"
    )
    parsed_leniently = F.from_json(
        body, f"STRUCT<{_ENVELOPE_FIELDS}>", _STRICT_JSON_OPTIONS
    )

    def to_envelope(raw: Column) -> Column:
        return F.when(
            raw.isNotNull(),
            evaluate_once(
                parsed_leniently,
                lambda parsed: _envelope(parsed, raw["data"].startswith("[")),
            ),
        )

    return evaluate_once(parsed_as_string, to_envelope)


@cache
def _parse_envelope(column: str) -> Column:
    def to_envelope(parsed: Column) -> Column:
        return F.when(parsed.isNotNull(), _envelope(parsed, parsed["data"].isNotNull()))

    return F.coalesce(
        evaluate_once(
            _parse_strict_object(F.col(column), _ENVELOPE_FIELDS), to_envelope
        ),
        _parse_fallback_envelope(F.col(column)),
    )


def read_envelope(spark: SparkSession, column: str = "body") -> Column:
    """Parse a body into a struct of ``entries`` and ``next_cursor`` (each null if absent), or null if malformed.

    ``is_oversized`` is true if the entries are unavailable because one exceeds the variant size limit. As a side
    effect, this enables the session setting that Spark needs to accept duplicate keys within an entry.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return _parse_envelope(column)
