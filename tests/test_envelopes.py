"""Check response body parsing against Python's JSON parser. All bodies are synthetic and many are malformed."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.settings import temporary_settings
from wattshed.sources import paging
from wattshed.sources.pages import parse_pages

EDGE_CASE_BODIES = [
    '{"data":[{"id":1}]},"z":1',
    '{"data":[{"id":1}]}],"z":[{}',
    '{"data":[{"id":1}]},{}]}',
    '{"data":[{"id":1}],"data":5}',
    '{"data":[{"id":1}],"data":null}',
    '{"data":[{"id":1}],"data":""}',
    '{"data":[{"id":1}],"data":"[{}]"}',
    r'{"data":[{"id":1}],"data":"\u005B{}]"}',
    r'{"data":[{"id":1}],"d\u0061ta":{"data":[{"id":2}]}}',
    r'{"data":5,"data":[{"id":1}],"data":[{"note":"[\"[", "id":2, "id":3}, 4, [{}], null, {}]}',
    '{"data":{"a":tru},"data":[{"id":1}]}',
    '{"data":[{"id":1},],"meta":{"next_cursor":"a"}}',
    '{"Data":[{"id":1}],"META":{"next_cursor":"a"},"fault":"none"}',
    '{"meta":{"next_cursor":"a"},"meta":7}',
    '{"meta":{"next_cursor":"a","next_cursor":""}}',
    '{"data":true,"meta":{"next_cursor":12345678901234567890}}',
    '{"meta":{"next_cursor":true}}',
    '{"meta":{"next_cursor":{"b":1,"a":[2]}}}',
    '{"meta":[{"next_cursor":"a"}]}',
    '{"other":"tab\there"}',
    r'{"other":"\x41"}',
    '{"other":01}',
    '{"other":1.}',
    '{"other":-Infinity}',
    '{"other":1 /* comment */}',
    "\ufeff{}",
    "\f{}",
    "{}\0",
    f'{{"other":{"9" * 3000},"data":[{{}}]}}',
    f'{{"data":[{{"deep":{"[" * 200}{"]" * 200}}}]}}',
    '""',
    "null",
    "[{}]",
]


def generate_malformed_bodies(count):
    """Yield JSON bodies with duplicate keys and mistyped values, most corrupted by random character edits."""
    rng = random.Random(0)
    values = [
        '[{"id":1},{"id":2,"name":"é]}\\""},7]',
        "[]",
        "[{}]",
        '{"next_cursor":"c"}',
        '"[1]"',
        "null",
        "5",
    ]
    for _ in range(count):
        members = (
            f'"{rng.choice(["data", "meta", "x"])}":{rng.choice(values)}'
            for _ in range(4)
        )
        body = "{" + ",".join(members) + "}"
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(body) + 1)
            body = (
                body[:pos]
                + rng.choice(["", *'{}[]",: \\1\n'])
                + body[pos + rng.choice([0, 1, 1, 9]) :]
            )
        yield body


def judge_strictly(body):
    def reject_constant(name):
        raise ValueError(name)

    try:
        envelope = json.loads(body, parse_constant=reject_constant)
        data = envelope.get("data")
        meta = envelope.get("meta")
    except (ValueError, AttributeError):
        return "malformed", None, 0, None
    cursor = meta.get("next_cursor") if isinstance(meta, dict) else None
    if cursor is not None and not isinstance(cursor, str):
        cursor = json.dumps(cursor, separators=(",", ":"), sort_keys=True)
    entries = data if isinstance(data, list) else None
    return (
        None,
        entries,
        sum(isinstance(entry, dict) for entry in entries or []),
        cursor or None,
    )


def parse_and_collect(spark, bodies, blanks=0):
    pages_df = spark.createDataFrame(
        list(enumerate(bodies)), "page_id INT, body STRING"
    )
    padded_body = F.concat(
        "body", F.repeat(F.lit(" "), F.least(F.col("page_id"), F.lit(0)) + blanks)
    )
    parsed_df = parse_pages(
        pages_df.withColumns({"body": padded_body, "http_status": F.lit(200)})
    )
    rows = sorted(
        parsed_df.select(
            "page_id", "reason", F.to_json("entries"), "record_count", "next_cursor"
        ).collect()
    )
    return [
        (reason, entries and json.loads(entries), *rest)
        for _, reason, entries, *rest in rows
    ]


@pytest.mark.parametrize("partial_results", ["true", "false"])
def test_parsing_matches_strict_json_parser(spark, partial_results):
    bodies = [*EDGE_CASE_BODIES, *generate_malformed_bodies(20_000)]
    with temporary_settings(
        spark, {"spark.sql.json.enablePartialResults": partial_results}
    ):
        results = parse_and_collect(spark, bodies)
    assert [
        (body, actual)
        for body, actual in zip(bodies, results)
        if actual != judge_strictly(body)
    ] == []
    assert 5000 < sum(reason is None for reason, *_ in results) < 15_000


def test_ignores_megabytes_of_trailing_whitespace(spark):
    bodies = [*EDGE_CASE_BODIES, *generate_malformed_bodies(20)]
    assert parse_and_collect(spark, bodies, blanks=(4 << 20) + 1) == list(
        map(judge_strictly, bodies)
    )


def test_pager_retries_and_cursors_match_strict_parsing():
    for body in [*EDGE_CASE_BODIES, *generate_malformed_bodies(500)]:
        reason, _, _, cursor = judge_strictly(body)
        pager = paging.Pager(
            lambda url, params: (200, "{}" if params else body),
            attempts=2,
            backoff_seconds=0,
        )
        pull = {"url": "", "params": None, "max_pages": None, "stops_when_empty": False}
        request_cursors = [
            response["request_cursor"] for response in pager._follow(pull)
        ]
        assert request_cursors == (
            [None, None] if reason else [None, cursor] if cursor else [None]
        ), body


def test_rejects_page_with_oversized_entry(spark):
    def parse_large_entry(megabytes):
        note = F.repeat(F.lit("x"), F.col("id").cast("int") + (megabytes << 20))
        body = F.concat(F.lit('{"data":[{},{"note":"'), note, F.lit('"}]}')).alias(
            "body"
        )
        parsed_df = parse_pages(
            spark.range(1).select(body, F.lit(200).alias("http_status"))
        )
        return tuple(parsed_df.select("reason", "record_count").first())

    assert parse_large_entry(21) == (None, 2)
    assert parse_large_entry(129) == ("oversized", 0)
