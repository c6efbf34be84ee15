"""Tests for validating, decoding and landing API responses. The malformed bodies are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.compare import collect_sorted
from tests.made_up import page
from wattshed.plans.landing import check_pulls, write_pages_by_verdict
from wattshed.sources import catalog
from wattshed.sources.feeds import Feeds, read_pages
from wattshed.sources.landing import land_pages, read_landed
from wattshed.sources.pages import materialize_page_chunks, parse_pages, scan_pages
from wattshed.transforms.authorizations import clean_authorizations
from wattshed.transforms.inventory import clean_sockets


@pytest.fixture
def pages(spark):
    return lambda *rows: spark.createDataFrame(list(rows), catalog.PAGE_SCHEMA)


def test_body_must_be_a_single_complete_json_object(pages):
    valid = [
        "{}",
        ' {"data": null}\n',
        '{"data": "[{}]", "meta": 3}',
        '{"data": [], "data": []}',
    ]
    malformed = [
        " ",
        "<html>",
        '{"data": [',
        "{}x",
        "{}{}",
        "{},{}",
        "{}]",
        "[]",
        "null",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    expected = {
        **dict.fromkeys(valid),
        **dict.fromkeys(malformed, "malformed"),
        "": "empty_body",
        None: "empty_body",
    }
    parsed = parse_pages(
        pages(*(page(n, "users", body) for n, body in enumerate(expected)))
    ).collect()
    assert {row.body: row.reason for row in parsed} == expected
    assert {row.record_count for row in parsed} == {0}


def test_type_mismatch_does_not_affect_other_fields(pages):
    records = [
        {
            "id": 1,
            "evseId": 7.0,
            "energy": 5,
            "status": "aé\n",
            "totalAmount": {"withoutTax": 1.5},
            "new": [],
        },
        {"totalAmount": "none", "status": 3, "energy": "5", "evseId": True, "id": 2},
        None,
        {},
    ]
    pages_df = pages(
        page(1, "sessions", records), page(2, "sessions", records, http_status=500)
    )
    decoded_df = scan_pages(pages_df, catalog.SESSIONS)
    assert collect_sorted(
        decoded_df,
        "record_no",
        "id",
        "evseId",
        "energy",
        "status",
        "totalAmount.withoutTax",
    ) == [
        (1, 1, 7, 5.0, "aé\n", 1.5),
        (2, 2, None, None, "3", None),
        (4, None, None, None, None, None),
    ]


def test_page_exceeding_variant_size_limit_returns_all_records(pages):
    entry = F.concat(
        F.lit('{"energy": 2, "note": "'), F.repeat(F.lit("x"), 6000), F.lit('"},')
    )
    entries = F.repeat(entry, F.col("page_id").cast("int") * 23_000)
    body = F.concat(
        F.lit('{"data": ['),
        entries,
        F.lit('7, {"energy": 1}], "meta": {"next_cursor": null}}'),
    )
    large_page_df = pages(page(1, "consumption", None, parent_ref="5")).withColumn(
        "body", body
    )
    records = scan_pages(
        materialize_page_chunks(large_page_df), catalog.READINGS, follow_cursors=True
    )
    assert collect_sorted(
        records.groupBy("id").agg(F.sum("energy"), F.max("record_no"))
    ) == [(5, 46_001.0, 23_002)]


def test_parses_duplicate_keys_and_exponents_regardless_of_session_config(spark):
    strict_spark = spark.newSession()
    strict_spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    authorization_json = '{"id": 0, "id": 1, "userId": 1.2e7, "chargePointId": [1.25E+7, 3], "evseId": "1e3"}'
    socket_json = '{"id": 2, "powerOptions": {"maxPower": 1e7}}'
    rows = [page(1, "authorizations", f'{{"data": [{authorization_json}]}}')]
    rows.append(page(2, "evses", f'{{"data": [{socket_json}]}}', parent_ref="1"))
    feeds = Feeds.from_pages(strict_spark.createDataFrame(rows, catalog.PAGE_SCHEMA))
    auth_df = clean_authorizations(feeds.records(catalog.AUTHORIZATIONS))
    assert collect_sorted(
        auth_df, "source_id", "user_id", "charger_id", "socket_id"
    ) == [(1, 12_000_000, 12_500_000, None)]
    assert collect_sorted(clean_sockets(feeds.records(catalog.EVSES)), "max_power") == [
        (10_000.0,)
    ]


def test_top_level_field_takes_precedence_over_flattened_field(pages):
    records = [
        {"id": n, "roaming": {"hub": "inner"}, **fields}
        for n, fields in enumerate([{}, {"hub": 5}, {"hub": None}])
    ]
    feed = catalog.AUTHORIZATIONS.with_further(
        StructType.fromDDL("hub STRING, platformRole STRING")
    )
    decoded_df = scan_pages(pages(page(1, "authorizations", records)), feed)
    assert collect_sorted(decoded_df, "id", "hub") == [
        (0, "inner"),
        (1, "5"),
        (2, None),
    ]
    assert "platformRole" not in decoded_df.columns


def test_child_records_come_from_latest_valid_page_per_parent(pages):
    pages_df = pages(
        page(1, "evses", [{"id": 10}], parent_ref="1"),
        page(2, "evses", [{"id": 11}], parent_ref="1"),
        page(3, "evses", "<html>", parent_ref="1"),
        page(4, "evses", [{"id": 20}], parent_ref="2"),
        page(5, "evses", [], parent_ref="2"),
        page(6, "evses", [{"id": 30}], parent_ref="three"),
    )
    assert collect_sorted(
        scan_pages(pages_df, catalog.EVSES), "charge_point_id", "id"
    ) == [(1, 11)]


def test_pull_outcomes(pages):
    pages_df = pages(
        page(1, "users", [], "a", pull_id=1),
        page(2, "users", [{}], "", pull_id=1, request_cursor="a"),
        page(3, "sessions", [], "a", pull_id=2),
        page(4, "sessions", [{}], pull_id=2, request_cursor="a"),
        page(5, "users", [{}], "a", pull_id=3),
        page(6, "users", [{}], "a", pull_id=3, request_cursor="a"),
        page(7, "users", [{}], "a", pull_id=4),
        page(8, "users", [{}], pull_id=5, request_cursor="a"),
    )
    assert collect_sorted(check_pulls(pages_df).drop("endpoint")) == [
        (1, "complete", 2, 1, 2),
        (2, "empty_page", 1, 0, 3),
        (3, "loop", 2, 2, 6),
        (4, "broken", 1, 1, 7),
        (5, "broken", 0, 0, None),
    ]


def test_landed_pages_round_trip(spark, sample_folder, tmp_path):
    original_df = read_pages(spark, sample_folder)
    landing_path = str(tmp_path)
    land_pages(original_df, landing_path)
    assert collect_sorted(
        read_landed(spark, landing_path), *original_df.columns
    ) == collect_sorted(original_df)
    now = datetime.now(timezone.utc)
    minute = timedelta(minutes=1)
    assert (
        read_landed(spark, landing_path, since=now - minute).count()
        == original_df.count()
    )
    assert read_landed(spark, landing_path, since=now + minute).isEmpty()


def test_each_page_is_written_to_exactly_one_partition(spark, odd_folder, tmp_path):
    original_df = read_pages(spark, odd_folder)
    written_df = write_pages_by_verdict(original_df, str(tmp_path / "sorted"))
    assert collect_sorted(written_df, *original_df.columns) == collect_sorted(
        original_df
    )
    assert (tmp_path / "sorted" / "verdict=good" / "endpoint=sessions").is_dir()
    assert written_df.where(
        "(verdict = 'quarantine') != (reason IS NOT NULL)"
    ).isEmpty()
