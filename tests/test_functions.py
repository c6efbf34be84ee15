"""Test column expressions on hand-picked values. The malformed inputs are synthetic."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.settings import temporary_settings
from wattshed.functions import text, times, values


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    def assert_cases(function, cases, schema="value STRING"):
        df = spark.createDataFrame(
            [value if isinstance(value, tuple) else (value,) for value, _ in cases],
            schema,
        )
        assert [row[0] for row in df.select(function(*df.columns)).collect()] == [
            expected for _, expected in cases
        ]

    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


INVALID_TIMESTAMPS = [
    (value, None)
    for value in (
        None,
        "",
        "n/a",
        "2024-03-01",
        "2024-03-01T10:00:00",
        "2024-03-01 10:00:00Z",
        "2024-02-30T10:00:00Z",
        "2024-03-01T24:00:00Z",
        "2024-03-01T10:00:00+25:00",
        "2024-03-01T10:00:00Z\n",
        "0000-00-00T00:00:00+00:00",
    )
]


def test_wall_clock_drops_utc_offset(check):
    valid_cases = [
        ("2024-03-01T23:30:00+02:00", datetime(2024, 3, 1, 23, 30)),
        ("2024-03-10T02:30:00.25Z", datetime(2024, 3, 10, 2, 30, 0, 250_000)),
    ]
    check(times.wall_clock, valid_cases + INVALID_TIMESTAMPS)


def test_instant_is_utc_regardless_of_session_time_zone(check):
    valid_cases = [
        ("2024-03-01T23:30:00-04:00", datetime(2024, 3, 2, 3, 30)),
        ("2024-03-10T02:30:00Z", datetime(2024, 3, 10, 2, 30)),
        ("1969-12-31T23:59:59.999999Z", datetime(1969, 12, 31, 23, 59, 59, 999_999)),
    ]
    check(times.instant, valid_cases + INVALID_TIMESTAMPS)


def test_strict_wall_clock_raises_on_invalid_input_but_allows_null(check):
    check(lambda name: times.wall_clock(name, strict=True), [(None, None)])
    with pytest.raises(SparkRuntimeException, match="unreadable time: n/a"):
        check(lambda name: times.wall_clock(name, strict=True), [("n/a", None)])


def test_duration_accounts_for_utc_offsets(check):
    cases = [
        (("2024-03-31T01:30:00+01:00", "2024-03-31T03:30:30+02:00"), 60.5),
        (("2024-03-31T01:30:00Z", None), None),
    ]
    check(
        lambda start, end: times.duration(start, end, times.MINUTE),
        cases,
        "start STRING, end STRING",
    )


def test_epoch_microseconds_round_trip(check):
    epoch_micros = [-1, 0, 1_710_037_800_000_001, 253_402_300_799_999_999, None]
    epoch = times.time_literal(date(1970, 1, 1))
    cases = [(micros, micros) for micros in epoch_micros]
    check(
        lambda name: times.micros_between(epoch, times.from_micros(name)),
        cases,
        "value BIGINT",
    )


def test_floor_to_rounds_down_before_and_after_epoch(check):
    check(
        lambda name: times.floor_to(name, 10),
        [(19, 10), (10, 10), (-1, -10)],
        "value BIGINT",
    )


def test_time_literals_are_utc(spark):
    tz_aware = datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
    row = (
        spark.range(1)
        .select(times.time_literal(tz_aware), times.time_literal(date(2024, 3, 10)))
        .first()
    )
    assert tuple(row) == (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10))


def test_hour_label(check):
    cases = [
        ("2024-03-10T02:59:00Z", "02:00"),
        ("2024-03-10T23:00:00Z", "23:00"),
        (None, None),
    ]
    check(lambda name: times.hour_label(times.wall_clock(name)), cases)


def test_id_coercion(check):
    valid = ["7", "7.0", "7.9", "[7]", "[7,8]", '[ "7" , 8]', "[7.5]"]
    invalid = [
        None,
        "",
        "0",
        "0.5",
        "[]",
        "[0]",
        "n/a",
        "[7",
        "[[7]]",
        " 7",
        "1e3",
        "[null, 7]",
        "9" * 20,
    ]
    precision_cases = [("9007199254740993", 9007199254740993)]
    check(
        values.loose_id,
        [(value, 7) for value in valid]
        + [(value, None) for value in invalid]
        + precision_cases,
    )


def test_decimal_number_parses_only_plain_decimals(check):
    cases = [("7400", 7400.0), ("7400.5", 7400.5), ("-1", -1.0)]
    check(
        values.decimal_number,
        cases + [(value, None) for value in ("22 kW", "", "NaN", "1e3", "7d", None)],
    )


def test_to_kilo_converts_only_finite_numbers(check):
    cases = [
        (7400.0, 7.4),
        (-500.0, -0.5),
        (math.nan, None),
        (math.inf, None),
        (-math.inf, None),
        (None, None),
    ]
    check(values.to_kilo, cases, "value DOUBLE")


def test_nullable_boolean(check):
    check(
        values.nullable_boolean,
        [("true", True), ("false", False), ("", None), ("TRUE", None), (None, None)],
    )


def test_nested_field_default(check):
    cases = [({"id": 4}, 4), ({"id": None}, 0), (None, 0)]
    check(
        lambda name: values.nested_field(name, "id", 0),
        cases,
        "value STRUCT<id: BIGINT>",
    )


def test_total_of_all_nulls_is_zero(spark):
    assert spark.range(2).agg(values.total(F.lit(None).cast("double"))).first()[0] == 0


def test_localized_text(check):
    cases = [
        (([("en", "A"), ("PT", "B"), ("PT", "C")], "PT"), "B"),
        (([("en", "A"), ("pt", "B")], "PT"), "A"),
        (([("en", "A"), ("PT", None)], "PT"), None),
        (([("en", "A"), (None, "B")], None), "B"),
        (([], "PT"), None),
        ((None, "PT"), None),
    ]
    check(
        text.localized_text,
        cases,
        "entries ARRAY<STRUCT<locale: STRING, translation: STRING>>, country STRING",
    )


def test_composite_keys(check):
    socket_cases = [
        (("CP-1", "2"), "CP-1_2"),
        (("CP-1", None), "CP-1_None"),
        ((None, ""), "None_"),
    ]
    check(text.socket_key, socket_cases, "name STRING, label STRING")
    check(
        text.sub_session_key,
        [((7, 1), "7_01"), ((7, 10), "7_10"), ((7, 100), "7_100")],
        "id BIGINT, day INT",
    )


def test_only_control_characters_are_removed(check):
    check(
        text.without_controls,
        [
            ("Zo\x00ë\x9f\xa0😀\t\n\r", "Zoë\xa0😀\t\n\r"),
            ("\x07\x7f", ""),
            (None, None),
        ],
    )
