"""Time text and time arithmetic.

The feeds write times as ISO 8601 with an offset. Such a text has two readings: its *wall clock*
(the time as written, which decides the calendar day on site) and its *instant* (the moment in UTC,
which decides order and duration). Stored times are ``timestamp_ntz``; interval arithmetic is done
on microseconds since the epoch. Nothing here depends on the session's time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.functions.values import ColumnOrName, as_column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = datetime(1970, 1, 1)
_TIMESTAMP_PATTERN = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))\z"


def wall_clock(text: ColumnOrName, *, strict: bool = False) -> Column:
    """The time as written, offset dropped. Unreadable text is null, or an error if `strict`."""
    text = as_column(text)
    parsed = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")
    if not strict:
        return parsed
    refusal = F.raise_error(F.concat(F.lit("unreadable time: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), refusal))


def parse_epoch_micros(text: ColumnOrName) -> Column:
    """The moment in microseconds since the epoch; null if the text is unreadable."""
    text = as_column(text)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.unix_micros(text.try_cast("timestamp_ltz"))
    )


def instant(text: ColumnOrName) -> Column:
    """The moment as a UTC timestamp; null if the text is unreadable."""
    return from_micros(parse_epoch_micros(text))


def from_micros(micros: ColumnOrName) -> Column:
    return time_literal(_EPOCH) + as_column(micros) * F.expr(
        "INTERVAL '0.000001' SECOND"
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Exact microseconds from one ``timestamp_ntz`` to another."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * SECOND).cast("bigint")


def duration(start_text: ColumnOrName, end_text: ColumnOrName, unit: int) -> Column:
    """Elapsed time between the instants of two texts, in fractional units such as `MINUTE`."""
    return (parse_epoch_micros(end_text) - parse_epoch_micros(start_text)) / unit


def floor_to(micros: ColumnOrName, period: int) -> Column:
    """The start of the period, such as `HOUR`, that holds the moment."""
    return as_column(micros) - F.pmod(micros, F.lit(period))


def utc_date(micros: ColumnOrName) -> Column:
    return from_micros(micros).cast("date")


def month_start(day: ColumnOrName) -> Column:
    """The first day of the month of a date or ``timestamp_ntz``."""
    return F.trunc(as_column(day).cast("date"), "month")


def hour_label(timestamp: ColumnOrName) -> Column:
    """The hour as ``HH:00``."""
    return F.concat(F.lpad(F.hour(timestamp).cast("string"), 2, "0"), F.lit(":00"))


def as_utc(moment: date) -> datetime:
    """A date or time as a naive UTC time. A bare date is its midnight."""
    if not isinstance(moment, datetime):
        return datetime(moment.year, moment.month, moment.day)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def time_literal(moment: date) -> Column:
    """A ``timestamp_ntz`` literal; ``lit`` would shift the value by the local time zone."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def epoch_micros(moment: date) -> int:
    return (as_utc(moment) - _EPOCH) // timedelta(microseconds=1)
