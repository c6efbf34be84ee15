"""Text expressions: cleaning, translations and the warehouse's composite keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattshed.functions.values import ColumnOrName, as_column

_CONTROL_CHARACTERS = r"[\p{Cc}&&[^\t\n\r]]"

# Placeholder for a null component of a socket key.
MISSING_KEY_PART = "None"


def null_if_empty(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def without_controls(text: ColumnOrName) -> Column:
    """Remove control characters other than tab, line feed and carriage return."""
    return F.regexp_replace(text, _CONTROL_CHARACTERS, "")


def localized_text(entries: ColumnOrName, locale: ColumnOrName) -> Column:
    """Return the translation of the first exact locale match, falling back to the first entry."""
    matching = F.filter(
        entries, lambda entry: entry["locale"].eqNullSafe(as_column(locale))
    )
    return F.coalesce(F.get(matching, 0), F.get(entries, 0))["translation"]


def socket_key(charger_name: ColumnOrName, label: ColumnOrName) -> Column:
    """Build a socket's natural key, such as ``CP-1_2``."""
    return F.concat_ws(
        "_",
        *(F.coalesce(part, F.lit(MISSING_KEY_PART)) for part in (charger_name, label)),
    )


def sub_session_key(session_id: ColumnOrName, day_no: ColumnOrName) -> Column:
    """Build the natural key of a session day: ``7_01``, ``7_02``, ... ``7_100``."""
    day_no = as_column(day_no)
    separator = F.when(day_no < 10, "_0").otherwise("_")
    return F.concat(
        as_column(session_id).cast("string"), separator, day_no.cast("string")
    )
