"""Transforms for socket downtime periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.functions.times import MINUTE, SECOND, duration, instant
from wattshed.operators.columns import reshape
from wattshed.operators.versions import first_per_key

# The only period type that counts as an outage; maintenance and exemptions do not.
OUTAGE_TYPE = "downtime"


def clean_downtime(periods: DataFrame) -> DataFrame:
    """Filter to outages and add UTC timestamps and durations. Durations are null for open outages."""
    outages = periods.where(F.col("type") == OUTAGE_TYPE).withColumns(
        {
            "start_date": instant("startedAt"),
            "end_date": instant("endedAt"),
            "total_downtime_minutes": duration("startedAt", "endedAt", MINUTE),
            "total_downtime_seconds": duration("startedAt", "endedAt", SECOND),
        }
    )
    drop_columns = ["type", "startedAt", "endedAt", "entryMode", "lastUpdatedAt"]
    return reshape(
        outages, {"id": "source_id", "evseId": "socket_id"}, drop=drop_columns
    )


def deduplicate_outages(outages: DataFrame) -> DataFrame:
    """Deduplicate outages by socket, start and end, keeping the lowest source id."""
    return first_per_key(
        outages, ["socket_id", "start_date", "end_date"], ["source_id"]
    )
