"""Per-job high-water marks for landing folders, so that scheduled loads are incremental without a start date.

Bookmarks are stored in a warehouse table. Restoring a backup therefore restores its bookmarks too, and several
warehouses can load the same landing folder independently.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.files import FileSystemClient
from wattshed.functions.times import time_literal
from wattshed.plans.run import Run
from wattshed.sources.landing import read_landed_snapshot
from wattshed.warehouse import tables

_log = logging.getLogger(__name__)


def loaded_until(run: Run, landing: str, jobs: Collection[str]) -> datetime | None:
    """Return the earliest bookmark (UTC) of `jobs` for the landing folder, or None if any job has no bookmark."""
    in_scope = (
        F.col("landing") == FileSystemClient(run.spark).qualified(landing)
    ) & F.col("job").isin(list(jobs))
    bookmarks = run.stored(tables.LANDING_BOOKMARKS).where(in_scope)
    count, earliest = bookmarks.agg(F.count("*"), F.min("loaded_until")).first()
    return earliest if count == len(set(jobs)) else None


@contextmanager
def unloaded_pages(
    run: Run, landing: str, jobs: Collection[str], since: date | None = None
) -> Iterator[DataFrame]:
    """Yield the pages landed after `since` (default: the jobs' bookmarks), and advance the bookmarks on success.

    Bookmarks are left unchanged if `read_landed_snapshot` cannot determine a safe high-water mark. The next load
    then reprocesses these pages, which costs time but is idempotent.
    """
    pages, high_water_mark = read_landed_snapshot(
        run.spark, landing, since or loaded_until(run, landing, jobs)
    )
    yield pages
    if high_water_mark is None:
        _log.warning(
            "the bookmarks stay, since %s has no journal or a write that was still open",
            landing,
        )
        return
    bookmarks = run.spark.range(1).select(
        F.lit(FileSystemClient(run.spark).qualified(landing)).alias("landing"),
        F.explode(F.lit(sorted(set(jobs)))).alias("job"),
        time_literal(high_water_mark).alias("loaded_until"),
    )
    run.write(tables.LANDING_BOOKMARKS, bookmarks)
