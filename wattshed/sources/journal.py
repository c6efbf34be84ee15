"""Track the partitions each write to a landing directory modifies, to find new files without a full listing.

A write publishes an entry in ``_journal/open`` before its first file, then moves it to ``_journal/ended`` under its
end time. A killed writer leaves its entry open, and open entries are always included. The journal may therefore
report extra partitions but never misses one; file modification times determine which files are new.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta, timezone

from py4j.protocol import Py4JJavaError

from wattshed.files import FileSystemClient
from wattshed.functions.times import as_utc

# How far the file system's clock may be ahead of a writer's.
CLOCK_SKEW = timedelta(hours=1)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _place(timestamp: datetime) -> str:
    return f"{timestamp.date().isoformat()}/{timestamp:%H%M%S}"


class WriteJournal:
    """The write journal of a landing directory. Each entry lists partitions, or is None if any may have changed."""

    def __init__(self, fs: FileSystemClient, landing_dir: str):
        self._files = fs
        self._root = f"{landing_dir}/_journal"

    @contextmanager
    def noting(self, partition_paths: Sequence[str] | None) -> Iterator[None]:
        """Record the write made inside the block. Failed writes are recorded too, as they may leave files behind."""
        write_id = uuid.uuid4().hex
        entry = json.dumps(partition_paths)
        self._files.publish_text(f"{self._root}/open/{write_id}", entry)
        try:
            yield
        finally:
            # Rewrite the entry so that its modification time is later than that of every data file in the write.
            self._files.publish_text(
                f"{self._root}/ended/{_place(_now())}-{write_id}", entry
            )
            self._files.remove(f"{self._root}/open/{write_id}")

    def latest_ends(self) -> list[datetime]:
        """Return the end times of the latest writes by the file system's clock, or an empty list if any is open."""
        if self._files.names(f"{self._root}/open"):
            return []
        day_dirs = [
            f"{self._root}/ended/{day}"
            for day in self._files.names(f"{self._root}/ended")[-2:]
        ]
        return [
            self._files.modified_at(f"{day_dir}/{name}")
            for day_dir in day_dirs
            for name in self._files.names(day_dir)
        ]

    def touched_since(self, since: date) -> list[str] | None:
        """Return a superset of the partitions written to after `since` (UTC), or None if any may have been."""
        modified_partitions = set()
        for entry in map(
            json.loads,
            self._notes(
                _place(max(as_utc(since), datetime.min + CLOCK_SKEW) - CLOCK_SKEW)
            ),
        ):
            if entry is None:
                return None
            modified_partitions.update(entry)
        return sorted(modified_partitions)

    def _notes(self, start_key: str) -> Iterator[str]:
        """Yield open entries, then ended ones from `start_key` on, so a write that ends mid-scan isn't missed."""
        for name in self._files.names(f"{self._root}/open"):
            try:
                yield self._files.read_text(f"{self._root}/open/{name}")
            except Py4JJavaError:
                if self._files.exists(f"{self._root}/open/{name}"):
                    raise
        ended_dir = f"{self._root}/ended"
        for day in self._files.names(ended_dir):
            if day >= start_key.partition("/")[0]:
                entry_keys = (
                    f"{day}/{name}" for name in self._files.names(f"{ended_dir}/{day}")
                )
                yield from (
                    self._files.read_text(f"{ended_dir}/{key}")
                    for key in entry_keys
                    if key >= start_key
                )
