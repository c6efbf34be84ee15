"""Executor-side API pagination and retries.

This module is shipped to the executors with the task and imports nothing else from the package.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Generator, Iterator, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from itertools import islice

import pyarrow as pa

# Takes a URL and query parameters; returns the HTTP status (0 if there was no response) and the body.
Transport = Callable[[str, Mapping[str, str]], tuple[int, str | None]]

RESPONSE_SCHEMA = pa.schema(
    [
        ("pull_id", pa.int64()),
        ("endpoint", pa.string()),
        ("parent_ref", pa.string()),
        ("request_cursor", pa.string()),
        ("http_status", pa.int32()),
        ("body", pa.string()),
        ("received_micros", pa.int64()),
        ("response_no", pa.int64()),
    ]
)
_RESPONSES_PER_BATCH = 64


@dataclass(frozen=True)
class HttpTransport:
    """Sends GET requests with a bearer token.

    Each executor reads the token from the environment variable `token_variable`, which keeps it
    out of query plans and logs.
    """

    token_variable: str = "WATTSHED_API_TOKEN"
    timeout_seconds: float = 30

    def __call__(self, url: str, params: Mapping[str, str]) -> tuple[int, str | None]:
        if params:
            url += ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        request.add_unredirected_header(
            "Authorization", f"Bearer {os.environ[self.token_variable]}"
        )
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return 0, None


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _envelope(status: int, body: str | None) -> dict | None:
    """Parse the response body. Return None for a page that the load would reject, so it can be retried."""
    try:
        parsed = (
            json.loads(body or "", parse_constant=_reject_json_constant)
            if status == 200
            else None
        )
    except (ValueError, RecursionError):
        return None
    return parsed if isinstance(parsed, dict) else None


def _next_cursor(envelope: dict, stops_when_empty: bool) -> str | None:
    data = envelope.get("data")
    meta = envelope.get("meta")
    has_records = isinstance(data, list) and any(
        isinstance(entry, dict) for entry in data
    )
    cursor = meta.get("next_cursor") if isinstance(meta, dict) else None
    if cursor in (None, "") or (stops_when_empty and not has_records):
        return None
    return (
        cursor
        if isinstance(cursor, str)
        else json.dumps(cursor, separators=(",", ":"), sort_keys=True)
    )


@dataclass(frozen=True)
class Pager:
    """Maps batches of pulls to batches of responses, keeping only a few pages in memory at a time.

    Each request is tried up to `attempts` times, with exponential backoff starting at `backoff_seconds`.
    """

    transport: Transport
    attempts: int = 3
    backoff_seconds: float = 1.0

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = (
            {**pull, **response, "response_no": response_no}
            for batch in batches
            for pull in batch.to_pylist()
            for response_no, response in enumerate(self._follow(pull))
        )
        while response_batch := list(islice(responses, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(response_batch, RESPONSE_SCHEMA)

    def _follow(self, pull: dict) -> Iterator[dict]:
        """Yield a pull's responses until the last page, a repeated cursor, a failed request or ``max_pages``."""
        cursor, seen_cursors = None, set()
        while cursor not in seen_cursors and len(seen_cursors) != pull["max_pages"]:
            seen_cursors.add(cursor)
            envelope = yield from self._request(pull, cursor)
            cursor = _next_cursor(envelope or {}, pull["stops_when_empty"])
            if cursor is None:
                return

    def _request(
        self, pull: dict, cursor: str | None
    ) -> Generator[dict, None, dict | None]:
        """Request one page with retries, yielding every response. Return the envelope, or None on failure."""
        params = dict(pull["params"] or ()) | ({"cursor": cursor} if cursor else {})
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
            status, body = self.transport(pull["url"], params)
            received_micros = time.time_ns() // 1000
            yield {
                "request_cursor": cursor,
                "http_status": status,
                "body": body,
                "received_micros": received_micros,
            }
            envelope = _envelope(status, body)
            is_non_retryable = 400 <= status < 500 and status not in (408, 429)
            if envelope is not None or is_non_retryable:
                return envelope
        return None
