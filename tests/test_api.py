"""Tests for API ingestion against a stub service with fake URLs and a fake token. No port is opened."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.request
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.compare import collect_sorted
from wattshed.plans.ingest import (
    IncompleteIngestError,
    ingest,
    summarize_ingest,
    require_complete,
)
from wattshed.sources import catalog
from wattshed.sources.api import (
    UPDATED_AFTER,
    UPDATED_BEFORE,
    Service,
    build_list_pulls,
    fetch_pages,
)
from wattshed.sources.feeds import Feeds
from wattshed.sources.landing import read_landed
from wattshed.sources.paging import HttpTransport, Pager

URLS = {
    feed.endpoint: feed.endpoint + ("/{parent}" if feed.parent_key else "")
    for feed in catalog.FEEDS
}


def make_response(
    records: list[dict], next_cursor: str | None = None
) -> tuple[int, str]:
    return 200, json.dumps({"data": records, "meta": {"next_cursor": next_cursor}})


def make_stub_service(responses: dict[tuple, list[tuple]]) -> Service:
    """Build a stub service that returns the given responses in order for each (URL, cursor) pair."""

    def transport(url, params):
        return responses.get((url, params.get("cursor")), [(404, "")]).pop(0)

    return Service(URLS, Pager(transport, backoff_seconds=0), concurrency=2)


def test_requests_include_page_size_cursor_and_filters(spark, tmp_path):
    echo_service = Service(
        URLS, Pager(lambda url, params: (200, json.dumps(params))), concurrency=2
    )
    feeds = [catalog.USERS, catalog.SESSIONS, catalog.DOWNTIME]
    cutoffs = dict.fromkeys(feeds, date(2024, 3, 6))
    pulls = build_list_pulls(
        spark, feeds, updated_after=cutoffs, started_after=date(2024, 1, 1)
    )
    sent_params = {
        row.endpoint: json.loads(row.body)
        for row in fetch_pages(pulls, echo_service, str(tmp_path)).collect()
    }
    incremental_params = {
        "per_page": "100",
        "filter[lastUpdatedAfter]": "2024-03-06T00:00:00+00:00",
    }
    assert sent_params == {
        "users": {"per_page": "100", "cursor": "null"},
        "sessions": {
            **incremental_params,
            "cursor": "null",
            "filter[startedAfter]": "2024-01-01T00:00:00+00:00",
        },
        "downtime": incremental_params,
    }


def test_time_slices_have_no_gaps_after_cutoff(spark):
    cutoff = datetime.now(timezone.utc) - timedelta(hours=60)
    pulls = build_list_pulls(
        spark,
        [catalog.SESSIONS],
        updated_after={catalog.SESSIONS: cutoff},
        slice_by=timedelta(days=1),
    )
    starts, ends = zip(
        *sorted(
            (row.params[UPDATED_AFTER], row.params.get(UPDATED_BEFORE))
            for row in pulls.collect()
        )
    )
    assert (len(starts), starts[0], ends[-1]) == (3, cutoff.isoformat(), None)
    assert all(start < end for start, end in zip(starts[1:], ends))


def test_ingest_follows_cursors_retries_and_fetches_children(spark, tmp_path):
    sessions = [
        {
            "id": 7,
            "startedAt": "2024-03-01T22:00:00Z",
            "stoppedAt": "2024-03-02T02:00:00Z",
        },
        {
            "id": 8,
            "startedAt": "2024-03-01T10:00:00Z",
            "stoppedAt": "2024-03-01T11:00:00Z",
        },
    ]
    service = make_stub_service(
        {
            ("charge_points", "null"): [make_response([], "a")],
            ("charge_points", "a"): [
                (0, None),
                (200, "<html>"),
                make_response([{"id": 1}, {"id": 1}]),
            ],
            ("evses/1", None): [make_response([{"id": 10}], "a")],
            ("evses/1", "a"): [make_response([{"id": 11}])],
            ("sessions", "null"): [(429, "{}"), make_response(sessions, "a")],
            ("sessions", "a"): [make_response([], "not followed")],
            ("consumption/7", None): [make_response([{"energy": 12.0}])],
        }
    )
    pages = ingest(
        build_list_pulls(spark, [catalog.CHARGE_POINTS, catalog.SESSIONS]),
        service,
        str(tmp_path),
    )
    assert collect_sorted(summarize_ingest(pages)) == [
        ("charge_points", 1, 2, 4, 0, 2),
        ("consumption", 1, 1, 1, 0, 1),
        ("evses", 1, 2, 2, 0, 2),
        ("sessions", 1, 2, 3, 0, 2),
    ]
    require_complete(pages)
    landed = collect_sorted(read_landed(spark, str(tmp_path)), "page_id", "fetched_at")
    assert len({page_id for page_id, _ in landed}) == 10
    assert landed == sorted(landed, key=lambda row: row[1])
    feeds = Feeds.from_landing(spark, str(tmp_path))
    assert collect_sorted(feeds.current(catalog.EVSES), "charge_point_id", "id") == [
        (1, 10),
        (1, 11),
    ]
    assert collect_sorted(feeds.records(catalog.READINGS), "id", "energy") == [
        (7, 12.0)
    ]


@pytest.mark.parametrize(
    ("second_page", "responses"),
    [([(500, "")] * 3, 4), ([(401, "")], 2), ([make_response([{}], "a")], 2)],
    ids=["keeps failing", "refused", "loops"],
)
def test_incomplete_pull_is_landed_but_fails_completeness_check(
    spark, tmp_path, second_page, responses
):
    service = make_stub_service(
        {("users", "null"): [make_response([{}], "a")], ("users", "a"): second_page}
    )
    pages = fetch_pages(
        build_list_pulls(spark, [catalog.USERS]), service, str(tmp_path)
    )
    assert read_landed(spark, str(tmp_path)).count() == responses
    with pytest.raises(IncompleteIngestError, match="users"):
        require_complete(pages)


def test_incomplete_child_pull_fails_ingest(spark, tmp_path):
    service = make_stub_service(
        {
            ("charge_points", "null"): [make_response([{"id": 1}])],
            ("evses/1", None): [make_response([{"id": 10}], "a")],
        }
    )
    with pytest.raises(IncompleteIngestError, match="evses"):
        require_complete(
            ingest(
                build_list_pulls(spark, [catalog.CHARGE_POINTS]), service, str(tmp_path)
            )
        )
    assert Feeds.from_landing(spark, str(tmp_path)).records(catalog.EVSES).isEmpty()


def test_max_pages_limits_pagination(spark, tmp_path):
    service = make_stub_service(
        {
            ("users", "null"): [make_response([{}], "a")],
            ("users", "a"): [make_response([{}], "b")],
        }
    )
    pulls = build_list_pulls(spark, [catalog.USERS], max_pages={"users": 2})
    assert collect_sorted(
        fetch_pages(pulls, service, str(tmp_path)), "request_cursor"
    ) == [(None,), ("a",)]


def test_http_transport(monkeypatch):
    ok_response = io.BytesIO(b"{}")
    ok_response.status = 200
    outcomes = [
        ok_response,
        urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slow")),
        TimeoutError(),
    ]
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(
            (request.full_url, request.get_header("Authorization"), timeout)
        )
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("WATTSHED_API_TOKEN", "made-up")
    responses = [
        HttpTransport()("https://service.example/users", {"cursor": "a b"})
        for _ in range(3)
    ]
    assert responses == [(200, "{}"), (429, "slow"), (0, None)]
    assert requests[0] == (
        "https://service.example/users?cursor=a+b",
        "Bearer made-up",
        30,
    )
