"""Tests for crawling a paginated API. The sites and token are fake, and no socket is opened."""

import io
import json
import time
from collections import Counter
from http.client import HTTPResponse, IncompleteRead
from types import SimpleNamespace
from urllib import request
from urllib.error import HTTPError

import pytest

from strongroom import schemas
from strongroom.ingest.numbered import fetch_feeds, build_page_urls
from strongroom.sources.api import RetryPolicy
from strongroom.sources.http import HttpApi, http_get
from tests.comparing import assert_same_rows
from tests.samples import character, make_df, page, record, staging


@pytest.fixture
def log(tmp_path):
    """Return the path of a file where executors log each request and sleep."""
    path = tmp_path / "requests.log"
    path.touch()
    return path


def fake_api(responses, log, **options):
    """Build an API that returns each URL's bodies or status codes in order, repeating the last."""

    def log_event(event):
        with log.open("a") as log_file:
            log_file.write(f"{event}\n")

    def transport(url, headers, timeout):
        prior_attempts = log.read_text().split().count(url)
        log_event(url)
        if url not in responses:
            raise TimeoutError("no answer")
        response = responses[url][min(prior_attempts, len(responses[url]) - 1)]
        return (response, None) if isinstance(response, int) else (200, response)

    return HttpApi(
        transport=transport,
        sleep=lambda seconds: log_event(f"rest-{seconds:g}"),
        **options,
    )


def count_logged_events(log):
    return Counter(log.read_text().split())


def starts(spark, *urls):
    return make_df(spark, list(enumerate(urls)), schemas.CRAWL_START)


def test_fetch_makes_up_to_five_attempts_with_retry_delay(spark, log):
    responses = {"p1": [404, 429, 500, 503, "body"], "p2": [503] * 5 + ["too late"]}
    fetched_df = fake_api(responses, log, workers=2).fetch(
        build_page_urls(spark, "p{page}", 3)
    )
    assert_same_rows(
        fetched_df,
        [
            ("p1", 5, True, 200, None, "body"),
            ("p2", 5, False, 503, "HTTP 503", None),
            ("p3", 5, False, None, "TimeoutError: no answer", None),
        ],
    )
    assert count_logged_events(log) == {
        "p1": 5,
        "p2": 5,
        "p3": 5,
        "rest-5": 14,
        "rest-1": 1,
    }


def test_rate_limit_applies_across_all_workers(spark):
    api = HttpApi(
        RetryPolicy(pause=0),
        workers=4,
        requests_per_second=40,
        transport=lambda url, headers, timeout: (200, repr(time.time())),
    )
    rows = api.fetch(build_page_urls(spark, "p{page}", 48)).collect()
    timestamps = sorted(float(row.body) for row in rows)
    assert len(timestamps) == 48
    max_per_half_second = 20 + api.workers
    assert all(
        end - start >= 0.5
        for start, end in zip(timestamps, timestamps[max_per_half_second:])
    )


def test_numbered_feeds_fetch_each_page_once_up_to_page_count(spark, log):
    body = json.dumps({"info": {"pages": 3}, "results": [record(1)]})
    responses = {"a1": [body], "a2": ["<html>"], "a3": [503, body], "a4": [body]}
    feeds_df = make_df(
        spark, [(1, "a{page}"), (2, "a{page}"), (3, "a3")], schemas.NUMBERED_FEED
    )
    pages_df = fetch_feeds(fake_api(responses, log, workers=2), feeds_df).filter(
        "feed_id > 1"
    )
    assert_same_rows(
        pages_df.select("url", "outcome", "record_count", "feed_complete"),
        [
            ("a1", "ok", 1, False),
            ("a2", "bad_page", None, False),
            ("a3", "ok", 1, False),
        ]
        + [("a3", "ok", 1, True)] * 3,
    )
    assert [count_logged_events(log)[url] for url in responses] == [1, 1, 2, 0]


def test_concurrent_connections_overlap_retry_delays_and_respect_rate_limit(spark, log):
    def failing_transport(url, headers, timeout):
        with log.open("a") as log_file:
            log_file.write(f"{time.time()} {url}\n")
        return 503, None

    policy = RetryPolicy(attempts=2, retry_wait=0.4)
    api = HttpApi(
        policy,
        workers=1,
        requests_per_second=4,
        transport=failing_transport,
        connections=4,
    )
    fetched_df = api.fetch(build_page_urls(spark, "p{page}", 4))
    assert_same_rows(fetched_df.select("attempts"), [(2,)] * 4)
    calls = sorted(
        (float(ts), url) for ts, url in map(str.split, log.read_text().splitlines())
    )
    assert len(calls) == 8 and len({url for _, url in calls[:4]}) == 4
    assert all(end - start >= 0.9 for (start, _), (end, _) in zip(calls, calls[4:]))


def mock_urlopen(monkeypatch, raw_response):
    """Patch ``urlopen`` to parse the given bytes as its response, and return its recorded calls."""
    calls = []

    def urlopen(req, timeout):
        calls.append((req.full_url, req.headers, req.unredirected_hdrs, timeout))
        response = HTTPResponse(
            SimpleNamespace(makefile=lambda mode: io.BytesIO(raw_response))
        )
        response.begin()
        if response.status >= 400:
            raise HTTPError(
                req.full_url,
                response.status,
                response.reason,
                response.headers,
                response,
            )
        return response

    monkeypatch.setattr(request, "urlopen", urlopen)
    return calls


def test_request_sets_timeout_and_excludes_credentials_from_redirects(monkeypatch):
    calls = mock_urlopen(
        monkeypatch, "HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\n🛸".encode()
    )
    public_headers = {"Accept": "text/plain"}
    auth_headers = {"Token": "made-up"}
    assert http_get("https://api.example/p1", public_headers | auth_headers, 7) == (
        200,
        "🛸",
    )
    assert calls == [("https://api.example/p1", public_headers, auth_headers, 7)]


def test_http_error_returns_status_without_body(monkeypatch):
    mock_urlopen(monkeypatch, b"HTTP/1.1 429 Slow down\r\n\r\nlater")
    assert http_get("https://api.example/p1", {}, 7) == (429, None)


def test_raises_on_truncated_body_or_timeout(monkeypatch):
    mock_urlopen(monkeypatch, b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\nhalf")
    with pytest.raises(IncompleteRead):
        http_get("https://api.example/p1", {}, 7)
    with pytest.raises(TimeoutError):
        http_get("https://api.example/p1", {}, 0)


def test_rejects_local_file_urls(tmp_path):
    with pytest.raises(ValueError, match="not an HTTP address"):
        http_get(tmp_path.as_uri(), {}, 7)
