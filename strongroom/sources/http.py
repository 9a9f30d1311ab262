"""Distributed fetching from a live HTTP API with a global rate limit."""

import json
import time
from collections.abc import Callable, Collection, Container, Iterable, Iterator, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextlib import closing
from dataclasses import dataclass, field
from http.client import HTTPException, IncompleteRead
from itertools import batched, count, islice
from math import inf
from threading import Lock
from urllib import request
from urllib.error import HTTPError
from urllib.parse import urlsplit
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.ranking import first_per_key
from strongroom.shipping import ship_package
from strongroom.sources.api import FETCH_COLUMNS, FIRST_ERROR_STATUS, RetryPolicy

# Takes a URL, headers and a timeout; returns a status and a body, or raises OSError.
Transport = Callable[[str, Mapping[str, str], float], tuple[int, str | None]]

DEFAULT_HEADERS = {"User-Agent": "strongroom", "Accept": "application/json"}

_CHUNK_BYTES = 1 << 16
_PAGES_PER_BATCH = 100


def http_get(
    url: str, headers: Mapping[str, str], timeout: float
) -> tuple[int, str | None]:
    """Send a GET request and return its status and body. The timeout also covers reading the body.

    URLs come from response bodies, so schemes such as ``file`` are rejected. A redirect may point
    to any host, so headers that could contain credentials are not forwarded.
    """
    if urlsplit(url).scheme not in ("http", "https"):
        raise ValueError(f"not an HTTP address: {url}")
    http_request = request.Request(url)
    for name, value in headers.items():
        add_header = (
            http_request.add_header
            if name in DEFAULT_HEADERS
            else http_request.add_unredirected_header
        )
        add_header(name, value)
    deadline = time.monotonic() + timeout
    try:
        with request.urlopen(http_request, timeout=timeout) as response:
            body = bytearray()
            while chunk := response.read1(_CHUNK_BYTES):
                if time.monotonic() > deadline:
                    raise TimeoutError(f"no complete answer within {timeout} s")
                body += chunk
            if response.length:
                raise IncompleteRead(bytes(body), response.length)
            return response.status, body.decode("utf-8-sig", errors="replace")
    except HTTPError as exc:
        exc.close()
        return exc.code, None


class UrlFilter:
    """A single-hash Bloom filter of URLs, at most 16 MB in size. False positives are possible."""

    _MAX_WORDS = 1 << 21

    def __init__(self, urls_df: DataFrame):
        self._words = np.zeros(
            min(1024 + 16 * urls_df.count(), self._MAX_WORDS), np.int64
        )
        bits_df = urls_df.select(
            (F.crc32("url") % (64 * len(self._words))).alias("bit")
        )
        words_df = bits_df.groupBy(F.shiftright("bit", 6)).agg(
            F.expr("bit_or(1L << int(bit % 64))")
        )
        word_indices, bitmasks = words_df.toArrow().columns
        self._words[word_indices] = bitmasks

    def __contains__(self, url: str) -> bool:
        word_index, bit_offset = divmod(
            crc32(url.encode(errors="replace")) % (64 * len(self._words)), 64
        )
        return bool(self._words[word_index] >> bit_offset & 1)


class _WorkerCrawlState:
    """The start URLs and page budget shared by one worker's connections."""

    def __init__(
        self, start_urls: Iterable[str], page_budget: float, taken: Container[str]
    ):
        self._starts = iter(start_urls)
        self._allowance = page_budget
        self._taken = taken
        self._followed: set[str] = set()
        self._lock = Lock()

    def starts(self) -> Iterator[str]:
        """Yield each feed's start URL to a single connection until the page budget is exhausted."""
        while True:
            with self._lock:
                claimed_urls = (
                    list(islice(self._starts, 1)) if self._allowance > 0 else []
                )
                self._allowance -= len(claimed_urls)
            if not claimed_urls:
                return
            yield from claimed_urls

    def may_follow(self, url: str | None) -> bool:
        """Try to claim the next page. False positives in ``taken`` are deferred to the next leg."""
        with self._lock:
            if (
                self._allowance <= 0
                or url is None
                or url in self._taken
                or url in self._followed
            ):
                return False
            self._followed.add(url)
            self._allowance -= 1
            return True

    def close(self) -> None:
        """Set the page budget to zero so that no more pages can be claimed."""
        with self._lock:
            self._allowance = 0


@dataclass(frozen=True)
class HttpApi:
    """A live API client whose ``workers`` tasks each paginate ``connections`` feeds concurrently.

    Each connection starts requests at least ``workers * connections / requests_per_second``
    seconds apart, which enforces the global rate limit without coordination. A connection waiting
    for a response or a retry does not block the others. With multiple connections, ``transport``
    is called from multiple threads.

    The crawl runs in rounds called legs. After each leg, the fetched pages are persisted and the
    remaining work is redistributed, so an interruption loses at most one leg. That step scans every
    landed URL, so the leg size grows with the crawl: each worker fetches up to ``pages_per_leg``
    pages, or its share of ``leg_growth`` times the landed page count if that is larger. Pagination
    stops before any page that is already landed or is another feed's start URL. Two workers can
    request the same page only if their feeds converge on a new page within a single leg.

    If ``hosts`` is set, a cursor to any other host is recorded as a failed fetch and not requested.
    """

    policy: RetryPolicy = RetryPolicy()
    headers: Mapping[str, str] = field(default_factory=DEFAULT_HEADERS.copy)
    hosts: Collection[str] | None = None
    workers: int = 8
    requests_per_second: float = 8
    pages_per_leg: int = 500
    transport: Transport = http_get
    sleep: Callable[[float], None] = time.sleep
    connections: int = 1
    leg_growth: float = 1

    def __post_init__(self) -> None:
        if min(self.workers, self.requests_per_second, self.pages_per_leg) <= 0:
            raise ValueError(
                "workers, requests per second and pages per leg must be positive"
            )
        if self.connections < 1 or self.leg_growth < 0:
            raise ValueError("a worker needs a connection, and legs cannot shrink")

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """Fetch each distinct ``url``. Materialize the result, because every action refetches."""
        return self._fetch_feeds(urls_df, per_feed=1, per_worker=inf, taken=())

    def fetch_onward(
        self, frontier_df: DataFrame, landed_df: DataFrame, max_pages: int | None = None
    ) -> DataFrame:
        """Fetch one leg of the crawl, paginating from the frontier URLs."""
        known_urls = UrlFilter(frontier_df.union(landed_df))
        per_worker = max(
            self.pages_per_leg, self.leg_growth * landed_df.count() // self.workers
        )
        fetched_df = self._fetch_feeds(
            frontier_df, max_pages or inf, per_worker, known_urls
        )
        return first_per_key(fetched_df, ["url"], [F.desc("succeeded")])

    def _fetch_feeds(
        self,
        urls_df: DataFrame,
        per_feed: float,
        per_worker: float,
        taken: Container[str],
    ) -> DataFrame:
        def fetch_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            state = _WorkerCrawlState(
                (url for batch in batches for url in batch["url"]), per_worker, taken
            )
            paginators = [self._walk(state, per_feed) for _ in range(self.connections)]
            with ThreadPoolExecutor(self.connections) as pool, closing(state):
                for results in _interleave_batches(
                    pool, [batched(p, _PAGES_PER_BATCH) for p in paginators]
                ):
                    yield pd.DataFrame(results, columns=list(FETCH_COLUMNS))

        ship_package(urls_df.sparkSession)
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in FETCH_COLUMNS.items()
        )
        partitioned_df = urls_df.select("url").distinct().repartition(self.workers)
        return partitioned_df.mapInPandas(fetch_partition, schema)

    def _walk(self, state: _WorkerCrawlState, per_feed: float) -> Iterator[tuple]:
        """Yield the fetch results for one connection, paginating one feed at a time."""
        for url in state.starts():
            for page_count in count(1):
                yield (result := self._fetch_page(url))
                if page_count >= per_feed or not state.may_follow(
                    url := _parse_next_cursor(result[-1])
                ):
                    break

    def _fetch_page(self, url: str) -> tuple:
        if self.hosts is not None and host_of(url) not in self.hosts:
            return url, 0, False, None, "foreign host", None
        min_interval = self.workers * self.connections / self.requests_per_second
        for attempt in range(1, self.policy.attempts + 1):
            next_request_at = time.monotonic() + min_interval
            try:
                status, body = self.transport(url, self.headers, self.policy.timeout)
                error = None if status < FIRST_ERROR_STATUS else f"HTTP {status}"
            except (OSError, HTTPException, ValueError) as exc:
                status, error = None, f"{type(exc).__name__}: {exc}"
            delay = self.policy.retry_wait if error else self.policy.pause
            self.sleep(max(delay, next_request_at - time.monotonic()))
            if not error:
                return url, attempt, True, status, None, body
        return url, attempt, False, status, error, None


def host_of(url: str) -> str | None:
    """Return the URL's hostname, or None if it has none or is malformed."""
    try:
        return urlsplit(url).hostname
    except ValueError:
        return None


def _interleave_batches(
    pool: ThreadPoolExecutor, sources: Iterable[Iterator[tuple]]
) -> Iterator[tuple]:
    """Yield batches from all sources as they complete, prefetching at most one per source."""
    future_to_source = {pool.submit(next, source, None): source for source in sources}
    while future_to_source:
        for future in wait(future_to_source, return_when=FIRST_COMPLETED).done:
            source = future_to_source.pop(future)
            if batch := future.result():
                future_to_source[pool.submit(next, source, None)] = source
                yield batch


def _parse_next_cursor(body: str | None) -> str | None:
    """Return the next page's URL, or None if it is missing or cannot be parsed.

    Spark validates the page later, so a parse failure only ends this feed's current leg.
    """
    try:
        cursor = json.loads(body)["info"]["next"]
    except (TypeError, ValueError, KeyError, RecursionError):
        return None
    return cursor if cursor and isinstance(cursor, str) else None
