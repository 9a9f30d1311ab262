"""The paginated API interface and retry policy used by crawls."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIRST_ERROR_STATUS = 400

# Fetch result schema, one row per URL. A failed fetch has a null body and reports the error
# from its last attempt.
FETCH_COLUMNS = {
    "url": "string",
    "attempts": "int",
    "succeeded": "boolean",
    "http_status": "int",
    "error": "string",
    "body": "string",
}


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for a page fetch, in seconds. All failures are retried, including 4xx."""

    attempts: int = 5
    timeout: float = 30
    retry_wait: float = 5
    pause: float = 1

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("a fetch needs at least one attempt")

    def is_success(self) -> Column:
        """Return whether a logged response met the timeout with a non-error status. Never null."""
        within_timeout = F.col("elapsed_ms") <= self.timeout * 1000
        return F.coalesce(
            (F.col("http_status") < FIRST_ERROR_STATUS) & within_timeout, F.lit(False)
        )


class PagedApi(Protocol):
    """A paginated API in which each page links to the next."""

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch each distinct ``url`` without following links. The result has ``FETCH_COLUMNS``."""

    def fetch_onward(
        self, frontier: DataFrame, landed: DataFrame, max_pages: int | None = None
    ) -> DataFrame:
        """Fetch one batch: at least one frontier ``url``, and optionally the pages that follow.

        At most ``max_pages`` pages are fetched per frontier URL, and URLs in ``landed`` are
        skipped. The result has ``FETCH_COLUMNS`` and one row per URL, excluding landed ones. URLs
        left unfetched are passed in again on the next call.
        """
