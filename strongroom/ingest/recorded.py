"""Replay recorded API responses to reproduce an extract without calling the API again."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.ingest.cursors import (
    FETCH_FAILED,
    get_cursor_edges,
    with_validation_results,
)
from strongroom.operators.chains import find_reachable_nodes
from strongroom.operators.lineage import materialize
from strongroom.operators.ranking import first_per_key, top_n_per_key
from strongroom.sources.api import FETCH_COLUMNS, RetryPolicy


@dataclass(frozen=True)
class RecordedApi:
    """An API that replays a URL's recorded responses on successive requests, oldest first."""

    responses: DataFrame
    policy: RetryPolicy = RetryPolicy()

    def fetch_all(self) -> DataFrame:
        """Return each recorded URL's first success within the retry limit, or its last attempt.

        Besides ``FETCH_COLUMNS``, each row has the final attempt's ``response_id`` and the
        ``wait_seconds`` that a live fetch would have slept. Bodies are joined in last to keep
        them out of the ranking shuffles.
        """
        policy = self.policy
        succeeded = F.col("succeeded")
        attempts = F.col("attempts")
        error = (
            F.when(F.isnull("http_status"), "no answer")
            .when(F.col("elapsed_ms") > policy.timeout * 1000, "timed out")
            .otherwise(F.concat(F.lit("HTTP "), "http_status"))
        )
        response_metadata = self.responses.drop("body").withColumn(
            "succeeded", policy.is_success()
        )
        allowed_attempts = top_n_per_key(
            response_metadata, ["url"], ["response_id"], policy.attempts, "attempts"
        )
        priority_order = [F.when(succeeded, attempts).asc_nulls_last(), attempts.desc()]
        last_wait = F.when(succeeded, policy.pause).otherwise(policy.retry_wait)
        total_wait = (attempts - 1) * policy.retry_wait + last_wait
        bodies = self.responses.filter(policy.is_success()).select(
            "response_id", "body"
        )
        final_attempts = first_per_key(allowed_attempts, ["url"], priority_order).join(
            bodies, "response_id", "left"
        )
        return final_attempts.withColumn("error", F.when(~succeeded, error)).select(
            *FETCH_COLUMNS, "response_id", total_wait.alias("wait_seconds")
        )

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Fetch each distinct ``url``. URLs with no recorded response are marked as failed."""
        requested_urls = urls.select("url").distinct()
        filtered_api = replace(
            self, responses=self.responses.join(requested_urls, "url", "left_semi")
        )
        return _join_fetch_results(requested_urls, filtered_api.fetch_all()).select(
            *FETCH_COLUMNS
        )

    def fetch_onward(
        self, frontier: DataFrame, landed: DataFrame, max_pages: int | None = None
    ) -> DataFrame:
        """Fetch each feed from its frontier ``url`` until it ends or reaches a landed page.

        Replay needs no rate limiting, so all pages not yet landed are parsed at once, and the
        cursors are then followed in a logarithmic number of passes.
        """
        if max_pages == 1:
            return self.fetch(frontier)
        filtered_api = replace(
            self, responses=self.responses.join(landed, "url", "left_anti")
        )
        pages = materialize(with_validation_results(filtered_api.fetch_all()))
        reachable_urls = find_reachable_nodes(
            frontier.toDF("start"), get_cursor_edges(pages), max_pages
        ).toDF("url")
        fetched = _join_fetch_results(
            reachable_urls.join(landed, "url", "left_anti"), pages
        )
        return fetched.fillna({"verdict": FETCH_FAILED})


def _join_fetch_results(urls: DataFrame, fetches: DataFrame) -> DataFrame:
    return (
        urls.join(fetches, "url", "left")
        .withColumn("error", F.nvl2("attempts", "error", F.lit("no recorded response")))
        .fillna({"attempts": 0, "succeeded": False})
    )
