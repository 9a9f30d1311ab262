"""A resumable crawler that writes pages to a landing table incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.ingest.cursors import summarize_crawls, with_validation_results
from strongroom.ingest.pages import is_valid
from strongroom.operators.lineage import Materialized
from strongroom.operators.relations import union_all
from strongroom.sources.api import FETCH_COLUMNS, PagedApi
from strongroom.sources.warehouse import Table


class Crawler:
    """Fetch the feeds that begin at ``starts`` into a landing table with one row per URL.

    The table is the only progress state: any start URL or ``next`` cursor that is not in it is
    still pending. Use a separate landing table for each new extract.
    """

    def __init__(self, api: PagedApi, starts: DataFrame, landing: Table):
        self.api = api
        self.starts = starts
        self.landing = landing
        null_columns = [
            F.lit(None).cast(dtype).alias(name) for name, dtype in FETCH_COLUMNS.items()
        ]
        self._no_pages = with_validation_results(starts.limit(0).select(*null_columns))

    def landed(self) -> DataFrame:
        """Return all fetches landed so far, with their validation results."""
        return (
            self.landing.read(self._no_pages.schema)
            if self.landing.exists()
            else self._no_pages
        )

    def advance(
        self, max_pages: int | None = None, urls: DataFrame | None = None
    ) -> bool:
        """Land one batch of at most ``max_pages`` per feed. Return False if nothing was pending.

        If ``urls`` is given, e.g. from ``build_page_urls``, the batch starts from those URLs
        instead of the cursors.
        """
        landed = self.landed()
        cursors = [self.starts.select("start_url"), landed.select("next_url")]
        url_sources = cursors if urls is None else [urls.select("url")]
        candidate_urls = (
            union_all(df.toDF("url") for df in url_sources)
            .filter(F.isnotnull("url"))
            .distinct()
        )
        landed_urls = landed.select("url")
        frontier = Materialized(candidate_urls.join(landed_urls, "url", "left_anti"))
        if frontier.count:
            fetched = with_validation_results(
                self.api.fetch_onward(frontier.rows, landed_urls, max_pages)
            )
            self.landing.append(fetched.select(*landed.columns))
        frontier.discard()
        return frontier.count > 0

    def fetch_rest(self) -> None:
        """Land batches until no URLs are pending."""
        while self.advance():
            pass

    def finish(self) -> DataFrame:
        """Fetch all remaining pages and return the ``summarize_crawls`` report."""
        self.fetch_rest()
        return summarize_crawls(self.starts, self.landed())

    def forget_failures(self) -> None:
        """Drop failed fetches and invalid pages from the landing table so they can be retried."""
        if self.landing.exists() and not self.landed().filter(~is_valid()).isEmpty():
            self.landing.replace(self.landed().filter(is_valid()))
