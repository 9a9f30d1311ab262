"""Cursor pagination: trace crawls by following ``next`` cursors across fetched pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.ingest.pages import is_valid, parse_envelopes
from strongroom.operators.chains import compute_chain_totals, follow_chains
from strongroom.operators.relations import union_all

COMPLETE = "complete"
FETCH_FAILED = "fetch_failed"

_PAGE_METADATA_COLUMNS = ("url", "verdict", "next_url", "record_count", "error")


def with_validation_results(fetches: DataFrame) -> DataFrame:
    """Add the envelope's ``verdict``, ``next_url`` and ``record_count`` to each fetch.

    A failed fetch has no envelope and gets the verdict 'fetch_failed'. Input that already has a
    ``verdict`` column is not parsed again.
    """
    if "verdict" in fetches.columns:
        return fetches
    verdict = F.when(F.col("succeeded"), F.col("verdict")).otherwise(FETCH_FAILED)
    return parse_envelopes(fetches).withColumn("verdict", verdict).drop("results")


def get_cursor_edges(pages: DataFrame) -> DataFrame:
    """Return a (``node``, ``successor``) edge for each page that has a next cursor."""
    return (
        pages.filter(F.isnotnull("next_url"))
        .select("url", "next_url")
        .toDF("node", "successor")
    )


def trace_crawls(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each crawl's page visits with their positions, including the page it fails on.

    ``pages`` has one row per URL from ``with_validation_results``. Crawls that share a start URL
    are traversed once.
    """
    start_urls = starts.select(F.col("start_url").alias("start"))
    chains = follow_chains(start_urls, get_cursor_edges(pages)).select(
        F.col("start").alias("start_url"),
        (F.col("distance") + 1).alias("position"),
        F.col("node").alias("url"),
    )
    visits = starts.join(
        chains.join(pages.select(*_PAGE_METADATA_COLUMNS), "url", "left"),
        "start_url",
        "left",
    )
    return visits.fillna({"verdict": FETCH_FAILED, "position": 1})


def summarize_crawls(starts: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each crawl's outcome, valid ``pages`` and ``records`` counts, last URL and cause.

    The ``outcome`` is 'complete', 'fetch_failed', 'bad_page' or 'cycle'. The cost scales with the
    number of pages, regardless of how many crawls share them.
    """
    unfetched = (
        pages.select(F.col("next_url").alias("url"))
        .dropna()
        .subtract(pages.select("url"))
    )
    nodes = union_all([pages.select(*_PAGE_METADATA_COLUMNS), unfetched]).select(
        F.col("url").alias("node"),
        F.col("next_url").alias("successor"),
        F.isnotnull("record_count").cast("long").alias("pages"),
        F.zeroifnull("record_count").cast("long").alias("records"),
    )
    totals = compute_chain_totals(nodes, ["pages", "records"]).toDF(
        "start_url", "url", "pages", "records"
    )
    last_pages = starts.join(totals, "start_url", "left").join(
        pages.select(*_PAGE_METADATA_COLUMNS), "url", "left"
    )
    return _classify_outcomes(
        last_pages.fillna({"verdict": FETCH_FAILED, "pages": 0, "records": 0})
    )


def summarize_visits(visits: DataFrame) -> DataFrame:
    """Build the ``summarize_crawls`` report for jobs that already have ``trace_crawls`` output."""
    last_pages = visits.groupBy("crawl_id").agg(
        F.max_by(F.struct(*_PAGE_METADATA_COLUMNS), "position").alias("end"),
        F.count("record_count").alias("pages"),
        F.zeroifnull(F.sum("record_count")).alias("records"),
    )
    return _classify_outcomes(last_pages.select("*", "end.*"))


def _classify_outcomes(last_pages: DataFrame) -> DataFrame:
    outcome = (
        F.when(F.col("verdict") == FETCH_FAILED, FETCH_FAILED)
        .when(~is_valid(), "bad_page")
        .when(F.isnull("next_url"), COMPLETE)
        .otherwise("cycle")
    )
    cause = F.when(is_valid(), F.concat(F.lit("returns to "), "next_url")).otherwise(
        F.coalesce("error", "verdict")
    )
    return last_pages.select(
        "crawl_id",
        outcome.alias("outcome"),
        "pages",
        "records",
        F.col("url").alias("last_url"),
        cause.alias("cause"),
    )
