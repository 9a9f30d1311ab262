"""Page-number pagination. Unlike cursor pagination, pages can be fetched in any order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from strongroom.functions.json import extract_typed, with_parsed_json
from strongroom.ingest.cursors import FETCH_FAILED
from strongroom.ingest.pages import OK
from strongroom.operators.lineage import materialize
from strongroom.operators.relations import skew_safe_join
from strongroom.sources.api import PagedApi

_MAX_PAGE_COUNT = 2**31 - 1
_PAGES_PER_BLOCK = 10_000


def build_page_urls(spark: SparkSession, template: str, page_count: int) -> DataFrame:
    """Build the ``url`` of pages 1 to ``page_count`` from a template containing ``{page}``."""
    return spark.range(1, page_count + 1).select(
        _page_url(F.lit(template), F.col("id"))
    )


def fetch_feeds(api: PagedApi, feeds: DataFrame) -> DataFrame:
    """Fetch every ``page`` of each ``feed_id``, using its ``url_template`` and page count.

    The ``outcome`` is 'ok', 'fetch_failed' or 'bad_page'. Every page must have a results array,
    and the first page must also report the page count. Only 'ok' pages have a ``body`` and a
    ``record_count``; ``feed_complete`` is true if all of a feed's pages are 'ok'. A URL shared by
    several feeds is fetched once.
    """
    first_pages = _with_page_url(feeds.withColumn("page", F.lit(1)))
    first_responses = _fetch_and_parse(api, first_pages)
    feed_page_counts = skew_safe_join(
        first_pages, first_responses.select("url", "page_count"), ["url"]
    )
    remaining_pages = materialize(
        _with_page_url(_expand_remaining_pages(feed_page_counts))
    )
    remaining_responses = _fetch_and_parse(
        api, remaining_pages.join(first_responses, "url", "left_anti")
    )

    required_count = F.when(F.col("page") == 1, F.col("page_count")).otherwise(
        F.col("record_count")
    )
    outcome = F.when(~F.col("succeeded"), FETCH_FAILED).when(
        F.isnull(required_count), "bad_page"
    )
    pages = first_pages.union(remaining_pages).join(
        first_responses.union(remaining_responses), "url"
    )
    pages = pages.withColumn("outcome", outcome.otherwise(OK))
    is_ok = F.col("outcome") == OK
    feed_status = pages.groupBy("feed_id").agg(F.bool_and(is_ok).alias("feed_complete"))
    content_columns = [
        F.when(is_ok, F.col(name)).alias(name) for name in ("body", "record_count")
    ]
    pages_with_status = skew_safe_join(pages, feed_status, ["feed_id"])
    return pages_with_status.select(
        "feed_id", "page", "url", "outcome", *content_columns, "feed_complete"
    )


def _page_url(template: Column, page: Column) -> Column:
    return F.replace(template, F.lit("{page}"), page.cast("string")).alias("url")


def _with_page_url(pages: DataFrame) -> DataFrame:
    url = _page_url(F.col("url_template"), F.col("page"))
    return pages.select("feed_id", "url_template", F.col("page").cast("int"), url)


def _expand_remaining_pages(feeds: DataFrame) -> DataFrame:
    """Explode feeds into pages 2 to ``page_count``, repartitioning by block first to avoid skew."""
    block_starts = F.sequence(F.lit(2), "page_count", F.lit(_PAGES_PER_BLOCK))
    blocks = feeds.filter(F.col("page_count") > 1).withColumn(
        "start", F.explode(block_starts)
    )
    num_partitions = feeds.sparkSession.sparkContext.defaultParallelism
    page_numbers = F.sequence(
        "start", F.least(F.col("start") + _PAGES_PER_BLOCK - 1, "page_count")
    )
    return blocks.repartition(num_partitions, "feed_id", "start").withColumn(
        "page", F.explode(page_numbers)
    )


def _fetch_and_parse(api: PagedApi, urls: DataFrame) -> DataFrame:
    """Fetch and materialize one row per URL. Missing or malformed counts are null."""
    record_count = F.array_size(
        F.try_variant_get("_page", "$.results", "array<variant>")
    )
    reported_pages = extract_typed("_page", LongType(), "$.info.pages")
    page_count = F.when(
        F.isnotnull("record_count") & reported_pages.between(0, _MAX_PAGE_COUNT),
        reported_pages,
    )
    parsed = with_parsed_json(api.fetch(urls), "body", "_page").withColumn(
        "record_count", record_count
    )
    responses = parsed.select(
        "url", "succeeded", "body", "record_count", page_count.alias("page_count")
    )
    return materialize(responses)
