"""Parse and validate page envelopes: ``{"info": {"next": URL}, "results": [records]}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.json import (
    has_key,
    is_object,
    extract_typed,
    with_parsed_json,
)
from strongroom.schemas import RECORD

OK = "ok"


def deduplicate_landed_pages(landed: DataFrame) -> DataFrame:
    """Deduplicate redelivered pages by ``landing_id``."""
    return landed.dropDuplicates(["landing_id"])


def parse_envelopes(pages: DataFrame) -> DataFrame:
    """Validate each ``body`` and add ``verdict``, ``next_url``, ``record_count`` and ``results``.

    The verdict is the first match among 'no_body', 'not_json', 'not_object', 'no_results',
    'no_next' and 'ok'; the other columns are null unless it is 'ok'. The last page must have an
    explicit null or empty ``next``, so a malformed page is not mistaken for the end of a feed.
    """
    results = F.try_variant_get("_page", "$.results", "array<variant>")
    cursor = F.nullif(F.try_variant_get("_page", "$.info.next", "string"), F.lit(""))
    verdict = (
        F.when(F.coalesce("body", F.lit("")) == "", "no_body")
        .when(F.isnull("_page"), "not_json")
        .when(~is_object("_page"), "not_object")
        .when(F.isnull("_results"), "no_results")
        .when(~has_key("_page", "info.next"), "no_next")
        .otherwise(OK)
    )
    content_columns = {
        "next_url": cursor,
        "record_count": F.size("_results"),
        "results": F.col("_results"),
    }
    return (
        with_parsed_json(pages, "body", "_page")
        .withColumn("_results", results)
        .withColumn("verdict", verdict)
        .withColumns(
            {name: F.when(is_valid(), value) for name, value in content_columns.items()}
        )
        .drop("_page", "_results")
    )


def is_valid() -> Column:
    """Return true for a parsed envelope that passed validation."""
    return F.col("verdict") == OK


def unpack(envelopes: DataFrame) -> DataFrame:
    """Explode ``results`` into one row per JSON ``element``, with its 1-based ``position``."""
    elements = envelopes.select(
        "*", F.posexplode("results").alias("position", "element")
    )
    return elements.withColumn("position", F.col("position") + 1).drop("results")


def parse_record(element: str) -> Column:
    """Parse an element with the ``RECORD`` schema. A type mismatch nulls only that field."""
    return extract_typed(element, RECORD)


def get_missing_pages(landed: DataFrame) -> DataFrame:
    """Return URLs that were landed or referenced by a valid page, but have no valid page.

    ``invalid_landings`` counts the invalid pages landed for the URL, and ``referrers`` the
    distinct URLs that point to it.
    """
    landings = (
        parse_envelopes(landed)
        .select("landing_id", "url", "verdict", "next_url")
        .distinct()
    )
    is_page_url = F.col("role") == 0
    return (
        landings.select(
            F.col("url").alias("page_url"),
            is_valid().alias("valid"),
            F.posexplode(F.array("url", "next_url")).alias("role", "url"),
        )
        .filter(F.isnotnull("url"))
        .groupBy("url")
        .agg(
            F.bool_or(is_page_url & F.col("valid")).alias("cleared"),
            F.count_if(is_page_url & ~F.col("valid")).alias("invalid_landings"),
            F.count_distinct(F.when(~is_page_url, F.col("page_url"))).alias(
                "referrers"
            ),
        )
        .filter(~F.col("cleared"))
        .drop("cleared")
    )
