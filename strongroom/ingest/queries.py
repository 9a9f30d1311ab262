"""Named queries that run individual ingestion steps against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.ingest import pages, records
from strongroom.ingest.cursors import trace_crawls, with_validation_results
from strongroom.ingest.numbered import fetch_feeds
from strongroom.ingest.recorded import RecordedApi
from strongroom.operators.lineage import materialize
from strongroom.sources.inputs import read_input, read_records
from strongroom.sources.warehouse import Warehouse


def fetch_pages_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded URL's body or last failure, with its attempt count and wait time."""
    fetched = RecordedApi(read_input(spark, data_dir, "api_responses")).fetch_all()
    return fetched.select(
        "url",
        "attempts",
        "succeeded",
        "response_id",
        "http_status",
        "body",
        "wait_seconds",
    )


def follow_page_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid pages of each crawl, with their positions in the cursor chain."""
    api = RecordedApi(read_input(spark, data_dir, "api_responses"))
    page_metadata = materialize(with_validation_results(api.fetch_all()).drop("body"))
    visits = trace_crawls(read_input(spark, data_dir, "crawl_starts"), page_metadata)
    return visits.filter(pages.is_valid()).select(
        "crawl_id", "position", "url", "record_count"
    )


def fetch_numbered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all pages of the feeds that use page-number pagination, in parallel."""
    api = RecordedApi(read_input(spark, data_dir, "numbered_responses"))
    return fetch_feeds(api, read_input(spark, data_dir, "numbered_feeds"))


def validate_page_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed page. Deduplication runs last to avoid shuffling page bodies."""
    envelopes = pages.parse_envelopes(read_input(spark, data_dir, "landed_pages"))
    return envelopes.select(
        "landing_id", "verdict", "record_count", "next_url"
    ).distinct()


def find_missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that must be refetched to complete the landed extract."""
    return pages.get_missing_pages(read_input(spark, data_dir, "landed_pages"))


def unpack_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid landed pages into typed, nested records."""
    landed = pages.deduplicate_landed_pages(read_input(spark, data_dir, "landed_pages"))
    elements = pages.unpack(pages.parse_envelopes(landed))
    parsed = elements.withColumn("record", pages.parse_record("element"))
    return parsed.select("landing_id", "position", "record.*")


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each extract has every required field in at least one record."""
    return records.build_required_field_report(
        read_input(spark, data_dir, "record_lines")
    )


def record_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new fields and type mismatches that flattening would silently drop, per extract."""
    return records.detect_schema_drift(read_input(spark, data_dir, "record_lines"))
