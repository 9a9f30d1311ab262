"""Named queries that replay an input table through a streaming job, with one restart."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.sources.inputs import read_input, read_snapshots
from strongroom.sources.warehouse import Warehouse
from strongroom.streaming import jobs
from strongroom.streaming.replay import replay


def stream_pages_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all landed pages and return the append-only staging table."""
    return _run_stream_job(
        jobs.PagesToStaging, read_input(spark, data_dir, "landed_pages"), "fetched_at"
    )


def stream_vault_hubs_and_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshot rows and return the hub and link keys."""
    return _run_stream_job(
        jobs.VaultKeys, read_snapshots(spark, data_dir), "arrived_at"
    )


def stream_character_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshot rows and return when each character version was first and last seen."""
    return _run_stream_job(
        jobs.CharacterVersions, read_snapshots(spark, data_dir), "arrived_at"
    )


def stream_species_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshot rows and return the live survival mart."""
    return _run_stream_job(
        jobs.LiveSurvival, read_snapshots(spark, data_dir), "arrived_at"
    )


def stream_location_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all snapshot rows and return the moves between locations, including late data."""
    return _run_stream_job(
        jobs.LocationMoves, read_snapshots(spark, data_dir), "arrived_at"
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all API responses and return hourly failure, throttling and latency metrics."""
    return _run_stream_job(
        jobs.FetchHealth, read_input(spark, data_dir, "api_responses"), "requested_at"
    )


def _run_stream_job(
    job_class: type[jobs.StreamJob], df: DataFrame, time_column: str
) -> DataFrame:
    job = job_class(Warehouse.scratch(df.sparkSession))
    replay(job, df, time_column)
    return job.result()
