"""Named approximation and prediction queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.estimates import models, summaries
from strongroom.operators.sketches import BloomFilter
from strongroom.sources.inputs import read_snapshots, read_staging
from strongroom.sources.warehouse import MART_LAYER, VAULT_LAYER, Warehouse


def approx_characters_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all-time distinct characters per location by merging stored per-run sketches."""
    sketch_table = Warehouse.scratch(spark).table(
        MART_LAYER, "location_visitor_sketches"
    )
    sketch_table.append(
        summaries.build_visitor_sketches(read_snapshots(spark, data_dir))
    )
    return summaries.estimate_distinct_visitors(sketch_table.read())


def approx_episode_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of episodes per character for each species."""
    return summaries.estimate_episode_quantiles(read_staging(spark, data_dir))


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (origin, current location) pairs that make up at least 1/1000 of snapshot rows."""
    return summaries.find_frequent_routes(read_snapshots(spark, data_dir))


def approx_seen_version_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged versions against a stored Bloom filter of all earlier versions."""
    bloom_filter = BloomFilter(
        Warehouse.scratch(spark).table(VAULT_LAYER, "seen_character_versions")
    )
    summaries.add_versions_to_filter(bloom_filter, read_snapshots(spark, data_dir))
    return summaries.flag_seen_versions(bloom_filter, read_staging(spark, data_dir))


def predict_character_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each character with an unknown or held-out status is dead."""
    return models.predict_death_probabilities(read_snapshots(spark, data_dir))


def impute_missing_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the species of each character whose species is unknown or held out."""
    return models.species_suggestions(read_snapshots(spark, data_dir))


def cluster_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into four clusters by resident demographics."""
    return models.segment_locations(read_staging(spark, data_dir))
