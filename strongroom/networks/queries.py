"""Named network queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.networks import duplicates, episodes, migration
from strongroom.sources.inputs import read_snapshots, read_staging


def migration_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters who moved between each origin and destination."""
    return migration.compute_migration_flows(read_staging(spark, data_dir))


def migration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the migration graph."""
    return migration.find_location_components(read_staging(spark, data_dir))


def location_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score locations by their PageRank in the migration graph."""
    return migration.compute_location_pagerank(read_staging(spark, data_dir))


def episode_cast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and composition of each episode's cast."""
    return episodes.summarize_episode_casts(read_staging(spark, data_dir))


def character_top_costars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character's three most frequent costars."""
    return episodes.get_top_costars(read_staging(spark, data_dir))


def costar_distance_to_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the degrees of separation between each character and the nearest lead."""
    return episodes.compute_distance_to_leads(read_staging(spark, data_dir))


def costar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of characters who often share episodes."""
    return episodes.detect_costar_communities(read_staging(spark, data_dir))


def character_same_as_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map characters recorded under multiple ids to a single master id."""
    return duplicates.find_duplicate_characters(read_snapshots(spark, data_dir))


def similar_location_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of location keys that are one edit apart."""
    return duplicates.find_similar_location_keys(read_snapshots(spark, data_dir))


def location_same_as_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed and misspelled locations by their shared URLs."""
    return duplicates.group_duplicate_locations(read_snapshots(spark, data_dir))
