"""Named mart queries over a data directory. Those that persist a mart use a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.marts import reports
from strongroom.marts.definitions import with_int_counts
from strongroom.marts.incremental import IncrementalDistributionMart
from strongroom.marts.store import MartStore
from strongroom.sources.inputs import read_snapshots, read_staging
from strongroom.sources.warehouse import Warehouse


def mart_character_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count characters by status, species and gender."""
    return with_int_counts(
        _rebuild_and_read_mart(spark, data_dir, "character_distribution")
    )


def mart_location_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters that have each location as their origin and as their current one."""
    return with_int_counts(
        _rebuild_and_read_mart(spark, data_dir, "location_population")
    )


def mart_top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every location by its origin and current character counts."""
    return with_int_counts(_rebuild_and_read_mart(spark, data_dir, "top_locations"))


def mart_species_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alive, dead and unknown-status characters per species."""
    return with_int_counts(_rebuild_and_read_mart(spark, data_dir, "species_survival"))


def mart_character_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every character, flagged if their current location differs from their origin."""
    return _rebuild_and_read_mart(spark, data_dir, "character_migration")


def mart_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing origins, current locations and types."""
    return with_int_counts(_rebuild_and_read_mart(spark, data_dir, "data_quality"))


def character_distribution_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return character counts with all subtotals over status, species and gender."""
    return reports.compute_distribution_subtotals(read_staging(spark, data_dir))


def top_species_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most common species at each location."""
    return reports.get_top_species(read_staging(spark, data_dir))


def characters_created_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters created per month, with a running total."""
    return reports.compute_monthly_growth(read_staging(spark, data_dir))


def maintain_distribution_incrementally(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Apply every run to the persisted distribution mart and return the change log."""
    mart = IncrementalDistributionMart(Warehouse.scratch(spark))
    mart.apply_runs(read_snapshots(spark, data_dir))
    return mart.log.read()


def _rebuild_and_read_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = MartStore(Warehouse.scratch(spark))
    store.rebuild(read_staging(spark, data_dir), name)
    return store.read(name)
