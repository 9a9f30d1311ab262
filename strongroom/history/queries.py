"""Named history queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.history import changes, residence
from strongroom.history.current import get_current_table, upsert_current
from strongroom.operators.slicing import build_period_filters
from strongroom.sources.inputs import read_snapshots
from strongroom.sources.warehouse import MART_LAYER, Warehouse

MERGE_BATCHES = 3


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    return changes.build_change_feed(read_snapshots(spark, data_dir))


def character_dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 character dimension."""
    dimension_table = Warehouse.scratch(spark).table(MART_LAYER, "character_dimension")
    dimension_table.replace(
        changes.build_scd2_dimension(read_snapshots(spark, data_dir))
    )
    return dimension_table.read()


def character_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each character was first and last seen, and whether it has left the source."""
    return changes.summarize_presence(read_snapshots(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-species status transition rates between consecutive observations."""
    return changes.compute_status_transition_rates(read_snapshots(spark, data_dir))


def location_link_effectivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effectivity intervals of each character's stays at each location."""
    return residence.build_residence_intervals(read_snapshots(spark, data_dir))


def location_population_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residents, arrivals, departures and rank per location and run."""
    return residence.compute_population_by_run(read_snapshots(spark, data_dir))


def upsert_current_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the snapshots in arrival order into a table with one row per character."""
    snapshots = read_snapshots(spark, data_dir)
    current_table = get_current_table(Warehouse.scratch(spark))
    for period_filter in build_period_filters(snapshots, "arrived_at", MERGE_BATCHES):
        upsert_current(current_table, snapshots.filter(period_filter))
    return current_table.read()
