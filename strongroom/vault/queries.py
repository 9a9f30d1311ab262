"""Named vault queries. Each loads a temporary vault from a data directory and queries it."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from strongroom.history.runs import is_late, get_runs
from strongroom.sources.inputs import read_input, read_snapshots, read_staging
from strongroom.sources.warehouse import VAULT_LAYER, Warehouse
from strongroom.vault import catalog, quarantine, reading
from strongroom.vault.backfill import backfill_satellite
from strongroom.vault.catalog import CHARACTER_VAULT, build_character_sources
from strongroom.vault.loader import Vault, with_load_timestamp, build_scratch_vault
from strongroom.vault.model import HASHDIFF, LOAD_TIMESTAMP, VaultTable
from strongroom.vault.retraction import retract_run


def load_hub_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return the character hub."""
    return _load_table(spark, data_dir, catalog.CHARACTER)


def load_hub_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return the location hub, which combines origins and current locations."""
    return _load_table(spark, data_dir, catalog.LOCATION)


def load_hub_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return the species hub."""
    return _load_table(spark, data_dir, catalog.SPECIES)


def load_satellite_character_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return every version of each character's attributes."""
    return _load_table(spark, data_dir, catalog.CHARACTER_DETAILS)


def load_satellite_location_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return every version of each location's name and URL."""
    return _load_table(spark, data_dir, catalog.LOCATION_DETAILS)


def load_link_character_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return every origin recorded for each character."""
    return _load_table(spark, data_dir, catalog.ORIGIN_LINK)


def load_link_character_current_location(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Load all runs and return every current location recorded for each character."""
    return _load_table(spark, data_dir, catalog.CURRENT_LOCATION_LINK)


def load_link_character_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs and return every species recorded for each character."""
    return _load_table(spark, data_dir, catalog.SPECIES_LINK)


def reconstruct_first_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten denormalized rows of a vault built from staging, as a spot check."""
    sources = build_character_sources(
        with_load_timestamp(read_staging(spark, data_dir))
    )
    return reading.get_first_characters(
        build_scratch_vault(CHARACTER_VAULT, sources).read_all()
    )


def reconstruct_character_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version and link of each character as denormalized rows."""
    vault = build_scratch_vault(
        CHARACTER_VAULT, build_character_sources(read_snapshots(spark, data_dir))
    )
    return reading.get_character_history(vault.read_all())


def current_characters_from_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version and links stored in the vault for each character."""
    vault = build_scratch_vault(
        CHARACTER_VAULT, build_character_sources(read_snapshots(spark, data_dir))
    )
    return reading.current_characters(vault.read_all())


def point_in_time_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the point-in-time (PIT) table of each character's latest rows per run."""
    return _build_vault_with_point_in_time(read_snapshots(spark, data_dir))[1]


def characters_as_of_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each character and its location as of each run."""
    return reading.get_characters_as_of(
        *_build_vault_with_point_in_time(read_snapshots(spark, data_dir))
    )


def vault_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected records per run, table and reason."""
    vault = build_scratch_vault(
        CHARACTER_VAULT, build_character_sources(read_snapshots(spark, data_dir))
    )
    return quarantine.summarize_rejects(vault.quarantine.read())


def backfill_late_satellite_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load on-time rows into the character satellite, backfill late rows and return the changes."""
    snapshots_df = read_snapshots(spark, data_dir)
    satellite = catalog.CHARACTER_DETAILS
    on_time_sources = build_character_sources(snapshots_df.filter(~is_late()))
    vault = build_scratch_vault(
        CHARACTER_VAULT.with_hubs_of(satellite), on_time_sources
    )
    return backfill_satellite(
        vault, satellite, snapshots_df, snapshots_df.filter(is_late())
    )


def retract_vault_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all runs, roll back the second one and return the action taken for each of its rows."""
    snapshots_df = read_snapshots(spark, data_dir)
    sources = build_character_sources(snapshots_df)
    second_run = get_runs(snapshots_df).orderBy("load_ts").offset(1).first()
    run_ts = second_run.load_ts if second_run else datetime.max
    return retract_run(build_scratch_vault(CHARACTER_VAULT, sources), sources, run_ts)


def episode_hub_and_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all recorded episode appearances by joining the stored link to the episode hub."""
    sources = catalog.build_episode_sources(read_snapshots(spark, data_dir))
    vault = build_scratch_vault(catalog.EPISODE_VAULT, sources)
    hub, link = catalog.EPISODE, catalog.EPISODE_LINK
    episodes_df = vault.read(hub.name).select(hub.hash_column, hub.key_column)
    hash_columns = (link.hash_column, catalog.CHARACTER.hash_column, hub.hash_column)
    joined_df = vault.read(link.name).join(episodes_df, hub.hash_column)
    return joined_df.select(*hash_columns, hub.key_column, LOAD_TIMESTAMP)


def model_driven_order_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order vault with the same model-driven loaders and return its keys."""
    now = datetime.now(timezone.utc)
    source_names = ("customer", "orders", "lineitem")
    sources = {
        name: with_load_timestamp(read_input(spark, data_dir, name), now)
        for name in source_names
    }
    return build_scratch_vault(catalog.ORDER_VAULT, sources).keys(HASHDIFF)


def _load_table(spark: SparkSession, data_dir: str, table: VaultTable) -> DataFrame:
    """Load the runs sequentially into a table and the hubs it references, and return the table."""
    vault = Vault(Warehouse.scratch(spark), CHARACTER_VAULT.with_hubs_of(table))
    vault.load_runs(build_character_sources(read_snapshots(spark, data_dir)))
    return vault.read(table.name)


def _build_vault_with_point_in_time(
    snapshots_df: DataFrame,
) -> tuple[reading.StoredTables, DataFrame]:
    vault = build_scratch_vault(CHARACTER_VAULT, build_character_sources(snapshots_df))
    tables = vault.read_all()
    pit_table = vault.warehouse.table(VAULT_LAYER, "pit_character")
    pit_table.replace(reading.build_point_in_time(tables, get_runs(snapshots_df)))
    return tables, pit_table.read()
