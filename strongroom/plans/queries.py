"""Named queries that run an end-to-end job on a data directory, using a scratch warehouse."""

from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.values import utc_time
from strongroom.history.runs import get_runs
from strongroom.ingest.crawl import Crawler
from strongroom.ingest.recorded import RecordedApi
from strongroom.marts.definitions import with_int_counts
from strongroom.marts.store import MARTS
from strongroom.operators.lineage import materialize
from strongroom.operators.relations import union_with_label
from strongroom.plans import layers
from strongroom.schemas import STAGING
from strongroom.sources.inputs import (
    input_path,
    read_input,
    read_records,
    read_snapshots,
    read_staging,
)
from strongroom.sources.views import register_views
from strongroom.sources.warehouse import (
    MART_LAYER,
    STAGING_LAYER,
    VAULT_LAYER,
    Warehouse,
)
from strongroom.vault.catalog import CHARACTER_VAULT, build_character_sources
from strongroom.vault.loader import Vault, with_load_timestamp
from strongroom.vault.model import LOAD_TIMESTAMP
from strongroom.vault.offer import Offer

_TABLE_NAMES_BY_LAYER = {
    STAGING_LAYER: ["characters"],
    VAULT_LAYER: CHARACTER_VAULT.names,
    MART_LAYER: MARTS,
}

_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{layer}.{name}' AS table_name, count(*) AS row_count FROM {layer}.{name}"
    for layer, names in _TABLE_NAMES_BY_LAYER.items()
    for name in names
)

# These view names are global to the catalog, so only one warehouse can be registered at a time.
_catalog_lock = Lock()


def rebuild_vault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the vault from staging and return the row count of each table."""
    vault = Vault(Warehouse.scratch(spark), CHARACTER_VAULT)
    vault.rebuild(
        build_character_sources(with_load_timestamp(read_staging(spark, data_dir)))
    )
    return vault.row_counts()


def load_vault_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots into the vault one run at a time, and report the rows added per run."""
    vault = Vault(Warehouse.scratch(spark), CHARACTER_VAULT)
    snapshots = read_snapshots(spark, data_dir)
    vault.load_runs(build_character_sources(snapshots))
    return vault.load_log(get_runs(snapshots))


def strict_vault_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run in ``vetted_snapshots`` all-or-nothing, and report its outcome and rows added."""
    snapshots = read_input(spark, data_dir, "vetted_snapshots")
    return layers.load_runs_strictly(Warehouse.scratch(spark), snapshots)


def query_warehouse_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query all row counts through SQL views after an initial load, appends and a rebuild."""
    snapshots = read_snapshots(spark, data_dir)
    first_ts, last_ts = map(
        utc_time, snapshots.agg(F.min("load_ts"), F.max("load_ts")).first()
    )
    first_run, last_run = (
        snapshots.filter(F.col("load_ts") == load_ts) for load_ts in (first_ts, last_ts)
    )
    current_df = with_load_timestamp(read_staging(spark, data_dir))
    # Staging and every vault table read the first run, so materialize it to filter only once.
    initial_batch = materialize(first_run)
    load_history = partial(Vault.load, many_runs=True)
    phases = {
        "first": (initial_batch, Vault.load, initial_batch),
        "appended": (
            last_run,
            load_history,
            snapshots.filter(F.col("load_ts") > first_ts),
        ),
        "rebuilt": (current_df, Vault.rebuild, current_df),
    }
    with _catalog_lock:
        warehouse = register_views(Warehouse.scratch(spark), *_TABLE_NAMES_BY_LAYER)
        counts_by_phase = {}
        for phase, (staging_df, load_fn, runs_df) in phases.items():
            warehouse.staging.replace(staging_df.select(*STAGING.names))
            load_fn(Vault(warehouse, CHARACTER_VAULT), build_character_sources(runs_df))
            layers.refresh_marts(warehouse)
            counts_by_phase[phase] = materialize(spark.sql(_ROW_COUNTS_SQL))
    return union_with_label(counts_by_phase, "phase")


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table, rebuild the six marts from it, and return their control totals."""
    warehouse = Warehouse.scratch(spark)
    warehouse.staging.replace(read_staging(spark, data_dir))
    return layers.refresh_marts(warehouse).control_totals()


def run_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers from the landed pages and return the row count of each table."""
    page_dir = input_path(data_dir, "landed_pages")
    return layers.build_warehouse(
        Warehouse.scratch(spark), page_dir, file_format="parquet"
    )


def replace_staging_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite staging and return the survival mart before ('stale') and after ('fresh') refresh."""
    warehouse = Warehouse.scratch(spark)
    snapshots = read_snapshots(spark, data_dir)
    warehouse.staging.replace(
        snapshots.filter(_is_in_last_run(snapshots)).select(*STAGING.names)
    )
    marts = layers.refresh_marts(warehouse)

    warehouse.staging.replace(read_staging(spark, data_dir))
    stale_df = marts.read("species_survival")
    fresh_df = layers.refresh_marts(warehouse).read("species_survival")
    return with_int_counts(
        union_with_label({"stale": stale_df, "fresh": fresh_df}, "phase")
    )


def resume_vault_load_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: interrupt the last run's load after its hubs, resume it, then replay it.

    Returns the key and load timestamp of every stored row.
    """
    root = Warehouse.scratch(spark).root
    snapshots = read_snapshots(spark, data_dir)
    in_last_run = _is_in_last_run(snapshots)
    last_run_sources = build_character_sources(snapshots.filter(in_last_run))

    def open_vault() -> Vault:
        return Vault(Warehouse(spark, root), CHARACTER_VAULT)

    open_vault().load(
        build_character_sources(snapshots.filter(~in_last_run)), many_runs=True
    )
    # Every table reads this run in each of the three loads, so materialize it to filter only once.
    batch = {name: materialize(df) for name, df in last_run_sources.items()}
    open_vault().prepare(Offer.of(CHARACTER_VAULT, batch)).publish_hubs()
    restarted_vault = open_vault()
    candidates = Offer.of(CHARACTER_VAULT, batch)
    for _ in range(2):
        restarted_vault.prepare(candidates).publish()
    return restarted_vault.keys(LOAD_TIMESTAMP)


def _is_in_last_run(snapshots: DataFrame) -> Column:
    return F.col("load_ts") == utc_time(snapshots.agg(F.max("load_ts")).first()[0])
