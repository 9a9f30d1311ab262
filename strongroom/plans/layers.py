"""Jobs that build the vault and the marts from the stored staging table."""

from collections.abc import Iterable
from datetime import datetime
from itertools import batched

import pyarrow
from pyspark.sql import DataFrame

from strongroom.marts.store import MartStore
from strongroom.operators.relations import row_counts, union_with_label
from strongroom.plans.ingestion import ingest_page_files
from strongroom.schemas import STAGING
from strongroom.session import run_concurrently
from strongroom.sources.files import PageFormat
from strongroom.sources.warehouse import (
    MART_LAYER,
    STAGING_LAYER,
    VAULT_LAYER,
    Warehouse,
)
from strongroom.vault import audit
from strongroom.vault.catalog import CHARACTER_VAULT, build_character_sources
from strongroom.vault.loader import Vault, with_load_timestamp

# Outcome reported for a rejected run. The first violated rule in this order takes precedence.
_REJECTION_REASON_BY_RULE = {
    audit.LENGTH: "too_long",
    audit.UNIQUE_KEY: "duplicate_key",
    audit.UNIQUE_BUSINESS_KEY: "duplicate_key",
    audit.NOT_NULL: "null_value",
    audit.FOREIGN_KEY: "orphan",
}

_LOAD_ATTEMPT_SCHEMA = pyarrow.schema(
    {"load_ts": pyarrow.timestamp("us"), "outcome": pyarrow.string()}
)
_ATTEMPTS_PER_WRITE = 100


def refresh_vault(
    warehouse: Warehouse,
    load_time: datetime | None = None,
    reset: bool = False,
    strict: bool = False,
) -> Vault:
    """Load staging into the character vault as one run. With ``reset``, history is discarded."""
    vault = Vault(warehouse, CHARACTER_VAULT)
    sources = build_character_sources(
        with_load_timestamp(warehouse.staging.read(STAGING), load_time)
    )
    (vault.rebuild if reset else vault.load)(sources, strict)
    return vault


def load_runs_strictly(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Load each run all-or-nothing, log its ``outcome``, and return it with per-table row counts."""
    vault = Vault(warehouse, CHARACTER_VAULT)
    attempt_log = warehouse.table(VAULT_LAYER, "load_attempts")

    def build_log_entries(attempts: Iterable[tuple[datetime, set[str]]]) -> DataFrame:
        rows = [
            {"load_ts": load_ts, "outcome": _classify_load_outcome(violated_rules)}
            for load_ts, violated_rules in attempts
        ]
        arrow_table = pyarrow.Table.from_pylist(rows, _LOAD_ATTEMPT_SCHEMA)
        return warehouse.spark.createDataFrame(
            arrow_table, "load_ts timestamp_ntz, outcome string"
        )

    attempt_log.replace(build_log_entries([]))
    for attempts in batched(
        vault.attempt_runs(build_character_sources(snapshots)), _ATTEMPTS_PER_WRITE
    ):
        attempt_log.append(build_log_entries(attempts))
    report = vault.load_log(attempt_log.read()).join(attempt_log.read(), "load_ts")
    return report.select("load_ts", "table_name", "outcome", "rows_added", "row_count")


def refresh_marts(warehouse: Warehouse) -> MartStore:
    """Rebuild all marts from staging."""
    marts = MartStore(warehouse)
    marts.rebuild(warehouse.staging.read(STAGING))
    return marts


def build_warehouse(
    warehouse: Warehouse,
    page_dir: str,
    load_time: datetime | None = None,
    file_format: PageFormat = "json",
) -> DataFrame:
    """Ingest page files into staging, rebuild the vault and marts, and return all row counts.

    If ingestion fails, nothing else runs. The vault and the marts both depend only on staging, so
    they are built concurrently.
    """
    ingest_page_files(warehouse, page_dir, file_format)
    vault_tables, mart_tables = run_concurrently(
        warehouse.spark,
        lambda: refresh_vault(warehouse, load_time, reset=True).read_all(),
        lambda: refresh_marts(warehouse).read_all(),
    )
    tables_by_layer = {
        STAGING_LAYER: {"characters": warehouse.staging.read(STAGING)},
        VAULT_LAYER: vault_tables,
        MART_LAYER: mart_tables,
    }
    return union_with_label(
        {layer: row_counts(tables) for layer, tables in tables_by_layer.items()},
        "layer",
    )


def _classify_load_outcome(violated_rules: set[str]) -> str:
    return next(
        (
            reason
            for rule, reason in _REJECTION_REASON_BY_RULE.items()
            if rule in violated_rules
        ),
        "loaded",
    )
