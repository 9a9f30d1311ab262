"""Roll back a bad run from the vault.

Deleting the run's rows is not enough. Later runs skipped any key or version that this run had
already stored, so those rows must be recomputed from the later runs.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.values import utc_time
from strongroom.operators.relations import union_with_label
from strongroom.session import map_concurrently
from strongroom.sources.warehouse import PendingWrite
from strongroom.vault import audit, quarantine
from strongroom.vault.loader import Vault
from strongroom.vault.model import LOAD_TIMESTAMP, Sources, VaultTable
from strongroom.vault.offer import Offer


def retract_run(vault: Vault, source_history: Sources, run_ts: datetime) -> DataFrame:
    """Roll back the run at ``run_ts``, leaving the vault as if it had never been loaded.

    ``source_history`` holds the source rows of the loaded runs. Only the retracted run's rows are
    rewritten, and all tables are committed atomically after an integrity check of the result.

    Returns each row that the run had inserted, marked as 'removed' or as 'redated' to its
    ``new_load_timestamp``. This is a no-op if the run inserted nothing or is already retracted.
    """
    model = vault.model
    tables_before = vault.read_all()
    later_sources = {
        name: df.filter(F.col("load_ts") > utc_time(run_ts))
        for name, df in source_history.items()
    }
    candidates_by_table = Offer.of(model, later_sources).rows
    in_run = F.col(LOAD_TIMESTAMP) == utc_time(run_ts)

    def stage_correction(table: VaultTable) -> tuple[PendingWrite, PendingWrite]:
        retracted_df = tables_before[table.name].filter(in_run)
        replacements_df = candidates_by_table[table.name].join(
            retracted_df, list(table.novelty_key), "left_semi"
        )
        return vault.table(table.name).draft_correction(
            retracted_df.select(*table.primary_key),
            replacements_df.select(*table.columns),
        )

    corrections = map_concurrently(
        vault.warehouse.spark, stage_correction, model.tables
    )
    corrected_tables = {
        name: tables_before[name].filter(~in_run).unionByName(pending_insert.rows)
        for name, (_, pending_insert) in zip(model.names, corrections)
    }
    audit.enforce_integrity(model, corrected_tables)
    pending_writes = [write for correction in corrections for write in correction]
    if vault.quarantine.exists():
        rejects_df = vault.quarantine.read().filter(
            in_run & F.col("table_name").isin(model.names)
        )
        pending_writes.append(
            vault.quarantine.draft(rejects_df.select(quarantine.REJECT_KEY), "withdraw")
        )
    vault.warehouse.publish_together([write for write in pending_writes if write.count])

    tables_after = vault.read_all()
    return union_with_label(
        {
            t.name: _classify_retracted_rows(
                t, tables_before[t.name].filter(in_run), tables_after[t.name]
            )
            for t in model.tables
        }
    )


def _classify_retracted_rows(
    table: VaultTable, retracted_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    join_keys = list(table.novelty_key)
    new_timestamp_column = "new_load_timestamp"
    current_df = stored_df.select(
        *join_keys, F.col(LOAD_TIMESTAMP).alias(new_timestamp_column)
    )
    action = (
        F.when(F.isnull(new_timestamp_column), "removed")
        .otherwise("redated")
        .alias("action")
    )
    hash_key = F.col(table.hash_column).alias("hash_key")
    return (
        retracted_df.select(*join_keys)
        .join(current_df, join_keys, "left")
        .select(hash_key, action, new_timestamp_column)
    )
