"""Backfill a satellite with late-arriving rows for runs that are already loaded.

A late row cannot simply be appended. It may supersede its run's version, which changes which later
versions count as new. The history of each affected key is therefore recomputed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import hash_key
from strongroom.functions.values import is_distinct_from
from strongroom.operators.lineage import materialize
from strongroom.operators.relations import union_all
from strongroom.session import run_concurrently
from strongroom.vault.loader import Vault
from strongroom.vault.model import LOAD_TIMESTAMP
from strongroom.vault.offer import Offer
from strongroom.vault.satellites import Satellite


def backfill_satellite(
    vault: Vault, satellite: Satellite, history_df: DataFrame, late_df: DataFrame
) -> DataFrame:
    """Correct the stored satellite as if the rows in ``late_df`` had arrived on time.

    ``history_df`` contains all source rows, including the late ones. New keys are loaded into the
    hub first, and new rejects are quarantined. Returns the versions that were 'added', 'removed' or
    'redated', with their old and new load timestamps. Only those rows are written.
    """
    hub = satellite.hub
    hash_column = satellite.hash_column
    if hub.name in vault.model.names:
        Vault(vault.warehouse, vault.model.only(hub.name)).load(
            {satellite.source: late_df}
        )

    affected_keys_df = materialize(
        satellite.identities({satellite.source: late_df})
        .select(hub.identity_column)
        .distinct()
        .withColumn(hash_column, hash_key(hub.entity, hub.identity_column))
    )
    affected_history_df = union_all(
        history_df.join(
            affected_keys_df,
            hub.identity(column) == F.col(hub.identity_column),
            "left_semi",
        )
        for column in satellite.key_columns
    )
    candidates = Offer.of(
        vault.model.only(satellite.name),
        {satellite.source: materialize(affected_history_df)},
    )
    recomputed_df, _ = run_concurrently(
        vault.warehouse.spark,
        lambda: materialize(
            candidates.rows[satellite.name].join(
                affected_keys_df, hash_column, "left_semi"
            )
        ),
        lambda: vault.prepare(candidates.only_rejects()).publish(),
    )
    table = vault.table(satellite.name)
    stored_df = materialize(
        table.read(recomputed_df.schema).join(
            affected_keys_df, hash_column, "left_semi"
        )
    )
    stale_keys_df = stored_df.exceptAll(recomputed_df).select(*satellite.primary_key)
    vault.warehouse.publish_together(
        table.draft_correction(stale_keys_df, recomputed_df.exceptAll(stored_df))
    )
    return _corrections(stored_df, recomputed_df, satellite)


def _corrections(
    before_df: DataFrame, after_df: DataFrame, satellite: Satellite
) -> DataFrame:
    join_keys = list(satellite.novelty_key)
    old_ts_col = "old_load_timestamp"
    new_ts_col = "new_load_timestamp"
    joined_df = before_df.select(
        *join_keys, F.col(LOAD_TIMESTAMP).alias(old_ts_col)
    ).join(
        after_df.select(*join_keys, F.col(LOAD_TIMESTAMP).alias(new_ts_col)),
        join_keys,
        "full",
    )
    action = (
        F.when(F.isnull(old_ts_col), "added")
        .when(F.isnull(new_ts_col), "removed")
        .otherwise("redated")
    )
    return joined_df.filter(is_distinct_from(old_ts_col, new_ts_col)).select(
        *join_keys, action.alias("action"), old_ts_col, new_ts_col
    )
