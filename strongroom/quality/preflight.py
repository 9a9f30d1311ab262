"""Dry-run checks for the constraint violations that an unvalidated vault load would hit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import hash_key
from strongroom.functions.values import any_of
from strongroom.operators.constraints import (
    LengthLimit,
    find_duplicate_keys,
    find_orphan_keys,
)
from strongroom.operators.relations import union_with_label, union_all
from strongroom.vault.hubs import Hub
from strongroom.vault.model import Sources, VaultModel, VaultTable
from strongroom.vault.satellites import Satellite


def source_limits(model: VaultModel, source: str) -> list[LengthLimit]:
    """Return the distinct length limits that the model places on a source's columns."""
    limits = (entry for table in model.tables for entry in table.source_limits)
    return list(
        dict.fromkeys(entry.limit for entry in limits if entry.source == source)
    )


def key_columns(model: VaultModel, source: str) -> list[str]:
    """Return the columns of a source that business keys are derived from."""
    hubs = [table for table in model.tables if isinstance(table, Hub)]
    return [column for hub in hubs for column in hub.feeds.get(source, ())]


def find_key_conflicts(model: VaultModel, sources: Sources) -> DataFrame:
    """Find satellite keys with multiple rows in one run, counted in ``candidates``."""
    conflicts = {}
    for table in model.tables:
        if isinstance(table, Satellite):
            identity_column = table.hub.identity_column
            duplicates = find_duplicate_keys(
                table.proposals(sources), ["load_ts", identity_column]
            )
            conflicts[table.name] = duplicates.select(
                "load_ts",
                hash_key(table.hub.entity, identity_column).alias("hash_key"),
                F.col(identity_column).cast("string").alias("business_key"),
                F.col("row_count").alias("candidates"),
            )
    return union_with_label(conflicts)


def find_missing_parent_keys(
    model: VaultModel, hub_sources: Sources, child_sources: Sources
) -> DataFrame:
    """Find satellite and link foreign keys missing from hubs built from ``hub_sources``."""
    hubs, children = {}, {}
    for table in model.tables:
        if isinstance(table, Hub):
            hub_keys = (
                table.identities(hub_sources).select(table.identity_column).distinct()
            )
            hubs[table.name] = hub_keys.select(
                _missing_key_as_string(table.identity_column)
            )
        else:
            foreign_key_structs = [
                F.struct(
                    F.lit(key.hub.name).alias("hub_table"),
                    _missing_key_as_string(key.identity_column),
                )
                for key in table.foreign_keys
            ]
            child_keys = table.identities(child_sources).drop("load_ts").distinct()
            children[table.name] = child_keys.select(
                F.inline(F.array(*foreign_key_structs))
            )
    return find_orphan_keys(
        union_with_label(children, "child_table"),
        union_with_label(hubs, "hub_table"),
        keys=["hub_table", "missing_key"],
        keep=["child_table"],
    )


def evaluate_strict_load(model: VaultModel, sources: Sources) -> DataFrame:
    """Report which tables each run could load in isolation if any invalid row rejected a table.

    A non-empty table is also rejected when any hub it references is rejected.
    """
    row_flags = union_with_label(
        {table.name: _flag_invalid_rows(table, sources) for table in model.tables}
    )
    run_timestamps = [df.select("load_ts") for df in sources.values()]
    run_summary = (
        union_all([row_flags, *run_timestamps])
        .distinct()
        .groupBy("load_ts")
        .agg(
            F.collect_set("table_name").alias("filled"),
            F.collect_set(F.when(F.col("broken"), F.col("table_name"))).alias(
                "rejected"
            ),
        )
    )

    def build_table_status(table: VaultTable) -> Column:
        hub_rejected = any_of(
            F.array_contains("rejected", key.hub.name) for key in table.foreign_keys
        )
        orphaned = F.array_contains("filled", table.name) & hub_rejected
        accepted = ~F.array_contains("rejected", table.name) & ~orphaned
        return F.struct(
            F.lit(table.name).alias("table_name"), accepted.alias("accepted")
        )

    return run_summary.select(
        "load_ts", F.inline(F.array(*map(build_table_status, model.tables)))
    )


def _flag_invalid_rows(table: VaultTable, sources: Sources) -> DataFrame:
    """Return ``load_ts`` and a ``broken`` constraint violation flag for the table's input rows."""
    if isinstance(table, Satellite):
        too_long = any_of(limit.exceeded() for limit in table.stored_limits)
        grouped = table.proposals(sources).groupBy("load_ts", table.hub.identity_column)
        is_invalid = (F.count("*") > 1) | F.bool_or(too_long)
        return grouped.agg(is_invalid.alias("broken")).select("load_ts", "broken")
    if isinstance(table, Hub):
        too_long = any_of(limit.exceeded() for limit in table.stored_limits)
        return table.spellings(sources).select("load_ts", too_long.alias("broken"))
    return table.identities(sources).select("load_ts", F.lit(False).alias("broken"))


def _missing_key_as_string(column: str) -> Column:
    return F.col(column).cast("string").alias("missing_key")
