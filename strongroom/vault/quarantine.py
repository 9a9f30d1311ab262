"""Quarantine records for rejected rows, with a common schema for all vault tables.

Each row has the ``table_name`` that rejected it, its ``load_timestamp``, the ``reason``, the
rejected values as a JSON ``record``, and a ``reject_key`` that prevents duplicates on reruns.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import hashdiff
from strongroom.functions.values import any_of
from strongroom.operators.constraints import LengthLimit
from strongroom.vault.model import LOAD_TIMESTAMP, Sources, VaultModel
from strongroom.vault.satellites import SEQUENCE_COLUMN

QUARANTINE_TABLE = "vault_rows"
REJECT_KEY = "reject_key"

_COLUMNS = ("table_name", LOAD_TIMESTAMP, "reason", "record")


def find_overlong_rows(model: VaultModel, sources: Sources) -> list[DataFrame]:
    """Return one DataFrame of length violations for each source that has length limits."""
    limits_by_source: dict[str, dict[LengthLimit, list[str]]] = defaultdict(
        lambda: defaultdict(list)
    )
    for table in model.tables:
        for source, limit in table.source_limits:
            limits_by_source[source][limit].append(table.name)
    return [
        _find_overlong_source_rows(sources[source], limits)
        for source, limits in limits_by_source.items()
    ]


def build_version_conflict_rejects(
    table_name: str, superseded_df: DataFrame
) -> DataFrame:
    """Build rejects for satellite versions superseded by another with the same key and run."""
    label_columns = F.lit(table_name).alias("table_name"), F.lit(
        "competing_version"
    ).alias("reason")
    return _to_quarantine_records(superseded_df, *label_columns)


def stored_values() -> dict[str, Column]:
    """Return the expression for each quarantine column, for both length and conflict rejects."""
    return {REJECT_KEY: hashdiff(*_COLUMNS), **{name: F.col(name) for name in _COLUMNS}}


def summarize_rejects(quarantine_df: DataFrame) -> DataFrame:
    """Count the rejected source ``records`` per load, table and reason.

    A record with a sequence number is counted once, even if it was rejected in both of its roles.
    """
    record_id = F.coalesce(
        F.get_json_object("record", f"$.{SEQUENCE_COLUMN}"), "record"
    )
    grouped_rejects = quarantine_df.groupBy(LOAD_TIMESTAMP, "table_name", "reason")
    return grouped_rejects.agg(F.count_distinct(record_id).alias("records"))


def _find_overlong_source_rows(
    source_df: DataFrame, tables_by_limit: Mapping[LengthLimit, list[str]]
) -> DataFrame:
    """Find the length violations for all target tables in a single scan of the source."""
    exceeds_limit = {limit: limit.exceeded() for limit in tables_by_limit}
    violations = [
        F.when(
            exceeds_limit[limit],
            F.struct(
                F.lit(table_names).alias("tables"),
                F.lit(f"{limit.column}_too_long").alias("reason"),
            ),
        )
        for limit, table_names in tables_by_limit.items()
    ]
    rejects_df = _to_quarantine_records(
        source_df.filter(any_of(exceeds_limit.values())),
        F.inline(F.array_compact(F.array(*violations))),
    )
    return rejects_df.withColumn("table_name", F.explode("tables")).drop("tables")


def _to_quarantine_records(df: DataFrame, *label_columns: Column) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name != "load_ts"))
    return df.select(
        F.col("load_ts").alias(LOAD_TIMESTAMP),
        F.to_json(payload).alias("record"),
        *label_columns,
    )
