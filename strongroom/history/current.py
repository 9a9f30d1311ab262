"""Current-state table with the latest row per character, tolerant of out-of-order input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.lineage import Materialized
from strongroom.schemas import STAGING
from strongroom.sources.keyed import KeyedTable
from strongroom.sources.warehouse import MART_LAYER, Warehouse


def get_current_table(warehouse: Warehouse) -> KeyedTable:
    """Return the current-state table, keyed by character id."""
    return KeyedTable(warehouse.table(MART_LAYER, "current_characters"), ("id",))


def upsert_current(target: KeyedTable, batch_df: DataFrame) -> None:
    """Upsert a batch of snapshot rows into the current-state table.

    The whole row with the greatest ``(load_ts, record_seq)`` is kept, so a late-arriving row never
    overwrites a newer one and the merge is idempotent. A late row can still move ``first_load_ts``
    earlier. Only changed ids are written, and a failed merge leaves the table unchanged.
    """
    value_cols = [
        *(name for name in STAGING.names if name != "id"),
        "load_ts",
        "record_seq",
    ]
    incoming = Materialized(
        batch_df.filter(F.isnotnull("id"))
        .groupBy("id")
        .agg(
            F.max_by(F.struct(*value_cols), F.struct("load_ts", "record_seq")).alias(
                "new"
            ),
            F.min("load_ts").alias("earliest"),
        )
    )
    if target.table.exists():
        existing_df = target.read(only=incoming.rows.select("id"))
        is_stale = F.struct("new.load_ts", "new.record_seq") <= F.struct(
            "load_ts", "record_seq"
        )
        is_unchanged = is_stale & (F.col("earliest") >= F.col("first_load_ts"))
        changed_df = incoming.rows.join(existing_df, "id", "left").filter(
            ~is_unchanged.eqNullSafe(True)
        )
        latest_record = F.when(is_stale, F.struct(*value_cols)).otherwise(F.col("new"))
        first_load_ts = F.least("earliest", "first_load_ts")
        upserts_df = changed_df.withColumns(
            {"new": latest_record, "earliest": first_load_ts}
        )
    else:
        upserts_df = incoming.rows
    target.upsert(
        upserts_df.select("id", "new.*", F.col("earliest").alias("first_load_ts"))
    )
    incoming.discard()
