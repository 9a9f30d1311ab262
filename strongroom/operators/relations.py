"""Join, union and row count helpers shared across jobs."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import pack_key
from strongroom.sources.parquet import ParquetWriteResult
from strongroom.sources.warehouse import Table

# Broadcasting a million hash keys takes about 100 MB.
MAX_BROADCAST_KEYS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union named DataFrames, prepending a ``label`` column with each row's source name."""
    return union_all(
        rows.select(F.lit(name).alias(label), "*") for name, rows in dfs.items()
    )


def row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for each named DataFrame, including empty ones."""
    return union_with_label(
        {name: rows.agg(F.count("*").alias("row_count")) for name, rows in dfs.items()}
    )


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and the next step does not rely on the join's partitioning. An aggregation on the same
    key, before or after the join, prevents that. Null-safe equality changes the join key, so
    neither side reuses a partitioning and the hot key can be split. Null keys match each other.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def with_group_share(
    rows: DataFrame, measure_col: str, group_by: Sequence[str], name: str
) -> DataFrame:
    """Add each row's share of its group's total, without shuffling a whole group to one task."""
    totals = rows.groupBy(*group_by).agg(F.sum(measure_col).alias("_total"))
    shares = skew_safe_join(rows, totals, group_by).withColumn(
        name, F.col(measure_col) / F.col("_total")
    )
    return shares.drop("_total")


def broadcast_if_small(keys: ParquetWriteResult) -> DataFrame:
    """Return the rows, with a broadcast hint if their count allows it. Assumes narrow rows."""
    return F.broadcast(keys.rows) if keys.count <= MAX_BROADCAST_KEYS else keys.rows


def should_broadcast_batch(max_rows: int | None, stored_row_count: int) -> bool:
    """Return whether the batch is known to be small enough to broadcast and the table is not."""
    return max_rows is not None and max_rows <= MAX_BROADCAST_KEYS < stored_row_count


def unseen(
    rows: DataFrame,
    table: Table,
    keys: Sequence[str] | Mapping[str, Column],
    max_rows: int | None = None,
    pending: ParquetWriteResult | None = None,
) -> DataFrame:
    """Return rows whose keys are in neither ``table`` nor its ``pending`` write, reading only keys.

    An anti-join cannot broadcast its left side, so even a tiny batch would shuffle a large table.
    If ``max_rows`` shows that the batch is small, its keys are broadcast to filter the table scan.

    MD5 hash keys may be passed as a mapping of name to expression. ``rows`` then need not contain
    them and is shuffled without them, and the stored keys are packed to half size for the shuffle.
    """
    hash_exprs = dict(keys) if isinstance(keys, Mapping) else {}
    batch_keys = rows.withColumns(hash_exprs).select(*keys)
    pending_count = pending.count if pending else 0
    existing_key_dfs = [table.read(batch_keys.schema)] if table.exists() else []
    if pending_count:
        existing_key_dfs.append(pending.rows.select(*keys))
    if not existing_key_dfs:
        return rows
    existing_keys = union_all(existing_key_dfs)
    if should_broadcast_batch(max_rows, table.row_count() + pending_count):
        existing_keys = existing_keys.join(
            F.broadcast(batch_keys), list(keys), "left_semi"
        )
    if not hash_exprs:
        return rows.join(existing_keys, list(keys), "left_anti").select(*rows.columns)
    packed_keys = existing_keys.select(
        *(pack_key(key).alias(f"_stored_{key}") for key in hash_exprs)
    )
    join_conditions = [
        F.unhex(expr) == F.col(f"_stored_{key}") for key, expr in hash_exprs.items()
    ]
    return rows.join(packed_keys, join_conditions, "left_anti")
