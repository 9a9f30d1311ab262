"""Salted joins for high fan-out keys, where a few input rows produce a very large output.

Adaptive query execution splits partitions by input size, so it cannot detect this kind of skew.
"""

from collections.abc import Sequence
from math import ceil, prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.operators.lineage import Materialized
from strongroom.operators.relations import broadcast_if_small, union_all

ROWS_PER_TASK = 2_000_000


def left_join_with_salting(
    first: DataFrame,
    others: Sequence[DataFrame],
    key: str,
    size_proxies: Sequence[DataFrame],
) -> DataFrame:
    """Left-join ``others`` to ``first``, salting high fan-out keys to spread them across tasks.

    ``size_proxies`` has one cheap-to-scan table per input, with about as many rows per key.

    Skewed keys use a hypercube join with one dimension per table. Each dimension is split into
    salt buckets, and a row is replicated to every cell in its bucket (Afrati and Ullman, 2010).
    """
    count_cols = [f"_side_{index}" for index in range(len(size_proxies))]
    tagged_keys = union_all(
        rows.select(key, F.lit(1).alias(c)) for rows, c in zip(size_proxies, count_cols)
    )
    key_counts = tagged_keys.groupBy(key).agg(
        *(F.greatest(F.count(c), F.lit(1.0)).alias(c) for c in count_cols)
    )
    output_size = prod(map(F.col, count_cols))
    skewed_keys = Materialized(
        key_counts.filter(output_size > ROWS_PER_TASK), volume=F.sum(output_size)
    )
    if not skewed_keys.count:
        return _left_join_all([first, *others], [key])

    salt_specs = broadcast_if_small(skewed_keys).withColumn(
        "_cells", F.lit(1).cast("long")
    )
    for count_col in count_cols:
        num_salts = F.ceil(
            F.least(count_col, output_size / ROWS_PER_TASK / F.col("_cells"))
        )
        salt_spec = F.struct(F.col("_cells").alias("stride"), num_salts.alias("slices"))
        salt_specs = salt_specs.withColumns(
            {f"{count_col}_cut": salt_spec, "_cells": F.col("_cells") * num_salts}
        )
    num_partitions = ceil(skewed_keys.aggregates["volume"] / ROWS_PER_TASK)
    salted_dfs = [
        _replicate_to_salt_cells(
            rows,
            salt_specs.select(key, "_cells", F.col(f"{count_col}_cut").alias("_cut")),
            key,
            num_partitions,
        )
        for rows, count_col in zip([first, *others], count_cols)
    ]
    unskewed_df = first.join(broadcast_if_small(skewed_keys), key, "left_anti")
    skewed_results = _left_join_all(salted_dfs, [key, "_cell"]).drop("_cell")
    return _left_join_all([unskewed_df, *others], [key]).unionByName(skewed_results)


def _replicate_to_salt_cells(
    rows: DataFrame, salt_specs: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Replicate each row to every hypercube cell that matches its salt.

    A cell id is a mixed-radix number with one digit per table. A row's hash fixes its own table's
    digit, and the row is replicated across all values of the other digits.
    """
    own_salt = F.pmod(F.xxhash64(*rows.columns), "_cut.slices").alias("_own")
    other_salts = F.expr("explode(sequence(0, _cells DIV _cut.slices - 1)) AS _others")
    cell_id_sql = "(_others DIV _cut.stride * _cut.slices + _own) * _cut.stride + _others % _cut.stride"
    replicated_df = rows.join(salt_specs, key).select("*", own_salt, other_salts)
    salted_df = replicated_df.select(*rows.columns, F.expr(cell_id_sql).alias("_cell"))
    return salted_df.repartition(num_partitions, key, "_cell")


def _left_join_all(tables: Sequence[DataFrame], keys: list[str]) -> DataFrame:
    joined_df, *others = tables
    for rows in others:
        joined_df = joined_df.join(rows, keys, "left")
    return joined_df
