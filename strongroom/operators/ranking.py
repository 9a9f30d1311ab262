"""Top-N, ranking and row numbering without sorting a whole table or hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.operators.lineage import materialize
from strongroom.operators.relations import skew_safe_join

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered from 1.

    Spark pushes a limit of up to 1,000 down to each input partition, before the shuffle. A hot
    key therefore shuffles at most ``n`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(position_col, row_number).filter(F.col(position_col) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Return the first row for each key."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def with_count_rank(
    df: DataFrame, count_col: str, output_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a rank by descending ``count_col``. As in SQL ``RANK``, ties share a rank and leave gaps.

    Only the histogram of the counts is sorted. Counts that sum to N have at most sqrt(2N) + 1
    distinct values, which is 1.4 million for a trillion rows, so a global histogram is safe to
    broadcast. With ``partition_by``, Spark chooses the join strategy from runtime statistics.
    """
    histogram = df.groupBy(*partition_by, count_col).agg(F.count("*").alias("_ties"))
    window = Window.partitionBy(*partition_by).orderBy(F.desc(count_col))
    rank = F.sum("_ties").over(window) - F.col("_ties") + 1
    ranks = histogram.select(*partition_by, count_col, rank.alias(output_col))
    return skew_safe_join(
        df, ranks if partition_by else F.broadcast(ranks), [*partition_by, count_col]
    )


def with_row_index(df: DataFrame, order_by: SortOrder, output_col: str) -> DataFrame:
    """Add a zero-based row index in global sort order.

    Rows are numbered within range partitions, then offset by the sizes of the preceding
    partitions. Range boundaries are sampled, so the rows are materialized before being read twice.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_sizes = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    local_row_number = (
        F.row_number()
        .over(Window.partitionBy("_range").orderBy(*order_by))
        .cast("long")
    )
    offset = F.get(F.lit(list(offsets)), "_range")
    return partitioned_df.withColumn(output_col, offset + local_row_number - 1).drop(
        "_range"
    )


def with_previous_value(
    df: DataFrame,
    key: str,
    block: Column,
    order_by: SortOrder,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's previous row, like ``lag``, but split hot keys across tasks.

    A key's rows are ordered by ``block``, then by ``order_by``. Each block is sorted independently,
    and only its first and last rows share a window with those of the key's other blocks.
    """
    # Combining key and block in one struct forces a shuffle even if already partitioned by key.
    block_window = Window.partitionBy("_block").orderBy(*order_by)
    flagged_df = df.withColumn("_block", F.struct(key, block)).withColumns(
        {
            output_col: F.lag(value_col).over(block_window),
            "_opens": F.lag(F.lit(False), 1, True).over(block_window),
            "_closes": F.lead(F.lit(False), 1, True).over(block_window),
        }
    )
    interior_block = F.when(~F.col("_opens") & ~F.col("_closes"), F.col("_block"))
    boundary_window = Window.partitionBy(key, interior_block).orderBy(
        "_block", *order_by
    )
    previous_value = F.when(
        F.col("_opens"), F.lag(value_col).over(boundary_window)
    ).otherwise(F.col(output_col))
    return flagged_df.select(*df.columns, previous_value.alias(output_col))
