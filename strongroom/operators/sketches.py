"""Probabilistic sketches for large tables: a table-backed Bloom filter and frequent items."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.values import all_of
from strongroom.sources.warehouse import Table

# A block has eight 64-bit words, and a key sets one bit in each. At 36 keys per block, which is
# about 14 bits per key, the false positive rate is 0.2%.
_WORD_COLUMNS = [f"word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 36

_MERGE_GROUPS = 256


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter with one table row per block.

    Each key maps to a single block, so the filter is built with an aggregation, probed with a
    join, and never has to fit on one machine.
    """

    table: Table

    def build(self, df: DataFrame, key: Column) -> None:
        """Rebuild the filter from the keys in ``df``, sized for their approximate distinct count."""
        digests = df.select(F.xxhash64(key).alias("_digest"))
        distinct_count = digests.agg(F.approx_count_distinct("_digest")).first()[0]
        num_blocks = max(1, ceil(distinct_count / _KEYS_PER_BLOCK))
        word_aggs = [
            F.bit_or(_bit_mask(word_col)).alias(word_col) for word_col in _WORD_COLUMNS
        ]
        blocks_df = digests.groupBy(F.pmod("_digest", num_blocks).alias("block")).agg(
            *word_aggs
        )
        self.table.replace(
            blocks_df.withColumn("blocks", F.lit(num_blocks).cast("long"))
        )

    def probe(self, df: DataFrame, key: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, which is false only if the key is definitely not in the filter."""
        blocks_df = self.table.read()
        num_blocks = next((row.blocks for row in blocks_df.select("blocks").take(1)), 1)
        all_bits_set = all_of(
            F.col(word_col).bitwiseAND(_bit_mask(word_col)) != 0
            for word_col in _WORD_COLUMNS
        )
        return (
            df.withColumn("_digest", F.xxhash64(key))
            .withColumn("block", F.pmod("_digest", num_blocks))
            .join(blocks_df, "block", "left")
            .select(
                *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias(output_col)
            )
        )


def _bit_mask(word_col: str) -> Column:
    bit_index = F.pmod(F.xxhash64("_digest", F.lit(word_col)), 64).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def find_frequent_items(df: DataFrame, one_in: int) -> DataFrame:
    """Return distinct rows with a frequency of at least 1 / ``one_in``, with ``approx_rows``.

    Rows at or below half that threshold are never returned, and count errors stay under half the
    threshold. The table is scanned once and only sketches are shuffled. They are merged in two
    levels, so no task receives a sketch from every partition.
    """
    # A sketch that tracks n items has an error of at most 2.7 / n of the total row count.
    max_items_tracked = 16 * one_in
    sketch = F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})")
    combined_sketch = F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})")
    top_items = F.call_function(
        "approx_top_k_estimate", combined_sketch, F.lit(2 * one_in)
    )
    sketches = (
        df.select(
            F.to_json(F.struct("*")).alias("item"),
            F.pmod(F.spark_partition_id(), _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("n"))
    )
    # Group by a constant so that an empty table, which has no sketches to combine, yields no row.
    merged_df = sketches.groupBy(F.lit(True)).agg(
        top_items.alias("leading"), F.sum("n").alias("n")
    )
    return (
        merged_df.select("n", F.inline("leading"))
        .filter(F.col("count") >= 0.75 * F.col("n") / one_in)
        .select(
            F.from_json("item", df.schema).alias("item"),
            F.col("count").alias("approx_rows"),
        )
        .select("item.*", "approx_rows")
    )
