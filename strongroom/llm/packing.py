"""Pack documents into training sequences with hierarchical best-fit bin packing.

Each partition packs its own pieces and emits the bins that are nearly full. The underfull bins
become the items of the next level, which has fewer partitions, until one partition is left.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.tasks import map_texts
from strongroom.llm.tokenizing import BYTES_PER_CALL, ID_TYPE, DocumentEncoder
from strongroom.operators.lineage import Materialized
from strongroom.shipping import ship_package

ITEMS_PER_PARTITION = 100_000

# A bin id encodes the level, the partition and the bin's index within that partition.
_NUMBER_BITS = 24
_PARTITION_BITS = 32

_PLACEMENT = "item long, bin long, offset long, fill long"


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents that exceed ``capacity``.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` offset in the document,
    ``length`` and ``ids``. A null or empty text produces one piece containing only the end id. Rows
    with a null or duplicate ``doc_id`` are processed normally, and other columns are ignored.
    """
    encoder = DocumentEncoder(documents.sparkSession, tokenizer_path, end_id)
    piece_bytes = capacity * ID_TYPE.itemsize

    def encode_and_split(texts: pa.Array) -> list[list[bytes]]:
        encoded = encoder.encode(texts)
        return [
            [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
            for ids in encoded
        ]

    pieces = map_texts("text", encode_and_split, "array<binary>", BYTES_PER_CALL)
    return documents.select(
        "doc_id", F.posexplode(pieces).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def pack(
    pieces_df: DataFrame,
    capacity: int,
    min_fill_ratio: float = 0.99,
    items_per_partition: int = ITEMS_PER_PARTITION,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Pieces in a sequence are contiguous from offset 0. Every row, including duplicates, is placed
    exactly once, and existing columns with those two names are replaced. Packing operates on row
    ids and lengths only. Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    indexed_pieces = Materialized(
        pieces_df.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("item"), F.struct("*").alias("piece")
        ),
        misfits=F.count_if(~F.zeroifnull("piece.length").between(1, capacity)),
    )
    if indexed_pieces.aggregates["misfits"]:
        raise ValueError(f"every length must lie between 1 and {capacity}")

    items = indexed_pieces.rows.select(
        "item", F.col("piece.length").cast("long").alias("length")
    )
    partitions = max(ceil(indexed_pieces.count / items_per_partition), 1)
    is_first_in_underfull_bin = (F.col("offset") == 0) & (
        F.col("fill") < min_fill_ratio * capacity
    )
    level_dfs = []
    while True:
        level = Materialized(
            _pack_level(items, capacity, len(level_dfs), partitions),
            underfull=F.count_if(is_first_in_underfull_bin),
        )
        level_dfs.append(level.rows)
        items = (
            level.rows.filter(is_first_in_underfull_bin)
            .select("bin", "fill")
            .toDF("item", "length")
        )
        next_partitions = ceil(level.aggregates["underfull"] / items_per_partition)
        # Bins that no longer merge stop the partition count from shrinking, so emit them as is.
        if not 0 < next_partitions < partitions or (
            len(level_dfs) > 1 and next_partitions > 0.9 * partitions
        ):
            break
        partitions = next_partitions
    placed_df = indexed_pieces.rows.join(_resolve_placements(level_dfs), "item")
    return placed_df.select("piece.*", F.col("bin").alias("sequence_id"), "offset")


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and its pieces' start ``offsets``.

    A sequence has at most ``capacity`` ids, which bounds the size of each group.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences_df = placed_df.groupBy("sequence_id").agg(sorted_pieces)
    return sequences_df.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def pack_best_fit(lengths: list[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the bin index and offset of each item, placing it in the fullest bin where it fits."""
    bins_by_free_space = defaultdict(list)
    bin_count = 0
    free_space_mask = 0  # Bit r is set while some bin has exactly r free slots.
    for length in lengths:
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_index = bin_count
            bin_count = bin_count + 1
        bins_by_free_space[free_space - length].append(bin_index)
        free_space_mask |= 1 << (free_space - length)
        yield bin_index, capacity - free_space


def _pack_level(
    items: DataFrame, capacity: int, level: int, partitions: int
) -> DataFrame:
    def pack_partition(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = table["length"].to_pylist()
        bin_indices, offsets = np.array(
            list(pack_best_fit(lengths, capacity)), np.int64
        ).T
        bin_ids = (
            (level << _PARTITION_BITS | key[0].as_py()) << _NUMBER_BITS
        ) + bin_indices
        fills = np.bincount(bin_indices, lengths).astype(np.int64)[bin_indices]
        return pa.table(
            {"item": table["item"], "bin": bin_ids, "offset": offsets, "fill": fills}
        )

    ship_package(items.sparkSession)
    # Level 0 is hash-partitioned evenly. At higher levels, a partition's bins all go to one parent.
    partition_key_fn = (
        partial(F.shiftright, numBits=_NUMBER_BITS) if level else F.xxhash64
    )
    partitioned_df = items.withColumn(
        "partition", F.pmod(partition_key_fn("item"), F.lit(partitions))
    )
    return partitioned_df.groupBy("partition").applyInArrow(pack_partition, _PLACEMENT)


def _resolve_placements(level_dfs: list[DataFrame]) -> DataFrame:
    """Resolve final bins and offsets from the root level down, so only the last join is large."""
    placements_df = level_dfs[-1].drop("fill")
    for level_df in reversed(level_dfs[:-1]):
        placements_df = level_df.join(
            placements_df.toDF("bin", "outer_bin", "outer_offset"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.zeroifnull("outer_offset") + F.col("offset")).alias("offset"),
        )
    return placements_df
