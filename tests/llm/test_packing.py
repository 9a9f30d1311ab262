"""Test that packing places each chunk once, without gaps, in a near-minimal number of sequences."""

from collections import defaultdict
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pytest
from pyarrow import parquet

from strongroom.llm import packing, queries
from strongroom.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import make_edge_case_rows
from tests.samples import make_df


def validate_and_get_fill_sizes(placements, capacity):
    fill_sizes = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == fill_sizes[row.sequence_id]
        fill_sizes[row.sequence_id] += row.length
    assert max(fill_sizes.values()) <= capacity
    return list(fill_sizes.values())


def expected_chunks(rows, encode, capacity):
    for doc_id, text in rows:
        ids = np.array([*encode(text), 0], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def make_lengths_df(spark, lengths):
    return make_df(spark, list(zip(lengths)), "length long")


def test_best_fit_selects_fullest_bin_that_fits():
    rng, fill_sizes = Random(1), defaultdict(int)
    sizes = [rng.randint(1, 100) for _ in range(500)]
    for size, (bin_id, offset) in zip(sizes, pack_best_fit(sizes, 100)):
        assert offset == max(
            (fill for fill in fill_sizes.values() if fill + size <= 100), default=0
        )
        assert offset == fill_sizes[bin_id]
        fill_sizes[bin_id] += size


def test_merges_underfilled_bins_across_levels(spark, monkeypatch):
    partition_counts = []
    original_pack_level = packing._pack_level

    def spy_pack_level(items, capacity, level, partitions):
        partition_counts.append(partitions)
        return original_pack_level(items, capacity, level, partitions)

    monkeypatch.setattr(packing, "_pack_level", spy_pack_level)
    placements = pack(
        make_lengths_df(spark, [1, 2, 3] * 100), 1000, items_per_partition=5
    ).collect()
    assert validate_and_get_fill_sizes(placements, 1000) == [
        600
    ] and partition_counts == [60, 12, 3, 1]


def test_packing_is_near_optimal_with_many_partitions(spark):
    rng = Random(2)
    sizes = [min(ceil(rng.lognormvariate(5.5, 1)), 2048) for _ in range(6000)]
    placements = pack(
        make_lengths_df(spark, sizes), 2048, items_per_partition=300
    ).collect()
    assert sorted(row.length for row in placements) == sorted(sizes)
    assert (
        len(validate_and_get_fill_sizes(placements, 2048)) <= 1.01 * sum(sizes) / 2048
    )


def test_unmergeable_bins_are_not_shuffled_to_single_task(spark):
    placements = pack(
        make_lengths_df(spark, [60] * 200), 100, items_per_partition=10
    ).collect()
    assert validate_and_get_fill_sizes(placements, 100) == [60] * 200


@pytest.mark.parametrize("length", [0, 101, None])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 100"):
        pack(make_lengths_df(spark, [5, length]), 100)


def test_edge_case_rows_are_recoverable_from_packed_sequences(
    odd_documents, vocabulary, library_ids
):
    chunks_df = tokenize_and_split(odd_documents, vocabulary, 0, 64)
    packed_df = pack(
        chunks_df.selectExpr("*", "'x' AS offset", "'y' AS item", "'z' AS bin"), 64
    )
    assert_same_rows(
        packed_df.select(*chunks_df.columns),
        expected_chunks(make_edge_case_rows(), library_ids, 64),
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    placements = packed_df.collect()
    assert len(validate_and_get_fill_sizes(placements, 64)) == len(sequences)
    for row in placements:
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        assert row.offset in sequences[row.sequence_id].offsets and row.item == "y"


def test_empty_input_returns_empty_packing_plan(no_documents):
    assert queries.build_packing_plan(no_documents).collect() == []


def test_query_packs_sample_documents(spark, sample_dir, library_ids):
    table = parquet.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    chunks = expected_chunks(zip(table["doc_id"], table["text"]), library_ids, 2048)
    placements = queries.packed_sequences(spark, sample_dir).collect()
    assert_same_rows(
        [row[:5] for row in placements],
        [(*chunk[:4], crc32(chunk[4])) for chunk in chunks],
    )
    fill_sizes = validate_and_get_fill_sizes(placements, 2048)
    assert len(fill_sizes) <= 1.005 * ceil(sum(fill_sizes) / 2048)
