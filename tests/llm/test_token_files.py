"""Test that token IDs match the tokenizers library and round-trip through token files."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from strongroom.llm import queries, shards
from strongroom.llm.token_files import (
    IDS_PER_BLOCK,
    TokenFileReader,
    pack_bits,
    read_token_files,
    unpack_bits,
    write_token_files,
)
from strongroom.llm.tokenizing import CachingTokenizer, resolve_tokenizer_path
from tests.comparing import assert_same_rows, settings
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def stored_form(rows, encode):
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    encoded = [np.array([*encode(text), 2], "<u4") for _, text in sorted_rows]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(sorted_rows, offsets, encoded)
    ]


@pytest.mark.parametrize("max_bytes", [100, 1 << 20])
@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_caching_tokenizer_matches_reference_tokenizer(name, by_word, max_bytes):
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(f"{name}.json"))
    caching_tokenizer = CachingTokenizer(reference_tokenizer.to_str(), max_bytes)
    assert caching_tokenizer.encodes_by_word == by_word
    for seed in range(3):
        texts = [*EDGE_CASE_TEXTS[1:], generate_text(seed, 300), ""]
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            caching_tokenizer.encode(pa.array(["cut off", *texts])[1:]).to_pylist()
            == expected
        )


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_uses_exact_width_and_round_trips(bits):
    for count in (0, 1, 7, 8, 9, 100):
        ids = np.random.default_rng(count).integers(
            1 << bits, size=count, dtype=np.uint32
        )
        packed_int = sum(int(value) << index * bits for index, value in enumerate(ids))
        assert pack_bits(ids, bits) == packed_int.to_bytes(
            (count * bits + 7) // 8, "little"
        )
        assert unpack_bits(pack_bits(ids, bits), bits, count).tolist() == ids.tolist()


def test_edge_case_rows_round_trip_in_order(
    spark, odd_documents, vocabulary, library_ids, tmp_path
):
    output_dir = tmp_path / "odd name é%"
    with settings(spark, NO_COALESCE_CONF):
        write_token_files(odd_documents, str(output_dir), vocabulary, 2)
    assert len(list(output_dir.glob("*.tokens"))) > 1
    assert_same_rows(
        read_token_files(spark, str(output_dir)),
        stored_form(make_edge_case_rows(), library_ids),
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(odd_documents, str(output_dir), vocabulary, 2)


@pytest.mark.parametrize("words", [0, 30])
def test_splits_large_partition_into_bounded_size_files(
    spark, vocabulary, library_ids, tmp_path, words
):
    texts = [generate_text(seed, words) for seed in range(600)]
    write_token_files(
        documents(spark, texts), str(tmp_path), vocabulary, 2, max_file_bytes=4000
    )
    file_sizes = [path.stat().st_size for path in tmp_path.glob("*.tokens")]
    assert len(file_sizes) > 2 and max(file_sizes) < 10_000
    expected = stored_form(enumerate(texts), library_ids)
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)


def test_empty_input_round_trips(spark, no_documents, vocabulary, tmp_path):
    write_token_files(no_documents, str(tmp_path), vocabulary, 2)
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_reader_supports_random_access(spark, vocabulary, library_ids, tmp_path):
    text, eos_id = generate_text(1, 60_000), 100_000
    write_token_files(documents(spark, [text]), str(tmp_path), vocabulary, eos_id)
    [path], ids = tmp_path.glob("*.tokens"), [*library_ids(text), eos_id]
    reader = TokenFileReader(pa.BufferReader(path.read_bytes()))
    assert reader.bits == 17 and path.stat().st_size < len(ids) * 17 / 8 + 200
    for start, end in [
        (0, 0),
        (3, 12),
        (IDS_PER_BLOCK - 5, IDS_PER_BLOCK + 5),
        (11, len(ids)),
    ]:
        assert reader.read(start, end).tolist() == ids[start:end]
    with pytest.raises(IndexError):
        reader.read(0, len(ids) + 1)
    # Deliberately corrupted files must be rejected.
    for content in (b"", path.read_bytes()[:-1], path.read_bytes()[1:]):
        with pytest.raises(ValueError, match="token file"):
            TokenFileReader(pa.BufferReader(content))


def test_list_shards_excludes_files_from_failed_task_attempts(spark, tmp_path):
    def flaky_write(new_shard, rows):
        name, file = new_shard()
        with file:
            file.write(bytes(value for value, in rows))
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        yield name, TaskContext.get().attemptNumber()

    shards.write_shards(
        spark.range(0, 6, 1, 2), str(tmp_path), ".bin", flaky_write, "attempt int"
    )
    listed_shards = shards.list_shards(spark, str(tmp_path)).orderBy("name").collect()
    assert len(list(tmp_path.glob("*.bin"))) == 4
    assert b"".join(
        shards.open_shard(row.path).read() for row in listed_shards
    ) == bytes(range(6))


def test_query_round_trips_sample_documents(spark, sample_dir, library_ids):
    table = parquet.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    expected = stored_form(zip(table["doc_id"], table["text"]), library_ids)
    with settings(spark, NO_COALESCE_CONF):
        result_df = queries.stored_token_ids(spark, sample_dir)
    assert_same_rows(result_df, [(*row[:3], crc32(row[3])) for row in expected])
