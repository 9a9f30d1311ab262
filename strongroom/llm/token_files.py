"""Bit-packed binary files of token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian. File layout, in order::

    blocks      fixed-width token ids, least significant bit first; each block is byte-aligned
    block table byte offset and token offset of each block, then a final entry with the end offsets
    documents   doc_id, a not-null flag, and the end token offset of each document
    trailer     bits per id, block count, document count, and magic bytes
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strongroom.llm import shards
from strongroom.llm.tasks import batch_by_size, map_rows, text_or_empty
from strongroom.llm.tokenizing import BYTES_PER_CALL, ID_TYPE, DocumentEncoder

IDS_PER_BLOCK = 1 << 16
MAX_FILE_BYTES = 128 << 20

_MAGIC = b"TOKBITS1"
_TRAILER = struct.Struct("<BQQ8s")
_BLOCK_DTYPE = np.dtype([("offset", "<i8"), ("start", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])

_IDS_PER_READ = 1 << 20
_DOCUMENTS_PER_READ = 1 << 12


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    Each task writes one range partition. It rolls over to a new file at a document boundary soon
    after ``max_file_bytes``, so writer and reader memory does not grow with partition size.

    Null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort first, rows with
    a duplicate ``doc_id`` are all written in text order, and other columns are ignored. Empty input
    produces a manifest with no files.
    """
    encoder = DocumentEncoder(documents.sparkSession, tokenizer_path, end_id)
    partitioned = documents.select(
        F.col("doc_id").cast("long"), "text"
    ).repartitionByRange("doc_id")
    ordered = partitioned.sortWithinPartitions("doc_id", "text").select(
        "doc_id", text_or_empty("text")
    )
    write = partial(_write_range, encoder, max_file_bytes)
    shards.write_shards(
        ordered, folder, ".tokens", write, "position int, part int, n_tokens long"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    # The only single-partition sort is over the manifest, which has one row per file.
    base_offset = F.sum("n_tokens").over(Window.orderBy("position", "part")) - F.col(
        "n_tokens"
    )
    files = shards.repartition_by_shard(
        shards.list_shards(spark, folder).select("path", base_offset)
    )
    return map_rows(
        files, _read_files, "doc_id long, start long, n_tokens long, ids binary"
    )


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into a contiguous bit stream. Each id must be less than 2 ** ``bits``."""
    groups = np.pad(ids, (0, -len(ids) % 8)).astype(np.uint64).reshape(-1, 8)
    packed = np.zeros((len(groups), bits + 8), np.uint8)
    for slot, words, shift in _iter_bit_slots(packed, bits):
        words |= groups[:, slot] << shift
    return packed[:, :bits].tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(content: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` ids from a bit stream."""
    padded = np.frombuffer(content + bytes(-len(content) % bits), np.uint8).reshape(
        -1, bits
    )
    packed = np.zeros((len(padded), bits + 8), np.uint8)
    packed[:, :bits] = padded
    groups = np.empty((len(packed), 8), ID_TYPE)
    for slot, words, shift in _iter_bit_slots(packed, bits):
        groups[:, slot] = (words >> shift) & ((1 << bits) - 1)
    return groups.ravel()[:count]


def _iter_bit_slots(
    packed: np.ndarray, bits: int
) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield the index, 64-bit word view and bit shift of each of the eight id slots in a row.

    Eight ids fill a whole number of bytes, so a slot has the same bit offset in every row.
    """
    for slot in range(8):
        byte, shift = divmod(slot * bits, 8)
        yield slot, packed[:, byte : byte + 8].view("<u8")[:, 0], shift


class TokenFileReader:
    """Random-access reader for an open token file. Reads only metadata and the requested bytes."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = max(file.size() - _TRAILER.size, 0)
        trailer = file.read_at(_TRAILER.size, trailer_offset)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        self.bits, n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        tables_size = (
            n_blocks + 1
        ) * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        tables = file.read_at(tables_size, trailer_offset - tables_size)
        block_table = np.frombuffer(tables, _BLOCK_DTYPE, n_blocks + 1)
        self._offsets = block_table["offset"].copy()
        self._starts = block_table["start"].copy()
        if self._offsets[-1] != trailer_offset - tables_size:
            raise ValueError(
                "the blocks of the token file do not end where its tables begin"
            )
        self._documents = np.frombuffer(
            tables, _DOCUMENT_DTYPE, offset=block_table.nbytes
        )

    def __len__(self) -> int:
        return int(self._starts[-1])

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"the file has {len(self)} ids, so not {start} to {end}")
        chunks = [np.empty(0, ID_TYPE)]
        block = int(np.searchsorted(self._starts, start, "right")) - 1
        while start < end:
            stop = min(end, int(self._starts[block + 1]))
            group, skipped = divmod(start - int(self._starts[block]), 8)
            count = skipped + stop - start
            offset = int(self._offsets[block]) + group * self.bits
            content = self._file.read_at((count * self.bits + 7) // 8, offset)
            chunks.append(unpack_bits(content, self.bits, count)[skipped:])
            start, block = stop, block + 1
        return np.concatenate(chunks)

    def documents(self) -> Iterator[tuple[int | None, int, int]]:
        """Yield each document's ``doc_id`` and its start and end token offsets."""
        start = 0
        for i in range(0, len(self._documents), _DOCUMENTS_PER_READ):
            for doc_id, has_id, end in self._documents[
                i : i + _DOCUMENTS_PER_READ
            ].tolist():
                yield doc_id if has_id else None, start, end
                start = end


def _write_range(
    encoder: DocumentEncoder,
    max_bytes: int,
    new_shard: shards.ShardFactory,
    rows: Iterator[tuple],
) -> Iterator[tuple]:
    bits = encoder.largest_id.bit_length() or 1
    batch_bytes = min(BYTES_PER_CALL, max_bytes)
    batches = batch_by_size(
        rows, lambda row: len(row[1]) + _DOCUMENT_DTYPE.itemsize, batch_bytes
    )
    columns = (zip(*batch) for batch in batches)
    encoded = ((doc_ids, encoder.encode(pa.array(texts))) for doc_ids, texts in columns)
    for part, first_batch in enumerate(encoded):
        name, file = new_shard()
        with file:
            n_tokens = _write_file(file, chain([first_batch], encoded), bits, max_bytes)
        yield name, TaskContext.get().partitionId(), part, n_tokens


def _write_file(
    file: pa.NativeFile,
    batches: Iterator[tuple[tuple, list[bytes]]],
    bits: int,
    max_bytes: int,
) -> int:
    """Write document batches until the file reaches ``max_bytes``, and return its token count."""
    blocks = []
    doc_table = bytearray()
    size = 0
    n_tokens = 0
    for doc_ids, encoded in batches:
        ends = n_tokens + np.cumsum([len(ids) // ID_TYPE.itemsize for ids in encoded])
        entries = [
            (doc_id or 0, doc_id is not None, end) for doc_id, end in zip(doc_ids, ends)
        ]
        doc_table += np.array(entries, _DOCUMENT_DTYPE).tobytes()
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)
        for start in range(0, len(ids), IDS_PER_BLOCK):
            blocks.append((size, n_tokens + start))
            size += file.write(pack_bits(ids[start : start + IDS_PER_BLOCK], bits))
        n_tokens += len(ids)
        if size + len(doc_table) >= max_bytes:
            break
    file.write(np.array([*blocks, (size, n_tokens)], _BLOCK_DTYPE).tobytes())
    file.write(doc_table)
    file.write(
        _TRAILER.pack(
            bits, len(blocks), len(doc_table) // _DOCUMENT_DTYPE.itemsize, _MAGIC
        )
    )
    return n_tokens


def _read_files(files: Iterator[tuple]) -> Iterator[tuple]:
    for path, base_offset in files:
        with shards.open_shard(path) as file:
            reader = TokenFileReader(file)
            for batch in batch_by_size(
                reader.documents(), lambda d: d[2] - d[1], _IDS_PER_READ
            ):
                batch_start = batch[0][1]
                ids = reader.read(batch_start, batch[-1][2])
                for doc_id, start, end in batch:
                    doc_tokens = ids[start - batch_start : end - batch_start]
                    yield doc_id, base_offset + start, len(
                        doc_tokens
                    ), doc_tokens.tobytes()
