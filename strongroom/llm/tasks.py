"""Helpers for applying Python functions to texts in Spark tasks, in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from strongroom.shipping import ship_package

SLICE_BYTES = 4 << 20

# Rows that share a join key are spread across this many salt buckets to mitigate skew.
NUM_SALT_BUCKETS = 1024

_ROWS_PER_READ = 256
_FIELD_OVERHEAD_BYTES = 64


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def deterministic_salt(*key_columns: Column | str) -> Column:
    """Return a hash-based salt in [0, ``NUM_SALT_BUCKETS``) that is stable across task retries."""
    return F.pmod(F.hash(*key_columns), F.lit(NUM_SALT_BUCKETS))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], Sequence],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Compute one value per text. ``func`` receives about ``slice_bytes`` of whole, non-null texts."""
    ship_package(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def map_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _slice_by_bytes(batch, slice_bytes):
                yield pa.array(func(texts), arrow_type)
            _release_memory()

    return map_texts_udf(text_or_empty(text))


def map_each_text(
    text: Column | str, func: Callable[[str], object], result_type: str
) -> Column:
    """Like ``map_texts``, but ``func`` takes a single text."""
    return map_texts(
        text, lambda texts: list(map(func, texts.to_pylist())), result_type
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``func``, which takes Arrow batches and yields tuples."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(func(batches), _estimate_row_bytes, SLICE_BYTES):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Like ``map_batches``, but ``func`` takes an iterator of row tuples."""
    return map_batches(df, lambda batches: func(_iter_tuples(batches)), schema)


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], target_size: int
) -> Iterator[list]:
    """Batch consecutive items, flushing each batch once its total size reaches ``target_size``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        total_size += size_fn(item)
        if total_size >= target_size:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def to_code_points(text: str) -> np.ndarray:
    """Convert a text to a uint32 array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _release_memory() -> None:
    """Release unused memory in the Arrow and system allocators, as neither can reuse the other's."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _slice_by_bytes(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(end_offsets // slice_bytes, prepend=-1))
    return (texts[start:end] for start, end in pairwise([*slice_starts, len(texts)]))


def _iter_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_READ):
            columns = batch.slice(start, _ROWS_PER_READ).columns
            yield from zip(*(column.to_pylist() for column in columns))


def _estimate_row_bytes(row: tuple) -> int:
    return sum(
        len(value) if isinstance(value, (str, bytes)) else getattr(value, "nbytes", 0)
        for value in row
    ) + _FIELD_OVERHEAD_BYTES * len(row)
