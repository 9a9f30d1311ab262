"""Binary shard files that tasks read and write directly, tracked in a manifest committed by Spark.

Each task attempt writes to unique file names, and only the successful attempt's files are recorded
in the manifest. A lost executor therefore leaves at most orphaned files that are never read, and a
folder without a manifest indicates an incomplete write.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.llm.tasks import map_rows
from strongroom.sources import folders

MANIFEST = "manifest"

ShardFactory = Callable[[], tuple[str, pa.NativeFile]]


def write_shards(
    df: DataFrame,
    folder: str,
    suffix: str,
    write_partition: Callable[[ShardFactory, Iterator[tuple]], Iterable[tuple]],
    metadata_schema: str,
) -> None:
    """Write each partition to shard files and commit the manifest. A folder can be written only once.

    ``write_partition`` receives a function that opens a new shard, and the partition's rows. It
    yields each file's name followed by the columns in ``metadata_schema``.
    """
    shard_factory = partial(
        _create_shard, folders.as_uri(df.sparkSession, folder), suffix
    )
    manifest_df = map_rows(
        df, partial(write_partition, shard_factory), f"name string, {metadata_schema}"
    )
    manifest_df.write.parquet(f"{folder}/{MANIFEST}")


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest and add the full ``path`` of each shard."""
    path = F.concat(F.lit(f"{folders.as_uri(spark, folder)}/"), "name")
    return spark.read.parquet(f"{folder}/{MANIFEST}").withColumn("path", path)


def repartition_by_shard(shards_df: DataFrame) -> DataFrame:
    """Repartition by shard path. The file list is so small that Spark would otherwise use one task."""
    return shards_df.repartitionByRange(max(shards_df.count(), 1), "path")


def open_shard(path: str) -> pa.NativeFile:
    """Open a file by URI or absolute path, for random access."""
    file_system, location = _resolve_filesystem(path)
    return file_system.open_input_file(location)


def _create_shard(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    name = f"shard-{TaskContext.get().partitionId():06d}-{uuid4().hex[:12]}{suffix}"
    file_system, location = _resolve_filesystem(folder)
    file_system.create_dir(location)
    path = f"{location}/{name}"
    return name, file_system.open_output_stream(
        path, compression=None, buffer_size=1 << 20
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
