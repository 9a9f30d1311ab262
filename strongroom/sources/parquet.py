"""Writing Parquet files to a new folder and collecting metrics in the same pass."""

from collections.abc import Mapping
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Zstandard compresses hex hashes by half, while Spark's default codec does not compress them.
ZSTD_WRITE_OPTIONS = {"compression": "zstd"}

_WRITE_SUCCESS_FILE_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class ParquetWriteResult:
    """Rows written to a dedicated folder, with their ``count`` and observed ``aggregates``."""

    _write_options: Mapping[str, str] = {}

    def __init__(self, rows: DataFrame, folder: str, aggregates: Mapping[str, Column]):
        observation = Observation()
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        observed_df = rows.observe(
            observation, F.count("*").alias("_count"), *agg_exprs
        )
        writer = observed_df.write.options(**self._write_options)
        writer.option(_WRITE_SUCCESS_FILE_CONF, False).parquet(folder)
        self.aggregates: dict[str, Any] = dict(observation.get)
        self.count: int = self.aggregates.pop("_count")
        self.folder = folder
        self._spark = rows.sparkSession
        self._schema = rows.schema

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back from the folder."""
        return self.read_in(self._spark)

    def read_in(self, spark: SparkSession) -> DataFrame:
        """Read the written rows using the given session of the same application."""
        return spark.read.schema(self._schema).parquet(self.folder)
