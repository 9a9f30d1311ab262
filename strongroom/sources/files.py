"""Readers for directories of saved API pages and extracted records."""

from typing import Literal

import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.schemas import LANDED_PAGE

PageFormat = Literal["json", "parquet", "raw"]


def read_page_files(
    spark: SparkSession, folder: str, file_format: PageFormat
) -> DataFrame:
    """Read a directory of saved pages as ``landing_id``, ``url``, ``fetched_at`` and ``body``.

    'json' (JSON Lines) and 'parquet' files contain those columns for many pages. A 'raw' file
    contains a single page body, and its path is used as the URL. An empty file has a null body.
    A malformed line fails the read, because there is no way to tell which page it belonged to.
    """
    if file_format != "raw":
        return spark.read.load(folder, file_format, LANDED_PAGE, mode="FAILFAST")
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    url = _strip_empty_host("_metadata.file_path")
    pages = files.select(
        url,
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("fetched_at"),
        F.col("value").alias("body"),
    )
    # Spark lists empty files but returns no rows for them. This scan reads only file metadata.
    non_empty_files = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True
    ).select(url)
    paths = pyarrow.table({"path": pyarrow.array(files.inputFiles(), pyarrow.string())})
    all_files = spark.createDataFrame(paths).select(_strip_empty_host("path"))
    pages = pages.unionByName(
        all_files.join(non_empty_files, "url", "left_anti"), allowMissingColumns=True
    )
    return pages.select(F.xxhash64("url").alias("landing_id"), "*")


def read_line_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a directory of JSON Lines files as an unparsed ``line`` and its source ``file``."""
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file")
    )


def _strip_empty_host(path_column: str) -> Column:
    return F.regexp_replace(path_column, r"^(\w+):///", "$1:/").alias("url")
