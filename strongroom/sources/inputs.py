"""Readers for the Parquet input tables used by the named queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strongroom import schemas
from strongroom.session import ALLOW_DUPLICATE_JSON_KEYS_CONF

_INPUT_SCHEMAS = {
    "stg_characters": schemas.STAGING,
    "character_snapshots": schemas.SNAPSHOT,
    "landed_pages": schemas.LANDED_PAGE,
    "api_responses": schemas.API_RESPONSE,
    "crawl_starts": schemas.CRAWL_START,
    "record_lines": schemas.RECORD_LINE,
    "vetted_snapshots": schemas.VALIDATED_SNAPSHOT,
    "numbered_feeds": schemas.NUMBERED_FEED,
    "numbered_responses": schemas.API_RESPONSE,
}

_JSON_TEXT_TABLES = (
    "landed_pages",
    "api_responses",
    "numbered_responses",
    "record_lines",
)


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, applying its declared schema if it has one.

    Named queries are standalone jobs and may run in any session. For tables containing raw JSON,
    this therefore enables ``ALLOW_DUPLICATE_JSON_KEYS_CONF`` unless the session already sets it.
    """
    if (
        table_name in _JSON_TEXT_TABLES
        and spark.conf.get(ALLOW_DUPLICATE_JSON_KEYS_CONF, None) is None
    ):
        spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS_CONF, "true")
    reader = (
        spark.read.schema(_INPUT_SCHEMAS[table_name])
        if table_name in _INPUT_SCHEMAS
        else spark.read
    )
    return reader.parquet(input_path(data_dir, table_name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the parsed records, omitting schema fields that are missing from the files."""
    path = input_path(data_dir, "raw_characters")
    available_columns = spark.read.parquet(path, mergeSchema=True).columns
    fields = [field for field in schemas.RECORD if field.name in available_columns]
    return spark.read.schema(StructType(fields)).parquet(path)


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current flattened snapshot of the source."""
    return read_input(spark, data_dir, "stg_characters")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging history, which has one full snapshot per run."""
    return read_input(spark, data_dir, "character_snapshots")
