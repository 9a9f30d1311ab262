"""Test helpers for comparing DataFrames with each other and with DuckDB results."""

from collections import Counter
from contextlib import contextmanager
from itertools import takewhile
from pathlib import Path

import duckdb

_DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "string": "VARCHAR",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
    "struct<name:string,url:string>": 'STRUCT("name" VARCHAR, url VARCHAR)',
}


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.10g}") if isinstance(value, float) else value


def to_multiset(rows):
    """Convert a DataFrame or list to a multiset of tuples, with floats to ten significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for every Parquet table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"extra: {extra[:3]}, missing: {missing[:3]}"


def assert_matches_sql(actual_df, sql, data_dir):
    """Assert that the DataFrame's schema and rows match the SQL result over the data directory."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        assert [
            (name, _DUCKDB_TYPES[dtype]) for name, dtype in actual_df.dtypes
        ] == list(zip(expected.columns, map(str, expected.types)))
        assert_same_rows(actual_df, expected.fetchall())


def get_executed_plan(df):
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(spark, job):
    """Run a job and return its shuffle write size in bytes."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job()
    return get_total_shuffle_bytes() - bytes_before


def count_rows_read(spark, job):
    """Run a job and return the number of rows it reads from files."""
    spark_context = spark.sparkContext._jsc.sc()

    def iter_stages_latest_first():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_latest_first()), -1)
    job()
    job_stages = takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages_latest_first()
    )
    return sum(stage.inputRecords() for stage in job_stages)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
