"""Data profiling for staged data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import name_key
from strongroom.history.runs import is_late
from strongroom.marts.definitions import missing_value_counts
from strongroom.operators.relations import skew_safe_join, union_all
from strongroom.vault.catalog import LOCATION, SPECIES


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null, blank and distinct counts, max length and most frequent value.

    Values are cast to strings. A single scan computes the value counts for every column, and all
    metrics are derived from those counts.
    """
    string_df = df.select(*[F.col(name).cast("string") for name in df.columns])
    value_counts = (
        string_df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    column_placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    frequency = F.col("n")
    is_not_null = F.isnotnull("value")
    return (
        union_all([value_counts, column_placeholders])
        .groupBy("column_name")
        .agg(
            F.sum(F.when(~is_not_null, F.zeroifnull(frequency)).otherwise(0)).alias(
                "null_cnt"
            ),
            F.sum(F.when(F.trim("value") == "", frequency).otherwise(0)).alias(
                "blank_cnt"
            ),
            F.count("value").alias("distinct_cnt"),
            F.max(F.length("value")).alias("max_length"),
            F.min(F.when(is_not_null, F.struct(-frequency, "value")))["value"].alias(
                "top_value"
            ),
            F.max(F.when(is_not_null, frequency).otherwise(0)).alias("top_cnt"),
        )
    )


def find_spelling_variants(staging: DataFrame) -> DataFrame:
    """Find raw spellings that a hub merges into one business key but the marts count separately."""
    spelling_structs = [
        F.struct(F.lit(hub.entity).alias("entity"), F.col(column).alias("spelling"))
        for hub in (LOCATION, SPECIES)
        for column in hub.feeds["characters"]
    ]
    spelling_counts = (
        staging.select(F.inline(F.array(*spelling_structs)))
        .groupBy("entity", "spelling")
        .agg(F.count("*").alias("mentions"))
        .withColumn("business_key", name_key("spelling"))
    )
    join_keys = ["entity", "business_key"]
    keys_with_variants = (
        spelling_counts.groupBy(*join_keys)
        .agg(F.count("*").alias("variants"), F.max("mentions").alias("most"))
        .filter(F.col("variants") > 1)
    )
    return skew_safe_join(spelling_counts, keys_with_variants, join_keys).select(
        *join_keys,
        "spelling",
        "mentions",
        (F.col("mentions") == F.col("most")).alias("is_commonest"),
    )


def compute_run_quality_metrics(snapshots: DataFrame) -> DataFrame:
    """Count rows, missing values, null ids, duplicate ids and late-arriving rows per run."""
    return snapshots.groupBy("load_ts").agg(
        F.count("*").alias("row_cnt"),
        *missing_value_counts(),
        F.count_if(F.isnull("id")).alias("null_id_cnt"),
        (F.count("id") - F.count_distinct("id")).alias("surplus_id_cnt"),
        F.count_if(is_late()).alias("late_cnt"),
    )
