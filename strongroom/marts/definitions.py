"""Definitions of the six reporting marts.

Values are not normalized: comparisons are case- and whitespace-sensitive, null is treated as its
own value, and duplicate rows are counted. Counts and ranks are 64-bit because a single group can
exceed two billion rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import UNKNOWN
from strongroom.functions.values import is_distinct_from, is_missing
from strongroom.operators.ranking import with_count_rank
from strongroom.schemas import ALIVE, DEAD

DISTRIBUTION_KEYS = ("status", "species", "gender")

# Maps each survival mart column to the exact status value it counts.
STATUS_COUNTS = {"alive_cnt": ALIVE, "dead_cnt": DEAD, "unknown_cnt": UNKNOWN}


def character_distribution(staging: DataFrame) -> DataFrame:
    """Count rows by status, species and gender."""
    return staging.groupBy(*DISTRIBUTION_KEYS).agg(F.count("*").alias("cnt_characters"))


def location_population(staging: DataFrame) -> DataFrame:
    """Count the characters that have each location as their origin and as their current location.

    Both roles are counted in a single scan. A null origin and a null current location are not
    necessarily the same place, so each role gets its own row with a null ``location_name``.
    """
    unpivoted = staging.select(
        F.posexplode(F.array("origin_name", "location_name")).alias(
            "role", "location_name"
        )
    )
    null_group_key = F.when(F.isnull("location_name"), F.col("role")).alias("nameless")
    return (
        unpivoted.groupBy("location_name", null_group_key)
        .agg(
            F.count_if(F.col("role") == 0).alias("cnt_origin_characters"),
            F.count_if(F.col("role") == 1).alias("cnt_current_characters"),
        )
        .drop("nameless")
    )


def top_locations(population: DataFrame) -> DataFrame:
    """Rank every row of ``location_population`` by its origin count and by its current count.

    The total sums both counts, so a character still at their origin is counted twice.
    """
    by_origin = with_count_rank(population, "cnt_origin_characters", "top_origin_rank")
    ranked = with_count_rank(by_origin, "cnt_current_characters", "top_current_rank")
    total = F.col("cnt_origin_characters") + F.col("cnt_current_characters")
    return ranked.select(
        "location_name",
        total.alias("total_characters"),
        "top_origin_rank",
        "top_current_rank",
    )


def species_survival(staging: DataFrame) -> DataFrame:
    """Count alive, dead and unknown characters per species.

    Other statuses are included only in the total.
    """
    return staging.groupBy("species").agg(
        *[
            F.count_if(F.col("status") == value).alias(name)
            for name, value in STATUS_COUNTS.items()
        ],
        F.count("*").alias("total_cnt"),
    )


def character_migration(staging: DataFrame) -> DataFrame:
    """Return every staging row, flagged if its current location differs from its origin."""
    return staging.select(
        F.col("id").alias("character_id"),
        F.col("name").alias("character_name"),
        F.col("origin_name").alias("origin_location"),
        F.col("location_name").alias("current_location"),
        is_distinct_from("origin_name", "location_name").alias("is_moved"),
    )


def missing_value_counts() -> list[Column]:
    """Return aggregate expressions that count missing values.

    'unknown' is treated as missing for origins and locations, but is a valid ``type``.
    """
    return [
        F.count_if(is_missing("origin_name", "", UNKNOWN)).alias("missing_origin_cnt"),
        F.count_if(is_missing("location_name", "", UNKNOWN)).alias(
            "missing_location_cnt"
        ),
        F.count_if(is_missing("type", "")).alias("missing_type_cnt"),
    ]


def data_quality(staging: DataFrame) -> DataFrame:
    """Return a single row with counts of missing origins, current locations and types."""
    return staging.agg(*missing_value_counts())


def with_int_counts(mart: DataFrame) -> DataFrame:
    """Cast a mart's ``bigint`` counts and ranks to ``int`` for reports that declare that type."""
    bigint_cols = [name for name, dtype in mart.dtypes if dtype == "bigint"]
    return mart.withColumns({name: F.col(name).cast("int") for name in bigint_cols})
