"""Drill-down reports on staging data that go beyond the persisted marts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.keys import name_key
from strongroom.functions.values import iso_month
from strongroom.marts.definitions import DISTRIBUTION_KEYS, character_distribution
from strongroom.operators.ranking import top_n_per_key


def compute_distribution_subtotals(staging: DataFrame) -> DataFrame:
    """Cube the distribution mart. The ``all_*`` flags distinguish subtotals from null values.

    The cube expands its input eightfold, so it runs on the aggregated mart instead of staging.
    """
    subtotal_flags = {f"all_{key}": F.grouping(key) == 1 for key in DISTRIBUTION_KEYS}
    return (
        character_distribution(staging)
        .cube(*DISTRIBUTION_KEYS)
        .agg(
            *[flag.alias(name) for name, flag in subtotal_flags.items()],
            F.sum("cnt_characters").alias("cnt_characters"),
        )
        .select(*subtotal_flags, *DISTRIBUTION_KEYS, "cnt_characters")
    )


def get_top_species(staging: DataFrame, n: int = 3) -> DataFrame:
    """Return the top ``n`` species by distinct character count at each current location."""
    species_counts = (
        staging.filter(F.isnotnull("id"))
        .groupBy(
            name_key("location_name").alias("location_key"),
            name_key("species").alias("species_key"),
        )
        .agg(F.count_distinct("id").alias("characters"))
    )
    top_species = top_n_per_key(
        species_counts, ["location_key"], [F.desc("characters"), "species_key"], n
    )
    return top_species.select("location_key", "position", "species_key", "characters")


def compute_monthly_growth(staging: DataFrame) -> DataFrame:
    """Count rows created per month, with a running total. Unparseable dates get a null month.

    The window sorts one row per month, and four-digit years limit that to 120,000 rows.
    """
    monthly_counts = staging.groupBy(iso_month("created").alias("created_month")).agg(
        F.count("*").alias("cnt_characters")
    )
    has_month = F.isnotnull("created_month")
    running_total = F.sum("cnt_characters").over(
        Window.partitionBy(has_month).orderBy("created_month")
    )
    return monthly_counts.withColumn("running_total", F.when(has_month, running_total))
