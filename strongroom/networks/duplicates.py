"""Entity resolution: find likely duplicate business keys as candidates for same-as links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import UNKNOWN, blank_to_null, name_key
from strongroom.history.runs import get_latest_states
from strongroom.operators.graphs import connected_components
from strongroom.operators.lineage import materialize
from strongroom.operators.relations import skew_safe_join
from strongroom.operators.spelling import find_pairs_one_edit_apart


def find_duplicate_characters(snapshots: DataFrame) -> DataFrame:
    """Find ids whose latest rows match on name, species and origin. The smallest is the master.

    Characters without a name are excluded from matching.
    """
    match_columns = ["name", "species", "origin_name"]
    named_characters = materialize(
        get_latest_states(snapshots, *match_columns)
        .select(
            "character_id",
            *(name_key(column).alias(column) for column in match_columns),
        )
        .filter(F.col("name") != UNKNOWN)
    )
    duplicate_groups = (
        named_characters.groupBy(*match_columns)
        .agg(F.min("character_id").alias("master_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return skew_safe_join(named_characters, duplicate_groups, match_columns).drop(
        *match_columns
    )


def find_similar_location_keys(snapshots: DataFrame) -> DataFrame:
    """Find pairs of location keys that are one edit apart, with each key's mention count."""
    records = snapshots.select("record_seq", "origin_name", "location_name").distinct()
    location_keys = F.array(name_key("origin_name"), name_key("location_name"))
    mention_counts = (
        records.select(F.explode(location_keys).alias("key"))
        .filter(F.col("key") != UNKNOWN)
        .groupBy("key")
        .agg(F.count("*").alias("mentions"))
    )
    return find_pairs_one_edit_apart(materialize(mention_counts), "key")


def group_duplicate_locations(snapshots: DataFrame) -> DataFrame:
    """Group location keys linked transitively by shared URLs. The smallest key is the master."""
    location_structs = [
        F.struct(
            name_key(f"{role}_name").alias("node"),
            blank_to_null(f"{role}_url").alias("url"),
        )
        for role in ("origin", "location")
    ]
    mentions = materialize(
        snapshots.select(F.inline(F.array(*location_structs)))
        .filter(F.col("node") != UNKNOWN)
        .distinct()
    )
    # Linking each key to its URL's smallest key gives the same components as linking all pairs.
    mentions_with_url = mentions.filter(F.isnotnull("url"))
    min_key_per_url = mentions_with_url.groupBy("url").agg(
        F.min("node").alias("target")
    )
    edges = skew_safe_join(
        mentions_with_url, min_key_per_url, ["url"]
    ).withColumnRenamed("node", "source")
    components = connected_components(mentions.select("node").distinct(), edges)
    return components.toDF("location_key", "master_key", "group_size")
