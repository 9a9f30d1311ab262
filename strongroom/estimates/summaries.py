"""Approximate aggregations using sketches that are far smaller than the underlying history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.keys import name_key
from strongroom.functions.values import split_list
from strongroom.networks.migration import select_route_keys
from strongroom.operators.sketches import BloomFilter, find_frequent_items
from strongroom.quality.fingerprints import staging_hashdiff
from strongroom.vault.model import HASHDIFF

# 2 ** 13 registers take at most about 8 KB, and have a standard error of about 1.2%.
_HLL_LG_CONFIG_K = 13

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1000


def build_visitor_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a storable HyperLogLog ``sketch`` of character ids per run and location."""
    return (
        snapshots.filter(F.isnotnull("id"))
        .groupBy("load_ts", name_key("location_name").alias("location_key"))
        .agg(F.hll_sketch_agg("id", _HLL_LG_CONFIG_K).alias("sketch"))
    )


def estimate_distinct_visitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct characters per location from any ``build_visitor_sketches`` rows."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.groupBy("location_key").agg(estimate.alias("approx_characters"))


def estimate_episode_quantiles(staging: DataFrame) -> DataFrame:
    """Estimate quantiles of episodes per row for each species, with at most 0.1% rank error."""
    episode_count = F.size(split_list("episode"))
    quantiles = F.percentile_approx(
        episode_count, list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return staging.groupBy(name_key("species").alias("species_key")).agg(
        F.count("*").alias("row_cnt"),
        *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
    )


def find_frequent_routes(
    snapshots: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find (origin, current location) pairs in at least ``1 / inverse_support`` of the rows."""
    return find_frequent_items(select_route_keys(snapshots).drop("id"), inverse_support)


def add_versions_to_filter(bloom_filter: BloomFilter, snapshots: DataFrame) -> None:
    """Populate the Bloom filter with every character version in the snapshots."""
    bloom_filter.build(
        _select_version_keys(snapshots), F.struct("character_id", HASHDIFF)
    )


def flag_seen_versions(bloom_filter: BloomFilter, staging: DataFrame) -> DataFrame:
    """Flag distinct staged versions. Only ``maybe_seen`` versions need a satellite lookup."""
    versions = _select_version_keys(staging).distinct()
    return bloom_filter.probe(
        versions, F.struct("character_id", HASHDIFF), "maybe_seen"
    )


def _select_version_keys(df: DataFrame) -> DataFrame:
    valid_df = df.filter(F.isnotnull("id"))
    return valid_df.select(F.col("id").alias("character_id"), staging_hashdiff())
