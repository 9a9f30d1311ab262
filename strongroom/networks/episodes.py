"""Analyses of the co-appearance graph, in which characters are linked by shared episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.values import split_list
from strongroom.operators.bipartite import find_nearest_seeds, propagate_labels
from strongroom.operators.lineage import materialize
from strongroom.operators.overlap import find_top_partners
from strongroom.operators.ranking import with_count_rank
from strongroom.operators.relations import skew_safe_join, union_all
from strongroom.schemas import DEAD


def appearances(staging: DataFrame) -> DataFrame:
    """Materialize the distinct character (``member``) and episode (``group``) pairs of all rows."""
    exploded_df = staging.filter(F.isnotnull("id")).select(
        F.col("id").alias("member"), F.explode(split_list("episode")).alias("group")
    )
    return materialize(exploded_df.distinct())


def summarize_episode_casts(staging: DataFrame) -> DataFrame:
    """Return each episode's cast size, dead and single-episode character counts, and size rank."""
    appearances_df = appearances(staging)
    dead_characters = staging.filter(F.col("status") == DEAD).select(
        F.col("id").alias("member")
    )
    character_stats = (
        union_all([appearances_df, dead_characters])
        .groupBy("member")
        .agg(
            F.count("group").alias("episodes"),
            F.bool_or(F.isnull("group")).alias("is_dead"),
        )
    )
    episode_stats = materialize(
        skew_safe_join(appearances_df, character_stats, ["member"])
        .groupBy(F.col("group").alias("episode_url"))
        .agg(
            F.count("*").alias("cast_size"),
            F.count_if("is_dead").alias("dead_cnt"),
            F.count_if(F.col("episodes") == 1).alias("only_here_cnt"),
        )
    )
    ranked_df = with_count_rank(episode_stats, "cast_size", "cast_rank")
    return ranked_df.withColumn("cast_rank", F.col("cast_rank").cast("int"))


def get_top_costars(staging: DataFrame, n: int = 3) -> DataFrame:
    """Return each character's top ``n`` costars by number of shared episodes."""
    costars = find_top_partners(appearances(staging), n)
    return costars.toDF("character_id", "position", "costar_id", "shared_episodes")


def compute_distance_to_leads(
    staging: DataFrame, min_lead_episodes: int = 20
) -> DataFrame:
    """Return each character's co-appearance distance to the nearest lead, or null if unreachable.

    A lead is a character who appears in at least ``min_lead_episodes`` episodes.
    """
    appearances_df = appearances(staging)
    leads = (
        appearances_df.groupBy("member")
        .count()
        .filter(F.col("count") >= min_lead_episodes)
    )
    distances = _get_character_members(staging).join(
        find_nearest_seeds(appearances_df, leads), "member", "left"
    )
    return distances.select("member", "distance", "seed").toDF(
        "character_id", "distance", "lead_id"
    )


def detect_costar_communities(staging: DataFrame) -> DataFrame:
    """Detect communities of frequent costars, each identified by its smallest character id.

    A character without episodes forms a singleton community.
    """
    member_labels = materialize(propagate_labels(appearances(staging)))
    communities = member_labels.groupBy("label").agg(
        F.min("member").alias("first"), F.count("*").alias("size")
    )
    return (
        _get_character_members(staging)
        .join(skew_safe_join(member_labels, communities, ["label"]), "member", "left")
        .select(
            F.col("member").alias("character_id"),
            F.coalesce("first", "member").alias("community_id"),
            F.coalesce("size", F.lit(1)).alias("community_size"),
        )
    )


def _get_character_members(staging: DataFrame) -> DataFrame:
    return (
        staging.filter(F.isnotnull("id")).select(F.col("id").alias("member")).distinct()
    )
