"""Algorithms on bipartite graphs of members and the groups they belong to.

The input is a materialized DataFrame of distinct (``member``, ``group``) rows. Messages pass from
members to groups and back, so a group of n members costs n rows instead of n squared pairs.
"""

from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.lineage import Materialized, materialize
from strongroom.operators.ranking import top_n_per_key
from strongroom.operators.relations import (
    MAX_BROADCAST_KEYS,
    broadcast_if_small,
    skew_safe_join,
    union_all,
)

# Votes are fixed-point integers, so their sums do not depend on aggregation order.
_FULL_VOTE = 1_000_000
# A group only adopts a label backed by the full votes of at least this fraction of its members.
_MIN_SUPPORT = 0.05
# An unconstrained iteration is converging if it has under this fraction of the last one's changes.
_CALMING = 0.9
# If more than this fraction of groups change, a full recount is cheaper than an incremental update.
_RECOUNT_SHARE = 0.1

_LEVELS_PER_FOLD = 16


def find_nearest_seeds(memberships: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each reachable ``member`` with its nearest ``seed`` and the ``distance`` to it.

    Runs a multi-source breadth-first search with no depth limit; ties go to the smallest seed.
    Small frontiers are broadcast to avoid shuffling the memberships. Once half of the remaining
    members are visited, or many levels accumulate, the levels are compacted into one table and
    their members' rows are pruned from the memberships.
    """
    frontier = Materialized(
        seeds.selectExpr("member", "member AS seed", "0 AS distance")
    )
    remaining_count = memberships.agg(F.approx_count_distinct("member")).first()[0]
    recent_levels, compacted_parts = [frontier], []
    for distance in count(1):
        frontier_memberships = memberships.join(broadcast_if_small(frontier), "member")
        frontier_groups = Materialized(
            frontier_memberships.groupBy("group").agg(_min_seed())
        )
        neighbors = skew_safe_join(
            memberships, broadcast_if_small(frontier_groups), ["group"]
        )
        # A level's neighbors can only be in the previous, same or next level.
        for visited_level in recent_levels[-2:]:
            neighbors = neighbors.join(
                broadcast_if_small(visited_level), "member", "left_anti"
            )
        nearest_seeds = neighbors.groupBy("member").agg(_min_seed())
        frontier = Materialized(nearest_seeds.withColumn("distance", F.lit(distance)))
        frontier_groups.discard()
        if not frontier.count:
            return union_all(part.rows for part in (*compacted_parts, *recent_levels))
        if (
            len(recent_levels) == _LEVELS_PER_FOLD
            or 2 * sum(part.count for part in recent_levels) > remaining_count
        ):
            visited = _merge_parts(recent_levels)
            unvisited = memberships.join(
                broadcast_if_small(visited), "member", "left_anti"
            )
            memberships, remaining_count, recent_levels = (
                materialize(unvisited),
                remaining_count - visited.count,
                [],
            )
            # Size-tiered compaction keeps the number of tables logarithmic.
            while compacted_parts and compacted_parts[-1].count <= visited.count:
                visited = _merge_parts([compacted_parts.pop(), visited])
            compacted_parts.append(visited)
        recent_levels.append(frontier)


def _merge_parts(parts: list[Materialized]) -> Materialized:
    merged = Materialized(union_all(part.rows for part in parts).hint("rebalance"))
    for part in parts:
        part.discard()
    return merged


def _min_seed() -> Column:
    return F.min("seed").alias("seed")


def propagate_labels(memberships: DataFrame, half_weight_size: float = 50) -> DataFrame:
    """Return each ``member`` with the ``label`` of its community.

    Uses label propagation (Raghavan, Albert and Kumara, 2007). Every group starts with a unique
    label and repeatedly adopts the one that most of its members report from their other groups.
    Members then take the top-voted label of their groups. Larger groups are weaker evidence of
    community, so they are down-weighted: a group of ``half_weight_size`` members gets half a vote.

    Runs until no group changes. To prevent oscillation, every other iteration is monotonic: labels
    can only increase in a fixed order. Once the unconstrained iterations stop converging, all
    iterations are monotonic, which guarantees termination.

    Larger graphs need more iterations, but few groups change in most of them. Vote counts are
    therefore retained, and those iterations only recompute the votes of changed groups' members.
    """
    group_lookup = materialize(_assign_group_ids(memberships))
    joined_df = memberships.withColumnRenamed("group", "name").join(
        group_lookup, "name"
    )
    indexed_memberships = materialize(joined_df.select("member", "group"))
    vote_weight = F.ceil(
        _FULL_VOTE * half_weight_size / (half_weight_size + F.col("size"))
    )
    groups = Materialized(
        group_lookup.drop("name").withColumns(
            {"label": F.col("group"), "vote": vote_weight}
        )
    )
    multi_group_members = (
        indexed_memberships.groupBy("member").count().filter(F.col("count") > 1)
    )
    multi_group_edges = materialize(
        skew_safe_join(
            indexed_memberships, multi_group_members, ["member"], "left_semi"
        )
    )
    vote_counts = Materialized(_count_votes(multi_group_edges, groups.rows))

    is_converging, previous_changed_count = True, inf
    for iteration in count():
        has_min_support = F.col("support") >= _MIN_SUPPORT * _FULL_VOTE * F.col("size")
        new_label = F.when(has_min_support, F.col("elected")).otherwise(F.col("label"))
        is_unconstrained = is_converging and iteration % 2
        if not is_unconstrained:
            new_label = F.greatest(new_label, "label")
        updated_groups = groups.rows.join(
            _select_winning_labels(vote_counts.rows, "group"), "group", "left"
        ).select(
            "group",
            "size",
            "vote",
            new_label.alias("label"),
            F.col("label").alias("former"),
        )
        affected_count = F.sum(F.when(_label_changed(), F.col("size")))
        groups = groups.advance(
            updated_groups, changed=F.count_if(_label_changed()), reach=affected_count
        )
        changed_count = groups.aggregates["changed"]
        if not changed_count and (is_unconstrained or not is_converging):
            break
        if is_unconstrained:
            is_converging = changed_count < _CALMING * previous_changed_count
            previous_changed_count = changed_count
        if changed_count > _RECOUNT_SHARE * groups.count:
            vote_counts = vote_counts.advance(
                _count_votes(multi_group_edges, groups.rows)
            )
        elif changed_count:
            vote_counts = _update_vote_counts(vote_counts, multi_group_edges, groups)
    vote_counts.discard()
    member_labels = _select_winning_labels(
        _sum_votes(indexed_memberships.join(groups.rows, "group"), "member"), "member"
    )
    label_names = group_lookup.select(
        F.col("group").alias("elected"), F.col("name").alias("label")
    )
    return member_labels.join(label_names, "elected").select("member", "label")


def _assign_group_ids(memberships: DataFrame) -> DataFrame:
    """Return each group's ``name``, ``size`` and a numeric id that is cheap to shuffle and compare.

    Ids increase in an arbitrary but deterministic order, so ties are broken consistently.
    """
    group_sizes = memberships.groupBy(F.col("group").alias("name")).agg(
        F.count("*").alias("size")
    )
    sorted_df = group_sizes.orderBy(F.xxhash64("name"), "name")
    return sorted_df.withColumn("group", F.monotonically_increasing_id())


def _label_changed() -> Column:
    return F.col("label") != F.col("former")


def _count_votes(multi_group_edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum the ``votes`` that each ``group`` receives for each ``label``."""
    return _sum_votes(
        _reports(multi_group_edges.join(groups, "group"), "member"), "group"
    ).filter("votes > 0")


def _update_vote_counts(
    vote_counts: Materialized, multi_group_edges: DataFrame, groups: Materialized
) -> Materialized:
    """Retract the previous votes of the changed groups' members and add their current votes."""
    can_broadcast = groups.aggregates["reach"] <= MAX_BROADCAST_KEYS
    maybe_broadcast = F.broadcast if can_broadcast else lambda df: df
    changed_edges = multi_group_edges.join(
        maybe_broadcast(groups.rows.filter(_label_changed())), "group", "left_semi"
    )
    affected_edges = skew_safe_join(
        multi_group_edges,
        maybe_broadcast(changed_edges.select("member")),
        ["member"],
        "left_semi",
    )
    affected_labels = Materialized(affected_edges.join(groups.rows, "group"))
    signed_labels = affected_labels.rows.selectExpr(
        "member", "group", "vote", "stack(2, -1, former, 1, label) AS (sign, label)"
    )
    vote_deltas = _reports(signed_labels, "member", "sign")
    vote_dfs = [
        vote_counts.rows.withColumnRenamed("votes", "vote"),
        vote_deltas.selectExpr("group", "label", "sign * vote AS vote"),
    ]
    updated_counts = vote_counts.advance(
        _sum_votes(union_all(vote_dfs), "group").filter("votes > 0")
    )
    affected_labels.discard()
    return updated_counts


def _reports(labelled: DataFrame, *voter: str) -> DataFrame:
    """Return each voter's best label for each of its groups, excluding that group's own vote.

    Counting its own vote would lock a group into its current label. Excluding one vote can only
    promote the second-best label, so the top two labels per voter are enough.
    """
    top_labels = top_n_per_key(
        _sum_votes(labelled, *voter), voter, [F.desc("votes"), F.desc("label")], 2
    )
    pivoted_top_labels = top_labels.groupBy(*voter).agg(
        *(
            F.expr(f"max(if(position = {rank}, {column}, NULL)) AS {column}_{rank}")
            for rank in (1, 2)
            for column in ("votes", "label")
        )
    )
    first_expr, second_expr = (
        f"struct(votes_{rank} - if(label_{rank} = label, vote, 0) AS votes, label_{rank} AS label)"
        for rank in (1, 2)
    )
    return (
        skew_safe_join(labelled, pivoted_top_labels, voter)
        .withColumn("best", F.expr(f"greatest({first_expr}, {second_expr})"))
        .selectExpr(
            *voter, "group", "best.label", f"least(best.votes, {_FULL_VOTE}) AS vote"
        )
    )


def _select_winning_labels(vote_counts: DataFrame, key: str) -> DataFrame:
    winner = F.max(F.struct("votes", "label"))
    return vote_counts.groupBy(key).agg(
        winner.label.alias("elected"), winner.votes.alias("support")
    )


def _sum_votes(votes: DataFrame, *keys: str) -> DataFrame:
    return votes.groupBy(*keys, "label").agg(F.sum("vote").alias("votes"))
