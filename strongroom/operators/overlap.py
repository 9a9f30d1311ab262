"""Exact top-k set overlap search: find the partners that share the most groups with each member.

A self-join on group would be quadratic in the group size. Four steps avoid that while keeping the
result exact:

1. Deduplicate members by *signature*, a hash of their set of groups. Ties go to the smaller id, so
   only the first few members per signature can be anyone's partner. The rest reuse the partners of
   the last retained member.
2. Separate each member's *large groups* (the ``crowds`` column). Only its other groups, whose size
   is bounded, are self-joined. This finds every partner that shares more than just large groups.
3. Index each member that has few large groups under every subset of them, and keep only the first
   few members per subset. A top partner that shares only large groups must be among the first
   members of the subset the two have in common, or all of those members would outrank it.
4. A *heavy* member (``is_busy``) has too many large groups to enumerate their subsets, so its
   overlaps are computed by blocked matrix multiplication. Prefix filtering prunes the search: a
   member whose k-th best partner so far shares t groups skips its t - 1 largest groups, since any
   partner that shares at least t must also be in one of the others.

As in any exact search, comparisons are still quadratic in the number of members that have many very
large groups and distinct signatures. However, those pairs are not expanded into rows, and no task
receives more than one block.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.operators.lineage import Materialized, materialize
from strongroom.operators.ranking import top_n_per_key
from strongroom.operators.relations import skew_safe_join, union_all
from strongroom.shipping import ship_package

LARGEST_PAIRED_GROUP = 256
MEMBERS_PER_BLOCK = 1024

# Indexing a member under one subset costs about as much as this many comparisons in a block.
_COMPARISONS_PER_SUBSET = 256
_ALWAYS_LISTED_CROWDS = 6
_GROUPS_PER_PRODUCT = 4096


def find_top_partners(
    memberships: DataFrame, k: int = 3, crowds: int = 20
) -> DataFrame:
    """Return each ``member``'s top ``k`` partners: ``position``, ``partner`` and ``shared`` count.

    ``memberships`` must be a materialized table of distinct (``member``, ``group``) rows. Ties go
    to the smaller partner id. A member with more than ``crowds`` large groups is always heavy.
    """
    # A member can appear among its own candidates, so keep one more than ``k``.
    candidate_limit = k + 1
    signatures = _compute_membership_signatures(memberships)
    retained_members = materialize(
        top_n_per_key(signatures, ["signature"], ["member"], candidate_limit, "twin_no")
    )
    retained_memberships = _assign_group_ids(
        memberships.join(retained_members, "member", "left_semi")
    )
    members = Materialized(
        _select_large_groups(retained_memberships, crowds, candidate_limit),
        any_busy=F.bool_or("is_busy"),
    )

    def select_top_pairs(*candidates: DataFrame) -> DataFrame:
        pairs = union_all(candidates).groupBy("member", "partner")
        scored_pairs = pairs.agg(F.max("shared").alias("shared"))
        return top_n_per_key(scored_pairs, ["member"], [F.desc("shared"), "partner"], k)

    subset_pairs = _find_pairs_via_large_groups(
        members.rows.filter(~F.col("is_busy")), candidate_limit
    )
    top_pairs = select_top_pairs(
        subset_pairs, _find_pairs_via_other_groups(retained_memberships, members.rows)
    )
    if members.aggregates["any_busy"]:
        # Search each member's smallest large group first, as its matches prune most of the rest.
        for group_filter in (F.col("rank") == 0, F.col("rank") > 0):
            top_pairs = materialize(top_pairs)
            thresholds = top_pairs.filter(F.col("position") == k).select(
                "member", "shared"
            )
            top_pairs = select_top_pairs(
                top_pairs,
                _find_pairs_via_blocks(members.rows, thresholds, group_filter, k),
            )

    last_retained = retained_members.filter(F.col("twin_no") == candidate_limit).select(
        "signature", F.col("member").alias("last_kept")
    )
    representatives = signatures.join(last_retained, "signature", "left").select(
        "member", F.least("member", "last_kept").alias("stand_in")
    )
    partners = skew_safe_join(
        representatives, top_pairs.withColumnRenamed("member", "stand_in"), ["stand_in"]
    )
    return partners.select("member", "position", "partner", "shared")


def _compute_membership_signatures(memberships: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each member's set of groups without collecting the set."""
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(part), "group")).alias(part)
        for part in ("high", "low")
    ]
    return materialize(
        memberships.groupBy("member").agg(F.struct(*hash_parts).alias("signature"))
    )


def _assign_group_ids(memberships: DataFrame) -> DataFrame:
    """Add each group's ``size`` and replace its name with a numeric id, which is cheaper to copy."""
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    # The generated ids are non-deterministic, so materialize them before use.
    group_ids = materialize(
        group_sizes.withColumn("number", F.monotonically_increasing_id())
    )
    memberships_with_ids = memberships.join(group_ids, "group")
    return materialize(
        memberships_with_ids.select("member", F.col("number").alias("group"), "size")
    )


def _select_large_groups(
    memberships: DataFrame, max_large_groups: int, candidate_limit: int
) -> DataFrame:
    """Select each member's large groups, smallest first. The choice affects only performance."""
    size = F.col("size")
    candidate = F.when(
        size > min(2 * candidate_limit, LARGEST_PAIRED_GROUP), F.struct("size", "group")
    )
    largest_first = F.sort_array(F.collect_list(candidate), asc=False)

    def is_large_group(group: Column, index: Column) -> Column:
        """Check whether doubling the member's subsets is cheaper than self-joining this group."""
        return group["size"] > F.least(
            candidate_limit * F.pow(2, index + 1), F.lit(LARGEST_PAIRED_GROUP)
        )

    large_groups = memberships.groupBy("member").agg(
        F.reverse(F.filter(largest_first, is_large_group)["group"]).alias("crowds"),
        F.log2(F.sum(size) / _COMPARISONS_PER_SUBSET).alias("affordable"),
    )
    max_indexed_groups = F.least(
        F.greatest("affordable", F.lit(_ALWAYS_LISTED_CROWDS)), F.lit(max_large_groups)
    )
    return large_groups.select(
        "member", "crowds", (F.size("crowds") > max_indexed_groups).alias("is_busy")
    )


def _find_pairs_via_large_groups(members: DataFrame, candidate_limit: int) -> DataFrame:
    masks = F.sequence(F.lit(1), F.pow(2, F.size("crowds")).cast("int") - 1)
    subset = F.filter("crowds", lambda _, index: F.getbit("mask", index) == 1)
    subset_index = (
        members.filter(F.size("crowds") > 0)
        .withColumn("mask", F.explode(masks))
        .select("member", subset.alias("subset"))
    )
    candidates = top_n_per_key(
        subset_index, ["subset"], ["member"], candidate_limit
    ).select("subset", F.col("member").alias("partner"))
    return (
        skew_safe_join(subset_index, candidates, ["subset"])
        .filter(F.col("member") != F.col("partner"))
        .select("member", "partner", F.size("subset").cast("long").alias("shared"))
    )


def _find_pairs_via_other_groups(
    memberships: DataFrame, members: DataFrame
) -> DataFrame:
    is_large_group = F.array_contains("crowds", F.col("group")).alias("is_crowd")
    bounded_memberships = memberships.filter(
        F.col("size") <= LARGEST_PAIRED_GROUP
    ).join(members, "member")
    member_side = materialize(
        bounded_memberships.select("group", "member", "crowds", is_large_group)
    )
    partner_side = member_side.toDF(
        "group", "partner", "their_crowds", "is_their_crowd"
    )
    # Emit each pair once per group: from the smaller id if the group is large for neither member.
    cooccurrences = (
        member_side.filter(~F.col("is_crowd"))
        .join(partner_side, "group")
        .filter(F.col("is_their_crowd") | (F.col("member") < F.col("partner")))
    )
    large_group_overlap = F.size(F.array_intersect("crowds", "their_crowds"))
    pairs = cooccurrences.groupBy(
        F.least("member", "partner").alias("one"),
        F.greatest("member", "partner").alias("other"),
    ).agg((F.count("*") + F.max(large_group_overlap)).alias("shared"))
    both_directions = F.stack(F.lit(2), "one", "other", "other", "one").alias(
        "member", "partner"
    )
    return pairs.select(both_directions, "shared")


def _find_pairs_via_blocks(
    members: DataFrame, thresholds: DataFrame, group_filter: Column, k: int
) -> DataFrame:
    """In each selected group, compare heavy members with everyone and the rest with heavy ones."""
    memberships = members.select("*", F.posexplode("crowds").alias("rank", "group"))
    can_reach_threshold = F.col("rank") <= F.size("crowds") - F.zeroifnull("shared")
    probes = memberships.join(thresholds, "member", "left").filter(
        group_filter & can_reach_threshold
    )
    probe_types = F.explode(
        F.when(F.col("is_busy"), F.lit([True, False])).otherwise(F.lit([True]))
    )
    grid_keys = ["group", "for_busy"]
    both_sides = materialize(
        union_all(
            [
                probes.withColumns(
                    {"for_busy": F.col("is_busy"), "seeks": F.lit(True)}
                ),
                memberships.select(
                    "*", probe_types.alias("for_busy"), F.lit(False).alias("seeks")
                ),
            ]
        ).select(*grid_keys, "seeks", "member", "crowds")
    )
    grid_rows, grid_columns = (
        F.ceil(F.count_if(side) / MEMBERS_PER_BLOCK)
        for side in (F.col("seeks"), ~F.col("seeks"))
    )
    grids = both_sides.groupBy(*grid_keys).agg(
        grid_rows.alias("rows"), grid_columns.alias("columns")
    )
    replicated_df = skew_safe_join(
        both_sides, grids.filter("rows > 0 AND columns > 0"), grid_keys
    ).selectExpr(
        "*",
        "pmod(xxhash64(member), if(seeks, rows, columns)) AS own",
        "explode(sequence(0, if(seeks, columns, rows) - 1)) AS other",
    )
    block_id = F.expr("if(seeks, own, other) * columns + if(seeks, other, own) AS tile")
    blocks = replicated_df.select(*both_sides.columns, block_id).groupBy(
        *grid_keys, "tile"
    )
    ship_package(members.sparkSession)
    member_type = members.schema["member"].dataType.simpleString()
    schema = f"member {member_type}, partner {member_type}, shared long"
    return blocks.applyInArrow(lambda block: _find_top_pairs_in_block(k, block), schema)


def _find_top_pairs_in_block(k: int, block: pa.Table) -> pa.Table:
    probes = block.filter(block["seeks"])
    candidates = block.filter(pc.invert(block["seeks"])).sort_by("member")
    overlaps = _compute_intersection_sizes(probes["crowds"], candidates["crowds"])
    self_index = (
        pc.index_in(probes["member"], candidates["member"]).fill_null(-1).to_numpy()
    )
    overlaps[self_index >= 0, self_index[self_index >= 0]] = 0
    matches = [np.empty((3, 0), np.int64)]
    for _ in range(min(k, len(candidates))):
        rows = np.arange(len(probes))
        columns = overlaps.argmax(axis=1)
        matches.append(np.array([rows, columns, overlaps[rows, columns]], np.int64))
        overlaps[rows, columns] = 0
    rows, columns, counts = np.hstack(matches)
    pairs = {
        "member": probes["member"].take(rows),
        "partner": candidates["member"].take(columns),
    }
    return pa.table({**pairs, "shared": counts}).filter(counts > 0)


def _compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Return the matrix of intersection sizes between each left list and each right list."""
    common_values = np.intersect1d(pc.list_flatten(left), pc.list_flatten(right))

    def build_incidence_matrix(
        lists: pa.ChunkedArray, values: np.ndarray
    ) -> np.ndarray:
        columns = pc.index_in(pc.list_flatten(lists), pa.array(values))
        matrix = np.zeros((len(lists), len(values)), np.float32)
        matrix[
            pc.list_parent_indices(lists).filter(columns.is_valid()),
            columns.drop_null(),
        ] = 1
        return matrix

    counts = np.zeros((len(left), len(right)))
    for start in range(0, len(common_values), _GROUPS_PER_PRODUCT):
        values = common_values[start : start + _GROUPS_PER_PRODUCT]
        counts += (
            build_incidence_matrix(left, values)
            @ build_incidence_matrix(right, values).T
        )
    return counts
