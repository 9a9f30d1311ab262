"""Test the generic operators against brute-force results on cases missing from the sample data."""

from collections import defaultdict
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strongroom.operators import graphs
from strongroom.networks.queries import costar_communities
from strongroom.operators import bipartite, overlap
from strongroom.operators.bipartite import find_nearest_seeds, propagate_labels
from strongroom.operators.chains import compute_chain_totals, follow_chains
from strongroom.operators.graphs import connected_components, pagerank
from strongroom.operators.lineage import materialize
from strongroom.operators.overlap import find_top_partners
from strongroom.operators.ranking import with_previous_value, with_row_index
from strongroom.operators.slicing import build_period_filters
from strongroom.operators.spelling import find_pairs_one_edit_apart
from tests.comparing import assert_same_rows, settings
from tests.samples import LOAD_TS_BY_DAY, character, make_df, staging

MEMBERSHIP_SCHEMA = "member long, group string"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("max_length", [None, 5])
def test_follow_chains_stops_at_terminal_node_or_cycle(spark, max_length):
    rng = Random(1)
    successors = {node: node + 1 for node in range(128)}
    successors |= {node: 200 + (node - 199) % 32 for node in range(190, 232)}
    successors |= {node: rng.randrange(300, 345) for node in range(300, 340)} | {
        400: 400
    }
    starts = [0, 1, 64, 64, 190, 200, 400, 999, *range(300, 320)]
    expected = []
    for start in set(starts):
        path = [start]
        while successors.get(path[-1], start) not in path:
            path.append(successors[path[-1]])
        expected += [
            (start, node, distance) for distance, node in enumerate(path[:max_length])
        ]

    edges_df = make_df(spark, list(successors.items()), "node int, successor int")
    starts_df = make_df(spark, [(start,) for start in starts], "start int")
    assert_same_rows(follow_chains(starts_df, edges_df, max_length), expected)


def test_connected_components_handles_long_paths_and_stars(spark):
    path = Random(2).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((leaf, 599) for leaf in range(300, 599)),
        (600, 600),
    ]
    actual_df = connected_components(
        spark.range(602).toDF("node"), make_df(spark, edges, "source long, target long")
    )
    expected = [(node, node // 300 * 300, 300) for node in range(600)]
    assert_same_rows(actual_df, [*expected, (600, 600, 1), (601, 601, 1)])


@pytest.mark.parametrize("links_per_slice", [1, graphs.LINKS_PER_SLICE])
def test_pagerank_redistributes_dangling_node_scores(
    spark, monkeypatch, links_per_slice
):
    monkeypatch.setattr(graphs, "LINKS_PER_SLICE", links_per_slice)
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2)]
    scores = dict.fromkeys("abc", 1 / 3)
    for _ in range(3):
        contribs = {
            "a": 0,
            "b": scores["a"] * 0.75,
            "c": scores["a"] * 0.25 + scores["b"],
        }
        scores = {
            node: 0.05 + 0.85 * (contribs[node] + scores["c"] / 3) for node in scores
        }
    actual_df = pagerank(
        make_df(spark, edges, "source string, target string, weight long"), iterations=3
    )
    assert dict(actual_df.collect()) == pytest.approx(scores)


@pytest.mark.parametrize("crowds", [1, 20])
def test_top_partners_are_exact_with_large_groups_and_identical_memberships(
    spark, crowds
):
    rng = Random(3)
    weights = [1 / rank for rank in range(1, 26)]
    groups = {
        member: set(rng.choices(range(25), weights, k=rng.choice([1, 1, 2, 4, 15])))
        for member in rng.sample(range(-50, 500), 200)
    }
    groups |= {member: {0, 1, 2, 3, 20, 21} for member in range(600, 609)} | {700: {99}}
    expected = []
    for member, group_ids in groups.items():
        ranked = sorted(
            (-len(group_ids & groups[other]), other)
            for other in groups
            if other != member
        )
        top_partners = [
            (other, -neg_overlap) for neg_overlap, other in ranked[:3] if neg_overlap
        ]
        expected += [
            (member, position, *pair) for position, pair in enumerate(top_partners, 1)
        ]

    rows = [
        (member, f"g{group}")
        for member, group_ids in groups.items()
        for group in group_ids
    ]
    assert_same_rows(
        find_top_partners(make_df(spark, rows, MEMBERSHIP_SCHEMA), crowds=crowds),
        expected,
    )


def test_top_partners_are_exact_with_dense_memberships(spark, monkeypatch):
    monkeypatch.setattr(overlap, "MEMBERS_PER_BLOCK", 200)
    is_member = (
        np.random.default_rng(1).random((1200, 30))
        < np.linspace(0.1, 0.7, 1200)[:, None]
    )
    overlap_counts = (
        is_member.astype(int) @ is_member.T * (1 - np.eye(len(is_member), dtype=int))
    )
    expected = [
        (member, position, partner, overlap_counts[member, partner])
        for member, top_partners in enumerate(
            np.argsort(-overlap_counts, stable=True)[:, :3].tolist()
        )
        for position, partner in enumerate(top_partners, 1)
        if overlap_counts[member, partner]
    ]
    rows = [(member, f"g{group}") for member, group in np.argwhere(is_member).tolist()]
    assert_same_rows(
        find_top_partners(materialize(make_df(spark, rows, MEMBERSHIP_SCHEMA))),
        expected,
    )


def test_chain_totals_count_each_node_once_on_paths_and_cycles(spark):
    rng = Random(6)
    candidates = {n: [n + 1] * 12 + [None, n, rng.randrange(200)] for n in range(200)}
    successors = {n: rng.choice(options) for n, options in candidates.items()}
    successors |= {n: 200 + (n - 199) % 70 for n in range(200, 270)}
    expected = []
    for start in successors:
        chain = [start]
        while successors[chain[-1]] not in (None, *chain):
            chain.append(successors[chain[-1]])
        expected.append((start, chain[-1], sum(chain)))
    rows = [(node, successor, node) for node, successor in successors.items()]
    edges_df = make_df(spark, rows, "node long, successor long, weight long")
    assert_same_rows(compute_chain_totals(edges_df, ["weight"]), expected)


def test_deep_bfs_compacts_levels_without_losing_rows(spark, monkeypatch):
    monkeypatch.setattr(bipartite, "_LEVELS_PER_FOLD", 2)
    path_rows = [
        (member, f"g{member + offset}") for member in range(12) for offset in (0, 1)
    ]
    actual_df = find_nearest_seeds(
        make_df(spark, path_rows, MEMBERSHIP_SCHEMA),
        make_df(spark, [(0,)], "member long"),
    )
    assert_same_rows(actual_df, [(member, 0, member) for member in range(12)])
    assert len({path.rpartition("/")[0] for path in actual_df.inputFiles()}) <= 5


def test_costar_communities_are_labeled_by_min_character_id(spark, tmp_path):
    rng = Random(7)
    episodes = {
        n: [f"arc{n // 20}-{k}" for k in rng.sample(range(5), 3)] for n in range(60)
    }
    characters = [
        character(n, episode=",".join([*episode_ids, "finale"]))
        for n, episode_ids in episodes.items()
    ]
    characters += [character(99, episode=None), character(None), characters[0]]
    staging(spark, characters).write.parquet(str(tmp_path / "stg_characters.parquet"))
    expected = [*((n, n // 20 * 20, 20) for n in range(60)), (99, 99, 1)]
    assert_same_rows(costar_communities(spark, str(tmp_path)), expected)


def test_nearest_seed_breaks_ties_by_smallest_id(spark):
    path_rows = [
        (member, f"g{member + offset}") for member in range(9) for offset in (0, 1)
    ]
    seeds_df = make_df(spark, [(8,), (0,)], "member long")
    actual_df = find_nearest_seeds(
        make_df(spark, [*path_rows, (20, "island")], MEMBERSHIP_SCHEMA), seeds_df
    )
    assert_same_rows(
        actual_df, [(n, 0 if n <= 4 else 8, min(n, 8 - n)) for n in range(9)]
    )


def test_label_propagation_finds_planted_communities_despite_global_group(spark):
    rng = Random(4)
    rows = [(member, "finale") for member in range(150)]
    for member in range(150):
        rows += [
            (member, f"arc{member // 30}-{part}") for part in rng.sample(range(6), 3)
        ]
    communities = defaultdict(set)
    for member, label in propagate_labels(
        make_df(spark, rows, MEMBERSHIP_SCHEMA)
    ).collect():
        communities[label].add(member)
    assert sorted(map(sorted, communities.values())) == [
        list(range(first, first + 30)) for first in range(0, 150, 30)
    ]


def test_large_group_does_not_merge_otherwise_disjoint_groups(spark):
    rows = [
        (member, group)
        for member in range(3000)
        for group in ("finale", f"g{member // 10}")
    ]
    labels_df = propagate_labels(make_df(spark, rows, MEMBERSHIP_SCHEMA))
    assert_same_rows(
        labels_df, [(member, f"g{member // 10}") for member in range(3000)]
    )


def test_incremental_label_pass_processes_few_rows_and_matches_full_recount(
    spark, monkeypatch
):
    pair_rows = [
        (member, f"pair{member}-{offset}") for member in range(100) for offset in (0, 1)
    ]
    path_rows = [
        (member, f"line{member + offset}")
        for member in range(100, 106)
        for offset in (0, 1)
    ]
    memberships_df = make_df(spark, pair_rows + path_rows, MEMBERSHIP_SCHEMA)
    original_reports = bipartite._reports
    row_counts = []

    def spy_reports(labeled_df, *args):
        row_counts.append(labeled_df.count())
        return original_reports(labeled_df, *args)

    with monkeypatch.context() as patch:
        patch.setattr(bipartite, "_reports", spy_reports)
        incremental_df = propagate_labels(memberships_df)
    assert row_counts[-1] <= len(path_rows)
    monkeypatch.setattr(bipartite, "_RECOUNT_SHARE", 0)
    assert_same_rows(incremental_df, propagate_labels(memberships_df))


def test_finds_single_code_point_edits_at_any_position(spark):
    def is_one_edit(a, b):
        shorter, longer = sorted((a, b), key=len)
        if len(shorter) == len(longer):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    texts = [
        "".join(letters)
        for size in range(4)
        for letters in product("a🛸é", repeat=size)
    ]
    texts += ["x" * 2000 + suffix for suffix in ("", "a", "b", "bc", "cb")]
    expected = [pair for pair in combinations(sorted(texts), 2) if is_one_edit(*pair)]
    assert_same_rows(
        find_pairs_one_edit_apart(make_df(spark, zip(texts), "text string"), "text"),
        expected,
    )


def test_previous_value_matches_lag_across_blocks(spark):
    rng = Random(5)
    rows = [
        (rng.randrange(3), n, rng.choice("ab")) for n in rng.sample(range(400), 150)
    ]
    df = make_df(spark, rows, "key int, n int, value string")
    expected_df = df.withColumn(
        "was", F.lag("value").over(Window.partitionBy("key").orderBy("n"))
    )
    actual_df = with_previous_value(
        df, "key", F.shiftright("n", 4), ["n"], "value", "was"
    )
    assert_same_rows(actual_df, expected_df)


def test_row_index_is_contiguous_across_range_partitions(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).alias("value"))
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            with_row_index(df, ["value"], "index"), [(n, n) for n in range(500)]
        )


@pytest.mark.parametrize("count", [1, 4])
def test_period_filters_cover_each_row_once_in_order(spark, count):
    timestamps = [None, LOAD_TS_BY_DAY[1], *[LOAD_TS_BY_DAY[2]] * 6, LOAD_TS_BY_DAY[3]]
    df = make_df(spark, zip(timestamps), "time timestamp_ntz")
    period_filters = build_period_filters(df, "time", count)
    assert len(period_filters) == count
    assert [
        row.time
        for condition in period_filters
        for row in df.filter(condition).collect()
    ] == timestamps
