"""Test sketches against exact counts and evaluate models on held-out characters."""

from collections import Counter, defaultdict
from math import ceil
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from strongroom.estimates import models, queries
from strongroom.functions.sql import DETAILS_TEXT, LATEST_CTE, key, pieces
from strongroom.operators.sketches import BloomFilter, find_frequent_items
from strongroom.sources.inputs import read_snapshots
from tests.comparing import assert_same_rows, connect_duckdb
from tests.samples import character, snapshots


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def exactly(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = dict(queries.approx_characters_per_location(spark, data_dir).collect())
    exact_counts = exactly(
        data_dir,
        f"""SELECT {key("location_name")}, count(DISTINCT id) FROM character_snapshots
            WHERE id IS NOT NULL GROUP BY ALL""",
    )
    assert len(estimates) == len(exact_counts)
    assert all(
        abs(estimates[location] - count) <= 2 + 0.05 * count
        for location, count in exact_counts
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"SELECT {key('species')}, list(len({pieces('episode')})) FROM stg_characters GROUP BY 1"
    episode_counts = dict(exactly(data_dir, sql))
    estimates_df = queries.approx_episode_count_quantiles(spark, data_dir)
    for species, size, *quantiles in estimates_df.collect():
        values = np.array(episode_counts.pop(species))
        assert size == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.005) * size + 1
            assert (values <= estimate).sum() >= (probability - 0.005) * size - 1
    assert not episode_counts


def assert_frequent_items(estimates, exact_counts):
    max_error = sum(exact_counts.values()) / 2000
    assert {
        item for item, count in exact_counts.items() if count >= 2 * max_error
    } <= set(estimates)
    assert all(
        exact_counts[item] >= max_error >= abs(count - exact_counts[item])
        for item, count in estimates.items()
    )


def test_finds_all_frequent_routes(spark, data_dir):
    sql = (
        f"SELECT {key('origin_name')}, {key('location_name')} FROM character_snapshots"
    )
    estimates = {
        row[:2]: row[2]
        for row in queries.approx_frequent_routes(spark, data_dir).collect()
    }
    assert_frequent_items(estimates, Counter(exactly(data_dir, sql)))


def test_finds_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    n = F.col("id")
    item = F.when(n % 5 == 0, -F.floor(F.sqrt(n / 4))).otherwise(n).alias("item")
    df = spark.range(0, 400_000, numPartitions=7).select(item)
    exact_counts = Counter(df.toArrow()["item"].to_pylist())
    estimates = dict(find_frequent_items(df, one_in=1000).collect())
    assert len(estimates) > 50
    assert_frequent_items(estimates, exact_counts)


def test_version_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    versions_sql = f"SELECT id, md5({DETAILS_TEXT}) FROM {{}} WHERE id IS NOT NULL"
    seen = set(exactly(data_dir, versions_sql.format("character_snapshots")))
    staged = set(exactly(data_dir, versions_sql.format("stg_characters")))
    rows = queries.approx_seen_version_filter(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], staged)
    positives = {row[:2] for row in rows if row.maybe_seen}
    assert staged & seen <= positives
    assert len(positives - seen) <= ceil(0.01 * len(staged - seen))


def test_empty_bloom_filter_matches_nothing(spark, warehouse):
    bloom_filter = BloomFilter(warehouse.table("dv", "seen"))
    bloom_filter.build(spark.range(0), F.col("id"))
    assert_same_rows(
        bloom_filter.probe(spark.range(1), F.col("id"), "maybe"), [(0, False)]
    )


def split_by_holdout(data_dir, feature_expr, label_expr):
    """Return training (feature, label) pairs, held-out pairs keyed by id, and unlabelled ids."""
    rows = exactly(
        data_dir,
        f"WITH {LATEST_CTE} SELECT id, {feature_expr}, {label_expr} FROM latest",
    )
    labelled = {
        id: (feature, label) for id, feature, label in rows if label is not None
    }
    training = [pair for id, pair in labelled.items() if id % 5]
    held_out = {id: pair for id, pair in labelled.items() if id % 5 == 0}
    return training, held_out, [id for id, _, label in rows if label is None]


def fit_baseline(training, aggregate):
    """Aggregate labels per feature value, falling back to the global aggregate for unseen values."""
    labels_by_feature = defaultdict(list)
    for feature, label in training:
        labels_by_feature[feature].append(label)
    fallback = aggregate([label for _, label in training])
    return defaultdict(
        lambda: fallback,
        {feature: aggregate(labels) for feature, labels in labels_by_feature.items()},
    )


def extract_predictions(result_df, held_out, unlabelled):
    rows = result_df.collect()
    expected = [(id, True) for id in held_out] + [(id, False) for id in unlabelled]
    assert_same_rows([row[:2] for row in rows], expected)
    return {row[0]: row[2] for row in rows}


def test_death_probabilities_are_no_worse_than_species_baseline(spark, data_dir):
    label_expr = "CASE status WHEN 'Dead' THEN 1 WHEN 'Alive' THEN 0 END"
    training, held_out, unlabelled = split_by_holdout(data_dir, "species", label_expr)
    predicted = extract_predictions(
        queries.predict_character_status(spark, data_dir), held_out, unlabelled
    )
    assert all(0 <= probability <= 1 for probability in predicted.values())
    if len(held_out) >= 500:
        baseline = fit_baseline(training, fmean)
        brier_score = fmean(
            (predicted[id] - dead) ** 2 for id, (_, dead) in held_out.items()
        )
        assert brier_score <= fmean(
            (baseline[species] - dead) ** 2 for species, dead in held_out.values()
        )


def test_species_imputation_beats_per_origin_mode_baseline(spark, data_dir):
    label_expr = f"nullif({key('species')}, 'unknown')"
    training, held_out, unlabelled = split_by_holdout(
        data_dir, key("origin_name"), label_expr
    )
    predicted = extract_predictions(
        queries.impute_missing_species(spark, data_dir), held_out, unlabelled
    )
    assert set(predicted.values()) <= {species for _, species in training}
    if len(held_out) >= 500:
        baseline = fit_baseline(
            training, lambda species: max(sorted(set(species)), key=species.count)
        )
        num_correct = sum(
            predicted[id] == species for id, (_, species) in held_out.items()
        )
        assert num_correct > sum(
            baseline[origin] == species for origin, species in held_out.values()
        )


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir):
    history_df = read_snapshots(spark, odd_dir)
    is_holdout = F.pmod("id", 5) == 0
    relabelled_df = history_df.withColumn(
        "status", F.when(is_holdout, "Dead").otherwise(F.col("status"))
    )
    before, after = (
        dict(models.predict_death_probabilities(df).drop("is_holdout").collect())
        for df in (history_df, relabelled_df)
    )
    assert after == pytest.approx(before)

    relabelled_df = history_df.withColumn(
        "species", F.when(is_holdout, "Moss").otherwise(F.col("species"))
    )
    before, after = map(models.species_suggestions, (history_df, relabelled_df))
    assert_same_rows(after.drop("is_holdout"), before.drop("is_holdout"))


def test_models_return_defaults_without_training_data(spark):
    history_df = snapshots(
        spark, [character(5), character(6, status=None, species=None)]
    )
    assert_same_rows(
        models.predict_death_probabilities(history_df),
        [(5, True, 0.5), (6, False, 0.5)],
    )
    assert_same_rows(
        models.species_suggestions(history_df), [(5, True, None), (6, False, None)]
    )


def test_cluster_inertia_is_no_worse_than_dead_share_quartiles(spark, data_dir):
    def inertia(groups):
        return sum(
            ((points - points.mean(axis=0)) ** 2).sum()
            for points in groups
            if len(points)
        )

    rows = (
        queries.cluster_locations(spark, data_dir)
        .sort("dead_share", "location_key")
        .collect()
    )
    shares_sql = f"""
        SELECT {key("location_name")} AS place, count(*) FILTER (status = 'Alive') / count(*),
               count(*) FILTER (status = 'Dead') / count(*),
               count(*) FILTER ({key("origin_name")} <> {key("location_name")}) / count(*)
        FROM stg_characters WHERE place <> 'unknown' GROUP BY place"""
    assert_same_rows([row[:4] for row in rows], exactly(data_dir, shares_sql))

    points = np.array([row[1:4] for row in rows])
    clusters = np.array([row[4] for row in rows])
    assert set(clusters) <= {0, 1, 2, 3}
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows})
    assert inertia(points[clusters == n] for n in range(4)) <= inertia(
        np.array_split(points, 4)
    )
