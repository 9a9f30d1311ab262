"""Test the data marts against hand-computed expected results."""

import pytest
from pyspark.errors import AnalysisException

from strongroom.marts import definitions
from strongroom.marts.incremental import IncrementalDistributionMart
from strongroom.marts.store import MARTS, MartStore
from tests.comparing import assert_same_rows
from tests.samples import (
    SAMPLE_CHARACTERS,
    LOAD_TS_BY_DAY,
    character,
    snapshots,
    staging,
)


def test_null_location_names_are_not_merged_across_roles(spark):
    population_df = definitions.location_population(staging(spark))
    origin_only_names = ["Forge", " Terra ", "", None]
    assert_same_rows(
        population_df,
        [("Terra", 2, 2), ("unknown", 1, 1), ("Spire", 0, 2), (None, 0, 2)]
        + [(name, 1, 0) for name in origin_only_names],
    )
    assert_same_rows(
        definitions.top_locations(population_df),
        [("Terra", 4, 1, 1), ("unknown", 2, 2, 4), ("Spire", 2, 7, 1), (None, 2, 7, 1)]
        + [(name, 1, 2, 5) for name in origin_only_names],
    )


def test_species_survival_counts_only_exact_status_matches(spark):
    assert_same_rows(
        definitions.species_survival(staging(spark)),
        [
            ("Human", 2, 1, 0, 3),
            ("Alien", 0, 0, 1, 1),
            ("human", 0, 0, 0, 1),
            ("Robot", 0, 1, 0, 1),
            (None, 0, 0, 0, 1),
        ],
    )


def test_migration_compares_locations_with_null_safe_equality(spark):
    migration_df = definitions.character_migration(staging(spark)).select(
        "character_id", "is_moved"
    )
    assert dict(migration_df.collect()) == {
        row["id"]: row["id"] not in (1, 4) for row in SAMPLE_CHARACTERS
    }


def test_unknown_counts_as_missing_for_location_but_not_type(spark):
    assert_same_rows(definitions.data_quality(staging(spark)), [(3, 3, 4)])


def test_rebuild_is_atomic_across_marts(spark, warehouse):
    marts = MartStore(warehouse)
    marts.rebuild(staging(spark, []))
    with pytest.raises(AnalysisException):
        marts.rebuild(staging(spark).drop("type"))
    assert_same_rows(
        marts.control_totals(),
        [(name, int(name == "data_quality"), 0) for name in MARTS],
    )


def test_incremental_distribution_drops_empty_groups_and_skips_applied_runs(
    spark, warehouse
):
    runs = [character(1), character(2)], [character(1, status=None)]
    distribution = IncrementalDistributionMart(warehouse)
    distribution.apply_runs(snapshots(spark, runs[0]))
    distribution.apply_runs(snapshots(spark, *runs))
    assert_same_rows(distribution.mart.read(), [(None, "Human", "Female", 1)])
    assert_same_rows(
        distribution.log.read().drop("species", "gender"),
        [
            (LOAD_TS_BY_DAY[1], "Alive", 2, 2),
            (LOAD_TS_BY_DAY[2], "Alive", 0, -2),
            (LOAD_TS_BY_DAY[2], None, 1, 1),
        ],
    )
