"""Tests for read amplification in vault loads. All characters and data errors are synthetic."""

import pytest

from strongroom.operators.lineage import materialize
from strongroom.plans import queries
from strongroom.registry import get_equivalent_sql
from strongroom.sources.inputs import input_path
from strongroom.vault.catalog import CHARACTER_VAULT, build_character_sources
from strongroom.vault.offer import Offer, iter_candidates_by_run
from tests.comparing import assert_matches_sql, assert_same_rows, count_rows_read
from tests.samples import (
    SAMPLE_CHARACTERS,
    LOAD_TS_BY_DAY,
    character,
    snapshots,
    staging,
)

BASELINE_CHARACTERS = [character(number) for number in range(100)]

EDGE_CASE_RUNS = [
    [
        *SAMPLE_CHARACTERS,
        SAMPLE_CHARACTERS[0],
        character(7, species="moss", origin_name="o" * 256),
    ],
    [character(None, species=None, origin_name=None, location_name="Void")],
    [
        *SAMPLE_CHARACTERS,
        character(7, species="MOSS"),
        character(7, "Bo", species="s" * 256),
    ],
    [
        character(1, location_name=" spire "),
        character(1, location_name="SPIRE"),
        SAMPLE_CHARACTERS[0],
    ],
]


def measure_read_amplification(spark, query, input_dir):
    """Check the query result and return rows read divided by the row count of nine identical runs."""
    history_df = snapshots(spark, *[BASELINE_CHARACTERS] * len(LOAD_TS_BY_DAY))
    history_df.write.parquet(input_path(input_dir, "character_snapshots"))
    staging(spark).write.parquet(input_path(input_dir, "stg_characters"))
    sql = get_equivalent_sql(query)
    rows_read = count_rows_read(
        spark, lambda: assert_matches_sql(query(spark, input_dir), sql, input_dir)
    )
    return rows_read / (len(BASELINE_CHARACTERS) * len(LOAD_TS_BY_DAY))


def test_resumed_load_does_not_rescan_history_per_table(spark, tmp_path):
    assert (
        1
        < measure_read_amplification(
            spark, queries.resume_vault_load_after_stop, str(tmp_path)
        )
        < 18
    )


def test_warehouse_query_does_not_rescan_history_per_table(spark, tmp_path):
    assert (
        1
        < measure_read_amplification(
            spark, queries.query_warehouse_by_name, str(tmp_path)
        )
        < 18
    )


@pytest.mark.parametrize(
    "query", [queries.resume_vault_load_after_stop, queries.query_warehouse_by_name]
)
def test_query_handles_empty_history(spark, tmp_path, query):
    input_dir = str(tmp_path)
    snapshots(spark).write.parquet(input_path(input_dir, "character_snapshots"))
    staging(spark).write.parquet(input_path(input_dir, "stg_characters"))
    assert_matches_sql(query(spark, input_dir), get_equivalent_sql(query), input_dir)


@pytest.mark.parametrize(
    ("runs", "strict"), [(EDGE_CASE_RUNS, False), (EDGE_CASE_RUNS, True), ([], False)]
)
def test_deduplicating_keys_across_runs_preserves_candidate_rows(spark, runs, strict):
    sources = build_character_sources(snapshots(spark, *runs))
    expected = Offer.of(CHARACTER_VAULT, sources, strict).rows
    deduplicated = Offer.of_history(CHARACTER_VAULT, sources, strict).rows
    assert list(deduplicated) == list(expected)
    for table_name, df in deduplicated.items():
        assert_same_rows(df, expected[table_name])


def test_run_size_estimation_does_not_reread_written_rows(spark):
    model = CHARACTER_VAULT.only("hub_character", "link_character_origin")
    sources = build_character_sources(
        materialize(snapshots(spark, BASELINE_CHARACTERS, BASELINE_CHARACTERS))
    )
    rows_read = count_rows_read(
        spark, lambda: list(iter_candidates_by_run(model, sources, strict=True))
    )
    assert rows_read == (len(model.tables) + 1) * 2 * len(BASELINE_CHARACTERS)


@pytest.mark.parametrize(
    ("runs", "strict"), [(EDGE_CASE_RUNS, False), (EDGE_CASE_RUNS, True), ([], False)]
)
def test_max_rows_bounds_each_run_and_is_zero_only_without_candidates(
    spark, runs, strict
):
    sources = build_character_sources(snapshots(spark, *runs))
    seen_timestamps = []
    all_candidates = Offer.of(CHARACTER_VAULT, sources, strict, per_run=True).plain
    rows_by_table = {
        table_name: df.collect() for table_name, df in all_candidates.items()
    }
    for load_ts, candidates in iter_candidates_by_run(CHARACTER_VAULT, sources, strict):
        seen_timestamps.append(load_ts)
        for name, rows in rows_by_table.items():
            run_rows = [row for row in rows if row.load_timestamp == load_ts]
            assert_same_rows(candidates.plain[name], run_rows)
            assert len(run_rows) <= candidates.max_rows[name] and bool(
                run_rows
            ) == bool(candidates.max_rows[name])
    assert seen_timestamps == list(LOAD_TS_BY_DAY.values())[: len(runs)]
