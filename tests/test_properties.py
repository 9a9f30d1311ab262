"""Test that results are independent of row order, reruns and task retries."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from strongroom.marts.store import MartStore
from strongroom.plans.layers import build_warehouse
from strongroom.sources.inputs import input_path, read_snapshots, read_staging
from strongroom.vault.catalog import CHARACTER_VAULT, build_character_sources
from strongroom.vault.loader import with_load_timestamp, build_scratch_vault
from tests.comparing import assert_same_rows, to_multiset
from tests.samples import LOAD_TS_BY_DAY


def collect_vault_tables(vault):
    tables = {**vault.read_all(), "quarantine": vault.quarantine.read()}
    return {name: to_multiset(df) for name, df in tables.items()}


def inject_task_failure(df):
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_vault_load_is_independent_of_row_order_and_partitioning(spark, odd_dir):
    source_df = with_load_timestamp(read_staging(spark, odd_dir), LOAD_TS_BY_DAY[1])
    shuffled_df = source_df.repartition(5, "created").sortWithinPartitions(
        F.xxhash64(*source_df.columns)
    )
    baseline_vault, shuffled_vault = (
        build_scratch_vault(CHARACTER_VAULT, build_character_sources(df))
        for df in (source_df, shuffled_df)
    )
    assert collect_vault_tables(baseline_vault) == collect_vault_tables(shuffled_vault)


def test_reloading_a_run_is_idempotent(spark, odd_dir):
    history_df = read_snapshots(spark, odd_dir)
    vault = build_scratch_vault(CHARACTER_VAULT, build_character_sources(history_df))
    tables_before = collect_vault_tables(vault)
    vault.load(build_character_sources(history_df.filter(F.dayofmonth("load_ts") == 4)))
    assert collect_vault_tables(vault) == tables_before
    assert vault.violations().isEmpty()


def test_warehouse_rebuild_is_idempotent(warehouse, odd_dir):
    pages_path = input_path(odd_dir, "landed_pages")
    first_result = build_warehouse(
        warehouse, pages_path, LOAD_TS_BY_DAY[1], "parquet"
    ).collect()
    assert_same_rows(
        build_warehouse(warehouse, pages_path, LOAD_TS_BY_DAY[2], "parquet"),
        first_result,
    )

    staged_count = warehouse.staging.row_count()
    totals = {
        name: total
        for name, _, total in MartStore(warehouse).control_totals().collect()
    }
    assert (
        totals["character_distribution"]
        == totals["location_population"]
        == staged_count
    )
    assert totals["top_locations"] == 2 * staged_count


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse, odd_dir):
    staging_df = read_staging(spark, odd_dir)
    warehouse.staging.replace(inject_task_failure(staging_df))
    assert_same_rows(warehouse.staging.read(), staging_df)
    assert warehouse.staging.row_count() == staging_df.count()

    model = CHARACTER_VAULT.only("hub_character", "satellite_character_details")
    baseline_vault, retried_vault = (
        build_scratch_vault(
            model, build_character_sources(with_load_timestamp(df, LOAD_TS_BY_DAY[1]))
        )
        for df in (staging_df, inject_task_failure(staging_df))
    )
    assert collect_vault_tables(retried_vault) == collect_vault_tables(baseline_vault)
