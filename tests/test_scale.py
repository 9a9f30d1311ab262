"""Test scalability by inspecting physical plans and running jobs on skewed data."""

import re
from functools import reduce

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strongroom.history.changes import build_change_feed, summarize_presence
from strongroom.history.current import get_current_table, upsert_current
from strongroom.marts import definitions
from strongroom.operators import products, relations
from strongroom.operators.lineage import materialize
from strongroom.operators.overlap import find_top_partners
from strongroom.operators.ranking import (
    top_n_per_key,
    with_count_rank,
    with_previous_value,
)
from strongroom.sources.inputs import read_snapshots, read_staging
from strongroom.streaming.jobs import LocationMoves
from strongroom.streaming.replay import replay
from strongroom.vault import audit, catalog, loader, reading
from strongroom.vault.backfill import backfill_satellite
from strongroom.vault.catalog import CHARACTER_VAULT, build_character_sources
from strongroom.vault.loader import with_load_timestamp, build_scratch_vault
from tests.comparing import (
    assert_same_rows,
    get_executed_plan,
    settings,
    measure_shuffle_bytes,
)
from tests.samples import character, snapshots, staging

# Make Spark plan kilobytes of test data the way it would plan gigabytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    return spark.range(1, 90_000, numPartitions=8).select(key.alias("key"), "id")


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", fields)
        for fields in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_group_share_uses_skew_join_for_hot_key(spark, hot_rows):
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_executed_plan(
            relations.with_group_share(hot_rows, "id", ["key"], "share")
        )


def test_top_n_applies_group_limit_before_shuffle(hot_rows):
    pre_shuffle_plan = get_executed_plan(
        top_n_per_key(hot_rows, ["key"], ["id"], 3)
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_previous_value_shuffles_by_block_even_if_partitioned_by_key(hot_rows):
    partitioned_df = hot_rows.repartition("key")
    plan = get_executed_plan(
        with_previous_value(
            partitioned_df, "key", F.shiftright("id", 10), ["id"], "id", "was"
        )
    )
    assert "Exchange hashpartitioning(_block" in plan


def test_global_rank_sorts_only_a_histogram(hot_rows):
    plan = get_executed_plan(with_count_rank(hot_rows, "key", "rank"))
    assert re.findall(r"Exchange SinglePartition.*\n.*?(\w+)\(keys", plan) == [
        "HashAggregate"
    ]


def test_location_population_uses_one_pruned_scan_and_one_shuffle(spark, odd_dir):
    plan = get_executed_plan(
        definitions.location_population(read_staging(spark, odd_dir))
    )
    assert get_scanned_columns(plan) == [["origin_name", "location_name"]]
    assert plan.count("Exchange") == 1


def test_link_prunes_columns_and_pushes_down_filter(spark, odd_dir):
    sources = build_character_sources(read_snapshots(spark, odd_dir))
    plan = get_executed_plan(catalog.SPECIES_LINK.screened_rows(sources).rows)
    assert get_scanned_columns(plan) == [["load_ts", "id", "species"]]
    assert "IsNotNull(id)" in plan and plan.count("Exchange") == 1


def test_change_feed_avoids_self_join(spark, odd_dir):
    with settings(spark, LARGE_SCALE_CONF):
        plan = get_executed_plan(build_change_feed(read_snapshots(spark, odd_dir)))
    assert (
        sum("id" in scan for scan in get_scanned_columns(plan)) == 1
        and "SortMergeJoin" not in plan
    )


def test_small_batch_is_broadcast_to_filter_large_table(spark, warehouse, monkeypatch):
    monkeypatch.setattr(relations, "MAX_BROADCAST_KEYS", 50)
    table = warehouse.table("dv", "numbers")
    table.append(spark.range(100))
    with settings(spark, LARGE_SCALE_CONF):
        for max_rows, is_broadcast in ((4, True), (51, False), (None, False)):
            new_df = relations.unseen(spark.range(98, 102), table, ["id"], max_rows)
            assert ("BroadcastHashJoin" in get_executed_plan(new_df)) == is_broadcast
            assert_same_rows(new_df, [(100,), (101,)])


def test_small_incremental_load_matches_full_load(spark, monkeypatch):
    monkeypatch.setattr(relations, "MAX_BROADCAST_KEYS", 20)
    characters = [
        character(character_id, species=f"kind {character_id}")
        for character_id in range(30)
    ]
    history_df = snapshots(
        spark,
        characters,
        [character(1, species="kind 2"), characters[3], character(99)],
    )
    model = CHARACTER_VAULT.only(
        "hub_character", "hub_species", "link_character_species"
    )
    vault = build_scratch_vault(
        model, build_character_sources(history_df.filter("record_seq < 30"))
    )
    vault.load_runs(build_character_sources(history_df.filter("record_seq >= 30")))
    expected_vault = build_scratch_vault(model, build_character_sources(history_df))
    assert_same_rows(
        vault.keys("load_timestamp"), expected_vault.keys("load_timestamp")
    )


def test_small_run_in_large_history_filters_stored_keys_before_shuffle(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(relations, "MAX_BROADCAST_KEYS", 20)
    characters = [
        character(character_id, species=f"kind {character_id}")
        for character_id in range(30)
    ]
    history_df = snapshots(
        spark, characters, [characters[3], character(99, species="Moss")]
    )
    write_plans = []
    audit_plans = []
    original_violations = audit.violations

    def capture_plan(df, plans):
        plans.append(get_executed_plan(df))
        return df

    monkeypatch.setattr(
        loader,
        "unseen",
        lambda *args: capture_plan(relations.unseen(*args), write_plans),
    )
    monkeypatch.setattr(
        audit,
        "violations",
        lambda *args: capture_plan(original_violations(*args), audit_plans),
    )
    vault = loader.Vault(warehouse, CHARACTER_VAULT.with_hubs_of(catalog.SPECIES_LINK))
    with settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        vault.load_runs(build_character_sources(history_df))
    # Each scan of a stored table must be filtered by a broadcast semi join before any shuffle.
    last_run_plans = "".join([*write_plans[-3:], audit_plans[-1]])
    plan_nodes = re.findall(
        r"Exchange hash|BroadcastHashJoin .*LeftSemi|/dv/", last_run_plans
    )
    filtered_scan_count = sum(
        a.endswith("LeftSemi") and b == "/dv/"
        for a, b in zip(plan_nodes, plan_nodes[1:])
    )
    assert filtered_scan_count == 3 + 4 and vault.table("hub_species").row_count() == 31


def test_rows_repeated_across_runs_are_not_shuffled_with_hashes(spark, warehouse):
    ids = F.explode(F.sequence(F.lit(1), F.lit(10_000).cast("long")))
    history_df = materialize(
        snapshots(spark, *[[character(0)]] * 3).withColumn("id", ids)
    )
    model = CHARACTER_VAULT.only(
        catalog.CHARACTER_DETAILS.name, catalog.ORIGIN_LINK.name
    )
    vault = loader.Vault(warehouse, model)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: vault.load_runs(build_character_sources(history_df))
        )
    assert 0 < shuffle_bytes < 200 * 30_000
    assert_same_rows(vault.row_counts(), [(name, 10_000) for name in model.names])


def test_presence_summary_scales_to_many_runs(spark):
    load_ts = F.expr("timestampadd(SECOND, id, TIMESTAMP_NTZ '2026-01-01')").alias(
        "load_ts"
    )
    history_df = spark.range(150_000).select(load_ts, (F.col("id") % 2).alias("id"))
    assert {74_999} <= set(
        summarize_presence(history_df).filter("character_id = 1").first()
    )


def test_upsert_writes_only_changed_ids(spark, warehouse):
    characters = [character(character_id) for character_id in range(30)]
    history_df = snapshots(spark, characters, [character(7, "Bo")])
    current_table = get_current_table(warehouse)
    upsert_current(current_table, history_df.filter("record_seq < 30"))
    upsert_current(current_table, history_df.filter("record_seq >= 20"))
    assert current_table.table.row_count() == 31
    with pytest.raises(PySparkException, match="disk on fire"):
        failing_col = F.raise_error(F.lit("disk on fire")).cast("string")
        upsert_current(current_table, history_df.withColumn("name", failing_col))
    assert_same_rows(
        current_table.read().groupBy("name").count(), [("Ada", 29), ("Bo", 1)]
    )


def test_backfill_writes_only_corrected_versions(spark):
    history_df = snapshots(spark, [*map(character, range(30)), character(7, "Bo")])
    satellite = catalog.CHARACTER_DETAILS
    is_late = F.col("record_seq") == 30
    on_time_sources = build_character_sources(history_df.filter(~is_late))
    vault = build_scratch_vault(
        CHARACTER_VAULT.with_hubs_of(satellite), on_time_sources
    )
    backfill_satellite(vault, satellite, history_df, history_df.filter(is_late))
    written_paths = vault.table(satellite.name).folders()
    assert [spark.read.parquet(path).count() for path in written_paths] == [30, 1, 1]


def test_in_order_rows_do_not_read_move_history(spark, warehouse, monkeypatch):
    monkeypatch.delattr(LocationMoves, "_corrections")
    locations = ["Terra", "Spire", "Spire", "Forge", "Forge", "Terra"]
    job = LocationMoves(warehouse)
    replay(
        job,
        snapshots(spark, *([character(1, location_name=name)] for name in locations)),
        "load_ts",
    )
    assert_same_rows(job.result().select("record_seq"), [(1,), (3,), (5,)])


def test_salted_join_distributes_hot_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(products, "ROWS_PER_TASK", 500)
    key = F.greatest(F.col("id") - 19, F.lit(0)).alias("key")
    dfs = [
        spark.range(n, 23).select(key, F.col("id").alias(f"n{n}"))
        for n in (0, 18, 1, 21, 2)
    ]
    salted_df = products.left_join_with_salting(dfs[0], dfs[1:], "key", dfs)
    expected_df = reduce(lambda left, right: left.join(right, "key", "left"), dfs)
    assert_same_rows(salted_df, expected_df)
    partition_counts_df = salted_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.25


def test_top_partners_avoids_self_join_on_large_groups(spark):
    """A self-join on the eight groups of 30,000 members would produce seven billion rows."""
    member = F.col("id")
    large_groups = [
        F.when(F.getbit(member, F.lit(bit)) == 1, -1 - bit) for bit in range(8)
    ]
    group_ids = F.array_compact(F.array(F.floor(member / 2), *large_groups))
    memberships_df = spark.range(60_000).select(
        member.alias("member"), F.explode(group_ids).alias("group")
    )
    partners_df = (
        find_top_partners(materialize(memberships_df))
        .filter("member = 1022")
        .orderBy("position")
    )
    assert [row[2:] for row in partners_df.collect()] == [(1023, 8), (254, 7), (255, 7)]


def test_first_characters_avoids_cartesian_product_for_hot_key(spark):
    """Joining three links with 2,000 names each would produce eight billion rows."""
    name = F.format_string("n%04d", "number")
    staging_df = (
        staging(spark, [character(1)])
        .withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(1999))))
        .withColumns(dict.fromkeys(["species", "origin_name", "location_name"], name))
    )
    vault = build_scratch_vault(
        CHARACTER_VAULT, build_character_sources(with_load_timestamp(staging_df))
    )
    first_rows = reading.get_first_characters(vault.read_all(), 3).collect()
    assert [row[4:] for row in first_rows] == [
        ("n0000", "n0000", f"n000{n}") for n in range(3)
    ]
