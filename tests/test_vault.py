"""Test vault loads and reads against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from strongroom.sources import folders
from strongroom.sources.warehouse import PendingWrite
from strongroom.vault import audit, catalog, loader, quarantine, queries, reading
from strongroom.vault.audit import IntegrityError
from strongroom.vault.backfill import backfill_satellite
from strongroom.vault.catalog import CHARACTER_VAULT, build_character_sources
from strongroom.vault.links import LinkEnd, Link
from strongroom.vault.loader import Vault, with_load_timestamp, build_scratch_vault
from strongroom.vault.model import VaultModel
from strongroom.vault.retraction import retract_run
from tests.comparing import assert_same_rows, to_multiset
from tests.samples import (
    SAMPLE_CHARACTERS,
    LOAD_TS_BY_DAY,
    character,
    snapshots,
    staging,
)

DETAILS = catalog.CHARACTER_DETAILS.name
PLACES = catalog.LOCATION_DETAILS.name
SAMPLE_ROW_COUNTS = dict(zip(CHARACTER_VAULT.names, [6, 4, 4, 6, 4, 6, 6, 6]))
UPDATED_CHARACTER = character(
    1, status="Dead", location_name="Spire", location_url="loc/9"
)


def run(spark, rows, day=1):
    return build_character_sources(
        with_load_timestamp(staging(spark, rows), LOAD_TS_BY_DAY[day])
    )


def get_row_counts(vault):
    return dict(vault.row_counts().collect())


@pytest.fixture(scope="module")
def loaded(spark):
    return build_scratch_vault(CHARACTER_VAULT, run(spark, SAMPLE_CHARACTERS))


def test_business_keys_come_from_all_rows_and_keep_min_spelling(loaded):
    assert get_row_counts(loaded) == SAMPLE_ROW_COUNTS
    species_df = loaded.read("hub_species").select("species_business_key")
    assert_same_rows(species_df, [("Alien",), ("Human",), ("Robot",), ("unknown",)])


def test_location_keeps_lexicographic_max_url(loaded):
    assert_same_rows(
        loaded.read(PLACES).select("location_name", "location_url"),
        [("Forge", "loc/4"), ("Spire", "loc/9"), ("Terra", "loc/1"), ("unknown", None)],
    )


def test_satellite_row_has_expected_hashes_and_audit_columns(loaded):
    assert loaded.read(DETAILS).filter("character_name = 'Ada'").first()[:4] == (
        "3356c880d8ba5e3079ccae2fb627fc4a",
        LOAD_TS_BY_DAY[1],
        "character API",
        "93e9b2655485f250e35c08e1039c7925",
    )


def test_characters_are_read_back_in_order(loaded):
    assert reading.get_first_characters(loaded.read_all(), 5).collect() == [
        (1, "Ada", "Alive", "Female", "Human", "Terra", "Terra"),
        (2, "Bo", "Dead", "Male", "Human", "Terra", "Spire"),
        (3, "Cy", "unknown", "unknown", "Alien", "unknown", "Spire"),
        (4, "Di", "alive", "Female", "Human", "unknown", "unknown"),
        (5, "Ed", None, "Male", "unknown", "unknown", "unknown"),
    ]


def test_change_inserts_rows_but_revert_does_not(spark, warehouse):
    vault = Vault(warehouse, CHARACTER_VAULT)
    reverted_character = character(1, type=None)
    for day, version in enumerate(
        [SAMPLE_CHARACTERS[0], UPDATED_CHARACTER, reverted_character], 1
    ):
        vault.load(run(spark, [version, *SAMPLE_CHARACTERS[1:]], day), strict=True)

    assert get_row_counts(vault) == {
        **SAMPLE_ROW_COUNTS,
        DETAILS: 7,
        catalog.CURRENT_LOCATION_LINK.name: 7,
    }
    tables = vault.read_all()
    assert reading.get_character_history(tables).filter("character_id = 1").count() == 4
    current_row = reading.current_characters(tables).filter("character_id = 1").first()
    assert (current_row.status, current_row.current_location) == ("Dead", "Spire")


def test_strict_rebuild_matches_lenient_load_on_valid_rows(spark, warehouse, loaded):
    vault = Vault(warehouse, CHARACTER_VAULT)
    vault.rebuild(run(spark, SAMPLE_CHARACTERS), strict=True)
    for name in CHARACTER_VAULT.names:
        assert_same_rows(vault.read(name), loaded.read(name))


def test_strict_load_rejects_constraint_violations(spark, warehouse):
    rows = [
        *SAMPLE_CHARACTERS,
        SAMPLE_CHARACTERS[0],
        character(7, origin_name="TERRA"),
        character(8, name="n" * 256, image=None, url=None),
        character(9, species="s" * 256),
    ]
    vault = Vault(warehouse, CHARACTER_VAULT)
    with pytest.raises(IntegrityError) as exc_info:
        vault.load(run(spark, rows), strict=True)
    assert exc_info.value.broken == {
        (DETAILS, audit.UNIQUE_KEY): 1,
        (DETAILS, audit.LENGTH): 1,
        (PLACES, audit.UNIQUE_KEY): 1,
        ("hub_species", audit.LENGTH): 1,
    }
    assert warehouse.table_names("dv") == []


def test_lenient_load_quarantines_each_rejected_record_once(spark, warehouse):
    padded_type = "Ok" + " " * 300
    rows = [character(1), UPDATED_CHARACTER, UPDATED_CHARACTER]
    rows += [character(2, type="t" * 256), character(3, type=padded_type)]
    vault = Vault(warehouse, CHARACTER_VAULT.only(DETAILS))
    for _ in range(2):
        vault.load(build_character_sources(snapshots(spark, rows)))

    stored_df = vault.read(DETAILS).select("status", "type")
    assert_same_rows(stored_df, [("Dead", ""), ("Alive", padded_type[:255])])
    rejected_df = vault.quarantine.read().select(
        "reason", F.json_tuple("record", "status", "type")
    )
    assert_same_rows(
        rejected_df,
        [("competing_version", "Alive", ""), ("type_too_long", "Alive", "t" * 256)],
    )


def test_rejects_second_version_with_same_load_timestamp(spark, warehouse):
    vault = Vault(warehouse, CHARACTER_VAULT.only(DETAILS))
    vault.load(run(spark, SAMPLE_CHARACTERS))
    with pytest.raises(IntegrityError, match="1 x unique_key"):
        vault.load(run(spark, [UPDATED_CHARACTER]))


def test_audit_detects_orphans_and_nulls(loaded):
    tables = loaded.read_all()
    assert loaded.violations().isEmpty()
    tables["hub_species"] = tables["hub_species"].filter(
        "species_business_key <> 'Human'"
    )
    tables[PLACES] = tables[PLACES].withColumn("record_source", F.lit(None))
    with pytest.raises(IntegrityError) as exc_info:
        audit.enforce_integrity(CHARACTER_VAULT, tables)
    assert exc_info.value.broken == {
        ("hub_species", "foreign_key"): 1,
        (PLACES, "not_null"): 4,
    }


def test_referential_integrity_holds_after_each_publish(spark, warehouse, monkeypatch):
    link_first_model = CHARACTER_VAULT.only(
        "link_character_species", "hub_species", "hub_character"
    )
    vault = Vault(warehouse, link_first_model)
    vault.load(run(spark, SAMPLE_CHARACTERS))
    original_publish = PendingWrite.publish
    violation_counts = []

    def publish_and_audit(pending_write):
        original_publish(pending_write)
        violation_counts.append(vault.violations().count())

    monkeypatch.setattr(PendingWrite, "publish", publish_and_audit)
    vault.load(run(spark, [character(9, species="Moss")], 2))
    assert len(violation_counts) >= 3 and not any(violation_counts)
    assert list(map(get_row_counts(vault).get, link_first_model.names)) == [7, 5, 7]


def test_rebuild_keeps_old_vault_visible_until_commit(spark, warehouse, monkeypatch):
    vault = Vault(warehouse, CHARACTER_VAULT)
    new_sources = run(spark, [character(9)], 2)
    vault.load(run(spark, SAMPLE_CHARACTERS))
    old_keys = to_multiset(vault.keys())
    original_create = folders.create
    observed_keys = []

    def fail_before_commit(session, path):
        if "_commits" in path:
            raise OSError("power cut")
        original_create(session, path)
        observed_keys.append(to_multiset(vault.keys()))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(folders, "create", fail_before_commit)
        vault.rebuild(new_sources)
    assert len(observed_keys) >= 8 and all(keys == old_keys for keys in observed_keys)
    vault.rebuild(new_sources)
    assert get_row_counts(vault) == dict.fromkeys(CHARACTER_VAULT.names, 1)


def test_rejected_run_blocks_publishing_of_next_pending_run(spark, warehouse):
    hub_vault = Vault(warehouse, CHARACTER_VAULT.only("hub_character"))
    hub_vault.load(run(spark, SAMPLE_CHARACTERS))
    runs = [character(1)], [character(2), character(9)], [character(2), character(3)]
    sources = build_character_sources(snapshots(spark, *runs))
    vault = Vault(warehouse, CHARACTER_VAULT.only(DETAILS))
    with pytest.raises(IntegrityError, match="hub_character: 1 x foreign_key"):
        vault.load_runs(sources)
    assert_same_rows(
        vault.read(DETAILS).select("load_timestamp"), [(LOAD_TS_BY_DAY[1],)]
    )

    hub_vault.load(sources)
    vault.load_runs(sources)
    expected = [
        (LOAD_TS_BY_DAY[1],),
        (LOAD_TS_BY_DAY[2],),
        (LOAD_TS_BY_DAY[2],),
        (LOAD_TS_BY_DAY[3],),
    ]
    assert_same_rows(vault.read(DETAILS).select("load_timestamp"), expected)


def test_planning_failure_preserves_previous_run(spark, warehouse, monkeypatch):
    def fail_after_first_run(df, table, keys, max_rows, pending):
        if pending:
            raise OSError("the storage is gone")
        return df

    monkeypatch.setattr("strongroom.vault.loader.unseen", fail_after_first_run)
    vault = Vault(warehouse, CHARACTER_VAULT.only("hub_character"))
    with pytest.raises(OSError, match="the storage is gone"):
        vault.load_runs(
            build_character_sources(snapshots(spark, [character(1)], [character(2)]))
        )
    assert_same_rows(
        vault.read("hub_character").select("load_timestamp"), [(LOAD_TS_BY_DAY[1],)]
    )


def test_partial_model_is_validated_against_stored_hubs(spark, warehouse):
    Vault(warehouse, CHARACTER_VAULT.only("hub_character")).load(
        run(spark, SAMPLE_CHARACTERS)
    )
    with pytest.raises(IntegrityError, match="hub_character: 1 x foreign_key"):
        Vault(warehouse, CHARACTER_VAULT.only(DETAILS)).load(
            run(spark, [*SAMPLE_CHARACTERS, character(9)])
        )


def test_rejects_business_key_stored_under_different_hash_key(spark, warehouse, loaded):
    vault = Vault(warehouse, CHARACTER_VAULT.only("hub_character"))
    corrupted_df = loaded.read("hub_character").withColumn(
        "character_hash_key", F.md5("record_source")
    )
    vault.table("hub_character").append(corrupted_df.limit(1))
    with pytest.raises(IntegrityError, match="hub_character: 1 x unique_business_key"):
        vault.load(run(spark, SAMPLE_CHARACTERS))


@pytest.mark.parametrize(
    "query", [queries.load_hub_location, queries.load_link_character_species]
)
def test_load_fails_without_deduplication_against_stored_rows(
    spark, odd_dir, monkeypatch, query
):
    monkeypatch.setattr(loader, "unseen", lambda df, *_: df)
    with pytest.raises(IntegrityError, match="unique"):
        query(spark, odd_dir)


def test_quarantine_report_counts_every_record_with_rejected_spelling(spark):
    rows = [character(character_id, origin_name="terra") for character_id in range(3)]
    rows.append(character(3, origin_name="terra", location_name="tERRA"))
    history_df = snapshots(spark, rows)
    vault = build_scratch_vault(
        CHARACTER_VAULT, build_character_sources(history_df.union(history_df))
    )
    report_df = quarantine.summarize_rejects(vault.quarantine.read())
    assert_same_rows(report_df, [(LOAD_TS_BY_DAY[1], PLACES, "competing_version", 4)])


def test_retraction_matches_vault_loaded_without_the_run(spark):
    bad_run = [
        UPDATED_CHARACTER,
        character(2, species="MOSS"),
        character(3, name="n" * 256),
    ]
    history_df = snapshots(
        spark,
        [character(1)],
        bad_run,
        [UPDATED_CHARACTER, character(2, species="Moss")],
    )
    sources = build_character_sources(history_df)
    vault = build_scratch_vault(CHARACTER_VAULT, sources)
    actions_df = retract_run(vault, sources, LOAD_TS_BY_DAY[2]).filter(
        "table_name = 'hub_character'"
    )
    assert_same_rows(
        actions_df.drop("table_name", "hash_key"),
        [("redated", LOAD_TS_BY_DAY[3]), ("removed", None)],
    )

    expected_vault = build_scratch_vault(
        CHARACTER_VAULT, build_character_sources(history_df.filter("day(load_ts) <> 2"))
    )
    for name in CHARACTER_VAULT.names:
        assert_same_rows(vault.read(name), expected_vault.read(name))
    assert vault.quarantine.read().isEmpty()
    revisions = [vault.table(name).revision() for name in CHARACTER_VAULT.names]
    assert retract_run(vault, sources, LOAD_TS_BY_DAY[2]).isEmpty()
    assert revisions == [vault.table(name).revision() for name in CHARACTER_VAULT.names]


def test_link_can_reference_same_hub_in_two_roles(spark):
    hub = catalog.LOCATION
    link_ends = LinkEnd(hub, "origin_name", "from"), LinkEnd(hub, "location_name", "to")
    model = VaultModel("atlas", (hub, Link("route", "characters", link_ends)))
    routes_df = build_scratch_vault(model, run(spark, SAMPLE_CHARACTERS)).read(
        "link_route"
    )
    assert routes_df.columns[:3] == ["route_hash_key", "from_hash_key", "to_hash_key"]
    assert routes_df.count() == 5


def test_model_requires_record_source_and_unique_table_names():
    with pytest.raises(ValueError, match="record source"):
        VaultModel("", ())
    with pytest.raises(ValueError, match="repeat"):
        VaultModel("atlas", (catalog.LOCATION, catalog.LOCATION))


@pytest.mark.parametrize(
    ("satellite", "actions"),
    [
        (catalog.CHARACTER_DETAILS, ["added", "removed", "redated"]),
        (catalog.LOCATION_DETAILS, ["added", "added", "redated", "redated"]),
    ],
)
def test_backfill_of_late_rows_matches_on_time_load(spark, satellite, actions):
    new_character = character(
        2, origin_name="Forge", origin_url="loc/4", location_url="loc/2"
    )
    history_df = snapshots(
        spark,
        [character(1), UPDATED_CHARACTER, new_character],
        [UPDATED_CHARACTER, character(3)],
    )
    is_late = F.col("record_seq").isin(1, 2)
    model = CHARACTER_VAULT.only(satellite.hub.name, satellite.name)
    vault = build_scratch_vault(
        model, build_character_sources(history_df.filter(~is_late))
    )

    corrections_df = backfill_satellite(
        vault, satellite, history_df, history_df.filter(is_late)
    )

    assert_same_rows(corrections_df.select("action"), zip(actions))
    expected_vault = build_scratch_vault(model, build_character_sources(history_df))
    assert_same_rows(vault.read(satellite.name), expected_vault.read(satellite.name))
    assert_same_rows(vault.quarantine.read(), expected_vault.quarantine.read())
    assert vault.violations().isEmpty()
