"""Named data quality queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.operators.constraints import find_null_values, find_length_violations
from strongroom.quality import fingerprints, preflight, profiles
from strongroom.sources.inputs import read_snapshots, read_staging
from strongroom.vault.catalog import (
    CHARACTER,
    CHARACTER_DETAILS,
    CHARACTER_VAULT,
    build_character_sources,
)
from strongroom.vault.loader import with_load_timestamp, build_scratch_vault


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find satellite primary keys that an unvalidated load of staging would duplicate."""
    sources = build_character_sources(
        with_load_timestamp(read_staging(spark, data_dir))
    )
    return preflight.find_key_conflicts(CHARACTER_VAULT, sources).drop("load_ts")


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with a null in a business key source column."""
    required_columns = preflight.key_columns(CHARACTER_VAULT, "characters")
    nulls = find_null_values(
        read_snapshots(spark, data_dir),
        required_columns,
        keep=["record_seq", "load_ts"],
    )
    return nulls.select("record_seq", "column_name", "load_ts").distinct()


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys orphaned by loading staging into satellites and links before hubs."""
    return preflight.find_missing_parent_keys(
        CHARACTER_VAULT,
        hub_sources=build_character_sources(read_snapshots(spark, data_dir)),
        child_sources=build_character_sources(
            with_load_timestamp(read_staging(spark, data_dir))
        ),
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that exceed the maximum length of their vault columns."""
    limits = preflight.source_limits(CHARACTER_VAULT, "characters")
    return find_length_violations(
        read_snapshots(spark, data_dir), limits, keep=["record_seq"]
    ).distinct()


def strict_vault_load_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables each run could load if any invalid row rejected the whole table."""
    sources = build_character_sources(read_snapshots(spark, data_dir))
    return preflight.evaluate_strict_load(CHARACTER_VAULT, sources)


def reconcile_vault_with_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find characters that differ between staging and a vault built from all previous runs."""
    table_names = (CHARACTER.name, CHARACTER_DETAILS.name)
    history = build_character_sources(read_snapshots(spark, data_dir))
    vault = build_scratch_vault(CHARACTER_VAULT.only(*table_names), history)
    return fingerprints.find_staging_vault_mismatches(
        read_staging(spark, data_dir), *map(vault.read, table_names)
    )


def hashdiff_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that the satellite's hashdiff does not detect."""
    return fingerprints.find_hashdiff_blind_spots(read_snapshots(spark, data_dir))


def reverted_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reversions to an earlier version, which the satellite does not record."""
    return fingerprints.find_reverted_versions(read_snapshots(spark, data_dir))


def business_key_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location and species spelling variants that share a business key."""
    return profiles.find_spelling_variants(read_staging(spark, data_dir))


def data_quality_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, duplicate ids and late-arriving rows per run."""
    return profiles.compute_run_quality_metrics(read_snapshots(spark, data_dir))


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column."""
    return profiles.profile_columns(read_staging(spark, data_dir))
