"""Hashdiff checks that find discrepancies between the character satellite and its source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.keys import hash_key, hashdiff
from strongroom.history.runs import character_history_window, get_run_states
from strongroom.operators.relations import union_all
from strongroom.vault.catalog import CHARACTER, CHARACTER_DETAILS
from strongroom.vault.model import HASHDIFF, LOAD_TIMESTAMP

HASHDIFF_COLUMNS = [attribute.columns[0] for attribute in CHARACTER_DETAILS.attributes]


def staging_hashdiff() -> Column:
    """Return the hashdiff that the character satellite would compute for a staging row."""
    return hashdiff(*HASHDIFF_COLUMNS).alias(HASHDIFF)


def find_hashdiff_blind_spots(snapshots: DataFrame) -> DataFrame:
    """Find changes between a character's consecutive states that leave the hashdiff unchanged.

    ``cause`` is 'null_or_empty' if values only switched between null and the empty string, and
    'delimiter' if text shifted across the ``|`` delimiter. Two states with the same concatenated
    text differ exactly when their value lengths differ, so the lengths are shuffled instead of
    the strings.
    """
    lengths = F.array(*map(F.octet_length, HASHDIFF_COLUMNS)).alias("sizes")
    states = get_run_states(snapshots, staging_hashdiff(), lengths)
    previous_state = F.lag(F.struct("load_ts", HASHDIFF, "sizes")).over(
        character_history_window()
    )
    same_hashdiff = F.col(HASHDIFF) == F.col(f"before.{HASHDIFF}")
    same_lengths = F.transform("sizes", F.zeroifnull) == F.transform(
        "before.sizes", F.zeroifnull
    )
    return (
        states.withColumn("before", previous_state)
        .filter(same_hashdiff & (F.col("sizes") != F.col("before.sizes")))
        .select(
            "character_id",
            "load_ts",
            F.col("before.load_ts").alias("previous_load_ts"),
            F.when(same_lengths, "null_or_empty").otherwise("delimiter").alias("cause"),
        )
    )


def find_reverted_versions(snapshots: DataFrame) -> DataFrame:
    """Find reversions to an earlier version, which the satellite skips as already stored."""
    version_window = Window.partitionBy("character_id", HASHDIFF)
    return (
        get_run_states(snapshots, staging_hashdiff())
        .withColumn(
            "changed",
            F.lag(HASHDIFF).over(character_history_window()) != F.col(HASHDIFF),
        )
        .withColumn("first_load_ts", F.min("load_ts").over(version_window))
        .filter(F.col("changed") & (F.col("first_load_ts") < F.col("load_ts")))
        .select("character_id", "load_ts", "first_load_ts")
    )


def find_staging_vault_mismatches(
    staging: DataFrame, hub: DataFrame, satellite: DataFrame
) -> DataFrame:
    """Find characters that differ between staging and the vault.

    ``finding`` is the first that applies of 'not_in_vault', 'not_in_staging', 'unseen_version'
    (staged but never stored) and 'older_version' (stored, but not the latest version). The three
    tables are unioned and aggregated rather than joined, so a heavily duplicated id does not fan
    out against its satellite versions.
    """
    hash_column = CHARACTER.hash_column
    staged = staging.filter(F.isnotnull("id")).select(
        hash_key(CHARACTER.entity, "id").alias(hash_column), staging_hashdiff(), "id"
    )
    versions = (
        union_all([staged, satellite.select(hash_column, HASHDIFF, LOAD_TIMESTAMP)])
        .groupBy(hash_column, HASHDIFF)
        .agg(F.max("id").alias("staged_id"), F.max(LOAD_TIMESTAMP).alias("stored_at"))
    )
    is_staged = F.isnotnull("staged_id")
    characters = (
        union_all(
            [
                versions,
                hub.select(hash_column, F.col(CHARACTER.key_column).alias("stored_id")),
            ]
        )
        .groupBy(hash_column)
        .agg(
            F.max("staged_id").alias("staged_id"),
            F.max("stored_id").alias("stored_id"),
            F.bool_or(is_staged & F.isnull("stored_at")).alias("unseen"),
            (F.min(F.when(is_staged, F.col("stored_at"))) < F.max("stored_at")).alias(
                "older"
            ),
        )
    )
    finding = (
        F.when(F.isnull("stored_id"), "not_in_vault")
        .when(F.isnull("staged_id"), "not_in_staging")
        .when(F.col("unseen"), "unseen_version")
        .when(F.col("older"), "older_version")
    )
    return characters.select(
        F.coalesce("staged_id", "stored_id").alias("character_id"),
        finding.alias("finding"),
    ).dropna()
