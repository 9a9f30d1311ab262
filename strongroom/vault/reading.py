"""Denormalized character views over the stored character vault.

Each link is first joined to its target hub. This is a plain join of two scans, so Spark can split
skewed location partitions. The remaining joins use the character key and share one partitioning.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.operators.lineage import Materialized
from strongroom.operators.products import left_join_with_salting
from strongroom.operators.ranking import first_per_key, top_n_per_key, with_row_index
from strongroom.operators.relations import broadcast_if_small, union_all
from strongroom.vault.catalog import (
    CHARACTER,
    CHARACTER_DETAILS,
    CURRENT_LOCATION_LINK,
    LOCATION,
    LOCATION_DETAILS,
    ORIGIN_LINK,
    SPECIES_LINK,
)
from strongroom.vault.model import LOAD_TIMESTAMP

StoredTables = Mapping[str, DataFrame]

_CHARACTER_HASH_KEY = CHARACTER.hash_column
_DETAIL_COLUMNS = ("character_name", "status", "gender")
_LINKS_BY_ROLE = {
    "species": SPECIES_LINK,
    "origin_location": ORIGIN_LINK,
    "current_location": CURRENT_LOCATION_LINK,
}


def get_character_history(tables: StoredTables) -> DataFrame:
    """Return every version of each character with every combination of its links.

    For example, two versions and two current locations produce four rows. A role without links
    is null.
    """
    versions_df = _get_character_ids(tables).join(
        tables[CHARACTER_DETAILS.name].select(_CHARACTER_HASH_KEY, *_DETAIL_COLUMNS),
        _CHARACTER_HASH_KEY,
    )
    role_dfs = [
        _get_linked_names(tables, role).select(_CHARACTER_HASH_KEY, role)
        for role in _LINKS_BY_ROLE
    ]
    fanout_dfs = [
        tables[table.name] for table in (CHARACTER_DETAILS, *_LINKS_BY_ROLE.values())
    ]
    return left_join_with_salting(
        versions_df, role_dfs, _CHARACTER_HASH_KEY, fanout_dfs
    ).drop(_CHARACTER_HASH_KEY)


def get_first_characters(tables: StoredTables, count: int = 10) -> DataFrame:
    """Return the first ``count`` rows of ``get_character_history``, by all columns, nulls last.

    Each character with a version has at least one row, so only the ``count`` smallest such IDs
    can appear. Their hash keys are collected first and used to filter the table scans. Likewise,
    only the ``count`` smallest names per role can appear, however many links a character has.
    """
    with_details_df = tables[CHARACTER.name].join(
        tables[CHARACTER_DETAILS.name], _CHARACTER_HASH_KEY, "left_semi"
    )
    hash_keys = [
        row[_CHARACTER_HASH_KEY]
        for row in with_details_df.orderBy(CHARACTER.key_column).take(count)
    ]
    filtered_tables = {
        name: (
            df.filter(F.col(_CHARACTER_HASH_KEY).isin(hash_keys))
            if _CHARACTER_HASH_KEY in df.columns
            else df
        )
        for name, df in tables.items()
    }
    names_by_role = {
        role: top_n_per_key(
            _get_linked_names(filtered_tables, role),
            [_CHARACTER_HASH_KEY],
            [role],
            count,
        )
        for role in _LINKS_BY_ROLE
    }
    characters_df = _assemble_character_rows(
        filtered_tables, filtered_tables[CHARACTER_DETAILS.name], names_by_role
    )
    return characters_df.orderBy(*map(F.asc_nulls_last, characters_df.columns)).limit(
        count
    )


def current_characters(tables: StoredTables) -> DataFrame:
    """Return one row per character with its latest version and its latest link in each role.

    The vault records neither reverts to an earlier value nor deletes, so the sequence A, B, A
    returns B. Ties between links from the same run are broken by the smallest name.
    """
    latest_first = F.desc(LOAD_TIMESTAMP)
    details_df = first_per_key(
        tables[CHARACTER_DETAILS.name], [_CHARACTER_HASH_KEY], [latest_first]
    )
    names_by_role = {
        role: first_per_key(
            _get_linked_names(tables, role), [_CHARACTER_HASH_KEY], [latest_first, role]
        )
        for role in _LINKS_BY_ROLE
    }
    return _assemble_character_rows(
        tables,
        details_df,
        names_by_role,
        F.col(LOAD_TIMESTAMP).alias("details_load_timestamp"),
    )


def build_point_in_time(tables: StoredTables, runs_df: DataFrame) -> DataFrame:
    """Build a point-in-time (PIT) table with a row per ``load_ts`` and character loaded by then.

    Each row references the character's latest version, its current location and that location's
    latest version, or null where none existed. As-of queries then need only equi-joins.
    """
    location_key = LOCATION.hash_column
    events_df = union_all(
        [
            tables[CHARACTER.name].select(
                _CHARACTER_HASH_KEY, LOAD_TIMESTAMP, F.lit(True).alias("known")
            ),
            tables[CHARACTER_DETAILS.name].select(
                _CHARACTER_HASH_KEY,
                LOAD_TIMESTAMP,
                F.col(LOAD_TIMESTAMP).alias("details_load_timestamp"),
            ),
            tables[CURRENT_LOCATION_LINK.name].select(
                _CHARACTER_HASH_KEY, LOAD_TIMESTAMP, location_key
            ),
        ]
    )
    state_columns = ("known", "details_load_timestamp", location_key)
    forward_fill_window = Window.partitionBy(_CHARACTER_HASH_KEY).orderBy(
        LOAD_TIMESTAMP
    )
    states_df = (
        events_df.groupBy(_CHARACTER_HASH_KEY, LOAD_TIMESTAMP)
        .agg(*[F.min(name).alias(name) for name in state_columns])
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(forward_fill_window)
                for name in state_columns
            }
        )
    )
    timeline = _build_timeline(runs_df, events_df, tables[LOCATION_DETAILS.name])
    characters_df = _expand_effective_versions(
        states_df, _CHARACTER_HASH_KEY, timeline
    ).filter("known")
    locations_df = _expand_effective_versions(
        tables[LOCATION_DETAILS.name], location_key, timeline
    ).select(
        location_key, "as_of", F.col(LOAD_TIMESTAMP).alias("location_load_timestamp")
    )
    return characters_df.join(locations_df, [location_key, "as_of"], "left").select(
        "as_of",
        _CHARACTER_HASH_KEY,
        "details_load_timestamp",
        location_key,
        "location_load_timestamp",
    )


def get_characters_as_of(tables: StoredTables, pit_df: DataFrame) -> DataFrame:
    """Join a ``build_point_in_time`` result to the vault to get the attributes as of each run."""
    joined_df = pit_df.join(_get_character_ids(tables), _CHARACTER_HASH_KEY)
    for satellite, timestamp_column in (
        (CHARACTER_DETAILS, "details_load_timestamp"),
        (LOCATION_DETAILS, "location_load_timestamp"),
    ):
        versions_df = tables[satellite.name].withColumnRenamed(
            LOAD_TIMESTAMP, timestamp_column
        )
        joined_df = joined_df.join(
            versions_df, [satellite.hash_column, timestamp_column], "left"
        )
    return joined_df.select(
        "as_of", "character_id", *_DETAIL_COLUMNS, "location_name", "location_url"
    )


def _build_timeline(runs_df: DataFrame, *loaded_dfs: DataFrame) -> Materialized:
    """Index the distinct run and load timestamps by ``tick``, setting ``as_of`` only for runs."""
    run_timestamps_df = runs_df.select(
        F.col("load_ts").alias(LOAD_TIMESTAMP), F.col("load_ts").alias("as_of")
    )
    timestamps_df = union_all(
        [run_timestamps_df, *(df.select(LOAD_TIMESTAMP) for df in loaded_dfs)]
    )
    distinct_df = timestamps_df.groupBy(LOAD_TIMESTAMP).agg(
        F.max("as_of").alias("as_of")
    )
    return Materialized(with_row_index(distinct_df, [LOAD_TIMESTAMP], "tick"))


def _expand_effective_versions(
    versions_df: DataFrame, key_column: str, timeline: Materialized
) -> DataFrame:
    """Explode each version into a row per run (``as_of``) at which it was its key's latest."""
    timeline_df = broadcast_if_small(timeline)
    end_index = F.lead("tick", 1, timeline.count).over(
        Window.partitionBy(key_column).orderBy(LOAD_TIMESTAMP)
    )
    return (
        versions_df.join(timeline_df.drop("as_of"), LOAD_TIMESTAMP)
        .withColumn("until", end_index)
        .withColumn("tick", F.explode(F.sequence("tick", F.col("until") - 1)))
        .join(timeline_df.select("tick", "as_of").dropna(), "tick")
    )


def _get_character_ids(tables: StoredTables) -> DataFrame:
    return tables[CHARACTER.name].select(
        _CHARACTER_HASH_KEY, F.col(CHARACTER.key_column).alias("character_id")
    )


def _get_linked_names(tables: StoredTables, role: str) -> DataFrame:
    link = _LINKS_BY_ROLE[role]
    target_hub = link.ends[-1].hub
    names_df = tables[target_hub.name].select(
        target_hub.hash_column, F.col(target_hub.key_column).alias(role)
    )
    return (
        tables[link.name]
        .join(names_df, target_hub.hash_column)
        .select(_CHARACTER_HASH_KEY, LOAD_TIMESTAMP, role)
    )


def _assemble_character_rows(
    tables: StoredTables,
    details_df: DataFrame,
    names_by_role: Mapping[str, DataFrame],
    *extra_columns: Column
) -> DataFrame:
    joined_df = _get_character_ids(tables).join(details_df, _CHARACTER_HASH_KEY)
    for role, names_df in names_by_role.items():
        joined_df = joined_df.join(
            names_df.select(_CHARACTER_HASH_KEY, role), _CHARACTER_HASH_KEY, "left"
        )
    return joined_df.select(
        "character_id", *_DETAIL_COLUMNS, *names_by_role, *extra_columns
    )
