"""Expected results of the end-to-end queries, written independently in DuckDB SQL for tests."""

from strongroom.ingest.sql import (
    CHECK_REQUIRED_FIELDS,
    CRAWLS_CTE,
    FLATTEN_CHARACTERS,
    LINES_CTE,
    RECORD_FIELDS,
    UNPACK_PAGES,
    records_sql,
    staging_sql,
)
from strongroom.marts import sql as marts
from strongroom.vault.sql import TABLES, single_run_sql, build_vault_ctes

# Mart name -> (mart query, expression summed for its control total).
_MARTS = {
    "character_distribution": (marts.MART_CHARACTER_DISTRIBUTION, "cnt_characters"),
    "location_population": (marts.MART_LOCATION_POPULATION, "cnt_origin_characters"),
    "top_locations": (marts.MART_TOP_LOCATIONS, "total_characters"),
    "species_survival": (marts.MART_SPECIES_SURVIVAL, "alive_cnt"),
    "character_migration": (marts.MART_CHARACTER_MIGRATION, "is_moved::INTEGER"),
    "data_quality": (
        marts.MART_DATA_QUALITY,
        "missing_origin_cnt + missing_location_cnt + missing_type_cnt",
    ),
}

_VAULT_KEYS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, #1 AS hash_key, load_timestamp FROM {table}"
    for table in TABLES
)

_TABLE_NAMES = f"(SELECT unnest({list(TABLES)}) AS table_name)"

_COMPLETED_VISITS = """(
    SELECT * FROM visits JOIN outcomes USING (crawl_id) WHERE outcome = 'complete')"""

_LAST_RUN = "(SELECT * FROM character_snapshots QUALIFY load_ts = max(load_ts) OVER ())"

INGEST_API_TO_STAGING = f"WITH RECURSIVE {CRAWLS_CTE} {staging_sql(records_sql(_COMPLETED_VISITS, 'crawl_id'))}"

INGEST_PAGE_FILES_TO_STAGING = staging_sql(UNPACK_PAGES)

_ACCEPTED_RECORDS = f"""
    WITH {LINES_CTE}
    SELECT {RECORD_FIELDS}
    FROM (SELECT record AS item FROM lines JOIN ({CHECK_REQUIRED_FIELDS}) USING (batch_id)
          WHERE accepted AND record IS NOT NULL)"""

INGEST_EXTRACTS_TO_STAGING = staging_sql(_ACCEPTED_RECORDS)

LOAD_STAGING_TO_DATABASE = FLATTEN_CHARACTERS

REBUILD_VAULT = f"""
    WITH {build_vault_ctes(single_run_sql("stg_characters"))}
    SELECT table_name, count(hash_key) AS row_count
    FROM {_TABLE_NAMES} LEFT JOIN ({_VAULT_KEYS}) USING (table_name) GROUP BY table_name"""

LOAD_VAULT_INCREMENTAL = f"""
    WITH {build_vault_ctes()}
    SELECT load_ts, table_name, count(*) FILTER (load_timestamp = load_ts) AS rows_added,
           count(*) FILTER (load_timestamp <= load_ts) AS row_count
    FROM (SELECT DISTINCT load_ts, unnest({list(TABLES)}) AS table_name FROM character_snapshots)
    LEFT JOIN ({_VAULT_KEYS}) USING (table_name) GROUP BY ALL"""

BUILD_MARTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS mart_name, count(*) AS row_count,
               coalesce(sum({control_expr}), 0)::BIGINT AS control_total FROM ({mart_sql})"""
    for name, (mart_sql, control_expr) in _MARTS.items()
)

RUN_WAREHOUSE = f"""
    WITH stg_characters AS MATERIALIZED ({INGEST_PAGE_FILES_TO_STAGING})
    SELECT 'stg' AS layer, 'characters' AS table_name, count(*) AS row_count FROM stg_characters
    UNION ALL SELECT 'dv', table_name, row_count FROM ({REBUILD_VAULT})
    UNION ALL SELECT 'pres', mart_name, row_count FROM ({BUILD_MARTS})"""

_FIRST_RUN = (
    "(SELECT * FROM character_snapshots QUALIFY load_ts = min(load_ts) OVER ())"
)

# Phase -> (staging contents, source the vault was loaded from).
_PHASES = {
    "first": (_FIRST_RUN, _FIRST_RUN),
    "appended": (_LAST_RUN, "character_snapshots"),
    "rebuilt": ("main.stg_characters", single_run_sql("stg_characters")),
}

QUERY_WAREHOUSE_BY_NAME = " UNION ALL ".join(
    f"""SELECT '{phase}' AS phase, * FROM (
        WITH stg_characters AS MATERIALIZED (FROM {staging_source}), {build_vault_ctes(vault_source)}
        SELECT 'stg.characters' AS table_name, count(*) AS row_count FROM stg_characters
        UNION ALL SELECT 'pres.' || mart_name, row_count FROM ({BUILD_MARTS})
        UNION ALL SELECT 'dv.' || table_name, count(hash_key)
        FROM {_TABLE_NAMES} LEFT JOIN ({_VAULT_KEYS}) USING (table_name) GROUP BY ALL)"""
    for phase, (staging_source, vault_source) in _PHASES.items()
)

REPLACE_STAGING_REFRESH_MARTS = f"""
    SELECT 'stale' AS phase, * FROM ({marts.species_survival_sql(_LAST_RUN)})
    UNION ALL SELECT 'fresh', * FROM ({marts.MART_SPECIES_SURVIVAL})"""

RESUME_CRAWL_AFTER_STOP = f"WITH RECURSIVE {CRAWLS_CTE} SELECT * FROM outcomes"

RESUME_VAULT_LOAD_AFTER_STOP = f"WITH {build_vault_ctes()} {_VAULT_KEYS}"
