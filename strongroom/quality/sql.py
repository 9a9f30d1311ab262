"""Expected results of the data quality queries, written independently in DuckDB SQL for tests."""

from strongroom.functions.sql import (
    DETAIL_COLUMNS,
    DETAILS_TEXT,
    STATES_CTE,
    clean,
    key,
)
from strongroom.schemas import STAGING
from strongroom.vault.sql import (
    DETAIL_MAX_LENGTHS,
    DETAILS_WITHIN_LIMITS,
    LINKS,
    TRIMMED_COLUMN_LIMITS,
    location_mentions_sql,
    single_run_sql,
    build_vault_ctes,
)

_STAGING_LOCATION_MENTIONS = location_mentions_sql(single_run_sql("stg_characters"))
_SNAPSHOT_LOCATION_MENTIONS = location_mentions_sql("character_snapshots")
_TRIMMED_MAX_LENGTHS = {
    column: max_length for column, (max_length, _) in TRIMMED_COLUMN_LIMITS.items()
}

CHECK_UNIQUE_KEYS = f"""
    SELECT 'satellite_' || entity || '_details' AS table_name,
           md5(entity || '|' || business_key) AS hash_key, business_key, candidates
    FROM (SELECT 'character' AS entity, id::VARCHAR AS business_key, count(id) AS candidates
          FROM stg_characters GROUP BY id
          UNION ALL
          SELECT 'location', lower(spelling), count(DISTINCT spelling)
          FROM {_STAGING_LOCATION_MENTIONS} GROUP BY lower(spelling))
    WHERE candidates > 1"""

CHECK_NOT_NULL = " UNION ".join(
    f"""SELECT record_seq, '{column}' AS column_name, load_ts
        FROM character_snapshots WHERE {column} IS NULL"""
    for column in ("id", "species", "origin_name", "location_name")
)

_LINK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""SELECT 'link_{relation}', unnest(['hub_character', 'hub_{entity}']), unnest([near, far])
        FROM (SELECT DISTINCT id::VARCHAR AS near, {key(column)} AS far
              FROM stg_characters WHERE id IS NOT NULL)"""
    for relation, (column, entity) in LINKS.items()
)

CHECK_REFERENCES = f"""
    WITH hubs(hub_table, missing_key) AS (
        SELECT 'hub_character', id::VARCHAR FROM character_snapshots
        UNION SELECT 'hub_species', {key("species")} FROM character_snapshots
        UNION SELECT 'hub_location', lower(spelling) FROM {_SNAPSHOT_LOCATION_MENTIONS}),
    pointers(child_table, hub_table, missing_key) AS (
        SELECT DISTINCT 'satellite_character_details', 'hub_character', id::VARCHAR
        FROM stg_characters WHERE id IS NOT NULL
        UNION ALL
        SELECT DISTINCT 'satellite_location_details', 'hub_location', lower(spelling)
        FROM {_STAGING_LOCATION_MENTIONS}
        UNION ALL {_LINK_FOREIGN_KEYS})
    SELECT child_table, hub_table, missing_key, count(*) AS orphan_rows
    FROM pointers ANTI JOIN hubs USING (hub_table, missing_key) GROUP BY ALL"""

CHECK_LENGTHS = " UNION ".join(
    f"""SELECT record_seq, '{column}' AS column_name, {max_length} AS max_length,
               length({trim_func}({column}, ' '))::INTEGER AS actual_length
        FROM character_snapshots WHERE actual_length > {max_length}"""
    for trim_func, limits in (
        ("rtrim", DETAIL_MAX_LENGTHS),
        ("trim", _TRIMMED_MAX_LENGTHS),
    )
    for column, max_length in limits.items()
)

STRICT_VAULT_LOAD_VERDICT = f"""
    WITH people AS (
        SELECT load_ts, count(id) = 0 AS nobody, max(length({clean("species")})) <= 255 AS kinds_ok,
               count(id) = count(DISTINCT id) AND bool_and(id IS NULL OR ({DETAILS_WITHIN_LIMITS}))
                   AS details_ok
        FROM character_snapshots GROUP BY load_ts),
    places AS (
        SELECT load_ts, max(length(spelling)) <= 255 AS names_ok,
               count(*) = count(DISTINCT lower(spelling))
                   AND coalesce(max(length(address)), 0) <= 500 AS versions_ok
        FROM (SELECT load_ts, spelling, max(address) AS address FROM {_SNAPSHOT_LOCATION_MENTIONS} GROUP BY ALL)
        GROUP BY load_ts)
    UNPIVOT (
        SELECT load_ts, true AS hub_character, names_ok AS hub_location, kinds_ok AS hub_species,
               details_ok AS satellite_character_details,
               names_ok AND versions_ok AS satellite_location_details,
               names_ok OR nobody AS link_character_origin,
               names_ok OR nobody AS link_character_current_location,
               kinds_ok OR nobody AS link_character_species
        FROM people JOIN places USING (load_ts))
    ON COLUMNS(* EXCLUDE (load_ts)) INTO NAME table_name VALUE accepted"""

RECONCILE_VAULT_WITH_STAGING = f"""
    WITH {build_vault_ctes()},
    stored AS (
        SELECT character_business_key AS character_id,
               list(hashdiff ORDER BY s.load_timestamp DESC) AS kept
        FROM hub_character LEFT JOIN satellite_character_details s USING (character_hash_key)
        GROUP BY ALL),
    staged AS (
        SELECT id AS character_id, list(DISTINCT md5({DETAILS_TEXT})) AS offered
        FROM stg_characters WHERE id IS NOT NULL GROUP BY ALL)
    SELECT character_id,
           CASE WHEN kept IS NULL THEN 'not_in_vault' WHEN offered IS NULL THEN 'not_in_staging'
                WHEN NOT list_has_all(kept, offered) THEN 'unseen_version'
                WHEN offered <> kept[:1] THEN 'older_version' END AS finding
    FROM stored FULL JOIN staged USING (character_id) WHERE finding IS NOT NULL"""

_STATE_COMPARISON_CTE = f"""
    compared AS (
        SELECT *, lag(load_ts) OVER timeline AS previous_load_ts,
               lag(joined) OVER timeline AS previous_joined,
               lag(parts) OVER timeline AS previous_parts
        FROM (SELECT id AS character_id, load_ts, {DETAILS_TEXT} AS joined,
                     [{", ".join(DETAIL_COLUMNS)}] AS parts FROM states)
        WINDOW timeline AS (PARTITION BY character_id ORDER BY load_ts))"""

HASHDIFF_BLIND_SPOTS = f"""
    WITH {STATES_CTE}, {_STATE_COMPARISON_CTE}
    SELECT character_id, load_ts, previous_load_ts,
           if([coalesce(x, '') FOR x IN parts] = [coalesce(x, '') FOR x IN previous_parts],
              'null_or_empty', 'delimiter') AS cause
    FROM compared WHERE joined = previous_joined AND parts IS DISTINCT FROM previous_parts"""

REVERTED_VERSIONS = f"""
    WITH {STATES_CTE}, {_STATE_COMPARISON_CTE}
    SELECT c.character_id, c.load_ts, min(e.load_ts) AS first_load_ts
    FROM compared c JOIN compared e
      ON e.character_id = c.character_id AND e.joined = c.joined AND e.load_ts < c.load_ts
    WHERE c.joined <> c.previous_joined GROUP BY ALL"""

BUSINESS_KEY_SPELLINGS = f"""
    SELECT *, mentions = max(mentions) OVER same_key AS is_commonest
    FROM (SELECT entity, {key("spelling")} AS business_key, spelling, count(*) AS mentions
          FROM (SELECT unnest(['location', 'location', 'species']) AS entity,
                       unnest([origin_name, location_name, species]) AS spelling
                FROM stg_characters)
          GROUP BY ALL)
    WINDOW same_key AS (PARTITION BY entity, business_key)
    QUALIFY count(*) OVER same_key > 1"""

DATA_QUALITY_BY_RUN = """
    SELECT load_ts, count(*) AS row_cnt,
           count(*) FILTER (coalesce(origin_name, '') IN ('', 'unknown')) AS missing_origin_cnt,
           count(*) FILTER (coalesce(location_name, '') IN ('', 'unknown')) AS missing_location_cnt,
           count(*) FILTER (coalesce(type, '') = '') AS missing_type_cnt,
           count(*) - count(id) AS null_id_cnt, count(id) - count(DISTINCT id) AS surplus_id_cnt,
           count(*) FILTER (arrived_at > load_ts + INTERVAL 24 HOUR) AS late_cnt
    FROM character_snapshots GROUP BY load_ts"""

PROFILE_STAGING_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name,
               coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS null_cnt,
               coalesce(sum(n) FILTER (trim(v, ' ') = ''), 0)::BIGINT AS blank_cnt,
               count(v) AS distinct_cnt, max(length(v))::INTEGER AS max_length,
               first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
               coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_cnt
        FROM (SELECT {column}::VARCHAR AS v, count(*) AS n FROM stg_characters GROUP BY ALL)"""
    for column in STAGING.names
)
