"""Independent DuckDB SQL implementations of the vault queries, used as references in tests."""

from strongroom.functions.sql import (
    DETAIL_COLUMNS,
    DETAILS_TEXT,
    pipe_join_sql,
    clean,
    key,
    pieces,
)

# Maps each link to the source column with its target business key, and the hub it references.
LINKS = {
    "character_origin": ("origin_name", "location"),
    "character_current_location": ("location_name", "location"),
    "character_species": ("species", "species"),
}

TABLES = (
    "hub_character",
    "hub_location",
    "hub_species",
    "satellite_character_details",
    "satellite_location_details",
    *(f"link_{relation}" for relation in LINKS),
)

# Maximum length in the vault for each of these staging columns.
DETAIL_MAX_LENGTHS = {
    "name": 255,
    "status": 100,
    "gender": 100,
    "type": 255,
    "image": 500,
    "url": 500,
    "created": 100,
}

DETAILS_WITHIN_LIMITS = " AND ".join(
    f"coalesce(length(rtrim({column}, ' ')), 0) <= {max_length}"
    for column, max_length in DETAIL_MAX_LENGTHS.items()
)

_RECORD_SOURCE_EXPR = "'character API' AS record_source"
_HISTORY_TABLE = "character_snapshots"


def single_run_sql(staging_table: str) -> str:
    """Return SQL that reads a staging table as a single run with a constant sequence number."""
    return f"(SELECT *, TIMESTAMP '2026-01-01' AS load_ts, 0 AS record_seq FROM {staging_table})"


def location_mentions_sql(source: str, leading_columns: str = "") -> str:
    """Return SQL that unpivots both location roles into one row each.

    Rows have ``load_ts``, the cleaned name as ``spelling`` and the trimmed URL as ``address``.
    """
    return f"""(
        SELECT {leading_columns} load_ts,
               unnest([{clean("origin_name")}, {clean("location_name")}]) AS spelling,
               nullif(trim(unnest([origin_url, location_url]), ' '), '') AS address
        FROM {source})"""


def _character_hub_sql(source: str) -> str:
    return f"""
    SELECT md5(concat('character|', id)) AS character_hash_key, id AS character_business_key,
           min(load_ts) AS load_timestamp, {_RECORD_SOURCE_EXPR}
    FROM {source} GROUP BY id HAVING count(id) > 0"""


def _name_hub_sql(source: str, entity: str, *columns: str) -> str:
    return f"""
    SELECT md5(concat('{entity}|', lower(spelling))) AS {entity}_hash_key,
           spelling AS {entity}_business_key, load_ts AS load_timestamp, {_RECORD_SOURCE_EXPR}
    FROM (SELECT load_ts, unnest([{", ".join(map(clean, columns))}]) AS spelling FROM {source})
    WHERE length(spelling) <= 255
    QUALIFY row_number() OVER (PARTITION BY lower(spelling) ORDER BY load_ts, spelling) = 1"""


def _link_sql(source: str, relation: str) -> str:
    column, entity = LINKS[relation]
    return f"""
    SELECT md5(concat('{relation}|', id, '|', far)) AS {relation}_hash_key,
           md5(concat('character|', id)) AS character_hash_key,
           md5(concat('{entity}|', far)) AS {entity}_hash_key, load_timestamp, {_RECORD_SOURCE_EXPR}
    FROM (SELECT id, {key(column)} AS far, min(load_ts) AS load_timestamp FROM {source}
          WHERE id IS NOT NULL AND length({clean(column)}) <= 255 GROUP BY ALL)"""


def _character_satellite_sql(source: str) -> str:
    return f"""
    SELECT md5(concat('character|', id)) AS character_hash_key, load_ts AS load_timestamp,
           {_RECORD_SOURCE_EXPR}, hashdiff, name[:255] AS character_name, status[:100] AS status,
           gender[:100] AS gender, type[:255] AS type, image[:500] AS image,
           url[:500] AS character_url, created[:100] AS created, episode
    FROM (SELECT *, md5({DETAILS_TEXT}) AS hashdiff FROM {source}
          WHERE id IS NOT NULL AND {DETAILS_WITHIN_LIMITS}
          QUALIFY row_number() OVER (
              PARTITION BY id, load_ts
              ORDER BY record_seq DESC, name NULLS LAST, status NULLS LAST, gender NULLS LAST) = 1)
    QUALIFY load_ts = min(load_ts) OVER (PARTITION BY id, hashdiff)"""


def _location_satellite_sql(source: str) -> str:
    return f"""
    SELECT md5(concat('location|', lower(spelling))) AS location_hash_key,
           min(load_ts) AS load_timestamp, {_RECORD_SOURCE_EXPR},
           md5({pipe_join_sql("spelling", "address")}) AS hashdiff,
           spelling AS location_name, address AS location_url
    FROM (SELECT load_ts, spelling, max(address) AS address FROM {location_mentions_sql(source)}
          WHERE length(spelling) <= 255 AND coalesce(length(address), 0) <= 500
          GROUP BY load_ts, spelling
          QUALIFY spelling = min(spelling) OVER (PARTITION BY load_ts, lower(spelling)))
    GROUP BY spelling, address"""


def build_vault_ctes(source: str = _HISTORY_TABLE) -> str:
    """Return common table expressions for the eight vault tables after loading ``source``."""
    queries = [
        _character_hub_sql(source),
        _name_hub_sql(source, "location", "origin_name", "location_name"),
        _name_hub_sql(source, "species", "species"),
        _character_satellite_sql(source),
        _location_satellite_sql(source),
        *(_link_sql(source, relation) for relation in LINKS),
    ]
    return ",\n".join(f"{name} AS ({query})" for name, query in zip(TABLES, queries))


def _linked_names_sql(relation: str) -> str:
    """Return SQL listing the names linked to version ``v``, latest first, or ``[NULL]`` if none."""
    entity = LINKS[relation][1]
    return f"""coalesce((
        SELECT list({entity}_business_key ORDER BY l.load_timestamp DESC, {entity}_business_key)
        FROM link_{relation} l JOIN hub_{entity} USING ({entity}_hash_key)
        WHERE l.character_hash_key = v.character_hash_key), [NULL])"""


_CHARACTER_DETAILS_CTE = f"""
    described AS (
        SELECT character_business_key AS character_id, character_name, status, gender,
               {_linked_names_sql("character_species")} AS kinds,
               {_linked_names_sql("character_origin")} AS origins,
               {_linked_names_sql("character_current_location")} AS places, v.load_timestamp
        FROM satellite_character_details v JOIN hub_character USING (character_hash_key))"""

_CHARACTER_COMBINATIONS_SQL = """
    SELECT character_id, character_name, status, gender, species, origin_location, current_location
    FROM described, unnest(kinds) a(species), unnest(origins) b(origin_location),
         unnest(places) c(current_location)"""

LOAD_HUB_CHARACTER = _character_hub_sql(_HISTORY_TABLE)
LOAD_HUB_LOCATION = _name_hub_sql(
    _HISTORY_TABLE, "location", "origin_name", "location_name"
)
LOAD_HUB_SPECIES = _name_hub_sql(_HISTORY_TABLE, "species", "species")
LOAD_SATELLITE_CHARACTER_DETAILS = _character_satellite_sql(_HISTORY_TABLE)
LOAD_SATELLITE_LOCATION_DETAILS = _location_satellite_sql(_HISTORY_TABLE)
LOAD_LINK_CHARACTER_ORIGIN = _link_sql(_HISTORY_TABLE, "character_origin")
LOAD_LINK_CHARACTER_CURRENT_LOCATION = _link_sql(
    _HISTORY_TABLE, "character_current_location"
)
LOAD_LINK_CHARACTER_SPECIES = _link_sql(_HISTORY_TABLE, "character_species")

RECONSTRUCT_FIRST_CHARACTERS = f"""
    WITH {build_vault_ctes(single_run_sql("stg_characters"))}, {_CHARACTER_DETAILS_CTE}
    {_CHARACTER_COMBINATIONS_SQL} ORDER BY ALL NULLS LAST LIMIT 10"""

RECONSTRUCT_CHARACTER_HISTORY = (
    f"WITH {build_vault_ctes()}, {_CHARACTER_DETAILS_CTE} {_CHARACTER_COMBINATIONS_SQL}"
)

CURRENT_CHARACTERS_FROM_VAULT = f"""
    WITH {build_vault_ctes()}, {_CHARACTER_DETAILS_CTE}
    SELECT character_id, character_name, status, gender, kinds[1] AS species,
           origins[1] AS origin_location, places[1] AS current_location,
           load_timestamp AS details_load_timestamp
    FROM described
    QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY character_id)"""

POINT_IN_TIME_TABLE = f"""
    WITH {build_vault_ctes()},
    known AS (
        SELECT as_of, h.character_hash_key,
               (SELECT max(s.load_timestamp) FROM satellite_character_details s
                WHERE s.character_hash_key = h.character_hash_key AND s.load_timestamp <= as_of)
                   AS details_load_timestamp,
               (SELECT first(location_hash_key ORDER BY l.load_timestamp DESC, location_hash_key)
                FROM link_character_current_location l
                WHERE l.character_hash_key = h.character_hash_key AND l.load_timestamp <= as_of)
                   AS location_hash_key
        FROM (SELECT DISTINCT load_ts AS as_of FROM character_snapshots)
        JOIN hub_character h ON h.load_timestamp <= as_of)
    SELECT *, (SELECT max(s.load_timestamp) FROM satellite_location_details s
               WHERE s.location_hash_key = k.location_hash_key AND s.load_timestamp <= as_of)
                  AS location_load_timestamp
    FROM known k"""

CHARACTERS_AS_OF_EACH_RUN = f"""
    WITH {build_vault_ctes()}
    SELECT as_of, character_business_key AS character_id, character_name, status, gender,
           location_name, location_url
    FROM ({POINT_IN_TIME_TABLE}) p JOIN hub_character h USING (character_hash_key)
    ASOF LEFT JOIN satellite_character_details c
      ON c.character_hash_key = p.character_hash_key AND as_of >= c.load_timestamp
    ASOF LEFT JOIN satellite_location_details l
      ON l.location_hash_key = p.location_hash_key AND as_of >= l.load_timestamp"""

# Maps each trimmed staging column to its maximum length in the vault and its target tables.
TRIMMED_COLUMN_LIMITS = {
    "species": (255, ["hub_species", "link_character_species"]),
    "origin_name": (
        255,
        ["hub_location", "satellite_location_details", "link_character_origin"],
    ),
    "origin_url": (500, ["satellite_location_details"]),
    "location_name": (
        255,
        [
            "hub_location",
            "satellite_location_details",
            "link_character_current_location",
        ],
    ),
    "location_url": (500, ["satellite_location_details"]),
}

_DETAIL_COLUMN_LIMITS = {
    c: (max_length, ["satellite_character_details"])
    for c, max_length in DETAIL_MAX_LENGTHS.items()
}

_LENGTH_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT load_ts, unnest({tables}), '{column}_too_long' FROM fetched
        WHERE length({trim_function}({column}, ' ')) > {max_length}"""
    for trim_function, limits in (
        ("rtrim", _DETAIL_COLUMN_LIMITS),
        ("trim", TRIMMED_COLUMN_LIMITS),
    )
    for column, (max_length, tables) in limits.items()
)

VAULT_QUARANTINE_REPORT = f"""
    WITH fetched AS MATERIALIZED (SELECT DISTINCT * FROM character_snapshots),
    refused(load_timestamp, table_name, reason) AS (
        {_LENGTH_VIOLATIONS_SQL}
        UNION ALL
        SELECT load_ts, 'satellite_character_details', 'competing_version'
        FROM (SELECT *, [{", ".join(DETAIL_COLUMNS)}] AS parts FROM fetched
              WHERE id IS NOT NULL AND {DETAILS_WITHIN_LIMITS})
        QUALIFY parts IS DISTINCT FROM arg_max(parts, record_seq) OVER (PARTITION BY id, load_ts)
        UNION ALL
        SELECT load_ts, 'satellite_location_details', 'competing_version'
        FROM (SELECT DISTINCT load_ts, record_seq FROM {location_mentions_sql("fetched", "record_seq,")}
              WHERE length(spelling) <= 255 AND coalesce(length(address), 0) <= 500
              QUALIFY spelling > min(spelling) OVER (PARTITION BY load_ts, lower(spelling))))
    SELECT *, count(*) AS records FROM refused GROUP BY ALL"""

_ON_TIME_SNAPSHOTS = (
    "(SELECT * FROM character_snapshots WHERE arrived_at <= load_ts + INTERVAL 24 HOUR)"
)

BACKFILL_LATE_SATELLITE_ROWS = f"""
    SELECT character_hash_key, hashdiff,
           CASE WHEN a.load_timestamp IS NULL THEN 'added'
                WHEN b.load_timestamp IS NULL THEN 'removed' ELSE 'redated' END AS action,
           a.load_timestamp AS old_load_timestamp, b.load_timestamp AS new_load_timestamp
    FROM ({_character_satellite_sql(_ON_TIME_SNAPSHOTS)}) a
    FULL JOIN ({LOAD_SATELLITE_CHARACTER_DETAILS}) b USING (character_hash_key, hashdiff)
    WHERE a.load_timestamp IS DISTINCT FROM b.load_timestamp"""

_SECOND_RUN_TIMESTAMP = (
    "(SELECT DISTINCT load_ts FROM character_snapshots ORDER BY 1 LIMIT 1 OFFSET 1)"
)

_ROW_VERSIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, #1 AS hash_key, load_timestamp,
               {"hashdiff" if table.startswith("satellite") else "''"} AS version FROM {table}"""
    for table in TABLES
)

RETRACT_VAULT_RUN = f"""
    SELECT table_name, hash_key, if(b.load_timestamp IS NULL, 'removed', 'redated') AS action,
           b.load_timestamp AS new_load_timestamp
    FROM (WITH {build_vault_ctes()} {_ROW_VERSIONS_SQL}) a
    LEFT JOIN (WITH {build_vault_ctes(f"(FROM {_HISTORY_TABLE} WHERE load_ts <> {_SECOND_RUN_TIMESTAMP})")} {_ROW_VERSIONS_SQL}) b
        USING (table_name, hash_key, version)
    WHERE a.load_timestamp = {_SECOND_RUN_TIMESTAMP}"""

EPISODE_HUB_AND_LINK = f"""
    SELECT md5(concat('character_episode|', id, '|', listed)) AS character_episode_hash_key,
           md5(concat('character|', id)) AS character_hash_key,
           md5(concat('episode|', listed)) AS episode_hash_key,
           listed AS episode_business_key, min(load_ts) AS load_timestamp
    FROM (SELECT id, load_ts, unnest({pieces("episode")}) AS listed FROM character_snapshots)
    WHERE id IS NOT NULL GROUP BY id, listed"""

MODEL_DRIVEN_ORDER_VAULT = f"""
    WITH keys(kind, subject, business_key) AS (
        SELECT 'hub', 'customer', c_custkey::VARCHAR FROM customer
        UNION SELECT 'hub', 'customer', o_custkey::VARCHAR FROM orders
        UNION SELECT 'hub', 'order', o_orderkey::VARCHAR FROM orders
        UNION SELECT 'hub', 'order', l_orderkey::VARCHAR FROM lineitem
        UNION SELECT 'hub', 'part', l_partkey::VARCHAR FROM lineitem
        UNION SELECT 'hub', 'supplier', l_suppkey::VARCHAR FROM lineitem
        UNION SELECT 'link', 'order_customer', o_orderkey || '|' || o_custkey FROM orders
        UNION SELECT 'link', 'order_part_supplier',
                     l_orderkey || '|' || l_partkey || '|' || l_suppkey FROM lineitem)
    SELECT kind || '_' || subject AS table_name, md5(subject || '|' || business_key) AS hash_key,
           NULL::VARCHAR AS hashdiff
    FROM keys WHERE business_key IS NOT NULL
    UNION ALL
    SELECT 'satellite_customer_details', md5('customer|' || c_custkey),
           md5({pipe_join_sql("c_name", "c_nationkey", "c_mktsegment")})
    FROM customer"""
