"""DuckDB batch SQL that gives the expected result of each streaming query, for use in tests."""

from strongroom.functions.sql import DETAILS_TEXT, LATEST_CTE, key
from strongroom.ingest.sql import UNPACK_PAGES, staging_sql
from strongroom.marts.sql import species_survival_sql

STREAM_PAGES_TO_STAGING = staging_sql(UNPACK_PAGES, leading='landing_id, "position",')

STREAM_CHARACTER_VERSIONS = f"""
    SELECT md5(concat('character|', id)) AS character_hash_key, md5({DETAILS_TEXT}) AS hashdiff,
           min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts,
           count(DISTINCT load_ts) AS runs_seen
    FROM character_snapshots WHERE id IS NOT NULL GROUP BY ALL"""

STREAM_SPECIES_SURVIVAL = (
    f"WITH {LATEST_CTE} {species_survival_sql('latest', 'BIGINT')}"
)

STREAM_LOCATION_MOVES = f"""
    SELECT record_seq, id AS character_id, load_ts,
           lag(to_key) OVER (PARTITION BY id ORDER BY load_ts, record_seq) AS from_key, to_key
    FROM (SELECT DISTINCT record_seq, id, load_ts, {key("location_name")} AS to_key
          FROM character_snapshots WHERE id IS NOT NULL)
    QUALIFY from_key <> to_key"""

STREAM_FETCH_HEALTH = """
    SELECT date_trunc('hour', requested_at) AS window_start, count(*) AS requests,
           count(*) FILTER (http_status IS NULL OR http_status >= 400 OR elapsed_ms > 30000)
               AS failures,
           count(*) FILTER (http_status = 429) AS throttled,
           avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
    FROM api_responses GROUP BY ALL"""
