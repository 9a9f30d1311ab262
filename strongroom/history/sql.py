"""Independent DuckDB SQL reference implementations of the history queries, used by the tests."""

from strongroom.functions.sql import LATEST_CTE, RUNS_CTE, STATES_CTE, key
from strongroom.schemas import STAGING

_TRACKED_COLUMNS_SQL = "name, status, species, type, gender, origin_name, location_name"

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in STAGING.names[1:]
)

# Each state carried forward to the next run's load_ts.
_CARRIED_FORWARD_CTE = """
    carried AS (
        SELECT s.* REPLACE (r.next_ts AS load_ts)
        FROM states s JOIN runs r ON r.load_ts = s.load_ts WHERE r.next_ts IS NOT NULL)"""

SNAPSHOT_CHANGE_FEED = f"""
    WITH {STATES_CTE}, {RUNS_CTE}, {_CARRIED_FORWARD_CTE}
    SELECT * FROM (
        SELECT coalesce(a.load_ts, b.load_ts) AS load_ts, coalesce(a.id, b.id) AS character_id,
               CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete'
                    ELSE 'update' END AS change,
               CASE WHEN a.id = b.id THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
        FROM carried a FULL JOIN states b ON a.id = b.id AND a.load_ts = b.load_ts)
    WHERE changed_columns IS DISTINCT FROM ''"""

CHARACTER_DIMENSION_HISTORY = f"""
    WITH {STATES_CTE}
    SELECT id AS character_id, (row_number() OVER timeline)::INTEGER AS version_no,
           load_ts AS valid_from, lead(load_ts) OVER timeline AS valid_to, {_TRACKED_COLUMNS_SQL}
    FROM (SELECT * FROM states
          QUALIFY [{_TRACKED_COLUMNS_SQL}]
              IS DISTINCT FROM lag([{_TRACKED_COLUMNS_SQL}]) OVER (PARTITION BY id ORDER BY load_ts))
    WINDOW timeline AS (PARTITION BY id ORDER BY load_ts)"""

CHARACTER_PRESENCE = f"""
    WITH {STATES_CTE}, {RUNS_CTE}
    SELECT s.id AS character_id, min(s.load_ts) AS first_load_ts, max(s.load_ts) AS last_load_ts,
           count(*) AS runs_seen, count(*) - count(earlier.id) - 1 AS "returns",
           last(r.next_ts ORDER BY s.load_ts) AS gone_since
    FROM states s JOIN runs r ON r.load_ts = s.load_ts
    LEFT JOIN states earlier ON earlier.id = s.id AND earlier.load_ts = r.previous_ts
    GROUP BY s.id"""

STATUS_TRANSITIONS = f"""
    WITH {STATES_CTE},
    steps AS (
        SELECT species_key, from_status,
               lead(from_status) OVER (PARTITION BY id ORDER BY load_ts) AS to_status
        FROM (SELECT id, load_ts, {key("species")} AS species_key,
                     if(status IN ('Alive', 'Dead', 'unknown'), status, 'other') AS from_status
              FROM states))
    SELECT *, transitions / sum(transitions) OVER (PARTITION BY species_key, from_status) AS share
    FROM (SELECT *, count(*) AS transitions FROM steps WHERE to_status IS NOT NULL GROUP BY ALL)"""

LOCATION_LINK_EFFECTIVITY = f"""
    WITH {STATES_CTE}, {RUNS_CTE},
    visits AS (
        SELECT id, {key("location_name")} AS location_key, runs.*
        FROM states JOIN runs ON runs.load_ts = states.load_ts),
    openings AS (
        SELECT * FROM visits v WHERE NOT EXISTS (
            SELECT 1 FROM visits o
            WHERE o.id = v.id AND o.location_key = v.location_key AND o.load_ts = v.previous_ts))
    SELECT v.id AS character_id, o.load_ts AS valid_from,
           last(v.next_ts ORDER BY v.load_ts) AS valid_to, o.location_key,
           count(*)::INTEGER AS runs
    FROM visits v ASOF JOIN openings o ON o.id = v.id AND v.load_ts >= o.load_ts
    GROUP BY v.id, o.load_ts, o.location_key"""

LOCATION_POPULATION_BY_RUN = f"""
    WITH {STATES_CTE}, {RUNS_CTE}, {_CARRIED_FORWARD_CTE},
    present AS (SELECT id, load_ts, {key("location_name")} AS location_key, 1 AS now FROM states),
    past AS (SELECT id, load_ts, {key("location_name")} AS location_key, 1 AS was FROM carried)
    SELECT *, (rank() OVER (PARTITION BY load_ts ORDER BY residents DESC))::INTEGER
               AS population_rank
    FROM (SELECT load_ts, location_key, count(now) AS residents,
                 count(*) - count(was) AS arrivals, count(*) - count(now) AS departures
          FROM present FULL JOIN past USING (id, load_ts, location_key) GROUP BY ALL)"""

UPSERT_CURRENT_CHARACTERS = f"""
    WITH {LATEST_CTE}
    SELECT {", ".join(STAGING.names)}, load_ts, record_seq, first_load_ts FROM latest"""
