"""Brute-force DuckDB SQL reference implementations of the network queries, used by the tests."""

from strongroom.functions.sql import LATEST_CTE, key, pieces
from strongroom.vault.sql import location_mentions_sql

_MOVES_CTE = f"""
    trips AS (
        SELECT id, {key("origin_name")} AS a, {key("location_name")} AS b FROM stg_characters),
    moves AS (SELECT * FROM trips WHERE a <> b AND 'unknown' NOT IN (a, b))"""

_APPEARANCES_CTE = f"""
    appearances AS MATERIALIZED (
        SELECT DISTINCT id, unnest({pieces("episode")}) AS episode_url
        FROM stg_characters WHERE id IS NOT NULL)"""

# Labels each node with the smallest node reachable over the edges. Requires WITH RECURSIVE.
_MIN_REACHABLE_NODE_CTE = """
    smallest(node, label) USING KEY (node) AS (
        SELECT node, node FROM nodes
        UNION ALL
        SELECT e.b, min(s.label)
        FROM smallest s JOIN edges e ON e.a = s.node JOIN recurring.smallest r ON r.node = e.b
        WHERE s.label < r.label GROUP BY e.b)"""

MIGRATION_FLOWS = f"""
    WITH {_MOVES_CTE}, routes AS (SELECT a, b, count(DISTINCT id) AS n FROM moves GROUP BY ALL)
    SELECT r.a AS origin_key, r.b AS current_key, r.n AS characters,
           r.n - coalesce(back.n, 0) AS net_characters,
           r.n / sum(r.n) OVER (PARTITION BY r.a) AS origin_share
    FROM routes r LEFT JOIN routes back ON back.a = r.b AND back.b = r.a WHERE r.n > 0"""

MIGRATION_COMPONENTS = f"""
    WITH RECURSIVE {_MOVES_CTE},
    nodes AS (SELECT unnest([a, b]) AS node FROM trips EXCEPT SELECT 'unknown'),
    edges AS (SELECT a, b FROM moves UNION SELECT b, a FROM moves), {_MIN_REACHABLE_NODE_CTE}
    SELECT node AS location_key, label AS component,
           count(*) OVER (PARTITION BY label) AS component_size
    FROM smallest"""

_PAGERANK_STEPS = ",".join(
    f"""
    step{step + 1} AS MATERIALIZED (
        SELECT node, 0.15 / count(*) OVER () + 0.85 * (
                   coalesce(inflow, 0)
                   + (SELECT coalesce(sum(score), 0) FROM step{step} ANTI JOIN shares ON a = node)
                     / count(*) OVER ()) AS score
        FROM step0 LEFT JOIN (SELECT b, sum(score * share) AS inflow
                              FROM shares JOIN step{step} ON a = node GROUP BY b) ON b = node)"""
    for step in range(20)
)

LOCATION_PAGERANK = f"""
    WITH {_MOVES_CTE},
    shares AS MATERIALIZED (SELECT a, b, 1 / count(*) OVER (PARTITION BY a) AS share FROM moves),
    step0 AS MATERIALIZED (
        SELECT node, 1 / count(*) OVER () AS score
        FROM (SELECT DISTINCT unnest([a, b]) AS node FROM moves)), {_PAGERANK_STEPS}
    SELECT node AS location_key, score FROM step20"""

EPISODE_CAST_SUMMARY = f"""
    WITH {_APPEARANCES_CTE}
    SELECT episode_url, count(*) AS cast_size,
           count(*) FILTER (id IN (SELECT id FROM stg_characters WHERE status = 'Dead'))
               AS dead_cnt,
           count(*) FILTER (episodes = 1) AS only_here_cnt,
           (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS cast_rank
    FROM (SELECT *, count(*) OVER (PARTITION BY id) AS episodes FROM appearances)
    GROUP BY episode_url"""

CHARACTER_TOP_COSTARS = f"""
    WITH {_APPEARANCES_CTE}
    SELECT a.id AS character_id,
           (row_number() OVER (PARTITION BY a.id ORDER BY count(*) DESC, b.id))::INTEGER
               AS "position",
           b.id AS costar_id, count(*) AS shared_episodes
    FROM appearances a JOIN appearances b ON a.episode_url = b.episode_url AND a.id <> b.id
    GROUP BY a.id, b.id QUALIFY "position" <= 3"""

COSTAR_DISTANCE_TO_LEADS = f"""
    WITH RECURSIVE {_APPEARANCES_CTE},
    reached(id, distance, lead_id) USING KEY (id) AS (
        SELECT id, 0, id FROM appearances GROUP BY id HAVING count(*) >= 20
        UNION ALL
        SELECT b.id, min(distance) + 1, min(lead_id)
        FROM reached r JOIN appearances a ON a.id = r.id
        JOIN appearances b ON b.episode_url = a.episode_url
        WHERE b.id NOT IN (SELECT id FROM recurring.reached) GROUP BY b.id)
    SELECT id AS character_id, distance, lead_id
    FROM (SELECT DISTINCT id FROM stg_characters WHERE id IS NOT NULL)
    LEFT JOIN reached USING (id)"""

CHARACTER_SAME_AS_LINK = f"""
    WITH {LATEST_CTE}
    SELECT id AS character_id, min(id) OVER alike AS master_id, count(*) OVER alike AS group_size
    FROM latest WHERE {key("name")} <> 'unknown'
    WINDOW alike AS (PARTITION BY {key("name")}, {key("species")}, {key("origin_name")})
    QUALIFY group_size > 1"""

SIMILAR_LOCATION_NAMES = f"""
    WITH keys AS (
        SELECT lower(spelling) AS k, count(*) AS n
        FROM {location_mentions_sql("(SELECT DISTINCT * FROM character_snapshots)")}
        WHERE k <> 'unknown' GROUP BY k),
    cuts AS (
        SELECT k, n, left(k, cut) AS head, substr(k, cut + 1 + skip) AS tail
        FROM keys, unnest(range(length(k) + 1)) c(cut), unnest([0, 1]) s(skip))
    SELECT DISTINCT a.k AS key_a, b.k AS key_b, a.n AS mentions_a, b.n AS mentions_b
    FROM cuts a JOIN cuts b USING (head, tail) WHERE a.k < b.k"""

LOCATION_SAME_AS_GROUPS = f"""
    WITH RECURSIVE mentions AS (
        SELECT DISTINCT lower(spelling) AS node, address
        FROM {location_mentions_sql("character_snapshots")} WHERE node <> 'unknown'),
    nodes AS (SELECT DISTINCT node FROM mentions),
    edges AS (SELECT x.node AS a, y.node AS b FROM mentions x JOIN mentions y USING (address)),
    {_MIN_REACHABLE_NODE_CTE}
    SELECT node AS location_key, label AS master_key,
           count(*) OVER (PARTITION BY label) AS group_size
    FROM smallest"""
