"""Independent DuckDB SQL reference implementations of the mart queries, used by the tests."""

from strongroom.functions.sql import RUNS_CTE, key


def species_survival_sql(table: str, count_type: str = "INTEGER") -> str:
    """Return the species survival SQL for any table with species and status columns."""
    return f"""
    SELECT species,
           count(CASE status WHEN 'Alive' THEN 1 END)::{count_type} AS alive_cnt,
           count(CASE status WHEN 'Dead' THEN 1 END)::{count_type} AS dead_cnt,
           count(CASE status WHEN 'unknown' THEN 1 END)::{count_type} AS unknown_cnt,
           count(*)::{count_type} AS total_cnt
    FROM {table} GROUP BY ALL"""


MART_CHARACTER_DISTRIBUTION = """
    SELECT status, species, gender, count(*)::INTEGER AS cnt_characters
    FROM stg_characters GROUP BY ALL"""

MART_LOCATION_POPULATION = """
    SELECT place AS location_name,
           (SELECT count(*) FROM stg_characters s WHERE s.origin_name = place)::INTEGER
               AS cnt_origin_characters,
           (SELECT count(*) FROM stg_characters s WHERE s.location_name = place)::INTEGER
               AS cnt_current_characters
    FROM (SELECT DISTINCT unnest([origin_name, location_name]) AS place FROM stg_characters)
    WHERE place IS NOT NULL
    UNION ALL
    SELECT NULL, count(*)::INTEGER, 0 FROM stg_characters
    WHERE origin_name IS NULL HAVING count(*) > 0
    UNION ALL
    SELECT NULL, 0, count(*)::INTEGER FROM stg_characters
    WHERE location_name IS NULL HAVING count(*) > 0"""

MART_TOP_LOCATIONS = f"""
    WITH places(place, born, living) AS ({MART_LOCATION_POPULATION})
    SELECT place AS location_name, born + living AS total_characters,
           (SELECT 1 + count(*) FROM places o WHERE o.born > p.born)::INTEGER AS top_origin_rank,
           (SELECT 1 + count(*) FROM places o WHERE o.living > p.living)::INTEGER
               AS top_current_rank
    FROM places p"""

MART_SPECIES_SURVIVAL = species_survival_sql("stg_characters")

MART_CHARACTER_MIGRATION = """
    SELECT *, origin_location IS DISTINCT FROM current_location AS is_moved
    FROM (SELECT id, name, origin_name, location_name FROM stg_characters)
         AS renamed(character_id, character_name, origin_location, current_location)"""

MART_DATA_QUALITY = """
    SELECT (count(*) - count(nullif(nullif(origin_name, ''), 'unknown')))::INTEGER
               AS missing_origin_cnt,
           (count(*) - count(nullif(nullif(location_name, ''), 'unknown')))::INTEGER
               AS missing_location_cnt,
           (count(*) - count(nullif(type, '')))::INTEGER AS missing_type_cnt
    FROM stg_characters"""

CHARACTER_DISTRIBUTION_SUBTOTALS = """
    SELECT grouping(status) = 1 AS all_status, grouping(species) = 1 AS all_species,
           grouping(gender) = 1 AS all_gender, status, species, gender, count(*) AS cnt_characters
    FROM stg_characters GROUP BY CUBE (status, species, gender) HAVING count(*) > 0"""

TOP_SPECIES_PER_LOCATION = f"""
    SELECT location_key,
           row_number() OVER (
               PARTITION BY location_key ORDER BY characters DESC, species_key
           )::INTEGER AS "position",
           species_key, characters
    FROM (SELECT {key("location_name")} AS location_key, {key("species")} AS species_key,
                 count(DISTINCT id) AS characters
          FROM stg_characters WHERE id IS NOT NULL GROUP BY ALL)
    QUALIFY "position" <= 3"""

CHARACTERS_CREATED_BY_MONTH = r"""
    WITH months AS (
        SELECT CASE WHEN regexp_full_match(created, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z')
                     AND try_cast(created[1:10] AS DATE) IS NOT NULL
                     AND created[12:13] < '24' AND created[15:16] < '60' AND created[18:19] < '60'
                    THEN created[1:7] END AS created_month,
               count(*) AS cnt_characters
        FROM stg_characters GROUP BY ALL)
    SELECT *, (SELECT sum(cnt_characters) FROM months o
               WHERE o.created_month <= m.created_month)::BIGINT AS running_total
    FROM months m"""

MAINTAIN_DISTRIBUTION_INCREMENTALLY = f"""
    WITH {RUNS_CTE}
    SELECT r.load_ts, status, species, gender,
           count(*) FILTER (s.load_ts = r.load_ts) AS cnt_characters,
           count(*) FILTER (s.load_ts = r.load_ts) - count(*) FILTER (s.load_ts <> r.load_ts)
               AS delta
    FROM runs r JOIN character_snapshots s ON s.load_ts IN (r.load_ts, r.previous_ts)
    GROUP BY ALL HAVING delta <> 0"""
