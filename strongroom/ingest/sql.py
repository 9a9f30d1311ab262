"""Independent DuckDB SQL reference implementations of the ingestion queries, used by the tests."""

from strongroom.schemas import RECORD


def envelopes_sql(pages: str) -> str:
    """Build a subquery that adds each page's verdict and contents to a table with a ``body``."""
    return f"""(
        SELECT *, if(verdict = 'ok', json_array_length(page, '$.results')::INTEGER, NULL)
                      AS record_count,
               if(verdict = 'ok', nullif(page ->> '$.info.next', ''), NULL) AS next_url
        FROM (SELECT *, CASE WHEN coalesce(body, '') = '' THEN 'no_body'
                             WHEN page IS NULL THEN 'not_json'
                             WHEN json_type(page) <> 'OBJECT' THEN 'not_object'
                             WHEN json_type(page, '$.results') IS DISTINCT FROM 'ARRAY'
                                 THEN 'no_results'
                             WHEN NOT json_exists(page, '$.info.next') THEN 'no_next'
                             ELSE 'ok' END AS verdict
              FROM (SELECT *, try_cast(body AS JSON) AS page FROM {pages})))"""


def _field_sql(name: str) -> str:
    if name == "id":
        return "(item ->> '$.id')::BIGINT AS id"
    if name == "episode":
        return f"if(json_type(item, '$.{name}') = 'ARRAY', item ->> '$.{name}[*]', NULL) AS {name}"
    if name in ("origin", "location"):
        location_struct = (
            f"{{'name': (item ->> '$.{name}.name'), 'url': (item ->> '$.{name}.url')}}"
        )
        return f"if(json_type(item, '$.{name}') = 'OBJECT', {location_struct}, NULL) AS {name}"
    return f"item ->> '$.{name}' AS {name}"


RECORD_FIELDS = ", ".join(map(_field_sql, RECORD.names))


def records_sql(envelopes: str, page_key: str) -> str:
    """Build a query for the page key, position and nested fields of each record in valid pages."""
    return f"""
        SELECT {page_key}, "position", {RECORD_FIELDS}
        FROM (SELECT {page_key}, unnest(json_extract(page, '$.results[*]')) AS item,
                     unnest(range(1, record_count + 1))::INTEGER AS "position"
              FROM {envelopes} WHERE verdict = 'ok')"""


def staging_sql(records: str, leading: str = "") -> str:
    """Build a query that flattens records into staging rows, with any ``leading`` columns first."""
    return f"""
        SELECT {leading} id, name, status, species, type, gender, image,
               if(len(episode) = 0, '', array_to_string(episode, ',')) AS episode, url, created,
               origin.name AS origin_name, origin.url AS origin_url,
               location.name AS location_name, location.url AS location_url
        FROM ({records}) r WHERE r.episode IS NULL OR list_count(r.episode) = len(r.episode)"""


_LANDED_ENVELOPES = envelopes_sql("(SELECT DISTINCT * FROM landed_pages)")

LINES_CTE = """
    lines AS (
        SELECT batch_id, if(json_type(value) = 'OBJECT', value, NULL) AS record
        FROM (SELECT batch_id, try_cast(line AS JSON) AS value FROM record_lines))"""

FETCH_PAGES_WITH_RETRIES = """
    WITH tries AS (
        SELECT *, (row_number() OVER (PARTITION BY url ORDER BY response_id))::INTEGER AS attempts,
               coalesce(http_status < 400 AND elapsed_ms <= 30000, false) AS succeeded
        FROM api_responses QUALIFY attempts <= 5)
    SELECT url, attempts, succeeded, response_id, http_status, if(succeeded, body, NULL) AS body,
           5 * attempts - if(succeeded, 4, 0) AS wait_seconds
    FROM tries WINDOW same_url AS (PARTITION BY url)
    QUALIFY attempts = coalesce(
        min(attempts) FILTER (succeeded) OVER same_url, max(attempts) OVER same_url)"""

# Traverses every crawl one page at a time; requires WITH RECURSIVE.
CRAWLS_CTE = f"""
    fetched AS (SELECT * FROM {envelopes_sql(f"({FETCH_PAGES_WITH_RETRIES})")} WHERE succeeded),
    walk(crawl_id, url, path) AS (
        SELECT crawl_id, start_url, [start_url] FROM crawl_starts
        UNION ALL
        SELECT crawl_id, next_url, list_append(path, next_url) FROM walk JOIN fetched USING (url)
        WHERE NOT list_contains(path, next_url)),
    visits AS (SELECT *, len(path)::INTEGER AS step FROM walk LEFT JOIN fetched USING (url)),
    outcomes AS (
        SELECT crawl_id,
               last(CASE WHEN verdict IS NULL THEN 'fetch_failed'
                         WHEN verdict <> 'ok' THEN 'bad_page'
                         WHEN next_url IS NULL THEN 'complete' ELSE 'cycle' END ORDER BY step)
                   AS outcome,
               count(*) FILTER (verdict = 'ok') AS pages,
               coalesce(sum(record_count), 0)::BIGINT AS records
        FROM visits GROUP BY crawl_id)"""

FOLLOW_PAGE_CURSORS = f"""
    WITH RECURSIVE {CRAWLS_CTE}
    SELECT crawl_id, step AS "position", url, record_count FROM visits WHERE verdict = 'ok'"""

VALIDATE_PAGE_ENVELOPES = (
    f"SELECT landing_id, verdict, record_count, next_url FROM {_LANDED_ENVELOPES}"
)

FIND_MISSING_PAGES = f"""
    WITH landings AS {_LANDED_ENVELOPES}
    SELECT url, (SELECT count(*) FROM landings l WHERE l.url = gaps.url) AS invalid_landings,
           (SELECT count(DISTINCT l.url) FROM landings l WHERE l.next_url = gaps.url) AS referrers
    FROM (SELECT unnest([url, next_url]) AS url FROM landings
          EXCEPT SELECT url FROM landings WHERE verdict = 'ok') gaps
    WHERE url IS NOT NULL"""

UNPACK_PAGES = records_sql(_LANDED_ENVELOPES, "landing_id")

CHECK_REQUIRED_FIELDS = f"""
    WITH {LINES_CTE}
    SELECT batch_id, record_cnt, bad_line_cnt,
           coalesce(array_to_string(lacking, ','), '') AS missing_fields, lacking = [] AS accepted
    FROM (SELECT *, [name FOR name IN {RECORD.names} IF NOT list_contains(found, name)] AS lacking
          FROM (SELECT batch_id, count(record) AS record_cnt,
                       count(*) - count(record) AS bad_line_cnt,
                       flatten(list(coalesce(json_keys(record), []))) AS found
                FROM lines GROUP BY batch_id))"""

RECORD_SHAPE_DRIFT = f"""
    WITH {LINES_CTE},
    outer_fields AS (SELECT batch_id, key, type, value FROM lines, json_each(record)),
    fields AS (
        FROM outer_fields
        UNION ALL SELECT batch_id, place.key || '.' || part.key, part.type, part.value
        FROM (FROM outer_fields WHERE key IN ('origin', 'location') AND type = 'OBJECT') place,
             json_each(place.value) part)
    SELECT batch_id, key AS field,
           CASE WHEN key = 'id' THEN 'integer' WHEN key = 'episode' THEN 'list'
                WHEN key IN ('origin', 'location') THEN 'object'
                WHEN key IN {tuple(RECORD.names)} THEN 'string'
                WHEN key SIMILAR TO '(origin|location)[.](name|url)' THEN 'string' END AS expected,
           CASE type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'list'
                     WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
                     WHEN 'DOUBLE' THEN 'number'
                     ELSE if(try_cast(value AS BIGINT) IS NULL, 'number', 'integer') END AS found,
           count(*) AS record_cnt
    FROM fields WHERE type <> 'NULL' AND expected IS DISTINCT FROM found GROUP BY ALL"""

FETCH_NUMBERED_PAGES = f"""
    WITH api_responses AS (FROM numbered_responses),
    fetched AS (
        SELECT url, body,
               if(json_type(envelope, '$.results') = 'ARRAY',
                  json_array_length(envelope, '$.results')::INTEGER, NULL) AS records,
               if(json_type(envelope, '$.info.pages') IN ('BIGINT', 'UBIGINT') AND records >= 0,
                  try_cast(envelope ->> '$.info.pages' AS INTEGER), NULL) AS pages
        FROM (SELECT *, try_cast(body AS JSON) AS envelope FROM ({FETCH_PAGES_WITH_RETRIES}))
        WHERE succeeded),
    wanted AS (
        SELECT feed_id, url_template,
               unnest(generate_series(1, greatest(pages, 1)))::INTEGER AS page
        FROM numbered_feeds LEFT JOIN fetched ON url = replace(url_template, '{{page}}', '1')),
    judged AS (
        SELECT *, CASE WHEN fetched.url IS NULL THEN 'fetch_failed'
                       WHEN if(page = 1, pages, records) >= 0 THEN 'ok'
                       ELSE 'bad_page' END AS outcome
        FROM (SELECT *, replace(url_template, '{{page}}', page::VARCHAR) AS url FROM wanted)
        LEFT JOIN fetched USING (url))
    SELECT feed_id, page, url, outcome, if(outcome = 'ok', body, NULL) AS body,
           if(outcome = 'ok', records, NULL) AS record_count,
           bool_and(outcome = 'ok') OVER (PARTITION BY feed_id) AS feed_complete
    FROM judged"""

FLATTEN_CHARACTERS = staging_sql("SELECT * FROM raw_characters")
