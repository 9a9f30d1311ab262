"""Test atomic loads of a snapshot history against a run-by-run reference load in DuckDB."""

import pytest

from strongroom.functions.sql import DETAILS_TEXT, pipe_join_sql, clean
from strongroom.plans.queries import strict_vault_load
from strongroom.sources.inputs import input_path
from strongroom.vault.sql import (
    DETAILS_WITHIN_LIMITS,
    TABLES,
    location_mentions_sql,
    build_vault_ctes,
)
from tests.comparing import assert_same_rows, connect_duckdb
from tests.samples import character, snapshots

LOAD_OUTCOME_SQL = f"""
    WITH {build_vault_ctes("loaded")},
    offers(hash_key, hashdiff, fits) AS (
        SELECT md5(concat('character|', id)), md5({DETAILS_TEXT}), {DETAILS_WITHIN_LIMITS}
        FROM run WHERE id IS NOT NULL
        UNION ALL
        SELECT md5(concat('location|', lower(spelling))), md5({pipe_join_sql("spelling", "max(address)")}),
               length(spelling) <= 255 AND coalesce(length(max(address)), 0) <= 500
        FROM {location_mentions_sql("run")} GROUP BY spelling),
    stored(hash_key, hashdiff) AS (
        SELECT #1, hashdiff FROM satellite_character_details
        UNION ALL SELECT #1, hashdiff FROM satellite_location_details)
    SELECT CASE WHEN NOT bool_and(fits) OR (SELECT max(length({clean("species")})) FROM run) > 255
                    THEN 'too_long'
                WHEN count(*) > count(DISTINCT hash_key) THEN 'duplicate_key' ELSE 'loaded' END
    FROM offers ANTI JOIN stored USING (hash_key, hashdiff)"""

ROW_COUNTS_SQL = f"WITH {build_vault_ctes('loaded')} " + " UNION ALL ".join(
    f"SELECT '{table}', count(*) FILTER (load_timestamp = $1), count(*) FROM {table}"
    for table in TABLES
)


def attempts(data_dir):
    with connect_duckdb(data_dir) as conn:
        conn.execute("CREATE TABLE loaded AS FROM vetted_snapshots LIMIT 0")
        runs = conn.sql(
            "SELECT DISTINCT load_ts FROM vetted_snapshots ORDER BY 1"
        ).fetchall()
        for run in runs:
            conn.execute(
                "CREATE OR REPLACE TABLE run AS FROM vetted_snapshots WHERE load_ts = ?",
                run,
            )
            [(outcome,)] = conn.sql(LOAD_OUTCOME_SQL).fetchall()
            if outcome == "loaded":
                conn.execute("INSERT INTO loaded FROM run")
            for table, added_count, total_count in conn.execute(
                ROW_COUNTS_SQL, run
            ).fetchall():
                yield *run, table, outcome, added_count, total_count


def test_sample_runs_load_atomically(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert_same_rows(strict_vault_load(spark, data_dir), attempts(data_dir))


@pytest.mark.parametrize("count", [0, 5])
def test_only_new_records_can_fail_a_run(spark, tmp_path, count):
    runs = [
        ([character(1), character(1)], "duplicate_key"),
        ([character(1)], "loaded"),
        ([character(1), character(1), character(2, origin_name="TERRA")], "loaded"),
        ([character(3), character(3), character(None, species="s" * 256)], "too_long"),
        ([character(3, type="t" * 255 + "   ")], "loaded"),
    ][:count]
    history_df = snapshots(spark, *(rows for rows, _ in runs)).drop("arrived_at")
    history_df.write.parquet(input_path(str(tmp_path), "vetted_snapshots"))
    report = strict_vault_load(spark, str(tmp_path)).collect()
    assert_same_rows(report, attempts(tmp_path))
    outcomes = dict(sorted((row.load_ts, row.outcome) for row in report))
    assert list(outcomes.values()) == [outcome for _, outcome in runs]
