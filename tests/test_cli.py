"""End-to-end CLI tests, from ingesting page files to running SQL queries."""

import json

import pytest

from strongroom.cli import main
from tests.comparing import assert_same_rows
from tests.samples import landed, page, record, staging


def test_daily_runs_build_history_queryable_with_sql(
    spark, warehouse, tmp_path, capsys
):
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    for day, status in (("2026-01-01", "Alive"), ("2026-01-02", "Dead")):
        (pages_dir / "page.json").write_text(
            page(None, record(1, status=status), record(2))
        )
        main(["ingest-pages", warehouse.root, str(pages_dir), "--format", "raw"])
        main(["load-vault", warehouse.root, "--load-time", day, "--strict"])
    main(["build-marts", warehouse.root])
    main(["compact", warehouse.root, "dv"])
    main(["audit-vault", warehouse.root])
    assert "|satellite_character_details    |3" in capsys.readouterr().out

    output_path = str(tmp_path / "answer")
    statement = """
        SELECT day(load_timestamp), (SELECT dead_cnt FROM pres.species_survival) AS dead
        FROM dv.satellite_character_details WHERE status = 'Dead'"""
    main(["--output", output_path, "sql", warehouse.root, statement])
    assert_same_rows(spark.read.parquet(output_path), [(2, 1)])


def test_rejected_extract_exits_with_error_in_strict_mode(warehouse, tmp_path):
    extracts_dir = tmp_path / "extracts"
    extracts_dir.mkdir()
    (extracts_dir / "whole.jsonl").write_text(json.dumps(record(1)))
    (extracts_dir / "partial.jsonl").write_text(json.dumps({"id": 2}))
    with pytest.raises(SystemExit, match="extract_lacks:name,status"):
        main(["ingest-extracts", warehouse.root, str(extracts_dir), "--strict"])
    main(["ingest-extracts", warehouse.root, str(extracts_dir)])
    assert_same_rows(warehouse.staging.read().select("id"), [(1,)])


def test_caller_config_overrides_recommended_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/St_Johns"
    assert spark.conf.get("spark.sql.codegen.cache.maxEntries") == "2000"


def test_stream_processes_available_data_and_stops(spark, warehouse, tmp_path, capsys):
    input_dir = str(tmp_path / "inbox")
    landed(spark, page(None, record(1))).write.parquet(input_dir)
    main(
        [
            "stream",
            warehouse.root,
            input_dir,
            "pages",
            "--checkpoint",
            str(tmp_path / "progress"),
        ]
    )
    assert "|Ada" in capsys.readouterr().out


def test_runs_named_queries_and_rejects_unknown_names(spark, odd_dir, capsys):
    main(["query", "mart_data_quality", odd_dir])
    assert "missing_origin_cnt" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", odd_dir])
