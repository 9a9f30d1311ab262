"""Tests for warehouse tables, scratch directories and SQL databases."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from strongroom.operators.lineage import Materialized
from strongroom.sources import keyed
from strongroom.sources.folders import CHECKPOINT_SETTING, ScratchFolder
from strongroom.sources.views import register_views
from strongroom.sources.warehouse import MissingTableError, Warehouse
from tests.comparing import assert_same_rows, settings
from tests.samples import make_df

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def ids(df):
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    failing_col = F.when(
        F.col("id") > 90, F.raise_error(F.lit("disk on fire"))
    ).otherwise(F.col("id"))
    return spark.range(0, 100, numPartitions=4).select(failing_col.alias("id"))


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, warehouse):
    table = warehouse.table("stg", "numbers")
    table.append(spark.range(1).withColumn("earlier_column", F.lit("x")))
    table.replace(spark.range(1, 3))
    table.append(spark.range(3, 4))
    reopened_table = Warehouse(spark, warehouse.root).table("stg", "numbers")
    assert_same_rows(reopened_table.read(), [(1,), (2,), (3,)])


def test_uncommitted_and_failed_writes_are_not_visible(spark, warehouse):
    table = warehouse.table("stg", "numbers")
    staged_write = table.draft(spark.range(2), "append")
    with pytest.raises(MissingTableError):
        table.read()
    staged_write.publish()
    staged_write.publish()
    for write in (table.replace, table.append):
        with pytest.raises(SPARK_ERRORS, match="disk on fire"):
            write(make_failing_df(spark))
    assert ids(table.read()) == [0, 1]


def test_writes_are_applied_in_commit_order(spark, warehouse):
    table = warehouse.table("stg", "numbers")
    staged_write = table.draft(spark.range(1), "replace")
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    staged_write.publish()
    assert ids(table.read()) == [0]


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(spark, warehouse):
    table = warehouse.table("stg", "numbers")
    table.replace(spark.range(2))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 10).alias("id")))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1], [10, 11])


def test_labelled_write_is_idempotent_after_compaction(spark, warehouse):
    table = warehouse.table("stg", "numbers")
    table.append(spark.range(1), "batch-1")
    table.append(spark.range(1, 2), "batch-2")
    table.compact()
    table.append(spark.range(1, 2), "batch-2")
    assert ids(table.read()) == [0, 1]
    assert len(table.folders()) == 1
    assert ["batch-1" in folder for folder in table.unused_folders()] == [True]
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_views_reflect_every_write_without_reregistration(spark, warehouse):
    warehouse.table("dv", "numbers").append(spark.range(1, 2))
    table = register_views(warehouse, "dv").table("dv", "numbers")
    assert ids(spark.table("dv.numbers")) == [1]
    table.append(spark.range(2, 4))
    assert ids(spark.table("dv.numbers")) == [1, 2, 3]
    table.warehouse.publish_together(
        table.draft_correction(spark.range(1, 3), spark.range(2, 3))
    )
    assert ids(spark.table("dv.numbers")) == [2, 3]
    table.replace(spark.range(7, 8).withColumn("wider", F.lit("x")))
    assert_same_rows(spark.sql("SELECT * FROM dv.numbers"), [(7, "x")])


def test_correction_replaces_only_existing_rows_with_matching_keys(spark, warehouse):
    table = warehouse.table("dv", "pets")
    schema = "age int, name string"
    table.append(make_df(spark, [(1, "cat"), (1, "dog"), (1, "eel")], schema))
    delete_keys_df = make_df(spark, [("cat",), ("dog",)], "name string")
    warehouse.publish_together(
        table.draft_correction(delete_keys_df, make_df(spark, [(2, "cat")], schema))
    )
    table.append(make_df(spark, [(3, "dog")], schema))
    for _ in range(2):
        assert_same_rows(table.read(), [(1, "eel"), (2, "cat"), (3, "dog")])
        assert_same_rows(table.read("age int"), [(1,), (2,), (3,)])
        assert table.row_count() == 3
        table.compact()


def test_keyed_table_returns_latest_rows_across_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_FOLDERS", 2)
    pets = keyed.KeyedTable(warehouse.table("pres", "pets"), ("name",))
    batches = [
        [("cat", 1), ("dog", 1), (None, 1)],
        [("cat", 2)],
        [("dog", None)],
        [(None, 4)],
    ]
    for batch_id, rows in enumerate(batches):
        pets.upsert(
            make_df(spark, rows, "name string, age int"),
            f"b{batch_id}",
            F.isnull("age"),
        )
    register_views(warehouse, "pres")
    for rows in (pets.read(), spark.table("pres.pets")):
        assert_same_rows(rows, [("cat", 2), (None, 4)])
    assert len(pets.table.folders()) == 2


def test_materialized_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "neighbour").touch()
    conf_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, conf_overrides), settings(
        spark, {CHECKPOINT_SETTING: str(tmp_path)}
    ):
        first = Materialized(spark.range(4), total=F.sum("id"))
        second = first.advance(first.rows.filter("id > 9"), total=F.sum("id"))
    assert (first.count, first.aggregates) == (4, {"total": 6})
    assert (second.count, second.aggregates) == (0, {"total": None})
    assert Path(second.folder).is_relative_to(tmp_path) and Path(second.folder).exists()
    assert not Path(first.folder).exists() and (tmp_path / "neighbour").exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        ScratchFolder(spark, "rows")
