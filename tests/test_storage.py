import csv
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from beatmart.operators.columns import literal_frame
from beatmart.storage.files import MetadataLog
from beatmart.storage.merge_table import MergeTable
from beatmart.storage.raw_table import RawTable
from beatmart.storage.scratch import scratch_folder
from beatmart.storage.tables import BlueGreenTable, write_table
from tests.support import Stop, assert_same_rows, stop


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first_dir = scratch_folder(spark, "a")
    second_dir = scratch_folder(spark, "a")
    assert first_dir != second_dir and first_dir.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_append_preserves_existing_types_and_adds_columns(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.sql("SELECT 'x' AS a"), path, "append")
    stored_df = write_table(spark.sql("SELECT 2L AS b, 1L AS A"), path, "append")
    assert_same_rows(stored_df.select("a", "b"), [("x", None), ("1", 2)])


def test_raw_table_evolves_schema_and_overwrites_only_batch_partitions(spark, tmp_path):
    table = RawTable(spark, str(tmp_path), ["force"])
    initial_rows = [("a", "1"), ("", "2"), (None, "3"), ("A", "4")]
    assert table.append(
        literal_frame(spark, initial_rows, "force string, outcome string")
    )
    batch_df = spark.sql("SELECT 'x' AS `new.key`, '5' AS OUTCOME, '' AS force")
    assert table.replace_partitions(batch_df) == ["new.key"]
    assert table.replace_partitions(batch_df) == table.append(batch_df.limit(0)) == []

    reopened = RawTable(spark, str(tmp_path), ["force"])
    expected = [("a", "1", None), ("", "5", "x"), (None, "3", None), ("A", "4", None)]
    assert_same_rows(reopened.read(), expected)
    assert_same_rows(reopened.read_written(force="A"), expected[-1:])


def test_raw_table_bootstraps_from_existing_files_without_modifying_them(
    spark, tmp_path
):
    rows = [("a", "1"), ("b", "2"), (None, "3")]
    history_dir = str(tmp_path / "history")
    stored_df = write_table(
        literal_frame(spark, rows, "force string, outcome string"), history_dir
    )
    RawTable(spark, str(tmp_path / "table"), ["force"]).start_from(
        history_dir, stored_df.schema
    )

    table = RawTable(spark, str(tmp_path / "table"), ["force"])
    assert_same_rows(table.read(), rows)
    table.replace_partitions(spark.sql("SELECT 'a' AS force, 'x' AS camera"))
    assert_same_rows(
        table.read(), [("a", None, "x"), ("b", "2", None), (None, "3", None)]
    )
    assert_same_rows(spark.read.parquet(history_dir), rows)
    sql_df = spark.sql(f"SELECT * FROM {table.in_sql(['force'])}")
    assert_same_rows(sql_df, table.read().select("force"))

    table.append(spark.sql("SELECT explode(array('B', 'B', NULL, NULL)) AS force"))
    assert_same_rows(table.partition_sizes(), [("a", 1), ("b", 1), ("B", 2), (None, 2)])
    assert not any(history_dir in file for file in table.partition_sizes().inputFiles())


def test_partition_read_uses_partition_pruning(spark, tmp_path, capsys):
    table = RawTable(spark, str(tmp_path), ["force"])
    table.append(spark.sql("SELECT explode(array('a', 'b')) AS force"))
    table.read(force="a").explain("formatted")
    assert re.search(r"PartitionFilters: .*_force#\d+ = a", capsys.readouterr().out)


def test_interrupted_replace_preserves_previous_version(spark, tmp_path, monkeypatch):
    table = BlueGreenTable(spark, str(tmp_path))
    assert table.read() is None
    table.replace(spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(MetadataLog, "add", stop)
        table.replace(spark.range(5))
    assert_same_rows(table.read(), [(0,), (1,)])
    table.replace(table.read().where("id > 0"))
    assert_same_rows(table.read(), [(1,)])


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = MergeTable(spark, str(tmp_path), "id long, n long", ["id"], col("id") % 3)
    initial_df = spark.range(5).withColumn("n", lit(1).cast("long"))
    table.upsert(0, initial_df)

    def build_changes():
        affected_df = table.read().where("id IN (0, 2)")
        return affected_df.withColumns({"n": col("n") + 1, "withdrawn": col("id") == 2})

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(MetadataLog, "add", stop)
        table.upsert(1, build_changes())
    assert_same_rows(table.read(), initial_df)
    for _ in range(2):
        table.upsert(1, build_changes())
    assert_same_rows(table.read(), [(0, 2), (1, 1), (3, 1), (4, 1)])
    for _ in range(2):
        table.accumulate(2, initial_df.where("id IN (0, 2)"), {"n": F.sum})
    table.upsert(3, initial_df.limit(0))
    assert_same_rows(table.read(), [(0, 3), (1, 1), (2, 1), (3, 1), (4, 1)])
