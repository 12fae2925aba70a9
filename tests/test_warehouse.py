"""Test on-demand creation of plain Parquet tables and that writes never corrupt existing data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesmart import Warehouse
from salesmart.operators.actions import SPARK_ERRORS
from salesmart.operators.files import HadoopFiles
from salesmart.sources.tables import STORED_TABLES, Partition, Table
from tests.support import (
    assert_same_rows,
    list_parquet_files,
    collect_sorted_rows,
    write_table,
)

NOTES = Table(
    "area", "notes", {"id": "bigint", "text": "string"}, Partition("tens", "id div 10")
)


@pytest.fixture
def notes(frame):
    return lambda *rows: frame(NOTES, rows)


def test_missing_tables_are_created_empty_with_their_schema(spark, warehouse):
    warehouse.create(*STORED_TABLES)
    for table in STORED_TABLES:
        parquet_df = spark.read.parquet(warehouse.path(table))
        assert parquet_df.dtypes[: len(table.columns)] == list(table.columns.items())
        assert warehouse.read(table).isEmpty()


def test_open_raises_for_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path / "nowhere"))


def test_columns_are_matched_by_name_and_cast(spark, warehouse):
    warehouse.replace(NOTES, spark.sql("SELECT 5 AS text, true AS extra, '7' AS id"))
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(7, "5")]


def test_first_append_to_branch_copies_seed_without_modifying_it(
    spark, tmp_path, notes
):
    write_table(tmp_path, NOTES, [(1, "stored")])
    seed = Warehouse.open(spark, str(tmp_path))
    branch = seed.branch()
    assert collect_sorted_rows(branch.append(NOTES, notes((2, "new")))) == [(2, "new")]
    assert collect_sorted_rows(Warehouse.open(spark, branch.root).read(NOTES)) == [
        (1, "stored"),
        (2, "new"),
    ]
    assert collect_sorted_rows(seed.read(NOTES)) == [(1, "stored")]


def test_replace_can_overwrite_source_table_and_archives_old_files(
    spark, warehouse, notes
):
    original_df = warehouse.replace(NOTES, notes((1, "old")))
    warehouse.replace(NOTES, original_df.withColumn("text", F.lit("new")))
    assert collect_sorted_rows(spark.read.parquet(warehouse.path(NOTES))) == [
        (1, "new", 0)
    ]
    (archived_file,) = list_parquet_files(Path(warehouse.root, "_replaced"))
    assert collect_sorted_rows(spark.read.parquet(str(archived_file))) == [(1, "old")]


def test_failed_write_leaves_table_unchanged_and_needs_no_cleanup(warehouse, notes):
    warehouse.replace(NOTES, notes((1, "safe")))
    with pytest.raises(SPARK_ERRORS):
        warehouse.replace(
            NOTES, notes((2, "x")).withColumn("text", F.raise_error("lost"))
        )
    write_table(Path(warehouse.root, "_drafts/abandoned"), NOTES, [(3, "half-written")])
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, "safe")]
    warehouse.append(NOTES, notes((4, "next")))
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, "safe"), (4, "next")]


@pytest.mark.parametrize("moves_made", [0, 1, 2])
@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.replace_partitions])
def test_recovers_from_interrupted_commit_without_data_loss(
    warehouse, notes, monkeypatch, write, moves_made
):
    warehouse.replace(NOTES, notes((1, "old")))
    allowed_moves = iter([HadoopFiles.move] * moves_made)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(
            HadoopFiles, "move", lambda *args: next(allowed_moves, None)(*args)
        )
        write(warehouse, NOTES, notes((1, "new")))
    warehouse.recover()
    assert collect_sorted_rows(warehouse.read(NOTES)) == [
        (1, "new" if moves_made == 2 else "old")
    ]


def test_replace_partitions_is_idempotent(warehouse, notes):
    warehouse.replace_partitions(NOTES, notes((1, "a")))
    for _ in range(2):
        assert collect_sorted_rows(
            warehouse.replace_partitions(NOTES, notes((11, "b")))
        ) == [(11, "b")]
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(1, "a"), (11, "b")]


def test_rewrite_updates_only_affected_partitions(spark, warehouse, notes):
    warehouse.replace(
        NOTES, notes((1, "other partition"), (10, "old"), (11, "neighbour"))
    )
    files_before = list_parquet_files(warehouse.path(NOTES))
    incoming_df = notes((10, "new"), (25, "new partition"))

    def upsert(existing_df):
        assert collect_sorted_rows(existing_df) == [(10, "old"), (11, "neighbour")]
        return existing_df.where("id != 10").union(incoming_df)

    warehouse.rewrite(NOTES, incoming_df, upsert)
    actual_rows = collect_sorted_rows(
        spark.read.parquet(warehouse.path(NOTES)).drop("tens")
    )
    assert_same_rows(
        actual_rows,
        [(1, "other partition"), (11, "neighbour"), *collect_sorted_rows(incoming_df)],
    )
    unchanged_files = files_before & list_parquet_files(warehouse.path(NOTES))
    assert [file.parent.name for file in unchanged_files] == ["tens=0"]


def test_compaction_preserves_rows_and_reduces_file_count(warehouse, notes):
    for note_id in range(3):
        warehouse.append(NOTES, notes((note_id, "x")))
    warehouse.compact(NOTES)
    assert collect_sorted_rows(warehouse.read(NOTES)) == [(0, "x"), (1, "x"), (2, "x")]
    assert len(list_parquet_files(warehouse.path(NOTES))) == 1
