"""Tests for Parquet tables: overwrites, idempotent appends, crash recovery and catalog sync."""

import itertools
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from costward.sources.catalog import create_scratch_database
from costward.sources.publishing import Publisher, everything, nothing
from costward.sources.tables import ParquetTable
from costward.storage import Storage
from costward.workspace import scratch_folder, shared_folder, create_local_df
from tests.builders import column, write_file


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(
        spark, str(tmp_path / "table"), {"key": "string", "n": "int"}, ["key"]
    )


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, "key string, n int")


def test_unwritten_table_reads_as_empty(table):
    assert table.read().dtypes == [("key", "string"), ("n", "int")]
    assert table.read().isEmpty()


def test_numeric_looking_partition_values_remain_strings(table, rows):
    table.append(rows(("06", 1), ("6", 2)))
    assert column(table.read(), "key") == ["06", "6"]


def test_append_rejects_schema_mismatch(table, rows):
    with pytest.raises(TypeError):
        table.append(rows(("a", 1)).withColumn("n", F.lit(1.5)))


def test_replace_writes_plain_parquet_and_archives_old_files(
    spark, table, rows, tmp_path
):
    table.append(rows(("a", 1), ("b", 2)))
    write_file(tmp_path / "table" / "_README", "not part of the data")
    table.replace(table.read().filter("key = 'a'").withColumn("n", F.col("n") + 10))
    assert column(spark.read.parquet(table.path), "n") == [11]
    (archive_dir,) = (tmp_path / "table" / "_retired").iterdir()
    assert column(spark.read.parquet(str(archive_dir)), "n") == [1, 2]
    assert (tmp_path / "table" / "_README").exists()


def test_replace_partitions_clears_listed_partitions_without_new_rows(table, rows):
    table.append(rows(("a", 1), ("b/=%", 2), (None, 3), ("d", 4)))
    table.replace_partitions(rows(("a", 5)), ["a", "b/=%", None])
    assert column(table.read(), "n") == [4, 5]


def test_append_once_is_idempotent_per_change_id(table, rows):
    for change_id in ("first", "first", "second"):
        table.append_once(rows(("a", 1)), change_id)
    assert table.read().count() == 2


def test_failed_write_leaves_table_unchanged(table, rows):
    table.append(rows(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("n", F.raise_error("made-up failure").cast("int"))
        )
    assert column(table.read(), "n") == [1]


@pytest.mark.parametrize("replaces", [everything, nothing])
def test_interrupted_publish_recovers_to_old_or_new_state(
    spark, tmp_path, monkeypatch, replaces
):
    old_files = {"key=a/part-1", "key=b/part-2"}
    new_files = {"key=a/part-3", "key=a/part-4", "key=c/part-5"}
    published_files = new_files if replaces is everything else old_files | new_files
    original_move = Storage.move
    for allowed_moves in itertools.count():
        table_dir, move_counter = tmp_path / str(allowed_moves), itertools.count()
        for name in [*old_files, *(f"_staging/{name}" for name in new_files)]:
            write_file(table_dir / name)

        def move_or_interrupt(storage, source, target):
            if next(move_counter) == allowed_moves:
                raise InterruptedError
            original_move(storage, source, target)

        with monkeypatch.context() as patch:
            patch.setattr(Storage, "move", move_or_interrupt)
            try:
                Publisher(spark, str(table_dir)).publish(
                    f"{table_dir}/_staging", replaces, "change"
                )
                interrupted = False
            except InterruptedError:
                interrupted = True

        applied = Publisher(spark, str(table_dir)).has_applied("change")
        visible_files = {
            str(path.relative_to(table_dir)) for path in table_dir.glob("key=*/part-*")
        }
        assert visible_files == (published_files if applied else old_files)
        if not interrupted:
            assert applied and allowed_moves > 4
            break


def test_register_syncs_added_and_removed_partitions(spark, table, rows):
    database, _ = create_scratch_database(spark, "test")
    table.append(rows(("a", 1)))
    table.register(database, "numbers")
    table.replace(rows(("b", 2), (None, 3)))
    table.register(database, "numbers")
    assert column(spark.sql(f"SELECT * FROM {database}.numbers"), "key") == [None, "b"]


def test_register_rejects_existing_table_with_different_location(
    spark, table, rows, tmp_path
):
    database, _ = create_scratch_database(spark, "test")
    table.append(rows(("a", 1)))
    table.register(database, "numbers")
    with pytest.raises(ValueError):
        ParquetTable(spark, str(tmp_path / "other"), table.types).register(
            database, "numbers"
        )


def test_scratch_folder_is_under_shared_folder(spark):
    assert scratch_folder(spark, "test").startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
