"""Tests for the write semantics and crash recovery of FolderTable and VersionedDirectory."""

from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from tests.support import assert_rows_equal, list_data_files, make_df
from tickloom.files import HadoopFileSystem
from tickloom.sinks.generations import VersionedDirectory
from tickloom.sinks.table import BatchId, FolderTable, Partition

SCHEMA = {"shelf": "int", "item": "string", "stock": "bigint"}
ROWS = [(1, "a", 1), (1, None, 2), (2, "b", 3), (3, "c", 4)]


class SimulatedCrash(Exception):
    """Raised to simulate a crash during a write."""


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the table, simulating a new job run."""
    return lambda **options: FolderTable(
        spark,
        str(tmp_path / "table"),
        SCHEMA,
        [Partition("place", "int", col("shelf"))],
        **options,
    )


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def add_up(parts):
    return parts.groupBy("shelf", "item").agg(F.sum("stock").alias("stock"))


def test_missing_table_reads_as_empty_and_is_created_on_demand(reopen):
    table = reopen()
    assert not table.exists() and table.rows().dtypes == list(SCHEMA.items())
    table.prepare()
    assert table.exists() and table.is_empty() and table.rows().isEmpty()


def test_table_is_readable_as_partitioned_parquet(spark, reopen, rows):
    table = reopen()
    table.append(rows(*ROWS))
    table.append(rows(*ROWS))
    assert_rows_equal(spark.read.parquet(table.path).select(*SCHEMA), ROWS * 2)


def test_batch_is_applied_once_per_query(reopen, rows):
    for query_id in ("first", "first", "second"):
        reopen().merge(rows((1, "a", 1)), add_up, BatchId(query_id, 0))
    assert_rows_equal(reopen().rows(), [(1, "a", 2)])


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(reopen, rows):
    table = reopen()
    table.append(rows(*ROWS))
    files_before = list_data_files(f"{table.path}/place=2")
    table.upsert(rows((1, None, 20), (4, "d", 5)), ["shelf", "item"])
    assert_rows_equal(
        table.rows(),
        [(1, "a", 1), (1, None, 20), (2, "b", 3), (3, "c", 4), (4, "d", 5)],
    )
    assert list_data_files(f"{table.path}/place=2") == files_before


def test_append_missing_preserves_existing_rows(reopen, rows):
    table = reopen()
    table.append_missing(rows(*ROWS), ["shelf", "item"])
    table.append_missing(rows((1, None, 20), (1, "z", 9)), ["shelf", "item"])
    assert_rows_equal(table.rows(), [*ROWS, (1, "z", 9)])


def test_not_null_violation_leaves_table_unchanged(reopen, rows):
    table = reopen(not_null=True)
    with pytest.raises(Exception, match="item must not be null"):
        table.append(rows(*ROWS))
    table.prepare()
    assert table.is_empty()


def test_append_interrupted_between_files_recovers_on_next_run(
    reopen, rows, monkeypatch
):
    original_move = HadoopFileSystem.move

    def crash_after_first_move(fs, source, target):
        original_move(fs, source, target)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HadoopFileSystem, "move", crash_after_first_move)
        reopen().append(rows(*ROWS), BatchId("query", 0))
    assert reopen().rows().count() < len(ROWS)
    reopen().append(rows(*ROWS), BatchId("query", 0))
    assert_rows_equal(reopen().rows(), ROWS)


@pytest.mark.parametrize("moves_done", [1, 2])
def test_merge_interrupted_between_partitions_is_idempotent_on_retry(
    reopen, rows, monkeypatch, moves_done
):
    original_move = HadoopFileSystem.move
    move_counter = count(1)

    def crash_after_n_moves(fs, source, target):
        original_move(fs, source, target)
        if next(move_counter) == moves_done:
            raise SimulatedCrash

    reopen().append(rows(*ROWS))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(HadoopFileSystem, "move", crash_after_n_moves)
        reopen().merge(rows(*ROWS), add_up, BatchId("query", 0))
    reopen().merge(rows(*ROWS), add_up, BatchId("query", 0))
    reopen().merge(rows(*ROWS), add_up, BatchId("query", 1))
    reopen().prepare()
    assert_rows_equal(
        reopen().rows(), [(shelf, item, 3 * stock) for shelf, item, stock in ROWS]
    )


def test_repeated_merges_clean_up_staged_files_and_old_commit_markers(reopen, rows):
    table = reopen()
    for batch_number in range(3):
        table.merge(rows((1, "a", 1)), add_up, BatchId("query", batch_number))
    assert not list(Path(table.path, "_staged").iterdir())
    assert [path.name for path in Path(table.path, "_applied").glob("query*")] == [
        "query-2"
    ]


def test_previous_version_remains_readable_after_failed_write(spark, tmp_path, rows):
    versioned_dir = VersionedDirectory(spark, str(tmp_path), SCHEMA)
    with pytest.raises(FileNotFoundError):
        versioned_dir.read()
    versioned_dir.write(rows(*ROWS))
    with pytest.raises(Exception, match="made up"):
        versioned_dir.write(
            rows(*ROWS).withColumn(
                "item", raise_error("failure made up for the test").cast("string")
            )
        )
    assert_rows_equal(versioned_dir.read(), ROWS)
    versioned_dir.write(rows(ROWS[0]))
    assert_rows_equal(versioned_dir.read(), ROWS[:1])
