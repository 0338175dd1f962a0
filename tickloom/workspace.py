"""Scratch storage shared by all executors, and helpers for caching and materializing DataFrames."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tickloom.files import HadoopFileSystem
from tickloom.session import SMALL_PARTITION_SETTINGS, unless_set

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Shuffle files aren't reused once a result is materialized. Spark would otherwise keep them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Scratch directories that the innermost active `materialize_result` call must clean up.
_scratch_paths: ContextVar[list[str]] = ContextVar("steps")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to Parquet in the shared directory and read them back.

    This truncates the lineage, so the result survives executor loss and later changes to its inputs. Spark
    also knows its actual size, and broadcasts it in a join only if it is below the session's broadcast threshold.
    """
    return _write_and_read(rows, _new_tracked_scratch_path(rows.sparkSession))


def materialize_result(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_fn`, then delete the intermediates it materialized, even on failure.

    This lets a multi-step job keep only the scratch tables it still needs. Calls can be nested.
    """
    result_path = _new_tracked_scratch_path(spark)
    intermediate_paths = []
    token = _scratch_paths.set(intermediate_paths)
    try:
        return _write_and_read(build_fn(), result_path)
    finally:
        _scratch_paths.reset(token)
        for intermediate_path in intermediate_paths:
            HadoopFileSystem(spark, intermediate_path).remove(intermediate_path)


@contextmanager
def scratch_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but scoped to a `with` block so that long-running streams don't leak scratch files."""
    path = new_scratch_path(rows.sparkSession, "rows")
    try:
        yield _write_and_read(rows, path)
    finally:
        HadoopFileSystem(rows.sparkSession, path).remove(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, for data of any size: persist to executor disks, as a shuffle does, instead of memory."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def _new_tracked_scratch_path(spark: SparkSession) -> str:
    path = new_scratch_path(spark, "rows")
    _scratch_paths.get([]).append(path)
    return path


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    with unless_set(
        rows.sparkSession, {**SMALL_PARTITION_SETTINGS, **_SHUFFLE_CLEANUP_CONF}
    ):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
