"""A partitioned, file-based table that supports appends and merges without losing or duplicating rows.

Spark's own job commit makes files visible one at a time, so a crash can leave a partial write.
Here each commit is first written in full to `_staged`, and then published by renaming. Publishing is
idempotent, so the next write completes any interrupted commit. The directory remains an ordinary
partitioned table that any Spark reader can load. Only one writer at a time is supported. A merge
keeps the previous version of each partition it replaces in `_replaced`.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.streaming import DataStreamReader

from tickloom.files import HadoopFileSystem
from tickloom.operators.rows import null_safe_anti_join
from tickloom.schemas import Schema, to_ddl
from tickloom.session import SMALL_PARTITION_SETTINGS, unless_set
from tickloom.workspace import cached

_APPEND, _REPLACE = "append", "replace"
_READY_MARKER = "_READY"

# A task that writes to more partitions than this falls back to sorting its remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 32}

_Reader = TypeVar("_Reader", DataFrameReader, DataStreamReader)


class BatchId(NamedTuple):
    """Identifies a micro-batch of a streaming query. A table applies at most one commit per ID."""

    query: str
    number: int

    def __str__(self) -> str:
        return f"{self.query}-{self.number}"


class Partition(NamedTuple):
    """A partition column: its name, its data type, and the expression that derives its value."""

    name: str
    kind: str
    value: Column


class FileFormat(NamedTuple):
    """A Spark data source format, its shared options, and additional options used only for reading."""

    name: str
    options: Mapping[str, str] = {}
    read_options: Mapping[str, str] = {}


PARQUET = FileFormat("parquet")


@dataclass
class FolderTable:
    """A partitioned table at `path`, with each file sorted by `sort_by`.

    Set `arrives_grouped` when each task's rows already belong to only a few partitions, as when a stream
    is partitioned by arrival time. The rows are then written without a shuffle.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partitions: Sequence[Partition]
    sort_by: Sequence[str] = ()
    arrives_grouped: bool = False
    not_null: bool = False
    file_format: FileFormat = PARQUET

    def __post_init__(self):
        if not self.partitions:
            raise ValueError("a table needs at least one partition column")
        self._files = HadoopFileSystem(self.spark, self.path)
        self._partition_names = [partition.name for partition in self.partitions]
        self._own_receipts: dict[str, str] = {}

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def prepare(self) -> None:
        """Create the table if it doesn't exist, and publish any fully staged commit left by an interrupted run."""
        if not self.exists():
            self._files.make_folder(self.path)
        for name in self._files.names(f"{self.path}/_staged"):
            commit_id, mode, _ = name.split(".")
            staging_dir = f"{self.path}/_staged/{name}"
            if self._files.exists(
                f"{staging_dir}/{_READY_MARKER}"
            ) and not self._files.exists(self._receipt(commit_id)):
                self._publish(staging_dir, mode, commit_id)

    def read(self, partition_values: Iterable[str] | None = None) -> DataFrame:
        """Read the table, including its partition columns. A missing table reads as empty.

        `partition_values` filters on the first partition column. Other partitions are pruned without being listed.
        """
        paths = (
            [self.path]
            if partition_values is None
            else [
                f"{self.path}/{self._partition_names[0]}={value}"
                for value in partition_values
            ]
        )
        existing_paths = [path for path in paths if self._files.exists(path)]
        if not existing_paths:
            columns = (
                lit(None).cast(data_type).alias(name)
                for name, data_type in self._stored_schema().items()
            )
            return self.spark.range(1).select(*columns).limit(0)
        return self._load(existing_paths)

    def folders(self) -> Iterator[str]:
        """Return the existing values of the first partition column, as strings."""
        return (name.partition("=")[2] for name in self._files.names(self.path))

    def rows(self) -> DataFrame:
        """Read the table, selecting only the columns in `schema`."""
        return self.read().select(*self.schema)

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read the top-level partitions affected by `df`. Only the partition values are collected to the driver."""
        affected_partitions = (
            df.select(self.partitions[0].value.cast("string")).distinct().collect()
        )
        return self.read(value for (value,) in affected_partitions).select(*self.schema)

    def stream(self, batch_bytes: int | None = None) -> DataFrame:
        """Stream an append-only table, in micro-batches of about `batch_bytes`, or of all available data if unset."""
        self._files.make_folder(self.path)
        rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        return self._configure(self.spark.readStream).load(
            self.path, **rate_limit_options
        )

    def is_empty(self) -> bool:
        return next(self.folders(), None) is None

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append rows without modifying existing files."""
        if self._is_new(batch_id):
            self._commit(df, _APPEND, batch_id)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose key isn't in the table yet. The key must determine the partition."""
        self.prepare()
        if self.is_empty():
            self._commit(df, _APPEND, None)
            return
        with cached(df):
            self._commit(
                null_safe_anti_join(df, self.read_touched(df), keys), _APPEND, None
            )

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions affected by `df` (dynamic partition overwrite). Rerun after a failure."""
        self._save(self.arranged(df), self.path, "overwrite")

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: BatchId | None = None,
    ) -> None:
        """Merge partial aggregates into the existing ones, rewriting only the affected partitions.

        `df` has one row per key. `combine` receives the union of `df` and the existing rows, and reduces it
        to one row per key again. The key must determine the partition.
        """
        self._rewrite(
            df,
            lambda existing_df: combine(
                existing_df.unionByName(df.select(*self.schema))
            ),
            batch_id,
        )

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch_id: BatchId | None = None
    ) -> None:
        """Insert or replace rows by key, rewriting only the affected partitions."""
        self._rewrite(
            df,
            lambda existing_df: null_safe_anti_join(existing_df, df, keys).unionByName(
                df.select(*self.schema)
            ),
            batch_id,
        )

    def compact(
        self,
        combine: Callable[[DataFrame], DataFrame],
        partition_values: Iterable[str] | None = None,
    ) -> None:
        """Reduce appended partial aggregates to one row per key in the given partitions (default: all); see `merge`."""
        self.prepare()
        self._commit(
            combine(self.read(partition_values).select(*self.schema)), _REPLACE, None
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add the partition columns and cluster the rows by them. A skewed partition is split across several tasks."""
        partition_cols = (
            partition.value.alias(partition.name) for partition in self.partitions
        )
        data_cols = (
            self._checked(name)
            for name in self.schema
            if name not in self._partition_names
        )
        output_df = df.select(*data_cols, *partition_cols)
        return (
            output_df
            if self.arrives_grouped
            else output_df.hint("rebalance", *self._partition_names)
        )

    def _rewrite(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: BatchId | None,
    ) -> None:
        if not self._is_new(batch_id):
            return
        if self.is_empty():
            self._commit(df, _APPEND, batch_id)
            return
        with cached(df):
            self._commit(transform(self.read_touched(df)), _REPLACE, batch_id)

    def _is_new(self, batch_id: BatchId | None) -> bool:
        self.prepare()
        return batch_id is None or not self._files.exists(self._receipt(str(batch_id)))

    def _commit(self, df: DataFrame, mode: str, batch_id: BatchId | None) -> None:
        attempt_id = uuid.uuid4().hex
        commit_id = str(batch_id) if batch_id else attempt_id
        staging_dir = f"{self.path}/_staged/{commit_id}.{mode}.{attempt_id}"
        self._save(self.arranged(df), staging_dir, "error")
        self._files.touch(f"{staging_dir}/{_READY_MARKER}")
        self._publish(staging_dir, mode, commit_id)
        self._files.remove(staging_dir)
        # Only a query's latest batch can be replayed, so this run's previous commit marker is no longer needed.
        writer_id = batch_id.query if batch_id else ""
        if writer_id in self._own_receipts:
            self._files.remove(self._own_receipts[writer_id])
        self._own_receipts[writer_id] = self._receipt(commit_id)

    def _publish(self, staging_dir: str, mode: str, commit_id: str) -> None:
        if mode == _REPLACE:
            backup_dir = f"{self.path}/_replaced/{commit_id}"
            for name in filter(
                lambda entry: self._files.exists(f"{self.path}/{entry}"),
                self._files.names(staging_dir),
            ):
                self._files.make_folder(backup_dir)
                self._files.move(f"{self.path}/{name}", f"{backup_dir}/{name}")
        self._move_in(staging_dir, self.path)
        self._files.touch(self._receipt(commit_id))

    def _move_in(self, source: str, target: str) -> None:
        for name in self._files.names(source):
            if not self._files.exists(f"{target}/{name}"):
                self._files.move(f"{source}/{name}", f"{target}/{name}")
            elif "=" in name:
                self._move_in(f"{source}/{name}", f"{target}/{name}")

    def _checked(self, name: str) -> Column:
        null_error = raise_error(f"{name} must not be null")
        return coalesce(name, null_error).alias(name) if self.not_null else col(name)

    def _save(self, df: DataFrame, path: str, mode: str) -> None:
        format_name, options, _ = self.file_format
        writer = df.sortWithinPartitions(*self._partition_names, *self.sort_by).write
        with unless_set(df.sparkSession, SMALL_PARTITION_SETTINGS):
            writer.save(
                path,
                format_name,
                mode,
                self._partition_names,
                partitionOverwriteMode="dynamic",
                **options,
            )

    def _load(self, paths: list[str]) -> DataFrame:
        # Cap partition discovery parallelism; Spark would otherwise start one task per directory it lists.
        parallelism = self.spark.sparkContext.defaultParallelism
        with unless_set(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            return self._configure(self.spark.read).load(paths)

    def _configure(self, reader: _Reader) -> _Reader:
        format_name, options, read_options = self.file_format
        reader_with_schema = reader.format(format_name).schema(
            to_ddl(self._stored_schema())
        )
        return reader_with_schema.options(**options, **read_options, basePath=self.path)

    def _stored_schema(self) -> Schema:
        return {
            **self.schema,
            **{partition.name: partition.kind for partition in self.partitions},
        }

    def _receipt(self, commit_id: str) -> str:
        return f"{self.path}/_applied/{commit_id}"


class UnsortedTable(FolderTable):
    """A table whose tasks keep a writer open for each of their few partitions, to avoid buffering and sorting rows."""

    def _save(self, df: DataFrame, path: str, mode: str) -> None:
        format_name, options, _ = self.file_format
        with unless_set(
            df.sparkSession, {**SMALL_PARTITION_SETTINGS, **_CONCURRENT_WRITER_SETTINGS}
        ):
            df.write.save(
                path,
                format_name,
                mode,
                self._partition_names,
                partitionOverwriteMode="dynamic",
                **options,
            )
