"""The Spark data source `warc`, which reads and writes web archives on any file system that Arrow supports.

During planning, pushed-down filters prune files by path or by the record types listed in a manifest. The
reader then parses each record's headers and evaluates the filters against them. A payload is decompressed
and decoded only if the record matches and the schema includes the `payload` column.
"""

import io
import json
import operator
import os
import uuid
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, datasource
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.files import HadoopFileSystem
from tickloom.llm.batches import rows_to_batches, batches_to_rows
from tickloom.llm.warc_format import (
    encode_record,
    encode_gzip_member,
    extract_payload,
    record_type,
    scan_records,
)

# Columns that expose a single WARC header verbatim.
_TEXT_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
COLUMNS = {
    "file": "string",
    **dict.fromkeys(_TEXT_HEADERS, "string"),
    "date": "timestamp",
    "content_length": "bigint",
    "headers": "map<string, string>",
    "payload": "binary",
}
_FILTERABLE_COLUMNS = {*_TEXT_HEADERS, "file", "date", "content_length"}

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, members: value in members,
}

_DEFAULT_FILE_BYTES = 128 << 20
# File name prefixes for the writer's archives and manifests.
_ATTEMPT = "task-attempt-"
_MANIFEST = "_committed-"

# A manifest maps each archive's file name to the record types it contains.
_Manifest = dict[str, Collection[str | None]]


def read_warc(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(COLUMNS)
) -> DataFrame:
    """Read the selected `COLUMNS` of each record in a file, or in all `*.warc` and `*.warc.gz` files under a directory.

    Missing headers and unparseable dates are null. A directory without archives gives no rows, and a corrupt
    archive raises an error that includes its path. Spark keeps one set of pushed-down filters per loaded
    Python source, so call this once for each side of a self-join or union.
    """
    _register(spark)
    location = HadoopFileSystem(spark, path).qualified(path)
    reader = spark.read.format("warc").schema(_ddl(dict.fromkeys(["file", *columns])))
    records = reader.option(
        "minPartitions", spark.sparkContext.defaultParallelism
    ).load(location)
    # Always push down a filter. Otherwise Spark would reuse the previous query's reader, including its filters.
    return records.where(col("file").isNotNull()).select(*columns)


def write_warc(
    records: DataFrame,
    archive_dir: str,
    gzip_level: int = 1,
    file_bytes: int = _DEFAULT_FILE_BYTES,
) -> None:
    """Append records with a `headers` map and a binary `block` to a directory. Gzip level 0 disables compression."""
    _register(records.sparkSession)
    writer = records.select("headers", "block").write.format("warc").mode("append")
    location = HadoopFileSystem(records.sparkSession, archive_dir).qualified(
        archive_dir
    )
    writer.options(gzipLevel=gzip_level, fileBytes=file_bytes).save(location)


class WarcSource(datasource.DataSource):
    """WARC data source. Read options: `minPartitions`, `partitionBytes`. Write options: `gzipLevel`, `fileBytes`."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _ddl(COLUMNS)

    def reader(self, schema: StructType) -> "WarcReader":
        read_options = int(self.options.get("minPartitions", 1)), int(
            self.options.get("partitionBytes", _DEFAULT_FILE_BYTES)
        )
        return WarcReader(self.options["path"], schema, *read_options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite or schema.names != ["headers", "block"]:
            raise ValueError(
                "archives are only appended to, from the columns headers and block"
            )
        write_options = int(self.options.get("gzipLevel", 1)), int(
            self.options.get("fileBytes", _DEFAULT_FILE_BYTES)
        )
        return WarcWriter(self.options["path"], *write_options)


class WarcReader(datasource.DataSourceReader):
    """Reader that packs whole files into partitions, since record boundaries can't be found from an arbitrary offset."""

    def __init__(
        self,
        location: str,
        schema: StructType,
        min_partitions: int,
        partition_bytes: int,
    ):
        self._files, self._path = _file_system(location)
        self._schema = to_arrow_schema(schema)
        self._min_partitions = min_partitions
        self._partition_bytes = partition_bytes
        self._tests: list[tuple[str, Callable[[object], bool]]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        predicates = [_build_header_predicate(condition) for condition in filters]
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates, strict=True)
            if not predicate
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        archives = self._archives()
        target_bytes = min(
            self._partition_bytes,
            sum(archive.size for archive in archives) / self._min_partitions,
        )
        file_groups, group_bytes = [[]], 0
        for archive in archives:
            if group_bytes and group_bytes + archive.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(archive.path)
            group_bytes += archive.size
        return [datasource.InputPartition(group) for group in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(self._rows, partition.value))
        return rows_to_batches(
            rows,
            self._schema,
            lambda row: sum(len(value) for value in row if isinstance(value, bytes)),
        )

    def _archives(self) -> list[fs.FileInfo]:
        if (info := self._files.get_file_info(self._path)).is_file:
            return [info]
        all_files = [
            file
            for file in self._files.get_file_info(
                fs.FileSelector(self._path, recursive=True)
            )
            if file.is_file
        ]
        committed: _Manifest = {}
        for manifest in (
            file for file in all_files if file.base_name.startswith(_MANIFEST)
        ):
            with self._files.open_input_stream(manifest.path) as stream:
                committed.update(json.loads(stream.read()))
        archives = (
            file for file in all_files if file.path.endswith((".warc", ".warc.gz"))
        )
        valid_archives = (
            file
            for file in archives
            if file.base_name in committed or not file.base_name.startswith(_ATTEMPT)
        )
        path_matches = (
            file for file in valid_archives if self._allows("file", [file.path])
        )
        selected = (
            file
            for file in path_matches
            if self._allows("record_type", committed.get(file.base_name))
        )
        return sorted(selected, key=lambda archive: archive.path)

    def _allows(self, column: str, values: Iterable[object] | None) -> bool:
        """Return whether any value satisfies all filters on the column. None means unknown and always passes."""
        predicates = [predicate for name, predicate in self._tests if name == column]
        return values is None or any(
            all(predicate(value) for predicate in predicates) for value in values
        )

    def _rows(self, path: str) -> Iterator[list]:
        columns = self._schema.names
        with io.BufferedReader(self._files.open_input_file(path), 1 << 16) as file:
            try:
                for headers, read_block in scan_records(file):
                    if all(
                        predicate(_header_value(name, path, headers))
                        for name, predicate in self._tests
                    ):
                        payload = (
                            extract_payload(headers, read_block())
                            if "payload" in columns
                            else None
                        )
                        yield [
                            (
                                payload
                                if name == "payload"
                                else _header_value(name, path, headers)
                            )
                            for name in columns
                        ]
            except (ValueError, EOFError, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    archives: _Manifest


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writer that creates files at their final paths and commits the successful task attempts with one manifest.

    Archives are never renamed, because a rename is a copy on object stores. The reader skips uncommitted files.
    Revisits are written to separate files, so they can be read without scanning the payloads they refer to.
    """

    def __init__(self, location: str, gzip_level: int, file_bytes: int):
        self._files, self._folder = _file_system(location)
        self._gzip_level = gzip_level
        self._file_bytes = file_bytes
        self._files.create_dir(self._folder)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        archives, open_files = {}, {}
        with ExitStack() as stack:
            for headers, block in batches_to_rows(iterator):
                record, warc_type = encode_record(
                    headers or (), block or b""
                ), record_type(headers or ())
                is_revisit = warc_type == "revisit"
                if is_revisit not in open_files:
                    name = f"{_ATTEMPT}{uuid.uuid4().hex}.warc{'.gz' if self._gzip_level else ''}"
                    open_files[is_revisit] = name, stack.enter_context(
                        self._create(name)
                    )
                name, file = open_files[is_revisit]
                file.write(
                    encode_gzip_member(record, self._gzip_level)
                    if self._gzip_level
                    else record
                )
                archives.setdefault(name, set()).add(warc_type)
                if file.tell() >= self._file_bytes:
                    file.close()
                    del open_files[is_revisit]
        return _WarcCommitMessage(archives)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        manifest_name = f"{_MANIFEST}{uuid.uuid4().hex}"
        archives = {
            name: list(warc_types)
            for message in messages
            for name, warc_types in message.archives.items()
        }
        with self._create(f".{manifest_name}") as file:
            file.write(json.dumps(archives).encode())
        self._files.move(
            f"{self._folder}/.{manifest_name}", f"{self._folder}/{manifest_name}"
        )

    def _create(self, name: str) -> pa.NativeFile:
        return self._files.open_output_stream(
            f"{self._folder}/{name}", compression=None, buffer_size=1 << 20
        )


def _register(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {COLUMNS[name]}" for name in columns)


def _file_system(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or ":/" not in location:
        return fs.LocalFileSystem(), os.path.abspath(location.removeprefix("file:"))
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _header_value(column: str, path: str, headers: dict[str, str]) -> object:
    if column in _TEXT_HEADERS:
        return headers.get(_TEXT_HEADERS[column])
    if column == "date":
        return _parse_date(headers.get("warc-date", ""))
    if column == "content_length":
        return int(headers["content-length"])
    return path if column == "file" else headers


def _parse_date(text: str) -> datetime | None:
    try:
        date = datetime.fromisoformat(text)
    except ValueError:
        return None
    return date if date.tzinfo else date.replace(tzinfo=UTC)


def _build_header_predicate(
    condition: datasource.Filter,
) -> tuple[str, Callable[[object], bool]] | None:
    """Convert a filter to a (column, predicate) pair, or return None if it can't be pushed down."""
    expected = not isinstance(condition, datasource.Not)
    condition = condition if expected else condition.child
    filter_type = type(condition)
    column = ".".join(getattr(condition, "attribute", ()))
    if column not in _FILTERABLE_COLUMNS:
        return None
    if filter_type in (datasource.IsNull, datasource.IsNotNull):
        return (
            column,
            lambda value: ((value is None) == (filter_type is datasource.IsNull))
            == expected,
        )
    if (
        filter_type not in _COMPARISONS
        or condition.value is None
        or (filter_type is datasource.In and None in condition.value)
    ):
        return None
    # As in SQL, null satisfies neither a comparison nor its negation.
    return (
        column,
        lambda value: value is not None
        and _COMPARISONS[filter_type](value, condition.value) == expected,
    )
