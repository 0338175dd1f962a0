"""The append-only tick archive: CSV or JSON Lines files, partitioned by trade date and symbol key."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import DataStreamWriter

from tickloom.files import HadoopFileSystem
from tickloom.functions.parsing import parse_second
from tickloom.functions.times import day_key, format_second
from tickloom.schemas import TICK_SCHEMA, TICK_FILE_SCHEMA
from tickloom.sinks.layout import (
    partition_by_column,
    partition_by_symbol_key,
    delimited_text_format,
)
from tickloom.sinks.table import FileFormat, FolderTable

_KEEP_NULL_FIELDS_OPTIONS = {"ignoreNullFields": "false"}
# Every JSON line repeats the field names and most of both timestamps, so even the fastest level compresses well.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

FORMATS = {
    "csv": delimited_text_format(",", header=True),
    "json": FileFormat("json", _KEEP_NULL_FIELDS_OPTIONS),
    "json.gz": FileFormat("json", {**_KEEP_NULL_FIELDS_OPTIONS, **_GZIP_OPTIONS}),
}

_FILE_COLUMN_MAPPING = dict(zip(TICK_SCHEMA, TICK_FILE_SCHEMA, strict=True))
_TIMESTAMP_COLUMNS = ("trade_time", "sys_time")
_BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary, trade_date string, symbol_key string"


class TickArchive:
    """The tick archive at `path`. Files contain the eight tick fields.

    `item_numbers` adds a ninth field, `item_no`, which orders the ticks read from a `FolderTopic`.
    Use `json.gz` for large JSON archives. Its files are unsplittable, but none exceeds one task's output.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "csv",
        item_numbers: bool = False,
    ):
        self._table = FolderTable(
            spark,
            path,
            (
                {**TICK_FILE_SCHEMA, "item_no": "int"}
                if item_numbers
                else TICK_FILE_SCHEMA
            ),
            [partition_by_column("trade_date", "string"), partition_by_symbol_key()],
            sort_by=["sys_timestamp", "offset"],
            file_format=FORMATS[file_format],
        )

    def append(self, ticks: DataFrame) -> None:
        """Append a batch of ticks. An archive accepts either batch writes or a single streaming writer, not both."""
        if self.is_streamed():
            raise ValueError(
                f"{self._table.path} belongs to a stream, whose readers wouldn't see other files"
            )
        self._table.append(_to_archive_schema(ticks))

    def stream_writer(self, ticks: DataFrame) -> DataStreamWriter:
        """Return a file sink writer for a tick stream. Tasks write files in place; one log entry commits each batch."""
        table = self._table
        if not (self.is_streamed() or table.is_empty()):
            raise ValueError(f"{table.path} holds files that a stream's log would hide")
        writer = table.arranged(_to_archive_schema(ticks)).writeStream.partitionBy(
            *(partition.name for partition in table.partitions)
        )
        return writer.format(table.file_format.name).options(
            **table.file_format.options, path=table.path
        )

    def is_streamed(self) -> bool:
        return HadoopFileSystem(self._table.spark, self._table.path).exists(
            f"{self._table.path}/_spark_metadata"
        )

    def read(self, *trade_dates: date) -> DataFrame:
        """Read typed ticks for `trade_dates` (default: all), with partition columns `trade_date` and `symbol_key`."""
        date_keys = [f"{trade_date:%Y%m%d}" for trade_date in trade_dates]
        # Only a read from the root uses the file sink's metadata log, which excludes files from failed tasks.
        archive_df = self._table.read(
            date_keys if date_keys and not self.is_streamed() else None
        )
        filtered_df = (
            archive_df.filter(col("trade_date").isin(date_keys))
            if date_keys
            else archive_df
        )
        renamed_df = filtered_df.withColumnsRenamed(
            {file_col: tick_col for tick_col, file_col in _FILE_COLUMN_MAPPING.items()}
        )
        return renamed_df.withColumns(
            {name: parse_second(col(name)) for name in _TIMESTAMP_COLUMNS}
        )

    def changed_days(self) -> DataFrame:
        """Stream the trade `day` of each new file, without opening the files."""
        files = (
            self._table.spark.readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
            .load(self._table.path)
        )
        return files.select(to_date("trade_date", "yyyyMMdd").alias("day"))


def _to_archive_schema(ticks: DataFrame) -> DataFrame:
    ticks_with_date = ticks.withColumn("trade_date", day_key("trade_time"))
    return ticks_with_date.withColumns(
        {name: format_second(name) for name in _TIMESTAMP_COLUMNS}
    ).withColumnsRenamed(_FILE_COLUMN_MAPPING)
