"""Consumers that tail a topic or track consumption statistics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.monitoring import dump_records
from tickloom.sinks.layout import partition_by_bucket
from tickloom.sinks.table import BatchId, FolderTable
from tickloom.sources.topics import Topic
from tickloom.streaming.runner import Run

_JSON_LINE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_JSON_LINE_SCHEMA = "msg_partition long, msg_offset long, broker_time timestamp, payload_bytes long, payload_text string"


def tail_topic(
    records: DataFrame, run: Run, output_dir: str | None = None
) -> StreamingQuery:
    """Write each incoming record as one untruncated JSON line, to `output_dir` if given or else to the console."""
    lines = dump_records(records).select(to_json(struct("*"), _JSON_LINE_OPTIONS))
    if output_dir:
        return run.start(lines.writeStream.format("text").option("path", output_dir))

    def print_batch(batch_df: DataFrame, _: BatchId) -> None:
        for (line,) in batch_df.toLocalIterator():
            print(line)

    return run.each_batch(lines, print_batch)


def read_tail_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records that `tail_topic` wrote to `output_dir`."""
    return (
        spark.read.schema(_JSON_LINE_SCHEMA)
        .options(**_JSON_LINE_OPTIONS)
        .json(output_dir)
    )


class ConsumerOffsetTracker:
    """Tracks one consumer's offset range, delivery count and payload bytes for each partition of a topic."""

    def __init__(self, spark: SparkSession, path: str):
        columns = (
            "msg_partition",
            "first_offset",
            "last_offset",
            "deliveries",
            "payload_bytes",
        )
        self._table = FolderTable(
            spark,
            path,
            dict.fromkeys(columns, "bigint"),
            [partition_by_bucket("msg_partition", 1)],
        )

    def start(
        self,
        topic: Topic,
        run: Run,
        start_position: str = "earliest",
        started_at: datetime | None = None,
    ) -> StreamingQuery:
        """Consume from the position saved in the run's checkpoint, or from `start_position` if there is none."""
        deliveries = topic.stream(run.checkpoint, start_position, started_at).select(
            "msg_partition",
            col("msg_offset").alias("first_offset"),
            col("msg_offset").alias("last_offset"),
            lit(1).alias("deliveries"),
            coalesce(length("payload"), lit(0)).alias("payload_bytes"),
        )
        return run.each_batch(
            deliveries,
            lambda df, batch_id: self._table.merge(
                _aggregate_partition_stats(df), _aggregate_partition_stats, batch_id
            ),
        )

    def read(self) -> DataFrame:
        return self._table.rows()


def _aggregate_partition_stats(entries: DataFrame) -> DataFrame:
    return entries.groupBy("msg_partition").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("payload_bytes").alias("payload_bytes"),
    )
