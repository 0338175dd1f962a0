"""Streaming ingestion for the trade and visa feeds: from raw input to topics, and from topics to typed storage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.files import HadoopFileSystem
from tickloom.operators.rows import filter_accepted, filter_rejected
from tickloom.operators.trade_feed import (
    to_archive_ticks,
    decode_ticks,
    flatten_frames,
    build_tick_messages,
)
from tickloom.operators.visa_feed import (
    decode_visa_records,
    parse_responses,
    build_visa_messages,
)
from tickloom.schemas import VISA_RECORD_SCHEMA
from tickloom.sinks.layout import partition_by_day
from tickloom.sinks.quarantine import EmptyResponses, RejectedRecords
from tickloom.sinks.table import BatchId, FolderTable
from tickloom.sinks.tick_archive import TickArchive
from tickloom.sources.topics import Topic
from tickloom.streaming.runner import QueryGroup, Run


def publish_ticks(
    frames: DataFrame, topic: Topic, run: Run, symbols: Sequence[str] = ()
) -> StreamingQuery:
    """Publish one JSON message per trade in a stream of frames, for the subscribed `symbols` (default: all)."""
    return run.each_batch(
        build_tick_messages(flatten_frames(frames, symbols)), topic.publish
    )


def archive_ticks(
    records: DataFrame, archive: TickArchive, quarantine: RejectedRecords, run: Run
) -> QueryGroup:
    """Append valid records from the tick topic to the archive, and quarantine the rest."""
    archive_run = run.stage("ticks")
    decoded_df = decode_ticks(records)
    # Spark's file sink skips batch IDs it has already committed, even those from a different checkpoint.
    if archive.is_streamed() and not HadoopFileSystem(
        records.sparkSession, run.checkpoint
    ).exists(archive_run.checkpoint):
        raise ValueError(
            "an archive can only be continued from the checkpoint that began it"
        )
    return QueryGroup(
        archive_run.start(archive.stream_writer(to_archive_ticks(decoded_df))),
        run.stage("rejects").each_batch(filter_rejected(decoded_df), quarantine.keep),
    )


def publish_visa_records(
    responses: DataFrame, topic: Topic, quarantine: EmptyResponses, run: Run
) -> StreamingQuery:
    """Publish one flat JSON message per record in a stream of responses, and quarantine responses with no records."""

    def publish_batch(parsed_df: DataFrame, batch_id: BatchId) -> None:
        topic.publish(build_visa_messages(parsed_df), batch_id)

    return run.each_checked_batch(parse_responses(responses), publish_batch, quarantine)


class TypedVisaRecords:
    """A table of visa topic records decoded to the declared schema, partitioned by arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {
            "msg_partition": "bigint",
            "msg_offset": "bigint",
            "arrived_at": "timestamp",
            **VISA_RECORD_SCHEMA,
        }
        self._table = FolderTable(
            spark,
            path,
            schema,
            [partition_by_day("arrival_date", "arrived_at")],
            arrives_grouped=True,
        )

    def start(
        self, records: DataFrame, quarantine: RejectedRecords, run: Run
    ) -> StreamingQuery:
        def write_batch(decoded_df: DataFrame, batch_id: BatchId) -> None:
            self._table.append(filter_accepted(decoded_df), batch_id)

        return run.each_checked_batch(
            decode_visa_records(records), write_batch, quarantine
        )

    def read(self) -> DataFrame:
        return self._table.rows()

    def register(self, view_name: str) -> None:
        """Register the records stored so far as a temporary view."""
        self.read().createOrReplaceTempView(view_name)
