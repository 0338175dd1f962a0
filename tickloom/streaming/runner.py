"""Helpers for starting streaming jobs and identifying replayed micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.sinks.quarantine import EmptyResponses, RejectedRecords
from tickloom.sinks.table import BatchId
from tickloom.workspace import cached, scratch_copy

BatchHandler = Callable[[DataFrame, BatchId], None]


class QueryGroup:
    """Streaming queries that make up one job. If one fails, the others are stopped."""

    def __init__(self, *queries: StreamingQuery):
        self._queries = queries

    def awaitTermination(self) -> None:
        active_queries = self._queries
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def processAllAvailable(self) -> None:
        for query in self._queries:
            query.processAllAvailable()

    def stop(self) -> None:
        for query in self._queries:
            query.stop()


@dataclass(frozen=True)
class Run:
    """The checkpoint location and trigger configuration of a streaming job.

    With an `interval` such as "30 seconds", the job runs until it is stopped. Without one, it processes
    all available data and terminates, which suits scheduled runs.
    """

    checkpoint: str
    interval: str | None = None

    def stage(self, name: str) -> "Run":
        """Return a copy that checkpoints to subdirectory `name`, for jobs that share a checkpoint directory."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .start()
        )

    def each_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls `handler` per micro-batch. After a failure, the last batch replays with the same ID."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            # This is the query's own clone of the session. Its caches last one batch, so compression isn't worth the cost.
            session = batch_df.sparkSession
            session.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")
            handler(
                batch_df,
                BatchId(
                    session.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_number,
                ),
            )

        return self.start(
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        )

    def each_stateful_batch(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str
    ) -> StreamingQuery:
        """Like `each_batch`, for a stream that aggregates in Spark's state store.

        Spark commits a batch's state as its rows are computed, so each batch is fully materialized once,
        even if `handler` skips a replayed batch or reads the rows twice.
        """

        def materialize_and_process(batch_df: DataFrame, batch_id: BatchId) -> None:
            with scratch_copy(batch_df) as materialized:
                if not materialized.isEmpty():
                    handler(materialized, batch_id)

        return self.each_batch(stream, materialize_and_process, output_mode)

    def each_checked_batch(
        self,
        validated: DataFrame,
        handler: BatchHandler,
        rejects: RejectedRecords | EmptyResponses,
    ) -> StreamingQuery:
        """Like `each_batch`, but also quarantine rows with a `reason`. The input is read and parsed only once."""

        def quarantine_and_process(batch_df: DataFrame, batch_id: BatchId) -> None:
            with cached(batch_df):
                rejects.keep(batch_df, batch_id)
                handler(batch_df, batch_id)

        if "payload" in validated.columns:
            # Only rejected records need the raw payload, which would otherwise take up most of the cache.
            validated = validated.withColumn(
                "payload", when(col("reason").isNotNull(), col("payload"))
            )
        return self.each_batch(validated, quarantine_and_process)
