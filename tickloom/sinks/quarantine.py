"""Quarantine tables that store rejected input unchanged, with the rejection reason, for inspection and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tickloom.operators.rows import filter_rejected
from tickloom.schemas import FILE_LINE_SCHEMA, TOPIC_RECORD_SCHEMA
from tickloom.sinks.layout import partition_by_column, partition_by_day
from tickloom.sinks.table import BatchId, FolderTable


class RejectedRecords(FolderTable):
    """Rejected topic records, partitioned by arrival date. Duplicate deliveries in a batch are stored as one row."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {**TOPIC_RECORD_SCHEMA, "reason": "string", "deliveries": "bigint"}
        super().__init__(
            spark, path, schema, [partition_by_day("arrival_date", "broker_time")]
        )

    def keep(self, validated_df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Quarantine the rejected records. Idempotent by `batch_id` if given, otherwise by record."""
        rejected_df = (
            filter_rejected(validated_df)
            .groupBy(*TOPIC_RECORD_SCHEMA, "reason")
            .agg(count("*").alias("deliveries"))
        )
        if batch_id:
            self.append(rejected_df, batch_id)
        else:
            self.append_missing(rejected_df, list(TOPIC_RECORD_SCHEMA))


class RejectedLines(FolderTable):
    """Rejected lines of text files, partitioned by rejection reason."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            {**FILE_LINE_SCHEMA, "reason": "string"},
            [partition_by_column("reason", "string")],
        )

    def keep(self, validated_df: DataFrame) -> None:
        """Quarantine the rejected lines, skipping any that are already stored."""
        self.append_missing(
            filter_rejected(validated_df).select(*self.schema), list(self.schema)
        )


class EmptyResponses(FolderTable):
    """Poll responses that contained no visa records, with their symbol, partitioned by fetch date."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {
            "response_id": "bigint",
            "fetched_at": "timestamp",
            "symbol": "string",
            "reason": "string",
        }
        super().__init__(
            spark, path, schema, [partition_by_day("fetch_date", "fetched_at")]
        )

    def keep(self, parsed_df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Quarantine the parsed responses that have no records."""
        self.append(filter_rejected(parsed_df), batch_id)
