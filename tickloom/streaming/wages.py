"""Speed layer jobs that average the lower wage bound per job title over 60-second windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import MINUTE, period_end
from tickloom.operators.rows import filter_accepted
from tickloom.operators.visa_feed import decode_visa_records
from tickloom.operators.wages import WAGE_KEY, merge_wage_windows, compute_wage_windows
from tickloom.schemas import TOPIC_RECORD_SCHEMA, VISA_RECORD_SCHEMA, WAGE_WINDOW_SCHEMA
from tickloom.sinks.jdbc import JdbcTable
from tickloom.sinks.layout import partition_by_bucket
from tickloom.sinks.quarantine import RejectedRecords
from tickloom.sinks.table import BatchId, FolderTable
from tickloom.streaming.runner import Run
from tickloom.workspace import cached

_REQUIRED_COLUMNS = (
    *TOPIC_RECORD_SCHEMA,
    "reason",
    "arrived_at",
    "job_title",
    "wage_range_from",
)


def stream_average_wages(
    records: DataFrame, table: FolderTable, rejects: RejectedRecords, run: Run
) -> StreamingQuery:
    """Update the wage table from the visa topic, windowed by broker timestamp and allowing unbounded lateness.

    Windows never close, so the table itself holds the state and each batch is merged into it. The source
    and result schemas are printed on startup.
    """
    return _start_wage_table_updates(decode_visa_records(records), table, rejects, run)


def stream_average_wages_by_processing_time(
    records: DataFrame, table: FolderTable, rejects: RejectedRecords, run: Run
) -> StreamingQuery:
    """Like `stream_average_wages`, but with processing-time windows.

    Spark checkpoints each batch's timestamp with its offsets, so a replayed batch falls into the same window.
    """
    with_processing_time = decode_visa_records(records).withColumn(
        "arrived_at", current_timestamp()
    )
    return _start_wage_table_updates(with_processing_time, table, rejects, run)


def append_closed_windows(
    applications: DataFrame,
    table: FolderTable | JdbcTable,
    run: Run,
    watermark_delay: str = "0 seconds",
) -> StreamingQuery:
    """Append each window once, `watermark_delay` after it ends. Records must arrive in time order."""
    windows = compute_wage_windows(
        applications.withWatermark("arrived_at", watermark_delay)
    )
    return run.each_stateful_batch(
        windows, lambda batch_df, _: table.append_missing(batch_df, WAGE_KEY), "append"
    )


def export_closed_windows(
    records: DataFrame,
    table: FolderTable | JdbcTable,
    rejects: RejectedRecords,
    run: Run,
    delay_minutes: int = 1,
) -> StreamingQuery:
    """Like `append_closed_windows`, but for the raw topic, which has no ordering guarantee.

    Spark's watermark silently drops late records, so this job keeps open windows in a state table in the
    checkpoint directory and quarantines records for closed windows with the reason `late`.
    """
    state_table = FolderTable(
        records.sparkSession,
        f"{run.checkpoint}/windows",
        WAGE_WINDOW_SCHEMA,
        [partition_by_bucket("job_title", 1)],
    )

    def get_watermark() -> Column:
        max_window_end = (
            state_table.rows().agg(F.max(unix_seconds("window_end"))).first()[0]
        )
        return timestamp_seconds(lit(max_window_end) - (delay_minutes + 1) * MINUTE)

    def process_batch(decoded: DataFrame, batch_id: BatchId) -> None:
        state_table.prepare()
        watermark = get_watermark()
        window_end = col("window_end")
        late_reason = when(period_end("arrived_at", MINUTE) <= watermark, "late")
        validated = decoded.withColumn("reason", coalesce("reason", late_reason))
        with cached(validated):
            rejects.keep(validated, batch_id)
            state_table.merge(
                compute_wage_windows(filter_accepted(validated)),
                lambda df: merge_wage_windows(df.filter(window_end > watermark)),
                batch_id,
            )
        table.append_missing(
            state_table.rows().filter(window_end <= get_watermark()), WAGE_KEY
        )

    return run.each_batch(
        decode_visa_records(records).select(*_REQUIRED_COLUMNS), process_batch
    )


def _start_wage_table_updates(
    decoded_stream: DataFrame, table: FolderTable, rejects: RejectedRecords, run: Run
) -> StreamingQuery:
    decoded_stream.select(*VISA_RECORD_SCHEMA).printSchema()
    compute_wage_windows(decoded_stream).printSchema()

    def merge_batch(decoded: DataFrame, batch_id: BatchId) -> None:
        table.merge(
            compute_wage_windows(filter_accepted(decoded)), merge_wage_windows, batch_id
        )

    return run.each_checked_batch(
        decoded_stream.select(*_REQUIRED_COLUMNS), merge_batch, rejects
    )
