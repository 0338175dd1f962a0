"""Queries that populate the wage table: the mean lower wage bound per job title and 60-second window."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.end_to_end import run_speed_path
from tickloom.operators.wages import WAGE_KEY, compute_wage_windows
from tickloom.plans.defaults import BACKLOG_BATCH_BYTES
from tickloom.sinks.quarantine import RejectedRecords
from tickloom.sinks.wages import SERVED_WAGE_COLUMNS, wage_table
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.runner import Run
from tickloom.streaming.wages import (
    append_closed_windows,
    stream_average_wages,
    stream_average_wages_by_processing_time,
)
from tickloom.workspace import new_scratch_path


def wage_window_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the visa topic into the wage table, windowed by broker timestamp, and return that table."""
    root = new_scratch_path(spark, "wage-stream")
    table = wage_table(spark, f"{root}/wages")
    rejects = RejectedRecords(spark, f"{root}/rejects")
    records = stream_table(spark, sf_dir, "visa_topic", BACKLOG_BATCH_BYTES)
    stream_average_wages(
        records, table, rejects, Run(f"{root}/checkpoint")
    ).awaitTermination()
    return table.read().select(*SERVED_WAGE_COLUMNS)


def responses_to_wage_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the speed path end to end, from polled responses to the wage table, and return that table."""
    responses = stream_table(spark, sf_dir, "visa_responses", BACKLOG_BATCH_BYTES)
    table = run_speed_path(responses, new_scratch_path(spark, "speed-path"))
    return table.read().select(*SERVED_WAGE_COLUMNS)


def wage_windows_closed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each window once the watermark passes its end, and return the closed windows. The last one stays open."""
    root = new_scratch_path(spark, "closed-wages")
    table = wage_table(spark, f"{root}/wages")
    applications = stream_table(spark, sf_dir, "visa_applications")
    append_closed_windows(
        applications, table, Run(f"{root}/checkpoint")
    ).awaitTermination()
    return table.read().select(*SERVED_WAGE_COLUMNS)


def wage_windows_processing_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the visa topic into processing-time windows. The result depends on when the query runs."""
    root = new_scratch_path(spark, "clock-wages")
    table = wage_table(spark, f"{root}/wages")
    rejects = RejectedRecords(spark, f"{root}/rejects")
    records = stream_table(spark, sf_dir, "visa_topic", BACKLOG_BATCH_BYTES)
    stream_average_wages_by_processing_time(
        records, table, rejects, Run(f"{root}/checkpoint")
    ).awaitTermination()
    return table.rows()


def wage_windows_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill the wage table's windows in batch from the stored records, and return them with their counts."""
    table = wage_table(spark, new_scratch_path(spark, "wage-backfill"))
    table.upsert(
        compute_wage_windows(read_table(spark, sf_dir, "visa_applications")), WAGE_KEY
    )
    return table.rows()
