"""End-to-end pipelines for the batch and speed layers, each from raw input to its serving table.

Every stage stores its output and checkpoint under one root directory. Rerunning with the same
root processes only new input and resumes any interrupted run.
"""

from pyspark.sql import DataFrame

from tickloom.functions.times import HOUR
from tickloom.jobs.loading import upsert_rebuilt_bars
from tickloom.operators.bars import build_bars
from tickloom.sinks.bar_files import BarFiles
from tickloom.sinks.quarantine import EmptyResponses, RejectedLines, RejectedRecords
from tickloom.sinks.served import ServedBars
from tickloom.sinks.table import BatchId, FolderTable
from tickloom.sinks.tick_archive import TickArchive
from tickloom.sinks.wages import wage_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.feeds import archive_ticks, publish_ticks, publish_visa_records
from tickloom.streaming.runner import Run
from tickloom.streaming.wages import stream_average_wages


def run_batch_path(frames: DataFrame, root: str) -> ServedBars:
    """Stream trade frames through the tick topic, CSV archive and bar files into the serving table.

    Bars are rebuilt only for trade dates that received new ticks, regardless of how late they arrived.
    """
    spark = frames.sparkSession
    run = Run(f"{root}/checkpoints")
    topic = FolderTopic(spark, f"{root}/topics", "ticks")
    publish_ticks(frames, topic, run.stage("publish_ticks")).awaitTermination()

    archive = TickArchive(spark, f"{root}/tick_archive", item_numbers=True)
    archive_stage = run.stage("archive_ticks")
    rejected_ticks = RejectedRecords(spark, f"{root}/rejected_ticks")
    archive_ticks(
        topic.stream(archive_stage.checkpoint), archive, rejected_ticks, archive_stage
    ).awaitTermination()

    bar_files = BarFiles(spark, f"{root}/bar_files")
    served = ServedBars(spark, f"{root}/served_bars")
    served.prepare()

    def rebuild_bars(changed_days: DataFrame, _: BatchId) -> None:
        if days := [day for (day,) in changed_days.distinct().collect()]:
            bar_files.write(build_bars(archive.read(*days)))
            upsert_rebuilt_bars(
                bar_files.read(*days),
                served,
                RejectedLines(spark, f"{root}/rejected_bars"),
            )

    run.stage("build_bars").each_batch(
        archive.changed_days(), rebuild_bars
    ).awaitTermination()
    return served


def run_speed_path(responses: DataFrame, root: str, period: int = HOUR) -> FolderTable:
    """Stream visa responses through the visa topic into the wage table."""
    spark = responses.sparkSession
    run = Run(f"{root}/checkpoints")
    topic = FolderTopic(spark, f"{root}/topics", "visa_records")
    empty_response_sink = EmptyResponses(spark, f"{root}/empty_responses")
    publish_visa_records(
        responses, topic, empty_response_sink, run.stage("publish_visa_records")
    ).awaitTermination()

    wages = wage_table(spark, f"{root}/wages", period)
    wages_stage = run.stage("average_wages")
    rejects = RejectedRecords(spark, f"{root}/rejected_visa_records")
    stream_average_wages(
        topic.stream(wages_stage.checkpoint), wages, rejects, wages_stage
    ).awaitTermination()
    return wages
