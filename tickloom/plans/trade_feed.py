"""Queries that publish, archive and monitor the trade feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.functions.symbols import symbol_key
from tickloom.functions.times import format_second
from tickloom.jobs.archive import (
    compact_archive,
    build_compaction_report,
    migrate_csv_archive,
)
from tickloom.jobs.end_to_end import run_batch_path
from tickloom.operators import monitoring
from tickloom.operators.trade_feed import TRADE_COLUMNS, decode_ticks
from tickloom.plans.defaults import BACKLOG_BATCH_BYTES
from tickloom.schemas import TICK_SCHEMA
from tickloom.sinks.quarantine import RejectedLines, RejectedRecords
from tickloom.sinks.tick_archive import TickArchive
from tickloom.sources.tables import read_table, stream_table
from tickloom.sources.topics import FolderTopic
from tickloom.streaming.feeds import archive_ticks, publish_ticks
from tickloom.streaming.runner import Run
from tickloom.workspace import new_scratch_path


def trade_feed_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the raw frames into ticks, publish them as JSON messages, and return the topic's decoded ticks."""
    root = new_scratch_path(spark, "trade-feed")
    topic = FolderTopic(spark, root, "ticks")
    frames = stream_table(spark, sf_dir, "trade_frames", BACKLOG_BATCH_BYTES)
    publish_ticks(frames, topic, Run(f"{root}/checkpoint")).awaitTermination()
    return decode_ticks(topic.read()).select(
        col("msg_offset").alias("frame_id"), "item_no", *TRADE_COLUMNS
    )


def tick_archive_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Consume the tick topic into a CSV archive partitioned by trade date and symbol key, and return the archive."""
    root = new_scratch_path(spark, "tick-archive")
    archive = TickArchive(spark, f"{root}/archive")
    rejects = RejectedRecords(spark, f"{root}/rejects")
    records = stream_table(spark, sf_dir, "tick_topic", BACKLOG_BATCH_BYTES)
    archive_ticks(
        records, archive, rejects, Run(f"{root}/checkpoint")
    ).awaitTermination()
    formatted_ticks = archive.read().withColumns(
        {name: format_second(name) for name in ("trade_time", "sys_time")}
    )
    return formatted_ticks.select(
        symbol_key("symbol").alias("symbol_key"), "trade_date", *TICK_SCHEMA
    )


def frames_to_served_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the batch path end to end, from raw frames into an empty serving table, and return that table."""
    frames = stream_table(spark, sf_dir, "trade_frames", BACKLOG_BATCH_BYTES)
    return run_batch_path(frames, new_scratch_path(spark, "batch-path")).rows()


def tick_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine the tick records that can't be decoded, and return them with their rejection reasons."""
    quarantine = RejectedRecords(spark, new_scratch_path(spark, "tick-rejects"))
    quarantine.keep(decode_ticks(read_table(spark, sf_dir, "tick_topic")))
    return quarantine.read().select(
        "msg_partition", "msg_offset", "broker_time", "deliveries", "reason"
    )


def tick_archive_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all ticks as gzipped JSON Lines partitioned by trade date and symbol key, and summarize each partition."""
    archive = TickArchive(spark, new_scratch_path(spark, "json-archive"), "json.gz")
    archive.append(read_table(spark, sf_dir, "ticks"))
    return monitoring.summarize_archive(archive.read())


def tick_archive_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the ticks, rewrite them as Parquet, and report row counts before and after."""
    ticks = read_table(spark, sf_dir, "ticks")
    return build_compaction_report(
        ticks, compact_archive(ticks, new_scratch_path(spark, "compacted"))
    )


def legacy_csv_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate the legacy unquoted CSV archive to a typed table, repairing shifted columns, and return that table."""
    root = new_scratch_path(spark, "migration")
    lines = read_table(spark, sf_dir, "tick_csv_lines")
    return migrate_csv_archive(
        lines, f"{root}/ticks", RejectedLines(spark, f"{root}/rejects")
    ).rows()


def feed_health_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the trade feed's frames, pings, errors, malformed frames, trades and longest idle gap per hour."""
    return monitoring.compute_feed_health(read_table(spark, sf_dir, "trade_frames"))


def ingest_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact percentiles of trade-to-broker latency per venue and hour."""
    return monitoring.compute_ingest_latency(read_table(spark, sf_dir, "ticks"))


def topic_offset_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing offset ranges in the ingested tick and visa topics."""
    return monitoring.find_offset_gaps(
        _read_both_topics(spark, sf_dir), ["topic", "msg_partition"]
    )


def topic_throughput(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records, redeliveries and bytes per topic, partition and hour to reveal partition skew and retry storms."""
    return monitoring.compute_throughput(
        _read_both_topics(spark, sf_dir), ["topic", "msg_partition"]
    )


def _read_both_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    topic_names = ("tick_topic", "visa_topic")
    ticks, visas = (
        read_table(spark, sf_dir, name).withColumn("topic", lit(name))
        for name in topic_names
    )
    return ticks.unionByName(visas)
