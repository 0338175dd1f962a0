"""Smoke-test queries that verify a cluster can run batch and streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.operators.totals import compute_exact_total
from tickloom.plans.defaults import BACKLOG_BATCH_BYTES
from tickloom.sources.tables import read_table, stream_table
from tickloom.streaming.runner import Run
from tickloom.streaming.words import RunningWordCounts
from tickloom.workspace import new_scratch_path


def range_sum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and exact sum of the numbers 1 to 99, and of all event IDs."""
    range_totals = compute_exact_total(spark.range(1, 100), "id").select(
        lit("range").alias("source"), "*"
    )
    event_totals = compute_exact_total(
        read_table(spark, sf_dir, "events"), "event_id"
    ).select(lit("events"), "*")
    return range_totals.union(event_totals)


def word_count_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the documents into running word counts, and return the final counts."""
    root = new_scratch_path(spark, "word-counts")
    counts = RunningWordCounts(spark, f"{root}/counts")
    documents = stream_table(spark, sf_dir, "documents", BACKLOG_BATCH_BYTES)
    counts.start(documents, "text", Run(f"{root}/checkpoint")).awaitTermination()
    return counts.read()
