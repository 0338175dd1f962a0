"""Running word counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.totals import count_words
from tickloom.sinks.layout import partition_by_bucket
from tickloom.sinks.table import FolderTable
from tickloom.streaming.runner import Run


class RunningWordCounts:
    """A running count per word, aggregated in Spark's state store. Each batch appends the counts it updated."""

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = 8):
        schema = {"word": "string", "occurrences": "bigint"}
        self._updates = FolderTable(
            spark, path, schema, [partition_by_bucket("word", num_buckets)]
        )

    def start(self, texts: DataFrame, column: str, run: Run) -> StreamingQuery:
        return run.each_stateful_batch(
            count_words(texts, column), self._updates.append, "update"
        )

    def read(self) -> DataFrame:
        return _latest_counts(self._updates.rows())

    def compact(self) -> None:
        """Keep only the latest counts to speed up reads. The stream must be stopped during compaction."""
        self._updates.compact(_latest_counts)


def _latest_counts(updates: DataFrame) -> DataFrame:
    return updates.groupBy("word").agg(F.max("occurrences").alias("occurrences"))
