"""Tick archive maintenance: migrating legacy CSV files to Parquet and deduplicating rows."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickloom.functions.symbols import symbol_key
from tickloom.functions.times import utc_date
from tickloom.operators.file_lines import repair_tick_lines
from tickloom.operators.rows import filter_accepted
from tickloom.schemas import FILE_LINE_SCHEMA, LINE_KEY, TICK_SCHEMA
from tickloom.session import unless_set
from tickloom.sinks.generations import VersionedDirectory
from tickloom.sinks.layout import partition_by_day
from tickloom.sinks.quarantine import RejectedLines
from tickloom.sinks.table import FolderTable
from tickloom.workspace import cached

# A shuffle into many range partitions buffers each scan task's rows, at about 15 times their size in Parquet.
_SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}


def migrate_csv_archive(
    lines: DataFrame, path: str, rejects: RejectedLines
) -> FolderTable:
    """Write legacy CSV lines as typed ticks partitioned by trade date, recording each tick's source file and line."""
    schema = {**{name: FILE_LINE_SCHEMA[name] for name in LINE_KEY}, **TICK_SCHEMA}
    table = FolderTable(
        lines.sparkSession,
        path,
        schema,
        [partition_by_day("trade_date", "trade_time")],
        sort_by=["symbol", "trade_time"],
    )
    with cached(repair_tick_lines(lines)) as checked:
        rejects.keep(checked)
        table.replace_partitions(filter_accepted(checked))
    return table


def compact_archive(
    ticks: DataFrame, path: str, rows_per_task: int = 500_000
) -> VersionedDirectory:
    """Write deduplicated ticks as a new version at `path`. Readers see the previous version until it is complete.

    The output is partitioned by trade date and clustered by symbol key. Readers can use Parquet
    statistics to skip to a symbol, and thinly traded symbols don't need their own files.

    The ticks are counted and sampled first, then range-partitioned into about `rows_per_task` rows per
    partition. This keeps task memory independent of both archive size and symbol skew.
    """
    spark = ticks.sparkSession
    schema = {**TICK_SCHEMA, "symbol_key": "string", "trade_date": "date"}
    archive = VersionedDirectory(spark, path, schema, partition_by=["trade_date"])
    sort_cols = ["trade_date", "symbol_key", "trade_time"]
    n_partitions = max(
        math.ceil(ticks.count() / rows_per_task), spark.sparkContext.defaultParallelism
    )
    partitioned = _with_symbol_key_and_date(
        ticks.select(*TICK_SCHEMA)
    ).repartitionByRange(n_partitions, *dict.fromkeys([*sort_cols, *TICK_SCHEMA]))
    with unless_set(spark, _SMALL_PARTITION_CONF):
        # Identical rows land in the same partition, so deduplication needs no second shuffle.
        archive.write(partitioned.distinct().sortWithinPartitions(*sort_cols))
    return archive


def build_compaction_report(ticks: DataFrame, archive: VersionedDirectory) -> DataFrame:
    """Report row counts before and after compaction, plus the archived volume, per symbol key and trade date."""
    group_cols = ["symbol_key", "trade_date"]
    counts_before = (
        _with_symbol_key_and_date(ticks)
        .groupBy(*group_cols)
        .agg(count("*").alias("rows_before"))
    )
    archive_aggs = [
        count("*").alias("rows_after"),
        F.sum("volume").alias("volume_after"),
    ]
    return counts_before.join(
        archive.read().groupBy(*group_cols).agg(*archive_aggs), group_cols
    )


def _with_symbol_key_and_date(ticks: DataFrame) -> DataFrame:
    return ticks.withColumns(
        {"symbol_key": symbol_key("symbol"), "trade_date": utc_date("trade_time")}
    )
