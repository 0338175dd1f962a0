"""Jobs that build and store bars: the daily run, repairs for late-arriving ticks, and rollups."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from tickloom.functions.times import MINUTE, add_seconds, is_on_day, period_start
from tickloom.jobs.loading import ServedTable, load_catch_up, load_latest
from tickloom.operators.bars import build_bars, deduplicate_bars, roll_up_bars
from tickloom.operators.file_lines import (
    LINE_ORDER,
    parse_leading_tick_fields,
    filter_tick_file_lines,
)
from tickloom.operators.ticks import filter_complete_ticks, filter_by_tickers
from tickloom.schemas import BAR_SCHEMA
from tickloom.sinks.bar_files import BarFiles
from tickloom.sinks.layout import partition_by_column, partition_by_day
from tickloom.sinks.quarantine import RejectedLines
from tickloom.sinks.served import BAR_KEY, ServedBars
from tickloom.sinks.table import FolderTable
from tickloom.workspace import materialize

# A minute's bar is published this many seconds after the minute starts.
PUBLICATION_DELAY = 120


def write_daily_bars(
    tick_lines: DataFrame, tickers: DataFrame, run_date: date, bar_files: BarFiles
) -> None:
    """Aggregate the CSV ticks for the given tickers and run date into minute bars, overwriting their previous output."""
    ticks = parse_leading_tick_fields(
        filter_tick_file_lines(tick_lines, tickers, run_date)
    )
    bar_files.write(build_bars(ticks, order=LINE_ORDER), run_date)


def run_daily_pipeline(
    ticks: DataFrame,
    tickers: DataFrame,
    run_date: date,
    bar_files: BarFiles,
    served: ServedTable,
    rejects: RejectedLines,
) -> DataFrame:
    """Build, write and incrementally load the bars for the given tickers and run date. Return the appended bars."""
    bar_files.write(
        build_bars(
            filter_by_tickers(ticks.filter(is_on_day("trade_time", run_date)), tickers)
        )
    )
    return load_catch_up(bar_files.read(run_date), served, rejects)


def run_csv_pipeline(
    lines: DataFrame,
    tickers: DataFrame,
    run_date: date,
    bar_files: BarFiles,
    served: ServedTable,
    rejects: RejectedLines,
) -> DataFrame:
    """Build bar files from the CSV ticks for the given tickers and run date, then load them with `load_latest`.

    Return the appended bars.
    """
    write_daily_bars(lines, tickers, run_date, bar_files)
    return load_latest(bar_files.read(run_date), served, rejects)


def missed_publication(delay: int = PUBLICATION_DELAY) -> Column:
    """Check whether a tick reached the broker too late for the first publication of its minute bar."""
    return col("sys_time") >= add_seconds(period_start("trade_time", MINUTE), delay)


def repair_bars(
    served: ServedBars, ticks: DataFrame, late_ticks: DataFrame
) -> DataFrame:
    """Rebuild the minute bars affected by `late_ticks` from the full set of `ticks`, and upsert only those bars.

    Return the rebuilt bars with their `late_ticks` count, `old_volume` and `old_close_px`.
    """
    join_keys = list(BAR_KEY)
    minute = period_start("trade_time", MINUTE).alias("ts")
    affected_minutes = materialize(
        filter_complete_ticks(late_ticks)
        .groupBy("symbol", minute)
        .agg(count("*").alias("late_ticks"))
    )
    rebuilt_bars = build_bars(
        ticks.select("*", minute).join(affected_minutes, join_keys, "left_semi")
    )
    served.prepare()
    existing_bars = deduplicate_bars(
        served.read_touched(affected_minutes).join(
            affected_minutes, join_keys, "left_semi"
        )
    ).select(
        *join_keys,
        col("volume").alias("old_volume"),
        col("close_px").alias("old_close_px")
    )
    repaired_bars = materialize(
        rebuilt_bars.join(affected_minutes, join_keys).join(
            existing_bars, join_keys, "left"
        )
    )
    served.upsert(repaired_bars, BAR_KEY)
    return repaired_bars.select(*BAR_SCHEMA, "late_ticks", "old_volume", "old_close_px")


def write_rollups(
    bars: DataFrame, path: str, widths: Sequence[int] = (5, 60, 1440)
) -> FolderTable:
    """Write rollups partitioned by width and date, overwriting the dates present in `bars`. Widths are in minutes."""
    schema = {"width_minutes": "int", **BAR_SCHEMA, "minutes": "bigint"}
    partitions = [
        partition_by_column("width_minutes", "int"),
        partition_by_day("trade_date", "ts"),
    ]
    table = FolderTable(bars.sparkSession, path, schema, partitions, sort_by=BAR_KEY)
    table.replace_partitions(roll_up_bars(bars, widths))
    return table
