"""Queries that build bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.bars import (
    missed_publication,
    repair_bars,
    write_daily_bars,
    write_rollups,
)
from tickloom.operators import bars
from tickloom.plans.defaults import RUN_DATE
from tickloom.sinks.bar_files import BarFiles
from tickloom.sinks.served import ServedBars
from tickloom.sources.tables import read_table
from tickloom.workspace import new_scratch_path


def ohlcv_minute_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one-minute open, high, low, close and volume (OHLCV) bars for every symbol and day in the ticks."""
    return bars.to_bar_file_layout(bars.build_bars(read_table(spark, sf_dir, "ticks")))


def ohlcv_order_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the minutes whose open or close would change if ticks were ordered by arrival time."""
    return bars.find_order_differences(read_table(spark, sf_dir, "ticks"))


def daily_bar_files(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Convert the tickers' CSV files for the run date to tab-separated minute bars, and return the written bars."""
    bar_files = BarFiles(spark, new_scratch_path(spark, "bar-files"))
    lines = read_table(spark, sf_dir, "tick_csv_lines")
    tickers = read_table(spark, sf_dir, "tickers")
    write_daily_bars(lines, tickers, run_date, bar_files)
    return bars.to_bar_file_layout(bar_files.read())


def late_tick_bar_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish bars from on-time ticks, repair the bars affected by late-arriving ticks, and return the repairs."""
    ticks = read_table(spark, sf_dir, "ticks")
    served_bars = ServedBars(spark, new_scratch_path(spark, "repaired-bars"))
    served_bars.append(bars.build_bars(ticks.filter(~missed_publication())))
    return repair_bars(served_bars, ticks, ticks.filter(missed_publication()))


def ohlcv_rollups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return five-minute, hourly and daily rollups of the served bars."""
    return write_rollups(
        read_table(spark, sf_dir, "stock_px"), new_scratch_path(spark, "rollups")
    ).rows()


def bars_gap_filled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill gaps in the served bars to produce a continuous minute series per symbol and day."""
    return bars.fill_gaps(read_table(spark, sf_dir, "stock_px"))


def equal_volume_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build 50 bars of approximately equal volume per symbol and day."""
    return bars.build_volume_bars(read_table(spark, sf_dir, "ticks"))
