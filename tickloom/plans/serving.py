"""Queries that load or report on the serving table. Loads run on a copy of the source table `stock_px`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tickloom.jobs import loading
from tickloom.jobs.bars import run_csv_pipeline, run_daily_pipeline
from tickloom.operators import bars, serving
from tickloom.operators.file_lines import (
    find_invalid_bar_lines,
    filter_finished_bar_files,
    parse_bar_lines,
)
from tickloom.operators.rows import filter_accepted
from tickloom.operators.trade_feed import to_archive_ticks, decode_ticks
from tickloom.plans.defaults import RUN_DATE
from tickloom.schemas import BAR_SCHEMA, LINE_KEY
from tickloom.sinks.bar_files import BarFiles
from tickloom.sinks.quarantine import RejectedLines
from tickloom.sinks.served import BAR_KEY, ServedBars
from tickloom.sources.tables import read_table
from tickloom.workspace import new_scratch_path


def bar_load_initial(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Create the serving table, bulk-load the run date's bar files, and return the table."""
    serving_table = ServedBars(spark, new_scratch_path(spark, "served"))
    loading.load_initial(
        _read_pending_bars(spark, sf_dir, run_date),
        serving_table,
        _new_reject_table(spark),
    )
    return serving_table.read()


def bar_load_last_only(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append each bar file's last line if it is newer than the stored bars, and return the appended lines."""
    pending_bars = _read_pending_bars(spark, sf_dir, run_date)
    return loading.load_last_only(
        pending_bars, _copy_served_table(spark, sf_dir), _new_reject_table(spark)
    )


def bar_load_catch_up(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Append all pending bars newer than their symbol's latest stored minute, and return the appended bars."""
    pending_bars = _read_pending_bars(spark, sf_dir, run_date)
    return loading.load_catch_up(
        pending_bars, _copy_served_table(spark, sf_dir), _new_reject_table(spark)
    )


def bar_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all pending bar files into the serving table, and return it with each bar's merge outcome."""
    serving_table = _copy_served_table(spark, sf_dir)
    outcomes = loading.load_upsert(
        _read_pending_bars(spark, sf_dir), serving_table, _new_reject_table(spark)
    )
    merged = serving_table.read().join(
        outcomes.select(*BAR_KEY, "outcome"), list(BAR_KEY), "left"
    )
    return merged.select(*BAR_SCHEMA, coalesce("outcome", lit("kept")).alias("outcome"))


def aggregate_and_load_run(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the scheduled pipeline: build and write the tickers' bars, load the new ones, and return the serving table."""
    ticks = read_table(spark, sf_dir, "ticks")
    tickers = read_table(spark, sf_dir, "tickers")
    serving_table = _copy_served_table(spark, sf_dir)
    bar_files = BarFiles(spark, new_scratch_path(spark, "bar-files"))
    appended_bars = run_daily_pipeline(
        ticks, tickers, run_date, bar_files, serving_table, _new_reject_table(spark)
    )
    return _mark_appended(serving_table.read(), appended_bars)


def csv_to_served_run(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline on legacy CSV files and return the tickers' bars, flagging those the last-only load appends."""
    lines = read_table(spark, sf_dir, "tick_csv_lines")
    tickers = read_table(spark, sf_dir, "tickers")
    serving_table = _copy_served_table(spark, sf_dir)
    bar_files = BarFiles(spark, new_scratch_path(spark, "bar-files"))
    appended_bars = run_csv_pipeline(
        lines, tickers, run_date, bar_files, serving_table, _new_reject_table(spark)
    )
    return _mark_appended(bar_files.read(run_date), appended_bars)


def bar_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the invalid lines of the pending bar files to a reject table, and return the validation errors."""
    rejects = _new_reject_table(spark)
    rejects.keep(find_invalid_bar_lines(_read_pending_bars(spark, sf_dir)))
    return rejects.read().select(
        *LINE_KEY, "reason", (col("reason") == "price_order").alias("loadable")
    )


def latest_bar_per_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest served bar for each symbol and day."""
    return bars.get_latest_daily_bars(read_table(spark, sf_dir, "stock_px"))


def served_table_status(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the serving table's size, duplicates and freshness, per symbol and overall."""
    return serving.compute_table_status(
        read_table(spark, sf_dir, "stock_px"), since=run_date
    )


def served_bar_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find intraday ranges of missing minutes in each symbol's served bars, for use in backfills."""
    return bars.find_gaps(read_table(spark, sf_dir, "stock_px"))


def served_bar_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the served bars against the ticks, per symbol and day."""
    return serving.reconcile_bars(
        read_table(spark, sf_dir, "stock_px"), read_table(spark, sf_dir, "ticks")
    )


def served_and_live_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union each symbol's served bars with newer bars built from topic records that aren't loaded yet."""
    live_bars = bars.build_bars(
        to_archive_ticks(decode_ticks(read_table(spark, sf_dir, "tick_topic")))
    )
    return serving.union_stored_and_live(
        read_table(spark, sf_dir, "stock_px"), live_bars
    )


def ticker_coverage(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each listed ticker's minute coverage on the run date by stage: traded, pending in files and served."""
    tickers, ticks, stored = (
        read_table(spark, sf_dir, name) for name in ("tickers", "ticks", "stock_px")
    )
    return serving.ticker_coverage(
        tickers,
        ticks,
        filter_accepted(_read_pending_bars(spark, sf_dir, run_date)),
        stored,
        run_date,
    )


def last_only_losses(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each symbol's new bars that a last-only load would skip but a catch-up load would append."""
    accepted_lines = filter_accepted(_read_pending_bars(spark, sf_dir, run_date))
    return serving.last_only_losses(
        accepted_lines, read_table(spark, sf_dir, "stock_px")
    )


def _mark_appended(all_bars: DataFrame, appended_bars: DataFrame) -> DataFrame:
    flagged_bars = all_bars.join(
        appended_bars.select(*BAR_KEY, lit(True).alias("appended")),
        list(BAR_KEY),
        "left",
    )
    return flagged_bars.select(
        *BAR_SCHEMA, col("appended").isNotNull().alias("appended")
    )


def _read_pending_bars(
    spark: SparkSession, sf_dir: str, run_date: date | None = None
) -> DataFrame:
    return parse_bar_lines(
        filter_finished_bar_files(read_table(spark, sf_dir, "bar_tsv_lines"), run_date)
    )


def _copy_served_table(spark: SparkSession, sf_dir: str) -> ServedBars:
    serving_table = ServedBars(spark, new_scratch_path(spark, "served"))
    serving_table.append(read_table(spark, sf_dir, "stock_px"))
    return serving_table


def _new_reject_table(spark: SparkSession) -> RejectedLines:
    return RejectedLines(spark, new_scratch_path(spark, "rejected-lines"))
