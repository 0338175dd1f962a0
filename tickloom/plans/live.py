"""Queries that stream a source table into a live view and return the view once the stream has caught up."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.defaults import BACKLOG_BATCH_BYTES
from tickloom.sinks.quarantine import RejectedRecords
from tickloom.sources.tables import stream_table
from tickloom.streaming import market, watches
from tickloom.streaming.runner import Run
from tickloom.workspace import new_scratch_path


def ohlcv_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain one-minute OHLCV bars from the tick topic, updating them when late ticks arrive."""
    bars = market.LiveBars(spark, new_scratch_path(spark, "live-bars"))
    rejects = RejectedRecords(spark, new_scratch_path(spark, "rejects"))
    bars.start(
        _stream_backlog(spark, sf_dir, "tick_topic"), rejects, _new_run(spark)
    ).awaitTermination()
    return bars.read()


def tick_dedup_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate trades from the tick topic, dropping redeliveries and resends."""
    trades = market.DistinctTrades(spark, new_scratch_path(spark, "distinct-trades"))
    trades.start(
        _stream_backlog(spark, sf_dir, "tick_topic"), _new_run(spark)
    ).awaitTermination()
    return trades.read()


def last_price_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each symbol's latest price, with the price range and volume of its latest trading day."""
    quote_board = market.QuoteBoard(spark, new_scratch_path(spark, "quotes"))
    quote_board.start(
        _stream_backlog(spark, sf_dir, "ticks"), _new_run(spark)
    ).awaitTermination()
    return quote_board.read()


def sliding_vwap_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the volume-weighted average price over five-minute windows that slide every minute."""
    vwap_windows = market.SlidingVwap(spark, new_scratch_path(spark, "sliding-vwap"))
    vwap_windows.start(
        _stream_backlog(spark, sf_dir, "ticks"), _new_run(spark)
    ).awaitTermination()
    return vwap_windows.read()


def trading_bursts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group each symbol's trades into session windows separated by more than 30 seconds of inactivity."""
    session_windows = market.TradingSessionWindows(
        spark, new_scratch_path(spark, "bursts")
    )
    session_windows.start(
        _stream_backlog(spark, sf_dir, "ticks"), _new_run(spark)
    ).awaitTermination()
    return session_windows.read()


def filings_with_trades_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each company's visa filings to the trading activity in its stock, per 15-minute window."""
    stream_join = market.FilingsWithTrades(
        spark, new_scratch_path(spark, "filings-with-trades")
    )
    applications = _stream_backlog(spark, sf_dir, "visa_applications")
    ticks = _stream_backlog(spark, sf_dir, "ticks")
    stream_join.start(applications, ticks, _new_run(spark)).awaitTermination()
    return stream_join.read()


def late_tick_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ticks routed as late: those arriving over a minute behind their symbol's latest trade."""
    router = watches.LateTickRouter(spark, new_scratch_path(spark, "late-ticks"))
    router.start(
        stream_table(spark, sf_dir, "ticks"), _new_run(spark)
    ).awaitTermination()
    return router.late().select(
        "symbol",
        "trade_time",
        "sys_time",
        "msg_offset",
        "last_px",
        "newest_trade",
        "seconds_behind",
    )


def price_move_alerts_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit an alert whenever a symbol's close has moved 0.5% since its last alert."""
    alerts = watches.PriceMoveAlerts(spark, new_scratch_path(spark, "alerts"))
    alerts.start(
        stream_table(spark, sf_dir, "stock_px"), _new_run(spark)
    ).awaitTermination()
    return alerts.read()


def _stream_backlog(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return stream_table(spark, sf_dir, table, BACKLOG_BATCH_BYTES)


def _new_run(spark: SparkSession) -> Run:
    return Run(new_scratch_path(spark, "checkpoint"))
