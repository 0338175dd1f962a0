"""Streaming market views, each backed by an incrementally updated table.

Ticks are accepted with unbounded lateness, so a watermark could never evict state from Spark's state store.
These views use their own table as state instead and aggregate each micro-batch independently. Bars and quotes
are merged into the affected partitions, so the files hold one row per key; `period` is the time span of one
partition in seconds. The other views append partial aggregates and merge them on read.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import HOUR
from tickloom.operators import live
from tickloom.operators.bars import merge_bars, build_mergeable_bars
from tickloom.operators.rows import filter_accepted
from tickloom.operators.trade_feed import to_archive_ticks, decode_ticks
from tickloom.schemas import BAR_SCHEMA, Schema
from tickloom.sinks.layout import (
    partition_by_bucket,
    partition_by_day,
    partition_by_period,
)
from tickloom.sinks.quarantine import RejectedRecords
from tickloom.sinks.table import BatchId, FolderTable
from tickloom.streaming.runner import Run


class LiveBars:
    """One-minute bars built directly from the tick topic."""

    def __init__(self, spark: SparkSession, path: str, period: int = HOUR):
        tick_type = "struct<trade_time: timestamp, msg_offset: bigint, item_no: int, last_px: double>"
        schema = {**BAR_SCHEMA, "first_tick": tick_type, "last_tick": tick_type}
        self._table = FolderTable(
            spark,
            path,
            schema,
            [partition_by_period("ts", period)],
            sort_by=["symbol", "ts"],
        )

    def start(
        self, records: DataFrame, rejects: RejectedRecords, run: Run
    ) -> StreamingQuery:
        def merge_batch(decoded: DataFrame, batch_id: BatchId) -> None:
            self._table.merge(
                build_mergeable_bars(to_archive_ticks(decoded)), merge_bars, batch_id
            )

        with_item_no = (
            records
            if "item_no" in records.columns
            else records.withColumn("item_no", lit(0))
        )
        return run.each_checked_batch(decode_ticks(with_item_no), merge_batch, rejects)

    def read(self) -> DataFrame:
        return self._table.read().select(*BAR_SCHEMA)


class DistinctTrades:
    """Deduplicated trades from the tick topic. The feed has no trade ID, so all four columns form the key."""

    _TRADE = {
        "symbol": "string",
        "trade_ms": "bigint",
        "last_px": "double",
        "volume": "double",
    }

    def __init__(self, spark: SparkSession, path: str, period: int = HOUR):
        self._table = FolderTable(
            spark,
            path,
            self._TRADE,
            [partition_by_period(timestamp_millis("trade_ms"), period)],
        )

    def start(self, records: DataFrame, run: Run) -> StreamingQuery:
        trades = filter_accepted(decode_ticks(records)).select(*self._TRADE)
        return run.each_batch(
            trades,
            lambda batch_df, _: self._table.append_missing(
                batch_df.distinct(), list(self._TRADE)
            ),
        )

    def read(self) -> DataFrame:
        return self._table.rows()


class QuoteBoard:
    """The latest price and that day's statistics for each symbol. This row is the only state kept per symbol."""

    def __init__(self, spark: SparkSession, path: str, num_buckets: int = 4):
        self._table = FolderTable(
            spark, path, live.QUOTE_SCHEMA, [partition_by_bucket("symbol", num_buckets)]
        )

    def start(self, ticks: DataFrame, run: Run) -> StreamingQuery:
        def merge_batch(quotes: DataFrame, batch_id: BatchId) -> None:
            self._table.merge(live.merge_quotes(quotes), live.merge_quotes, batch_id)

        return run.each_batch(live.ticks_to_quotes(ticks), merge_batch)

    def read(self) -> DataFrame:
        return self._table.rows().drop("msg_offset")


class _PartialAggregateView:
    """A merge-on-read view that stores each micro-batch's partial aggregates, partitioned by day."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        time: str,
        merge_fn: Callable,
    ):
        self._table = FolderTable(spark, path, schema, [partition_by_day("day", time)])
        self._fold = merge_fn

    def compact(self, day: date) -> None:
        """Compact one day's partial aggregates to speed up reads. The stream must be stopped during compaction."""
        self._table.compact(self._fold, [day.isoformat()])

    def read(self) -> DataFrame:
        return self._fold(self._table.rows())


class SlidingVwap(_PartialAggregateView):
    """The volume-weighted average price over a window of `minutes` that slides every minute."""

    def __init__(self, spark: SparkSession, path: str, minutes: int = 5):
        self._minutes = minutes
        super().__init__(
            spark, path, live.VWAP_WINDOW_SCHEMA, "window_end", live.merge_vwap
        )

    def start(self, ticks: DataFrame, run: Run) -> StreamingQuery:
        def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            self._table.append(
                live.compute_sliding_vwap(batch_df, self._minutes), batch_id
            )

        return run.each_batch(
            ticks.select("symbol", "trade_time", "last_px", "volume"), append_batch
        )


class TradingSessionWindows(_PartialAggregateView):
    """Per-symbol session windows of ticks at most `gap` seconds apart. A late tick can merge two sessions."""

    def __init__(
        self, spark: SparkSession, path: str, gap: int = 30, period: int = HOUR
    ):
        self._spans = {"gap": gap, "period": period}
        super().__init__(
            spark,
            path,
            live.BURST_SCHEMA,
            "first_trade",
            partial(live.merge_period_bursts, **self._spans),
        )

    def start(self, ticks: DataFrame, run: Run) -> StreamingQuery:
        def append_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            self._table.append(
                live.build_period_bursts(batch_df, **self._spans), batch_id
            )

        return run.each_batch(
            ticks.select("symbol", "trade_time", "last_px", "volume"), append_batch
        )

    def read(self) -> DataFrame:
        return live.merge_bursts_across_periods(super().read(), **self._spans)


class FilingsWithTrades(_PartialAggregateView):
    """Visa records combined with stock trading activity, per company and window."""

    def __init__(self, spark: SparkSession, path: str, minutes: int = 15):
        self._minutes = minutes
        super().__init__(
            spark,
            path,
            live.COMPANY_WINDOW_SCHEMA,
            "window_end",
            live.merge_company_windows,
        )

    def start(
        self, applications: DataFrame, ticks: DataFrame, run: Run
    ) -> StreamingQuery:
        def append_batch(partial_windows: DataFrame, batch_id: BatchId) -> None:
            self._table.append(live.merge_company_windows(partial_windows), batch_id)

        return run.each_batch(
            live.build_partial_company_windows(applications, ticks, self._minutes),
            append_batch,
        )

    def read(self) -> DataFrame:
        """Return windows with visa records. Trade-only windows are also stored, as a record may arrive late."""
        return super().read().filter(col("records") > 0).drop("wages", "volume")
