"""Stateful streams that compare each row with earlier rows for the same symbol.

Each keeps one row of state per symbol in a table. A batch writes its output before updating the state,
so a batch replayed after a failure sees the same initial state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.alerts import (
    ALERT_SCHEMA,
    ANCHOR_SCHEMA,
    advance_anchors,
    find_out_of_order_bars,
    get_provisional_alerts,
    finalize_alerts,
)
from tickloom.operators.lateness import (
    SYMBOL_WATERMARK_SCHEMA,
    summarize_arrivals,
    mark_late_ticks,
    compute_watermark_steps,
)
from tickloom.schemas import BAR_SCHEMA, TICK_SCHEMA
from tickloom.sinks.layout import partition_by_bucket, partition_by_day
from tickloom.sinks.table import BatchId, FolderTable, Partition, UnsortedTable
from tickloom.streaming.runner import Run
from tickloom.workspace import cached, cached_on_disk, scratch_copy


class LateTickRouter:
    """Routes ticks, read in arrival order, to a late or an on-time output.

    A tick is late if it is more than `allowed_lateness_seconds` behind the latest trade already seen for its symbol.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        allowed_lateness_seconds: int = 60,
        num_buckets: int = 4,
    ):
        self._allowed_seconds = allowed_lateness_seconds
        self._marks = FolderTable(
            spark,
            f"{path}/marks",
            SYMBOL_WATERMARK_SCHEMA,
            [partition_by_bucket("symbol", num_buckets)],
        )
        output_partition = Partition(
            "output", "string", when(col("late"), "late").otherwise("punctual")
        )
        schema = {
            **TICK_SCHEMA,
            "newest_trade": "timestamp",
            "seconds_behind": "bigint",
        }
        partitions = [output_partition, partition_by_day("arrival_date", "sys_time")]
        self._routed = UnsortedTable(
            spark, f"{path}/ticks", schema, partitions, arrives_grouped=True
        )

    def start(self, ticks: DataFrame, run: Run) -> StreamingQuery:
        return run.each_batch(ticks, self._route)

    def late(self) -> DataFrame:
        return self._routed.read(["late"]).select(*self._routed.schema)

    def punctual(self) -> DataFrame:
        return self._routed.read(["punctual"]).select(*TICK_SCHEMA)

    def _route(self, ticks: DataFrame, batch_id: BatchId) -> None:
        self._marks.prepare()
        # Cache the batch to avoid reading and decoding it separately for the watermarks and the routing.
        with (
            cached_on_disk(ticks),
            cached(summarize_arrivals(ticks, self._marks.rows())) as arrivals,
            scratch_copy(
                compute_watermark_steps(arrivals, self._allowed_seconds)
            ) as watermark_steps,
        ):
            self._routed.append(
                mark_late_ticks(ticks, watermark_steps, self._allowed_seconds), batch_id
            )
            self._marks.upsert(watermark_steps.filter("is_last"), ["symbol"], batch_id)


class PriceMoveAlerts:
    """Emits an alert when a close price, read in time order, reaches `rise` or `fall` times the last alert's close."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rise: float = 1.005,
        fall: float = 0.995,
        num_buckets: int = 4,
    ):
        self._limits = {"rise": rise, "fall": fall}
        self._anchors = FolderTable(
            spark,
            f"{path}/anchors",
            ANCHOR_SCHEMA,
            [partition_by_bucket("symbol", num_buckets)],
        )
        self._alerts = FolderTable(
            spark,
            f"{path}/alerts",
            ALERT_SCHEMA,
            [partition_by_day("trade_date", "ts")],
        )
        skipped_schema = {**BAR_SCHEMA, "newest_ts": "timestamp"}
        self._skipped = FolderTable(
            spark,
            f"{path}/out_of_order",
            skipped_schema,
            [partition_by_day("trade_date", "ts")],
        )

    def start(self, bars: DataFrame, run: Run) -> StreamingQuery:
        return run.each_batch(bars.select(*BAR_SCHEMA), self._advance)

    def final(self) -> DataFrame:
        """Return the finalized alerts, which never change."""
        return self._alerts.rows()

    def read(self) -> DataFrame:
        """Return the finalized alerts plus the provisional alerts for the stream's latest minute."""
        return self.final().unionByName(
            get_provisional_alerts(self._anchors.rows(), **self._limits)
        )

    def out_of_order(self) -> DataFrame:
        """Return the skipped out-of-order bars, each with its symbol's `newest_ts` at the time it arrived."""
        return self._skipped.rows()

    def _advance(self, bars: DataFrame, batch_id: BatchId) -> None:
        self._anchors.prepare()
        self._skipped.append(
            find_out_of_order_bars(bars, self._anchors.rows()), batch_id
        )
        with scratch_copy(
            advance_anchors(bars, self._anchors.rows(), **self._limits)
        ) as anchor_updates:
            alerts, anchors = finalize_alerts(anchor_updates, **self._limits)
            self._alerts.append(alerts, batch_id)
            self._anchors.upsert(anchors, ["symbol"], batch_id)
