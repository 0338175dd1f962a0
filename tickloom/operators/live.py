"""Mergeable tick aggregates that let a stream update a stored result incrementally with each batch.

Each has a pair of functions: one builds partial aggregates from new rows, and the other merges them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
)

from tickloom.functions.aggregates import weighted_mean
from tickloom.functions.times import (
    MINUTE,
    add_seconds,
    period_end,
    period_start,
    utc_date,
)
from tickloom.operators.rows import max_row_per_key
from tickloom.operators.ticks import TRADE_ORDER, filter_complete_ticks, real_trades

VWAP_WINDOW_SCHEMA = {
    "symbol": "string",
    "window_end": "timestamp",
    "trades": "bigint",
    "volume": "double",
    "vwap": "double",
}

BURST_SCHEMA = {
    "symbol": "string",
    "first_trade": "timestamp",
    "last_trade": "timestamp",
    "tick_count": "bigint",
    "volume": "double",
    "high_px": "double",
    "low_px": "double",
}

QUOTE_SCHEMA = {
    "symbol": "string",
    "trade_time": "timestamp",
    "msg_offset": "bigint",
    "last_px": "double",
    "day_high": "double",
    "day_low": "double",
    "day_volume": "double",
    "day_ticks": "bigint",
}

COMPANY_WINDOW_SCHEMA = {
    "company": "string",
    "window_end": "timestamp",
    "records": "bigint",
    "wages": "bigint",
    "average_lower_bound": "double",
    "trades": "bigint",
    "volume": "double",
    "vwap": "double",
}


def compute_sliding_vwap(ticks: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Compute VWAP over windows with a one-minute slide. Pre-aggregate by minute to avoid exploding every tick."""
    minute_vwap = merge_vwap(_to_partial_vwap(ticks, MINUTE))
    window_ends = array(
        *(
            add_seconds("window_end", offset * MINUTE)
            for offset in range(window_minutes)
        )
    )
    return merge_vwap(minute_vwap.withColumn("window_end", explode(window_ends)))


def merge_vwap(parts: DataFrame) -> DataFrame:
    return parts.groupBy("symbol", "window_end").agg(*_vwap_merge_aggregates())


def build_partial_company_windows(
    applications: DataFrame, ticks: DataFrame, window_minutes: int = 15
) -> DataFrame:
    """Convert each visa record and trade to a `COMPANY_WINDOW_SCHEMA` partial aggregate, in batch or streaming mode.

    Merging the partial aggregates combines the two feeds without a row-level join of records to trades.
    """
    visa_partials = applications.filter(col("company").isNotNull()).select(
        "company",
        period_end("arrived_at", window_minutes * MINUTE).alias("window_end"),
        lit(1).alias("records"),
        col("wage_range_from").isNotNull().cast("int").alias("wages"),
        col("wage_range_from").alias("average_lower_bound"),
        lit(0).alias("trades"),
    )
    trade_partials = _to_partial_vwap(ticks, window_minutes * MINUTE).withColumnRenamed(
        "symbol", "company"
    )
    return visa_partials.unionByName(
        trade_partials.withColumns({"records": lit(0), "wages": lit(0)}),
        allowMissingColumns=True,
    )


def merge_company_windows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("company", "window_end").agg(
        F.sum("records").alias("records"),
        F.sum("wages").alias("wages"),
        weighted_mean("average_lower_bound", "wages").alias("average_lower_bound"),
        *_vwap_merge_aggregates(),
    )


def ticks_to_quotes(ticks: DataFrame) -> DataFrame:
    """Convert each complete tick to a `QUOTE_SCHEMA` row, in batch or streaming mode."""
    price = col("last_px")
    daily_stats = {
        "day_high": price,
        "day_low": price,
        "day_volume": col("volume"),
        "day_ticks": lit(1),
    }
    return filter_complete_ticks(ticks).withColumns(daily_stats).select(*QUOTE_SCHEMA)


def merge_quotes(quotes: DataFrame) -> DataFrame:
    """Merge each symbol's quotes for its latest day. Earlier days are dropped, as they cannot become the latest."""
    daily_quotes = quotes.groupBy("symbol", utc_date("trade_time")).agg(
        F.max(struct(*TRADE_ORDER, "last_px")).alias("last"),
        F.max("day_high").alias("day_high"),
        F.min("day_low").alias("day_low"),
        F.sum("day_volume").alias("day_volume"),
        F.sum("day_ticks").alias("day_ticks"),
    )
    return max_row_per_key(
        daily_quotes.select("*", "last.*"),
        ["symbol"],
        [name for name in QUOTE_SCHEMA if name != "symbol"],
    )


def build_period_bursts(ticks: DataFrame, gap: int, period: int) -> DataFrame:
    """Sessionize ticks at most `gap` seconds apart into bursts, split at each `period`-second boundary.

    Ticks in the same `gap`-second bucket always share a burst, so they are pre-aggregated before windowing.
    """
    time_buckets = (
        filter_complete_ticks(ticks)
        .groupBy(
            "symbol",
            greatest(
                period_start("trade_time", gap), period_start("trade_time", period)
            ),
        )
        .agg(
            F.min("trade_time").alias("first_trade"),
            F.max("trade_time").alias("last_trade"),
            count("*").alias("tick_count"),
            F.sum("volume").alias("volume"),
            F.max("last_px").alias("high_px"),
            F.min("last_px").alias("low_px"),
        )
    )
    return merge_period_bursts(time_buckets, gap, period)


def merge_period_bursts(parts: DataFrame, gap: int, period: int) -> DataFrame:
    """Merge bursts that overlap or are at most `gap` seconds apart, within each period."""
    return _merge_adjacent_bursts(
        parts.withColumn("period", period_start("first_trade", period)),
        ["symbol", "period"],
        gap,
    )


def merge_bursts_across_periods(parts: DataFrame, gap: int, period: int) -> DataFrame:
    """Merge bursts across period boundaries. Only bursts near a boundary (at most two per period) are shuffled."""
    is_near_boundary = period_start(
        add_seconds("first_trade", -gap), period
    ) != period_start(add_seconds("last_trade", gap), period)
    return (
        parts.filter(~is_near_boundary)
        .select(*BURST_SCHEMA)
        .unionByName(
            _merge_adjacent_bursts(parts.filter(is_near_boundary), ["symbol"], gap)
        )
    )


def _merge_adjacent_bursts(parts: DataFrame, keys: list[str], gap: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_trade")
    max_previous_end = F.max("last_trade").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        parts.withColumn(
            "after_silence", col("first_trade") > add_seconds(max_previous_end, gap)
        )
        .withColumn("burst", count_if("after_silence").over(window))
        .groupBy(*keys, "burst")
        .agg(
            F.min("first_trade").alias("first_trade"),
            F.max("last_trade").alias("last_trade"),
            F.sum("tick_count").alias("tick_count"),
            F.sum("volume").alias("volume"),
            F.max("high_px").alias("high_px"),
            F.min("low_px").alias("low_px"),
        )
        .select(*BURST_SCHEMA)
    )


def _to_partial_vwap(ticks: DataFrame, window_seconds: int) -> DataFrame:
    return real_trades(ticks).select(
        "symbol",
        period_end("trade_time", window_seconds).alias("window_end"),
        lit(1).alias("trades"),
        "volume",
        col("last_px").alias("vwap"),
    )


def _vwap_merge_aggregates() -> list[Column]:
    return [
        F.sum("trades").alias("trades"),
        F.sum("volume").alias("volume"),
        weighted_mean("vwap", "volume").alias("vwap"),
    ]
