"""Build OHLCV (open, high, low, close, volume) bars from ticks, and merge, roll up and gap-fill them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from tickloom.functions.aggregates import first_by, last_by
from tickloom.functions.times import (
    MINUTE,
    add_seconds,
    format_minute,
    period_start,
    seconds_between,
    utc_date,
)
from tickloom.operators.ordered import with_running_sums
from tickloom.operators.rows import max_row_per_key
from tickloom.operators.ticks import (
    ARRIVAL_ORDER,
    TRADE_ORDER,
    filter_complete_ticks,
    trade_order_columns,
)
from tickloom.schemas import BAR_SCHEMA, BAR_PRICE_COLUMNS

# Deduplication keeps the greatest bar per symbol and minute in this sort order. A complete bar has
# more volume than a partial one, and the prices are only deterministic tie-breakers.
BAR_PRECEDENCE = ("volume", "close_px", "open_px", "high_px", "low_px")


def build_bars(
    ticks: DataFrame, seconds: int = MINUTE, order: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate ticks into one bar per symbol and period. Open and close follow `order` (default: trade order)."""
    order = order or trade_order_columns(ticks)
    # Group by time first: Spark sorts by the grouping key here, and ticks are stored nearly in time order.
    return (
        filter_complete_ticks(ticks)
        .groupBy(period_start("trade_time", seconds).alias("ts"), "symbol")
        .agg(
            F.sum("volume").alias("volume"),
            first_by("last_px", order).alias("open_px"),
            F.max("last_px").alias("high_px"),
            F.min("last_px").alias("low_px"),
            last_by("last_px", order).alias("close_px"),
        )
    )


def build_mergeable_bars(ticks: DataFrame) -> DataFrame:
    """Build minute bars that retain `first_tick` and `last_tick`, so that `merge_bars` can add late ticks."""
    tick = struct(*trade_order_columns(ticks), "last_px")
    return merge_bars(
        filter_complete_ticks(ticks).select(
            period_start("trade_time", MINUTE).alias("ts"),
            "symbol",
            "volume",
            col("last_px").alias("high_px"),
            col("last_px").alias("low_px"),
            tick.alias("first_tick"),
            tick.alias("last_tick"),
        )
    )


def merge_bars(parts: DataFrame) -> DataFrame:
    """Merge partial bars into one bar per symbol and period."""
    return parts.groupBy("ts", "symbol").agg(
        F.sum("volume").alias("volume"),
        F.min("first_tick")["last_px"].alias("open_px"),
        F.max("high_px").alias("high_px"),
        F.min("low_px").alias("low_px"),
        F.max("last_tick")["last_px"].alias("close_px"),
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
    )


def to_bar_file_layout(bars: DataFrame) -> DataFrame:
    """Convert bars to the bar file schema: the minute as a string, and price columns without the `_px` suffix."""
    prices = (col(name).alias(name.removesuffix("_px")) for name in BAR_PRICE_COLUMNS)
    return bars.select(
        format_minute("ts").alias("min_timestamp"), "symbol", "volume", *prices
    )


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep one bar per symbol and minute, chosen by `BAR_PRECEDENCE`."""
    return max_row_per_key(bars, ["ts", "symbol"], BAR_PRECEDENCE).select(*BAR_SCHEMA)


def get_latest_daily_bars(bars: DataFrame) -> DataFrame:
    """Return the last bar for each symbol and UTC day."""
    dated_bars = bars.withColumn("trade_date", utc_date("ts"))
    return max_row_per_key(
        dated_bars, ["trade_date", "symbol"], ["ts", *BAR_PRECEDENCE]
    ).select("trade_date", *BAR_SCHEMA)


def find_order_differences(ticks: DataFrame) -> DataFrame:
    """Return the minutes whose open or close differs between trade order and arrival order."""
    return (
        filter_complete_ticks(ticks)
        .groupBy(period_start("trade_time", MINUTE).alias("ts"), "symbol")
        .agg(
            count("*").alias("tick_count"),
            first_by("last_px", TRADE_ORDER).alias("trade_open"),
            last_by("last_px", TRADE_ORDER).alias("trade_close"),
            first_by("last_px", ARRIVAL_ORDER).alias("arrival_open"),
            last_by("last_px", ARRIVAL_ORDER).alias("arrival_close"),
        )
        .filter(
            (col("trade_open") != col("arrival_open"))
            | (col("trade_close") != col("arrival_close"))
        )
        .select(
            "symbol",
            "ts",
            "tick_count",
            "trade_open",
            "trade_close",
            "arrival_open",
            "arrival_close",
        )
    )


def roll_up_bars(bars: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Resample minute bars to each interval in `widths` (in minutes) in a single pass."""
    return (
        deduplicate_bars(bars)
        .withColumn("width_minutes", explode(lit(list(widths))))
        .groupBy(
            "width_minutes",
            period_start("ts", col("width_minutes") * MINUTE).alias("period"),
            "symbol",
        )
        .agg(
            F.sum("volume").alias("volume"),
            min_by("open_px", "ts").alias("open_px"),
            F.max("high_px").alias("high_px"),
            F.min("low_px").alias("low_px"),
            max_by("close_px", "ts").alias("close_px"),
            count("*").alias("minutes"),
        )
        .withColumnRenamed("period", "ts")
    )


def fill_gaps(bars: DataFrame) -> DataFrame:
    """Forward-fill missing minutes between a symbol's first and last bar of each day with the previous close."""
    is_filled = col("step") > 0
    return (
        deduplicate_bars(bars)
        .withColumn("missing", _minutes_missing_after())
        .withColumn("step", explode(sequence(lit(0), "missing")))
        .select(
            add_seconds("ts", col("step") * MINUTE).alias("ts"),
            "symbol",
            when(is_filled, 0.0).otherwise(col("volume")).alias("volume"),
            *(
                when(is_filled, col("close_px")).otherwise(col(name)).alias(name)
                for name in BAR_PRICE_COLUMNS
            ),
            is_filled.alias("filled"),
        )
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Return the ranges of missing minutes between consecutive bars of the same symbol and day."""
    return (
        bars.select("symbol", "ts")
        .distinct()
        .withColumn("missing_minutes", _minutes_missing_after())
        .filter(col("missing_minutes") > 0)
        .select(
            "symbol",
            add_seconds("ts", MINUTE).alias("gap_start"),
            add_seconds("ts", col("missing_minutes") * MINUTE).alias("gap_end"),
            "missing_minutes",
        )
    )


def build_volume_bars(ticks: DataFrame, bars_per_day: int = 50) -> DataFrame:
    """Build bars of roughly equal volume for each symbol and day. A tick is never split between bars.

    Volumes are summed as integer millionths so that bar boundaries don't depend on rounding errors. Spark's
    maximum decimal precision supports a volume of up to about 1e30 per symbol and day.
    """
    keys = ["symbol", "trade_date"]
    scaled_volume = col("volume") * 1_000_000
    trades = ticks.filter((col("last_px") > 0) & (scaled_volume >= 0.5)).select(
        "symbol",
        utc_date("trade_time").alias("trade_date"),
        *TRADE_ORDER,
        "last_px",
        "volume",
    )
    volume_units = scaled_volume.cast("decimal(38,0)")
    bar_no = call_function(
        "div", col("units_before") * bars_per_day, col("units_total")
    )
    return (
        with_running_sums(
            trades,
            keys,
            [*TRADE_ORDER, "last_px", "volume"],
            units=volume_units,
            place=lit(1),
        )
        .groupBy(*keys, bar_no.cast("int").alias("bar_no"))
        .agg(
            F.min("trade_time").alias("first_trade"),
            F.max("trade_time").alias("last_trade"),
            count("*").alias("tick_count"),
            F.sum("volume").alias("volume"),
            min_by("last_px", "place_before").alias("open_px"),
            F.max("last_px").alias("high_px"),
            F.min("last_px").alias("low_px"),
            max_by("last_px", "place_before").alias("close_px"),
        )
    )


def _minutes_missing_after() -> Column:
    """Count missing minutes before the symbol's next bar that day. Assumes distinct minutes (at most 1,440 a day)."""
    next_ts = lead("ts").over(
        Window.partitionBy("symbol", utc_date("ts")).orderBy("ts")
    )
    return coalesce((seconds_between("ts", next_ts) / MINUTE).cast("int") - 1, lit(0))
