"""Common filters and selections over archived ticks, shared by the operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.aggregates import last_by
from tickloom.functions.symbols import symbol_key
from tickloom.functions.times import period_start

# Trade times are whole seconds, so the topic offset orders the ticks within a second.
TRADE_ORDER = ("trade_time", "msg_offset")
ARRIVAL_ORDER = ("sys_time", "msg_offset")


def trade_order_columns(ticks: DataFrame) -> tuple[str, ...]:
    """Return the ticks' sort columns. In a folder topic a frame's ticks share an offset, so `item_no` breaks ties."""
    return (*TRADE_ORDER, "item_no") if "item_no" in ticks.columns else TRADE_ORDER


def filter_complete_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null price and volume, regardless of sign. Bars are built from these."""
    return ticks.filter(col("last_px").isNotNull() & col("volume").isNotNull())


def real_trades(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a positive price and volume."""
    return ticks.filter((col("last_px") > 0) & (col("volume") > 0))


def filter_by_tickers(df: DataFrame, tickers: DataFrame) -> DataFrame:
    """Keep rows whose symbol maps to a `symbol_key` in `tickers`."""
    return df.join(
        tickers, symbol_key(df["symbol"]) == tickers["symbol_key"], "left_semi"
    )


def get_closing_prices(ticks: DataFrame, period_seconds: int) -> DataFrame:
    """Return the last positive price, `last_px`, per symbol and period. `ts` is the start of the period."""
    return (
        ticks.filter(col("last_px") > 0)
        .groupBy(period_start("trade_time", period_seconds).alias("ts"), "symbol")
        .agg(last_by("last_px", TRADE_ORDER).alias("last_px"))
    )
