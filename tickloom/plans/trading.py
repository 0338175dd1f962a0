"""Queries on trading activity, from the ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import trading
from tickloom.sources.tables import read_table


def running_vwap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the volume-weighted average price per minute and cumulatively from the start of the day."""
    return trading.compute_running_vwap(read_table(spark, sf_dir, "ticks"))


def hourly_twap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the time-weighted average price per symbol and hour. Volume data is not required."""
    return trading.hourly_twap(read_table(spark, sf_dir, "ticks"))


def order_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split hourly volume into buys and sells by the direction of the last price change (the tick rule)."""
    return trading.order_flow(read_table(spark, sf_dir, "ticks"))


def volume_at_price(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each symbol's daily volume by price level."""
    return trading.compute_volume_profile(read_table(spark, sf_dir, "ticks"))


def trade_condition_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Break down each symbol's ticks by trade condition code."""
    return trading.compute_condition_mix(read_table(spark, sf_dir, "ticks"))


def turnover_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily traded value by symbol, rolled up to venue and market totals."""
    return trading.roll_up_turnover(read_table(spark, sf_dir, "ticks"))


def cross_venue_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the per-minute spread between an instrument's latest prices across venues."""
    return trading.cross_venue_prices(read_table(spark, sf_dir, "ticks"))


def block_trade_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the average price in the minute before and the minute after unusually large trades."""
    return trading.block_trade_impact(read_table(spark, sf_dir, "ticks"))


def price_spike_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find outlier ticks whose price is non-positive or deviates more than 25% from the hourly median."""
    return trading.find_price_spikes(read_table(spark, sf_dir, "ticks"))


def approx_trade_size_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each symbol's trade size quantiles using a quantile sketch."""
    return trading.estimate_trade_size_quantiles(read_table(spark, sf_dir, "ticks"))
