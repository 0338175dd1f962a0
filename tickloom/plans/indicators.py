"""Queries for technical indicators and risk measures, from the served bars."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import indicators
from tickloom.sources.tables import read_table


def bollinger_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 20-bar moving average of the close, with bands at two standard deviations."""
    return indicators.bollinger_bands(read_table(spark, sf_dir, "stock_px"))


def ema_macd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exponential moving averages and MACD over each symbol's full history."""
    return indicators.macd(read_table(spark, sf_dir, "stock_px"))


def rsi_and_atr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index and average true range over each symbol's full history."""
    return indicators.rsi_and_atr(read_table(spark, sf_dir, "stock_px"))


def realized_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each symbol's daily realized volatility from one-minute returns."""
    return indicators.realized_volatility(read_table(spark, sf_dir, "stock_px"))


def max_drawdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and when it recovered."""
    return indicators.max_drawdown(read_table(spark, sf_dir, "stock_px"))


def top_daily_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each day."""
    return indicators.rank_daily_movers(read_table(spark, sf_dir, "stock_px"))


def relative_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each hour's volume with the same hour on the previous five days."""
    return indicators.compute_relative_volume(read_table(spark, sf_dir, "stock_px"))


def ticker_correlation_beta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation and beta of every symbol's one-minute returns against each listed ticker."""
    return indicators.compute_correlation_and_beta(
        read_table(spark, sf_dir, "stock_px"), read_table(spark, sf_dir, "tickers")
    )


def market_factor_loadings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the dominant common factor in one-minute returns and each symbol's loading on it."""
    return indicators.market_factor(read_table(spark, sf_dir, "stock_px"))
