"""Queries that train a model and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import market, visa
from tickloom.plans.defaults import BAR_CUT_OFF, FILING_CUT_OFF
from tickloom.sources.tables import read_table


def wage_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on earlier cases and predict annual wages for later ones."""
    return visa.predict_wages(
        read_table(spark, sf_dir, "visa_applications"), FILING_CUT_OFF
    )


def case_denial_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on earlier decisions and predict the denial probability of each later case."""
    return visa.predict_denials(
        read_table(spark, sf_dir, "visa_applications"), FILING_CUT_OFF
    )


def soc_code_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on job titles to predict occupation codes for new cases and impute missing codes."""
    return visa.predict_occupations(
        read_table(spark, sf_dir, "visa_applications"), FILING_CUT_OFF
    )


def bar_range_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model to forecast the price range of each symbol's next bar."""
    return market.forecast_ranges(read_table(spark, sf_dir, "stock_px"), BAR_CUT_OFF)


def symbol_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the symbols into five liquidity segments."""
    return market.segment_symbols(read_table(spark, sf_dir, "ticks"))
