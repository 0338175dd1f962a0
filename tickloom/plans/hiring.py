"""Queries on wages, companies and employers, from the typed visa records."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import hiring, wages
from tickloom.sources.tables import read_table


def annual_wage_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute annual wage quartiles per job title and filing year over deduplicated cases."""
    return wages.compute_wage_percentiles(
        read_table(spark, sf_dir, "visa_applications")
    )


def wage_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute case counts and mean annual wage by state, visa class and wage level, with all subtotals."""
    return wages.build_wage_cube(read_table(spark, sf_dir, "visa_applications"))


def company_wage_premium(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each company's wage premium or discount relative to other companies for comparable positions."""
    return wages.compute_wage_premium(read_table(spark, sf_dir, "visa_applications"))


def company_quarterly_filings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count cases and denials per company and quarter, with a year-over-year comparison."""
    return hiring.count_quarterly_filings(
        read_table(spark, sf_dir, "visa_applications")
    )


def top_titles_per_company(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's top five job titles by filing count."""
    return hiring.get_top_titles(read_table(spark, sf_dir, "visa_applications"))


def active_positions_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each company's active certified positions over time."""
    return hiring.count_active_positions(read_table(spark, sf_dir, "visa_applications"))


def price_at_visa_arrival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the company's share price when each case first arrived and one hour later."""
    return hiring.get_price_at_arrival(
        read_table(spark, sf_dir, "visa_applications"),
        read_table(spark, sf_dir, "ticks"),
    )


def employer_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group employer names into families: connected components linked by shared worksites."""
    return hiring.find_employer_families(read_table(spark, sf_dir, "visa_applications"))


def approx_frequent_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find job titles that appear in at least 1% of records, using a frequent-items sketch."""
    return hiring.find_frequent_titles(read_table(spark, sf_dir, "visa_applications"))
