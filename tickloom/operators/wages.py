"""Wage statistics: windowed averages of incoming offers, and benchmarks of annual wages per case."""

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    exp,
    lit,
    log,
    trim,
    try_divide,
    upper,
    window,
    year,
)

from tickloom.functions.aggregates import sum_where, weighted_mean
from tickloom.functions.text import (
    normalize_code,
    null_if_empty,
    normalize_title,
    occupation_code,
)
from tickloom.operators.cases import get_latest_records
from tickloom.operators.quantiles import interpolated_quantile, rank_distinct_values
from tickloom.operators.rows import join_aggregate_skew_safe
from tickloom.schemas import WAGE_WINDOW_SCHEMA
from tickloom.workspace import materialize

WAGE_KEY = ("job_title", "window_end")

# Pay periods per year for each pay unit, assuming a 40-hour work week.
PAY_PERIODS_PER_YEAR = {
    "year": 1,
    "month": 12,
    "bi-weekly": 26,
    "week": 52,
    "hour": 2080,
}


def compute_wage_windows(
    records: DataFrame, time_column: str = "arrived_at", window_seconds: int = 60
) -> DataFrame:
    """Compute the mean lower wage bound per job title and tumbling window, for batch or streaming input.

    Titles are compared exactly, null titles form their own group, and pay units aren't converted.
    """
    return (
        records.groupBy(window(time_column, f"{window_seconds} seconds"), "job_title")
        .agg(
            avg("wage_range_from").alias("average_lower_bound"),
            count("*").alias("records"),
            count("wage_range_from").alias("wages"),
        )
        .withColumn("window_end", col("window.end"))
        .select(*WAGE_WINDOW_SCHEMA)
    )


def merge_wage_windows(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates produced by `compute_wage_windows` over disjoint sets of records."""
    return parts.groupBy(*WAGE_KEY).agg(
        weighted_mean("average_lower_bound", "wages").alias("average_lower_bound"),
        F.sum("records").alias("records"),
        F.sum("wages").alias("wages"),
    )


def get_cases_with_annual_wage(applications: DataFrame, *columns: str) -> DataFrame:
    """Return `annual_wage` and `columns` for cases whose latest record has a positive wage in a known pay unit."""
    periods_by_unit = create_map(
        *(lit(item) for item in chain.from_iterable(PAY_PERIODS_PER_YEAR.items()))
    )
    annual_wage = (
        col("wage_range_from") * periods_by_unit[normalize_code("wage_unit_of_pay")]
    )
    cases = get_latest_records(
        applications.withColumn("annual_wage", annual_wage), "annual_wage", *columns
    )
    return cases.filter(col("annual_wage") > 0)


def compute_wage_percentiles(applications: DataFrame) -> DataFrame:
    """Compute exact annual wage quartiles per normalized job title and filing year."""
    group_keys = ["title", "received_year"]
    cases = (
        get_cases_with_annual_wage(applications, "job_title", "received_date")
        .select(
            normalize_title("job_title").alias("title"),
            year("received_date").alias("received_year"),
            "annual_wage",
        )
        .filter(col("title").isNotNull())
    )
    quartiles = {"p25_wage": 0.25, "median_wage": 0.5, "p75_wage": 0.75}
    return (
        rank_distinct_values(cases, group_keys, "annual_wage")
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("cases"),
            *(
                interpolated_quantile("annual_wage", p).alias(name)
                for name, p in quartiles.items()
            ),
        )
    )


def build_wage_cube(applications: DataFrame) -> DataFrame:
    """Cube case count, company count and mean annual wage by state, visa class and wage level. Null means all values."""
    dimensions = ["worksite_state", "visa_class", "wage_level"]
    normalized_dims = (
        coalesce(null_if_empty(upper(trim(name))), lit("UNKNOWN")).alias(name)
        for name in dimensions
    )
    return (
        get_cases_with_annual_wage(applications, "company", *dimensions)
        .groupBy(*normalized_dims, "company")
        .agg(count("*").alias("cases"), F.sum("annual_wage").alias("wage_total"))
        .cube(*dimensions)
        .agg(
            F.sum("cases").alias("cases"),
            count_distinct("company").alias("companies"),
            (F.sum("wage_total") / F.sum("cases")).alias("mean_wage"),
        )
    )


def compute_wage_premium(applications: DataFrame) -> DataFrame:
    """Compute the ratio of each company's wages to its peers' for the same occupation, wage level and year.

    To avoid a self-join of cases, the peers' mean log wage is derived from the market totals minus the company's.
    """
    required_columns = ["company", "soc_code", "wage_level", "received_date"]
    market_keys = ["occupation", "wage_level", "year"]
    company_totals = materialize(
        get_cases_with_annual_wage(applications, *required_columns)
        .dropna(subset=required_columns)
        .withColumns(
            {"occupation": occupation_code("soc_code"), "year": year("received_date")}
        )
        .groupBy(*market_keys, "company")
        .agg(count("*").alias("cases"), F.sum(log("annual_wage")).alias("log_wages"))
    )
    market_totals = company_totals.groupBy(*market_keys).agg(
        F.sum("cases").alias("all_cases"), F.sum("log_wages").alias("all_log_wages")
    )
    peer_cases = col("all_cases") - col("cases")
    peer_mean = try_divide(col("all_log_wages") - col("log_wages"), peer_cases)
    compared_cases = sum_where(peer_cases > 0, "cases")
    return (
        join_aggregate_skew_safe(company_totals, market_totals, market_keys)
        .groupBy("company")
        .agg(
            F.sum("cases").alias("cases"),
            compared_cases.alias("compared_cases"),
            exp(
                try_divide(
                    F.sum(col("log_wages") - col("cases") * peer_mean), compared_cases
                )
            ).alias("wage_ratio"),
        )
    )
