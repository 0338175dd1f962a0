"""Parquet and JDBC wage tables, with one row per job title and window."""

from pyspark.sql import SparkSession

from tickloom.functions.times import HOUR
from tickloom.schemas import WAGE_WINDOW_SCHEMA
from tickloom.sinks.jdbc import JdbcTable
from tickloom.sinks.layout import partition_by_period
from tickloom.sinks.table import FolderTable

SERVED_WAGE_COLUMNS = ("job_title", "window_end", "average_lower_bound")


def wage_table(
    spark: SparkSession, path: str, period_seconds: int = HOUR
) -> FolderTable:
    """Return the Parquet wage table, with one partition per `period_seconds`. It keeps the counts needed for merges."""
    return FolderTable(
        spark,
        path,
        WAGE_WINDOW_SCHEMA,
        [partition_by_period("window_end", period_seconds)],
    )


def jdbc_wage_table(
    spark: SparkSession, url: str, name: str, **options: str
) -> JdbcTable:
    """Return the JDBC wage table, for windows that are already final when written."""
    schema = {column: WAGE_WINDOW_SCHEMA[column] for column in SERVED_WAGE_COLUMNS}
    return JdbcTable(
        spark, url, name, schema, time_column="window_end", options=options
    )
