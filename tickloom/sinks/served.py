"""Serving tables for one-minute bars, as date-partitioned Parquet or over JDBC. Load jobs accept either."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.schemas import BAR_SCHEMA
from tickloom.sinks.jdbc import JdbcTable
from tickloom.sinks.layout import partition_by_day
from tickloom.sinks.table import FolderTable

BAR_KEY = ("symbol", "ts")


class ServedBars(FolderTable):
    """Parquet serving table, partitioned by `trade_date`. It has no primary key, and all columns are non-nullable."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            BAR_SCHEMA,
            [partition_by_day("trade_date", "ts")],
            sort_by=BAR_KEY,
            not_null=True,
        )

    def read_since(self, start_date: date) -> DataFrame:
        """Read the bars on or after `start_date`. Earlier partitions are pruned."""
        return self.read(
            trade_date
            for trade_date in self.folders()
            if trade_date >= start_date.isoformat()
        )

    def latest_minutes(self, start_date: date) -> DataFrame:
        """Return the latest `ts` for each `symbol` with bars on or after `start_date`."""
        return (
            self.read_since(start_date).groupBy("symbol").agg(F.max("ts").alias("ts"))
        )


class JdbcServedBars(JdbcTable):
    """JDBC serving table."""

    def __init__(self, spark: SparkSession, url: str, table: str, **options: str):
        # Some databases can't group by the CLOB/TEXT type that Spark uses for strings by default.
        options.setdefault("createTableColumnTypes", "symbol VARCHAR(4000)")
        super().__init__(
            spark,
            url,
            table,
            BAR_SCHEMA,
            time_column="ts",
            not_null=True,
            options=options,
        )

    def latest_minutes(self, start_date: date) -> DataFrame:
        """Return the latest `ts` for each `symbol` with bars on or after `start_date`, aggregated in the database."""
        return self.latest_times("symbol", datetime.combine(start_date, time.min, UTC))

    def append(self, df: DataFrame) -> None:
        """Insert each symbol's bars in one transaction, so a failed load leaves no gap below its high-water mark."""
        super().append(df.repartition("symbol"))
