"""JDBC sink for time-series tables. The database's JDBC driver jar must be on Spark's classpath."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructField, StructType

from tickloom.operators.rows import null_safe_anti_join
from tickloom.schemas import Schema, to_ddl
from tickloom.workspace import cached, scratch_copy


@dataclass
class JdbcTable:
    """The table `name` at `url`. `options` are Spark JDBC options, such as `user` or `numPartitions`."""

    spark: SparkSession
    url: str = field(repr=False)
    name: str
    schema: Schema
    time_column: str
    not_null: bool = False
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def prepare(self) -> None:
        """Create the table if it doesn't exist."""
        columns = StructType.fromDDL(to_ddl(self.schema))
        table_schema = StructType(
            [
                StructField(column.name, column.dataType, not self.not_null)
                for column in columns
            ]
        )
        self._save(self.spark.createDataFrame([], table_schema).limit(0), "ignore")

    def read(self) -> DataFrame:
        return self._load(dbtable=self.name).select(*self.schema)

    def latest_times(self, key_col: str, since: datetime) -> DataFrame:
        """Return each key's latest timestamp at or after `since`. The aggregation is pushed down to the database."""
        jvm = self.spark._jvm
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        key_col, time_col = map(dialect.quoteIdentifier, (key_col, self.time_column))
        since_literal = dialect.compileValue(
            jvm.java.sql.Timestamp(int(since.timestamp() * 1000))
        )
        return self._load(
            query=f"SELECT {key_col}, max({time_col}) AS {time_col} FROM {self.name} WHERE {time_col} >= {since_literal} GROUP BY {key_col}"
        )

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    def append(self, df: DataFrame) -> None:
        """Insert the rows, in one transaction per partition."""
        self._save(df.select(*self.schema), "append")

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows whose key isn't in the table yet. Only existing rows in the input's time range are fetched."""
        self.prepare()
        with cached(df):
            micros = unix_micros(self.time_column)
            bounds = df.agg(F.min(micros), F.max(micros)).first()
            if bounds[0] is None:
                return
            min_ts, max_ts = (timestamp_micros(lit(bound)) for bound in bounds)
            existing_df = self.read().filter(
                col(self.time_column).between(min_ts, max_ts)
            )
            # Materialize the anti join first, so the insert doesn't read the table it is modifying.
            with scratch_copy(null_safe_anti_join(df, existing_df, keys)) as missing_df:
                self.append(missing_df)

    def _load(self, **source_options: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self._connection(), **source_options)
            .load()
        )

    def _save(self, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").options(**self._connection(), dbtable=self.name).mode(
            mode
        ).save()

    def _connection(self) -> dict[str, str]:
        return {
            "url": self.url,
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.options,
        }
