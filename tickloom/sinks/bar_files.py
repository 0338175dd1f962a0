"""The bar job's output: headerless TSV files partitioned by trade date and symbol key."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, concat_ws, lit, struct

from tickloom.functions.parsing import parse_minute, parse_number
from tickloom.functions.times import day_key, format_minute
from tickloom.operators.file_lines import validate_bars
from tickloom.operators.rows import evaluate_once
from tickloom.schemas import BAR_SCHEMA, BAR_NUMERIC_COLUMNS
from tickloom.sinks.layout import (
    partition_by_column,
    partition_by_symbol_key,
    delimited_text_format,
)
from tickloom.sinks.table import FolderTable


class BarFiles:
    """Partitioned bar files stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = FolderTable(
            spark,
            path,
            dict.fromkeys(BAR_SCHEMA, "string"),
            [partition_by_column("trade_date", "string"), partition_by_symbol_key()],
            sort_by=["ts", "symbol"],
            file_format=delimited_text_format("\t", header=False),
        )

    def write(self, bars: DataFrame, day: date | None = None) -> None:
        """Write the bars in timestamp order, overwriting only the matching trade date and symbol key partitions.

        If `day` is given, all bars go to that day's partitions, so an out-of-range bar can't overwrite another day.
        """
        partition_date = lit(f"{day:%Y%m%d}") if day else day_key("ts")
        self._table.replace_partitions(
            bars.withColumns({"trade_date": partition_date, "ts": format_minute("ts")})
        )

    def read(self, *days: date) -> DataFrame:
        """Read the bars for `days` (default: all), parsed and validated as in `parse_bar_lines` but without line numbers."""
        lines = self._table.read([f"{day:%Y%m%d}" for day in days] or None).select(
            concat_ws("_", "symbol_key", "trade_date").alias("folder"),
            lit(None).cast("string").alias("file_name"),
            lit(None).cast("bigint").alias("line_no"),
            array_join(array(*BAR_SCHEMA), "\t", "").alias("line_text"),
            struct(*BAR_SCHEMA).alias("text"),
        )
        numeric_columns = {
            name: parse_number(col("text")[name]) for name in BAR_NUMERIC_COLUMNS
        }
        parsed_bars = evaluate_once(
            lines,
            ts=parse_minute(col("text.ts")),
            symbol=col("text.symbol"),
            **numeric_columns,
        )
        return validate_bars(parsed_bars, wrong_field_count=lit(False)).drop("text")
