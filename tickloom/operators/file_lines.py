"""Parse typed ticks and bars from the numbered lines of unquoted CSV and tab-separated files.

Parsers that validate lines add a `reason` column, which is null for valid lines.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    greatest,
    isnull,
    least,
    lit,
    size,
    split,
    translate,
    try_element_at,
    when,
)

from tickloom.functions.parsing import (
    parse_integer,
    parse_minute,
    parse_number,
    parse_second,
)
from tickloom.functions.text import null_if_empty
from tickloom.operators.rows import evaluate_once
from tickloom.schemas import BAR_NUMERIC_COLUMNS, LINE_KEY, TICK_FILE_SCHEMA

# Collectors append ticks as they arrive, so file position breaks ties within a second.
LINE_ORDER = ("trade_time", *LINE_KEY)


def filter_tick_file_lines(
    lines: DataFrame, tickers: DataFrame, run_date: date
) -> DataFrame:
    """Keep lines from files named `<symbol key>_<yyyyMMdd>.csv` for the given tickers and run date."""
    suffix = f"_{run_date:%Y%m%d}.csv"
    expected_files = tickers.select(
        concat("symbol_key", lit(suffix)).alias("file_name")
    )
    return lines.filter(col("file_name").endswith(suffix)).join(
        expected_files, "file_name", "left_semi"
    )


def parse_leading_tick_fields(lines: DataFrame) -> DataFrame:
    """Parse ticks from the first four CSV fields, which an unquoted condition list can't shift."""
    fields = {
        "symbol": null_if_empty(_field_at(1)),
        "last_px": parse_number(_field_at(2)),
        "trade_time": parse_second(_field_at(3)),
        "volume": parse_number(_field_at(4)),
    }
    return (
        evaluate_once(_split(lines, ","), **fields)
        .select(*LINE_KEY, *fields)
        .dropna(subset=list(fields))
    )


def repair_tick_lines(lines: DataFrame) -> DataFrame:
    """Parse all tick fields from CSV lines, skipping header rows.

    Only the condition list can contain commas, so the fields before it are indexed from the left and
    those after it from the right. Everything in between belongs to the list.
    """
    field_count = size("fields")
    raw_conditions = array_join(
        F.slice("fields", 5, greatest(field_count - 7, lit(0))), ","
    )
    parsed = evaluate_once(
        _split(lines.filter(col("line_text") != ",".join(TICK_FILE_SCHEMA)), ","),
        symbol=null_if_empty(_field_at(1)),
        last_px=parse_number(_field_at(2)),
        trade_time=parse_second(_field_at(3)),
        volume=parse_number(_field_at(4)),
        conditions=null_if_empty(translate(raw_conditions, "' ", '"')),
        message_type=null_if_empty(_field_at(-3)),
        sys_time=parse_second(_field_at(-2)),
        msg_offset=parse_integer(_field_at(-1)),
    )
    reason = (
        when(field_count < len(TICK_FILE_SCHEMA), "field_count")
        .when(col("symbol").isNull(), "symbol")
        .when(col("trade_time").isNull() | col("sys_time").isNull(), "time")
        .when(col("msg_offset").isNull(), "offset")
        .when(col("last_px").isNull() & (_field_at(2) != ""), "number")
        .when(col("volume").isNull() & (_field_at(4) != ""), "number")
    )
    return parsed.withColumn("reason", reason).drop("fields")


def filter_finished_bar_files(
    lines: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Keep lines from `*.csv` files, limited to folders whose name contains the run date if one is given."""
    csv_lines = lines.filter(col("file_name").endswith(".csv"))
    return (
        csv_lines.filter(col("folder").contains(f"{run_date:%Y%m%d}"))
        if run_date
        else csv_lines
    )


def parse_bar_lines(lines: DataFrame) -> DataFrame:
    """Parse tab-separated bars and validate them against the serving table's types and NOT NULL constraints."""
    numbers = {
        name: parse_number(_field_at(position))
        for position, name in enumerate(BAR_NUMERIC_COLUMNS, start=3)
    }
    parsed = evaluate_once(
        _split(lines, "\t"),
        ts=parse_minute(_field_at(1)),
        symbol=null_if_empty(_field_at(2)),
        **numbers,
    )
    return validate_bars(parsed, size("fields") != 2 + len(numbers)).drop("fields")


def validate_bars(bars: DataFrame, wrong_field_count: Column) -> DataFrame:
    """Add the first `reason` for which the serving table would reject each parsed bar."""
    reason = (
        when(wrong_field_count, "field_count")
        .when(isnull("ts"), "ts")
        .when(isnull("symbol"), "symbol")
    )
    for name in BAR_NUMERIC_COLUMNS:
        reason = reason.when(isnull(name), "number")
    return bars.withColumn("reason", reason)


def find_invalid_bar_lines(validated_bars: DataFrame) -> DataFrame:
    """Return rejected lines, plus those with an open or close outside the low-high range (reason `price_order`)."""
    below_low = least("open_px", "close_px") < col("low_px")
    above_high = greatest("open_px", "close_px") > col("high_px")
    reason = coalesce("reason", when(below_low | above_high, "price_order"))
    return validated_bars.withColumn("reason", reason).filter(col("reason").isNotNull())


def _split(lines: DataFrame, separator: str) -> DataFrame:
    return lines.withColumn("fields", split("line_text", separator))


def _field_at(position: int) -> Column:
    """Return the field at a 1-based position (negative counts from the end), or null if out of range."""
    return try_element_at("fields", lit(position))
