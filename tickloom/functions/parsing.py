"""Strict parsers for untrusted text. Each returns null unless the input exactly matches the expected format.

A plain cast is too lenient: it trims spaces and accepts `NaN`, `1d` or `2024-2-3`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, when

_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    return when(
        _is_full_match(text, _DECIMAL_PATTERN + r"(?:[eE][+-]?\d++)?"),
        finite_or_null(text.try_cast("double")),
    )


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal (no exponent or thousands separators) as a double."""
    return when(
        _is_full_match(text, _DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )


def parse_integer(text: Column) -> Column:
    """Parse a signed 64-bit integer."""
    return when(_is_full_match(text, r"[+-]?\d++"), text.try_cast("bigint"))


def parse_date(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd` date."""
    return when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_minute(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm` timestamp as UTC."""
    return parse_second(concat(text, lit(":00")))


def parse_second(text: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss` timestamp as UTC."""
    return when(
        _is_full_match(text, _DATE_PATTERN + r" \d\d:\d\d:\d\d"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
