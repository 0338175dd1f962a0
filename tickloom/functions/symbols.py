"""Helpers for parsing symbols, which are either `VENUE:INSTRUMENT` or a stock ticker with no colon."""

from pyspark.sql import Column
from pyspark.sql.functions import instr, lit, replace, substr


def symbol_key(symbol: Column | str) -> Column:
    """Strip colons from a symbol to get the key used in file names. Different symbols can share a key."""
    return replace(symbol, lit(":"))


def venue(symbol: Column | str) -> Column:
    """Return the text before the first colon, or an empty string if there is no colon."""
    return substr(symbol, lit(1), instr(symbol, ":") - 1)


def instrument(symbol: Column | str) -> Column:
    """Return the text after the first colon, or the whole symbol if there is no colon."""
    return substr(symbol, instr(symbol, ":") + 1)
