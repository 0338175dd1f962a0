"""UTC date and time helpers. They use epoch arithmetic, which is cheap and independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

SECOND = 1
MINUTE = 60
HOUR = 3600
DAY = 86400

_MICROS_PER_SECOND = 1_000_000


def period_start(timestamp: Column | str, seconds: Column | int) -> Column:
    """Truncate `timestamp` to the start of its period. Periods are `seconds` long and aligned to UTC midnight."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _to_micros(seconds)))


def period_end(timestamp: Column | str, seconds: int) -> Column:
    """Return the exclusive end of the period of length `seconds` that contains `timestamp`."""
    return add_seconds(period_start(timestamp, seconds), seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + _to_micros(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, after flooring both to the second."""
    return unix_seconds(end) - unix_seconds(start)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def midnight(day: date) -> Column:
    """Return the start of a UTC day as a timestamp literal suitable for predicate pushdown."""
    return lit(datetime.combine(day, time.min, UTC))


def is_on_day(timestamp: str, day: date) -> Column:
    """Check whether `timestamp` falls on the given UTC day, using a range predicate that can be pushed down."""
    return (col(timestamp) >= midnight(day)) & (
        col(timestamp) < midnight(day + timedelta(days=1))
    )


def day_key(timestamp: Column | str) -> Column:
    """Format the timestamp as `yyyyMMdd` in UTC."""
    return replace(utc_date(timestamp).cast("string"), lit("-"))


def format_second(timestamp: Column | str) -> Column:
    """Format the timestamp as `yyyy-MM-dd HH:mm:ss` in UTC."""
    return timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    ).cast("string")


def format_minute(timestamp: Column | str) -> Column:
    """Format the timestamp as `yyyy-MM-dd HH:mm` in UTC."""
    return substring(format_second(timestamp), 1, len("yyyy-MM-dd HH:mm"))


def _to_micros(seconds: Column | int) -> Column:
    return lit(seconds).cast("bigint") * _MICROS_PER_SECOND
