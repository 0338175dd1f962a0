"""Table partitioning schemes and quoting options for delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, octet_length, pmod, translate, when

from tickloom.functions.symbols import symbol_key
from tickloom.functions.times import format_minute, period_start, utc_date
from tickloom.sinks.table import FileFormat, Partition

# Even with every byte escaped, a key of this length fits within the 255-byte file name limit.
_MAX_PARTITION_KEY_LENGTH = 80


def delimited_text_format(separator: str, header: bool) -> FileFormat:
    """Return a delimited text format with standard CSV quoting, so that any value round-trips.

    Quoted line breaks make a file unsplittable, which is harmless as no file exceeds one task's output.
    """
    options = {
        "sep": separator,
        "header": str(header).lower(),
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    # An empty field is always read as null. A sentinel nullValue lets the reader keep "" as an empty string.
    return FileFormat("csv", options, {"multiLine": "true", "nullValue": "\0null\0"})


def partition_by_column(name: str, data_type: str) -> Partition:
    """Partition by an existing column."""
    return Partition(name, data_type, col(name))


def partition_by_day(name: str, time_col: str) -> Partition:
    """Partition by UTC date."""
    return Partition(name, "date", utc_date(time_col))


def partition_by_period(time_col: Column | str, period_seconds: int) -> Partition:
    """Partition by period start time, formatted as `yyyyMMddHHmm`.

    Shorter periods make streaming merges cheaper. The period must not change after the table is created.
    """
    return Partition(
        "period",
        "string",
        translate(format_minute(period_start(time_col, period_seconds)), "- :", ""),
    )


def partition_by_bucket(key_col: str, num_buckets: int) -> Partition:
    """Hash-partition by a key. The number of buckets must not change after the table is created."""
    return Partition("bucket", "int", pmod(F.hash(key_col), lit(num_buckets)))


def partition_by_symbol_key() -> Partition:
    """Partition by symbol key. A key that isn't a valid directory name is replaced by its MD5 hash."""
    key = symbol_key("symbol")
    is_valid_name = octet_length(key).between(
        1, _MAX_PARTITION_KEY_LENGTH
    ) & ~key.contains("\0")
    return Partition(
        "symbol_key", "string", when(is_valid_name, key).otherwise(md5(key))
    )
