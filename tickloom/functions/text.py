"""Helpers for tokenizing and normalizing free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    substring,
    trim,
)

# Characters with the Unicode White_Space property, including non-breaking spaces.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# ASCII file, group, record and unit separators, also treated as word delimiters.
_SEPARATORS = r"\x1c-\x1f"


def split_into_words(text: Column | str) -> Column:
    """Split text into words, preserving case and punctuation."""
    return array_remove(split(text, f"[{_WHITE_SPACE}{_SEPARATORS}]+"), "")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_code(text: Column | str) -> Column:
    """Trim spaces and lowercase a code so that inconsistently formatted values match."""
    return lower(trim(text))


def normalize_title(title: Column | str) -> Column:
    """Lowercase and trim a job title and collapse its whitespace. Blank titles become null."""
    return null_if_empty(trim(regexp_replace(lower(title), f"[{_WHITE_SPACE}]+", " ")))


def occupation_code(soc_code: Column | str) -> Column:
    """Strip the detail suffix from an SOC occupation code, e.g. `71-2011.00` becomes `71-2011`."""
    return substring(soc_code, 1, 7)
