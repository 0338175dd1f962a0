"""Sparse features from categorical columns and job titles, shared by the visa models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from tickloom.functions.text import normalize_code

_NUM_HASH_FEATURES = 1 << 16


def category_tokens(*columns: str) -> Column:
    """Return one `column=value` token per column. Null is treated as its own category."""
    return array(*(concat_ws("=", lit(name), normalize_code(name)) for name in columns))


def title_tokens(title_col: str) -> Column:
    """Tokenize a title into lowercase unigrams and bigrams."""

    def append_bigrams(words: Column) -> Column:
        return concat(
            words,
            transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1))),
        )

    words = regexp_extract_all(
        lower(coalesce(title_col, lit(""))), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return array_compact(transform(array(words), append_bigrams)[0])


def with_hashed_features(df: DataFrame) -> DataFrame:
    """Encode `tokens` as binary `features`. Feature hashing uses every token, regardless of vocabulary size."""
    return HashingTF(
        inputCol="tokens",
        outputCol="features",
        binary=True,
        numFeatures=_NUM_HASH_FEATURES,
    ).transform(df)
