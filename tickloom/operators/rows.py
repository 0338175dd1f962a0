"""DataFrame helpers shared by most operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, row_number, struct


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed payloads, so that each is evaluated once per row.

    Catalyst inlines a projected column's expression into every filter that uses it. It does not inline
    generator output, so the columns are wrapped in a single-row generator.
    """
    return rows.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def filter_accepted(parsed_rows: DataFrame) -> DataFrame:
    """Return the parsed rows that have no rejection `reason`."""
    return parsed_rows.filter(col("reason").isNull())


def filter_rejected(parsed_rows: DataFrame) -> DataFrame:
    """Return the parsed rows that have a rejection `reason`."""
    return parsed_rows.filter(col("reason").isNotNull())


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of `columns` per key. Rows are partially aggregated before the shuffle."""
    return (
        rows.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def min_row_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the lexicographic minimum of `columns` per key. Rows are partially aggregated before the shuffle."""
    return (
        rows.groupBy(*keys)
        .agg(F.min(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the `top_n` rows per key by `order`, ranked in `place`. Spark limits each partition before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= top_n)


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key is not in `other`, using null-safe equality."""
    other_keys = other.select(*(col(key).alias(f"_taken_{key}") for key in keys))
    return rows.join(
        other_keys,
        [col(key).eqNullSafe(col(f"_taken_{key}")) for key in keys],
        "left_anti",
    )


def join_aggregate_skew_safe(
    rows: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with one row per key, handling skewed join keys.

    Spark splits a skewed join only if both sides come directly from a shuffle, and an aggregate on the join
    key does not. Rebalancing adds that shuffle and gives Spark the size statistics to choose a broadcast join.
    """
    return rows.join(aggregated.hint("rebalance"), list(keys), how)
