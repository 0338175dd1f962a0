"""Exact quantiles for groups of any size.

Spark's `percentile` holds a group's distinct values in the memory of one task. These helpers count each
distinct value first, then compute cumulative counts in blocks, so no task processes a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from tickloom.operators.ordered import with_running_sums


def rank_distinct_values(
    rows: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, to be grouped by `keys` with the quantile aggregates below.

    `copies` is the value's frequency, `last_rank` is the 1-based rank of its last occurrence in ascending
    order, and `group_size` is the group's row count. `extra_aggs` are additional aggregates per value.
    """
    value_counts = rows.groupBy(*keys, value_col).agg(
        count("*").alias("copies"), *extra_aggs
    )
    return (
        with_running_sums(value_counts, keys, [value_col], copies=col("copies"))
        .withColumn("last_rank", col("copies_before") + col("copies"))
        .withColumnRenamed("copies_total", "group_size")
        .drop("copies_before")
    )


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Return the value at the 1-based rank `ceiling(n * percent / 100)`."""
    return F.min(
        when(col("last_rank") * 100 >= col("group_size") * percent, col(value_col))
    )


def interpolated_quantile(value_col: str, quantile: float) -> Column:
    """Return the value at the 0-based position `(n - 1) * quantile`, using linear interpolation."""
    position = (col("group_size") - 1) * quantile
    lower = F.min(when(col("last_rank") > floor(position), col(value_col)))
    upper = F.min(when(col("last_rank") > ceil(position), col(value_col)))
    return lower + (upper - lower) * F.max(position - floor(position))
