"""Aggregate expressions that support partial (map-side) aggregation, which keeps skewed keys cheap to shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    lit,
    struct,
    try_divide,
    when,
)


def first_by(value_col: str, order_cols: Sequence[str]) -> Column:
    """Return the first value when ordered by `order_cols`. Unlike `min_by`, ties are broken by the value itself."""
    return F.min(struct(*order_cols, value_col))[value_col]


def last_by(value_col: str, order_cols: Sequence[str]) -> Column:
    """Return the last value when ordered by `order_cols`. Unlike `max_by`, ties are broken by the value itself."""
    return F.max(struct(*order_cols, value_col))[value_col]


def sum_where(condition: Column, value_col: Column | str) -> Column:
    """Sum `value_col` over the rows matching `condition`, returning 0 if none match."""
    value_col = col(value_col) if isinstance(value_col, str) else value_col
    return coalesce(F.sum(when(condition, value_col)), lit(0))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return the weighted mean, or null if the weights sum to zero."""
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))


def bit_mask(bit_position: Column) -> Column:
    """Aggregate the group's bit positions (0 to 63) into a bigint bitmask."""
    return bit_or(
        call_function("shiftleft", lit(1).cast("bigint"), bit_position.cast("int"))
    )
