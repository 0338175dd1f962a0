"""Distributed prefix sums that avoid moving the whole table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.operators.ordered import BLOCK_COLUMN, assign_balanced_blocks
from tickloom.workspace import materialize


def with_prefix_sums(
    df: DataFrame,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `<col>_before` (exclusive prefix sum) and `<col>_total` for each value column, grouped by `keys`.

    Rows are range-partitioned into blocks of roughly equal size, regardless of key skew. Only the block
    totals are combined, to compute the starting offset of each block's running sum. Range boundaries are
    sampled, so the blocks are materialized before they are aggregated. Keys and values must be non-null.
    """
    partitioned = materialize(assign_balanced_blocks(df, keys, order_cols))
    key_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy(*keys, BLOCK_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            *keys,
            BLOCK_COLUMN,
            *(
                (F.sum(name).over(running_window) - col(name)).alias(f"{name}_before")
                for name in value_cols
            ),
            *(
                F.sum(name).over(total_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )
    block_window = (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        f"{name}_before": col(f"{name}_before")
        + F.sum(name).over(block_window)
        - col(name)
        for name in value_cols
    }
    return (
        partitioned.join(offsets, [*keys, BLOCK_COLUMN])
        .withColumns(prefix_sums)
        .drop(BLOCK_COLUMN)
    )
