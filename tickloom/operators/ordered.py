"""Ordered window operations on series that are too large for a single task.

A window partitioned by symbol sends the symbol's whole history to one task. These helpers split each
series into blocks instead. Windows run within the blocks in parallel, and only a few rows per block
go through a second window that propagates values across blocks. The results are exact.

In every helper, `keys` identify a series, `order` sorts it, and `block` is an expression that is
non-decreasing in that order. Use a calendar period if the series has at most one row per second or
minute, and `assign_balanced_blocks` if its row density is unbounded.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    first,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
)

from tickloom.workspace import materialize

BLOCK_COLUMN = "_block"


def assign_balanced_blocks(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition rows into blocks of roughly equal size regardless of skew, and add `BLOCK_COLUMN`.

    Rows are salted with their input partition ID to distribute ties on `order`. The range boundaries
    come from a random sample, so materialize the result before reusing it.
    """
    salted = rows.withColumn("_salt", spark_partition_id())
    return (
        salted.repartitionByRange(*keys, *order, "_salt")
        .drop("_salt")
        .withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def with_trailing_window(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the window columns returned by `build_columns`, which may use at most `lookback` preceding rows.

    Only the first `lookback` rows of a block depend on earlier blocks, and only on their last `lookback`
    rows. Therefore, only these boundary rows go through a window over the whole series.
    """
    block_window = Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)
    series_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN, "_position")
    numbered_rows = rows.withColumn(BLOCK_COLUMN, block).withColumns(
        {
            "_position": row_number().over(block_window),
            "_tail": lead(lit(1), lookback).over(block_window).isNull(),
        }
    )
    is_head = col("_position") <= lookback
    within_block_rows = numbered_rows.withColumns(
        dict(build_columns(block_window))
    ).filter(~is_head)
    cross_block_rows = (
        numbered_rows.filter(is_head | col("_tail"))
        .withColumns(dict(build_columns(series_window)))
        .filter(is_head)
    )
    return _drop_added_block_column(
        within_block_rows.unionByName(cross_block_rows).drop("_position", "_tail"), rows
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    *columns: str,
) -> DataFrame:
    """Add `previous_<column>` with each column lagged by one row; null for the first row of a series."""
    return with_trailing_window(
        rows,
        keys,
        block,
        order,
        1,
        lambda window: {f"previous_{name}": lag(name).over(window) for name in columns},
    )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    agg_func: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Aggregate each named value over the preceding rows (`<name>_before`) and the whole series (`<name>_total`).

    `agg_func` must be able to merge its own partial results: `F.sum`, `F.min` or `F.max`.
    `<name>_before` is null for the first row of a series. `rows` is read twice.
    """
    rows_with_block = rows.withColumns(
        {BLOCK_COLUMN: block, **{f"_{name}": value for name, value in values.items()}}
    )
    series_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    preceding_blocks = series_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each block gets a seed row that sorts first and holds the aggregate of all preceding blocks.
    seeds = (
        rows_with_block.groupBy(*keys, BLOCK_COLUMN)
        .agg(*(agg_func(f"_{name}").alias(f"_{name}") for name in values))
        .withColumns(
            {f"{name}_total": agg_func(f"_{name}").over(all_blocks) for name in values}
        )
        .withColumns(
            {f"_{name}": agg_func(f"_{name}").over(preceding_blocks) for name in values}
        )
        .withColumn("_seed", lit(True))
    )
    preceding_rows = (
        Window.partitionBy(*keys, BLOCK_COLUMN)
        .orderBy(asc_nulls_last("_seed"), *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = (
        rows_with_block.unionByName(seeds, allowMissingColumns=True)
        .withColumns(
            {
                f"{name}_before": agg_func(f"_{name}").over(preceding_rows)
                for name in values
            }
        )
        .withColumns(
            {
                f"{name}_total": first(f"{name}_total").over(preceding_rows)
                for name in values
            }
        )
        .filter(col("_seed").isNull())
        .drop("_seed", *(f"_{name}" for name in values))
    )
    return _drop_added_block_column(result, rows)


def with_balanced_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Apply `with_running_aggregates` over balanced blocks."""
    rows_with_block = materialize(assign_balanced_blocks(rows, keys, order))
    return with_running_aggregates(
        rows_with_block, keys, col(BLOCK_COLUMN), order, agg_func, **values
    ).drop(BLOCK_COLUMN)


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add running sums over balanced blocks. `<name>_before` is 0 for the first row of a series."""
    running_sums = with_balanced_running_aggregates(rows, keys, order, F.sum, **values)
    return running_sums.withColumns(
        {f"{name}_before": coalesce(f"{name}_before", lit(0)) for name in values}
    )


def _drop_added_block_column(result: DataFrame, source: DataFrame) -> DataFrame:
    return result if BLOCK_COLUMN in source.columns else result.drop(BLOCK_COLUMN)
