"""Split a corpus into contiguous shards of nearly equal byte size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    greatest,
    lit,
    octet_length,
)

from tickloom.llm.corpus import empty_if_null, unwrap_rows, wrap_rows
from tickloom.llm.prefix_sums import with_prefix_sums


def stored_size(text: Column | str) -> Column:
    """Return the text's UTF-8 byte length plus one for the trailing separator. Null is treated as empty text."""
    return octet_length(empty_if_null(text)).cast("bigint") + 1


def assign_shards(
    df: DataFrame, n_shards: int, size: Column, order_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add `shard` (0 to `n_shards` - 1) and each row's `slot` and `byte_offset` in it, both zero-based and contiguous.

    Rows are sorted by `order_cols` and their cumulative size is split into equal byte ranges. Each row goes to
    the range containing its midpoint, so a shard deviates from its target size by at most the largest row. Rows
    larger than the target are never split, which can leave some shards empty.

    Nulls sort first, and sizes that are null or below 1 are treated as 1. Ties on `order_cols`, such as duplicates,
    get consecutive positions, smallest first. Empty input returns no rows. Input columns are preserved unless they
    share a name with an added column. They are all sorted and materialized, so pass only the columns you need.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    sort_keys = {f"key_{i}": col(name) for i, name in enumerate(order_cols)}
    wrapped = wrap_rows(
        df, **sort_keys, bytes=greatest(size.cast("bigint"), lit(1)), rows=lit(1)
    )
    with_offsets = with_prefix_sums(wrapped, [*sort_keys, "bytes"], ["bytes", "rows"])
    # Use exact decimal arithmetic: a petabyte times the shard count can overflow a long.
    doubled_midpoint = (2 * col("bytes_before") + col("bytes")).cast("decimal(20,0)")
    shard = call_function(
        "div", doubled_midpoint * n_shards, 2 * col("bytes_total")
    ).cast("int")
    sharded = with_offsets.withColumn("shard", shard)
    shard_starts = sharded.groupBy("shard").agg(
        F.min("rows_before").alias("first_row"),
        F.min("bytes_before").alias("first_byte"),
    )
    return unwrap_rows(
        sharded.join(broadcast(shard_starts), "shard"),
        shard=col("shard"),
        slot=col("rows_before") - col("first_row"),
        byte_offset=col("bytes_before") - col("first_byte"),
    )


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Write documents to a new directory as Parquet, partitioned by `shard` with each file sorted by `slot`."""
    sharded = assign_shards(docs, n_shards, stored_size("text"))
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
