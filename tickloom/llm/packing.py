"""Length-bucketed sequence batching, with bucket boundaries chosen to minimize padding."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickloom.llm.prefix_sums import with_prefix_sums
from tickloom.workspace import materialize


@dataclass(frozen=True)
class BatchingConfig:
    """Settings for grouping sequences of up to `max_length` tokens into at most `n_buckets` buckets.

    A batch holds up to `batch_tokens` tokens, including padding.
    """

    max_length: int = 2048
    n_buckets: int = 16
    batch_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.max_length <= self.batch_tokens:
            raise ValueError("max_length must lie between 1 and batch_tokens")
        if self.n_buckets < 1:
            raise ValueError("n_buckets must be at least 1")


def plan_batches(
    docs: DataFrame, token_count: Column, batching: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Return one row per sequence, with its source document and batch assignment.

    Documents are split into sequences of `max_length` tokens plus a remainder, so nothing is truncated. Each
    sequence has `doc_id`, `piece`, `token_start` and `n_tokens`, and is padded to its bucket's `padded_length`.
    It is assigned a `bucket`, `batch_id` and `slot`, all zero-based and contiguous. Sequences within a bucket
    are ordered by a seeded shuffle, and every batch except the last is full. Source mixing can repeat documents:
    duplicates of a sequence go to different batches, provided its bucket has that many full batches.

    Token counts that are null or below 1 are treated as 1. Duplicate rows and null ids each get their own slots.
    Other columns are ignored, and empty input returns no rows.
    """
    doc_lengths = docs.select(
        "doc_id", greatest(token_count.cast("bigint"), lit(1)).alias("doc_tokens")
    )
    return _assign_batches(
        _split_into_sequences(doc_lengths, batching.max_length), batching
    )


def build_batches(
    docs: DataFrame,
    token_ids: Column,
    pad_id: int,
    batching: BatchingConfig = BatchingConfig(),
) -> DataFrame:
    """Build the token batches that `plan_batches` describes: one row per batch, with arrays in slot order.

    The columns are `batch_id`, `bucket`, `doc_ids`, `lengths` and `input_ids`, a token matrix
    right-padded with `pad_id`. A document with null or empty `token_ids` becomes a single padding token.
    """
    encoded = docs.select(
        "doc_id", coalesce(token_ids, array().cast("array<int>")).alias("ids")
    )
    sequences = _split_into_sequences(
        encoded.withColumn("doc_tokens", greatest(size("ids"), lit(1))),
        batching.max_length,
    )
    sequence_token_ids = F.slice(
        "ids", col("token_start").cast("int") + 1, col("n_tokens")
    )
    padded_ids = concat(
        "ids", array_repeat(lit(pad_id), col("padded_length") - size("ids"))
    )
    sequence_struct = struct("slot", "doc_id", "n_tokens", padded_ids.alias("ids"))
    return (
        _assign_batches(sequences.withColumn("ids", sequence_token_ids), batching)
        .groupBy("batch_id", "bucket")
        .agg(sort_array(collect_list(sequence_struct)).alias("sequences"))
        .select(
            "batch_id",
            "bucket",
            col("sequences.doc_id").alias("doc_ids"),
            col("sequences.n_tokens").alias("lengths"),
            col("sequences.ids").alias("input_ids"),
        )
    )


def find_optimal_boundaries(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Return up to `n_buckets` ascending bucket lengths that minimize padding for a length histogram.

    Uses dynamic programming: `cost[k, j]` is the minimum padded size of the j shortest lengths in k buckets.
    The last bucket ends at the j-th length, and its start is chosen by minimizing over all earlier split points.
    """
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    best_start = np.zeros_like(cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        cost[1:, end], best_start[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(lengths[end - 1])
        end = best_start[bucket, end]
    return boundaries[::-1]


def _split_into_sequences(docs: DataFrame, max_length: int) -> DataFrame:
    start_offsets = sequence(
        lit(0), col("doc_tokens").cast("bigint") - 1, lit(max_length)
    )
    return (
        docs.select("*", posexplode(start_offsets).alias("piece", "token_start"))
        .withColumn(
            "n_tokens",
            least(col("doc_tokens") - col("token_start"), lit(max_length)).cast("int"),
        )
        .drop("doc_tokens")
    )


def _assign_batches(sequences: DataFrame, batching: BatchingConfig) -> DataFrame:
    sequences = materialize(sequences)
    # Safe to collect and broadcast: the histogram and bucket table have at most `max_length` rows.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    buckets = sequences.sparkSession.createDataFrame(
        _build_bucket_table(histogram, batching),
        "n_tokens int, bucket int, padded_length int, seats int, first_batch bigint",
    )
    bucketed = sequences.join(broadcast(buckets), "n_tokens").withColumns(
        {
            "lot": xxhash64("doc_id", "piece", "n_tokens", lit(batching.seed)),
            "sequences": lit(1),
        }
    )
    batch, slot = _assign_round_robin(
        col("sequences_before"), col("sequences_total"), col("seats")
    )
    return with_prefix_sums(bucketed, ["lot"], ["sequences"], keys=["bucket"]).select(
        *sequences.columns,
        "bucket",
        "padded_length",
        (col("first_batch") + batch).alias("batch_id"),
        slot.cast("int").alias("slot"),
    )


def _assign_round_robin(
    rank: Column, n_sequences: Column, batch_size: Column
) -> tuple[Column, Column]:
    """Return a sequence's batch and slot in its bucket. Round-robin separates duplicates, which have adjacent ranks.

    The final partial batch is included only in the first rounds, until it holds `n_sequences % batch_size` sequences.
    """
    n_full_batches = call_function("div", n_sequences, batch_size)
    remainder = n_sequences % batch_size
    includes_partial_batch = rank < remainder * (n_full_batches + 1)
    adjusted_rank = when(includes_partial_batch, rank).otherwise(rank - remainder)
    n_active_batches = when(includes_partial_batch, n_full_batches + 1).otherwise(
        n_full_batches
    )
    return adjusted_rank % n_active_batches, call_function(
        "div", adjusted_rank, n_active_batches
    )


def _build_bucket_table(
    histogram: dict[int, int], batching: BatchingConfig
) -> list[tuple[int, int, int, int, int]]:
    """Return a (length, bucket, padded length, batch size, first batch id) row for each sequence length."""
    table, first_batch, prev_boundary = [], 0, 0
    for bucket, padded_length in enumerate(
        find_optimal_boundaries(histogram, batching.n_buckets)
    ):
        lengths = [
            length for length in histogram if prev_boundary < length <= padded_length
        ]
        batch_size = batching.batch_tokens // padded_length
        table += [
            (length, bucket, padded_length, batch_size, first_batch)
            for length in lengths
        ]
        first_batch += (
            sum(histogram[length] for length in lengths) + batch_size - 1
        ) // batch_size
        prev_boundary = padded_length
    return table
