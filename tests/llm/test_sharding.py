"""Tests for prefix sums and sharding against a sequential reference implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df
from tickloom.llm.prefix_sums import with_prefix_sums
from tickloom.llm.sharding import assign_shards, stored_size, write_shards

pytestmark = pytest.mark.usefixtures("many_blocks")


def reference_shards(rows, n_shards):
    doc_sizes = sorted(
        (doc_id is not None, doc_id or 0, len((text or "").encode()) + 1)
        for doc_id, text in rows
    )
    total_bytes = sum(size for *_, size in doc_sizes)
    bytes_before = 0
    slots = Counter()
    offsets = Counter()
    for has_id, doc_id, size in doc_sizes:
        shard = (2 * bytes_before + size) * n_shards // (2 * total_bytes)
        yield doc_id if has_id else None, shard, slots[shard], offsets[shard]
        bytes_before += size
        slots[shard] += 1
        offsets[shard] += size


def test_prefix_sums_handle_hot_key_with_ties(spark):
    rows = [("hot", n // 50, 2) for n in range(600)] + [
        ("cold", n, n) for n in range(3)
    ]
    amounts_df = make_df(
        spark, {"key": "string", "place": "int", "n": "int"}, rows
    ).repartition(4)
    result_df = with_prefix_sums(amounts_df, ["place"], ["n"], keys=["key"]).select(
        "key", "place", "n_before", "n_total"
    )
    expected = [("hot", n // 50, 2 * n, 1200) for n in range(600)] + [
        ("cold", n, n // 2, 3) for n in range(3)
    ]
    assert_rows_equal(result_df, expected)


def test_shards_are_contiguous_and_within_one_document_of_target_size(spark, tmp_path):
    rng = random.Random(1)
    rows = [(n * n, "é" * rng.randrange(100)) for n in range(1000)]
    write_shards(make_texts_df(spark, rows), str(tmp_path / "shards"), 7)
    shards_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(shards_df.select("doc_id", "text"), rows)
    assert_rows_equal(
        shards_df.select("doc_id", "shard", "slot", "byte_offset"),
        reference_shards(rows, 7),
    )
    shard_sizes = [
        size
        for _, size in shards_df.groupBy("shard")
        .agg(F.sum(stored_size("text")))
        .collect()
    ]
    assert all(abs(size - sum(shard_sizes) / 7) <= 199 for size in shard_sizes)


def test_sharding_handles_edge_case_rows_and_conflicting_columns(spark):
    sharded_df = assign_shards(
        with_conflicting_columns(make_texts_df(spark, EDGE_CASE_TEXTS)),
        8,
        stored_size("text"),
    )
    assert_rows_equal(
        sharded_df.select("doc_id", "shard", "slot", "byte_offset"),
        reference_shards(EDGE_CASE_TEXTS, 8),
    )
    passthrough_columns = [
        f"`{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in ("shard", "Slot")
    ]
    assert set(sharded_df.select(*passthrough_columns).first()) == {"mine"}


def test_sharding_avoids_overflow_and_handles_empty_input(spark):
    docs_df = spark.range(4).toDF("doc_id")
    shards_df = assign_shards(docs_df, 1_000_000, lit(10**15)).select("shard")
    assert_rows_equal(shards_df, [(125_000,), (375_000,), (625_000,), (875_000,)])
    assert assign_shards(make_texts_df(spark, []), 8, stored_size("text")).isEmpty()
