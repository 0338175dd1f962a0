"""Test token counting, optimal bucket boundaries and length-bucketed batching."""

import random
from collections import defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, transform

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_texts_df,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, collect_rows
from tickloom.llm.corpus import word_count
from tickloom.llm.packing import (
    BatchingConfig,
    build_batches,
    find_optimal_boundaries,
    plan_batches,
)
from tickloom.llm.tokenizer import Tokenizer

SMALL_BATCH_CONFIG = BatchingConfig(max_length=50, n_buckets=4, batch_tokens=170)


def padded_size(histogram, boundaries):
    return sum(
        count * min(bound for bound in boundaries if bound >= length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = find_optimal_boundaries(histogram, n_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= n_buckets
    candidates = (
        (*inner, max(histogram))
        for size in range(n_buckets)
        for inner in combinations(histogram, size)
    )
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, candidate) for candidate in candidates
    )


def test_token_count_matches_full_encoding_length(spark):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        " ",
        "　",
        "\x85",
        "\x1c",
        "'s",
        "the",
        "é",
        "12",
        "!",
        "東",
    ]
    rows = EDGE_CASE_TEXTS + [
        (n, "".join(rng.choices(parts, k=30))) for n in range(500)
    ]
    rows += [
        (0, "<|endoftext|>"),
        (0, " " * 2_000_000 + "x"),
        (0, "x" + " " * 4097 + "x"),
        (0, "x" * 2_000_000),
    ]
    tokenizer = Tokenizer()
    docs = make_texts_df(spark, rows)
    counts = collect_rows(
        docs.select(tokenizer.token_count("text"), F.size(tokenizer.token_ids("text")))
    )
    assert all(actual == expected for actual, expected in counts)
    greeting_df = make_texts_df(spark, [(1, "Hello world")]).select(
        tokenizer.token_ids("text")
    )
    assert greeting_df.first()[0] == [15496, 995, 50256]


@pytest.mark.usefixtures("many_blocks")
def test_batches_fill_token_budget_and_preserve_all_tokens(spark):
    lengths = {n: 1 + n * n % 137 for n in range(300)}
    docs = spark.createDataFrame(list(lengths.items()), "doc_id bigint, length int")
    token_ids = transform(
        sequence(lit(1), "length"), lambda pos: (col("doc_id") * 1000 + pos).cast("int")
    )
    batches = sorted(
        build_batches(docs, token_ids, pad_id=0, batching=SMALL_BATCH_CONFIG).collect()
    )
    assert [batch.batch_id for batch in batches] == list(range(len(batches)))
    tokens_by_doc, assignments = defaultdict(list), []
    for batch, next_batch in zip(batches, [*batches[1:], None], strict=True):
        (width,) = set(map(len, batch.input_ids))
        is_last = next_batch is None or next_batch.bucket != batch.bucket
        assert len(batch.doc_ids) == 170 // width or (
            is_last and len(batch.doc_ids) < 170 // width
        )
        for slot, (doc_id, length, row) in enumerate(
            zip(batch.doc_ids, batch.lengths, batch.input_ids, strict=True)
        ):
            assert not any(row[length:])
            tokens_by_doc[doc_id] += row[:length]
            assignments.append(
                (doc_id, row[0] % 1000 - 1, length, batch.batch_id, slot)
            )
    assert {n: sorted(tokens) for n, tokens in tokens_by_doc.items()} == {
        n: list(range(n * 1000 + 1, n * 1000 + length + 1))
        for n, length in lengths.items()
    }
    plan_df = plan_batches(docs.repartition(5), col("length"), SMALL_BATCH_CONFIG)
    assert_rows_equal(
        plan_df.select("doc_id", "token_start", "n_tokens", "batch_id", "slot"),
        assignments,
    )


@pytest.mark.usefixtures("many_blocks")
def test_duplicate_documents_are_assigned_to_different_batches(spark):
    # These lengths give batch sizes of 17, 8, 5 and 3. Only the third bucket ends with a full batch.
    rows = [
        (100 * length + n, length) for length in (10, 20, 34, 50) for n in range(25)
    ] * 4
    plan_df = plan_batches(
        spark.createDataFrame(rows, "doc_id bigint, length int"),
        col("length"),
        SMALL_BATCH_CONFIG,
    )
    batches = defaultdict(dict)
    for batch_id, doc_id, slot in collect_rows(
        plan_df.select("batch_id", "doc_id", "slot")
    ):
        batches[batch_id][doc_id] = slot
    distinct_doc_counts = [len(batches[batch_id]) for batch_id in range(len(batches))]
    assert distinct_doc_counts == [17] * 5 + [15] + [8] * 12 + [4] + [5] * 20 + [
        3
    ] * 33 + [1]
    assert all(
        sorted(batch.values()) == list(range(len(batch))) for batch in batches.values()
    )


def test_handles_edge_cases_and_empty_input(spark):
    chunks = plan_batches(
        with_conflicting_columns(make_texts_df(spark, EDGE_CASE_TEXTS)),
        word_count("text"),
    ).collect()
    assert sum(chunk.n_tokens for chunk in chunks) == sum(
        max(len(split_on_whitespace(text)), 1) for _, text in EDGE_CASE_TEXTS
    )
    assert sum(chunk.piece == 0 for chunk in chunks) == len(EDGE_CASE_TEXTS)
    assert len({(chunk.batch_id, chunk.slot) for chunk in chunks}) == len(chunks)
    assert plan_batches(make_texts_df(spark, []), word_count("text")).isEmpty()
