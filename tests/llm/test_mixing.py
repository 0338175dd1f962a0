"""Test the bisection search for the mixing exponent and the weighted sampling of sources."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows
from tickloom.llm.mixing import MixingConfig, mix_sources, compute_source_weights

SOURCE_TOKEN_COUNTS = {"web": 90_000, "books": 9_000, "wiki": 1_000}


def collect_source_weights(spark, config):
    totals_df = make_df(
        spark,
        {"source": "string", "source_tokens": "bigint"},
        [*SOURCE_TOKEN_COUNTS.items(), ("silent", 0)],
    )
    return {
        row.source: row for row in compute_source_weights(totals_df, config).collect()
    }


def test_exponent_meets_target_entropy(spark):
    sources = collect_source_weights(
        spark, MixingConfig(target_entropy=0.8, max_epochs=100)
    )
    assert sources.keys() == SOURCE_TOKEN_COUNTS.keys()
    raw_weights = {
        name: tokens ** sources["web"].exponent
        for name, tokens in SOURCE_TOKEN_COUNTS.items()
    }
    assert all(
        math.isclose(
            sources[name].weight, raw_weights[name] / sum(raw_weights.values())
        )
        for name in SOURCE_TOKEN_COUNTS
    )
    assert (
        0.8
        <= -sum(row.weight * math.log(row.weight, 3) for row in sources.values())
        < 0.80001
    )


def test_max_epochs_takes_precedence_and_satisfied_target_is_noop(spark):
    assert (
        collect_source_weights(spark, MixingConfig(target_entropy=1, max_epochs=3))[
            "wiki"
        ].budget
        == 3000
    )
    assert {
        name: row.budget
        for name, row in collect_source_weights(
            spark, MixingConfig(target_entropy=0.1)
        ).items()
    } == SOURCE_TOKEN_COUNTS
    with pytest.raises(ValueError, match="budget"):
        MixingConfig(budget=5, max_epochs=4)


@pytest.mark.usefixtures("many_blocks")
def test_sampling_fills_token_budgets_evenly_and_deterministically(spark):
    rows = [
        (n, "word " * (1 + n % 19), "web" if n < 900 else "books" if n < 980 else None)
        for n in range(1000)
    ]
    config = MixingConfig(target_entropy=0.8, max_epochs=10, block_tokens=100)
    mixed_df = mix_sources(make_documents_df(spark, rows), config).drop(
        "text", "lang", "n_chars"
    )
    samples = mixed_df.collect()
    total_tokens = sum(1 + n % 19 for n in range(1000))
    for source in ("web", "books", None):
        source_samples = sorted(
            (row for row in samples if row.source == source),
            key=lambda row: row.position,
        )
        budget = round(source_samples[0].source_weight * total_tokens)
        used_tokens = 0
        for row in source_samples:
            assert math.isclose(row.position, used_tokens / budget)
            used_tokens += row.n_tokens
        assert budget - 19 < used_tokens <= budget
        counts_by_id = Counter(row.doc_id for row in source_samples)
        counts = [
            counts_by_id[doc_id]
            for doc_id, _, doc_source in rows
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)
    books = sorted(
        (row.position, row.epoch, row.doc_id)
        for row in samples
        if row.source == "books"
    )
    assert [row[2] for row in books if row[1] == 0] != [
        row[2] for row in books if row[1] == 1
    ]
    assert_rows_equal(
        mix_sources(make_documents_df(spark, rows[::-1]).coalesce(1), config).select(
            *mixed_df.columns
        ),
        samples,
    )


def test_edge_case_rows_are_sampled_normally(spark):
    rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (99, " ", "silent")])
    )
    mixed_df = mix_sources(docs, MixingConfig(budget=2))
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "source", "weight"),
        [(*row, "mine") for row in rows] * 2,
    )


def test_empty_input_or_null_token_counts_yield_no_samples(spark):
    assert not collect_rows(mix_sources(make_documents_df(spark, [])))
    assert not collect_rows(
        mix_sources(make_documents_df(spark, [(1, "text", "web")]), tokens=lit(None))
    )
