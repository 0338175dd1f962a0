"""Test text metrics against a pure Python reference, plus filter policies and rule ablations."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, make_df
from tickloom.llm import measurements
from tickloom.llm.measurements import measure_documents
from tickloom.llm.rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    FilterPolicy,
    ablate_rules,
    apply_policy,
    compare_policies,
    mask_of,
    write_rule_results,
)

# Synthetic texts mapped to the rules they fail.
SAMPLES = {
    generate_text(96, seed=1): (),
    "the of it.": ("too_few_words",),
    generate_text(96, seed=2).upper(): ("shouting",),
    generate_text(96, seed=3)
    .replace(" ", " | ")
    .upper(): ("many_symbols", "shouting", "one_word_dominates"),
    " ".join([generate_text(24, seed=4)] * 3): ("repeated_passages",),
    generate_text(95, seed=5): ("unfinished_lines",),
    " ".join(f"word{'s' * (n % 7)}{'t' * (n // 7)}" for n in range(40)): (
        "few_function_words",
        "unfinished_lines",
    ),
}


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]

    def count_words_in_repeated_ngrams(width):
        ngrams = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        counts = Counter(ngrams)
        return len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(width)
            }
        )

    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_ended_lines": sum(
            split_on_whitespace(line)[-1][-1] in '.!?"' for line in lines
        ),
        "n_distinct_words": len(set(words)),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_doubled_words": sum(
            word == next_word for word, next_word in zip(words, words[1:], strict=False)
        ),
        "n_repeat_pair_words": count_words_in_repeated_ngrams(2),
        "n_repeat_words": count_words_in_repeated_ngrams(8),
    }


@pytest.fixture(scope="module")
def ledger(spark):
    return write_rule_results(make_texts_df(spark, enumerate(SAMPLES)))


def test_metrics_match_reference_counts(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "a ", "a\n", "é. ", "<b>", "\n", "\t"]
    rows = EDGE_CASE_TEXTS + [
        (100 + n, "".join(rng.choices(parts, k=rng.randrange(60)))) for n in range(400)
    ]
    metrics_df = measure_documents(
        with_conflicting_columns(make_texts_df(spark, rows))
    ).select("doc_id", *reference_counts(""))
    assert_rows_equal(
        metrics_df,
        [(doc_id, *reference_counts(text).values()) for doc_id, text in rows],
    )


def test_repeated_ngrams_include_overlaps_and_are_counted_per_document(spark):
    rows = [
        (1, "a " * 8),
        (2, "a " * 9),
        (3, "a " * 8),
        (4, "1 2 3 4 5 6 7 8 x 1 2 3 4 5 6 7 8 y"),
    ]
    metrics_df = measure_documents(make_texts_df(spark, rows).coalesce(1)).select(
        "doc_id", "n_repeat_words"
    )
    assert_rows_equal(metrics_df, [(1, 0), (2, 9), (3, 0), (4, 16)])


def test_encodes_only_ngrams_with_repeated_halves(monkeypatch):
    text = " ".join(f"word{n}" for n in [*range(5000), *range(10)])
    encoded_counts = []
    original_pair_codes = measurements._pair_codes

    def spy_pair_codes(first, second):
        encoded_counts.append(len(first))
        return original_pair_codes(first, second)

    monkeypatch.setattr(measurements, "_pair_codes", spy_pair_codes)
    assert measurements._measure_texts(pa.array([text])).field(
        "n_repeat_words"
    ).to_pylist() == [20]
    assert sum(encoded_counts) < 100


@pytest.mark.parametrize(
    "batch",
    [
        [None],
        ["", " \n"],
        ["a"],
        [None, "a a a", "", "a a a", "a b", "a b a", "b", None],
        ["a b " * 4] * 3,
    ],
)
def test_adjacent_empty_or_duplicate_rows_do_not_affect_counts(spark, batch):
    docs = make_df(spark, TEXT_SCHEMA, [(None, text) for text in batch]).coalesce(1)
    assert_rows_equal(
        measure_documents(docs).select(*reference_counts("")),
        [reference_counts(text).values() for text in batch],
    )


def test_bitmask_records_each_failed_rule(ledger):
    assert_rows_equal(
        ledger.select("doc_id", "failed_bits"),
        enumerate(map(mask_of, SAMPLES.values())),
    )


def test_policies_filter_same_rule_results_differently(ledger):
    def collect_kept_ids(df):
        return {row.doc_id for row in df.filter("kept").collect()}

    assert collect_kept_ids(apply_policy(ledger)) == {0, 5}
    assert collect_kept_ids(apply_policy(apply_policy(ledger), BASE_POLICY)) == {
        0,
        2,
        3,
        5,
        6,
    }
    assert collect_kept_ids(apply_policy(ledger, FilterPolicy(3, tuple(RULES)))) == {0}
    changes_df = compare_policies(ledger, BASE_POLICY, CURRENT_POLICY).select(
        "kept_before", "kept_after", "docs"
    )
    assert_rows_equal(
        changes_df, [(True, True, 2), (True, False, 3), (False, False, 2)]
    )


def test_ablation_reports_marginal_effect_of_each_rule(ledger):
    effects = {row.rule: tuple(row)[1:] for row in ablate_rules(ledger).collect()}
    assert effects.keys() == RULES.keys()
    assert effects["shouting"] == (2, 1, 96, 0, mask_of(["shouting"]))
    assert effects["many_symbols"] == (
        1,
        0,
        0,
        0,
        mask_of(["many_symbols", "shouting", "one_word_dominates"]),
    )
    assert effects["unfinished_lines"] == (2, 1, 40, 1, mask_of(["unfinished_lines"]))
    assert effects["stuttering"] == (0, 0, 0, 0, None)


def test_handles_null_text_and_empty_input(spark):
    assert_rows_equal(
        apply_policy(write_rule_results(make_texts_df(spark, [(None, None)]))).select(
            "doc_id", "kept"
        ),
        [(None, False)],
    )
    empty_df = write_rule_results(make_texts_df(spark, []))
    assert apply_policy(empty_df).isEmpty() and ablate_rules(empty_df).isEmpty()
