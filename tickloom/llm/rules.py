"""Rule-based quality filtering, with each document's failures stored as a bitmask.

Texts are scanned once to write the rule results. Applying a different policy or measuring a rule's impact
then needs only bitwise operations on one integer per document.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tickloom.functions.aggregates import sum_where
from tickloom.llm.measurements import measure_documents
from tickloom.workspace import new_scratch_path

# Maps each rule to its SQL failure condition. A rule's bit index is its position in this dict,
# so new rules must be appended to stay compatible with stored results.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "many_exclamations": "100 * n_exclamations > 50 * n_words",
    "many_digits": "100 * n_digits > 40 * word_chars",
    "stuttering": "100 * n_doubled_words > 30 * n_words",
    "one_word_dominates": "100 * n_top_word > 40 * n_words",
    "few_function_words": "n_function_words < 2",
    "unfinished_lines": "100 * n_ended_lines < 20 * n_lines",
}

BASE_RULES = ("too_few_words", "repeated_passages")


def mask_of(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rules. Raises `ValueError` for an unknown rule."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


def fails_any(rules: Iterable[str]) -> Column:
    """Return a boolean column that is true where `failed_bits` includes any of the given rules."""
    return col("failed_bits").bitwiseAND(mask_of(rules)) != 0


class FilterPolicy(NamedTuple):
    """A document is kept if it fails no `fatal` rule, and at most `tolerated` of the `minor` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        minor_failures = bit_count(failed_bits.bitwiseAND(mask_of(self.minor)))
        return (failed_bits.bitwiseAND(mask_of(self.fatal)) == 0) & (
            minor_failures <= self.tolerated
        )


BASE_POLICY = FilterPolicy(1, BASE_RULES)
CURRENT_POLICY = FilterPolicy(
    2,
    fatal=(
        *BASE_RULES,
        "many_symbols",
        "shouting",
        "many_exclamations",
        "stuttering",
        "duplicate_lines",
    ),
    minor=(
        "odd_word_length",
        "many_digits",
        "one_word_dominates",
        "few_function_words",
        "unfinished_lines",
    ),
    tolerated=1,
)


def write_rule_results(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Evaluate every rule once, write `doc_id`, the text statistics and `failed_bits`, and return the stored rows.

    `path` must not exist and defaults to a new path in the shared scratch directory. Each input row produces one
    output row, including duplicates and null ids. Null and empty texts have no words, so they fail `too_few_words`.
    Texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    rule_bits = (
        when(expr(condition), 1 << bit).otherwise(0)
        for bit, condition in enumerate(RULES.values())
    )
    rule_results = measure_documents(docs).withColumn(
        "failed_bits", sum(rule_bits, lit(0).cast("bigint"))
    )
    path = path or new_scratch_path(docs.sparkSession, "ledger")
    rule_results.write.parquet(path)
    return docs.sparkSession.read.schema(rule_results.schema).parquet(path)


def apply_policy(
    rule_results: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag and `policy_version` to each row, overwriting any existing values."""
    return rule_results.withColumns(
        {
            "kept": policy.keeps(col("failed_bits")),
            "policy_version": lit(policy.version),
        }
    )


def ablate_rules(
    rule_results: DataFrame, policy: FilterPolicy = CURRENT_POLICY
) -> DataFrame:
    """Report each rule's impact on the corpus under a policy. Empty input returns no rows.

    `failed_docs` fail the rule, `freed_docs` and `freed_words` would be recovered by removing it, and `lost_docs`
    would be dropped by making it fatal. `implied_bits` is the bitmask of rules failed by all of its `failed_docs`.
    """
    counts_by_bitmask = rule_results.groupBy("failed_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(
            struct(lit(rule).alias("rule"), lit(mask_of([rule])).alias("mask"))
            for rule in RULES
        )
    )
    failed_bits = col("failed_bits")
    mask = col("mask").cast("bigint")
    fails_rule = failed_bits.bitwiseAND(mask) != 0
    is_kept = policy.keeps(failed_bits)
    is_recovered = ~is_kept & policy.keeps(failed_bits.bitwiseAND(bitwise_not(mask)))
    return (
        counts_by_bitmask.select("*", inline(rules))
        .groupBy("rule")
        .agg(
            sum_where(fails_rule, "docs").alias("failed_docs"),
            sum_where(is_recovered, "docs").alias("freed_docs"),
            sum_where(is_recovered, "words").alias("freed_words"),
            sum_where(is_kept & fails_rule, "docs").alias("lost_docs"),
            bit_and(when(fails_rule, failed_bits)).alias("implied_bits"),
        )
    )


def compare_policies(
    rule_results: DataFrame, old: FilterPolicy, new: FilterPolicy
) -> DataFrame:
    """Count documents and words by outcome under two policies. `seen_bits` is the union of each group's failed rules."""
    failed_bits = col("failed_bits")
    return rule_results.groupBy(
        old.keeps(failed_bits).alias("kept_before"),
        new.keeps(failed_bits).alias("kept_after"),
    ).agg(
        count("*").alias("docs"),
        F.sum("n_words").alias("words"),
        bit_or(failed_bits).alias("seen_bits"),
    )
