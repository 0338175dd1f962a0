"""Temperature-based mixing: upsample small sources and downsample large ones, subject to an epoch limit.

A source's weight is its fraction of the tokens raised to an exponent, then normalized. An exponent of 1
preserves the corpus distribution, and 0 weights all sources equally.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    log,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from tickloom.llm.corpus import unwrap_rows, word_count, wrap_rows
from tickloom.llm.prefix_sums import with_prefix_sums
from tickloom.workspace import materialize

# A single aggregation evaluates every midpoint that this many bisection steps could need.
_BISECTIONS_PER_PASS = 7
_PASSES = 3
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixingConfig:
    """Targets and limits for a data mixture.

    `target_entropy` is the entropy of the weights relative to a uniform distribution. No source is read more
    than `max_epochs` times, even if that means missing the target. `budget` is the mixture size as a multiple
    of the corpus size. Sources are shuffled in blocks of about `block_tokens` tokens.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0
    block_tokens: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must lie between 0 and 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be positive, and no larger than max_epochs")
        if self.block_tokens < 1:
            raise ValueError("block_tokens must be at least 1")


def mix_sources(
    docs: DataFrame, recipe: MixingConfig = MixingConfig(), tokens: Column | None = None
) -> DataFrame:
    """Return one row each time a document is sampled, with `n_tokens`, `epoch`, `position` and `source_weight`.

    Each source is read block by block, reshuffled every epoch, until its token budget is exhausted. Sample
    counts within a source therefore differ by at most one, and the source falls short of its budget by less
    than one document. `position` is the fraction of that budget used before the sample, from 0 to 1; sorting
    by it interleaves the sources evenly. The output is deterministic for a given input and seed.

    `tokens` defaults to the word count of `text`; null counts as 0. Documents are never truncated. A null
    `source` is treated as a separate source, and sources with no tokens are not sampled. Duplicate rows and
    null ids are treated as regular documents. Empty input produces empty output. All input columns are
    preserved, except those overwritten by the added columns.
    """
    token_count = (
        word_count("text")
        if tokens is None
        else greatest(tokens.cast("bigint"), lit(0))
    )
    # Wrap the source in an array to make the join key null-safe.
    rows = wrap_rows(docs, source=array("source"), tokens=token_count).withColumn(
        "lot", xxhash64(col("row").cast("string"), lit(recipe.seed))
    )
    doc_sizes = materialize(rows.drop("row"))
    source_weights = compute_source_weights(
        doc_sizes.groupBy("source").agg(F.sum("tokens").alias("source_tokens")), recipe
    )

    def assign_blocks(df: DataFrame) -> DataFrame:
        n_blocks = ceil(col("source_tokens") / recipe.block_tokens)
        # A single struct key stops Spark from reusing the partitioning by source, which may be skewed.
        block_key = struct("source", pmod("lot", n_blocks).alias("number"))
        return df.join(source_weights, "source").withColumn("block", block_key)

    cumulative_window = (
        Window.partitionBy("block")
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled = (
        assign_blocks(rows)
        .join(_schedule_block_visits(assign_blocks(doc_sizes), recipe.seed), "block")
        .withColumn("end_in_block", F.sum("tokens").over(cumulative_window))
        .select("*", inline("visits"))
        .withColumn("end", col("tokens_before") + col("end_in_block"))
        .filter(col("end") <= col("budget"))
    )
    return unwrap_rows(
        sampled,
        n_tokens=col("tokens"),
        epoch=col("epoch"),
        position=(col("end") - col("tokens")) / col("budget"),
        source_weight=col("weight"),
    )


def compute_source_weights(source_totals: DataFrame, recipe: MixingConfig) -> DataFrame:
    """Add `exponent`, `weight` and a token `budget` based on `source_tokens`. Sources with no tokens are dropped.

    Uses the largest exponent that reaches the target entropy, or else the smallest within the epoch limit.
    """
    source_totals = materialize(source_totals.filter(col("source_tokens") > 0))
    mix = _bisect_exponent(source_totals, recipe) or Row(
        exponent=1.0, norm=1.0, corpus_tokens=0
    )
    weight = F.pow("source_tokens", lit(mix.exponent)) / mix.norm
    budget = F.round(weight * (recipe.budget * mix.corpus_tokens)).cast("bigint")
    return source_totals.withColumns(
        {"exponent": lit(mix.exponent), "weight": weight, "budget": budget}
    )


def _bisect_exponent(source_totals: DataFrame, recipe: MixingConfig) -> Row | None:
    """Find the exponent at the target entropy or the epoch limit, whichever is reached first.

    Entropy and epoch count both rise as the exponent falls, so a single bisection covers both.
    """

    def within_epoch_limit(mix: Row) -> bool:
        return recipe.budget * mix.most_epochs <= recipe.max_epochs * (
            1 + _ROUNDING_TOLERANCE
        )

    def can_lower_exponent(mix: Row) -> bool:
        return (
            mix.entropy < recipe.target_entropy - _ROUNDING_TOLERANCE
            and within_epoch_limit(mix)
        )

    start, step = 0.0, 1.0
    for _ in range(_PASSES):
        low, high = 0, 2**_BISECTIONS_PER_PASS
        step /= high
        mixes = _evaluate_exponents(
            source_totals, [start + step * i for i in range(high + 1)]
        )
        if not mixes:
            return None
        if not can_lower_exponent(mixes[high]):
            return mixes[high]
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (
                (low, middle) if can_lower_exponent(mixes[middle]) else (middle, high)
            )
        start = mixes[low].exponent
    return mixes[low] if within_epoch_limit(mixes[low]) else mixes[high]


def _evaluate_exponents(source_totals: DataFrame, exponents: list[float]) -> list[Row]:
    """Compute, per exponent, the weights' `norm` and relative `entropy`, and the smallest source's epochs at budget 1."""
    tokens = col("source_tokens")
    exponent = col("exponent")
    raw_weight = F.pow(tokens, exponent)
    entropy = log(F.sum(raw_weight)) - F.sum(raw_weight * log(raw_weight)) / F.sum(
        raw_weight
    )
    mixes = (
        source_totals.select(tokens, explode(lit(exponents)).alias("exponent"))
        .groupBy("exponent")
        .agg(
            F.sum(raw_weight).alias("norm"),
            F.sum(tokens).alias("corpus_tokens"),
            coalesce(try_divide(entropy, log(count("*"))), lit(1.0)).alias("entropy"),
            (F.max(raw_weight / tokens) * F.sum(tokens) / F.sum(raw_weight)).alias(
                "most_epochs"
            ),
        )
    )
    return sorted(mixes.collect())


def _schedule_block_visits(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Return each sampled block's `visits`: every `epoch` it is read in, with the tokens already read from its source."""
    last_epoch = ceil(col("budget") / col("source_tokens")).cast("int") - 1
    visits = (
        doc_sizes.filter(col("budget") > 0)
        .groupBy("block", "budget", "source_tokens")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumns(
            {
                "source": col("block.source"),
                "turn": xxhash64("block", "epoch", lit(seed)),
            }
        )
    )
    return (
        with_prefix_sums(
            visits, ["epoch", "turn", "block"], ["tokens"], keys=["source"]
        )
        .filter(col("tokens_before") <= col("budget"))
        .groupBy("block")
        .agg(collect_list(struct("epoch", "tokens_before")).alias("visits"))
    )
