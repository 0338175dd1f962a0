"""Queries that run the corpus operators with production settings on the tables in a data directory.

The `sql` directory has DuckDB reference implementations of some queries. The tests compare the results.
"""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from tickloom.llm import toxicity
from tickloom.llm.abuse_lexicon import learn_lexicon
from tickloom.llm.corpus import empty_if_null, read_corpus, word_count
from tickloom.llm.exact_dedup import mark_exact_copies
from tickloom.llm.incidence import SimilarityConfig
from tickloom.llm.jaccard import group_near_duplicates
from tickloom.llm.labels import HeldOutFold
from tickloom.llm.measurements import measure_documents
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import plan_batches
from tickloom.llm.quality import score_quality, train_quality_model
from tickloom.llm.rules import BASE_RULES, apply_policy, fails_any, write_rule_results
from tickloom.llm.sharding import assign_shards, stored_size
from tickloom.llm.tokenizer import Tokenizer
from tickloom.llm.warc_archive import (
    archive_pages,
    read_responses,
    read_revisits,
    resolve_revisits,
    sha1_base32,
)
from tickloom.workspace import materialize, new_scratch_path

SQL_FOLDER = Path(__file__).parent / "sql"

QUALITY_FOLD = HeldOutFold(modulus=5, remainder=0)
QUALITY_THRESHOLD = 0.3
TOXICITY_FOLD = HeldOutFold(modulus=3, remainder=1)
N_SHARDS = 8
NEAR_DUPLICATE_CONFIG = SimilarityConfig(width=3, percent=90)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using boosted trees, with one fifth of the labels held out from training."""
    doc_stats = materialize(
        measure_documents(read_corpus(spark, data_dir, "documents"))
    )
    labels = QUALITY_FOLD.training_labels(
        read_corpus(spark, data_dir, "labels"), "quality"
    )
    scores = score_quality(doc_stats, train_quality_model(doc_stats, labels))
    return _with_predictions(scores, QUALITY_FOLD, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a learned lexicon, with one third of the labels held out from training."""
    scores = toxicity.score_toxicity(
        read_corpus(spark, data_dir, "documents"), learn_corpus_lexicon(spark, data_dir)
    )
    return _with_predictions(scores, TOXICITY_FOLD, toxicity.THRESHOLD)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents in id order to eight shards of nearly equal byte size, with a checksum of each text.

    `law` names the balancing metric. `grown_shard` is null because adding a shard would move every boundary.
    """
    manifest = read_corpus(spark, data_dir, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(empty_if_null("text").cast("binary")).alias("text_crc32"),
    )
    return assign_shards(
        materialize(manifest), N_SHARDS, col("size"), ["doc_id", "text_crc32"]
    ).select(
        *manifest.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mix with roughly balanced sources and at most four epochs per source."""
    docs = read_corpus(spark, data_dir, "documents")
    doc_lengths = materialize(
        docs.select("doc_id", "source", word_count("text").alias("n_tokens"))
    )
    return mix_sources(doc_lengths, tokens=col("n_tokens"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics, whether the current policy keeps it, and its failed rules."""
    return apply_policy(
        write_rule_results(read_corpus(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        fails_any(BASE_RULES).alias("base_failed"),
        "kept",
        "failed_bits",
        "policy_version",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace differences."""
    return mark_exact_copies(read_corpus(spark, data_dir, "documents"))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each page's record with its payload size and digest."""
    archive_dir = new_scratch_path(spark, "warc")
    archive_pages(
        read_corpus(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    responses = read_responses(spark, archive_dir).withColumns(
        {
            "payload_bytes": length("payload").cast("bigint"),
            "payload_digest": sha1_base32("payload"),
        }
    )
    records = resolve_revisits(
        materialize(responses.drop("payload")), read_revisits(spark, archive_dir)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share at least 90% of their 3-word shingles."""
    return group_near_duplicates(
        read_corpus(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a batch and slot to each sequence of up to 2,048 tokens, using 16 length buckets that minimize padding."""
    return plan_batches(
        read_corpus(spark, data_dir, "documents"), Tokenizer().token_count("text")
    )


def learn_corpus_lexicon(spark: SparkSession, data_dir: str) -> dict[str, float]:
    """Return the abuse lexicon extended with terms learned from the labels outside the held-out fold."""
    labels = TOXICITY_FOLD.training_labels(
        read_corpus(spark, data_dir, "labels"), "toxic"
    )
    return learn_lexicon(read_corpus(spark, data_dir, "documents"), labels)


def _with_predictions(
    scores: DataFrame, fold: HeldOutFold, threshold: float
) -> DataFrame:
    extra_cols = [name for name in scores.columns if name not in ("doc_id", "score")]
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        fold.holds().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
