"""Build training batches from raw documents: toxicity filtering, exact and near deduplication, mixing and packing.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory. Every stage except the last
returns the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.corpus import TABLE_SCHEMAS, read_corpus
from tickloom.llm.exact_dedup import drop_exact_duplicates
from tickloom.llm.incidence import SimilarityConfig
from tickloom.llm.jaccard import drop_near_duplicates
from tickloom.llm.mixing import mix_sources
from tickloom.llm.packing import plan_batches
from tickloom.llm.queries import learn_corpus_lexicon
from tickloom.llm.tokenizer import Tokenizer
from tickloom.llm.toxicity import drop_toxic
from tickloom.workspace import materialize_result

NEAR_DEDUP_CONFIG = SimilarityConfig(width=5, percent=80)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity grammar, using terms learned from labels. Keep null and empty texts."""
    return drop_toxic(
        _select_document_columns(docs), learn_corpus_lexicon(spark, sf_dir)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the lowest ID. Null text is treated as empty."""
    return drop_exact_duplicates(_select_document_columns(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate group. All texts without words are kept."""
    return drop_near_duplicates(_select_document_columns(docs), NEAR_DEDUP_CONFIG)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources, treating null as its own source. Return one row for each time a document is sampled."""
    return _select_document_columns(mix_sources(_select_document_columns(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all tokens of every row to batch slots. A null or empty text counts as one end-of-text token."""
    return plan_batches(docs, Tokenizer().token_count("text"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory.

    A stage's temporary tables and the previous stage's output are deleted as soon as its own output is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_corpus(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_result(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*TABLE_SCHEMAS["documents"])
