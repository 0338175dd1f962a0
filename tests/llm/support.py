"""Small synthetic corpora for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df
from tickloom.llm.corpus import TABLE_SCHEMAS

TEXT_SCHEMA = {"doc_id": "bigint", "text": "string"}

# Output and intermediate column names used by the operators, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    row key key_0 place bytes rows tokens lot block _block size shard Slot epoch position weight budget score label
    kept counts content keep_id text_hash digest shingles hub time pattern entry action bucket n_tokens a.b
""".split()


def generate_text(n_words: int, seed: int, vocab_size: int = 5000) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        rng.choice(
            ["the", "of", f"w{rng.randrange(vocab_size)}x", *[_random_word(rng)] * 3]
        )
        for _ in range(n_words)
    )
    return " ".join(
        f"{word}." if i % 12 == 0 else word for i, word in enumerate(words, 1)
    )


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def make_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) tuples."""
    return make_df(spark, TEXT_SCHEMA, rows).repartition(3)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the full `documents` schema from (doc_id, text, source) tuples."""
    full_rows = [
        (doc_id, text, "en", source, text and len(text) or 0)
        for doc_id, text, source in rows
    ]
    return make_df(spark, TABLE_SCHEMAS["documents"], full_rows).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def _random_word(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            ["ka", "lo", "mi", "ren", "su", "tä", "vo", "zi"], k=rng.randint(1, 4)
        )
    )


# Covers null, empty, blank, non-ASCII and very long texts, null and duplicate IDs, and duplicate rows.
EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "One\ttwo"),
    (6, " one  two "),
    (7, "née naïve 東京 😀 É\x1c\x85\0 #$%\n\nsame line\nsame line\r\nsame line"),
    (8, generate_text(400_000, seed=8)),
    (9, generate_text(60, seed=9)),
    (9, generate_text(60, seed=9)),
    (10, generate_text(60, seed=10)),
    (10, generate_text(60, seed=11)),
    (None, generate_text(60, seed=9)),
    (None, generate_text(60, seed=12)),
    (None, None),
    (-3, "one two"),
]
