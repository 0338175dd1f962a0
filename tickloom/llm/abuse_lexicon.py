"""Lexicon lookup for the abuse grammar, and lexicon expansion from labelled documents.

A lexicon maps terms to strengths from 0 to 1. A term is either a lowercase word or a stem followed by `*`,
which matches any word with that prefix.
"""

import math
import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    concat,
    explode,
    lit,
    log,
    posexplode,
    when,
    zeroifnull,
)

from tickloom.llm.abuse_grammar import ABUSE
from tickloom.llm.labels import sample_labels
from tickloom.llm.shingles import minhash_bands
from tickloom.llm.words import WHITESPACE, TokenizedTexts, map_texts, split_words
from tickloom.workspace import materialize

_SEPARATORS = WHITESPACE + string.punctuation.encode()
# Expand contractions that contain a cue word, then normalize non-ASCII sentence terminators and punctuation.
_REWRITES = (
    (r"n['’]t\b", " not"),
    (r"['’]ll\b", " will"),
    ("[…。！？]", "."),
    (r"[^\x00-\x7f\pL\pM\pN]", " "),
)
_STEM_LENGTHS = (4, 5, 6, 7, 8)

_DEDUP_BANDS = 6


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, dropping punctuation."""
    texts = pc.utf8_lower(texts)
    for pattern, replacement in _REWRITES:
        texts = pc.replace_substring_regex(texts, pattern, replacement)
    return split_words(texts, _SEPARATORS)


def look_up_words(words: pa.Array, lookup_table: Mapping[str, float]) -> np.ndarray:
    """Return each word's value in `lookup_table`, defaulting to 0."""
    indices = pc.index_in(words, pa.array(list(lookup_table), words.type)).fill_null(
        len(lookup_table)
    )
    return np.array([*lookup_table.values(), 0])[indices.to_numpy()]


def get_term_strengths(words: pa.Array, lexicon: Mapping[str, float]) -> np.ndarray:
    """Return the maximum strength among the terms matching each word, or 0 if none match."""
    strengths = look_up_words(words, lexicon).astype(float)
    stems = {
        term.removesuffix("*"): strength
        for term, strength in lexicon.items()
        if term.endswith("*")
    }
    for length in set(map(len, stems)):
        strengths = np.maximum(
            strengths, look_up_words(pc.utf8_slice_codeunits(words, 0, length), stems)
        )
    return strengths


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    min_odds_ratio: float = 20,
    seed_lexicon: Mapping[str, float] = ABUSE,
) -> dict[str, float]:
    """Extend `seed_lexicon` with terms that predict label 1 in `labels` (`doc_id`, `label`).

    Terms are counted over the full text of a deterministic sample of at most `max_training_rows` labelled
    documents, with near-duplicates counted once. A term is selected if it raises the odds of label 1 by a factor
    of at least `min_odds_ratio` and is significant after correcting for multiple comparisons. Its strength is
    the smoothed fraction of its occurrences with that label. Null and conflicting labels are ignored. No terms
    are learned unless both classes are present.
    """
    texts = docs.select("doc_id", "text")
    sample = _deduplicate_labelled_docs(
        texts.join(broadcast(sample_labels(docs, labels, max_training_rows)), "doc_id")
    )
    base_rate = sample.agg(avg("label")).first()[0]
    if base_rate in (None, 0, 1):
        return dict(seed_lexicon)
    term_counts = materialize(_count_terms(texts.join(broadcast(sample), "doc_id")))
    toxic_uses = col("toxic_uses")
    clean_uses = col("clean_uses")
    toxic_rate = toxic_uses / (toxic_uses + clean_uses)
    # Log-likelihood ratio against the base rate. Under the null hypothesis, it exceeds x with probability below e^-x.
    log_likelihood_ratio = toxic_uses * log(toxic_rate / base_rate) + zeroifnull(
        clean_uses * log((1 - toxic_rate) / (1 - base_rate))
    )
    meets_odds_ratio = (
        toxic_uses * (1 - base_rate) >= min_odds_ratio * clean_uses * base_rate
    )
    significant_terms = term_counts.filter(
        meets_odds_ratio & (log_likelihood_ratio > math.log(term_counts.count() + 1))
    )
    learned_lexicon = dict(
        significant_terms.select(
            "term", toxic_uses / (toxic_uses + clean_uses + 0.5)
        ).collect()
    )
    return {
        term: max(seed_lexicon.get(term, 0), learned_lexicon.get(term, 0))
        for term in sorted({*seed_lexicon, *learned_lexicon})
    }


def _deduplicate_labelled_docs(labelled_docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `label` for documents that share no MinHash band with a lower-ID document of the same label.

    Without deduplication, every rare word in a heavily duplicated toxic text would look like an abusive term.
    """
    bands = minhash_bands("text", width=3, n_bands=_DEDUP_BANDS, band_size=3)
    return materialize(
        labelled_docs.select(
            "doc_id", "label", posexplode(bands).alias("band", "value")
        )
        .groupBy("label", "band", "value")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", "label")
        .count()
        .filter(col("count") >= _DEDUP_BANDS)
        .drop("count")
    )


def _count_terms(labelled_docs: DataFrame) -> DataFrame:
    """Count `toxic_uses` and `clean_uses` for each `term` that appears in multiple toxic documents.

    A document contributes one use per distinct word matching the term. A stem's toxic count excludes
    its most frequent toxic word, so "pathetic" alone can't get the stem "path" flagged.
    """
    label = col("label")
    word = col("word")
    toxic_uses = col("toxic_uses")
    toxic_doc_id = when(label == 1, col("doc_id"))
    stems = (
        when(F.length(word) >= length, concat(word.substr(1, length), lit("*")))
        for length in _STEM_LENGTHS
    )
    excluded_uses = when(col("term").endswith("*"), F.max(toxic_uses)).otherwise(0)
    return (
        labelled_docs.withColumn(
            "word", explode(map_texts("text", _distinct_words, "array<string>"))
        )
        .groupBy("word")
        .agg(
            F.sum(label).alias("toxic_uses"),
            F.sum(1 - label).alias("clean_uses"),
            F.min(toxic_doc_id).alias("first_id"),
            F.max(toxic_doc_id).alias("last_id"),
        )
        .withColumn("term", explode(array_compact(array(word, *stems))))
        .groupBy("term")
        .agg(
            (F.sum(toxic_uses) - excluded_uses).alias("toxic_uses"),
            F.sum("clean_uses").alias("clean_uses"),
            (F.min("first_id") < F.max("last_id")).alias("in_several"),
        )
        .filter(col("in_several") & (toxic_uses > 0))
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    tokens = split_terms(texts)
    text_word_keys = np.sort(tokens.text_of << 32 | tokens.codes)
    text_word_keys = text_word_keys[np.diff(text_word_keys, prepend=-1) != 0]
    offsets = np.searchsorted(text_word_keys >> 32, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(
        offsets, tokens.vocabulary.cast(pa.string()).take(text_word_keys & 0xFFFFFFFF)
    )
