"""Toxicity scoring based on clauses matched by the abuse grammar."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import inline

from tickloom.llm.abuse_grammar import (
    ABUSE,
    CUE_WORDS,
    MATCH_SYMBOLS,
    Symbol,
    build_grammar,
)
from tickloom.llm.abuse_lexicon import look_up_words, split_terms, get_term_strengths
from tickloom.llm.transducers import Transducer
from tickloom.llm.words import TokenizedTexts, build_byte_lookup, map_texts

THRESHOLD = 0.7

_CLAUSE_DELIMITERS = b".!?;\n"
_CUE_SYMBOLS = {
    word: int(symbol) for symbol, words in CUE_WORDS.items() for word in words.split()
}
# Text length, in words, at which a clause is boosted by half the weight of the other clauses.
_DILUTION_WORDS = 100
# Regardless of text length, the boost is at least this fraction of the other clauses' weight within this many words.
_NEARBY_SHARE, _NEARBY_WORDS = 0.15, 150


class _MatchedClauses(NamedTuple):
    """Matched clauses in text order: text index, first matched word index, byte range, most severe pattern and weight."""

    text_of: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    patterns: np.ndarray
    weights: np.ndarray


def score_toxicity(docs: DataFrame, lexicon: Mapping[str, float] = ABUSE) -> DataFrame:
    """Return each row's `doc_id`, `score` (0 to 1) and `n_clauses`, the number of matched clauses.

    The score comes from the most toxic clause, boosted by surrounding matches, so benign text cannot mask
    an abusive passage. A single targeted insult or threat exceeds `THRESHOLD`, as does repeated name-calling;
    an isolated abusive word or a negated or reported insult does not. Null and empty texts score 0.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _toxicity_column(lexicon).alias("toxicity")).select(
        "doc_id", "toxicity.*"
    )


def drop_toxic(
    docs: DataFrame, lexicon: Mapping[str, float] = ABUSE, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, unchanged."""
    return docs.filter(_toxicity_column(lexicon)["score"] < threshold)


def extract_toxic_clauses(
    docs: DataFrame, lexicon: Mapping[str, float] = ABUSE
) -> DataFrame:
    """Return one row per matched clause: `doc_id`, the lowercased `clause`, its most severe `pattern` and its `weight`."""
    extract_fn = partial(_extract_clauses, grammar=build_grammar(), lexicon=lexicon)
    clauses = map_texts(
        "text",
        extract_fn,
        "array<struct<clause string, pattern string, weight double>>",
    )
    return docs.select("doc_id", inline(clauses))


def _toxicity_column(lexicon: Mapping[str, float]) -> Column:
    score_fn = partial(_score_texts, grammar=build_grammar(), lexicon=lexicon)
    return map_texts("text", score_fn, "score double, n_clauses bigint")


def _score_texts(
    texts: pa.Array, grammar: Transducer, lexicon: Mapping[str, float]
) -> pa.Array:
    words = split_terms(texts)
    clauses = _match_clauses(words, grammar, lexicon)
    text_start = words.bounds[clauses.text_of]
    text_end = words.bounds[clauses.text_of + 1]
    cumulative_weights = np.concatenate([[0], np.cumsum(clauses.weights)])

    def sum_other_weights(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        weight_before_start, weight_before_end = cumulative_weights[
            np.searchsorted(clauses.places, [start, end])
        ]
        return weight_before_end - weight_before_start - clauses.weights

    text_boost = sum_other_weights(text_start, text_end) / (
        1 + (text_end - text_start) / _DILUTION_WORDS
    )
    nearby_weight = sum_other_weights(
        np.maximum(clauses.places - _NEARBY_WORDS, text_start),
        np.minimum(clauses.places + _NEARBY_WORDS, text_end),
    )
    raw_scores = np.zeros(len(texts))
    np.maximum.at(
        raw_scores,
        clauses.text_of,
        (clauses.weights + np.maximum(text_boost, _NEARBY_SHARE * nearby_weight)).round(
            9
        ),
    )
    n_clauses = np.bincount(clauses.text_of, minlength=len(texts))
    return pa.StructArray.from_arrays(
        [1 - np.exp(-raw_scores), n_clauses], ["score", "n_clauses"]
    )


def _extract_clauses(
    texts: pa.Array, grammar: Transducer, lexicon: Mapping[str, float]
) -> pa.Array:
    words = split_terms(texts)
    clauses_by_text = [[] for _ in range(len(texts))]
    for text_index, _, start, end, pattern, weight in zip(
        *_match_clauses(words, grammar, lexicon), strict=True
    ):
        clauses_by_text[text_index].append(
            (
                words.data[start:end].tobytes().decode().strip(),
                Symbol(pattern).name.lower(),
                weight,
            )
        )
    fields = {"clause": pa.string(), "pattern": pa.string(), "weight": pa.float64()}
    return pa.array(clauses_by_text, pa.list_(pa.struct(fields)))


def _match_clauses(
    words: TokenizedTexts, grammar: Transducer, lexicon: Mapping[str, float]
) -> _MatchedClauses:
    strengths = get_term_strengths(words.vocabulary, lexicon)
    symbols = np.where(
        strengths > 0, int(Symbol.ABUSE), look_up_words(words.vocabulary, _CUE_SYMBOLS)
    )[words.codes]
    clause_offsets = np.concatenate(
        [
            [0],
            np.flatnonzero(build_byte_lookup(_CLAUSE_DELIMITERS).take(words.data)) + 1,
        ]
    )
    n_clauses = len(clause_offsets) - 1
    word_to_clause = np.repeat(
        np.arange(n_clauses), np.diff(np.searchsorted(words.starts, clause_offsets))
    )

    # Every pattern requires an abusive term or a harm verb, so run the grammar only on clauses that contain one.
    is_candidate = np.zeros(n_clauses, bool)
    is_candidate[
        word_to_clause[(symbols == Symbol.ABUSE) | (symbols == Symbol.HARM)]
    ] = True
    candidate_words = np.flatnonzero(is_candidate[word_to_clause])
    input_positions = np.arange(len(candidate_words)) + np.cumsum(
        np.diff(word_to_clause[candidate_words], prepend=-1) != 0
    )
    input_symbols = np.full(
        len(candidate_words) + is_candidate.sum(), int(Symbol.CLAUSE_END)
    )
    input_symbols[input_positions] = symbols[candidate_words]
    outputs, weights = (
        arc_values[input_positions] for arc_values in grammar.run(input_symbols)
    )

    is_match = np.isin(outputs, MATCH_SYMBOLS)
    matched_words = candidate_words[is_match]
    weights = (
        weights[is_match]
        * np.where(strengths > 0, strengths, 1)[words.codes[matched_words]]
    )
    clause_ids, first_match_indices = np.unique(
        word_to_clause[matched_words], return_index=True
    )
    return _MatchedClauses(
        words.text_of[matched_words[first_match_indices]],
        matched_words[first_match_indices],
        clause_offsets[clause_ids],
        clause_offsets[clause_ids + 1],
        np.maximum.reduceat(outputs[is_match], first_match_indices),
        np.add.reduceat(weights, first_match_indices),
    )
