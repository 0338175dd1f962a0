"""Exact full-text statistics shared by the quality rules and the quality classifier."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.llm.words import (
    TokenizedTexts,
    build_byte_lookup,
    dictionary_encode_segments,
    map_texts,
    split_words,
)

MEASUREMENTS = {
    "n_words": "runs of characters other than ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_exclamations": "exclamation and question marks",
    "n_pauses": "full stops, commas, colons and semicolons",
    "n_lines": "lines that hold a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_ended_lines": "such lines that end like a sentence",
    "n_short_words": "words of up to three bytes",
    "n_long_words": "words of over twenty bytes",
    "n_function_words": "articles, conjunctions and the like",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_doubled_words": "words that equal the word before",
    "n_repeat_pair_words": "words in two-word windows that occur twice or more",
    "n_repeat_words": "words in eight-word windows that occur twice or more",
}

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_pauses": ".,:;",
}
_SENTENCE_ENDS = b'.!?"'

# The most frequent function words of English, German, French and Spanish.
_FUNCTION_WORDS = """
    the be to of and that have with a in is it for was
    der die das und den von zu mit ist nicht ein eine
    le la les de des du et un une est que pour
    el los las y en por con para una no
""".split()


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and the `MEASUREMENTS` of its full `text`. All counts are 0 for a null text."""
    schema = ", ".join(f"{name} bigint" for name in MEASUREMENTS)
    return docs.select(
        "doc_id", map_texts("text", _measure_texts, schema).alias("counts")
    ).select("doc_id", "counts.*")


def _measure_texts(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    counts = {
        **_character_counts(words),
        **_line_counts(words),
        **_word_counts(words),
        **_repeat_counts(words),
    }
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in MEASUREMENTS], list(MEASUREMENTS)
    )


def _character_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    def count_per_text(byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), words.byte_bounds))

    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(chars.encode())] = class_id
    class_ids = byte_to_class.take(words.data)
    # UTF-8 continuation bytes start with the bits 10.
    n_continuation_bytes = count_per_text((words.data & 0xC0) == 0x80)
    return {
        "word_chars": np.bincount(words.text_of, words.lengths, words.n_texts)
        - n_continuation_bytes,
        **{
            name: count_per_text(class_ids == class_id)
            for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
        },
    }


def _line_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    line_bounds = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    word_bounds = np.searchsorted(words.starts, line_bounds)
    has_words = np.diff(word_bounds) > 0
    last_words = word_bounds[1:][has_words] - 1
    text_idx = words.text_of[last_words]
    codes, _ = dictionary_encode_segments(words.data, line_bounds)
    _, first_seen = np.unique(
        _pair_codes(text_idx, codes[has_words]), return_index=True
    )
    ends_sentence = build_byte_lookup(_SENTENCE_ENDS)[
        words.data[words.starts[last_words] + words.lengths[last_words] - 1]
    ]
    n_lines = np.bincount(text_idx, minlength=words.n_texts)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - np.bincount(text_idx[first_seen], minlength=words.n_texts),
        "n_ended_lines": np.bincount(text_idx[ends_sentence], minlength=words.n_texts),
    }


def _word_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    is_function_word = pc.is_in(
        pc.ascii_lower(words.vocabulary), pa.array(_FUNCTION_WORDS, pa.large_string())
    )
    return {
        "n_words": np.diff(words.bounds),
        "n_short_words": words.count(words.lengths <= 3),
        "n_long_words": words.count(words.lengths > 20),
        "n_function_words": words.count(
            is_function_word.to_numpy(zero_copy_only=False)[words.codes]
        ),
    }


def _repeat_counts(words: TokenizedTexts) -> dict[str, np.ndarray]:
    codes = _encode_words_per_text(words)
    is_repeated = _find_repeated_ngrams(codes, words.words_left())

    def count_words_in_repeated_ngrams(width: int) -> np.ndarray:
        starts = np.flatnonzero(is_repeated[width])
        covered = np.zeros(len(codes), bool)
        for offset in range(width):
            covered[starts + offset] = True
        return words.count(covered)

    occurrences = np.bincount(codes, minlength=len(codes))
    has_words = np.diff(words.bounds) > 0
    n_top_word = np.zeros(words.n_texts, np.int64)
    n_top_word[has_words] = np.maximum.reduceat(
        occurrences, words.bounds[:-1][has_words]
    )
    return {
        "n_distinct_words": words.count(occurrences > 0),
        "n_top_word": n_top_word,
        "n_doubled_words": words.count(np.diff(codes, prepend=-1) == 0),
        "n_repeat_pair_words": count_words_in_repeated_ngrams(2),
        "n_repeat_words": count_words_in_repeated_ngrams(8),
    }


def _encode_words_per_text(words: TokenizedTexts) -> np.ndarray:
    """Assign a unique code to each distinct (text, word) pair: the index of one of its occurrences."""
    codes = np.arange(len(words.codes))
    vocab_to_position = np.empty(len(words.vocabulary), np.int64)
    for start, end in pairwise(words.bounds.tolist()):
        vocab_ids = words.codes[start:end]
        vocab_to_position[vocab_ids] = codes[start:end]
        codes[start:end] = vocab_to_position[vocab_ids]
    return codes


def _find_repeated_ngrams(
    codes: np.ndarray, words_left: np.ndarray
) -> dict[int, np.ndarray]:
    """For n = 1, 2, 4 and 8, return a mask of the words that start an n-gram repeated within its text.

    An n-gram's code is derived from the codes of its two halves. It can only repeat if both halves do, so
    all other n-grams are left unencoded.
    """
    is_repeated = {1: np.bincount(codes)[codes] > 1}
    for half_width in (1, 2, 4):
        starts = np.flatnonzero(
            is_repeated[half_width]
            & np.roll(is_repeated[half_width], -half_width)
            & (words_left >= 2 * half_width)
        )
        ngram_codes = _pair_codes(codes[starts], codes[starts + half_width])
        codes, is_repeated[2 * half_width] = np.zeros_like(codes), np.zeros(
            len(codes), bool
        )
        codes[starts] = ngram_codes
        is_repeated[2 * half_width][starts] = np.bincount(ngram_codes)[ngram_codes] > 1
    return is_repeated


def _pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode the element-wise pairs of two arrays of 31-bit codes, starting from 0."""
    return (
        pa.array(first << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
