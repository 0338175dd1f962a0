"""Column functions for tokenizing text with a published byte-level BPE vocabulary."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column

from tickloom.llm.words import (
    lengths_to_offsets,
    build_byte_lookup,
    get_bytes_and_offsets,
    dictionary_encode_segments,
    map_texts,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for this family of byte-level BPE vocabularies; merges never cross pre-token boundaries.
# This version splits very long whitespace runs, since a single match would overflow the regex engine's stack.
_PRETOKENIZE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s{1,4096}(?!\S)|\s+"""
# UTF-8 lead bytes of all control and whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_CACHE_MAX_ENTRIES = 500_000
_CACHE_MAX_CHARS = 32


class Tokenizer:
    """BPE tokenizer loaded from a token ranks file, by default in `TOKENIZER_DIR`. Executors don't need the file."""

    def __init__(self, path: str | None = None):
        self._ranks = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_bytes()
        self._encoding: tiktoken.Encoding | None = None
        self._memo: dict[str, int] = {}
        self.end_of_text = len(self._ranks.splitlines())

    def token_ids(self, text: Column | str) -> Column:
        """Return the token ids of the full text, followed by `end_of_text`. Null is treated as empty text."""
        return map_texts(text, self._token_ids, "array<int>")

    def token_count(self, text: Column | str) -> Column:
        """Return the length of `token_ids`, computed much faster by encoding each distinct word once."""
        return map_texts(text, self._token_counts, "bigint")

    def _token_ids(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [[*self._encode(text), self.end_of_text] for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    def _token_counts(self, texts: pa.Array) -> pa.Array:
        # A space before a visible character always starts a pre-token, so it is safe to split there and sum the counts.
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_offsets] = ~build_byte_lookup(_WHITESPACE_LEAD_BYTES)[
            data[space_offsets + 1]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        codes, words = dictionary_encode_segments(data, word_offsets)
        get_cached_count = self._memo.get
        counts = np.array(
            [
                get_cached_count(word) or self._count(word)
                for word in words.to_numpy(zero_copy_only=False)
            ],
            np.int64,
        )
        return pa.array(
            np.diff(
                lengths_to_offsets(counts[codes])[
                    np.searchsorted(word_offsets, text_offsets)
                ]
            )
            + 1
        )

    def _count(self, word: str) -> int:
        count = len(self._encode(word))
        if len(self._memo) >= _CACHE_MAX_ENTRIES:
            self._memo.clear()
        if len(word) <= _CACHE_MAX_CHARS:
            self._memo[word] = count
        return count

    def _encode(self, text: str) -> list[int]:
        if self._encoding is None:
            ranks = {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, self._ranks.splitlines())
            }
            self._encoding = tiktoken.Encoding(
                "corpus",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={},
            )
        return self._encoding.encode_ordinary(text)
