"""Vectorized text processing on Arrow batches, using flat arrays instead of a Python object per word."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tickloom.llm.corpus import empty_if_null

WHITESPACE = b" \t\n\x0b\x0c\r"

# Intermediate arrays are tens of times larger than the input text, so batches are processed in slices of this size.
_SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, with words indexed consecutively across all texts."""

    data: np.ndarray  # UTF-8 bytes of all texts, each followed by a line feed
    byte_bounds: (
        np.ndarray
    )  # byte offsets: text i spans byte_bounds[i] to byte_bounds[i + 1]
    bounds: np.ndarray  # word offsets: text i spans bounds[i] to bounds[i + 1]
    text_of: np.ndarray  # text index of each word
    starts: np.ndarray  # byte offset of each word
    lengths: np.ndarray  # byte length of each word
    codes: np.ndarray  # vocabulary index of each word
    vocabulary: pa.Array

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def words_left(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return self.bounds[1:][self.text_of] - np.arange(len(self.codes))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))


def map_texts(
    text: Column | str, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `batch_fn` to slices of whole texts in an Arrow UDF of type `return_type`. Nulls count as empty strings."""

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(texts[batch_slice]) for batch_slice in _iter_slices(texts)]
        )

    # Arrow's string functions reject invalid UTF-8, which Spark allows.
    return process_batch(make_valid_utf8(empty_if_null(text)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def build_byte_lookup(members: bytes) -> np.ndarray:
    """Build a boolean lookup table marking which of the 256 byte values are in `members`."""
    return np.isin(np.arange(256), list(members))


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets_buffer, data = (large_strings := texts.cast(pa.large_string())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        large_strings.offset : large_strings.offset + len(large_strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def dictionary_encode_segments(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Split `data` at `offsets` and return each segment's dictionary index, and the dictionary of distinct segments."""
    segments = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    encoded = segments.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Split texts into words on `separators`, which must be ASCII characters and include the line feed."""
    terminated = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
    )
    data, byte_offsets = get_bytes_and_offsets(terminated)
    is_word_byte = (~build_byte_lookup(separators)).take(data)
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = np.ascontiguousarray(boundaries[::2])
    lengths = boundaries[1::2] - boundaries[::2]
    word_offsets = np.searchsorted(starts, byte_offsets)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(word_offsets))
    return TokenizedTexts(
        data,
        byte_offsets,
        word_offsets,
        text_indices,
        starts,
        lengths,
        *dictionary_encode_segments(data[is_word_byte], lengths_to_offsets(lengths)),
    )


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of whole texts. A slice may exceed `_SLICE_BYTES` by less than its last text's size."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    split_indices = (np.flatnonzero(np.diff(starts // _SLICE_BYTES)) + 1).tolist()
    return map(slice, [0, *split_indices], [*split_indices, len(texts)])
