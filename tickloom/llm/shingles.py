"""Word shingle sets, with each shingle represented by a 64-bit hash."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from tickloom.llm.words import lengths_to_offsets, map_texts, split_words

# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: Column | str, width: int) -> Column:
    """Return a struct of the text's distinct `shingles` and a `digest` that is identical for equal sets.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    produces a single shingle of all its words. Null texts and texts without words produce none.
    """
    return map_texts(
        text,
        partial(_compute_shingle_sets, width=width),
        "shingles array<bigint>, digest binary",
    )


def prefix_shingles(text: Column | str, width: int, share: float) -> Column:
    """Return a struct of the full shingle set's `size` and `digest`, and its prefix, `leading`.

    The prefix contains the shingles whose hashes fall in the lowest `share` of the hash space.
    """
    schema = "size bigint, digest binary, leading array<bigint>"
    return map_texts(text, partial(_compute_prefixes, width=width, share=share), schema)


def minhash_bands(
    text: Column | str, width: int, n_bands: int, band_size: int
) -> Column:
    """Return MinHash LSH band hashes. With high probability, near-duplicates share one and unrelated texts share none."""
    return map_texts(
        text,
        partial(_compute_bands, width=width, n_bands=n_bands, band_size=band_size),
        "array<bigint>",
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> pa.Array:
    hashes, offsets = _distinct_shingles(texts, width)
    return pa.StructArray.from_arrays(
        [_to_list_array(hashes, offsets), _compute_digests(hashes, offsets)],
        ["shingles", "digest"],
    )


def _compute_prefixes(texts: pa.Array, width: int, share: float) -> pa.Array:
    hashes, offsets = _distinct_shingles(texts, width)
    in_prefix = (hashes >> np.uint64(32)) < share * 2**32
    fields = [
        np.diff(offsets),
        _compute_digests(hashes, offsets),
        _to_list_array(hashes[in_prefix], lengths_to_offsets(in_prefix)[offsets]),
    ]
    return pa.StructArray.from_arrays(fields, ["size", "digest", "leading"])


def _compute_bands(
    texts: pa.Array, width: int, n_bands: int, band_size: int
) -> pa.Array:
    hashes, offsets = _distinct_shingles(texts, width)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    bands = np.zeros((len(texts), n_bands), np.uint64)
    for permutation in range(n_bands * band_size):
        hashes = _mix_hashes(hashes)
        bands[nonempty_indices, permutation % n_bands] += np.minimum.reduceat(
            hashes, offsets[nonempty_indices]
        )
    return _to_list_array(bands.ravel(), np.arange(len(texts) + 1) * n_bands)


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[words.codes]
    words_left = words.words_left()
    hashes = word_hashes
    for shift in range(1, width):
        hashes = _mix_hashes(hashes) + np.roll(word_hashes, -shift) * (
            words_left > shift
        )
    is_shingle_start = words_left >= width
    is_shingle_start[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    hashes = hashes[is_shingle_start]
    offsets = lengths_to_offsets(is_shingle_start)[words.bounds]
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[offsets < len(hashes)]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to 64-bit hashes."""
    product = hashes * _GOLDEN_RATIO_64
    return product ^ (product >> np.uint64(29))


def _compute_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets)],
        pa.binary(),
    )


def _to_list_array(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hashes.view(np.int64))
