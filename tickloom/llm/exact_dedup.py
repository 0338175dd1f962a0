"""Exact deduplication with Patricia tries.

Each scan task first pre-aggregates its duplicates in a trie, so a text that makes up a third of the corpus
is shuffled once per trie instead of once per row. Texts are then hashed by length and content into buckets
(`owner`), where a trie compares them in full. A task processes its buckets sequentially, so its memory use
is independent of partition size. An oversized bucket spills whole subtrees to the shared directory, and
another pass repartitions them into new buckets.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    pmod,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.batches import rows_to_batches, batches_to_rows
from tickloom.llm.corpus import deduplicate_by_key, empty_if_null
from tickloom.llm.trie import Entry, DedupTrie
from tickloom.workspace import materialize

MAX_TRIE_BYTES = 64 << 20
# About 6 MB per bucket for a 100 TB corpus.
N_OWNERS = 1 << 24

_ENTRY_SCHEMA = pa.schema(
    {"content": pa.binary(), "keep_id": pa.int64(), "group_size": pa.int64()}
)
# Finalized rows have a digest and null content. Spilled rows have content and a null digest.
_RESULT_SCHEMA = _ENTRY_SCHEMA.append(pa.field("text_sha256", pa.string()))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space and return UTF-8 bytes. Null is treated as empty."""
    return regexp_replace(empty_if_null(text), r"[ \t-\r]{2,}|[\t-\r]", " ").cast(
        "binary"
    )


def mark_exact_copies(
    docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES, n_owners: int = N_OWNERS
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Rows are grouped by their full text after `normalize_whitespace`, and the smallest id in each group is
    kept. Null and empty texts form one group. Duplicate rows are each counted and returned, with the same
    `kept` flag. A null id is kept only if its group has no non-null id. Other columns are ignored, and empty
    input produces empty output.
    """
    hashed_docs = docs.select(
        "doc_id", sha2(normalize_whitespace("text"), 256).alias("text_sha256")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return hashed_docs.join(
        find_duplicate_groups(docs, trie_bytes, n_owners), "text_sha256"
    ).select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES, n_owners: int = N_OWNERS
) -> DataFrame:
    """Return exactly one unchanged row per `mark_exact_copies` group, even if the kept row is duplicated."""
    dedup_key = struct(
        col("doc_id").alias("keep_id"),
        sha2(normalize_whitespace("text"), 256).alias("text_sha256"),
    )
    keys_to_keep = find_duplicate_groups(docs, trie_bytes, n_owners).select(
        struct("keep_id", "text_sha256")
    )
    return deduplicate_by_key(docs, dedup_key, keys_to_keep)


def find_duplicate_groups(
    docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES, n_owners: int = N_OWNERS
) -> DataFrame:
    """Return `keep_id`, `group_size` and `text_sha256` per distinct text. Tries are capped at about `trie_bytes`."""
    entries = docs.select(
        normalize_whitespace("text").alias("content"),
        col("doc_id").cast("bigint").alias("keep_id"),
        lit(1).cast("bigint").alias("group_size"),
    )
    merged = entries.mapInArrow(
        partial(_merge_duplicates, trie_bytes=trie_bytes),
        from_arrow_schema(_ENTRY_SCHEMA),
    )
    partitioned = _partition_by_owner(merged, n_owners, attempt=0)
    finalized_dfs = []
    while True:
        results = materialize(
            partitioned.mapInArrow(
                partial(_finalize_groups, trie_bytes=trie_bytes),
                from_arrow_schema(_RESULT_SCHEMA),
            )
        )
        finalized_dfs.append(
            results.where(col("text_sha256").isNotNull()).drop("content")
        )
        spilled = results.where(col("text_sha256").isNull()).drop("text_sha256")
        n_texts, n_bytes = spilled.agg(count("*"), F.sum(length("content"))).first()
        if not n_texts:
            return reduce(DataFrame.unionByName, finalized_dfs)
        partitioned = _partition_by_owner(
            spilled,
            max(n_owners, 2 + 4 * n_bytes // trie_bytes),
            attempt=len(finalized_dfs),
        )


def _partition_by_owner(entries: DataFrame, n_owners: int, attempt: int) -> DataFrame:
    """Prepend the `owner` hash bucket, then repartition and sort so that each bucket's entries are contiguous."""
    owner = pmod(xxhash64(lit(attempt), length("content"), "content"), lit(n_owners))
    return (
        entries.select(owner.alias("owner"), "*")
        .repartition("owner")
        .sortWithinPartitions("owner")
    )


def _merge_duplicates(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_merged_entries() -> Iterator[Entry]:
        trie = DedupTrie()
        for entry in batches_to_rows(batches):
            trie.insert(*entry)
            if trie.n_bytes > trie_bytes:
                yield from trie.entries()
                trie = DedupTrie()
        yield from trie.entries()

    return rows_to_batches(iter_merged_entries(), _ENTRY_SCHEMA, _content_size)


def _finalize_groups(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    def iter_results() -> Iterator[tuple]:
        trie = DedupTrie()
        for _, bucket_rows in groupby(batches_to_rows(batches), itemgetter(0)):
            for _, *entry in bucket_rows:
                if not trie.insert(*entry):
                    yield *entry, None
                elif trie.n_bytes > trie_bytes:
                    yield from (
                        (*spilled, None) for spilled in trie.spill(trie_bytes * 3 // 4)
                    )
            # Flushing is safe at a bucket boundary: no text in the trie can appear in a later bucket.
            if trie.n_bytes > trie_bytes // 2:
                yield from _iter_digests(trie)
                trie = DedupTrie()
        yield from _iter_digests(trie)

    return rows_to_batches(iter_results(), _RESULT_SCHEMA, _content_size)


def _iter_digests(trie: DedupTrie) -> Iterator[tuple]:
    for content, keep_id, group_size in trie.entries():
        yield None, keep_id, group_size, hashlib.sha256(content).hexdigest()


def _content_size(row: tuple) -> int:
    return len(row[0] or b"")
