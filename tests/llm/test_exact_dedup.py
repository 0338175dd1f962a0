"""Test the trie and exact deduplication against pure Python reference implementations."""

import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, settings
from tickloom.llm.exact_dedup import (
    N_OWNERS,
    MAX_TRIE_BYTES,
    drop_exact_duplicates,
    mark_exact_copies,
)
from tickloom.llm.trie import DedupTrie
from tickloom.workspace import SHARED_FOLDER_SETTING

ENTRIES = st.lists(
    st.tuples(
        st.text("ab", max_size=6).map(str.encode),
        st.none() | st.integers(-9, 9),
        st.just(1),
    )
)


def merge_entries(entries):
    groups = defaultdict(list)
    for key, doc_id, count in entries:
        groups[key] += [doc_id] * count
    return {
        key: (min(set(doc_ids) - {None}, default=None), len(doc_ids))
        for key, doc_ids in groups.items()
    }


def reference_duplicate_marks(rows):
    entries = [
        (re.sub(r"[\x20\x09-\x0d]+", " ", text or "").encode(), doc_id, 1)
        for doc_id, text in rows
    ]
    groups = merge_entries(entries)
    return [
        (
            doc_id,
            *groups[key],
            doc_id == groups[key][0],
            hashlib.sha256(key).hexdigest(),
        )
        for key, doc_id, _ in entries
    ]


@given(ENTRIES)
def test_trie_stores_each_key_once_with_min_id(entries):
    trie = DedupTrie()
    assert all(trie.insert(*entry) for entry in entries)
    assert sorted(trie.entries()) == sorted(
        (key, *group) for key, group in merge_entries(entries).items()
    )


@given(ENTRIES, st.integers(0, 3000))
def test_key_is_never_split_between_memory_and_spill(entries, max_bytes):
    trie, spilled = DedupTrie(), []
    for entry in entries:
        if not trie.insert(*entry):
            spilled.append(entry)
        elif trie.n_bytes > max_bytes:
            spilled += trie.spill(max_bytes // 2)
    in_memory = list(trie.entries())
    assert bool(in_memory) == bool(entries)
    assert not merge_entries(in_memory).keys() & merge_entries(spilled).keys()
    assert merge_entries(in_memory + spilled) == merge_entries(entries)


def test_deep_trie_does_not_hit_recursion_limit():
    trie = DedupTrie()
    for length in range(1500):
        trie.insert(b"a" * length, length, 1)
    assert len(list(trie.spill(100_000))) + len(list(trie.entries())) == 1500


@pytest.mark.parametrize(
    ("trie_bytes", "n_owners", "spills"),
    [(MAX_TRIE_BYTES, N_OWNERS, False), (30_000, N_OWNERS, False), (30_000, 2, True)],
)
def test_dedup_matches_reference_and_spills_only_over_memory_limit(
    spark, tmp_path, trie_bytes, n_owners, spills
):
    hot_key_rows = [(n, "the same\ttext") for n in range(1000, 1500)]
    rows = hot_key_rows + [
        (n, generate_text(30, seed=n % 400).replace(" ", "\n " if n % 3 else " "))
        for n in range(999, 99, -1)
    ]
    with settings(spark, {SHARED_FOLDER_SETTING: str(tmp_path)}):
        assert_rows_equal(
            mark_exact_copies(make_texts_df(spark, rows), trie_bytes, n_owners),
            reference_duplicate_marks(rows),
        )
    n_passes = len(list(tmp_path.glob("rows-*")))
    assert (n_passes > 1) == spills


def test_handles_edge_cases_and_conflicting_columns(spark):
    docs = with_conflicting_columns(make_texts_df(spark, EDGE_CASE_TEXTS))
    assert_rows_equal(
        mark_exact_copies(docs), reference_duplicate_marks(EDGE_CASE_TEXTS)
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected_rows = {
        row
        for row, mark in zip(
            EDGE_CASE_TEXTS, reference_duplicate_marks(EDGE_CASE_TEXTS), strict=True
        )
        if mark[3]
    }
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected_rows)


def test_handles_empty_input(spark):
    assert mark_exact_copies(make_texts_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_texts_df(spark, [])).isEmpty()
