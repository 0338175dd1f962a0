"""Test the block matrix product and Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_rows_equal
from tickloom.llm import incidence, jaccard
from tickloom.llm.block_product import label_components, find_similar_rows
from tickloom.llm.incidence import SimilarityConfig
from tickloom.llm.jaccard import (
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)


def reference_shingles(text, width):
    words = split_on_whitespace((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def reference_similar_pairs(sets, threshold_pct):
    for i, j in combinations(range(len(sets)), 2):
        overlap = len(sets[i] & sets[j])
        union = len(sets[i]) + len(sets[j]) - overlap
        if overlap and 100 * overlap >= threshold_pct * union:
            yield i, j, overlap, overlap / union


def reference_groups(rows, config):
    sets = [reference_shingles(text, config.width) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for i, j, *_ in reference_similar_pairs(sets, config.percent):
        merged = groups[i] | groups[j]
        for idx in merged:
            groups[idx] = merged
    min_ids = [
        min({rows[idx][0] for idx in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc_id, len(shingles), min_id)
        for (doc_id, _), shingles, min_id in zip(rows, sets, min_ids, strict=True)
    ]


def apply_random_edits(text, rng):
    words = text.split()
    idx = rng.randrange(len(words))
    words[idx : idx + rng.randrange(2)] = [f"edit{rng.randrange(30)}"] * rng.randrange(
        1, 3
    )
    return " ".join(words)


def generate_near_duplicates(seed):
    """Generate star, chain and tree edit clusters, many near the threshold, plus short texts from a tiny vocabulary."""
    rng, texts = random.Random(seed), []
    for cluster in range(12):
        members = [generate_text(rng.choice([20, 33, 66, 130]), seed=cluster)]
        for _ in range(25):
            parent = [members[0], members[-1], rng.choice(members)][cluster % 3]
            members.append(
                apply_random_edits(
                    apply_random_edits(parent, rng) if rng.random() < 0.4 else parent,
                    rng,
                )
            )
        texts += members
    texts += [" ".join(rng.choices("ab", k=rng.randrange(14))) for _ in range(100)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_find_similar_rows_counts_overlaps_across_column_chunks():
    rng = random.Random(1)
    sets = [
        frozenset(rng.sample(range(3000), rng.randrange(2400, 3000))) for _ in range(25)
    ] + [frozenset([-1])]
    indices = np.arange(len(sets))
    actual = zip(
        *(
            arr.tolist()
            for arr in find_similar_rows(
                pa.array(map(list, sets)), indices, indices, 85
            )
        ),
        strict=True,
    )
    expected = [pair[:3] for pair in reference_similar_pairs(sets, 85)]
    assert 0 < len(expected) < 300
    assert [pair for pair in actual if pair[0] < pair[1]] == expected


def test_label_components_connects_shuffled_chain():
    chain = np.random.default_rng(1).permutation(np.arange(1, 60))
    assert label_components(61, chain[:-1], chain[1:]).tolist() == [0, *[1] * 59, 60]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(3, 90),
        SimilarityConfig(5, 80, block_rows=4),
        SimilarityConfig(2, 55, block_cells=300),
    ],
)
def test_groups_match_brute_force(spark, similarity):
    rows = generate_near_duplicates(seed=similarity.width)
    assert_rows_equal(
        group_near_duplicates(make_texts_df(spark, rows), similarity),
        reference_groups(rows, similarity),
    )


def test_similar_pairs_of_distinct_sets_are_returned_once(spark):
    rows = generate_near_duplicates(seed=7)
    min_id_by_set = {
        reference_shingles(text, 3): doc_id for doc_id, text in reversed(rows)
    }
    ids, sets = zip(
        *sorted((doc_id, shingles) for shingles, doc_id in min_id_by_set.items()),
        strict=True,
    )
    pairs_df, members_df = find_similar_pairs(
        make_texts_df(spark, rows), SimilarityConfig(3, 80, block_rows=8)
    )
    assert_rows_equal(
        pairs_df,
        [(ids[i], ids[j], *rest) for i, j, *rest in reference_similar_pairs(sets, 80)],
    )
    expected_members = [
        (doc_id, min_id_by_set[reference_shingles(text, 3)] if text else doc_id)
        for doc_id, text in rows
    ]
    assert_rows_equal(members_df.select("doc_id", "set_id"), expected_members)


def test_handles_edge_cases_and_pair_at_exact_threshold(spark):
    letters = "a b c d e f g h i j k l"
    boundary_rows = [
        (20, letters),
        (21, letters[:-2].upper()),
        (22, letters[4:]),
        (23, EDGE_CASE_TEXTS[7][1] + " more"),
    ]
    rows = EDGE_CASE_TEXTS + boundary_rows + [(24, "É"), (25, "é")]
    config = SimilarityConfig(3, 90)
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    expected = reference_groups(rows, config)
    assert [group for *_, group in expected[-6:]] == [20, 20, 22, 8, 24, 25]
    assert_rows_equal(group_near_duplicates(docs, config), expected)
    deduped_df = drop_near_duplicates(docs, config)
    assert deduped_df.columns == docs.columns
    expected_rows = {
        row
        for row, (doc_id, _, group) in zip(rows, expected, strict=True)
        if doc_id == group
    }
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected_rows)


def test_work_scales_linearly_for_skewed_groups(spark, monkeypatch):
    base_words = [f"word{n}" for n in range(154)]
    passage = generate_text(100, seed=2)

    def make_variant(doc_id, *positions):
        return doc_id, " ".join(
            f"own{doc_id}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    near_duplicates = [make_variant(n, n % 150) for n in range(1000)]
    # These variants lose nine shingles. They match only the truncated text, and only if they contain all of it.
    borderline = [
        make_variant(n, 5 + n % 40, 50 + n % 41, 100 + n % 43)
        for n in range(1000, 2000)
    ]
    truncated = [
        (2000, " ".join(base_words[:-9])),
        make_variant(2001, *range(145, 154)),
    ]
    templated = [
        (n, f"{passage} " + " ".join(f"own{n}.{k}" for k in range(8)))
        for n in range(2002, 3000)
    ]
    tile_row_counts = []
    original_with_sets = jaccard._with_sets

    def spy_with_sets(tiles_df, sets_df):
        tile_row_counts.append(tiles_df.count())
        return original_with_sets(tiles_df, sets_df)

    monkeypatch.setattr(jaccard, "_with_sets", spy_with_sets)
    groups_df = group_near_duplicates(
        make_texts_df(spark, near_duplicates + borderline + truncated + templated),
        SimilarityConfig(3, 90),
    )
    assert_rows_equal(
        groups_df.drop("n_shingles"),
        [(n, 0 if n < 1000 or n in (2000, 2001) else n) for n in range(3000)],
    )
    assert 0 < sum(tile_row_counts) < 2 * 3000


def test_exact_duplicates_and_isolated_pairs_skip_rare_shingle_selection(
    spark, monkeypatch
):
    duplicate, pair, triple = (
        " ".join(f"{word}{n}" for n in range(300)) for word in "abc"
    )
    rows = list(
        enumerate(
            [
                duplicate,
                duplicate,
                duplicate.upper(),
                pair,
                f"{pair} x",
                triple,
                f"{triple} y",
                f"{triple} z",
            ]
        )
    )
    processed_ids = []
    original_rare_cells = incidence._rare_cells

    def spy_rare_cells(df, percent):
        processed_ids.extend(df.select("document.doc_id").collect())
        return original_rare_cells(df, percent)

    monkeypatch.setattr(incidence, "_rare_cells", spy_rare_cells)
    groups_df = group_near_duplicates(
        make_texts_df(spark, rows), SimilarityConfig(3, 90)
    )
    assert_rows_equal(groups_df.drop("n_shingles"), enumerate([0, 0, 0, 3, 3, 5, 5, 5]))
    assert_rows_equal(processed_ids, [(5,), (6,), (7,)])


def test_groups_duplicates_and_pairs_with_null_and_duplicate_ids(spark):
    rows = [(None, None), (1, None), (1, ""), (2, "")]
    config = SimilarityConfig(3, 90)
    id_cases = [
        ([1], [2]),
        ([None], [1]),
        ([1], [1]),
        ([2, 2], [1]),
        ([None, None], [1, 2]),
    ]
    for case_idx, (ids, truncated_ids) in enumerate(id_cases):
        # An overlap of 180 out of 200 shingles is exactly at the threshold; 179 is below it.
        for n_removed in (20, 21):
            words, base_id = [
                f"word{case_idx}.{n_removed}.{n}" for n in range(202)
            ], 1000 * case_idx + 10 * n_removed
            rows += [(offset and base_id + offset, " ".join(words)) for offset in ids]
            rows += [
                (offset and base_id + offset, " ".join(words[n_removed:]))
                for offset in truncated_ids
            ]
    expected = reference_groups(rows, config)
    assert [group for *_, group in expected[4:8]] == [201, 201, 211, 212]
    assert_rows_equal(
        group_near_duplicates(make_texts_df(spark, rows), config), expected
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_texts_df(spark, [])).isEmpty()
