"""Test gradient-boosted trees, training set sampling and quality scoring."""

import zlib

import numpy as np

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows
from tickloom.llm.boosting import BoostingConfig, fit_forest
from tickloom.llm.labels import HeldOutFold, sample_labels
from tickloom.llm.measurements import measure_documents
from tickloom.llm.quality import score_quality, train_quality_model
from tickloom.workspace import materialize

LABEL_SCHEMA = {"doc_id": "bigint", "label": "int"}


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 2] > -0.2)).astype(int)
    forest = fit_forest(
        features[:2000], labels[:2000], BoostingConfig(trees=30, depth=3)
    )
    assert (
        np.mean((forest.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97
    )

    def predict_tree(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        goes_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return predict_tree(tree, row, 2 * node + 2 if goes_right else 2 * node + 1)

    margins = np.array(
        [
            forest.bias + sum(predict_tree(tree, row) for tree in range(30))
            for row in features[:50]
        ]
    )
    assert np.allclose(forest.probabilities(features[:50]), 1 / (1 + np.exp(-margins)))


def test_constant_features_predict_base_rate():
    forest = fit_forest(np.ones((100, 2)), np.arange(100) < 25)
    assert np.allclose(
        forest.probabilities(np.array([[1.0, 1.0], [9.0, -9.0]])), 0.25, atol=0.01
    )


def test_label_sample_is_bounded_deterministic_and_unambiguous(spark):
    docs = make_texts_df(spark, [(n, "") for n in range(500)])
    edge_case_labels = [
        (0, 1),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (3, 1),
        (3, 1),
    ]
    assert_rows_equal(
        sample_labels(docs, make_df(spark, LABEL_SCHEMA, edge_case_labels), 10),
        [(3, 1)],
    )
    labels_df = make_df(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(500)])
    sample = collect_rows(sample_labels(docs, labels_df, 20))
    assert len(sample) == 20
    assert_rows_equal(sample_labels(docs, labels_df.repartition(5), 20), sample)


def test_training_labels_exclude_held_out_fold(spark):
    labels_df = make_df(
        spark, {"doc_id": "bigint", "quality": "int"}, [(n, 1) for n in range(-5, 50)]
    )
    expected = [(n, 1) for n in range(-5, 50) if zlib.crc32(str(n).encode()) % 5 != 0]
    assert_rows_equal(HeldOutFold(5, 0).training_labels(labels_df, "quality"), expected)


def test_model_detects_unseen_low_quality_text_and_scores_edge_cases(spark):
    # Generate three kinds of synthetic low-quality text.
    transforms = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: text[:9] * 40,
        str,
        str,
        str,
    ]
    rows = [
        (100 + n, transforms[n % 6](generate_text(30 + n % 90, seed=n)))
        for n in range(360)
    ]
    labels = {100 + n: int(n % 6 >= 3) for n in range(360)}
    metrics_df = materialize(
        measure_documents(make_texts_df(spark, rows + EDGE_CASE_TEXTS))
    )
    model = train_quality_model(
        with_conflicting_columns(metrics_df),
        make_df(spark, LABEL_SCHEMA, [*list(labels.items())[:240], (9, 1)]),
    )
    scores = collect_rows(score_quality(with_conflicting_columns(metrics_df), model))
    assert len(scores) == len(rows + EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (score > 0.5) == labels[doc_id]
        for doc_id, score in scores
        if doc_id in range(340, 460)
    )


def test_handles_empty_labels_and_empty_input(spark):
    metrics_df = measure_documents(make_texts_df(spark, [(1, "some text"), (2, None)]))
    model = train_quality_model(metrics_df, make_df(spark, LABEL_SCHEMA, []))
    assert_rows_equal(score_quality(metrics_df, model), [(1, 0.5), (2, 0.5)])
    assert score_quality(measure_documents(make_texts_df(spark, [])), model).isEmpty()
