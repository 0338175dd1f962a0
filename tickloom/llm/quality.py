"""Document quality classifier using boosted trees on full-text statistics.

Training and scoring accept the output of `measure_documents` or `write_rule_results`, which contain the same
counts. Materialize it once so that neither step has to read the text again.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, greatest, lit

from tickloom.llm.boosting import BoostingConfig, Forest, fit_forest
from tickloom.llm.labels import sample_labels

# Ratio features, as a mapping from each denominator column to its numerator columns.
_RATIOS = {
    "word_chars": ("n_symbols", "n_capitals", "n_digits"),
    "n_lines": ("n_words", "n_dup_lines", "n_ended_lines"),
    "n_words": (
        "word_chars",
        "n_exclamations",
        "n_pauses",
        "n_short_words",
        "n_long_words",
        "n_function_words",
        "n_distinct_words",
        "n_top_word",
        "n_doubled_words",
        "n_repeat_pair_words",
        "n_repeat_words",
    ),
}
_N_FEATURES = len(_RATIOS) + sum(map(len, _RATIOS.values()))


def train_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a forest to `labels` (`doc_id`, `label`) on a deterministic sample of at most `max_training_rows` documents.

    Only the sample's statistics are collected to the driver. Null and conflicting labels are ignored, and
    ids are deduplicated. If there are no usable labels, the model scores every document 0.5.
    """
    sample = broadcast(sample_labels(doc_stats, labels, max_training_rows))
    training_data = (
        doc_stats.select("doc_id", _build_features().alias("features"))
        .join(sample, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return fit_forest(
        _to_feature_matrix(training_data["features"].combine_chunks()),
        training_data["label"].to_numpy(),
        config,
    )


def score_quality(doc_stats: DataFrame, model: Forest) -> DataFrame:
    """Return each row's `doc_id` and `score`, the predicted probability of label 1.

    The score depends only on the text. Null and empty texts have all-zero features and are scored normally.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns no rows.
    """

    @arrow_udf("double")
    def predict_proba(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    return doc_stats.select("doc_id", predict_proba(_build_features()).alias("score"))


def _build_features() -> Column:
    totals = (col(name).cast("double") for name in _RATIOS)
    ratios = (
        col(name) / greatest(denominator, lit(1))
        for denominator, numerators in _RATIOS.items()
        for name in numerators
    )
    return array(*totals, *ratios)


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, _N_FEATURES)
