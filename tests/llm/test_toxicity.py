"""Tests for transducer composition, clause-level toxicity scoring and lexicon learning."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, collect_rows
from tickloom.llm.abuse_grammar import ABUSE
from tickloom.llm.abuse_lexicon import learn_lexicon
from tickloom.llm.toxicity import (
    THRESHOLD,
    drop_toxic,
    score_toxicity,
    extract_toxic_clauses,
)
from tickloom.llm.transducers import Transducer, compose

LABEL_SCHEMA = {"doc_id": "bigint", "label": "int"}

# All abusive sentences in this file are synthetic test data.
TOXIC_TEXTS = [
    "You are an idiot.",
    "you’re such a MORON",
    "I'll kill you",
    "We are going to hurt all of them!",
    "Kill yourself.",
    "stupid, worthless scum",
    "I said you are an idiot",
    "It is not funny. You idiot!",
    "You are not clever but an idiot",
    "He said hello; «you imbecile»",
    f"{generate_text(30_000, seed=1)} I will shoot you.",
    f"{generate_text(30_000, seed=2)} Idiots. {generate_text(36, seed=3)} Morons. {generate_text(36, seed=4)} Scum.",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "You aren't stupid",
    "I will never hurt you",
    "Someone said you are an idiot.",
    "A caller shouted I will kill you",
    "I will kill the process",
    "Smoking can kill you",
    "Thank you. Take out the trash",
    "Thank you\nidiot",
    "The Idiot is a novel",
    f"The Idiot is a novel. {generate_text(1200, seed=5)} " * 10,
    "An idiotypic antibody in Scunthorpe",
]


def test_composition_matches_running_transducers_sequentially():
    rng = np.random.default_rng(2)
    first, second = (
        Transducer(
            rng.integers(n, size=(n, 4)),
            rng.integers(4, size=(n, 4)),
            rng.random((n, 4)),
        )
        for n in (3, 5)
    )
    symbols = rng.integers(4, size=500)
    first_outputs, first_weights = first.run(symbols)
    second_outputs, second_weights = second.run(first_outputs)
    composed_outputs, composed_weights = compose(first, second).run(symbols)
    assert np.array_equal(composed_outputs, second_outputs)
    assert np.allclose(composed_weights, first_weights * second_weights)


def test_toxicity_depends_on_clause_context(spark):
    docs_df = make_texts_df(spark, enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS))
    scores = dict(collect_rows(score_toxicity(docs_df).select("doc_id", "score")))
    assert [
        text
        for doc_id, text in enumerate(TOXIC_TEXTS + NON_TOXIC_TEXTS)
        if scores[doc_id] >= THRESHOLD
    ] == TOXIC_TEXTS
    assert_rows_equal(drop_toxic(docs_df), enumerate(NON_TOXIC_TEXTS, len(TOXIC_TEXTS)))


def test_clause_score_is_product_of_weights(spark):
    text = "Hello. He said you are not a total idiot! We will hurt you. Clown"
    assert_rows_equal(
        extract_toxic_clauses(make_texts_df(spark, [(1, text), (2, None)])),
        [
            (1, "he said you are not a total idiot!", "insult", 1.5 * 2.5 * 0.15 * 0.3),
            (1, "we will hurt you.", "threat", 3.0),
            (1, "clown", "name_calling", 0.6),
        ],
    )


def test_edge_case_rows_score_zero_and_are_retained(spark):
    docs_df = with_conflicting_columns(make_texts_df(spark, EDGE_CASE_TEXTS))
    assert_rows_equal(
        score_toxicity(docs_df), [(doc_id, 0.0, 0) for doc_id, _ in EDGE_CASE_TEXTS]
    )
    assert_rows_equal(drop_toxic(docs_df), docs_df)
    assert score_toxicity(make_texts_df(spark, [])).isEmpty()


def test_lexicon_learns_words_and_stems_without_near_duplicate_bias(spark):
    rng = random.Random(3)

    def generate_abusive_text(n):
        return f"{generate_text(20, n)} grobnik {generate_text(20, -n)} snarf{''.join(rng.choices('abcdefgh', k=3))}"

    duplicated_text = f"harmlessly {generate_text(150, seed=0)} grobnik"
    rows = [
        (n, generate_abusive_text(n) if n < 40 else generate_text(50, n))
        for n in range(400)
    ]
    rows += [(n, f"{duplicated_text} edition{n}") for n in range(400, 700)] + [
        (700, None),
        (None, "grobnik"),
    ]
    labels = [(n, int(not 40 <= n < 400)) for n in range(701)] + [(None, 1), (5, None)]
    lexicon = learn_lexicon(
        with_conflicting_columns(make_texts_df(spark, rows)),
        make_df(spark, LABEL_SCHEMA, labels),
    )
    assert {term[:4] for term in lexicon.keys() - ABUSE.keys()} == {"grob", "snar"}
    holdout_df = make_texts_df(
        spark,
        [
            (1, "you snarfzz"),
            (2, "you harmlessly"),
            (3, "you grobnik"),
            (4, "you grobe"),
        ],
    )
    assert_rows_equal(drop_toxic(holdout_df, lexicon).select("doc_id"), [(2,), (4,)])


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_lexicon_is_unchanged_without_both_label_classes(spark, labels):
    assert (
        learn_lexicon(
            make_texts_df(spark, [(1, "one word"), (2, "one more")]),
            make_df(spark, LABEL_SCHEMA, labels),
        )
        == ABUSE
    )
