"""Tests for toxicity scoring on unseen documents. The insults are synthetic test data."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farehouse.llm import queries
from farehouse.llm.texts import Texts
from farehouse.llm.toxicity import fit_toxicity_model
from farehouse.llm.toxicity_features import Lexicon, hash_words
from tests.building import values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    BLANK_TEXTS,
    make_documents,
    preserves_conflicting_columns,
    prose,
    table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    insults = ["You idiot, you clown.", "Zorxwump zorxwumpy!", "Quuxty zorxwumps."]
    texts = [prose(rng) + f" {rng.choice(insults)}" * (n % 4 == 0) for n in range(400)]
    rows = [
        *enumerate(texts),
        *[(0, texts[0])] * 50,
        (None, "x"),
        *((4, text) for text in BLANK_TEXTS),
    ]
    labels = table(
        spark, LABELS_SCHEMA, [*((n, int(n % 4 == 0)) for n in range(400)), (None, 1)]
    )
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    return fit_toxicity_model(docs, labels, n_trees=5)


def features(lexicon: Lexicon, text: str, own_label: int = -1) -> dict[str, float]:
    feature_arrays = lexicon.features(Texts(pa.array([text])), np.array([own_label]))
    return {name: value for name, (value,) in feature_arrays.items()}


def test_features_detect_obfuscated_and_targeted_insults():
    empty = hash_words(())
    lexicon = Lexicon(
        hash_words(("idiot",)), hash_words(("you",)), empty, empty, empty, 0.1
    )
    result = features(lexicon, "YOU 1d10t!! aa bb cc dd ee ff gg Idiot.")
    assert (result["listed_density"], result["listed_variety"]) == (0.2, 1)
    assert (
        result["second_person"]
        == result["aimed_insults"]
        == result["disguised_insults"]
        == 0.1
    )
    assert (result["exclamations"], result["capitals"]) == (0.2, 4 / 24)


def test_training_features_use_leave_one_out_counts():
    empty = hash_words(())
    lexicon = Lexicon(
        empty, empty, hash_words(("zorx",)), np.array([2]), np.array([0]), 0.1
    )
    assert features(lexicon, "zorx")["suspect_density"] == 1
    assert features(lexicon, "zorx", own_label=1)["suspect_density"] == 0


def test_flags_learned_inflected_and_obfuscated_insults(spark, model):
    rng = random.Random(2)
    suffixes = ["", "You are welcome.", "Y0u 1d10t, you cl0wn.", "Zorxwumpest quuxty."]
    scored = model.score(
        make_documents(spark, [f"{prose(rng)} {suffix}" for suffix in suffixes])
    )
    assert [round(score) for _, score in values(scored, "doc_id", "score")] == [
        0,
        0,
        1,
        1,
    ]


def test_handles_edge_case_rows_and_scores_long_texts_without_truncation(spark, model):
    clean_text = prose(random.Random(3), 4000)
    rows = [
        *((1, text) for text in BLANK_TEXTS),
        *[(None, clean_text + " You idiot, quuxty!" * 2000)] * 2,
    ]
    result = model.score(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows), "Score")
    ).collect()
    assert Counter((row.doc_id, round(row.score)) for row in result) == {
        (1, 0): 3,
        (None, 1): 2,
    }
    assert preserves_conflicting_columns(result)
    assert model.score(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "scores"),
    [([], [0.5, 0.5]), ([(0, 0), (1, 0)], [0.25, 0.25]), ([(0, 0), (1, 1)], [0, 1])],
    ids=["no labels", "one class", "one of each"],
)
def test_fits_model_with_few_or_no_labels(spark, labels, scores):
    docs = make_documents(spark, ["good morning", "you idiot"])
    small_model = fit_toxicity_model(
        docs, table(spark, LABELS_SCHEMA, labels), n_trees=2
    )
    assert values(small_model.score(docs), "doc_id", "score") == list(enumerate(scores))


def test_query_meets_recall_and_false_positive_bounds_on_held_out_documents(
    spark, sample
):
    scored = queries.toxicity_scores(spark, sample).where("held_out")
    labelled = scored.join(queries.read_table(spark, sample, "labels"), "doc_id")
    confusion_matrix = Counter(values(labelled, "toxic", "predicted"))
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0]
    assert confusion_matrix[0, 1] < 0.03 * confusion_matrix[0, 0]
