"""Tests for the CRF against brute-force enumeration, and the classifier on unseen documents."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farehouse.llm import queries
from farehouse.llm.crf import ChainModel, Chains, negative_log_likelihood
from farehouse.llm.labels import majority_vote_labels
from farehouse.llm.line_quality import fit_quality_model
from tests.building import values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    BLANK_TEXTS,
    make_documents,
    junk,
    prose,
    table,
    with_conflicting_columns,
)

CHAINS = Chains(np.array([0, 3, 3, 4, 8]))
FEATURES = np.random.default_rng(1).normal(size=(8, 2))
PARAMETERS = np.array([0.7, -1.2, 0.9])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [(junk, prose)[n % 2](rng, rng.randint(1, 6)) for n in range(200)]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[1]),
        *((1, text) for text in BLANK_TEXTS),
    ]
    labels = table(
        spark, LABELS_SCHEMA, [*((n, n % 2) for n in range(210)), (None, 1), (3, None)]
    )
    docs = table(spark, DOCUMENTS_SCHEMA, rows)
    return fit_quality_model(
        with_conflicting_columns(docs), labels, max_documents=150, max_lines=400
    )


def test_marginals_and_likelihood_match_brute_force_enumeration():
    label_seqs = np.array(list(itertools.product([False, True], repeat=8)))
    agreement_counts = (
        label_seqs[:, CHAINS.followers] == label_seqs[:, CHAINS.followers - 1]
    ).sum(axis=1)
    probs = np.exp(
        label_seqs @ FEATURES @ PARAMETERS[:2] + PARAMETERS[2] * agreement_counts
    )
    probs /= probs.sum()
    marginals = ChainModel(PARAMETERS[:2], PARAMETERS[2]).marginals(FEATURES, CHAINS)
    assert marginals == pytest.approx(probs @ label_seqs)
    nll, _ = negative_log_likelihood(PARAMETERS, FEATURES, label_seqs[77], CHAINS)
    assert nll == pytest.approx(-np.log(probs[77]))


def test_gradient_matches_finite_differences():
    def loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        return negative_log_likelihood(parameters, FEATURES, FEATURES[:, 0] > 0, CHAINS)

    steps = np.eye(3) * 1e-6
    numerical_grad = [
        (loss_and_grad(PARAMETERS + step)[0] - loss_and_grad(PARAMETERS - step)[0])
        / 2e-6
        for step in steps
    ]
    assert loss_and_grad(PARAMETERS)[1] == pytest.approx(numerical_grad, abs=1e-5)


def test_long_chain_with_extreme_features_is_numerically_stable():
    features = np.tile([5000.0, 0, 5000, -5000, 0, -5000], 100_000)[:, None]
    marginals = ChainModel(np.ones(1), 2.0).marginals(
        features, Chains(np.array([0, 600_000]))
    )
    middle_marginal = 1 / (1 + np.exp(-4))
    assert np.allclose(
        marginals.reshape(-1, 6), [1, middle_marginal, 1, 0, 1 - middle_marginal, 0]
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(2)
    good_text, bad_text = prose(rng, 6), junk(rng, 4)
    (result,) = (
        make_documents(spark, [f"{good_text}\n\n{bad_text}"])
        .select(model.assess("text"))
        .first()
    )
    assert [line.good > 0.5 for line in result.lines] == [True] * 6 + [False] * 4
    lengths = [line.end - line.start for line in result.lines]
    assert lengths == [len(line) for line in f"{good_text}\n{bad_text}".split("\n")]
    assert result.score == pytest.approx(
        np.average([line.good for line in result.lines], 0, lengths)
    )


def test_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(3)
    duplicate_text = prose(rng)
    mostly_junk = f"{prose(rng, 1000)}\n{junk(rng, 4000)}"
    docs = with_conflicting_columns(
        make_documents(
            spark, [*BLANK_TEXTS, duplicate_text, duplicate_text, mostly_junk]
        )
    )
    scores = [
        score
        for _, score in sorted(docs.select("doc_id", model.score("text")).collect())
    ]
    assert scores[:3] == [0, 0, 0]
    assert scores[3] == scores[4] > 0.9
    assert 0.1 < scores[5] < 0.25


def test_empty_training_set_yields_neutral_score(spark):
    untrained_model = fit_quality_model(
        make_documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert make_documents(spark, ["a\nb"]).select(
        untrained_model.score("text")
    ).first() == (0.5,)
    assert (
        make_documents(spark, []).select(untrained_model.score("text")).collect() == []
    )


def test_labels_use_majority_vote_and_drop_ties(spark):
    votes = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, None),
        (4, 7),
        (None, 1),
    ]
    assert sorted(
        majority_vote_labels(table(spark, LABELS_SCHEMA, votes)).collect()
    ) == [(1, True), (3, False)]


def test_query_accuracy_on_held_out_documents(spark, sample):
    scores_df = queries.quality_scores(spark, sample)
    labeled_df = scores_df.where("held_out").join(
        queries.read_table(spark, sample, "labels"), "doc_id"
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    accuracies = values(
        labeled_df.groupBy("quality").agg(F.avg(is_correct).alias("share")), "share"
    )
    assert len(accuracies) == 2
    assert min(accuracies) > 0.9
