"""Tests that the linear-chain CRF matches exhaustive enumeration and detects synthetic junk lines."""

import random
from itertools import product

import numpy as np
import pytest
from pytest import approx

from aislewise.llm import queries
from aislewise.llm.common.ragged import Ragged
from aislewise.llm.quality.chain import LinearChainCrf, negative_log_likelihood
from aislewise.llm.quality.classifier import QualityClassifier
from aislewise.sources.scratch import create_local_df
from tests.llm.samples import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.samples import collect_sorted

RNG = np.random.default_rng(1)
CHAINS = Ragged.from_sizes(RNG.normal(size=(20, 2)), np.array([1, 9, 0, 2, 8]))
PARAMETERS = RNG.normal(size=8)
IS_GOOD = RNG.random(20) < 0.5


def enumerate_label_sequences(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all possible label sequences for one chain and their probabilities."""
    weights, (bias, coupling) = PARAMETERS[:-2].reshape(-1, 3), PARAMETERS[-2:]
    padded = np.pad(features, [(1, 1), (0, 0)], mode="edge")
    unary_scores = (
        bias
        + features @ weights[:, 0]
        + padded[:-2] @ weights[:, 1]
        + padded[2:] @ weights[:, 2]
    )
    labels = np.array(list(product([0, 1], repeat=len(features))))
    potentials = np.exp(
        labels @ unary_scores + coupling * (np.diff(labels) == 0).sum(axis=1)
    )
    return labels, potentials / potentials.sum()


def test_marginals_and_likelihood_match_enumeration():
    marginals, log_likelihood = [], 0
    for features, true_labels in zip(
        CHAINS, Ragged(IS_GOOD, CHAINS.offsets), strict=True
    ):
        if len(features):
            labels, probabilities = enumerate_label_sequences(features)
            marginals.extend(probabilities @ labels)
            log_likelihood += np.log(
                probabilities[(labels == true_labels).all(axis=1)].item()
            )
    crf = LinearChainCrf(
        np.zeros(2), np.ones(2), PARAMETERS[:-2].reshape(-1, 3), *PARAMETERS[-2:]
    )
    assert crf.marginals(CHAINS) == approx(marginals)
    assert negative_log_likelihood(PARAMETERS, CHAINS, IS_GOOD)[0] == approx(
        -log_likelihood
    )


def test_gradient_matches_finite_differences():
    loss, gradient = negative_log_likelihood(PARAMETERS, CHAINS, IS_GOOD)
    perturbed_losses = [
        negative_log_likelihood(PARAMETERS + 1e-6 * e, CHAINS, IS_GOOD)[0]
        for e in np.eye(8)
    ]
    assert (np.array(perturbed_losses) - loss) / 1e-6 == approx(gradient, abs=1e-4)


def sentence(rng: random.Random) -> str:
    return random_text(rng, rng.randint(8, 30)).capitalize() + "."


def junk(rng: random.Random) -> str:
    return "$$$ ".join(random_text(rng, rng.randint(8, 30)).upper().split())


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(2)
    labels = [(n, int(n % 3 > 0)) for n in range(300)]
    line_factories = [sentence if is_good else junk for _, is_good in labels]
    rows = [
        (n, "\n".join(make_line(rng) for _ in range(1 + n % 5)))
        for n, make_line in enumerate(line_factories)
    ]
    rows += [rows[0], (None, "no id"), (400, None), (401, junk(rng)), (402, junk(rng))]
    labels += [
        labels[0],
        (None, 1),
        (400, 1),
        (401, 0),
        (401, 1),
        (402, None),
        (999, 0),
    ]
    train_df = with_conflicting_columns(documents(spark, rows), "quality", "features")
    return QualityClassifier.train(
        train_df, create_local_df(spark, labels, LABELS_SCHEMA)
    )


def test_classifier_assigns_per_line_labels(spark, classifier):
    rng = random.Random(3)
    lines = [
        make_line(rng) for make_line in [sentence] * 4 + [junk] * 3 + [sentence] * 5
    ]
    (row,) = classifier.score(documents(spark, ["\r\n\n".join(lines)])).collect()
    expected = [(2 * n, line.endswith(".")) for n, line in enumerate(lines)]
    assert [(line.line_no, line.is_good) for line in row.lines] == expected
    marginals = [line.p_good for line in row.lines]
    assert row.score == approx(np.average(marginals, weights=list(map(len, lines))))


def test_scores_edge_case_and_very_long_texts(spark, classifier):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "\n".join(sentence(rng) for _ in range(20_000)),
        "x" * 10**6,
    ]
    scored_df = classifier.score(
        with_conflicting_columns(documents(spark, texts), "score", "lines")
    )
    scores = [score for _, score in collect_sorted(scored_df.select("doc_id", "score"))]
    assert scores[:3] == [0, 0, 0]
    assert scores[: len(EDGE_CASE_TEXTS)] == approx(scores[len(EDGE_CASE_TEXTS) : -2])
    assert all(0 <= score <= 1 for score in scores)
    assert scores[-2] > 0.9


def test_training_ignores_documents_exceeding_max_lines(spark):
    df = documents(spark, ["One.\nTwo.\nThree."])
    untrained_model = QualityClassifier.train(
        df, create_local_df(spark, [(0, 1)], LABELS_SCHEMA), max_lines=2
    )
    assert untrained_model.score(df).first().score == approx(0.5)


def test_held_out_accuracy(spark, corpus):
    scored_df = queries.quality_scores(spark, corpus.folder).join(
        corpus.labels(), "doc_id"
    )
    held_out = scored_df.where("held_out").toPandas()
    assert len(held_out) > 80
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
