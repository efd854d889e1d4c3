"""Tests that raked sampling probabilities meet their targets, in expectation and in the sample."""

import logging
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from aislewise.llm import mixing, queries, topics
from aislewise.llm.mixing import Mixture, TemperedTarget, rake
from aislewise.llm.topics import TopicModel
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.samples import collect_sorted

TARGETS = {
    "source": {"hot": 2, "1": 3, "2": 3, None: 2},
    "lang": {"a": 0.6, "b": 0.4},
    "topic": {0: 1, 1: 1},
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Build data where one source has half the rows, and language and topic depend on source."""
    df = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "string(NULL) AS text",
        "if(id % 2 = 0, 'hot', nullif(string(id % 5), '0')) AS source",
        "if(pmod(hash(id), 10) < if(id % 2 = 0, 9, 5), 'a', 'b') AS lang",
        "int(pmod(hash(id, 1), 10) < 3 + id % 5) AS topic",
        "nullif(pmod(hash(id, 2), 100) - 3, 0) AS n_tokens",
    )
    return with_conflicting_columns(df, "tokens", "value_0", "probability")


def compute_shares(pdf, column: str, weight) -> dict:
    totals = (
        (pdf.n_tokens.clip(lower=0) * weight).groupby(pdf[column], dropna=False).sum()
    )
    return (totals / totals.sum()).to_dict()


def test_mixture_meets_all_marginal_targets(skewed):
    mixture = Mixture.calibrate(skewed, TARGETS, keep_share=0.25)
    result_pdf = (
        mixture.draw(skewed)
        .select(*TARGETS, "n_tokens", "probability", "selected")
        .toPandas()
    )
    assert result_pdf.probability.between(0, 1).all()
    assert compute_shares(result_pdf, "selected", 1)[True] == approx(0.25, abs=0.01)
    for column, target in TARGETS.items():
        for value in target.keys() - {None}:
            expected = target[value] / sum(target.values())
            assert compute_shares(result_pdf, column, result_pdf.probability)[
                value
            ] == approx(expected, abs=1e-6)
            assert compute_shares(result_pdf, column, result_pdf.selected)[
                value
            ] == approx(expected, abs=0.015)


def test_sampling_is_independent_of_partitioning_and_duplicates(skewed):
    mixture = Mixture.calibrate(
        skewed, {"source": TemperedTarget(0.5)}, keep_share=0.01
    )
    duplicated_df = skewed.union(skewed).repartition(3)
    sampled_dfs = [mixture.sample(df) for df in (skewed, duplicated_df)]
    original_ids, duplicated_ids = (
        collect_sorted(df.select("doc_id")) for df in sampled_dfs
    )
    assert original_ids and sorted(original_ids * 2) == duplicated_ids
    margin_pdf = mixture.margins[0].values.toPandas()
    assert margin_pdf.expected_share.to_numpy() == approx(
        margin_pdf.target_share.to_numpy()
    )


def test_high_cardinality_sources_meet_target_shares(spark):
    df = spark.range(1200).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "nullif(string(id % 400), '0') AS source",
        "if(id < 800, 'a', 'b') AS lang",
        "100 + 10 * (id % 400) + id % 7 AS n_tokens",
    )
    targets = dict.fromkeys(["source", "lang"], TemperedTarget())
    result_pdf = (
        Mixture.calibrate(df, targets, keep_share=0.2)
        .draw(df)
        .fillna("none")
        .toPandas()
    )
    for column in targets:
        tempered = result_pdf.groupby(column).n_tokens.sum() ** 0.7
        expected = (tempered / tempered.sum()).to_dict()
        assert compute_shares(result_pdf, column, result_pdf.probability) == approx(
            expected, rel=1e-6
        )


def test_many_small_sources_are_fully_retained(spark):
    df = spark.range(2000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "id AS source",
        "if(id < 1000, 1000000, 1000) AS n_tokens",
    )
    result_pdf = (
        Mixture.calibrate(df, {"source": TemperedTarget()})
        .draw(df)
        .sort("doc_id")
        .toPandas()
    )
    assert result_pdf.probability.tolist() == approx([0.5996] * 1000 + [1] * 1000)


def test_distributed_fit_matches_driver_fit(skewed, monkeypatch):
    df = skewed.where("doc_id < 3000").withColumn(
        "site", F.expr("nullif(doc_id div 20, 0)")
    )
    targets = {
        "source": {"1": 9, "hot": 1, "2": 0, "absent": 1, None: 1},
        "site": TemperedTarget(),
    }

    def fit_and_collect() -> np.ndarray:
        mixture = Mixture.calibrate(df, targets, keep_share=0.13)
        tables = [
            margin.values.sort("value").drop("value") for margin in mixture.margins
        ]
        tables.append(mixture.draw(df).sort("doc_id").select("probability"))
        return np.concatenate([table.toPandas().to_numpy().ravel() for table in tables])

    # Both implementations should agree after every sweep, so a few sweeps expose any difference.
    monkeypatch.setattr(mixing, "MAX_SWEEPS", 3)
    driver_result = fit_and_collect()
    monkeypatch.setattr(mixing, "COLLECTED_CELLS", 0)
    monkeypatch.setattr(mixing, "BROADCAST_VALUES", 0)
    assert fit_and_collect() == approx(driver_result, rel=1e-9)
    (converged_margin,) = Mixture.calibrate(df, {"site": TemperedTarget()}).margins
    assert (
        converged_margin.values.where(
            "abs(expected_share / target_share - 1) < 1e-9"
        ).count()
        == 150
    )


def test_undersized_category_is_fully_retained_and_logs_warning(skewed, caplog):
    with caplog.at_level(logging.WARNING):
        targets = {"source": {"1": 9, "hot": 1, "absent": 1}}
        mixture = Mixture.calibrate(skewed, targets, keep_share=0.3)
    probabilities = dict(
        mixture.draw(skewed).select("source", "probability").distinct().collect()
    )
    assert probabilities == approx(
        {"1": 1, "hot": 0.4, "2": 0, "3": 0, "4": 0, None: 0}, abs=0.01
    )
    assert "source is missed" in caplog.text


def test_first_target_takes_precedence_on_conflict():
    category_codes = np.array([0, 1])
    weights = [np.array([1.0, 3.0]), np.array([3.0, 1.0])]
    factors, retained_tokens = rake(
        [category_codes, category_codes], np.array([100.0, 100.0]), weights, 0.2
    )
    assert retained_tokens == approx([10, 30])
    assert np.isfinite(factors).all()


@pytest.mark.parametrize(
    ("targets", "share"), [({}, 1), (TARGETS, 0), ({"lang": {"a": -1}}, 1)]
)
def test_rejects_invalid_targets(skewed, targets, share):
    with pytest.raises(ValueError):
        Mixture.calibrate(skewed, targets, keep_share=share)


def test_topics_are_independent_of_language(spark):
    topic_words = ["goal match team", "oven flour salt"]
    stop_words = {"a": "the of and to ", "b": "le de et la "}
    rows = [
        (n % 2, stop_words[lang] * 5 + topic_words[n % 2], lang)
        for n in range(8)
        for lang in "ab"
    ]
    model = TopicModel.train(documents(spark, rows), topics=2)
    input_df = with_conflicting_columns(
        documents(spark, rows + [(None, text) for text in EDGE_CASE_TEXTS]), "topic"
    )
    assigned_df = model.assign(input_df)
    assignments = collect_sorted(
        assigned_df.select("doc_id", "topic").dropna().distinct()
    )
    assert assignments in ([(0, 0), (1, 1)], [(0, 1), (1, 0)])
    assert assigned_df.where(F.col("text").isNull()).first().n_words == 0


def test_languages_outside_initial_sample_have_own_mean_vector(spark):
    common_rows = [
        (n, "the of and " + ["goal", "oven"][n % 2], "common") for n in range(20_000)
    ]
    rare_rows = [(20_000 + n, f"word{n}", f"rare{n}") for n in range(30)]
    model = TopicModel.train(documents(spark, common_rows + rare_rows), topics=2)
    averages = dict(zip(model.languages.to_pylist(), model.averages))
    assert averages.keys() == {lang for *_, lang in common_rows + rare_rows}
    for *_, lang in rare_rows:
        assert sorted(averages[lang])[-2:] == approx([0, 1])


def test_topics_converge_on_full_corpus_despite_poor_initialization(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"word{n}" for n in range(200)]
    topic_words = [words[:130], words[70:]]
    rows = [
        (n, " ".join(rng.choices(topic_words[n % 2], k=40)), "a") for n in range(600)
    ]
    input_df = documents(spark, rows)
    monkeypatch.setattr(topics, "START_DOCUMENTS", 2)
    model = TopicModel.train(input_df, topics=2)
    assignments = collect_sorted(
        model.assign(input_df).selectExpr("doc_id % 2", "topic").distinct()
    )
    assert assignments in ([(0, 0), (1, 1)], [(0, 1), (1, 0)])
    assert (
        TopicModel.train(input_df.repartition(3), topics=2).centroids == model.centroids
    ).all()


def test_sample_corpus_mixture_meets_tempered_targets(spark, corpus):
    result_pdf = queries.source_mixture(spark, corpus.folder).toPandas()
    result_pdf = result_pdf.rename(columns={"n_words": "n_tokens"})
    assert len(result_pdf) == corpus.documents().count()
    for column in TARGETS:
        tempered = {
            value: share**0.7
            for value, share in compute_shares(result_pdf, column, 1).items()
        }
        expected = {
            value: weight / sum(tempered.values()) for value, weight in tempered.items()
        }
        assert compute_shares(result_pdf, column, result_pdf.probability) == approx(
            expected, abs=0.02
        )
