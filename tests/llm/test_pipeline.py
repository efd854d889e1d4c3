"""Per-stage and end-to-end tests for the corpus pipeline. Texts and passwords are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aislewise.llm import byte_bpe, queries
from aislewise.llm.corpus import tokenizer_path
from aislewise.session import run_concurrently
from aislewise.sources.scratch import materialize
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.samples import collect_sorted

RNG = random.Random(1)
CLEAN_DOCS = [
    (n, random_text(RNG, 100, lang), lang, "hot" if n % 2 else f"site{n % 8}")
    for n, lang in enumerate(RNG.choices(list(SYLLABLES), k=400))
]
DOCS_WITH_SECRETS = [
    (500 + n, f"{random_text(RNG, 60)} password=made-up-{n}", None, None)
    for n in range(20)
]
DUPLICATE_DOCS = [
    (600 + n, text + " more" * (n % 2), *rest) for n, text, *rest in CLEAN_DOCS[:30]
]
NON_ALPHABETIC_DOCS = [
    (700, None, "north", "hot"),
    (701, "", None, None),
    (702, "1 2 3", "east", "hot"),
]
ALL_DOCS = (
    CLEAN_DOCS
    + DOCS_WITH_SECRETS
    + DUPLICATE_DOCS
    + NON_ALPHABETIC_DOCS
    + CLEAN_DOCS[:3]
)


def ids(rows) -> list[int]:
    return sorted(row[0] for row in rows)


def test_stage_outputs_and_end_to_end_run(spark, tmp_path):
    stage_dfs = [documents(spark, ALL_DOCS)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], ""), "stage"))
    identified, deduplicated, redacted, mixed = (df.collect() for df in stage_dfs[1:5])

    assert ids(identified) == ids(
        CLEAN_DOCS + DOCS_WITH_SECRETS + DUPLICATE_DOCS + CLEAN_DOCS[:3]
    )
    assert {row.lang for row in identified if row.doc_id in ids(DOCS_WITH_SECRETS)} == {
        "north"
    }
    assert ids(deduplicated) == ids(redacted) == ids(CLEAN_DOCS + DOCS_WITH_SECRETS)
    assert sorted(row[:4] for row in redacted)[: len(CLEAN_DOCS)] == CLEAN_DOCS
    assert ids(row for row in redacted if row.text.endswith("=[REDACTED]")) == ids(
        DOCS_WITH_SECRETS
    )
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) < set(redacted)
    assert 0.5 < len(mixed) / len(redacted) < 0.7
    assert sum(row.source == "hot" for row in mixed) < 0.43 * len(mixed)

    vocabulary = byte_bpe.Vocabulary.load(tokenizer_path(queries.RANK_FILE))
    decoded_df = byte_bpe.decode(stage_dfs[-1], vocabulary)
    decoded_df = decoded_df.select("doc_id", F.col("decoded").cast("string"))
    assert collect_sorted(decoded_df) == sorted(row[:2] for row in mixed)
    corpus_dir = write_corpus(spark, tmp_path, ALL_DOCS)
    assert collect_sorted(corpus_pipeline.run(spark, corpus_dir)) == collect_sorted(
        stage_dfs[-1]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(spark, name, stage):
    edge_cases = [
        *EDGE_CASE_TEXTS,
        (None, None),
        (None, "no id"),
        (90, random_text(RNG, 100_000), "north", "hot"),
    ]
    input_df = documents(spark, edge_cases + CLEAN_DOCS[20:40] * 2)
    input_df = with_conflicting_columns(
        input_df, "score", "topic", "n_words", "secrets", "node", "n_tokens"
    )
    result_df = stage(spark, input_df, "")
    assert 0 < len(result_df.collect()) <= input_df.count()
    assert name == "byte_bpe" or result_df.dtypes == input_df.dtypes


def test_empty_input_returns_empty_results(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path)
    all_queries = [
        corpus_pipeline.run,
        queries.approximate_neighbours,
        queries.hamming_neighbours,
        queries.jaccard_components,
        queries.bpe_round_trip,
        queries.secret_spans,
        queries.token_counts,
        queries.source_mixture,
        queries.quality_scores,
        queries.license_labels,
        queries.language_mixtures,
    ]
    assert not any(
        run_concurrently(
            spark, lambda query: query(spark, corpus_dir).collect(), all_queries
        )
    )
