"""Tests that the Jaccard similarity join matches a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import queries
from aislewise.llm.jaccard import voronoi
from aislewise.llm.jaccard.join import drop_near_duplicates, similarity_join
from aislewise.llm.jaccard.regions import join_regions
from aislewise.llm.jaccard.shingles import Similarity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.samples import collect_sorted


def brute_force(texts: dict[int, str | None], similarity: Similarity) -> list[tuple]:
    shingles, shingle_size = {}, similarity.words
    for key, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
        shingles[key] = {tuple(words[i : i + shingle_size]) for i in starts}
    components = {key: {key} for key in shingles}
    degrees = Counter()
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        overlap = len(set_a & set_b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(set_a) + len(set_b) - overlap
        ):
            degrees.update([a, b])
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )
    return sorted(
        (key, len(shingles[key]), min(components[key]), degrees[key])
        for key in shingles
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [f"w{rng.randrange(50)}"]
    return " ".join(words)


def make_near_duplicate_texts(
    seed: int, count: int, size: int, words: int = 50
) -> list[str]:
    """Generate text clusters by randomly editing earlier members, so distances vary widely."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        cluster = [random_text(rng, words)]
        while len(cluster) < size:
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randrange(3))
            )
        texts += cluster
    return texts


def make_single_region_table(texts: list[str], similarity: Similarity) -> pa.Table:
    count = len(texts)
    return pa.table(
        {
            "region": ["all"] * count,
            "node": range(count),
            "copies": [1] * count,
            "marks": pa.array([[]] * count, pa.list_(pa.string())),
            "shingles": similarity.sets(pa.array(texts)).to_lists(),
        }
    )


def assert_all_links_once(
    actual: pa.Table, texts: list[str], similarity: Similarity
) -> None:
    expected = brute_force(dict(enumerate(texts)), similarity)
    degrees = Counter()
    for row in actual.to_pylist():
        degrees[row["node"]] += row["links"]
        assert expected[row["node"]][2] == expected[row["reached"]][2]
    assert [degrees[row[0]] for row in expected] == [row[3] for row in expected]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 10**6), st.integers(1, 6), st.integers(1, 5), st.integers(30, 100)
)
def test_recursive_partitioning_finds_each_pair_once(seed, count, words, percent):
    texts = make_near_duplicate_texts(seed, count, 90 // count, words=25)
    similarity = Similarity(words, percent)
    actual = voronoi.join_region(
        make_single_region_table(texts, similarity), similarity
    )
    assert_all_links_once(actual, texts, similarity)


def test_pivots_separate_unrelated_clusters():
    similarity = Similarity(4, 85)
    shingles = similarity.sets(
        pa.array(make_near_duplicate_texts(1, count=6, size=20, words=200))
    )
    pivots = voronoi.select_pivots(
        shingles.take(np.arange(0, 120, 10)), similarity.radius
    )
    region_sizes = voronoi.compute_memberships(shingles, pivots, similarity.radius).sum(
        axis=0
    )
    assert region_sizes.tolist() == [0] + [20] * 6


def test_oversized_regions_are_split_and_tiled(spark):
    rng = random.Random(3)
    similarity = Similarity(3, 80)
    original = random_text(rng, 80)
    texts = make_near_duplicate_texts(2, count=5, size=40) + [
        apply_random_edits(rng, original, 1 + n % 3) for n in range(150)
    ]
    members_df = spark.createDataFrame(make_single_region_table(texts, similarity))
    assert_all_links_once(
        join_regions(members_df, similarity, 30).toArrow(), texts, similarity
    )


@pytest.mark.parametrize(
    ("similarity", "task_members"), [(Similarity(4, 85), 25), (Similarity(1, 50), 999)]
)
def test_similarity_join_matches_brute_force(spark, similarity, task_members):
    rng = random.Random(5)
    passage = random_text(rng, 120)
    long_text = random_text(rng, 60_000)
    distinct_words = [f"n{n}" for n in range(23)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *make_near_duplicate_texts(4, count=8, size=12),
        long_text,
        apply_random_edits(rng, long_text, 300),
    ]
    texts += [apply_random_edits(rng, passage, n % 4) for n in range(120)]
    texts += [f"{passage} {random_text(rng, n)}" for n in range(0, 120, 4)]
    texts += [" ".join(distinct_words[:size]) for size in (23, 20, 19)]
    texts += ["A b", "a\tB ", "b a", "É", "é"]
    texts_by_id = {
        (n - 50) * 2**33: text for n, text in enumerate(rng.sample(texts, len(texts)))
    }
    input_df = with_conflicting_columns(
        documents(spark, texts_by_id.items()), "node", "component_id", "shingles"
    )
    result_df = similarity_join(input_df, similarity, task_members)
    assert collect_sorted(result_df) == brute_force(texts_by_id, similarity)


def test_deduplication_keeps_one_document_per_cluster(spark):
    rng = random.Random(6)
    text = random_text(rng, 100)
    other_text = random_text(rng, 100)
    rows = [
        (9, text),
        (3, apply_random_edits(rng, text, 1)),
        (4, other_text),
        (4, other_text),
        (4, ""),
        (5, other_text),
    ]
    rows += [(6, None), (7, ""), (None, text), (None, text)]
    input_df = with_conflicting_columns(
        documents(spark, rows), "component_id", "is_repeated"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    expected = [
        (None, text),
        (None, text),
        rows[1],
        (4, other_text),
        (6, None),
        (7, ""),
    ]
    assert collect_sorted(deduplicated_df.select("doc_id", "text")) == expected


def test_sample_corpus_components_match_brute_force(spark, corpus):
    texts = dict(corpus.documents().select("doc_id", "text").collect())
    actual = collect_sorted(queries.jaccard_components(spark, corpus.folder))
    assert actual == brute_force(texts, Similarity(4, 85))
    assert any(row[0] != row[2] for row in actual)
