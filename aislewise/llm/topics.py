"""Topic clustering for an unlabelled corpus, so that it can be mixed by topic.

Topics are spherical k-means clusters of hashed word counts. Features are centred on the mean of
their language first; otherwise the documents would simply cluster by language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.draws import SEED
from aislewise.llm.common.frames import (
    bounded_sample,
    iter_blocks,
    sanitize_text,
    with_computed_columns,
)
from aislewise.llm.common.text import split_words, hash_strings
from aislewise.llm.common.vectors import fit_centroids, l2_normalise
from aislewise.recommender.kernels import to_arrow_column, to_numpy_matrix
from aislewise.sources.scratch import materialize, short_lived_scratch

TOPICS = 8
WORD_BUCKETS = 256
START_DOCUMENTS = 2000
STARTS = 5
# Convergence tolerance: stop once an iteration improves the objective by at most this fraction.
SETTLED_GAIN = 0.001
PRECISION = 2**20
# Kept small because each block of counts expands into several matrices of twice its size.
COUNT_BLOCK_BYTES = 2**18


@dataclass(frozen=True)
class TopicModel:
    """K-means topic model. ``averages`` has one row per language, then one for null or unknown."""

    languages: pa.Array
    averages: np.ndarray
    centroids: np.ndarray

    @classmethod
    def train(
        cls, documents: DataFrame, topics: int = TOPICS, seed: int = SEED
    ) -> TopicModel:
        """Compute per-language means over all documents, then run k-means until convergence.

        Sampling is used only to initialise the centroids. Texts are read once, and iterations use
        the materialized word counts. Empty input produces a single topic.
        """
        with short_lived_scratch(documents.sparkSession):
            inputs = documents.select("doc_id", *_input_columns())
            counts_df = with_computed_columns(
                inputs, F.col("text"), _pack_word_counts, "counts binary"
            )
            counts_df = materialize(counts_df.drop("text"), "word-counts")
            model, objective = cls._started(counts_df, topics, seed), 0.0
            while True:
                prev_objective = objective
                model, objective = model._refitted(counts_df.drop("doc_id"))
                if objective - prev_objective <= SETTLED_GAIN * objective:
                    return model

    def assign(
        self, documents: DataFrame, topic: str = "topic", words: str = "n_words"
    ) -> DataFrame:
        """Add the nearest topic id (lowest on ties) and the word count for each full text.

        Null text is treated as empty. Null and unknown ``lang`` values are treated as one language.
        """

        def predict_block(block: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
            counts = _word_counts(block.field("text"))
            return self._nearest(
                self._centred(counts, block.field("lang"))
            ), counts.sum(axis=1)

        return with_computed_columns(
            documents,
            F.struct(*_input_columns()),
            predict_block,
            f"{topic} int, {words} long",
        )

    @classmethod
    def _started(cls, counts_df: DataFrame, topics: int, seed: int) -> TopicModel:
        model = cls(
            *_language_averages(counts_df.drop("doc_id")), np.zeros((1, WORD_BUCKETS))
        )
        sample = bounded_sample(counts_df, "doc_id", START_DOCUMENTS, seed).toArrow()
        if not len(sample):
            return model
        centred = model._centred(_unpack_word_counts(sample["counts"]), sample["lang"])
        # Use several restarts: one run may pick near-duplicate centroids that never separate.
        points = l2_normalise(centred)
        candidates = (
            l2_normalise(fit_centroids(points, topics, seed + n)) for n in range(STARTS)
        )
        best = max(
            candidates, key=lambda centroids: (centred @ centroids.T).max(axis=1).sum()
        )
        return replace(model, centroids=best)

    def _centred(
        self, counts: np.ndarray, langs: pa.Array | pa.ChunkedArray
    ) -> np.ndarray:
        return _word_profiles(counts) - self.averages[_rows(langs, self.languages)]

    def _nearest(self, centred: np.ndarray) -> np.ndarray:
        return (centred @ self.centroids.T).argmax(axis=1)

    def _refitted(self, counts_df: DataFrame) -> tuple[TopicModel, float]:
        """Run one k-means iteration; return the model and the sum of document-centroid dot products.

        Sums use fixed-point integers, so the result does not depend on partitioning.
        """
        shape = self.centroids.shape

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape, np.int64)
            for counts, langs in _iter_count_blocks(batches):
                centred = self._centred(counts, langs)
                sums += _fixed_point_sums(centred, self._nearest(centred), len(sums))
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "total": sums[sums != 0]}
            )

        partial_sums = counts_df.mapInArrow(sum_partition, "cell long, total long")
        cells, totals = partial_sums.groupBy("cell").sum("total").toArrow().columns
        sums = np.zeros(shape)
        sums.flat[cells.to_numpy()] = totals.to_numpy()
        objective = np.linalg.norm(sums, axis=1).sum() / PRECISION
        return replace(self, centroids=l2_normalise(sums)), objective


def _input_columns() -> tuple[Column, Column]:
    return sanitize_text().alias("text"), F.col("lang").cast("string").alias("lang")


def _rows(langs: pa.Array | pa.ChunkedArray, known_langs: pa.Array) -> np.ndarray:
    return np.asarray(pc.index_in(langs, known_langs).fill_null(len(known_langs)))


def _language_averages(counts_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted languages and their mean feature vectors, with a final row for null."""

    def sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts, langs in _iter_count_blocks(batches):
            block_langs = pc.unique(langs)
            with_ones = np.insert(_word_profiles(counts), 0, 1, axis=1)
            sums = _fixed_point_sums(
                with_ones, _rows(langs, block_langs), len(block_langs)
            )
            yield pa.record_batch({"lang": block_langs, "sums": to_arrow_column(sums)})

    partial_sums = counts_df.mapInArrow(sum_blocks, "lang string, sums array<long>")
    cells = (
        partial_sums.select("lang", F.posexplode("sums"))
        .groupBy("lang", "pos")
        .sum("col")
    )
    langs, positions, totals = cells.toArrow().columns
    languages = pc.unique(langs).drop_null().sort()
    sums = np.zeros((len(languages) + 1, 1 + WORD_BUCKETS))
    sums[_rows(langs, languages), positions.to_numpy()] = totals.to_numpy()
    return languages, sums[:, 1:] / np.maximum(sums[:, :1], 1)


def _fixed_point_sums(
    rows: np.ndarray, group_ids: np.ndarray, count: int
) -> np.ndarray:
    """Sum the rows in each of ``count`` groups, in fixed-point units of 1 / ``PRECISION``."""
    is_member = np.arange(count)[:, None] == group_ids
    return (is_member @ np.rint(PRECISION * rows)).astype(np.int64)


def _word_counts(texts: pa.Array) -> np.ndarray:
    """Count each text's words per hash bucket."""
    vocabulary, words = split_words(texts)
    buckets = (hash_strings(pc.utf8_lower(vocabulary)) % WORD_BUCKETS).astype(np.int64)
    flat_indices = words.owners() * WORD_BUCKETS + buckets[words.values]
    return np.bincount(flat_indices, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )


def _word_profiles(counts: np.ndarray) -> np.ndarray:
    """Return the square root of each text's relative word frequency per bucket."""
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _pack_word_counts(texts: pa.Array) -> tuple[list[bytes]]:
    """Pack each text's counts into one binary value to avoid per-element conversion in Spark."""
    return ([row.tobytes() for row in _word_counts(texts).astype("<i4")],)


def _unpack_word_counts(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(np.asarray(packed)), "<i4").reshape(-1, WORD_BUCKETS)


def _iter_count_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    for batch in batches:
        for block in iter_blocks(batch, COUNT_BLOCK_BYTES):
            yield _unpack_word_counts(block["counts"]), block["lang"]
