"""Classify each line of a document as good or bad, and aggregate into a document score."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.draws import SEED, hash_uniform
from aislewise.llm.common.frames import (
    bounded_sample,
    join_ids,
    sanitize_text,
    with_computed_columns,
)
from aislewise.llm.common.ragged import Ragged
from aislewise.llm.quality.chain import LinearChainCrf
from aislewise.llm.quality.lines import FEATURES, extract_line_features
from aislewise.sources.scratch import materialize

TRAINING_DOCUMENTS = 5000
TRAINING_LINES = 100_000

_SCORES_DDL = (
    "score double, lines array<struct<line_no int, p_good double, is_good boolean>>"
)


@dataclass(frozen=True)
class QualityClassifier:
    """A conditional random field (CRF) that treats each document as a sequence of lines."""

    field: LinearChainCrf

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_documents: int = TRAINING_DOCUMENTS,
        max_lines: int = TRAINING_LINES,
        seed: int = SEED,
    ) -> QualityClassifier:
        """Train on at most ``max_documents`` labelled documents and ``max_lines`` lines in total.

        ``labels`` has ``doc_id`` and a ``quality`` of 1 or 0, which each line of the document
        inherits. Documents are concatenated in pairs so the CRF also sees label transitions.
        Invalid or conflicting labels and null ids are ignored, and duplicate ids keep the greatest
        text. With no labelled lines, every line is good with probability 0.5.
        """
        valid_labels = labels.where(
            F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
        )
        mean_labels = valid_labels.groupBy("doc_id").agg(
            F.avg("quality").alias("quality")
        )
        consistent_labels = mean_labels.where(F.col("quality").isin(0, 1))
        matched_labels = consistent_labels.join(
            documents.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sampled_labels = bounded_sample(
            materialize(matched_labels, "labels"), "doc_id", max_documents, seed
        )
        texts = join_ids(documents.select("doc_id", "text"), sampled_labels, "doc_id")
        featurised = with_computed_columns(
            texts.groupBy("doc_id", "quality").agg(F.max("text").alias("text")),
            sanitize_text(),
            _flat_features,
            "n_lines long, features array<float>",
        )
        sort_key = hash_uniform(seed, "doc_id").alias("order")
        sample = materialize(
            featurised.select(sort_key, "quality", "n_lines", "features"), "lines"
        )
        table = _collect_up_to_line_limit(sample, max_lines)

        line_counts = table["n_lines"].to_numpy()
        features = (
            Ragged.from_lists(table["features"])
            .values.astype(float)
            .reshape(-1, len(FEATURES))
        )
        pair_sizes = (
            np.pad(line_counts, (0, len(line_counts) % 2)).reshape(-1, 2).sum(axis=1)
        )
        pairs = Ragged.from_sizes(features, pair_sizes)
        return cls(
            LinearChainCrf.fit(
                pairs, np.repeat(table["quality"].to_numpy() == 1, line_counts)
            )
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add per-line predictions (``lines``) and a ``score`` from 0 to 1 for the full ``text``.

        For each non-blank line, ``lines`` holds its zero-based ``line_no``, its marginal
        probability ``p_good``, and ``is_good`` (``p_good >= 0.5``). The score is the mean of the
        marginals weighted by line length, or 0 for null or blank text. It depends only on the
        text, so duplicate rows get the same score.
        """
        return with_computed_columns(
            documents, sanitize_text(), self._score_block, _SCORES_DDL
        )

    def _score_block(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        line_numbers, line_lengths, features = extract_line_features(texts)
        p_good = self.field.marginals(Ragged(features, line_numbers.offsets))
        scores = line_numbers.sums(p_good * line_lengths) / np.maximum(
            line_numbers.sums(line_lengths), 1
        )
        columns = [line_numbers.values, p_good, p_good >= 0.5]
        predictions = pa.StructArray.from_arrays(
            columns, ["line_no", "p_good", "is_good"]
        )
        return scores.clip(0, 1), Ragged(predictions, line_numbers.offsets).to_lists()


def _flat_features(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    line_numbers, _, features = extract_line_features(texts)
    return (
        line_numbers.sizes,
        Ragged(features.ravel(), line_numbers.offsets * len(FEATURES)).to_lists(),
    )


def _collect_up_to_line_limit(sample: DataFrame, max_lines: int) -> pa.Table:
    """Collect whole documents in sample order, up to ``max_lines`` lines in total."""
    eligible = sample.where(F.col("n_lines").between(1, max_lines))
    line_counts = eligible.select("order", "n_lines").toArrow().sort_by("order")
    within_limit = np.cumsum(line_counts["n_lines"].to_numpy()) <= max_lines
    cutoff = float(line_counts["order"].to_numpy()[within_limit].max(initial=-1))
    return eligible.where(F.col("order") <= cutoff).toArrow().sort_by("order")
