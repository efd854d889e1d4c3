"""Identify a document's languages and their proportions with a mixture model.

Each language is a distribution over hashed character n-grams, estimated from all labelled
documents. A text is split into short passages, each assumed to be in a single language.
Expectation-maximisation fits the proportions of a set of languages to the passages, and the set
with the best penalised likelihood is reported (after Lui, Lau and Baldwin, "Automatic detection
and language identification of multilingual documents", 2014).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.common.frames import (
    BLOCK_BYTES,
    iter_blocks,
    limit_arrow_batch_bytes,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from aislewise.llm.common.ragged import Ragged, split_runs
from aislewise.llm.common.text import (
    HASH_MULTIPLIER,
    categories,
    code_points,
    split_words,
)
from aislewise.sources.scratch import materialize

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 18
BUCKETS = 2**BUCKET_BITS
# The model uses 1 MB of memory per language in every task.
MAX_LANGUAGES = 256
LANGUAGE_BATCH_SIZE = 32
# Interpolation weight of the all-language background distribution, to smooth unseen n-grams.
SMOOTHING = 0.01
PASSAGE_LETTERS = 24
# Maximum log-likelihood loss, in nats, that a language can incur from a single passage.
WORST_FIT = 30.0
# Log-likelihood gain required for each additional language, on top of the BIC term.
LANGUAGE_PENALTY = 8.0
EM_ITERATIONS = 12
MIN_SCORE = 0.4


@dataclass(frozen=True)
class LanguageModel:
    """Hashed character n-gram model for language identification.

    ``log_likelihoods`` has one column per language, one row per bucket and a final row of zeros.
    """

    languages: tuple[str, ...]
    log_likelihoods: np.ndarray

    @classmethod
    def train(cls, documents: DataFrame) -> LanguageModel:
        """Train on n-gram counts from the full ``text`` of every document with a ``lang`` label.

        Languages whose texts contain no letters are skipped. Raises ``ValueError`` if there are
        more than ``MAX_LANGUAGES`` languages, which bounds the data collected to the driver.
        """
        limit_arrow_batch_bytes(documents.sparkSession)
        labelled = documents.select(
            F.col("lang").cast("string"), sanitize_text().alias("text")
        )
        task_counts = labelled.dropna().mapInArrow(
            _count_ngrams, "lang string, bucket long, n long"
        )
        totals = task_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        totals = materialize(totals, "ngrams")
        if totals.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")

        table = totals.toArrow()
        languages = pc.unique(table["lang"]).sort()
        counts = np.zeros((BUCKETS, len(languages)))
        lang_indices = pc.index_in(table["lang"], languages).to_numpy()
        counts[table["bucket"].to_numpy(), lang_indices] = table["n"].to_numpy()
        probs = counts / counts.sum(axis=0)
        background = (probs.sum(axis=1, keepdims=True) + 1 / BUCKETS) / (
            len(languages) + 1
        )
        # Each letter appears in n-grams of every length, so rescale to avoid overcounting it.
        loglik = (
            np.log((1 - SMOOTHING) * probs + SMOOTHING * background) / LONGEST_NGRAM
        )
        return cls(
            tuple(languages.to_pylist()),
            np.pad(loglik, [(0, 1), (0, 0)]).astype(np.float32),
        )

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add ``languages``, the primary language ``lang_pred`` and ``score`` from the full ``text``.

        ``languages`` lists each selected language with its share of the letters, sorted by share
        descending and then by name. ``score`` is the primary language's share times the probability
        that its passages are in that language. Null texts and texts with no letters get ``und``, 0
        and an empty list, as do all texts if the model is empty. Duplicate rows get equal results.
        """
        return self._with_mixtures(documents, "lang_pred", "score", "languages")

    def keep_identified(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to documents scoring at least ``min_score`` and set ``lang`` to the prediction.

        Documents predicted as ``und`` are always dropped.
        """
        score_col = temp_column_name()
        languages_col = temp_column_name()
        scored = self._with_mixtures(documents, "lang", score_col, languages_col)
        identified = scored.where(
            (F.col("lang") != UNDETERMINED) & (F.col(score_col) >= min_score)
        )
        return identified.drop(score_col, languages_col)

    def _with_mixtures(
        self, df: DataFrame, pred_col: str, score_col: str, languages_col: str
    ) -> DataFrame:
        ddl = f"{pred_col} string, {score_col} double, {languages_col} array<struct<lang string, share double>>"
        block_bytes = BLOCK_BYTES // (len(self.languages) // 8 + 1)
        return with_computed_columns(
            df, sanitize_text(), self._mixtures, ddl, block_bytes
        )

    def _mixtures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        labels = np.array([*self.languages, UNDETERMINED])
        primary = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        shares = np.zeros((len(texts), len(self.languages)))
        passages = self._passages(texts)
        non_empty = np.flatnonzero(passages.letters.sizes)
        if self.languages and len(non_empty):
            passages = passages.take(non_empty)
            shares[non_empty] = passages.select_languages()
            primary[non_empty] = shares[non_empty].argmax(axis=1)
            scores[non_empty] = shares[non_empty].max(axis=1) * passages.certainty(
                shares[non_empty]
            )

        order = np.argsort(-shares, kind="stable")
        sorted_shares = np.take_along_axis(shares, order, axis=1)
        nonzero = sorted_shares > 0
        entries = pa.StructArray.from_arrays(
            [pa.array(labels[order[nonzero]], pa.string()), sorted_shares[nonzero]],
            ["lang", "share"],
        )
        mixtures = Ragged.from_sizes(entries, nonzero.sum(axis=1)).to_lists()
        return labels[primary], scores.clip(0, 1), mixtures

    def _passages(self, texts: pa.Array) -> Passages:
        """Score each distinct word once, then sum the word scores for each passage."""
        vocabulary, words = split_words(texts)
        characters, buckets = _ngram_buckets(vocabulary)
        word_loglik = characters.sums(
            sum(self.log_likelihoods.take(b, axis=0) for b in buckets)
        )
        word_letters = characters.sums(_is_in_category(b"L")[characters.values])

        words = words.where(word_letters[words.values] > 0)
        letter_counts = word_letters[words.values]
        text_ids = words.owners()
        letter_offsets = np.append(0, np.cumsum(letter_counts))
        text_start = letter_offsets[words.starts][text_ids]
        spans = split_runs(
            text_start + (letter_offsets[:-1] - text_start) // PASSAGE_LETTERS
        )
        offsets = np.searchsorted(spans.offsets, words.offsets)
        loglik = spans.sums(word_loglik.take(words.values, axis=0)).astype(np.float64)
        loglik = np.maximum(
            loglik - loglik.max(axis=1, keepdims=True, initial=-np.inf), -WORST_FIT
        )
        return Passages(
            Ragged(loglik, offsets), Ragged(spans.sums(letter_counts), offsets)
        )


@dataclass(frozen=True)
class Passages:
    """Passage log-likelihoods and letter counts, grouped by text.

    Log-likelihoods are relative to each passage's most likely language.
    """

    logs: Ragged
    letters: Ragged

    def take(self, text_ids: np.ndarray) -> Passages:
        return Passages(self.logs.take(text_ids), self.letters.take(text_ids))

    def select_languages(self) -> np.ndarray:
        """Return each text's language proportions under its best-scoring set of languages.

        Languages are added greedily, ranked by their proportions in a fit over all languages. The
        relative log-likelihood cannot exceed 0, so the search stops early for a text once the
        penalty alone rules out beating its best score.
        """
        mono_loglik = self.logs.sums(self.logs.values)
        shares = np.eye(mono_loglik.shape[1])[mono_loglik.argmax(axis=1)]
        best = mono_loglik.max(axis=1)
        penalty = LANGUAGE_PENALTY + np.log(self.letters.sizes) / 2
        text_ids = np.flatnonzero(best < -penalty)
        full_mixture, _ = self.take(text_ids).fit(np.ones_like(mono_loglik[text_ids]))
        ranks = np.argsort(np.argsort(-full_mixture, kind="stable"))
        for n_extra in range(1, mono_loglik.shape[1]):
            can_improve = best[text_ids] < -n_extra * penalty[text_ids]
            text_ids = text_ids[can_improve]
            ranks = ranks[can_improve]
            fitted, loglik = self.take(text_ids).fit(ranks <= n_extra)
            penalised = loglik - n_extra * penalty[text_ids]
            improved = penalised > best[text_ids]
            text_ids = text_ids[improved]
            ranks = ranks[improved]
            shares[text_ids], best[text_ids] = fitted[improved], penalised[improved]
        return shares

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit each text's ``allowed`` languages by EM, returning proportions and log-likelihood."""
        likelihoods = np.exp(self.logs.values)
        text_ids = self.logs.owners()
        shares = _normalise_rows(allowed)
        for _ in range(EM_ITERATIONS):
            responsibilities = _normalise_rows(likelihoods * shares[text_ids])
            shares = _normalise_rows(
                self.logs.sums(responsibilities * self.letters.values[:, None])
            )
        return shares, self.logs.sums(
            np.log((likelihoods * shares[text_ids]).sum(axis=1))
        )

    def certainty(self, shares: np.ndarray) -> np.ndarray:
        """Return the primary language's posterior over all languages, given its assigned passages."""
        primary = shares.argmax(axis=1)[:, None]
        text_ids = self.logs.owners()
        responsibilities = _normalise_rows(np.exp(self.logs.values) * shares[text_ids])
        primary_weights = np.take_along_axis(
            responsibilities, primary[text_ids], axis=1
        )
        loglik = self.logs.sums(primary_weights * self.logs.values)
        posterior = _normalise_rows(np.exp(loglik - loglik.max(axis=1, keepdims=True)))
        return np.take_along_axis(posterior, primary, axis=1)[:, 0]


def _normalise_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)


@cache
def _is_in_category(*initials: bytes) -> np.ndarray:
    return np.isin(categories().astype("S1"), initials)


def _ngram_buckets(words: pa.Array) -> tuple[Ragged, list[np.ndarray]]:
    """Return the padded words and, per length, the bucket of the n-gram ending at each character.

    N-grams consist of lowercase letters and Unicode marks. Any other character is treated as a
    space and may appear only at either end. Positions where no n-gram ends get the sentinel
    bucket ``BUCKETS``.
    """
    space = pa.scalar(" ", words.type)
    empty = pa.scalar("", words.type)
    padded = code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(words), space, empty)
    )
    is_letter = _is_in_category(b"L", b"M")[padded.values]
    symbols = np.where(is_letter, padded.values, ord(" ")).astype(np.uint64)
    hashes = np.zeros_like(symbols)
    is_ngram = is_letter
    buckets = []
    for length in range(1, LONGEST_NGRAM + 1):
        hashes = (np.roll(hashes, 1) + symbols) * HASH_MULTIPLIER
        if length == 2:
            is_ngram = is_letter | np.roll(is_letter, 1)
        elif length > 2:
            is_ngram = is_ngram & np.roll(is_letter, length - 2)
        top_bits = (hashes >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        buckets.append(np.where(is_ngram, top_bits, BUCKETS))
    return padded, buckets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one task's partial n-gram counts by language and hash bucket."""
    totals = defaultdict(lambda: np.zeros(BUCKETS + 1, np.int64))

    def flush_counts() -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            nonzero = np.flatnonzero(counts[:BUCKETS])
            labels = pa.repeat(language, len(nonzero))
            yield pa.record_batch(
                {"lang": labels, "bucket": nonzero, "n": counts[nonzero]}
            )

    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for block in iter_blocks(texts):
                vocabulary, words = split_words(block)
                characters, buckets = _ngram_buckets(vocabulary)
                word_freqs = np.repeat(np.bincount(words.values), characters.sizes)
                counts = sum(
                    np.bincount(bucket, word_freqs, BUCKETS + 1) for bucket in buckets
                )
                totals[language] += counts.astype(np.int64)
            if len(totals) >= LANGUAGE_BATCH_SIZE:
                yield from flush_counts()
    yield from flush_counts()
