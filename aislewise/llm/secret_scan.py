"""Detect and redact credentials using only built-in Spark functions.

Three regex rules match password assignments, access keys and long hexadecimal strings. Any other
long token is flagged if it is much more likely under a character Markov model of random strings
than under one of ordinary identifiers. Scanning is a single projection, needing no shuffle or id.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.common.arrays import let, find_matches_with_offsets, prefix_scan
from aislewise.llm.common.frames import bounded_sample


class Rule(NamedTuple):
    """A regex whose ``group`` ends the match and captures a secret of length >= ``min_chars``."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


SECRET_NAMES = "password|passwd|secret|token|api_?key"
ASSIGNMENT = Rule(
    "assign",
    rf"""(?i)({SECRET_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    min_chars=6,
)
# A prefilter that matches every assignment. It is cheap, as names are only checked before : or =.
ASSIGNMENT_SIGN = rf"""[:=](?<=(?i:{SECRET_NAMES}|["'\x20]).)"""
# Every match of these rules is contained in a match of TOKEN_PATTERN.
TOKEN_RULES = (Rule("access", r"AKIA[A-Z0-9]{16,}"), Rule("hex", r"[0-9a-f]{24,}"))
RULES = (ASSIGNMENT, *TOKEN_RULES)
RANDOM = "random"
KINDS = (*(rule.kind for rule in RULES), RANDOM)

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
# Java's regex engine uses a lookup table for listed characters, but tests ranges one by one.
TOKEN_PATTERN = f"[{ALPHABET}]{{16,}}"
# Interpolation weight of character-class transitions, which smooth over unseen bigrams.
CLASS_WEIGHT = 0.3
# Minimum log-likelihood ratio, total and per character, to classify a token as random.
MIN_RATIO, MIN_RATIO_PER_CHAR = 10.0, 0.35
TRAINING_DOCUMENTS = 200
PLACEHOLDER = "[REDACTED]"

_ANY_RULE = "|".join(f"(?:{rule.pattern})" for rule in RULES)


@dataclass(frozen=True)
class SecretScanner:
    """``log_ratios`` holds log P(next | random) - log P(next | ordinary) per character bigram."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> SecretScanner:
        """Fit both models to the character bigrams of every ``sample``, labelled by ``is_random``.

        Rows with nulls and characters outside ``ALPHABET`` are ignored. Unless both labels have
        samples, only the regex rules detect secrets. At most two counts per bigram are collected.
        """
        bigrams = samples.select(
            "is_random", F.explode(_bigram_indices(F.col("sample"))).alias("pair")
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, bigram, count in (
            bigrams.dropna().groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][divmod(bigram, len(ALPHABET))] = count
        if not all(counts.values()):
            return cls((0.0,) * len(ALPHABET) ** 2)
        probs = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
            strict=True,
        )
        return cls(
            tuple(
                round(math.log(p_random / p_ordinary), 3)
                for p_random, p_ordinary in probs
            )
        )

    def log_ratio(self, token: Column) -> Column:
        """Return the random-versus-identifier log-likelihood ratio of ``token``, in nats."""
        table = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        bigrams = _bigram_indices(token)
        scores = let(
            table,
            lambda ratios: F.transform(bigrams, lambda bigram: F.get(ratios, bigram)),
        )
        return F.aggregate(scores, F.lit(0.0), lambda acc, x: F.coalesce(acc + x, acc))

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add ``secrets``: the ``kind``, ``start`` and ``end`` of each secret in the full ``text``.

        Offsets are zero-based, end-exclusive code point indices; assignment spans include the name.
        Spans of different kinds may overlap, and are sorted by start and then by ``KINDS`` order.
        Null or empty text gives an empty array, and duplicate rows get identical results.
        """
        return documents.withColumn("secrets", self._secrets(with_names=True))

    def redact(self, documents: DataFrame, placeholder: str = PLACEHOLDER) -> DataFrame:
        """Replace each run of adjacent or overlapping secrets in ``text`` with ``placeholder``.

        For assignments, only the value is redacted. Null text stays null.
        """
        text = F.col("text")

        def redact_text(secrets: Column) -> Column:
            redacted = _redact_spans(text, secrets, placeholder)
            return F.when(F.size(secrets) > 0, redacted).otherwise(text)

        return documents.withColumn(
            "text", let(self._secrets(with_names=False), redact_text)
        )

    def _secrets(self, with_names: bool) -> Column:
        text = F.coalesce("text", F.lit(""))
        kind_names = F.lit(list(KINDS))

        def decode_kind(span: Column) -> Column:
            kind = F.get(kind_names, span["kind"]).alias("kind")
            return F.struct(
                kind, span["start"].alias("start"), span["end"].alias("end")
            )

        def apply_prefilter(pattern: str, *spans: Column) -> Column:
            return F.when(text.rlike(pattern), F.concat(*spans)).otherwise(F.array())

        assignment_spans = apply_prefilter(
            ASSIGNMENT_SIGN, _find_rule_spans(text, ASSIGNMENT, with_names)
        )
        rule_spans = (_find_rule_spans(text, rule, with_names) for rule in TOKEN_RULES)
        token_spans = apply_prefilter(
            TOKEN_PATTERN, *rule_spans, self._random_spans(text)
        )
        return F.transform(
            F.sort_array(F.concat(assignment_spans, token_spans)), decode_kind
        )

    def _random_spans(self, text: Column) -> Column:
        def is_random(match: Column) -> Column:
            token = match["found"]
            threshold = F.greatest(
                F.lit(MIN_RATIO), MIN_RATIO_PER_CHAR * F.length(token)
            )
            return ~token.rlike(f"^(?:{_ANY_RULE})$") & (
                self.log_ratio(token) >= threshold
            )

        tokens = F.filter(find_matches_with_offsets(text, TOKEN_PATTERN), is_random)
        return F.transform(
            tokens, lambda match: _make_span(RANDOM, match["found"], match["end"])
        )


def build_training_samples(
    documents: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> DataFrame:
    """Generate synthetic labelled samples from at most ``max_documents`` unlabelled documents.

    Negative samples are corpus words joined in common identifier styles, so the scanner adapts to
    the corpus's languages, plus single-character runs as in separator lines and masked values.
    Positive (random) samples are digests of the words in common encodings.
    """
    texts = bounded_sample(documents.select("doc_id", "text"), "doc_id", max_documents)
    words = F.regexp_replace(
        F.regexp_replace("text", _ANY_RULE, " "), r"[^\p{L}0-9]+", " "
    )
    phrase = F.explode(
        F.regexp_extract_all(words, F.lit(r"\S+(?: \S+){0,2}"), 0)
    ).alias("phrase")
    phrases = texts.select(phrase).withColumn("digest", F.sha2("phrase", 256))

    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    def choose_sample(styles: list[Column], is_random: bool) -> Column:
        index = F.pmod(F.hash("phrase"), F.lit(len(styles))) + 1
        return F.struct(
            F.elt(index, *styles).alias("sample"), F.lit(is_random).alias("is_random")
        )

    lower = F.lower("phrase")
    checksum = F.crc32("phrase").cast("string")
    identifiers = [
        join_words(lower, "_"),
        join_words(lower, "-"),
        join_words(F.col("phrase"), "/"),
        join_words(F.upper("phrase"), "_"),
        join_words(F.initcap("phrase"), ""),
        F.concat(join_words(F.initcap("phrase"), ""), F.right(checksum, F.lit(2))),
        F.concat(
            join_words(lower, "_"), F.regexp_replace(checksum, r"(\d{1,4})", "-$1")
        ),
        F.repeat(
            F.substring(F.lit(ALPHABET), F.crc32("phrase") % len(ALPHABET) + 1, 1), 8
        ),
    ]
    base64 = F.left(F.base64(F.unhex("digest")), F.lit(24))
    alphanumeric = F.translate(base64, "+/", "")
    keys = [
        F.left("digest", F.lit(24)),
        base64,
        F.translate(base64, "+/", "-_"),
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    ]
    return phrases.select(
        F.inline(F.array(choose_sample(identifiers, False), choose_sample(keys, True)))
    )


def _bigram_indices(token: Column) -> Column:
    """Return each bigram's index in the flattened transition matrix; null outside the alphabet."""

    def encode_bigrams(codes: Column) -> Column:
        def to_flat_index(first: Column, second: Column) -> Column:
            return F.when((first >= 0) & (second >= 0), first * len(ALPHABET) + second)

        return F.zip_with(codes, F.slice(codes, 2, F.size(codes)), to_flat_index)

    codes = F.transform(
        F.split(token, ""), lambda c: F.position(c, F.lit(ALPHABET)) - 1
    )
    return let(codes, encode_bigrams)


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return P(next | current) for every bigram in the alphabet, with character-class backoff."""
    classes = [characters for characters in CHARACTER_CLASSES for _ in characters]
    char_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (first, second), count in counts.items():
        char_totals[first] += count
        class_totals[classes[first]] += count
        class_transitions[classes[first], classes[second]] += count

    def estimate_probability(first: int, second: int) -> float:
        smoothed_count = class_transitions[classes[first], classes[second]] + 1
        p_backoff = smoothed_count / (
            class_totals[classes[first]] + len(CHARACTER_CLASSES)
        )
        p_backoff /= len(classes[second])
        p_bigram = (counts[first, second] + p_backoff) / (char_totals[first] + 1)
        return (1 - CLASS_WEIGHT) * p_bigram + CLASS_WEIGHT * p_backoff

    return [
        estimate_probability(*bigram)
        for bigram in product(range(len(ALPHABET)), repeat=2)
    ]


def _make_span(kind: str, secret: Column, end: Column) -> Column:
    start = end - F.length(secret)
    kind_index = F.lit(KINDS.index(kind))
    return F.struct(start.alias("start"), kind_index.alias("kind"), end.alias("end"))


def _find_rule_spans(text: Column, rule: Rule, with_names: bool) -> Column:
    def extract_secret(match: Column) -> Column:
        return F.regexp_extract(match["found"], rule.pattern, rule.group)

    def to_span(match: Column) -> Column:
        return _make_span(
            rule.kind,
            match["found"] if with_names else extract_secret(match),
            match["end"],
        )

    matches = find_matches_with_offsets(text, rule.pattern)
    return F.transform(
        F.filter(matches, lambda m: F.length(extract_secret(m)) >= rule.min_chars),
        to_span,
    )


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with ``placeholder``, slicing UTF-32 bytes to avoid rescanning the text."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a byte-order mark so the decoder does not strip one that is part of the text.
            bom = F.unhex(F.lit("0000FEFF"))
            byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(bom, byte_slice), "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = F.get(max_ends, index)
            segment = F.concat(slice_text(prev_end, span["start"]), F.lit(placeholder))
            return F.when((index == 0) | (span["start"] > prev_end), segment)

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    max_ends = prefix_scan(spans["end"], lambda a, b: F.greatest(a, b))
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: build_redacted_text(utf32, ends)),
    )
