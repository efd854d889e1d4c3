"""Detect licence notices using prioritised regex rules.

A single-pass keyword prefilter selects the rules to evaluate for each text. Overlaps are resolved
by priority, with ties going to the enclosing match. This prevents "CC BY-NC-SA" from also being
reported as plain CC BY, or "GPL 3" as the unversioned GPL.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from aislewise.llm.common.frames import sanitize_text, with_computed_columns
from aislewise.llm.licenses.rules import RULES, Rule

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_SCAN_DDL = """n_words long, licenses array<struct<
    label string, first_word long, end_word long, confidence double, is_base boolean>>"""


class Match(NamedTuple):
    """A rule match spanning word offsets ``first_word`` (inclusive) to ``end_word`` (exclusive)."""

    first_word: int
    end_word: int
    rule: Rule


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each full ``text`` and add ``n_words`` and its ``licenses``, ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0. Each entry has
    a ``label``, ``first_word``, the exclusive ``end_word``, ``confidence`` and ``is_base``. Ties
    between matches go to the earlier rule. Null or empty text yields no words and no entries,
    and duplicate rows get identical results.
    """
    matcher = Matcher(rules)

    def scan_batch(texts: pa.Array) -> tuple[list[int], list[list[tuple]]]:
        word_counts, licenses = [], []
        for text in texts.cast(pa.large_binary()).to_pylist():
            words = text.translate(_NORMALISATION_TABLE).split()
            word_counts.append(len(words))
            matches = resolve_overlaps(list(matcher.matches(words)))
            licenses.append(
                [(r.label, *span, r.priority / 100, r.base) for *span, r in matches]
            )
        return word_counts, licenses

    return with_computed_columns(documents, sanitize_text(), scan_batch, _SCAN_DDL)


class Matcher:
    """Compiled licence rules, indexed by keyword."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = list(rules)
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated = defaultdict(list)
        for index, rule in enumerate(rules):
            self._gated[rule.keyword.encode()].append(index)
        self._keywords = frozenset(self._gated)

    def matches(self, words: list[bytes]) -> Iterator[Match]:
        """Yield all matches of the rules whose keyword appears in ``words``, in rule order."""
        keywords = self._keywords.intersection(words)
        text = b" %b " % b" ".join(words) if keywords else b""
        for index in sorted(
            index for keyword in keywords for index in self._gated[keyword]
        ):
            first_word = prev_start = 0
            for match in self._patterns[index].finditer(text):
                first_word += text.count(b" ", prev_start, match.start())
                prev_start = match.start()
                yield Match(
                    first_word, first_word + match[0].count(b" "), self._rules[index]
                )


def resolve_overlaps(matches: list[Match]) -> list[Match]:
    """Return the labelled matches that remain after overlap resolution, sorted by position.

    A match is dropped if it overlaps a retained match of higher priority or is contained in one of
    equal priority. Matches of base rules are never suppressed.
    """
    sorted_matches = sorted(
        matches, key=lambda m: (-m.rule.priority, m.first_word, -m.end_word)
    )
    retained, covered_positions = [], set()
    for _, priority_group in groupby(
        sorted_matches, key=lambda match: match.rule.priority
    ):
        max_end, group_positions = 0, set()
        for match in priority_group:
            span = range(match.first_word, match.end_word)
            if match.rule.base or (
                match.end_word > max_end and covered_positions.isdisjoint(span)
            ):
                retained.append(match)
                group_positions.update(span)
                max_end = max(max_end, match.end_word)
        covered_positions |= group_positions
    return sorted(
        (match for match in retained if match.rule.label), key=lambda match: match[:2]
    )
