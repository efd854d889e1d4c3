"""Tests that license notices are labelled by the most specific rule. The notices are synthetic."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm.__main__ import main
from aislewise.llm.licenses.rules import RULES, Rule
from aislewise.llm.licenses.scan import Match, Matcher, resolve_overlaps, scan_licenses
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.samples import collect_sorted

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "See https://www.apache.org/licenses/LICENSE-2.0": ["apache-2"],
    "Licensed under the Apache License,\n * Version 2.0": ["apache-2"],
    "the GNU General Public License": ["gpl"],
    "the GNU General Public License, version 3": ["gpl-3"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    """the GNU General Public License as published by the Free Software Foundation; either
    version 2 of the License, or (at your option) any later version""": [
        "gpl-2-or-later"
    ],
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": ["cc-by-nc-sa"],
    "CC BY-NC-ND 4.0": ["cc-by-nc", "cc-by-nc-nd"],
    "Use the ISC license or GPLv3. Tous droits réservés.": [
        "all-rights-reserved",
        "gpl-3",
        "isc",
    ],
    "This is not licensed under the GPL v3": [],
    "It is not released under the MIT License": ["mit"],
    "Submit licenses mit der Post to the Apache helicopter": [],
}
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_scan(text: str | None) -> tuple:
    raw_words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    words = [word.decode() for word in raw_words]
    labels_by_offset = {
        offset: label
        for phrase, label in PHRASES.items()
        for offset in range(len(words))
        if words[offset : offset + len(phrase.split())] == phrase.split()
    }
    offset_bounds = min(labels_by_offset, default=None), max(
        labels_by_offset, default=None
    )
    return (
        len(words),
        len(labels_by_offset),
        *offset_bounds,
        ",".join(sorted(set(labels_by_offset.values()))),
    )


def test_scan_licenses_assigns_expected_labels(spark):
    input_df = with_conflicting_columns(
        documents(spark, [*NOTICES, *EDGE_CASE_TEXTS * 2]), "licenses", "n_words"
    )
    scanned = scan_licenses(input_df).collect()
    labels = {
        row.text: sorted({match.label for match in row.licenses}) for row in scanned
    }
    assert len(scanned) == input_df.count()
    assert labels == NOTICES | dict.fromkeys(EDGE_CASE_TEXTS, [])


@settings(max_examples=1500, deadline=None, database=None)
@given(st.data())
def test_keyword_prefilter_has_no_false_negatives(data):
    rule = data.draw(st.sampled_from(RULES))
    phrase = data.draw(st.from_regex(rule.pattern.replace(r"\S", "x"), fullmatch=True))
    assert list(Matcher([rule]).matches(phrase.encode().split()))


def test_overlaps_are_resolved_by_priority_then_containment_then_order():
    def make_match(start, end, label, priority, base=False):
        return Match(start, end, Rule(label, "", "", priority, base))

    expected = [
        make_match(0, 4, "outer", 70),
        make_match(3, 6, "crossing", 70),
        make_match(10, 12, "strong", 90),
    ]
    expected += [
        make_match(11, 13, "base", 10, base=True),
        make_match(20, 22, "earlier", 50),
    ]
    suppressed = [
        make_match(1, 3, "inner", 70),
        make_match(8, 15, "weak", 70),
        make_match(20, 22, "later", 50),
    ]
    assert resolve_overlaps(expected + suppressed) == expected


def test_base_rule_results_match_reference_scan(spark, corpus, tmp_path):
    rng = random.Random(1)
    fragments = [
        *PHRASES,
        "CC-BY-NC",
        "Under\nthe_MIT",
        "license",
        "cc",
        "by",
        "2",
        "é",
        "\xa0",
        "sa",
    ]
    delimited = [
        fragment + separator for fragment in fragments for separator in (" ", ", ", "")
    ]
    texts = ["".join(rng.choices(delimited, k=30)) for _ in range(99)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by nc " * 50_000,
        *(row.text for row in corpus.documents().collect()),
    ]
    main(["license_labels", write_corpus(spark, tmp_path, texts), f"{tmp_path}/found"])
    actual = collect_sorted(spark.read.parquet(f"{tmp_path}/found"))
    assert [row[1:6] for row in actual] == [reference_scan(text) for text in texts]
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert (0 < score <= 1) if labels else score == 0
