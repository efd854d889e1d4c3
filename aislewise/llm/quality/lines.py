"""Line-level feature extraction for a block of texts, with no word list required."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.common.ragged import Ragged
from aislewise.llm.common.text import (
    HASH_MULTIPLIER,
    categories,
    code_points,
    mix64,
    split_words,
)

CHARACTER_CLASSES = (
    "other",
    "lower",
    "upper",
    "digit",
    "blank",
    "stop",
    "shout",
    "pause",
    "symbol",
)
RATIO_FEATURES = (
    *CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "capitalised_words",
    "letterless_words",
    "words_repeated_in_line",
    "phrases_repeated_in_text",
)
FEATURES = (
    "log_chars",
    "log_words",
    "log_word_length",
    "is_fragment",
    "opens_sentence",
    "closes_sentence",
    "is_repeated",
    *RATIO_FEATURES,
    *(f"{name}_by_length" for name in RATIO_FEATURES),
)
_LOWER, _UPPER, _STOP = (
    CHARACTER_CLASSES.index(name) for name in ("lower", "upper", "stop")
)


class Lines(NamedTuple):
    """Features of non-blank lines. ``numbers`` holds their zero-based line numbers per text."""

    numbers: Ragged
    chars: np.ndarray
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> Lines:
    """Split on line feeds, trim whitespace, and compute ``FEATURES`` for each non-blank line."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(pc.list_flatten(lines_per_text))
    all_lines = Ragged.from_sizes(
        np.arange(len(lines)), pc.list_value_length(lines_per_text).to_numpy()
    )
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    line_numbers = Ragged(all_lines.places(), all_lines.offsets).where(is_non_blank)
    lines = lines.filter(is_non_blank)
    line_to_text = line_numbers.owners()

    classes = _classify_characters(lines)
    line_lengths = classes.sizes
    bins = (
        np.repeat(np.arange(len(lines)) * len(CHARACTER_CLASSES), line_lengths)
        + classes.values
    )
    class_counts = np.bincount(
        bins, minlength=len(lines) * len(CHARACTER_CLASSES)
    ).reshape(-1, len(CHARACTER_CLASSES))
    vocabulary, words = split_words(lines)
    word_counts = words.sums(_word_features(vocabulary, words, line_to_text))
    ratios = np.hstack(
        [class_counts / line_lengths[:, None], word_counts / words.sizes[:, None]]
    )

    features = [
        np.log(line_lengths),
        np.log(words.sizes),
        np.log(line_lengths / words.sizes),
        words.sizes <= 3,
        classes.values[classes.starts] == _UPPER,
        classes.values[classes.offsets[1:] - 1] == _STOP,
        _is_duplicate_in_group(
            line_to_text, lines.dictionary_encode().indices.to_numpy()
        ),
        ratios,
        # Ratios are more informative for long lines than for short ones.
        ratios * np.log(np.minimum(words.sizes, 100))[:, None],
    ]
    return Lines(line_numbers, line_lengths, np.column_stack(features))


@cache
def _build_class_table() -> np.ndarray:
    table = np.zeros(len(categories()), np.uint8)
    major_categories = categories().astype("S1")
    for name, members in (
        ("lower", np.isin(major_categories, [b"L", b"M"])),
        ("upper", np.isin(categories(), [b"Lu", b"Lt"])),
        ("digit", major_categories == b"N"),
        ("blank", major_categories == b"Z"),
        ("symbol", np.isin(major_categories, [b"P", b"S"])),
        ("stop", [*map(ord, ".?。？।")]),
        ("shout", [*map(ord, "!！")]),
        ("pause", [*map(ord, ",;:'\"()-–—‘’“”«»、，")]),
    ):
        table[members] = CHARACTER_CLASSES.index(name)
    return table


def _classify_characters(strings: pa.Array) -> Ragged:
    char_codes = code_points(strings)
    return Ragged(_build_class_table().take(char_codes.values), char_codes.offsets)


def _word_features(
    vocabulary: pa.Array, words: Ragged, line_to_text: np.ndarray
) -> np.ndarray:
    """Return one row per word, with an indicator for each word-level ratio feature."""
    classes = _classify_characters(vocabulary)
    letter_counts = classes.sums(
        (classes.values == _LOWER) | (classes.values == _UPPER)
    )
    is_capitalised = classes.values[classes.starts] == _UPPER
    vocab_features = np.column_stack(
        [classes.sizes <= 3, classes.sizes >= 15, is_capitalised, letter_counts == 0]
    )

    word_to_line = words.owners()
    trigram_hashes = words.values.astype(np.uint64)
    for lag in (1, 2):
        trigram_hashes = trigram_hashes * HASH_MULTIPLIER + np.roll(
            words.values, lag
        ).astype(np.uint64)
    trigram_ends = np.flatnonzero(words.places() >= 2)
    is_duplicate_trigram = np.zeros(len(trigram_hashes), bool)
    text_indices = line_to_text[word_to_line[trigram_ends]]
    is_duplicate_trigram[trigram_ends] = _is_duplicate_in_group(
        text_indices, trigram_hashes[trigram_ends]
    )
    is_duplicate_word = _is_duplicate_in_group(word_to_line, words.values)
    return np.column_stack(
        [
            vocab_features.take(words.values, axis=0),
            is_duplicate_word,
            is_duplicate_trigram,
        ]
    )


def _is_duplicate_in_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return whether each value has already occurred in its group."""
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[
        np.unique(mix64(groups) + values.astype(np.uint64), return_index=True)[1]
    ] = False
    return is_duplicate
