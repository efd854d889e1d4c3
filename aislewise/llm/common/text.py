"""Tokenization, Unicode and hashing helpers for blocks of text."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aislewise.llm.common.ragged import Ragged

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


def dictionary_encode(lists: pa.Array) -> tuple[pa.Array, Ragged]:
    """Encode lists of strings as a dictionary and per-list indices, dropping empty strings."""
    encoded = pc.list_flatten(lists).dictionary_encode()
    indices = Ragged.from_sizes(
        encoded.indices.to_numpy(), pc.list_value_length(lists).to_numpy()
    )
    is_nonempty = pc.binary_length(encoded.dictionary).to_numpy() > 0
    filtered = indices.where(is_nonempty[indices.values])
    reindexed = Ragged((np.cumsum(is_nonempty) - 1)[filtered.values], filtered.offsets)
    return encoded.dictionary.filter(is_nonempty), reindexed


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split on ASCII whitespace and return the distinct words and each text's word indices."""
    return dictionary_encode(pc.ascii_split_whitespace(texts))


def split_phrases(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts into phrases and return the distinct phrases and each text's phrase indices.

    Texts are split only before spaces known not to follow other whitespace. The byte-level BPE
    split pattern always starts a new match there, and no match looks across such a boundary.
    """
    data = Ragged.from_strings(texts)
    spaces = np.flatnonzero(data.values == ord(" "))
    prev, second_prev = (data.values.take(spaces - lag, mode="clip") for lag in (1, 2))
    can_split = (prev > ord(" ")) & (
        (prev < 0x80) | ~np.isin(second_prev, _WIDE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data.values) + 1, bool)
    is_boundary[data.offsets] = is_boundary[spaces[can_split]] = True
    boundaries = np.flatnonzero(is_boundary)
    phrases = Ragged(data.values, boundaries).to_binary().dictionary_encode()
    indices = Ragged(phrases.indices.to_numpy(), boundaries.searchsorted(data.offsets))
    return phrases.dictionary.cast(pa.large_string()), indices


def code_points(strings: pa.Array) -> Ragged:
    """Return the Unicode code points of each string."""
    utf32 = Ragged.from_strings(strings).values.tobytes().decode().encode("utf-32-le")
    return Ragged.from_sizes(
        np.frombuffer(utf32, np.uint32), pc.utf8_length(strings).to_numpy()
    )


@cache
def categories() -> np.ndarray:
    """Return the two-letter Unicode category of every code point, as bytes."""
    names = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(names, "S2")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on all input bits."""
    values = values.astype(np.uint64) + HASH_MULTIPLIER
    for shift in (32, 29):
        values ^= values >> np.uint64(shift)
        values *= HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))
