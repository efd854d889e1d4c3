"""Word shingling and the Jaccard similarity threshold for matching texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.common.ragged import Ragged, concat_ranges
from aislewise.llm.common.text import HASH_MULTIPLIER, mix64, split_words, hash_strings


@dataclass(frozen=True)
class Similarity:
    """Match texts whose ``words``-word shingle sets have at least ``percent`` Jaccard similarity.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``words`` words
    becomes a single shingle, and a text with no words has no shingles and matches nothing.
    Shingles are compared by 64-bit hash, and the threshold is checked with integer arithmetic.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self}: needs at least one word, and a percentage from 1 to 100"
            )

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return (100 - self.percent) / 100

    def is_enough(self, overlap, union_size):
        """Return whether ``overlap / union_size`` meets the threshold, for arrays or columns."""
        return 100 * overlap >= self.percent * union_size

    def least_shared(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap that a set of each size needs to match another set."""
        return -(-self.percent * sizes // 100)

    def sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingle hashes in ascending order."""
        vocabulary, words = split_words(pc.ascii_lower(texts))
        # Zero-pad each text to stop shingles crossing text boundaries and to fill out short texts.
        starts = words.starts + np.arange(len(words)) * self.words
        padded = np.zeros(len(words.values) + len(words) * self.words, np.uint64)
        padded[concat_ranges(starts, words.sizes)] = hash_strings(vocabulary)[
            words.values
        ]
        hashes = padded.copy()
        for offset in range(1, self.words):
            hashes *= HASH_MULTIPLIER
            hashes[:-offset] += padded[offset:]

        counts = np.maximum(words.sizes - self.words + 1, np.minimum(words.sizes, 1))
        hashes = mix64(hashes[concat_ranges(starts, counts)]).view(np.int64)
        shingles = Ragged.from_sizes(hashes, counts)
        for text_shingles in shingles:
            text_shingles.sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[shingles.starts[counts > 0]] = True
        return shingles.where(is_first_occurrence)


NEAR_DUPLICATES = Similarity()
