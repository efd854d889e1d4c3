"""Byte-level BPE encoding and decoding that produces the same token ids as tiktoken.

Words are merged in batches. Each task concatenates the distinct words from megabytes of text,
builds an inverted index from merge rank to the positions of adjacent token pairs, and replays the
merges once, in rank order. Each merge visits only its own positions and indexes only the new pairs
it creates. No text is shuffled: deduplicating words across the whole corpus would cost far more
than encoding them again in each block.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.common.frames import sanitize_text, with_computed_columns
from aislewise.llm.common.ragged import Ragged, split_runs
from aislewise.llm.common.text import split_phrases, dictionary_encode

# Pre-tokenization pattern assumed by the rank files; merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code points assigned as letters or digits after Unicode 16. The regex package recognises them,
# but tiktoken treats them as unassigned and splits them like punctuation.
EXCLUDED_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
REPLAY_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """BPE vocabulary holding each token's bytes and each multi-byte token's merge pair.

    A token id is also its merge rank. ``none``, the maximum id plus one, is the no-token sentinel.
    """

    spellings: Ragged
    byte_ids: np.ndarray
    halves: np.ndarray
    sorted_pairs: np.ndarray
    ranks_of_pairs: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a local ``.tiktoken`` file; executors do not need access to it."""
        return _parse_ranks(Path(path).read_bytes())

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary from a token-to-rank mapping.

        Raises ``ValueError`` if a byte has no token or a multi-byte token is not a valid merge.
        """
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        sentinel = max(ranks.values()) + 1
        tokens = [REPLACEMENT] * (sentinel + 1)
        merge_pairs = np.full((sentinel + 1, 2), sentinel)
        for token, rank in ranks.items():
            tokens[rank] = token
            if len(token) > 1:
                merge_pairs[rank] = _halves(token, ranks)
        merge_ids = np.append(np.flatnonzero(merge_pairs[:, 0] < sentinel), sentinel)
        pair_keys = merge_pairs[merge_ids] @ [sentinel + 1, 1]
        return cls(
            Ragged.from_strings(pa.array(tokens)),
            np.array([ranks[bytes([byte])] for byte in range(256)], np.int32),
            merge_pairs,
            np.sort(pair_keys),
            merge_ids[np.argsort(pair_keys)].astype(np.min_scalar_type(sentinel)),
        )

    @property
    def none(self) -> int:
        return len(self.halves) - 1

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token id pair, or ``none`` if it has no merge."""
        keys = left.astype(np.int64) * (self.none + 1) + right
        indices = self.sorted_pairs.searchsorted(keys)
        return np.where(
            self.sorted_pairs[indices] == keys, self.ranks_of_pairs[indices], self.none
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` in full and add ``token_ids`` and ``n_tokens`` columns.

    Null or empty text yields no tokens. Special-token strings are encoded as ordinary text.
    Overlapping occurrences of a merge are resolved leftmost first. Duplicate rows get the same ids.
    """

    def encode_block(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        ids = token_ids(texts, vocabulary)
        return ids.to_lists(), ids.sizes

    ddl = "token_ids array<int>, n_tokens long"
    return with_computed_columns(
        documents, sanitize_text(), encode_block, ddl, REPLAY_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A null list decodes to empty bytes. A null or unknown id decodes to the UTF-8 bytes of U+FFFD.
    """

    def decode_block(id_lists: pa.Array) -> tuple[pa.Array]:
        ids = pc.list_flatten(id_lists).fill_null(vocabulary.none).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocabulary.none), ids, vocabulary.none)
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return (vocabulary.spellings.joined(Ragged.from_sizes(ids, sizes)).to_binary(),)

    return with_computed_columns(df, F.col("token_ids"), decode_block, "decoded binary")


def token_ids(texts: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Return the token ids of each text in a block. Texts must be non-null."""
    # Deduplicate phrases first so the slow regex runs only once per distinct phrase.
    phrases, phrases_by_text = split_phrases(texts)
    find_words = _compile_split_pattern().findall
    word_lists = [
        find_words(phrase) for phrase in phrases.to_numpy(zero_copy_only=False)
    ]
    words, words_by_phrase = dictionary_encode(
        pa.array(word_lists, pa.list_(pa.large_string()))
    )
    tokens_by_word = MergeReplay(Ragged.from_strings(words), vocabulary).run()
    return tokens_by_word.joined(words_by_phrase).joined(phrases_by_text)


class MergeReplay:
    """Applies BPE merges using doubly linked token lists and an index of mergeable pair positions.

    Each pair is indexed once, when the later of its two tokens is created, and always under a
    higher rank. A single sentinel position with no token precedes and follows every word.
    """

    def __init__(self, words: Ragged, vocabulary: Vocabulary):
        self._words, self._vocabulary = words, vocabulary
        sentinel_pos = len(words.values)
        positions = np.arange(sentinel_pos + 1, dtype=np.int32)
        self._tokens = np.append(
            vocabulary.byte_ids[words.values], np.int32(vocabulary.none)
        )
        self._before = positions - 1
        self._after = positions + 1
        self._before[words.offsets] = self._after[words.offsets - 1] = sentinel_pos
        self._index: dict[int, np.ndarray] = {}
        self._file_pairs(positions)

    def run(self) -> Ragged:
        """Apply all merges in rank order and return the token ids of each word."""
        for rank in range(self._vocabulary.none):
            if rank in self._index:
                self._merge(rank, self._index.pop(rank))
        tokens = self._tokens[:-1]
        return Ragged(tokens, self._words.offsets).where(
            tokens != self._vocabulary.none
        )

    def _file_pairs(self, left_pos: np.ndarray) -> None:
        ranks = self._vocabulary.merge_ranks(
            self._tokens[left_pos], self._tokens[self._after[left_pos]]
        )
        order = ranks.argsort(kind="stable")[
            : np.count_nonzero(ranks != self._vocabulary.none)
        ]
        groups = split_runs(ranks[order])
        positions = Ragged(left_pos[order], groups.offsets)
        self._index.update(
            zip(groups.values[groups.starts].tolist(), positions, strict=True)
        )

    def _merge(self, rank: int, left_pos: np.ndarray) -> None:
        tokens = self._tokens
        prev_pos = self._before
        next_pos = self._after
        left, right = self._vocabulary.halves[rank].tolist()
        left_pos = left_pos[
            (tokens[left_pos] == left) & (tokens[next_pos[left_pos]] == right)
        ]
        if not len(left_pos):
            return
        if left == right:
            # Pairs overlap in a run of identical tokens, so merge only every other pair.
            runs = split_runs(
                np.append(0, np.cumsum(next_pos[left_pos[:-1]] != left_pos[1:]))
            )
            left_pos = left_pos[runs.places() % 2 == 0]
        right_pos = next_pos[left_pos]
        tokens[left_pos], tokens[right_pos] = rank, self._vocabulary.none
        next_pos[left_pos] = next_pos[right_pos]
        prev_pos[next_pos[left_pos]] = left_pos
        neighbours = prev_pos[left_pos]
        self._file_pairs(
            np.concatenate([neighbours[tokens[neighbours] != rank], left_pos])
        )


@cache
def _compile_split_pattern() -> regex.Pattern:
    """Compile ``SPLIT_PATTERN``, removing ``EXCLUDED_UNICODE_RANGES`` from letters and digits."""
    ranges = regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), EXCLUDED_UNICODE_RANGES
    )
    # Test one enclosing range first so most characters skip the individual range checks.
    excluded = f"[[{ranges[0]}-{ranges[-1]}]&&[{ranges}]]"
    pattern = regex.sub(
        r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{excluded}]", SPLIT_PATTERN
    )
    return regex.compile(pattern, regex.VERSION1)


@lru_cache(maxsize=4)
def _parse_ranks(content: bytes) -> Vocabulary:
    lines = (line.split() for line in content.splitlines() if line)
    return Vocabulary.from_ranks(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def _halves(token: bytes, ranks: dict[bytes, int]) -> tuple[int, int]:
    """Recover the merge pair of ``token`` by applying earlier merges; rank files omit the pairs."""
    token_rank = ranks[token]
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        rank, pos = min(
            (ranks.get(a + b, token_rank), i)
            for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank >= token_rank:
            raise ValueError(
                f"the token {token!r} is not a merge of two earlier tokens"
            )
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return ranks[parts[0]], ranks[parts[1]]
