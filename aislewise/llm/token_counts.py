"""Exact token counts for texts of any length, computed by aligning overlapping chunks.

Encoding a text takes about 100 times its size in memory, so long texts are split into overlapping
chunks that separate tasks encode with offsets. Splitting changes the tokens near a chunk boundary,
so adjacent chunks are merged only at an anchor word: a complete word with the same offsets and
token ids in both chunks, far enough from both boundaries. Tokenizers split words from left to
right and encode each independently. The left chunk is therefore correct up to the anchor, and the
right chunk, which shares that word boundary with the full text, is correct from there on. If any
overlap has no anchor, the text is retried with a larger overlap, in the worst case as one chunk.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.common.frames import (
    iter_blocks,
    temp_column_name,
    sanitize_text,
    with_computed_columns,
)
from aislewise.llm.common.text import split_phrases
from aislewise.operators.skew import skew_join
from aislewise.sources.scratch import materialize

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
WIDENING = 8
# Maximum lookahead of a split pattern past the end of a word, e.g. for "'ll".
LOOKAHEAD_CHARS = 4
BYTES_AT_ONCE = 2**16
# Limits for the per-worker token count cache: maximum entries and maximum phrase length.
KNOWN_PHRASES, KNOWN_PHRASE_CHARS = 400_000, 32
WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class TokenizerFile:
    """Contents of a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""

    suffix: str
    content: bytes

    @classmethod
    def load(cls, path: str) -> TokenizerFile:
        """Read the file on the driver; its contents are sent to the executors."""
        if Path(path).suffix not in _LIBRARIES:
            raise ValueError(f"{path} should end in one of {', '.join(_LIBRARIES)}")
        return cls(Path(path).suffix, Path(path).read_bytes())


def count_tokens(
    documents: DataFrame,
    tokenizer: TokenizerFile,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, the tokenizer's token count for the full ``text`` of each row.

    No special tokens, truncation or padding are applied; special tokens already in a text get the
    library's default handling. Null and empty texts have 0 tokens. Duplicate rows are preserved,
    and identical long texts are encoded once. Chunk and overlap sizes affect only performance.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    is_long = F.zeroifnull(F.octet_length("text")) > chunk_chars + overlap_chars
    short_with_counts = with_computed_columns(
        documents.where(~is_long),
        sanitize_text(),
        lambda texts: [_load_tokenizer(tokenizer).count(texts)],
        "n_tokens long",
    )

    digest_col = temp_column_name()
    total_col = temp_column_name()
    long_docs = documents.where(is_long).withColumn(
        digest_col, F.unhex(F.sha2("text", 256))
    )
    texts = long_docs.select(
        F.col(digest_col).alias("digest"), sanitize_text().alias("text")
    )
    totals = _count_long_texts(texts, tokenizer, chunk_chars, overlap_chars).toDF(
        digest_col, total_col
    )
    long_with_counts = skew_join(long_docs, totals, digest_col).withColumn(
        "n_tokens", F.col(total_col)
    )
    return short_with_counts.unionByName(long_with_counts.drop(digest_col, total_col))


def _count_long_texts(
    texts: DataFrame, tokenizer: TokenizerFile, stride: int, overlap: int
) -> DataFrame:
    """Return ``digest`` and ``n_tokens`` per distinct text, increasing the overlap as needed."""
    attempts, pending = [], texts
    while True:
        # A chunk's head and tail overlaps must not intersect.
        stride = max(stride, overlap)
        split_fn = partial(_split_into_chunks, stride=stride, overlap=overlap)
        chunks = pending.mapInArrow(split_fn, "digest binary, start long, text string")
        encoded = with_computed_columns(
            chunks.dropDuplicates(["digest", "start"]),
            F.col("text"),
            partial(
                _encode_chunks, tokenizer=tokenizer, stride=stride, overlap=overlap
            ),
            "n_tokens long, head map<long, long>, tail map<long, long>",
        )
        attempts.append(materialize(_splice(encoded), "token-counts"))
        unaligned = attempts[-1].where(F.col("n_tokens").isNull())
        if unaligned.isEmpty():
            return reduce(DataFrame.union, attempts).dropna()
        pending = skew_join(
            texts, materialize(unaligned, "unaligned"), "digest", "left_semi"
        )
        overlap *= WIDENING


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], stride: int, overlap: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for digest, value in zip(
            batch["digest"].to_pylist(), batch["text"], strict=True
        ):
            text = value.as_py()
            starts = range(0, max(len(text) - overlap, 1), stride)
            chunks = [text[start : start + stride + overlap] for start in starts]
            columns = {
                "digest": [digest] * len(chunks),
                "start": starts,
                "text": chunks,
            }
            yield pa.record_batch(columns)


def _encode_chunks(
    chunks: pa.Array, tokenizer: TokenizerFile, stride: int, overlap: int
) -> tuple[list, list, list]:
    """Return each chunk's token count and the candidate anchors in its head and tail overlaps.

    Each anchor maps a hash of its overlap offsets and token ids to the number of preceding tokens.
    """
    backend = _load_tokenizer(tokenizer)
    counts, heads, tails = [], [], []
    for chunk in chunks.to_pylist():
        ids, word_starts, offsets = backend.encode_words(chunk)
        counts.append(len(ids))
        for anchor_maps, positions in ((heads, offsets), (tails, offsets - stride)):
            is_stable = (positions[:-1] >= backend.reach) & (
                positions[1:] <= overlap - backend.reach
            )
            anchors = {}
            for i in np.flatnonzero(is_stable):
                key = (
                    positions[i : i + 2].tobytes()
                    + ids[word_starts[i] : word_starts[i + 1]].tobytes()
                )
                anchors[xxhash.xxh3_64_intdigest(key) >> 1] = word_starts[i]
            anchor_maps.append(list(anchors.items()))
    return counts, heads, tails


def _splice(chunks: DataFrame) -> DataFrame:
    """Sum tokens per text without double-counting overlaps; null if any overlap has no anchor."""
    next_head = F.lead("head").over(Window.partitionBy("digest").orderBy("start"))
    anchor = F.get(F.array_intersect(F.map_keys("tail"), F.map_keys("following")), 0)
    net_tokens = F.try_element_at("tail", anchor) - F.try_element_at(
        "following", anchor
    )
    contribution = F.when(F.col("following").isNull(), F.col("n_tokens")).otherwise(
        net_tokens
    )
    chunk_counts = chunks.withColumn("following", next_head).select(
        "digest", contribution.alias("own")
    )
    total = F.when(F.count("own") == F.count("*"), F.sum("own"))
    return chunk_counts.groupBy("digest").agg(total.alias("n_tokens"))


class _TokenizersBackend:
    """Hugging Face backend. Splitting a text can affect words within ``reach`` characters."""

    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.reach = LOOKAHEAD_CHARS + max(
            (len(token.content) for token in added_tokens), default=0
        )
        self._adds_up_by_phrase = _adds_up_by_phrase(json.loads(content))
        self._known: dict[str, int] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, using the per-worker phrase cache when it gives exact results."""
        if not self._adds_up_by_phrase:
            return self._lengths(texts)
        phrases, occurrences = split_phrases(texts)
        strings = phrases.to_numpy(zero_copy_only=False)
        counts = np.array([self._known.get(phrase, -1) for phrase in strings], np.int64)
        cache_misses = np.flatnonzero(counts < 0)
        counts[cache_misses] = self._lengths(phrases.take(cache_misses))
        to_cache = cache_misses[: KNOWN_PHRASES - len(self._known)]
        new_entries = zip(strings[to_cache], counts[to_cache].tolist(), strict=True)
        self._known.update(
            entry for entry in new_entries if len(entry[0]) <= KNOWN_PHRASE_CHARS
        )
        return occurrences.sums(counts[occurrences.values])

    def _lengths(self, texts: pa.Array) -> np.ndarray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        blocks = (
            encode(block.to_pylist()) for block in iter_blocks(texts, BYTES_AT_ONCE)
        )
        return np.fromiter(
            (len(encoding) for block in blocks for encoding in block), np.int64
        )

    def encode_words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids and each word's starting token index and character offset."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_starts = np.flatnonzero(np.diff(encoding.word_ids, prepend=-1))
        return (
            np.array(encoding.ids),
            word_starts,
            _start_offsets(encoding.offsets)[word_starts],
        )


class _SentencePieceBackend:
    """SentencePiece backend. Words start at spaces; models with multiword pieces have no anchors."""

    reach = LOOKAHEAD_CHARS

    def __init__(self, content: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        spans_words = any(WORD_START in piece.lstrip(WORD_START) for piece in pieces)
        self._opens = np.array(
            [p.startswith(WORD_START) and not spans_words for p in pieces]
        )
        self._is_blank = np.array([piece.endswith(WORD_START) for piece in pieces])

    def count(self, texts: pa.Array) -> list[int]:
        return [len(self._model.encode(text)) for text in texts.to_pylist()]

    def encode_words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids and each word's starting token index and character offset."""
        encoding = self._model.encode(text, return_type="offset_mapping")
        ids = np.array(encoding["ids"], np.int64)
        word_starts = 1 + np.flatnonzero(
            self._opens[ids[1:]] & ~self._is_blank[ids[:-1]]
        )
        return ids, word_starts, _start_offsets(encoding["offsets"])[word_starts]


_LIBRARIES = {".json": _TokenizersBackend, ".model": _SentencePieceBackend}


def _adds_up_by_phrase(config: dict) -> bool:
    """Check that a tokenizer splits only by the byte-level regex and no added token matches spaces."""
    byte_level_config = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    matches_spaces = (
        " " in token["content"] or token["lstrip"] or token["rstrip"]
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        and not any(matches_spaces)
    )


def _start_offsets(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.fromiter((start for start, _ in spans), np.int64, len(spans))


@lru_cache(maxsize=4)
def _load_tokenizer(file: TokenizerFile) -> _TokenizersBackend | _SentencePieceBackend:
    return _LIBRARIES[file.suffix](file.content)
