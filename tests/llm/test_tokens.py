"""Tests that token encoding and counting match the reference tokenizer libraries."""

import base64
import hashlib
import random
import sys
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
import tokenizers

from aislewise.llm import byte_bpe, queries, token_counts
from aislewise.llm.corpus import tokenizer_path
from aislewise.llm.token_counts import TokenizerFile, count_tokens
from aislewise.sources.scratch import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.samples import sort_rows, collect_sorted

FRAGMENTS = [
    *"aab  \n\n\t'sdé1.!\xa0\x1f\N{GRINNING FACE}",
    "'ll",
    "the",
    "<|endoftext|>",
    "日本",
]


def random_strings(count: int, max_fragments: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def make_reference_token_counter(name: str):
    if name.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: len(model.encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    encoding = load_tiktoken_encoding(name)
    vocabulary = byte_bpe.Vocabulary.load(tokenizer_path(name))
    all_tokens_text = encoding.decode(random.Random(1).sample(range(50_256), 50_256))
    assigned_chars = (
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    )
    all_chars_text = "".join(f"a{c} {c}'s" for c in assigned_chars)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *random_strings(500, 40),
        all_tokens_text,
        all_chars_text,
    ]
    texts += [
        "a" * 20_001,
        "ab" * 5000,
        "=" * 777,
        " " * 3000,
        random_text(random.Random(2), 300_000),
    ]
    df = with_conflicting_columns(documents(spark, texts), "token_ids", "decoded")
    result = byte_bpe.decode(byte_bpe.encode(df, vocabulary), vocabulary).collect()
    assert len(result) == len(texts)
    for row in result:
        assert row.token_ids == encoding.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded) == (
            len(row.token_ids),
            (row.text or "").encode(),
        )
        assert row["odd.name"] == {"kept": True}


def test_recent_unicode_letters_and_digits_match_tiktoken():
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [
        f"a{c}'s {c}1 !{c}" for c in alphanumerics if unicodedata.category(c) == "Cn"
    ]
    vocabulary = byte_bpe.Vocabulary.load(tokenizer_path(queries.RANK_FILE))
    actual = byte_bpe.token_ids(pa.array(texts, pa.string()), vocabulary)
    encode = load_tiktoken_encoding(queries.RANK_FILE).encode_ordinary
    assert (
        sum(
            ids.tolist() != encode(text)
            for text, ids in zip(texts, actual, strict=True)
        )
        == 0
    )


def test_decode_handles_null_and_unknown_ids(spark):
    vocabulary = byte_bpe.Vocabulary.load(tokenizer_path(queries.RANK_FILE))
    df = create_local_df(
        spark, [(None,), ([64, None, -1, 50_256, 65],)], "token_ids array<int>"
    )
    decoded_df = byte_bpe.decode(df, vocabulary).select("decoded")
    assert collect_sorted(decoded_df) == [
        (b"",),
        (b"a" + byte_bpe.REPLACEMENT * 3 + b"b",),
    ]


def test_rejects_invalid_bpe_vocabulary():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="not a merge"):
        byte_bpe.Vocabulary.from_ranks(single_bytes | {b"abc": 256})
    with pytest.raises(ValueError, match="256 bytes"):
        byte_bpe.Vocabulary.from_ranks({b"a": 0})


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_chunked_counts_match_full_text_counts(spark, name):
    rng = random.Random(3)
    count = make_reference_token_counter(name)
    long_run_texts = [
        f"{random_text(rng, 30)} {run * 300} {random_text(rng, 30)}"
        for run in ("a", " ", "7", "é!")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_strings(150, 400),
        *long_run_texts,
        random_text(rng, 20_000),
    ]
    input_rows = [*enumerate(texts), (None, texts[-1]), *[(5, long_run_texts[0])] * 2]
    df = with_conflicting_columns(
        documents(spark, input_rows), "n_tokens", "digest", "start"
    )
    counts_df = count_tokens(df, TokenizerFile.load(tokenizer_path(name)), 70, 60)
    expected = sort_rows((doc_id, count(text)) for doc_id, text in input_rows)
    assert counts_df.columns == df.columns
    assert collect_sorted(counts_df.select("doc_id", "n_tokens")) == expected


def test_counts_are_exact_with_phrase_cache(monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_PHRASES", 2000)
    counter = token_counts._TokenizersBackend(
        Path(tokenizer_path(queries.TOKENIZER_FILE)).read_bytes()
    )
    whitespace = [c for c in map(chr, range(0x3001)) if c.isspace()]
    texts = [
        *(f"a\n{c}  b{c}{c} é " for c in whitespace),
        "",
        *random_strings(3000, 30),
    ]
    expected = list(map(make_reference_token_counter(queries.TOKENIZER_FILE), texts))
    assert [counter.count(pa.array(texts)).tolist() for _ in range(2)] == [expected] * 2


def test_overlap_grows_only_until_chunk_boundaries_align(spark, monkeypatch):
    chunk_counts, splice = [], token_counts._splice
    monkeypatch.setattr(
        token_counts,
        "_splice",
        lambda df: chunk_counts.append(df.count()) or splice(df),
    )
    texts = ["word " * 4000, "word " * 180 + "a" * 300 + " word" * 3760]
    tokenizer = TokenizerFile.load(tokenizer_path(queries.TOKENIZER_FILE))
    count_tokens(documents(spark, texts), tokenizer, chunk_chars=1000, overlap_chars=64)
    assert chunk_counts == [40, 20]


def test_sample_corpus_queries_match_reference_tokenizers(spark, corpus):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = collect_sorted(corpus.documents().select("doc_id", "text"))
    encode = load_tiktoken_encoding(queries.RANK_FILE).encode
    count = make_reference_token_counter(queries.TOKENIZER_FILE)
    assert collect_sorted(queries.bpe_round_trip(spark, corpus.folder)) == [
        (
            doc_id,
            len(ids := encode(text)),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(text),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted(queries.token_counts(spark, corpus.folder)) == [
        (doc_id, len(text.encode()), n_tokens := count(text), n_tokens > 1024)
        for doc_id, text in rows
    ]
