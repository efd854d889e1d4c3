"""Small test corpora. All texts and vectors are synthetic."""

import random
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.sources.scratch import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"

SYLLABLES = {
    "north": ["ka", "lo", "mi", "tu", "nen", "ssa", "jä", "kko"],
    "south": ["zi", "gra", "ppe", "chi", "vo", "ll", "ço", "bre"],
    "east": ["да", "не", "ско", "вы", "при", "ть", "го", "ра"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 + 6",
    "\x00\x1c\x85\xa0\N{LINE SEPARATOR}\N{IDEOGRAPHIC SPACE} a",
    "\N{BOM}É é e\N{COMBINING ACUTE ACCENT} İ ß \N{GRINNING FACE}\N{GRINNING FACE} 日本語",
    "it's  we'LL\n\n  they've   \r\n",
    "a <|endoftext|>b<|endoftext|>  <|endoftext",
]


def random_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)
    )
    return " ".join(map("".join, word_syllables))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from texts or from tuples of the leading columns."""
    tuples = (row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows))
    padded = ((*row, None, None)[:4] for row in tuples)
    return create_local_df(
        spark, [(*row, len(row[1] or "")) for row in padded], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns of an unexpected type whose names may collide with an operator's own columns."""
    sentinel = F.create_map(F.lit("kept"), F.lit(True))
    return df.withColumns(
        dict.fromkeys(["odd.name", "count", "rank", *names], sentinel)
    )


def make_invalid_embeddings(dim: int) -> list[tuple]:
    """Return invalid embedding rows that every search should ignore."""
    suffixes = ([None], [float("nan")], [float("inf")], [1.0] * 9)
    invalid_vectors = [
        None,
        [],
        [0.0] * dim,
        *([1.0] * (dim - 1) + suffix for suffix in suffixes),
    ]
    return [
        (None, [1.0] * dim),
        *((10**6 + 100 * n, v) for n, v in enumerate(invalid_vectors)),
    ]


def embeddings(spark: SparkSession, vectors: np.ndarray, extra_rows=()) -> DataFrame:
    return create_local_df(
        spark, [*enumerate(vectors.tolist()), *extra_rows], EMBEDDINGS_SCHEMA
    )


def write_corpus(
    spark: SparkSession, corpus_dir: Path, rows=(), labels=(), vectors=()
) -> str:
    documents(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_local_df(spark, vectors, EMBEDDINGS_SCHEMA).write.parquet(
        f"{corpus_dir}/embeddings.parquet"
    )
    return str(corpus_dir)
