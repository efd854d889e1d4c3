"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Each code is split into m segments, each the key of a separate hash table. Codes that differ in at
most m * r + s bits differ in at most r bits of one of the first s + 1 segments, or in fewer than r
bits of another. The tables are therefore probed at increasing radii from 0, each candidate is
verified against its full code, and a query stops once the search covers its k-th nearest distance
(Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index hashing", 2014).

Each table is sharded by the high bits of its keys, and a query is routed only to the shards within
the current radius.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.common.frames import (
    top_k_per_key,
    most_common,
    deduplicate_by_key,
    with_computed_columns,
)
from aislewise.llm.common.ragged import Ragged, concat_ranges
from aislewise.llm.common.vectors import filter_valid_vectors
from aislewise.operators.blocks import JoinSide, cogroup_blocks
from aislewise.recommender.kernels import to_arrow_column
from aislewise.sources.scratch import materialize, create_local_df

SHARD_BITS = 14
BLOCK_ENTRIES, BLOCK_QUERIES = 65_536, 4096
MIN_SEGMENT_BITS = 6

_MATCHES_DDL = "query_id long, vec_id long, distance int"


def binarise_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a ``code`` with a bit set for each positive ``embedding`` component.

    Rows with a null id, a null or zero vector, or any non-finite component are dropped.
    """

    def pack_sign_bits(block: pa.Array) -> tuple[pa.Array]:
        vectors = Ragged.from_lists(block)
        n_bytes = -(-vectors.sizes // 8)
        bits = np.zeros(8 * n_bytes.sum(), bool)
        bits[concat_ranges(8 * (np.cumsum(n_bytes) - n_bytes), vectors.sizes)] = (
            vectors.values > 0
        )
        return (Ragged.from_sizes(np.packbits(bits), n_bytes).to_binary(),)

    encoded = with_computed_columns(
        filter_valid_vectors(embeddings),
        F.col("embedding"),
        pack_sign_bits,
        "code binary",
    )
    return encoded.drop("embedding")


def find_nearest_codes(
    codes: DataFrame, queries: DataFrame, count: int, shard_bits: int = SHARD_BITS
) -> DataFrame:
    """Find the ``count`` nearest codes to each query by Hamming distance.

    Both inputs need ``vec_id`` and a binary ``code``; other columns are ignored. The result has
    ``query_id``, ``rank``, ``vec_id`` and ``distance``. A query never matches its own id, and
    matches all other rows if there are fewer than ``count``. Ties are broken by the smaller id.

    Rows with a null id, or a code that is null, empty or not of the most common length, are
    dropped. Rows are deduplicated by id, keeping the greatest code. Each shard has up to
    2 ** ``shard_bits`` buckets; this setting does not affect the result.
    """
    if count < 1:
        raise ValueError("a search needs a count of at least 1")
    top_k = create_local_df(codes.sparkSession, [], f"{_MATCHES_DDL}, rank int")
    codes = _materialize_codes(codes)
    n_bytes = most_common(codes, F.length("code"))
    if n_bytes is not None:
        # Among identical codes, only those with the smallest ids can appear in a top-k result.
        eligible = top_k_per_key(
            _filter_and_deduplicate_codes(codes, n_bytes), "code", ["vec_id"], count + 1
        )
        eligible = materialize(eligible.drop("rank"), "codes")
        segments = Segments.for_codes(8 * n_bytes, eligible.count(), shard_bits)
        hash_tables = materialize(_with_shards(eligible, segments, 0), "hash-tables")
        valid_queries = _filter_and_deduplicate_codes(
            _materialize_codes(queries), n_bytes
        )
        for radius in range(min(segments.widths) + 1):
            unresolved = materialize(
                _get_unresolved_queries(valid_queries, top_k, segments, count, radius),
                "open-queries",
            )
            if unresolved.isEmpty():
                break
            matches = _probe(hash_tables, unresolved, segments, count, radius).union(
                top_k.drop("rank")
            )
            top_k = top_k_per_key(
                matches, "query_id", ["distance", "vec_id"], count
            ).distinct()
            top_k = materialize(top_k, "nearest-codes")
    return top_k.select("query_id", "rank", "vec_id", "distance")


@dataclass(frozen=True)
class Segments:
    """Bit widths of a code's segments. The lowest ``low_bits`` bits of a key select its bucket.

    A shard id is the key's high bits times the number of segments, plus the segment index.
    """

    widths: tuple[int, ...]
    low_bits: int

    @classmethod
    def for_codes(cls, n_bits: int, n_rows: int, shard_bits: int) -> Segments:
        """Choose segments of about log2(n_rows) bits, so each bucket holds about one code."""
        n_segments = max(round(n_bits / max(math.log2(n_rows), MIN_SEGMENT_BITS)), 1)
        widths = tuple(
            (n_bits + segment) // n_segments for segment in range(n_segments)
        )
        return cls(widths, min(*widths, shard_bits))

    def keys(self, codes: np.ndarray, segment: int) -> np.ndarray:
        start = sum(self.widths[:segment])
        width = self.widths[segment]
        bits = np.unpackbits(codes, axis=1)[:, start : start + width]
        return bits @ (1 << np.arange(width)[::-1])

    def shards_near(self, codes: np.ndarray, radius: int) -> np.ndarray:
        """Return, per code, the shards with keys exactly ``radius`` bits from one of its keys."""
        shards = []
        for segment, width in enumerate(self.widths):
            flip_counts = range(max(radius - self.low_bits, 0), radius + 1)
            masks = np.concatenate(
                [_bit_masks(width - self.low_bits, n) for n in flip_counts]
            )
            key_prefixes = self.keys(codes, segment) >> self.low_bits
            shards.append((key_prefixes[:, None] ^ masks) * len(self.widths) + segment)
        return np.hstack(shards)


@cache
def _bit_masks(width: int, ones: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``ones`` bits set."""
    return np.fromiter(
        map(sum, combinations([1 << bit for bit in range(width)], ones)), np.int64
    )


def _materialize_codes(codes: DataFrame) -> DataFrame:
    non_null_codes = codes.select(F.col("vec_id").cast("long"), "code").dropna()
    return materialize(non_null_codes.where(F.length("code") > 0), "codes")


def _filter_and_deduplicate_codes(codes: DataFrame, n_bytes: int) -> DataFrame:
    return deduplicate_by_key(
        codes.where(F.length("code") == n_bytes), "vec_id", "code"
    )


def _to_byte_matrix(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    contiguous = (
        pa.concat_arrays(codes.chunks) if isinstance(codes, pa.ChunkedArray) else codes
    )
    return Ragged.from_strings(contiguous).values.reshape(len(codes), -1)


def _with_shards(codes: DataFrame, segments: Segments, radius: int) -> DataFrame:
    def find_shards(block: pa.Array) -> tuple[pa.Array]:
        return (to_arrow_column(segments.shards_near(_to_byte_matrix(block), radius)),)

    sharded = with_computed_columns(
        codes, F.col("code"), find_shards, "shard array<long>", block_bytes=2**13
    )
    return sharded.withColumn("shard", F.explode("shard"))


def _get_unresolved_queries(
    queries: DataFrame, top_k: DataFrame, segments: Segments, count: int, radius: int
) -> DataFrame:
    """Return queries not resolved at smaller radii, with their k-th distance as ``bound``."""
    kth_distances = top_k.where(F.col("rank") == count).select(
        F.col("query_id").alias("vec_id"), "distance"
    )
    bound = F.coalesce("distance", F.lit(sum(segments.widths))).alias("bound")
    bounded = queries.join(kth_distances, "vec_id", "left").select(
        "vec_id", "code", bound
    )
    return bounded.where(F.col("bound") >= len(segments.widths) * radius)


def _probe(
    hash_tables: DataFrame,
    queries: DataFrame,
    segments: Segments,
    count: int,
    radius: int,
) -> DataFrame:
    n_segments = len(segments.widths)
    needs_probe = F.col("bound") >= n_segments * radius + F.col("shard") % n_segments
    probes = materialize(
        _with_shards(queries, segments, radius).where(needs_probe), "probes"
    )
    return cogroup_blocks(
        JoinSide(hash_tables, "vec_id", F.lit(1 / BLOCK_ENTRIES)),
        JoinSide(probes, "vec_id", F.lit(1 / BLOCK_QUERIES)),
        "shard",
        partial(_probe_shard, segments=segments, count=count, radius=radius),
        _MATCHES_DDL,
    )


def _probe_shard(
    entries: pa.Table, queries: pa.Table, segments: Segments, count: int, radius: int
) -> pa.Table:
    """Return each query's top matches within its bound, among keys exactly ``radius`` bits away."""
    key_prefix, segment = divmod(entries["shard"][0].as_py(), len(segments.widths))
    n_buckets = 1 << segments.low_bits
    ids = entries["vec_id"].to_numpy()
    codes = _to_byte_matrix(entries["code"])
    bucket_ids = segments.keys(codes, segment) % n_buckets
    buckets = Ragged.from_sizes(
        bucket_ids.argsort(), np.bincount(bucket_ids, minlength=n_buckets)
    )

    query_codes = _to_byte_matrix(queries["code"])
    keys = segments.keys(query_codes, segment).tolist()
    query_cols = (
        queries["vec_id"].to_numpy(),
        _words(query_codes),
        keys,
        queries["bound"].to_numpy(),
    )
    code_words, matches = _words(codes), []
    for query_id, query_words, key, bound in zip(*query_cols, strict=True):
        flips_left = radius - ((key // n_buckets) ^ key_prefix).bit_count()
        rows = buckets.take(
            (key % n_buckets) ^ _bit_masks(segments.low_bits, flips_left)
        ).values
        distances = np.bitwise_count(code_words[rows] ^ query_words).sum(
            axis=1, dtype=np.int32
        )
        nearest = np.flatnonzero((distances <= bound) & (ids[rows] != query_id))
        nearest = nearest[np.lexsort((ids[rows[nearest]], distances[nearest]))[:count]]
        matches.append(
            (np.full(len(nearest), query_id), ids[rows[nearest]], distances[nearest])
        )
    columns = [np.concatenate(column) for column in zip(*matches, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "distance"])


def _words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)
