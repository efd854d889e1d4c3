"""Approximate nearest-neighbour search by cosine similarity, using an inverted multi-index.

Each half of a unit vector is quantised with its own codebook, and the two codes identify its cell.
A query probes cells in order of the summed distance to their two centroids, using a heap to avoid
sorting all pairs. Entries in the probed cells are then reranked by exact cosine similarity (Babenko
and Lempitsky, "The inverted multi-index", 2012).
"""

from __future__ import annotations

import heapq
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.draws import SEED
from aislewise.llm.common.frames import (
    bounded_sample,
    top_k_per_key,
    iter_blocks,
    most_common,
    deduplicate_by_key,
    with_computed_columns,
)
from aislewise.llm.common.ragged import Ragged, concat_ranges, split_runs
from aislewise.llm.common.vectors import (
    centroid_distances,
    fit_centroids,
    nearest_centroids,
    l2_normalise,
    filter_valid_vectors,
)
from aislewise.operators.blocks import JoinSide, cogroup_blocks
from aislewise.recommender.kernels import to_numpy_matrix
from aislewise.sources.scratch import materialize, create_local_df

ENTRIES_PER_CELL = 16
# Caps the cell size array, which is sent to every task, at about a million elements.
MAX_CENTROIDS = 1024
TRAINING_VECTORS = 20_000
CALIBRATION_QUERIES = 256
RECALL = 0.95
SHARD_ENTRIES, BLOCK_QUERIES = 8192, 2048
# Well above the floating-point error of a cosine similarity.
SCORE_TOLERANCE = 1e-9

_RESULT_DDL = "query_id long, rank int, vec_id long, score double"
_MATCHES_DDL = "query_id long, vec_id long, cell long, score double"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Quantiser:
    """A product quantiser with one codebook for each half of a unit vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int, seed: int) -> Quantiser:
        halves = np.array_split(l2_normalise(sample), 2, axis=1)
        return cls(*(fit_centroids(half, n_centroids, seed) for half in halves))

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    def cells(self, vectors: pa.Array) -> np.ndarray:
        first_codes, second_codes = map(
            nearest_centroids, self._halves(vectors), (self.first, self.second)
        )
        return first_codes * len(self.second) + second_codes

    def distances(self, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return, per vector, the distances from each half to the centroids of its codebook."""
        distance_tables = map(
            centroid_distances, self._halves(vectors), (self.first, self.second)
        )
        return zip(*distance_tables, strict=True)

    def _halves(self, vectors: pa.Array) -> list[np.ndarray]:
        return np.array_split(l2_normalise(_to_scaled_matrix(vectors)), 2, axis=1)


def cells_by_distance(
    first_dists: np.ndarray, second_dists: np.ndarray
) -> Iterator[int]:
    """Yield all cells by ascending summed centroid distance (the multi-sequence algorithm)."""
    rows = first_dists.argsort(kind="stable")
    columns = second_dists.argsort(kind="stable")
    row_dists = first_dists[rows].tolist()
    column_dists = second_dists[columns].tolist()
    row_offsets = (rows * len(second_dists)).tolist()
    columns = columns.tolist()
    # The heap holds the next unvisited pair for each row reached so far.
    heap = [(row_dists[0] + column_dists[0], 0, 0)]
    while heap:
        _, row, column = heapq.heappop(heap)
        yield row_offsets[row] + columns[column]
        if column + 1 < len(column_dists):
            heapq.heappush(
                heap, (row_dists[row] + column_dists[column + 1], row, column + 1)
            )
        if column == 0 and row + 1 < len(row_dists):
            heapq.heappush(heap, (row_dists[row + 1] + column_dists[0], row + 1, 0))


@dataclass(frozen=True)
class MultiIndex:
    """An index over ``entries``, a materialized table of ``vec_id``, ``embedding`` and ``cell``.

    Entries and queries are dropped if their id is null, or if their vector is null, zero, has
    non-finite values or differs from the most common entry dimension. Rows are deduplicated by id,
    keeping the greatest vector. Other columns are ignored. An empty index has no ``quantiser`` and
    returns no matches.
    """

    entries: DataFrame
    quantiser: Quantiser | None
    cell_sizes: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        training_vectors: int = TRAINING_VECTORS,
        seed: int = SEED,
    ) -> MultiIndex:
        """Fit the codebooks to at most ``training_vectors`` rows, and index every row."""
        dim = most_common(filter_valid_vectors(embeddings), F.size("embedding"))
        vectors = _filter_and_deduplicate_vectors(embeddings, dim)
        if dim is None:
            return cls(
                vectors.withColumn("cell", F.lit(0)), None, np.zeros(0, np.int64)
            )
        n_centroids = min(
            math.ceil(math.sqrt(vectors.count() / ENTRIES_PER_CELL)), MAX_CENTROIDS
        )
        sample = bounded_sample(vectors, "vec_id", training_vectors, seed).toArrow()
        quantiser = Quantiser.fit(
            _to_scaled_matrix(sample["embedding"]), n_centroids, seed
        )

        quantised = with_computed_columns(
            vectors,
            F.col("embedding"),
            lambda block: [quantiser.cells(block)],
            "cell long",
        )
        entries = materialize(quantised, "multi-index")
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(quantiser.cell_count, np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, quantiser, cell_sizes)

    def search(self, queries: DataFrame, count: int, n_probes: int) -> DataFrame:
        """Return each query's top matches: ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

        A query probes at least ``n_probes`` cells, continuing until they hold ``count`` entries
        besides its own id. Self-matches are excluded, and ties are broken by the smaller id.
        """
        if count < 1:
            raise ValueError("a search needs a count of at least 1")
        if self.quantiser is None:
            return create_local_df(queries.sparkSession, [], _RESULT_DDL)
        # Consecutive cells share a shard, and a query is routed once to each shard it probes.
        shards = (np.cumsum(self.cell_sizes) - self.cell_sizes) // SHARD_ENTRIES
        route = partial(
            _route_queries, self.quantiser, self.cell_sizes, shards, n_probes, count + 1
        )
        valid_queries = _filter_and_deduplicate_vectors(queries, self.quantiser.width)
        ddl = "visits array<struct<shard long, cells array<long>>>"
        routed = materialize(
            with_computed_columns(valid_queries, F.col("embedding"), route, ddl, 2**16),
            "routes",
        )
        visits = routed.select("vec_id", "embedding", F.inline("visits"))

        # Among duplicate vectors, only those with the smallest ids can appear in any result.
        eligible = top_k_per_key(self.entries, "embedding", ["vec_id"], count + 1).drop(
            "rank"
        )
        sharded = with_computed_columns(
            eligible, F.col("cell"), lambda c: [shards[c]], "shard long"
        )
        matches = cogroup_blocks(
            JoinSide(
                materialize(sharded, "shards"), "vec_id", F.lit(0.5 / SHARD_ENTRIES)
            ),
            JoinSide(visits, "vec_id", F.lit(1 / BLOCK_QUERIES)),
            "shard",
            partial(_rerank, count=count),
            _MATCHES_DDL,
        )
        return _top_k_matches(matches, count).select(
            "query_id", "rank", "vec_id", "score"
        )

    def cells_for_recall(
        self,
        queries: DataFrame,
        count: int,
        recall: float = RECALL,
        calibration_queries: int = CALIBRATION_QUERIES,
    ) -> int:
        """Estimate how many cells a search must probe to reach the target ``recall``.

        Ground truth comes from a brute-force search for at most ``calibration_queries`` queries.
        """
        if self.quantiser is None:
            return 0
        valid_queries = _filter_and_deduplicate_vectors(queries, self.quantiser.width)
        sample = bounded_sample(valid_queries, "vec_id", calibration_queries).toArrow()
        if not len(sample):
            return 0

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (block for batch in batches for block in iter_blocks(batch)):
                all_rows = [slice(None)] * len(sample)
                yield from _score_candidates(
                    block, sample, all_rows, count
                ).to_batches()

        ground_truth = _top_k_matches(
            self.entries.mapInArrow(search_brute_force, _MATCHES_DDL), count
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        true_cells = ground_truth["cell"].to_numpy()
        distances = self.quantiser.distances(sample["embedding"])
        probe_depths = []
        for query_id, (first_dists, second_dists) in zip(
            sample["vec_id"].to_numpy(), distances, strict=True
        ):
            cell_dists = np.add.outer(first_dists, second_dists).ravel()
            probe_depths += [
                np.count_nonzero(cell_dists <= cell_dists[c])
                for c in true_cells[query_ids == query_id]
            ]
        if not probe_depths:
            return 0
        n_probes = int(np.quantile(probe_depths, recall, method="higher"))
        measured_recall = np.mean(np.array(probe_depths) <= n_probes)
        log.info(
            "%d of %d cells give a recall of %.3f",
            n_probes,
            len(self.cell_sizes),
            measured_recall,
        )
        return n_probes


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, count: int, recall: float = RECALL
) -> DataFrame:
    """Index ``embeddings``, calibrate the probe count for the target ``recall``, and search."""
    index = MultiIndex.build(embeddings)
    return index.search(queries, count, index.cells_for_recall(queries, count, recall))


def _filter_and_deduplicate_vectors(
    embeddings: DataFrame, dim: int | None
) -> DataFrame:
    vectors = filter_valid_vectors(embeddings).where(F.size("embedding") == dim)
    vectors = vectors.withColumn("vec_id", F.col("vec_id").cast("long"))
    return deduplicate_by_key(vectors, "vec_id", "embedding")


def _top_k_matches(matches: DataFrame, count: int) -> DataFrame:
    return top_k_per_key(matches, "query_id", [F.desc("score"), "vec_id"], count)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two to prevent overflow while preserving cosines."""
    matrix = to_numpy_matrix(vectors, len(vectors[0]))
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _route_queries(
    quantiser: Quantiser,
    cell_sizes: np.ndarray,
    shards: np.ndarray,
    least_cells: int,
    least_entries: int,
    queries: pa.Array,
) -> tuple[list]:
    """Return the non-empty cells that each query probes, grouped by shard."""
    sizes, routes = cell_sizes.tolist(), []
    for first_dists, second_dists in quantiser.distances(queries):
        probed, n_entries = [], 0
        for cell in cells_by_distance(first_dists, second_dists):
            probed.append(cell)
            n_entries += sizes[cell]
            if len(probed) >= least_cells and n_entries >= least_entries:
                break
        cells = np.sort(probed)
        cells = cells[cell_sizes[cells] > 0]
        groups = Ragged(cells, split_runs(shards[cells]).offsets)
        routes.append([{"shard": shards[group[0]], "cells": group} for group in groups])
    return (routes,)


def _rerank(entries: pa.Table, visits: pa.Table, count: int) -> pa.Table:
    entries = entries.sort_by("cell")
    entry_cells = entries["cell"].to_numpy()

    def find_rows(cells: np.ndarray) -> np.ndarray:
        starts = entry_cells.searchsorted(cells)
        return concat_ranges(
            starts, entry_cells.searchsorted(cells, side="right") - starts
        )

    return _score_candidates(
        entries, visits, map(find_rows, Ragged.from_lists(visits["cells"])), count
    )


def _score_candidates(
    entries: pa.Table | pa.RecordBatch,
    queries: pa.Table,
    candidates: Iterator,
    count: int,
) -> pa.Table:
    """Return each query's top ``count`` matches among its candidate rows of ``entries``.

    Matrix product rounding varies by row position, so it only prefilters; finalists are rescored.
    """
    ids = entries["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(entries["embedding"])
    norms = np.sqrt(np.square(vectors).sum(axis=1))
    query_vectors = _to_scaled_matrix(queries["embedding"])
    query_candidates = zip(
        queries["vec_id"].to_numpy(), query_vectors, candidates, strict=True
    )
    positions, matches = np.arange(len(ids)), []
    for query_id, query, candidate_rows in query_candidates:
        not_self = ids[candidate_rows] != query_id
        rows = positions[candidate_rows][not_self]
        approx_scores = (vectors[candidate_rows] @ query)[not_self]
        if len(rows) > count:
            approx_scores /= norms[rows]
            rows = rows[
                approx_scores
                >= np.partition(approx_scores, -count)[-count] - SCORE_TOLERANCE
            ]
        query_norm = np.sqrt(np.square(query).sum())
        scores = (vectors[rows] * query).sum(axis=1) / (query_norm * norms[rows])
        top_k = np.lexsort((ids[rows], -scores))[:count]
        matches.append((np.full(len(top_k), query_id), rows[top_k], scores[top_k]))
    query_ids, rows, scores = map(np.concatenate, zip(*matches, strict=True))
    cells = entries["cell"].to_numpy()[rows]
    return pa.table(
        {"query_id": query_ids, "vec_id": ids[rows], "cell": cells, "score": scores}
    )
