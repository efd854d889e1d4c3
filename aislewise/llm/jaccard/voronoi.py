"""Voronoi partitioning of shingle sets and the exact similarity join within a single task.

A set's primary region is that of its nearest pivot. By the triangle inequality, a matching set can
have a different primary region only if that pivot is at most twice the radius further away; the
set is then replicated there (Jacox and Samet, "Metric space similarity joins", 2008). Replicas go
only to higher-numbered regions and are not compared with each other, so each match is found once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from aislewise.llm.common.ragged import Ragged, split_runs
from aislewise.llm.common.text import dictionary_encode, mix64
from aislewise.llm.jaccard.shingles import Similarity

MAX_PIVOTS = 16
LEAF_MEMBERS = 8
# Sets at least this far from every pivot are assigned to region 0.
FAR_DISTANCE = 0.5
# Split a region only if at most this fraction of its pairwise comparisons remains.
MAX_SPLIT_COST_RATIO = 0.75
# Margin on distance bounds to absorb floating-point rounding error.
TOLERANCE = 1e-9
COLUMN_BATCH_SIZE = 1024


def distances(sets: Ragged, pivot: np.ndarray) -> np.ndarray:
    """Return each non-empty set's Jaccard distance to ``pivot``, which must be sorted ascending."""
    if not len(pivot):
        return np.ones(len(sets))
    overlap = sets.sums(
        pivot.take(pivot.searchsorted(sets.values), mode="clip") == sets.values
    )
    return 1 - overlap / (sets.sizes + len(pivot) - overlap)


def select_pivots(sample: Ragged, radius: float) -> list[np.ndarray]:
    """Greedily select pivots far enough apart that their regions are not fully replicated."""
    pivots = []
    min_distances = np.full(len(sample), np.inf)
    for index, shingles in enumerate(sample):
        if min_distances[index] > min(2 * radius, FAR_DISTANCE + radius):
            pivots.append(shingles)
            min_distances = np.minimum(min_distances, distances(sample, shingles))
    return pivots


def compute_memberships(
    sets: Ragged, pivots: list[np.ndarray], radius: float
) -> np.ndarray:
    """Return a set-by-region membership mask. A set's first region is its primary region."""
    dists = np.column_stack(
        [np.full(len(sets), FAR_DISTANCE), *(distances(sets, p) for p in pivots)]
    )
    bound = (
        np.minimum(dists.min(axis=1) + 2 * radius, FAR_DISTANCE + radius) + TOLERANCE
    )
    return (dists <= bound[:, None]) & (
        np.arange(dists.shape[1]) >= dists.argmin(axis=1)[:, None]
    )


def join_region(members: pa.Table, similarity: Similarity) -> pa.Table:
    """Self-join a region's members on similarity, skipping pairs that share a mark.

    Each output row holds a ``node``, the number of additional documents it matches (``links``) and
    a node in its connected component (``reached``). A cluster of near-duplicates therefore produces
    one row per member rather than one per pair.
    """
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    sets = Ragged.from_lists(members["shingles"])
    _, marks = dictionary_encode(members["marks"].combine_chunks())
    results = [np.empty((3, 0), np.int64)]
    for rows, replica_bits in _iter_leaves(
        sets, np.argsort(mix64(nodes)), similarity.radius
    ):
        leaf = sets.take(rows)
        overlap = _intersection_sizes(leaf)
        is_match = similarity.is_enough(
            overlap, leaf.sizes[:, None] + leaf.sizes - overlap
        )
        is_match &= (replica_bits[:, None] & replica_bits) == 0
        is_match &= _intersection_sizes(marks.take(rows)) == 0
        np.fill_diagonal(is_match, False)
        component_ids = _label_components(is_match, nodes[rows])
        leaf_result = np.stack([nodes[rows], component_ids, is_match @ copies[rows]])
        results.append(leaf_result[:, is_match.any(axis=1)])
    return pa.table(list(np.hstack(results)), ["node", "reached", "links"])


def _iter_leaves(
    sets: Ragged, rows: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Recursively partition the shuffled ``rows``, yielding each leaf's rows and their bitmasks.

    A row's bitmask has one bit set for each level at which the row is a replica.
    """
    stack = [(rows, np.zeros(len(rows), np.int64), 0)]
    while stack:
        rows, replica_bits, level = stack.pop()
        if len(rows) > LEAF_MEMBERS:
            pivots = select_pivots(sets.take(rows[:MAX_PIVOTS]), radius)
            memberships = compute_memberships(sets.take(rows), pivots, radius)
            if (
                np.square(memberships.sum(axis=0)).sum()
                <= MAX_SPLIT_COST_RATIO * len(rows) ** 2
            ):
                primary_ids = memberships.argmax(axis=1)
                for region in np.unique(primary_ids):
                    mask = memberships[:, region]
                    bits = (
                        replica_bits[mask]
                        | (primary_ids[mask] != region).astype(int) << level
                    )
                    stack.append((rows[mask], bits, level + 1))
                continue
        if len(rows) > 1:
            yield rows, replica_bits


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid.

    Values that occur in exactly the same sets, such as the shingles of one passage, are collapsed
    into one weighted column of the incidence matrix.
    """
    overlap = np.zeros((len(sets), len(sets)))
    if not len(sets.values):
        return overlap
    order = sets.values.argsort()
    postings = Ragged(sets.owners()[order], split_runs(sets.values[order]).offsets)
    repeated = np.flatnonzero(postings.sizes > 1)
    signatures = postings.sums(
        mix64(np.arange(len(sets))).view(np.int64)[postings.values]
    )
    _, first_idx, weights = np.unique(
        signatures[repeated], return_index=True, return_counts=True
    )
    for start in range(0, len(first_idx), COLUMN_BATCH_SIZE):
        batch = slice(start, start + COLUMN_BATCH_SIZE)
        columns = postings.take(repeated[first_idx[batch]])
        incidence = np.zeros((len(sets), len(columns)))
        incidence[columns.values, columns.owners()] = 1
        overlap += (incidence * weights[batch]) @ incidence.T
    return overlap


def _label_components(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Label each node with its connected component's minimum. ``adjacency`` must be symmetric."""
    labels = nodes.copy()
    unvisited = adjacency.any(axis=1)
    for root in np.argsort(nodes):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            labels[frontier], unvisited[frontier] = nodes[root], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return labels
