"""Dense linear algebra kernels that Spark tasks run on bounded-size blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tolerance well above a dot product's rounding error, relative to the norms of its two vectors.
SLACK = 1e-12
NUMBERS_AT_ONCE = 2**21


def to_numpy_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to the rows of a float64 matrix."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(-1, width)


def to_arrow_column(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def exact_dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right to match Spark bit for bit."""
    terms = left * right
    total = terms[:, 0].copy()
    for column in terms.T[1:]:
        total += column
    return total


def cone_upper_bounds(
    queries: np.ndarray,
    axes: np.ndarray,
    half_angles: np.ndarray,
    max_norms: np.ndarray,
) -> np.ndarray:
    """Compute an upper bound on each query's score in each cone of item vectors.

    A cone's vectors lie within ``half_angles`` of its unit axis, with norms up to ``max_norms``.
    A zero axis bounds only the norm.
    """
    query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
    cosines = (queries / np.where(query_norms > 0, query_norms, 1)) @ axes.T
    cosines[:, ~axes.any(axis=1)] = 1
    # Compute the cosine of the angle to the cone boundary, using an angle of 0 inside the cone.
    np.clip(cosines, -1, np.cos(half_angles), out=cosines)
    sines = np.square(cosines)
    np.sqrt(np.subtract(1, sines, out=sines), out=sines)
    sines *= np.sin(half_angles)
    cosines *= np.cos(half_angles)
    upper_bounds = np.maximum(np.add(cosines, sines, out=cosines), 0, out=cosines)
    # A rounding error of eps in a cosine near 1 grows to about sqrt(eps) in the sine.
    upper_bounds += np.sqrt(SLACK)
    upper_bounds *= max_norms
    upper_bounds *= query_norms
    return upper_bounds


def slice_batches(
    batches: Iterator[pa.RecordBatch], elements_per_row: int
) -> Iterator[pa.RecordBatch]:
    """Slice batches to limit the size of a matrix with ``elements_per_row`` columns."""
    max_rows = max(NUMBERS_AT_ONCE // elements_per_row, 1)
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Realign sorted batches to group boundaries and yield each with its group start offsets."""
    pending_batches, last_key = [], None
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        pending_batches.append(batch)
        key_diffs = np.diff(
            key_values, axis=0, prepend=key_values[:1] if last_key is None else last_key
        )
        starts = np.flatnonzero(key_diffs.any(axis=1)) + sum(
            map(len, pending_batches[:-1])
        )
        if len(starts):
            combined_batch = pa.concat_batches(pending_batches)
            yield combined_batch.slice(0, starts[-1]), np.append(0, starts[:-1])
            pending_batches = [combined_batch.slice(starts[-1])]
        last_key = key_values[-1:]
    if pending_batches:
        yield pa.concat_batches(pending_batches), np.zeros(1, np.int64)


def build_normal_equations(
    vectors: np.ndarray,
    extra_confidence: np.ndarray,
    starts: np.ndarray,
    group_sizes: np.ndarray,
) -> np.ndarray:
    """Build each group's matrix sum((c - 1) y y'), with sum(c y) appended as the last row."""
    rank = vectors.shape[1]
    weighted = np.column_stack(
        [vectors * extra_confidence[:, None], 1 + extra_confidence]
    )
    equations = np.empty((len(starts), rank + 1, rank))
    for size in np.unique(group_sizes):
        group_indices = np.flatnonzero(group_sizes == size)
        row_indices = starts[group_indices, None] + np.arange(size)
        equations[group_indices] = (
            weighted[row_indices].transpose(0, 2, 1) @ vectors[row_indices]
        )
    return equations


def solve_normal_equations(
    equations: np.ndarray, gram: np.ndarray, ridge_penalties: np.ndarray
) -> np.ndarray:
    """Solve for each group's factors, adding the Gram matrix for unrated pairs and a ridge term."""
    matrices = equations[:, :-1] + gram
    diagonal = np.arange(len(gram))
    matrices[:, diagonal, diagonal] += ridge_penalties[:, None]
    return np.linalg.solve(matrices, equations[:, -1, :, None])[:, :, 0]
