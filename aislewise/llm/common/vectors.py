"""Embedding validation, normalisation and k-means clustering of sampled vectors."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 4096


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` for rows with an id and a finite, non-zero vector."""

    def is_finite(value: Column) -> Column:
        # Spark orders NaN above infinity.
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    is_valid_vector = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    return embeddings.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & is_valid_vector
    )


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero vectors unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def centroid_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each vector's squared norm."""
    return np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    blocks = np.array_split(vectors, len(vectors) // BATCH_ROWS + 1)
    return np.concatenate(
        [centroid_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def fit_centroids(
    sample: np.ndarray, count: int, seed: int, iterations: int = 15
) -> np.ndarray:
    """Fit at most ``count`` k-means centroids to a bounded sample, after deduplicating its rows."""
    sample = np.unique(sample, axis=0)
    centroids = np.random.default_rng(seed).permutation(sample)[:count]
    for _ in range(iterations):
        assignments = nearest_centroids(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        cluster_sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centroids
        )
    return centroids
