"""Brute-force reference implementations for the recommender, using dictionaries of vectors."""

import numpy as np
from pyspark.sql import DataFrame

from aislewise.recommender.model import AlsParams

Vectors = dict[int, np.ndarray]
Ratings = dict[tuple[int, int], float]


def vectors_of(table: DataFrame) -> Vectors:
    return {row[0]: np.array(row.features) for row in table.collect()}


def collect_factors(factors_df: DataFrame) -> tuple[Vectors, Vectors]:
    """Collect visitor and item factors from a DataFrame with ``kind``, ``id`` and ``features``."""
    kind_dfs = (
        factors_df.where(factors_df.kind == kind).drop("kind")
        for kind in ("visitor", "item")
    )
    return tuple(map(vectors_of, kind_dfs))


def collect_ratings(table: DataFrame) -> Ratings:
    return {(row.visitorid, row.itemid): row.rating for row in table.collect()}


def transpose_ratings(ratings: Ratings) -> Ratings:
    return {
        (column_id, row_id): rating for (row_id, column_id), rating in ratings.items()
    }


def rank_all_items(
    queries: Vectors, items: Vectors
) -> dict[int, list[tuple[int, float]]]:
    """Return all (item, score) pairs for each query, ordered by descending score, then id."""
    item_ids = np.array(list(items))
    item_matrix = np.array(list(items.values()))
    rankings = {}
    for query_id, query in queries.items():
        scores = np.cumsum(item_matrix * query, axis=1)[:, -1]
        order = np.lexsort((item_ids, -scores))
        rankings[query_id] = list(zip(item_ids[order].tolist(), scores[order].tolist()))
    return rankings


def top_k_rows(
    queries: Vectors, items: Vectors, count: int = 10, excluded_pairs=()
) -> list[tuple]:
    """Return the top ``count`` eligible items per query as sorted (query, rank, item, score) rows."""
    rows = []
    for query_id, ranked in rank_all_items(queries, items).items():
        eligible = [
            match for match in ranked if (query_id, match[0]) not in excluded_pairs
        ]
        rows += [
            (query_id, rank, *match) for rank, match in enumerate(eligible[:count], 1)
        ]
    return sorted(rows)


def _build_rating_matrix(
    ratings: Ratings, row_ids: list[int], column_ids: list[int]
) -> np.ndarray:
    row_index, column_index = (
        {key: n for n, key in enumerate(keys)} for keys in (row_ids, column_ids)
    )
    matrix = np.zeros((len(row_ids), len(column_ids)))
    for (row_id, column_id), rating in ratings.items():
        if column_id in column_index:
            matrix[row_index[row_id], column_index[column_id]] = rating
    return matrix


def solve_ridge_vectors(
    ratings: Ratings, fixed_factors: Vectors, params: AlsParams
) -> Vectors:
    """Solve a weighted ridge regression against all fixed factors for each rating matrix row."""
    row_ids = sorted(
        {row_id for row_id, column_id in ratings if column_id in fixed_factors}
    )
    matrix = np.array(list(fixed_factors.values()))
    result = {}
    for row_id, row in zip(
        row_ids, _build_rating_matrix(ratings, row_ids, list(fixed_factors))
    ):
        weighted = matrix.T * (1 + params.alpha * row)
        ridge = params.reg_lambda * np.count_nonzero(row) * np.eye(params.rank)
        result[row_id] = np.linalg.solve(
            weighted @ matrix + ridge, weighted @ (row > 0)
        )
    return result


def implicit_feedback_loss(
    ratings: Ratings, visitors: Vectors, items: Vectors, params: AlsParams
) -> float:
    """Compute the implicit-feedback loss over all visitor-item pairs."""
    rating_matrix = _build_rating_matrix(ratings, list(visitors), list(items))
    visitor_matrix, item_matrix = (
        np.array(list(factors.values())) for factors in (visitors, items)
    )
    errors = (1 + params.alpha * rating_matrix) * (
        (rating_matrix > 0) - visitor_matrix @ item_matrix.T
    ) ** 2
    squared_norms = (visitor_matrix**2).sum(axis=1)[:, None] + (item_matrix**2).sum(
        axis=1
    )
    return errors.sum() + params.reg_lambda * squared_norms[rating_matrix > 0].sum()


def assert_vectors_close(actual: Vectors, expected: Vectors) -> None:
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert np.linalg.norm(actual[key] - vector) <= 1e-8 * np.linalg.norm(
            vector
        ), key
