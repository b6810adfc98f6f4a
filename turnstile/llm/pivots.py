"""Exact search for the largest inner products with a table of distances to pivots."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame

from turnstile.llm.vectors import best_first, search_in_blocks, usable

PIVOTS = 32
#: Candidates evaluated between two looks at the bound.
BATCH = 256


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    squares = (x * x).sum(1)[:, None] + (y * y).sum(1)[None, :] - 2 * x @ y.T
    return np.sqrt(np.maximum(squares, 0))


def choose_pivots(x: np.ndarray, n: int) -> np.ndarray:
    """Vectors far from one another: each is the farthest from those chosen before."""
    chosen = [int((x * x).sum(1).argmax())]
    nearest = _distances(x, x[chosen])[:, 0]
    while len(chosen) < min(n, len(x)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(x, x[chosen[-1:]])[:, 0])
    return x[chosen]


def top_by_pivots(
    x: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k largest inner products of each query with the rows of ``x``, its own id aside.

    By the triangle inequality a candidate is no nearer to the query than their
    distances to any pivot differ. The largest such difference bounds the inner
    product from above. Candidates are evaluated from the highest bound down,
    until no bound reaches the k-th score found.
    """
    pivots = choose_pivots(x, PIVOTS)
    table, asked = _distances(x, pivots).T.copy(), _distances(queries, pivots)
    squares, query_squares = (x * x).sum(1), (queries * queries).sum(1)
    slack = 1e-9 * (squares.max() + query_squares.max())  # rounding of the distances
    who, found, scores = [], [], []
    for i, query in enumerate(queries):
        apart = np.zeros(len(x))
        for to_pivot, own in zip(table, asked[i]):
            np.maximum(apart, np.abs(to_pivot - own), out=apart)
        bounds = (squares + query_squares[i] - apart * apart) / 2 + slack
        bounds[ids == query_ids[i]] = -np.inf
        order = np.argsort(-bounds)
        best, values = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), BATCH):
            if bounds[order[at]] == -np.inf or len(values) == k and bounds[order[at]] < values[-1]:
                break
            some = order[at : at + BATCH]
            some = some[bounds[some] > -np.inf]
            best, values = np.concatenate([best, some]), np.concatenate([values, x[some] @ query])
            first = best_first(values, ids[best], k)
            best, values = best[first], values[first]
        who.append(np.full(len(best), i))
        found.append(best)
        scores.append(values)
    return np.concatenate(who), np.concatenate(found), np.concatenate(scores)


def exact_top_scores(df: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int) -> DataFrame:
    """Each query's k highest inner products with all other vectors: (query_id, rank, id, score double).

    ``is_query`` is a condition on ``id``. The result is exact for vectors of
    whole numbers whose products stay under 2^53. Vectors that are null or hold
    a null or non-finite component take no part.
    """
    return search_in_blocks(usable(df, id_col, vector_col), is_query, k, top_by_pivots)
