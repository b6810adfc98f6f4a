"""Approximate nearest neighbours with a vantage-point tree per shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.vectors import best_first, search_in_blocks, usable

LEAF = 256


@dataclass
class Node:
    """A ball around a vantage point and what lies outside it, or the members of a leaf."""

    members: np.ndarray | None = None
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inside: Node | None = None
    outside: Node | None = None


def build(points: np.ndarray, members: np.ndarray) -> Node:
    """Split at the median distance from the point farthest from the first, down to leaves of ``LEAF``."""
    if len(members) <= LEAF:
        return Node(members=members)
    own = points[members]
    vantage = own[int(((own - own[0]) ** 2).sum(1).argmax())]
    away = np.sqrt(((own - vantage) ** 2).sum(1))
    order = np.argsort(away, kind="stable")
    half = len(order) // 2
    return Node(
        vantage=vantage,
        radius=float(away[order[half]]),
        inside=build(points, members[order[:half]]),
        outside=build(points, members[order[half:]]),
    )


class Search:
    """The k best inner products of many queries at once, kept while the tree is walked.

    Inner products become distances by one more coordinate, which gives all
    candidates the same length; a query has zero there.
    """

    def __init__(self, x: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, factor: float):
        squares = (x * x).sum(1)
        self.x, self.ids, self.queries, self.query_ids, self.factor = x, ids, queries, query_ids, factor
        self.points = np.column_stack([x, np.sqrt(squares.max() - squares)])
        self.flat = np.column_stack([queries, np.zeros(len(queries))])
        self.reach = (queries * queries).sum(1) + squares.max()
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), -1)

    def _leaf(self, members: np.ndarray, who: np.ndarray) -> None:
        scores = self.queries[who] @ self.x[members].T
        scores[self.ids[members][None, :] == self.query_ids[who][:, None]] = -np.inf
        for row in np.flatnonzero(scores.max(1) >= self.scores[who, -1]):
            q = who[row]
            found = np.concatenate([self.found[q], members])
            values = np.concatenate([self.scores[q], scores[row]])
            first = best_first(values, self.ids[found], self.scores.shape[1])
            self.scores[q], self.found[q] = values[first], found[first]

    def walk(self, node: Node, who: np.ndarray) -> None:
        """Visit the nearer half first, then the other where its distance times the factor is within reach."""
        if not len(who):
            return
        if node.members is not None:
            self._leaf(node.members, who)
            return
        away = np.sqrt(((self.flat[who] - node.vantage) ** 2).sum(1))
        near = away < node.radius
        for first, second, chosen in ((node.inside, node.outside, near), (node.outside, node.inside, ~near)):
            own = who[chosen]
            self.walk(first, own)
            reach = np.sqrt(np.maximum(self.reach[own] - 2 * self.scores[own, -1], 0))
            self.walk(second, own[np.abs(away[chosen] - node.radius) * self.factor <= reach])


def nearest(df: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int, factor: float = 1.0) -> DataFrame:
    """Each query's k largest inner products found: (query_id, rank, id, score double).

    Every shard of vectors has a tree of its own. A half of a ball is skipped if
    ``factor`` times the query's distance to it exceeds the distance to the k-th
    best so far: 1 gives the exact result, more skips more. ``is_query`` is a
    condition on ``id``. Vectors that are null, zero or hold a null or
    non-finite component take no part.
    """

    def search(x, ids, queries, query_ids, k):
        state = Search(x, ids, queries, query_ids, k, factor)
        state.walk(build(state.points, np.arange(len(x))), np.arange(len(queries)))
        who, place = np.nonzero(state.scores > -np.inf)
        found = state.found[who, place]
        return who, found, np.einsum("ij,ij->i", queries[who], x[found])

    vectors = usable(df, id_col, vector_col).where(F.exists("vector", lambda c: c != 0))
    return search_in_blocks(vectors, is_query, k, search)
