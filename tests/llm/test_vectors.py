"""Vector searches against the scores of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from turnstile.llm import pivots, vptree


def table(spark, n=900):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(n, 8))
    x[1::50] = x[0]  # one vector that many rows share
    rows = [(i, v.tolist(), "x") for i, v in enumerate(np.floor(x * 64))]
    odd = [(2000, None, "x"), (2010, [1.0, None] * 4, "x"), (2020, [float("nan")] * 8, "x"), (2030, [0.0] * 8, "x"), (None, [9.0] * 8, "x"), rows[7]]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, vector array<double>, score string")


def expected(rows, k):
    x = np.array([v for _, v, _ in rows])
    for q in range(0, len(x), 10):
        scores = x @ x[q]
        order = [i for i in sorted(range(len(x)), key=lambda i: (-scores[i], i)) if i != q][:k]
        yield from ((q, rank + 1, i, scores[i]) for rank, i in enumerate(order))


def test_both_searches_match_all_pairs(spark):
    rows, df = table(spark)
    rows = [*rows]
    for search in (pivots.exact_top_scores, vptree.nearest):
        got = search(df, "vec_id", "vector", F.col("id") % 10 == 0, 6).where("query_id < 2000")
        assert sorted(tuple(r) for r in got.collect()) == sorted(expected(rows, 6))


def test_skipping_keeps_most_neighbours():
    x = np.random.default_rng(1).normal(size=(4000, 16))
    ids = np.arange(len(x))
    found = {}
    for factor in (1.0, 1.5):
        state = vptree.Search(x, ids, x[:50], ids[:50], 10, factor)
        state.walk(vptree.build(state.points, ids), np.arange(50))
        found[factor] = state.found
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(found[1.0], found[1.5])]) >= 0.9


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert pivots.exact_top_scores(none, "vec_id", "vector", F.lit(True), 5).count() == 0
