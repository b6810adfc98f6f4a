"""Searches of a set of query vectors against all vectors, in blocks that fit one task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import settle

#: Vectors in a block of candidates, and in a block of queries.
BLOCK, QUERIES = 8192, 8192

#: (candidates, their ids, queries, their ids, k) -> query positions, candidate positions, scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that can take part, one per id.

    Left out: null ids, and vectors that are null, empty or hold a null or a
    non-finite component. Of rows equal in id the smallest vector stays.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (
        df.select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector"))
        .where(F.col("id").isNotNull() & (F.size(vector) > 0) & ~odd)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def best_first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, highest first, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def search_in_blocks(vectors: DataFrame, is_query: Column, k: int, search: Search) -> DataFrame:
    """Each query's k best other vectors: (query_id, rank, id, score), rank from 1, ties to the smaller id.

    ``vectors`` comes from :func:`usable`, ``is_query`` is a condition on its
    ``id``. Every block of queries meets every block of candidates in a task of
    its own, which keeps k rows a query; those are then ranked together. Only
    vectors of equal dimension are compared.
    """
    vectors = settle(vectors.withColumn("query", is_query).withColumn("width", F.size("vector")), "vectors")
    total, asked = vectors.agg(F.count("*"), F.count_if("query")).first()
    blocks, groups = -(-total // BLOCK) or 1, -(-asked // QUERIES) or 1
    place = F.xxhash64("id")

    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(place, F.lit(parts))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long")))
        )

    keys = ["width", "block", "batch"]
    candidates = spread(vectors.drop("query"), "block", blocks, "batch", groups).groupBy(*keys)
    queries = spread(vectors.where("query").drop("query"), "batch", groups, "block", blocks).groupBy(*keys)
    id_type = vectors.schema["id"].dataType.simpleString()

    def meet(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or asked.empty:
            return pd.DataFrame({"query_id": asked["id"][:0], "id": rows["id"][:0], "score": np.zeros(0)})
        rows, asked = rows.sort_values("id"), asked.sort_values("id")
        x, q = np.stack(rows["vector"].to_numpy()), np.stack(asked["vector"].to_numpy())
        ids, query_ids = rows["id"].to_numpy(), asked["id"].to_numpy()
        who, found, scores = search(x, ids, q, query_ids, k)
        return pd.DataFrame({"query_id": query_ids[who], "id": ids[found], "score": scores})

    met = queries.cogroup(candidates).applyInPandas(
        lambda asked, rows: meet(rows, asked), f"query_id {id_type}, id {id_type}, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
