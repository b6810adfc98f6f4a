"""Keyed merges for immutable files: each returns the new table state.

Plain Parquet has no MERGE INTO, so a merge is an anti join plus a union (whole
row replacement) or a full outer join with per-column rules. Callers write the
result to a fresh path rather than over the one being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows replace target rows with the same key whole, nulls included."""
    keep = target.join(batch.select(*keys), list(keys), "left_anti")
    return keep.unionByName(batch.select(*target.columns))


def coalesce_by_key(
    target: DataFrame, batch: DataFrame, key: str, newer_wins: Sequence[str], keep_old: Sequence[str] = ()
) -> DataFrame:
    """Full outer merge on ``key``: for ``newer_wins`` columns a non-null batch value
    wins, else the old value stays; ``keep_old`` columns keep any existing value."""
    t = target.alias("t")
    b = batch.alias("b")
    cols = [F.coalesce(F.col(f"t.{key}"), F.col(f"b.{key}")).alias(key)]
    cols += [F.coalesce(F.col(f"b.{c}"), F.col(f"t.{c}")).alias(c) for c in newer_wins]
    cols += [F.coalesce(F.col(f"t.{c}"), F.col(f"b.{c}")).alias(c) for c in keep_old]
    return t.join(b, F.col(f"t.{key}") == F.col(f"b.{key}"), "full_outer").select(*cols)
