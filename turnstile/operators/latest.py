"""Keep one row per key: the newest by an explicit arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the whole row with the largest ``order`` tuple.

    A ``max_by`` aggregate combines map-side before the shuffle, so a key with
    many copies (a hot game or venue) is reduced inside each task instead of
    being gathered into one.
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])
    )
