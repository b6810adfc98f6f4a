"""Chronological train / validation / test split without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.position import global_position

TRAIN_SHARE, VALID_END_SHARE = 0.70, 0.85
MIN_ROWS = 30


class TooFewRows(ValueError):
    """Raised when the feature table is too small to split."""


def cut_points(n: int) -> tuple[int, int]:
    """floor(n * 0.70) and floor(n * 0.85) in binary double arithmetic (n=90 gives 62, 76)."""
    if n < MIN_ROWS:
        raise TooFewRows(f"need at least {MIN_ROWS} feature rows to split, found {n}")
    return int(n * TRAIN_SHARE), int(n * VALID_END_SHARE)


def chronological_split(features: DataFrame) -> DataFrame:
    """Rows with a target, labelled 'train', 'valid' or 'test' in (game_date, game_id) order.

    Positions come from per-date counts (a calendar-bounded table, broadcast)
    plus a row number within each date, so no step sorts the whole table in
    one task. One game date may straddle two parts.
    """
    rows = features.filter(F.col("attendance").isNotNull())
    a, b = cut_points(rows.count())
    pos = global_position(rows, "game_date", ["game_id"], "_pos")
    split = F.when(F.col("_pos") < a, "train").when(F.col("_pos") < b, "valid").otherwise("test")
    return pos.withColumn("split", split).drop("_pos")
