"""Calibration, metrics, model comparison and publishing of forecasts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.merge import replace_by_key
from turnstile.operators.position import exact_quantile
from turnstile.plans.forecast_report import accuracy_aggs, coverage

Q = 0.95
MODEL_NAME = "random_forest_v1_conformal"
INTERVAL_METHOD = "conformal_95_valid"
CONTEXT = [
    "game_id", "game_date", "season", "attendance", "home_team", "away_team", "venue_name",
    "day_of_week", "weekend_flag", "month",
]
FORECAST_TABLE_COLUMNS = [
    "game_id", "model_name", "run_ts_utc", "interval_method", "pred_attendance", "lo95", "hi95",
]


def residual_q95(valid_scored: DataFrame) -> DataFrame:
    """One row: the exact, linearly interpolated 0.95 quantile of |attendance - prediction|."""
    e = F.abs(F.col("attendance") - F.col("pred_attendance"))
    return exact_quantile(valid_scored, e, Q, "q95")


def residuals(valid_scored: DataFrame) -> DataFrame:
    """Validation residuals with the interval half-width on every row."""
    q95 = residual_q95(valid_scored).scalar()
    return valid_scored.select(
        "game_id", "game_date", "season", "attendance", "pred_attendance",
        (F.col("attendance") - F.col("pred_attendance")).alias("residual"),
        q95.alias("q95"),
    )


def with_intervals(scored: DataFrame, q95: F.Column) -> DataFrame:
    """lo95 = max(0, pred - q95), hi95 = pred + q95 (null prediction gives null bounds)."""
    p = F.col("pred_attendance")
    return scored.withColumn("lo95", F.when(p.isNotNull(), F.greatest(F.lit(0.0), p - q95))).withColumn(
        "hi95", p + q95
    )


def metrics(scored: DataFrame) -> DataFrame:
    """MAE, RMSE and R-squared per split."""
    return scored.groupBy("split").agg(*accuracy_aggs("attendance", "pred_attendance"))


def model_comparison(scored_by_model: dict[str, DataFrame]) -> DataFrame:
    """One row per model: validation and test metrics, q95 and test coverage, by test RMSE."""
    if not scored_by_model:
        raise ValueError("no registered model to compare")
    rows = []
    for name, scored in scored_by_model.items():
        valid = scored.filter(F.col("split") == "valid")
        test = scored.filter(F.col("split") == "test")
        q95 = residual_q95(valid).scalar()
        v = valid.agg(*accuracy_aggs("attendance", "pred_attendance", "valid_"))
        t = with_intervals(test, q95).agg(
            *accuracy_aggs("attendance", "pred_attendance", "test_"), coverage().alias("test_coverage")
        )
        test_row = t.select(F.struct(*t.columns)).scalar()
        rows.append(
            v.select(
                F.lit(name).alias("model_name"), "*", q95.alias("q95"),
                *[test_row[c].alias(c) for c in t.columns],
            )
        )
    return reduce(DataFrame.unionByName, rows).orderBy("test_rmse", "model_name")


class NaNPrediction(ValueError):
    """A forecast value is NaN; the run is rejected and nothing is written."""


def forecast_rows(test_intervals: DataFrame, model_name: str, method: str, run_ts) -> DataFrame:
    """New table rows: values rounded half to even, null -> 0, one run time."""
    vals = ["pred_attendance", "lo95", "hi95"]
    nan = test_intervals.filter(reduce(lambda a, b: a | b, [F.isnan(F.col(c)) for c in vals])).limit(1).count()
    if nan:
        raise NaNPrediction("NaN in forecasts; publishing rejected")
    return test_intervals.select(
        F.col("game_id").cast("bigint"),
        F.lit(model_name).alias("model_name"),
        F.lit(run_ts).cast("timestamp").alias("run_ts_utc"),
        F.lit(method).alias("interval_method"),
        *[F.bround(F.coalesce(F.col(c), F.lit(0.0)), 0).cast("bigint").alias(c) for c in vals],
    )


def publish(published: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New table state: new rows replace rows with the same (game_id, model_name)."""
    required = set(FORECAST_TABLE_COLUMNS)
    missing = required - set(published.columns) or required - set(new_rows.columns)
    if missing:
        raise ValueError(f"forecast table lacks columns: {sorted(missing)}")
    current = published.select(*FORECAST_TABLE_COLUMNS).dropDuplicates(["game_id", "model_name"])
    return replace_by_key(current, new_rows.select(*FORECAST_TABLE_COLUMNS), ["game_id", "model_name"])
