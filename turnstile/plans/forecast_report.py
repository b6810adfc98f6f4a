"""Forecast reports over the published forecasts in view.

Global thresholds (the 15th and 85th percentiles) enter each row as scalar
subqueries: Spark computes them once and never pairs rows with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


HIGH_Q, LOW_Q = 0.85, 0.15
PRIORITY_K, CARDS_K = 12, 5
RAIN_MM, COLD_F, COLD_FILL_F = 1, 10, 20
LOW, HIGH, NORMAL = "Low Demand", "High Demand", "Normal"
WEATHER_RISK, HIGH_CROWD, MONITOR = "Weather Risk", "High Crowd", "Monitor"


def risk_flags(view: DataFrame) -> DataFrame:
    """Interval width, and a weather-risk flag for rain or for cold on a non-weekend day.

    Null rain reads as 0 and null temperature as 20; the cold threshold
    compares degrees F with 10 exactly as the published rule states.
    """
    rain = F.coalesce(F.col("precipitation_mm"), F.lit(0)) >= RAIN_MM
    cold = (F.coalesce(F.col("temperature_f"), F.lit(COLD_FILL_F)) <= COLD_F) & ~F.coalesce(
        F.col("weekend_flag"), F.lit(False)
    )
    return view.select(
        "*",
        (F.col("hi95") - F.col("lo95")).alias("interval_width"),
        (rain | cold).alias("weather_risk_flag"),
    )


def demand_thresholds(view: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """One row: q15 and q85 of pred_attendance (exact, or from a bounded sketch)."""
    p = F.col("pred_attendance")
    if approximate:
        q = F.percentile_approx(p, [LOW_Q, HIGH_Q], accuracy).cast("array<double>")
    else:
        q = F.percentile(p, [LOW_Q, HIGH_Q])
    return view.agg(q.alias("q")).select(F.col("q")[0].alias("q15"), F.col("q")[1].alias("q85"))


def demand_flags(view: DataFrame, approximate: bool = False) -> DataFrame:
    """Low at or below q15 (wins ties), High at or above q85, else Normal."""
    th = demand_thresholds(view, approximate).select(F.struct("q15", "q85")).scalar()
    q15, q85 = th["q15"], th["q85"]
    p = F.col("pred_attendance")
    flag = F.when(p <= q15, F.lit(LOW)).when(p >= q85, F.lit(HIGH)).otherwise(F.lit(NORMAL))
    return view.select("*", q15.alias("q15"), q85.alias("q85"), flag.alias("demand_flag"))


def forecast_flags(view: DataFrame) -> DataFrame:
    """Weather Risk, else High Crowd for high demand, else Monitor (plus the inputs)."""
    flagged = demand_flags(risk_flags(view))
    flag = (
        F.when(F.col("weather_risk_flag"), F.lit(WEATHER_RISK))
        .when(F.col("demand_flag") == HIGH, F.lit(HIGH_CROWD))
        .otherwise(F.lit(MONITOR))
    )
    return flagged.withColumn("forecast_flag", flag)


FLAG_COLUMNS = [
    "game_id", "model_name", "game_date", "home_team", "away_team", "venue_name",
    "pred_attendance", "lo95", "hi95", "forecast_flag",
]


def forecast_kpis(view: DataFrame) -> DataFrame:
    return view.agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("pred_attendance").alias("avg_pred"),
        F.max("pred_attendance").alias("max_pred"),
        F.avg(F.col("hi95") - F.col("lo95")).alias("avg_width"),
        F.max("run_ts_utc").alias("latest_run"),
    )


def daily_forecast(view: DataFrame) -> DataFrame:
    return view.groupBy("game_date").agg(
        F.avg("pred_attendance").alias("avg_pred_attendance"),
        F.avg("lo95").alias("avg_lo95"),
        F.avg("hi95").alias("avg_hi95"),
        F.count(F.lit(1)).alias("games"),
    )


def flag_counts(flagged: DataFrame) -> DataFrame:
    return flagged.groupBy(F.col("forecast_flag").alias("flag")).agg(F.count(F.lit(1)).alias("games"))


def _top(candidates: DataFrame, order, k: int, columns) -> DataFrame:
    """First k rows in ``order`` with rank 1..k (a top-k report: the limit is the feature)."""
    w = Window.orderBy(*order)
    return (
        candidates.orderBy(*order)
        .limit(k)
        .select(F.row_number().over(w).cast("int").alias("rank"), *columns)
    )


def _or_all(flagged: DataFrame, is_candidate) -> DataFrame:
    """Rows where ``is_candidate`` holds, or every row when it holds nowhere."""
    any_candidate = flagged.agg(F.bool_or(is_candidate)).scalar()
    return flagged.filter(is_candidate | ~F.coalesce(any_candidate, F.lit(False)))


def priority_games(flagged: DataFrame, k: int = PRIORITY_K) -> DataFrame:
    cand = (F.col("forecast_flag") != MONITOR) | (F.col("pred_attendance") >= F.col("q85"))
    order = [F.col("forecast_flag").asc(), F.col("pred_attendance").desc(), F.col("game_id").asc(), F.col("model_name").asc()]
    return _top(_or_all(flagged, cand), order, k, FLAG_COLUMNS)


def priority_cards(flagged: DataFrame, k: int = CARDS_K) -> DataFrame:
    cand = F.col("forecast_flag") != MONITOR
    order = [F.col("pred_attendance").desc(), F.col("game_id").asc(), F.col("model_name").asc()]
    cols = [c for c in FLAG_COLUMNS if c != "venue_name"]
    return _top(_or_all(flagged, cand), order, k, cols)


def accuracy_aggs(actual: str, pred: str, prefix: str = ""):
    """MAE, RMSE and R-squared (1 - MSE / population variance; null when that is 0)."""
    e = F.col(actual) - F.col(pred)
    mse = F.avg(e * e)
    return [
        F.avg(F.abs(e)).alias(f"{prefix}mae"),
        F.sqrt(mse).alias(f"{prefix}rmse"),
        (F.lit(1.0) - F.try_divide(mse, F.var_pop(actual))).alias(f"{prefix}r2"),
    ]


def coverage(actual: str = "attendance", lo: str = "lo95", hi: str = "hi95") -> F.Column:
    return F.avg(F.col(actual).between(F.col(lo), F.col(hi)).cast("double"))


def published_forecast_accuracy(view: DataFrame) -> DataFrame:
    return (
        view.filter(F.col("attendance").isNotNull())
        .groupBy("model_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *accuracy_aggs("attendance", "pred_attendance"),
            F.avg(F.col("hi95") - F.col("lo95")).alias("mean_width"),
            coverage().alias("coverage"),
        )
    )
