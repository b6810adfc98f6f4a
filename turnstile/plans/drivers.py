"""Attendance-driver reports over the game history.

Each report is a grouped aggregate or a small top-k over ``history_view``;
per-team reports group by team in parallel, and global figures are one-row
aggregates combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.calendar import day_order, game_type
from turnstile.functions.stats import ols_intercept, ols_slope, pair_count, pearson
from turnstile.operators.position import global_position

CORRELATED = ["attendance", "temperature_f", "precipitation_mm", "wind_kmh", "home_win_pct_10", "away_win_pct_10"]
DRIVERS = CORRELATED[1:]
TOP_K = 12
OPPONENTS_K = 10
# Right-closed temperature bands (degrees F) and home ten-game win-rate bands.
TEMPERATURE_BANDS = [(0, 60, "<60"), (60, 70, "60-70"), (70, 80, "70-80"), (80, 90, "80-90"), (90, 120, "90+")]
WIN_RATE_BANDS = [(0.0, 0.3, "Low"), (0.3, 0.5, "Below Avg"), (0.5, 0.7, "Above Avg"), (0.7, 1.0, "High")]


def team_list(hist: DataFrame) -> DataFrame:
    """Distinct non-null home teams with a 1-based position in binary string order."""
    teams = hist.select("home_team").filter(F.col("home_team").isNotNull()).distinct()
    # A name's first two characters order buckets the same way the full names
    # order, so positions are numbered per bucket in parallel.
    bucketed = teams.withColumn("_prefix", F.substring("home_team", 1, 2))
    return global_position(bucketed, "_prefix", ["home_team"], "_pos", broadcast_offsets=False).select(
        (F.col("_pos") + 1).cast("int").alias("position"), "home_team"
    )


def filter_bounds(hist: DataFrame) -> DataFrame:
    return hist.agg(
        F.min("game_date").alias("min_date"),
        F.max("game_date").alias("max_date"),
        F.coalesce(F.min("temperature_f").cast("double"), F.lit(0.0)).alias("temp_min"),
        F.coalesce(F.max("temperature_f").cast("double"), F.lit(40.0)).alias("temp_max"),
    )


def driver_kpis(hist: DataFrame) -> DataFrame:
    return hist.agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("attendance").alias("avg_attendance"),
        F.avg("temperature_f").alias("avg_temperature"),
        F.avg("home_win_pct_10").alias("avg_home_win_pct"),
    )


def team_avg_attendance(hist: DataFrame) -> DataFrame:
    return (
        hist.filter(F.col("home_team").isNotNull())
        .groupBy("home_team")
        .agg(F.avg("attendance").alias("avg_attendance"), F.count(F.lit(1)).alias("games"))
    )


def top_teams(hist: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k best-drawing home teams (a top-k report: the limit is the feature)."""
    avg = team_avg_attendance(hist)
    w = Window.orderBy(F.col("avg_attendance").desc(), F.col("home_team").asc())
    return (
        avg.orderBy(F.col("avg_attendance").desc(), F.col("home_team").asc())
        .limit(k)
        .select(F.row_number().over(w).cast("int").alias("rank"), "home_team", "avg_attendance")
    )


def top_teams_semi_join(hist: DataFrame, k: int = TOP_K) -> DataFrame:
    """History games whose home team is among the top k (a left semi join on a k-row side)."""
    top = F.broadcast(top_teams(hist, k).select("home_team"))
    return hist.join(top, "home_team", "left_semi").select(
        "game_id", "game_date", "home_team", "day_of_week", "attendance"
    )


def day_team_heatmap(top_hist: DataFrame) -> DataFrame:
    return (
        top_hist.filter(F.col("day_of_week").isNotNull())
        .groupBy("day_of_week", "home_team")
        .agg(F.avg("attendance").alias("avg_attendance"))
        .select("day_of_week", day_order(F.col("day_of_week")).alias("day_order"), "home_team", "avg_attendance")
    )


def team_variability(top_hist: DataFrame) -> DataFrame:
    return top_hist.groupBy("home_team").agg(
        F.avg("attendance").alias("avg_attendance"), F.stddev_samp("attendance").alias("std_attendance")
    )


def _lift_aggs():
    wk = F.avg(F.when(F.col("weekend_flag"), F.col("attendance"))).alias("weekend_avg")
    wd = F.avg(F.when(~F.col("weekend_flag"), F.col("attendance"))).alias("weekday_avg")
    return [wk, wd]


def weekend_lift(hist: DataFrame) -> DataFrame:
    """Overall row (home_team null) plus one row per home team."""
    overall = hist.agg(*_lift_aggs()).select(F.lit(None).cast("string").alias("home_team"), "*")
    per_team = hist.filter(F.col("home_team").isNotNull()).groupBy("home_team").agg(*_lift_aggs())
    return overall.unionByName(per_team).withColumn("lift", F.col("weekend_avg") - F.col("weekday_avg"))


def correlation_matrix(hist: DataFrame, columns=CORRELATED) -> DataFrame:
    """36 ordered pairs from one aggregate; each pair masked to its complete rows."""
    pairs = [(x, y) for x in columns for y in columns]
    row = hist.agg(*[pearson(F.col(x), F.col(y)).alias(f"{x}|{y}") for x, y in pairs])
    stacked = ", ".join(f"'{x}', '{y}', `{x}|{y}`" for x, y in pairs)
    return row.selectExpr(f"stack({len(pairs)}, {stacked}) as (x, y, r)")


def strongest_driver(corr: DataFrame, drivers=DRIVERS) -> DataFrame:
    """The driver with the largest |r| against attendance; earlier driver wins ties."""
    order = F.array_position(F.array(*[F.lit(d) for d in drivers]), F.col("x"))
    return (
        corr.filter((F.col("y") == "attendance") & F.col("x").isin(*drivers) & F.col("r").isNotNull())
        .orderBy(F.abs("r").desc(), order.asc())
        .limit(1)
        .select(F.col("x").alias("driver"), "r")
    )


def ols_trendlines(hist: DataFrame, xs=("temperature_f", "home_win_pct_10")) -> DataFrame:
    """Least squares of attendance on x per Weekend/Weekday group."""
    g = hist.filter(F.col("weekend_flag").isNotNull()).withColumn("game_type", game_type(F.col("weekend_flag")))
    aggs = []
    for x in xs:
        y, xc = F.col("attendance"), F.col(x)
        aggs += [
            pair_count(xc, y).alias(f"{x}|n"),
            ols_slope(y, xc).alias(f"{x}|slope"),
            ols_intercept(y, xc).alias(f"{x}|intercept"),
            F.pow(pearson(xc, y), 2).alias(f"{x}|r2"),
        ]
    wide = g.groupBy("game_type").agg(*aggs)
    parts = [
        wide.select(
            F.lit(x).alias("x"),
            "game_type",
            F.col(f"`{x}|n`").alias("n"),
            F.col(f"`{x}|slope`").alias("slope"),
            F.col(f"`{x}|intercept`").alias("intercept"),
            F.col(f"`{x}|r2`").alias("r2"),
        )
        for x in xs
    ]
    return reduce(DataFrame.unionByName, parts)


def team_summary(hist: DataFrame) -> DataFrame:
    """Per home team: counts, date range and the distribution of attendance (exact quartiles)."""
    a = F.col("attendance")
    return (
        hist.filter(F.col("home_team").isNotNull())
        .groupBy("home_team")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            F.avg(a).alias("mean"),
            F.stddev_samp(a).alias("std"),
            F.min(a).alias("min"),
            F.percentile(a, [0.25, 0.5, 0.75]).alias("_q"),
            F.max(a).alias("max"),
        )
        .select(
            "home_team", "games", "first_date", "last_date", "mean", "std", "min",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
        )
    )


def approx_team_quartiles(hist: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles from a bounded-memory sketch; each is an observed attendance value.

    ``percentile_approx`` with accuracy 10,000 has relative rank error of at
    most 1/10,000, well inside one percent of rank. It returns the value of rank
    ceil(p * n), while the exact quantile lies at p * (n - 1) + 1. For the lower
    quartile these part when n is a multiple of four; asking for slightly more
    than a quarter gives the nearer value.
    """
    return (
        hist.filter(F.col("home_team").isNotNull())
        .groupBy("home_team")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.percentile_approx("attendance", [0.2501, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(
            "home_team", "games",
            F.col("_q")[0].cast("int").alias("p25"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p75"),
        )
    )


def team_day_of_week_stats(hist: DataFrame) -> DataFrame:
    return (
        hist.filter(F.col("home_team").isNotNull() & F.col("day_of_week").isNotNull())
        .groupBy("home_team", "day_of_week")
        .agg(
            F.count(F.lit(1)).alias("games"),
            F.avg("attendance").alias("mean_attendance"),
            F.median("attendance").alias("median_attendance"),
        )
    )


def team_correlations(hist: DataFrame, drivers=DRIVERS) -> DataFrame:
    wide = hist.filter(F.col("home_team").isNotNull()).groupBy("home_team").agg(
        *[pearson(F.col("attendance"), F.col(x)).alias(x) for x in drivers]
    )
    stacked = ", ".join(f"'{x}', `{x}`" for x in drivers)
    return wide.selectExpr("home_team", f"stack({len(drivers)}, {stacked}) as (x, r)")


def _band(col: str, bands) -> F.Column:
    expr = None
    for lo, hi, label in bands:
        cond = (F.col(col) > lo) & (F.col(col) <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _banded(hist: DataFrame, col: str, bands) -> DataFrame:
    return (
        hist.filter(F.col("home_team").isNotNull())
        .withColumn("bucket", _band(col, bands))
        .filter(F.col("bucket").isNotNull())
        .groupBy("home_team", "bucket")
        .agg(F.avg("attendance").alias("avg_attendance"), F.count(F.lit(1)).alias("games"))
    )


def temperature_buckets(hist: DataFrame) -> DataFrame:
    return _banded(hist, "temperature_f", TEMPERATURE_BANDS)


def win_pct_buckets(hist: DataFrame) -> DataFrame:
    return _banded(hist, "home_win_pct_10", WIN_RATE_BANDS)


def top_opponents(hist: DataFrame, k: int = OPPONENTS_K) -> DataFrame:
    """Per home team, the k visiting teams with the highest mean attendance."""
    pairs = (
        hist.filter(F.col("home_team").isNotNull() & F.col("away_team").isNotNull())
        .groupBy("home_team", "away_team")
        .agg(F.avg("attendance").alias("avg_attendance"), F.count(F.lit(1)).alias("games"))
    )
    w = Window.partitionBy("home_team").orderBy(F.col("avg_attendance").desc(), F.col("away_team").asc())
    return (
        pairs.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("home_team", "rank", "away_team", "avg_attendance", "games")
    )
