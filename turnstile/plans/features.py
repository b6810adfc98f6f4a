"""Model features: calendar, weather, target and both teams' recent form.

A team's form is its win rate over its previous 5, 10 and 20 eligible games,
never including the game itself, so a game's own result cannot leak into its
features. Windows do not reset by season.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.calendar import day_name, game_type, weekend_flag
from turnstile.functions.numbers import half_up

DEFAULT_START = dt.date(2025, 3, 20)
DEFAULT_END = dt.date(2025, 10, 5)
FORM_SIZES = (5, 10, 20)
RATE_COLUMNS = [f"{side}_win_pct_{n}" for side in ("home", "away") for n in FORM_SIZES]
FEATURE_COLUMNS = [
    "game_id", "game_date", "season", "home_team", "away_team", "venue_name", "attendance",
    "day_of_week", "weekend_flag", "month", "start_time_utc", "temperature_f",
    "precipitation_mm", "wind_kmh", *RATE_COLUMNS,
]


def calendar_columns(games: DataFrame) -> DataFrame:
    """One row per distinct game_date with season, month, day name, weekend flag and label."""
    d = F.col("game_date")
    return games.select("game_date").distinct().select(
        "game_date",
        F.year(d).alias("season"),
        F.month(d).alias("month"),
        day_name(d).alias("day_of_week"),
        weekend_flag(d).alias("weekend_flag"),
        game_type(weekend_flag(d)).alias("game_type"),
    )


def base_games(games: DataFrame) -> DataFrame:
    """Loaded games with calendar columns and unit-named weather, before any filter."""
    d = F.col("game_date")
    return games.select(
        "game_id",
        "game_date",
        F.year(d).alias("season"),
        "home_team",
        "away_team",
        "venue_name",
        "attendance",
        day_name(d).alias("day_of_week"),
        weekend_flag(d).alias("weekend_flag"),
        F.month(d).alias("month"),
        F.col("start_time").alias("start_time_utc"),
        "temperature_f",
        F.col("precipitation").alias("precipitation_mm"),
        F.col("wind_speed").alias("wind_kmh"),
        "home_score",
        "away_score",
    )


def eligible_games(base: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Positive attendance, both scores present, start <= game_date <= end.

    The range is applied before any rolling statistic, so games outside it
    never count toward form.
    """
    return base.filter(
        (F.col("attendance") > 0)
        & F.col("home_score").isNotNull()
        & F.col("away_score").isNotNull()
        & F.col("game_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    ).select("game_id", "game_date", "home_team", "away_team", "home_score", "away_score")


def team_results(eligible: DataFrame) -> DataFrame:
    """Two rows per game, one per side, from a single scan; a tie is a loss for both."""
    def side(name: str, team: str, mine: str, theirs: str):
        return F.struct(
            F.lit(name).alias("side"),
            F.col(team).alias("team"),
            F.col(mine).alias("team_score"),
            F.col(theirs).alias("opponent_score"),
        )

    rows = eligible.select(
        "game_id",
        "game_date",
        F.inline(
            F.array(
                side("home", "home_team", "home_score", "away_score"),
                side("away", "away_team", "away_score", "home_score"),
            )
        ),
    )
    return rows.select(
        "game_id", "side", "game_date", "team", "team_score", "opponent_score",
        (F.col("team_score") > F.col("opponent_score")).cast("int").alias("win"),
    )


def rolling_win_pct(results: DataFrame, sizes=FORM_SIZES) -> DataFrame:
    """Mean win of each team's previous n rows by (game_date, game_id), excluding the current one.

    All frames share one ordering, so Spark sorts each team's rows once.
    """
    w = Window.partitionBy("team").orderBy("game_date", "game_id")
    rates = [F.avg("win").over(w.rowsBetween(-n, -1)).alias(f"win_pct_{n}") for n in sizes]
    return results.select("game_id", "side", "team", *rates)


def home_away_pivot(rolling: DataFrame, sizes=FORM_SIZES) -> DataFrame:
    """One row per game with the six rates, rounded half-up to 3 places."""
    aggs = [
        half_up(F.max(F.when(F.col("side") == side, F.col(f"win_pct_{n}"))), 3).alias(f"{side}_win_pct_{n}")
        for side in ("home", "away")
        for n in sizes
    ]
    return rolling.groupBy("game_id").agg(*aggs)


def feature_table(games: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One feature row per eligible game (the ml_features_attendance table)."""
    base = base_games(games)
    eligible = eligible_games(base, start, end)
    rates = home_away_pivot(rolling_win_pct(team_results(eligible)))
    return base.join(eligible.select("game_id"), "game_id", "left_semi").join(rates, "game_id").select(
        *FEATURE_COLUMNS
    )
