"""Team strength per season, from whom each team beat and lost to."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans.ingest import Ingest
from turnstile.session import pin_utc, settle
from turnstile.sources import landing

#: Earlier steps that the next one is combined with, and the change of a logarithm at which a season is solved.
MEMORY, PRECISION = 6, 1e-11
MOST_STEPS = 500


class NotSolved(RuntimeError):
    """The ratings did not settle within the allowed number of steps."""


def decided_games(games: DataFrame) -> DataFrame:
    """season, team, opponent and won, twice for each game with a crowd, two teams and a winner."""
    played = games.where("attendance > 0 and home_score != away_score and home_team != away_team")
    home_won = F.col("home_score") > F.col("away_score")
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"), home_won.alias("won")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"), (~home_won).alias("won")),
    )
    return played.select(F.year("game_date").alias("season"), F.inline(sides))


def _limited(change: Column) -> Column:
    """A change of a logarithm, at most 1 in size: longer ones lead astray."""
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), change))


def _step(state: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each team's Newton step for its own strength, all others held; adds it and the strength to the team's history.

    The joins are merge joins: a broadcast would bring all teams to the driver in every step.
    """
    other = state.select("season", F.col("team").alias("opponent"), F.col("x").alias("y"))
    met = pairs.join(other.hint("merge"), ["season", "opponent"]).join(state.select("season", "team", "x").hint("merge"), ["season", "team"])
    chance = 1 / (1 + F.exp(F.col("y") - F.col("x")))
    sums = met.groupBy("season", "team").agg(F.sum(F.col("games") * chance).alias("expected"), F.sum(F.col("games") * chance * (1 - chance)).alias("slope"))
    own = 1 / (1 + F.exp(-F.col("x")))  # against the average team
    slope = F.greatest(2 * own * (1 - own) + F.col("slope"), F.lit(1e-9))
    step = _limited((F.col("wins") + 1 - 2 * own - F.col("expected")) / slope)
    return state.join(sums.hint("merge"), ["season", "team"]).select(
        "season", "team", "games", "wins", "x",
        F.slice(F.concat(F.array("x"), "xs"), 1, MEMORY + 1).alias("xs"), F.slice(F.concat(F.array(step), "steps"), 1, MEMORY + 1).alias("steps"),
    )


def _difference(column: str, k: int) -> Column:
    return F.col(column)[k] - F.col(column)[k + 1]


def _weights(state: DataFrame, known: int) -> tuple[float, list[tuple]]:
    """The largest open step, and for each season the weights of its last ``known`` changes that cancel the step best.

    Only sums over each season's teams come to the driver: a row for each season.
    """
    products = [(i, j) for i in range(known) for j in range(i, known)]
    rows = state.groupBy("season").agg(
        F.max(F.abs(F.col("steps")[0])).alias("open"),
        F.array(*[F.sum(_difference("steps", i) * _difference("steps", j)) for i, j in products]).alias("g"),
        F.array(*[F.sum(_difference("steps", i) * F.col("steps")[0]) for i in range(known)]).alias("b"),
    ).collect()
    found = []
    for r in rows:
        gram = np.zeros((known, known))
        for (i, j), value in zip(products, r["g"]):
            gram[i, j] = gram[j, i] = value
        scale = np.sqrt(np.maximum(np.diag(gram), 1e-300))
        weights = np.linalg.lstsq(gram / np.outer(scale, scale), np.array(r["b"]) / scale, rcond=1e-13)[0] / scale if known else []
        found.append((r["season"], [float(w) for w in weights]))
    return max((r["open"] for r in rows), default=0.0), found


def team_strength(games: DataFrame) -> DataFrame:
    """Strength of every team in every season, and the mean strength of its opponents.

    Team A beats B with probability sA / (sA + sB). Besides its games, each team
    has one win and one loss against an average team of strength 1, so unbeaten
    teams and leagues that never meet have finite, comparable strengths. The
    strengths are those at which every team's expected wins equal its wins.

    They are found by repeated aggregation over the pairs of teams that met. The
    last few steps are combined to the next one, which saves hundreds of them.
    """
    spark = games.sparkSession
    pairs = settle(decided_games(games).groupBy("season", "team", "opponent").agg(F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins")), "pairs")
    teams = pairs.groupBy("season", "team").agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
    none = F.array().cast("array<double>")
    state = teams.withColumn("x", F.log((F.col("wins") + 1) / (F.col("games") - F.col("wins") + 1))).withColumn("xs", none).withColumn("steps", none)
    for count in range(MOST_STEPS):
        state = settle(_step(state, pairs), "strengths")
        known = min(count, MEMORY)
        left, weights = _weights(state, known)
        if left < PRECISION:
            break
        by_season = F.broadcast(spark.createDataFrame(weights, "season int, weights array<double>"))  # a row for each year
        back = sum((F.col("weights")[k] * (_difference("xs", k) + _difference("steps", k)) for k in range(known)), F.lit(0.0))
        state = state.join(by_season, "season").withColumn("x", F.col("x") + _limited(F.col("steps")[0] - back)).drop("weights")
    else:
        raise NotSolved(f"steps of {left} are left after {MOST_STEPS}")
    strength = state.select("season", "team", "games", "wins", F.exp("x").alias("strength"))
    other = strength.select("season", F.col("team").alias("opponent"), F.col("strength").alias("s"))
    faced = pairs.join(other.hint("merge"), ["season", "opponent"]).groupBy("season", "team").agg(
        (F.sum(F.col("games") * F.col("s")) / F.sum("games")).alias("opponent_strength")
    )
    return strength.join(faced.hint("merge"), ["season", "team"])


def team_strength_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings from all games in a landing folder."""
    pin_utc(spark)
    ing = Ingest(landing.Landing.read(spark, folder))
    return team_strength(ing.clean.join(ing.feed_join.drop("game_date"), "game_id"))
