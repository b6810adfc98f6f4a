"""Game-feed landings: status, attendance and scores, tolerant of junk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.numbers import attendance_number, half_even_int, runs_number
from turnstile.sources.payloads import GAME_FEED, parsed

KM_PER_MILE = 1.609344


def extract_game_feeds(feeds: DataFrame) -> DataFrame:
    """One row per feed whose body parses; unparseable numbers become null."""
    return parsed(feeds, GAME_FEED, "feed_id", "game_pk", "fetched_at").select(
        "feed_id",
        "game_pk",
        "fetched_at",
        F.col("j.gameData.status.detailedState").alias("status"),
        attendance_number(F.col("j.gameData.gameInfo.attendance")).alias("attendance"),
        runs_number(F.col("j.liveData.linescore.teams.home.runs")).alias("home_score"),
        runs_number(F.col("j.liveData.linescore.teams.away.runs")).alias("away_score"),
    )


def feed_conditions(feeds: DataFrame) -> DataFrame:
    """Attendance and the weather that each parseable feed reports: condition, whole degrees F and km/h."""
    said = F.col("j.gameData.weather")
    miles = F.regexp_extract(said["wind"], r"^([0-9]+) mph", 1).try_cast("double")
    return parsed(feeds, GAME_FEED, "feed_id", "game_pk", "fetched_at").select(
        "feed_id",
        "game_pk",
        "fetched_at",
        attendance_number(F.col("j.gameData.gameInfo.attendance")).alias("attendance"),
        said["condition"].alias("condition"),
        attendance_number(said["temp"]).alias("feed_temperature_f"),
        half_even_int(miles * F.lit(KM_PER_MILE)).alias("feed_wind_speed"),
    )


def latest_feeds(extracted: DataFrame) -> DataFrame:
    """Per game_pk the feed with the latest fetched_at, then the larger feed_id."""
    payload = F.struct("feed_id", "fetched_at", "status", "attendance", "home_score", "away_score")
    return (
        extracted.groupBy("game_pk")
        .agg(F.max_by(payload, F.struct("fetched_at", "feed_id")).alias("f"))
        .select("game_pk", "f.*")
    )
