"""Schedule landings: flatten ``dates[].games[]`` and type the start instant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.calendar import day_name, weekend_flag
from turnstile.functions.numbers import whole_number
from turnstile.functions.timeparse import iso_instant_to_utc
from turnstile.sources.payloads import SCHEDULE, parsed


def flatten_schedule(pages: DataFrame) -> DataFrame:
    """One row per game entry of every parseable page, with 0-based positions.

    Two ``posexplode`` generators keep the arrival order of dates and games,
    which later decides ties between entries of the same page.
    """
    dates = parsed(pages, SCHEDULE, "page_id", "fetched_at").select(
        "page_id", "fetched_at", F.posexplode("j.dates").alias("date_pos", "d")
    )
    games = dates.select(
        "page_id", "fetched_at", "date_pos", F.posexplode("d.games").alias("game_pos", "g")
    )
    return games.select(
        "page_id",
        "fetched_at",
        F.col("date_pos").cast("int").alias("date_pos"),
        F.col("game_pos").cast("int").alias("game_pos"),
        whole_number(F.col("g.gamePk")).alias("game_pk"),
        F.col("g.gameDate").alias("game_date_text"),
        iso_instant_to_utc(F.col("g.gameDate")).alias("start_utc"),
        F.col("g.teams.home.team.name").alias("home_team"),
        F.col("g.teams.away.team.name").alias("away_team"),
        whole_number(F.col("g.venue.id")).alias("venue_id"),
        F.col("g.venue.name").alias("venue_name"),
        F.col("g.status.detailedState").alias("status"),
    )


def utc_game_times(flat: DataFrame) -> DataFrame:
    """One row per distinct non-null start text with its UTC instant, date and day."""
    texts = flat.select("game_date_text").filter(F.col("game_date_text").isNotNull()).distinct()
    start = iso_instant_to_utc(F.col("game_date_text"))
    d = F.to_date(start)
    return texts.select(
        "game_date_text",
        start.alias("start_utc"),
        d.alias("game_date"),
        day_name(d).alias("day_of_week"),
        weekend_flag(d).alias("weekend_flag"),
    )
