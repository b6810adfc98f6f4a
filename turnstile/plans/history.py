"""What was known about each game at every moment, from landings that arrived one after another."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.operators.nearest import chosen_position
from turnstile.plans.ingest import ENTRY_ORDER, GAME_COLUMNS, HOURLY, reading_columns, valid_entries
from turnstile.session import pin_utc
from turnstile.sources import landing
from turnstile.sources.feeds import extract_game_feeds
from turnstile.sources.schedule import flatten_schedule
from turnstile.sources.weather import measured_weather

ENTRY = ["start_time", "game_date", "home_team", "away_team", "venue_name"]
FEED = ["attendance", "home_score", "away_score"]
VERSIONED = ["start_time", "venue_name", *FEED]


def known_after(sources: dict[str, tuple[DataFrame, Sequence[str], Sequence[str]]], when: Column) -> DataFrame:
    """Per game and moment of arrival, the newest row of every source up to then.

    ``sources`` maps a name to rows with ``game_id`` and ``fetched_at``, the
    columns to keep, and the arrival order, which begins with ``fetched_at``.
    ``when`` says at what moment a row counts (its fetch, or the day of it).
    Returns game_id, at, and one struct for each source, null before its first row.

    Rows of one game and moment are reduced before they move, then a window runs
    over the moments of each game.
    """
    parts = []
    for name, (rows, columns, order) in sources.items():
        newest = F.max_by(F.struct(*columns), F.struct(*order)).alias(name)
        parts.append(rows.groupBy("game_id", when.alias("at")).agg(newest))
    moments = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    moments = moments.groupBy("game_id", "at").agg(*[F.first(name, ignorenulls=True).alias(name) for name in sources])
    past = Window.partitionBy("game_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moments.select("game_id", "at", *[F.last(name, ignorenulls=True).over(past).alias(name) for name in sources])


def schedule_and_feeds(schedule_pages: DataFrame, game_feeds: DataFrame) -> dict[str, tuple[DataFrame, Sequence[str], Sequence[str]]]:
    """Sources for :func:`known_after`: valid schedule entries and parseable feeds."""
    feeds = extract_game_feeds(game_feeds).withColumnRenamed("game_pk", "game_id")
    return {
        "entry": (valid_entries(flatten_schedule(schedule_pages)), ENTRY, ENTRY_ORDER),
        "feed": (feeds, FEED, ["fetched_at", "feed_id"]),
    }


def revisions(schedule_pages: DataFrame, game_feeds: DataFrame) -> DataFrame:
    """Every version of a game's start, venue, attendance and score, with the time during which it was valid.

    A version begins with a fetch that changed something; fetches of one instant
    count together. A game appears with its first schedule entry. The last
    version of a game has no end.
    """
    known = known_after(schedule_and_feeds(schedule_pages, game_feeds), F.col("fetched_at")).where("entry is not null")
    state = F.struct("entry.start_time", "entry.venue_name", *[F.col(f"feed.{c}").alias(c) for c in FEED])
    games = Window.partitionBy("game_id").orderBy("at")
    changed = known.select("game_id", "at", state.alias("state"), F.lag(state).over(games).alias("before")).where("not (state <=> before)")
    return changed.select(
        "game_id",
        F.row_number().over(games).alias("revision"),
        F.col("at").alias("valid_from"),
        F.lead("at").over(games).alias("valid_to"),
        *[F.col(f"state.{c}").alias(c) for c in VERSIONED],
    )


def loaded_each_day(lnd: landing.Landing) -> DataFrame:
    """The row that a load at the end of each UTC fetch day gives every game that the day's landings touch.

    Returns fetch_day and the columns of a loaded game. Days on which a game has
    no schedule entry or no positive attendance yet give none.
    """
    responses = measured_weather(lnd.weather_responses).withColumnRenamed("game_pk", "game_id")
    sources = schedule_and_feeds(lnd.schedule_pages, lnd.game_feeds) | {
        "hours": (responses, HOURLY, ["fetched_at", "response_id"]),
    }
    known = known_after(sources, F.to_date("fetched_at")).where("entry is not null and feed.attendance > 0")
    rows = known.select(F.col("at").alias("fetch_day"), "game_id", *[f"entry.{c}" for c in ENTRY], *[f"feed.{c}" for c in FEED], "hours")
    placed = rows.withColumn("_pos", chosen_position(F.col("hours.time"), F.col("start_time")))
    return placed.select("*", *reading_columns("hours")).select("fetch_day", *GAME_COLUMNS)


def game_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of every game in a landing folder."""
    pin_utc(spark)
    return revisions(*[landing.read_table(spark, folder, name) for name in (landing.SCHEDULE_PAGES, landing.GAME_FEEDS)])
