"""Planning of requests: what is still to be fetched, and how long after a game its feed settles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.numbers import attendance_number
from turnstile.functions.timeparse import iso_instant_to_utc
from turnstile.plans.ingest import Ingest
from turnstile.session import new_scratch_dir, pin_utc
from turnstile.sources import landing
from turnstile.sources.payloads import GAME_FEED, parsed

DEFAULT_NOW = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
#: Weather is needed for so long before and after the start.
AROUND = "interval 3 hours"


def open_requests(ing: Ingest, now: dt.datetime) -> DataFrame:
    """The feed and weather requests that games started before ``now`` still need.

    A feed is asked for while a game has no positive attendance and isn't
    cancelled. Weather is asked for once a game is loaded, if its venue has
    coordinates and no usable response covers the game's day.
    """
    moment = F.lit(now.astimezone(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    games = ing.clean.where(F.col("start_time") < moment).select("game_id", "start_time", "game_date", "venue_name", "status")
    cancelled = F.coalesce(F.col("status") == "Cancelled", F.lit(False))
    feeds = games.where(~cancelled).join(ing.gate.select("game_id"), "game_id", "left_semi")

    covered = ing.landing.weather_responses.select("response_id", "start_date", "end_date").dropDuplicates(["response_id"])
    picked = ing.weather.select("game_id", "response_id").join(covered, "response_id", "left")
    places = ing.venues.where("latitude is not null and longitude is not null").select("venue_name", "latitude", "longitude")
    lacking = F.coalesce(~F.col("game_date").between(F.col("start_date"), F.col("end_date")), F.lit(True))
    weather = (
        games.join(ing.loaded.select("game_id"), "game_id", "left_semi").join(places, "venue_name").join(picked, "game_id", "left").where(lacking)
    )
    hours = F.expr(AROUND)
    none = {"latitude": "double", "longitude": "double", "start_date": "date", "end_date": "date"}
    return feeds.select(F.lit("feed").alias("kind"), "game_id", *[F.lit(None).cast(t).alias(c) for c, t in none.items()]).union(
        weather.select(
            F.lit("weather"), "game_id", "latitude", "longitude", F.to_date(F.col("start_time") - hours), F.to_date(F.col("start_time") + hours)
        )
    )


def fetch_worklist(spark: SparkSession, folder: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Every request that the next load of a landing folder must make."""
    pin_utc(spark)
    ing = Ingest(landing.Landing.read(spark, folder)).stage(f"{new_scratch_dir(spark, 'worklist')}/current_games")
    return open_requests(ing, now)


def settling_feeds(game_feeds: DataFrame) -> DataFrame:
    """Per game, the feed from which on all feeds give its final attendance, and the hours from first pitch to it.

    Games whose last feed has no positive attendance are left out.
    """
    feeds = parsed(game_feeds, GAME_FEED, "feed_id", "game_pk", "fetched_at").select(
        "feed_id", "game_pk", "fetched_at",
        attendance_number(F.col("j.gameData.gameInfo.attendance")).alias("attendance"),
        iso_instant_to_utc(F.col("j.gameData.gameInfo.firstPitch")).alias("first_pitch"),
    )
    order = F.struct("fetched_at", "feed_id")
    before = Window.partitionBy("game_pk").orderBy("fetched_at", "feed_id")
    # The last change of attendance begins the run of equal values that lasts.
    changed = ~F.col("attendance").eqNullSafe(F.lag("attendance").over(before)) | (F.row_number().over(before) == 1)
    settled = F.max_by(F.struct("attendance", "feed_id", "fetched_at"), F.when(F.col("changed"), order))
    games = feeds.withColumn("changed", changed).groupBy("game_pk").agg(
        settled.alias("s"), F.max_by("first_pitch", F.when(F.col("first_pitch").isNotNull(), order)).alias("first_pitch"), F.count(F.lit(1)).alias("feeds")
    )
    lag = F.timestamp_diff("MICROSECOND", F.col("first_pitch").cast("timestamp"), F.col("s.fetched_at")) / F.lit(3.6e9)
    return games.where("s.attendance > 0").select(
        "game_pk", "s.attendance", "first_pitch", F.col("s.feed_id").alias("settled_feed_id"), F.col("s.fetched_at").alias("settled_at"), lag.alias("lag_hours"), "feeds"
    )


def feed_refetch_lag(spark: SparkSession, folder: str) -> DataFrame:
    """When the feeds of every game in a landing folder settled."""
    pin_utc(spark)
    return settling_feeds(landing.read_table(spark, folder, landing.GAME_FEEDS))
