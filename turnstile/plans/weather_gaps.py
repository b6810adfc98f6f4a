"""Weather that loaded games lack, taken from other responses for the same place and hour, then from the game's feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.numbers import celsius_to_whole_fahrenheit, half_even_int
from turnstile.operators.latest import latest_per_key
from turnstile.plans.ingest import Ingest
from turnstile.session import new_run_dir, pin_utc
from turnstile.sources.feeds import feed_conditions
from turnstile.sources.landing import Landing
from turnstile.sources.sinks import write_parquet
from turnstile.sources.weather import hourly_readings, usable_weather

#: Each value and the name of the column that tells its source.
VALUES = {"temperature_f": "temperature_source", "precipitation": "precipitation_source", "wind_speed": "wind_source"}


def venue_hours(lnd: Landing, wanted: DataFrame) -> DataFrame:
    """For each ``venue_id`` and ``hour`` in ``wanted``, the newest reading of each value from any response for the venue.

    A response landed twice gives the same reading twice, which changes no maximum.
    """
    hourly = hourly_readings(usable_weather(lnd.weather_responses)).withColumn("hour", F.date_trunc("hour", "reading_time"))
    order = F.struct("fetched_at", "response_id", "pos")
    typed = {
        "temperature_f": celsius_to_whole_fahrenheit(F.col("temperature_c")),
        "precipitation": half_even_int(F.col("precipitation_mm")),
        "wind_speed": half_even_int(F.col("wind_kmh")),
    }
    newest = [F.max_by(v, F.when(v.isNotNull(), order)).alias(f"venue_{name}") for name, v in typed.items()]
    return hourly.join(wanted.distinct(), ["venue_id", "hour"], "left_semi").groupBy("venue_id", "hour").agg(*newest)


def completed_weather(lnd: Landing) -> DataFrame:
    """Every loaded game's weather, each value with its source: 'loaded', 'venue', 'feed', or null if there is none."""
    ing = Ingest(lnd)
    feeds = latest_per_key(feed_conditions(lnd.game_feeds), "game_pk", ["fetched_at", "feed_id"]).where("attendance > 0")
    feeds = feeds.select(F.col("game_pk").alias("game_id"), "feed_temperature_f", F.lit(None).cast("int").alias("feed_precipitation"), "feed_wind_speed")
    games = ing.clean.select("game_id", "venue_id", F.date_trunc("hour", "start_time").alias("hour")).join(feeds, "game_id")
    games = games.join(ing.weather.select("game_id", *VALUES), "game_id", "left")
    incomplete = games.where(" or ".join(f"{name} is null" for name in VALUES))
    games = games.join(venue_hours(lnd, incomplete.select("venue_id", "hour")), ["venue_id", "hour"], "left")
    columns = []
    for name, source in VALUES.items():
        venue, feed = F.col(f"venue_{name}"), F.col(f"feed_{name}")
        origin = F.when(F.col(name).isNotNull(), "loaded").when(venue.isNotNull(), "venue").when(feed.isNotNull(), "feed")
        columns += [F.coalesce(name, venue, feed).alias(name), origin.alias(source)]
    return games.select("game_id", *columns)


def with_weather(games: DataFrame, weather: DataFrame) -> DataFrame:
    """Loaded games with the values of ``completed_weather`` in place of their own."""
    return games.drop(*VALUES).join(weather.select("game_id", *VALUES), "game_id", "left").select(*games.columns)


def backfill_game_weather(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the completed weather of all loaded games to ``out``; returns the games that lacked a value."""
    pin_utc(spark)
    table = write_parquet(completed_weather(Landing.read(spark, folder)), out or f"{new_run_dir(spark, 'weather')}/completed_weather")
    return table.where(" or ".join(f"not {source} <=> 'loaded'" for source in VALUES.values()))
