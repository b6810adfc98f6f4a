"""What the venue catalog says about a game's field: roof and capacity, held against attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.latest import latest_per_key
from turnstile.plans.ingest import Ingest
from turnstile.session import new_run_dir, pin_utc
from turnstile.sources.feeds import feed_conditions
from turnstile.sources.landing import Landing
from turnstile.sources.sinks import write_parquet
from turnstile.sources.venues import extract_fields

WET_MM = 1


def game_settings(lnd: Landing) -> DataFrame:
    """Each loaded game with its ``setting``, the ``indoor_flag`` that follows (null if unknown), and whether it was wet.

    A retractable roof counts as indoor only if the game's feed says that it was closed.
    """
    ing = Ingest(lnd)
    feeds = latest_per_key(feed_conditions(lnd.game_feeds), "game_pk", ["fetched_at", "feed_id"]).where("attendance > 0")
    games = ing.clean.join(feeds.select(F.col("game_pk").alias("game_id"), "attendance", "condition"), "game_id")
    games = games.join(extract_fields(lnd.venue_pages), "venue_id", "left").join(ing.weather.select("game_id", "precipitation"), "game_id", "left")
    roof, closed = F.col("roof_type"), F.col("condition").eqNullSafe("Roof Closed")
    setting = (
        F.when((roof == "Dome") | ((roof == "Retractable") & closed), "indoor")
        .when(roof.isin("Open", "Retractable"), "outdoor")
        .otherwise("unknown")
    )
    known = games.withColumn("setting", setting)
    return known.select(
        "game_id", "venue_name", "attendance", "setting",
        F.when(F.col("setting") != "unknown", F.col("setting") == "indoor").alias("indoor_flag"),
        (F.coalesce("precipitation", F.lit(0)) >= WET_MM).alias("wet"),
    )


def rain_effect(settings: DataFrame) -> DataFrame:
    """Games and mean relative attendance per setting, wet and dry.

    A game's relative attendance is its share of the venue's mean, so big and small venues count alike.
    """
    usual = settings.groupBy("venue_name").agg(F.avg("attendance").alias("usual"))
    return settings.join(usual, "venue_name").groupBy("setting", "wet").agg(
        F.count(F.lit(1)).alias("games"), F.avg(F.col("attendance") / F.col("usual")).alias("relative_attendance")
    )


def rain_effect_by_roof(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write every loaded game's indoor flag to ``out``, for the reports' indoor filter, and compare wet with dry games."""
    pin_utc(spark)
    return rain_effect(write_parquet(game_settings(Landing.read(spark, folder)), out or f"{new_run_dir(spark, 'roofs')}/game_settings"))


def capacity_use(games: DataFrame, capacities: DataFrame) -> DataFrame:
    """Mean attendance per venue and season as a share of capacity, and the games that filled it; null without a capacity.

    The share may exceed 1, since catalog figures can be too low.
    """
    capacity, mean = F.max("capacity"), F.avg("attendance")
    return games.join(capacities, "venue_name", "left").groupBy("venue_name", F.year("game_date").alias("season")).agg(
        capacity.alias("capacity"),
        F.count(F.lit(1)).alias("games"),
        mean.alias("avg_attendance"),
        (mean / capacity).alias("utilization"),
        F.when(capacity.isNotNull(), F.count_if(F.col("attendance") >= F.col("capacity"))).alias("sold_out_games"),
    )


def venue_capacity_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Capacity use of all venues, from every game with attendance in a landing folder."""
    pin_utc(spark)
    ing = Ingest(Landing.read(spark, folder))
    games = ing.clean.select("game_id", "game_date", "venue_name").join(ing.feed_join.where("attendance > 0").select("game_id", "attendance"), "game_id")
    capacities = ing.venues.select("venue_name", "venue_id").join(extract_fields(ing.landing.venue_pages), "venue_id")
    return capacity_use(games, capacities.select("venue_name", "capacity"))
