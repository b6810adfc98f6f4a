"""Streaming jobs over a landing folder.

Each takes the folder that keeps the stream's games and progress as ``root``.
Called again with it, a job goes on where it stopped; without it, it starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnstile.session import new_run_dir
from turnstile.sources.landing import GAME_FEEDS, SCHEDULE_PAGES, WEATHER_RESPONSES
from turnstile.streaming.games import GameStream


def _arrived(spark: SparkSession, folder: str, root: str | None, *tables: str) -> GameStream:
    return GameStream(spark, folder, root or new_run_dir(spark, "stream"), tables).run()


def streaming_schedule_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current schedule entry of each game, from a stream of schedule pages."""
    return _arrived(spark, folder, root, SCHEDULE_PAGES).entries()


def streaming_feed_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Latest feed values of each game, from a stream of feeds."""
    return _arrived(spark, folder, root, GAME_FEEDS).feeds()


def streaming_weather_landing(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Chosen weather reading of each game, from streams of weather responses and schedule pages."""
    return _arrived(spark, folder, root, SCHEDULE_PAGES, WEATHER_RESPONSES).readings()


def streaming_game_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Loaded games, kept current from streams of schedule pages, feeds and weather responses."""
    return _arrived(spark, folder, root, SCHEDULE_PAGES, GAME_FEEDS, WEATHER_RESPONSES).loaded()
