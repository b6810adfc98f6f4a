"""Incremental loads: merge landings fetched after a cutoff into an existing star schema.

The target is the star built from landings fetched at or before the cutoff.
The batch is every game touched by a later landing (schedule entry, feed or
weather response), recomputed from all landings of that game, so the merged
state equals one full load. Merges keep surrogate ids, replace fact rows by
key and never delete; each new table state goes to a fresh folder.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.merge import replace_by_key
from turnstile.plans import star as st
from turnstile.plans.ingest import GAME_COLUMNS, Ingest
from turnstile.session import new_run_dir, pin_utc
from turnstile.sources import landing
from turnstile.sources.schedule import flatten_schedule
from turnstile.sources.sinks import write_parquet

DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def touched_games(new: landing.Landing) -> DataFrame:
    """Ids of games with any schedule entry, feed or weather response in ``new``."""
    sched = flatten_schedule(new.schedule_pages).select(F.col("game_pk").alias("game_id"))
    feeds = new.game_feeds.select(F.col("game_pk").alias("game_id"))
    weather = new.weather_responses.select(F.col("game_pk").alias("game_id"))
    return reduce(DataFrame.unionByName, [sched, feeds, weather]).filter(F.col("game_id").isNotNull()).distinct()


def batch_games(known: Ingest, touched: DataFrame) -> DataFrame:
    """Loaded rows of the touched games, from all their landings; no other game's bodies are parsed."""
    mine = known.landing.of_games(touched.select(F.col("game_id").alias("game_pk")))
    return Ingest(mine, entries=known.entries.join(touched, "game_id", "left_semi")).loaded


def merge_star(target: st.Star, games: DataFrame, venues: DataFrame) -> st.Star:
    """New star state after applying a batch of loaded games."""
    teams = st.dim_team(games, target.dim_team)
    dates = st.dim_date(games, target.dim_date)
    vdim = st.dim_venue(games, venues, target.dim_venue)
    facts = replace_by_key(target.fact_game, st.fact_game(games, teams, dates, vdim), ["game_id"])
    weather = replace_by_key(target.fact_weather, st.fact_weather(games), ["game_id"])
    return st.Star(teams, dates, vdim, facts, weather)


class IncrementalLoad:
    """Target state at the cutoff, the batch after it, and the merged state."""

    def __init__(self, spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF, out: str | None = None):
        pin_utc(spark)
        self.out = out or new_run_dir(spark, "merge")
        self.all = landing.Landing.read(spark, folder)
        cut = F.lit(cutoff).cast("timestamp")
        self.old = self.all.where_fetched(lambda c: c <= cut)
        self.new = self.all.where_fetched(lambda c: c > cut)
        self.target, _ = st.load_landing(self.old, f"{self.out}/target")
        touched = write_parquet(touched_games(self.new), f"{self.out}/batch/touched")
        known = Ingest(self.all).with_entries()
        self.games = write_parquet(batch_games(known, touched), f"{self.out}/batch/games")
        self.venues = write_parquet(known.venues, f"{self.out}/batch/venues")

    def merged(self) -> st.Star:
        return st.write_star(merge_star(self.target, self.games, self.venues), f"{self.out}/merged")


def upsert_dim_team(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return IncrementalLoad(spark, folder, cutoff).merged().dim_team.select("team_id", "team_name")


def upsert_dim_date(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return IncrementalLoad(spark, folder, cutoff).merged().dim_date


def upsert_dim_venue(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return IncrementalLoad(spark, folder, cutoff).merged().dim_venue


def upsert_fact_game(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return st.star_games(IncrementalLoad(spark, folder, cutoff).merged()).select(*GAME_COLUMNS[:9])


def upsert_fact_weather(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return IncrementalLoad(spark, folder, cutoff).merged().fact_weather


def incremental_star_merge(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    return st.star_games(IncrementalLoad(spark, folder, cutoff).merged())
