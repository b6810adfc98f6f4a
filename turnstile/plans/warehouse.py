"""The stored warehouse that reports read: star tables and features, kept current by refreshes and batches."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans import features as feat
from turnstile.plans import star as st
from turnstile.plans.evaluate import publish
from turnstile.plans.history import loaded_each_day
from turnstile.plans.ingest import GAME_COLUMNS, Ingest
from turnstile.plans.merge_jobs import DEFAULT_CUTOFF, batch_games, touched_games
from turnstile.session import new_run_dir, pin_utc, settle
from turnstile.sources import landing
from turnstile.sources.snapshots import Snapshot, SnapshotStore

FEATURES = "ml_features_attendance"
BATCHES = "load_batches"
#: Every table's key and the columns that are compared between two states (surrogate ids are left out).
COMPARED = {
    "dim_team": ("team_name", ["team_name"]),
    "dim_date": ("date", ["date", "day_of_week", "weekend_flag", "holiday_flag"]),
    "dim_venue": ("venue_name", ["venue_name", "city", "state", "indoor_flag", "latitude", "longitude"]),
    "fact_game": ("game_id", GAME_COLUMNS[:9]),
    "fact_weather": ("game_id", ["game_id", "temperature_f", "precipitation", "wind_speed"]),
    FEATURES: ("game_id", feat.FEATURE_COLUMNS),
}
SURROGATES = {"dim_team": "team_id", "dim_date": "date_id", "dim_venue": "venue_id"}


def star_of(state: Snapshot) -> st.Star:
    return st.Star(**{name: state.table(name) for name in st.TABLES})


class Warehouse:
    """Star and feature tables in one folder; each refresh or group of batches shows all its changes at once."""

    def __init__(self, spark: SparkSession, root: str):
        pin_utc(spark)
        self.spark, self.store = spark, SnapshotStore(spark, root)

    def _apply(self, games: DataFrame, venues: DataFrame, batches: DataFrame | None = None) -> Snapshot:
        """Merge loaded games and venue attributes, rebuild the features, and commit.

        Surrogate ids are kept, facts replaced by key, nothing is deleted. Only
        the parts of tables with a changed row are written.
        """
        change = self.store.change()
        old = {name: change.base.table(name) if name in change.base else None for name in st.TABLES}
        teams = change.upsert("dim_team", st.dim_team(games, old["dim_team"]), "team_name", "team_id")
        dates = change.upsert("dim_date", st.dim_date(games, old["dim_date"]), "date", "date_id")
        vdim = change.upsert("dim_venue", st.dim_venue(games, venues, old["dim_venue"]), "venue_name", "venue_id")
        change.upsert("fact_game", st.fact_game(games, teams, dates, vdim), "game_id", "game_id")
        change.upsert("fact_weather", st.fact_weather(games), "game_id", "game_id")
        change.replace(FEATURES, feat.feature_table(st.star_games(star_of(change.next))))
        if batches is not None:
            change.upsert(BATCHES, batches, "fetch_day", "day_number")
        return change.commit()

    def refresh(self, lnd: landing.Landing, after: dt.datetime | None = None, until: dt.datetime | None = None) -> Snapshot:
        """Bring the tables up to date with the landings fetched after ``after`` and up to ``until`` (both open if None).

        Games that those landings touch are computed from all their landings up to ``until``.
        """
        known = lnd if until is None else lnd.where_fetched(lambda c: c <= F.lit(until).cast("timestamp"))
        ingest = Ingest(known).with_entries()
        if after is None:
            games = ingest.loaded
        else:
            touched = settle(touched_games(known.where_fetched(lambda c: c > F.lit(after).cast("timestamp"))), "touched-games")
            games = batch_games(ingest, touched)
        return self._apply(settle(games, "batch-games"), settle(ingest.venues, "venues"))

    def load_batches(self, lnd: landing.Landing, days_together: int = 400) -> Snapshot:
        """Apply all landings, those of one UTC fetch day after the other, and go on where an earlier call stopped.

        ``load_batches`` lists each day that is in the tables, with its counts; it
        changes together with them. So a call that stops at any point leaves whole
        days only, and the next one takes the days that are not listed.

        The days of one group are computed in one pass, since what a game's row was
        after each day follows from the order of its landings. They are committed
        together: ``days_together`` is how much work a stop can lose.
        """
        state = self.store.current()
        counts = [
            lnd.tables[name].groupBy(F.to_date("fetched_at").alias("fetch_day")).agg(F.count(F.lit(1)).alias(name)) for name in landing.LANDING_TABLES
        ]
        found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts)
        found = found.groupBy("fetch_day").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in landing.LANDING_TABLES])
        if BATCHES in state:
            found = found.join(state.table(BATCHES).select("fetch_day"), "fetch_day", "left_anti")
        pending = [r["fetch_day"] for r in found.select("fetch_day").orderBy("fetch_day").collect()]  # a date for each day
        found = settle(found, "pending-days")
        for first in range(0, len(pending), days_together):
            group = pending[first : first + days_together]
            start, end = (F.lit(d).cast("date") for d in (group[0], group[-1]))
            known = lnd.where_fetched(lambda c: F.to_date(c) <= end)
            if first or BATCHES in state:
                touched = settle(touched_games(known.where_fetched(lambda c: F.to_date(c) >= start)), "touched-games")
                mine = known.of_games(touched.select(F.col("game_id").alias("game_pk")))
                rows = loaded_each_day(mine).join(touched, "game_id", "left_semi")
            else:
                rows = loaded_each_day(known)
            rows = settle(rows.where(F.col("fetch_day") >= start), "daily-rows")
            newest = F.max_by(F.struct(*GAME_COLUMNS[1:]), "fetch_day").alias("row")
            games = rows.groupBy("game_id").agg(newest).select("game_id", "row.*")
            loaded = rows.groupBy("fetch_day").agg(F.count(F.lit(1)).alias("games_loaded"))
            batches = found.where(F.col("fetch_day").between(start, end)).join(loaded, "fetch_day", "left").select(
                "fetch_day", F.unix_date("fetch_day").alias("day_number"), *landing.LANDING_TABLES, F.coalesce("games_loaded", F.lit(0)).alias("games_loaded")
            )
            state = self._apply(games, settle(Ingest(known).venues, "venues"), batches)
        return state


    def publish(self, forecasts: DataFrame) -> Snapshot:
        """Put published forecasts into the warehouse by game and model, for the reports."""
        change = self.store.change()
        name = landing.PUBLISHED_FORECASTS
        change.replace(name, publish(change.base.table(name), forecasts) if name in change.base else forecasts)
        return change.commit()


def named_tables(state: Snapshot) -> dict[str, DataFrame]:
    """The tables with names and dates in the place of surrogate ids."""
    star = star_of(state)
    return star.tables() | {"fact_game": st.star_games(star), FEATURES: state.table(FEATURES)}


def changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Per table: its rows in ``after``, and how many keys are new, differ or are gone since ``before``."""
    old, new, parts = named_tables(before), named_tables(after), []
    for name, (key, columns) in COMPARED.items():
        row = F.struct(*columns)
        both = old[name].select(key, row.alias("old"), F.lit(None).cast(new[name].select(row).schema[0].dataType).alias("new"))
        both = both.unionByName(new[name].select(key, row.alias("new")), allowMissingColumns=True)
        keys = both.groupBy(key).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
        was, is_ = F.col("old").isNotNull(), F.col("new").isNotNull()
        parts.append(
            keys.agg(
                F.count_if(is_).alias("row_count"), F.count_if(~was).alias("inserted"),
                F.count_if(was & is_ & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated"), F.count_if(~is_).alias("deleted"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def refresh_warehouse(spark: SparkSession, folder: str, cutoff: dt.datetime = DEFAULT_CUTOFF, root: str | None = None) -> DataFrame:
    """Store the landings up to ``cutoff``, then the later ones, and report what the second refresh changed."""
    warehouse = Warehouse(spark, root or new_run_dir(spark, "warehouse"))
    lnd = landing.Landing.read(spark, folder)
    before = warehouse.refresh(lnd, until=cutoff)
    return changes(before, warehouse.refresh(lnd, after=cutoff))


def resume_interrupted_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all fetch days that the warehouse in ``root`` lacks, and return its games."""
    warehouse = Warehouse(spark, root or new_run_dir(spark, "warehouse"))
    return st.star_games(star_of(warehouse.load_batches(landing.Landing.read(spark, folder))))
