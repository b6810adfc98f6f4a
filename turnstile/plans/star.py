"""Star schema: team, date and venue dimensions, game and weather facts.

Dimension rows carry surrogate ids that never change once given; new keys get
ids above the current maximum, numbered in parallel hash buckets.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.calendar import day_name, weekend_flag
from turnstile.operators.position import dense_ids
from turnstile.plans.ingest import GAME_COLUMNS, Ingest
from turnstile.session import new_run_dir, pin_utc
from turnstile.sources import landing
from turnstile.sources.quarantine import quarantine
from turnstile.sources.sinks import write_parquet

TABLES = ("dim_team", "dim_date", "dim_venue", "fact_game", "fact_weather")
VENUE_ATTRS = ("city", "state", "latitude", "longitude")


@dataclass
class Star:
    dim_team: DataFrame
    dim_date: DataFrame
    dim_venue: DataFrame
    fact_game: DataFrame
    fact_weather: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {t: getattr(self, t) for t in TABLES}


def team_names(games: DataFrame) -> DataFrame:
    """Distinct home and away names, read in one pass."""
    return games.select(F.explode(F.array("home_team", "away_team")).alias("team_name")).distinct()


def next_ids(existing: DataFrame | None, keys: DataFrame, key: str, id_col: str) -> DataFrame:
    """(id, key) for every key: existing ids kept, new keys numbered above the maximum."""
    if existing is None:
        return dense_ids(keys, key, 1, id_col).select(id_col, key)
    old = existing.select(id_col, key)
    fresh = keys.join(old.select(key), key, "left_anti")
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return old.unionByName(dense_ids(fresh, key, top + 1, id_col).select(id_col, key))


def dim_team(games: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    ids = next_ids(existing, team_names(games), "team_name", "team_id")
    return ids.withColumn("league", F.lit("MLB"))


def dim_date(games: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Day name and weekend flag are refreshed; an existing holiday flag is kept."""
    days = games.select(F.col("game_date").alias("date")).distinct()
    ids = next_ids(existing, days, "date", "date_id")
    holiday = (
        existing.select("date", F.col("holiday_flag").alias("_h"))
        if existing is not None
        else ids.select("date", F.lit(None).cast("boolean").alias("_h")).limit(0)
    )
    return ids.join(holiday, "date", "left").select(
        "date_id",
        "date",
        day_name(F.col("date")).alias("day_of_week"),
        weekend_flag(F.col("date")).alias("weekend_flag"),
        F.coalesce(F.col("_h"), F.lit(False)).alias("holiday_flag"),
    )


def dim_venue(games: DataFrame, venues: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Venue names of the games with their attributes; a newer null never erases a value.

    Existing venues take their newest attributes too, with or without a game.
    ``indoor_flag`` is null on insert and never updated.
    """
    names = games.select("venue_name").distinct()
    ids = next_ids(existing, names, "venue_name", "venue_id")
    fresh = venues.select("venue_name", *VENUE_ATTRS)
    if existing is None:
        return ids.join(fresh, "venue_name", "left").select(
            "venue_id", "venue_name", *VENUE_ATTRS[:2], F.lit(None).cast("boolean").alias("indoor_flag"), *VENUE_ATTRS[2:]
        )
    old = existing.select("venue_name", "indoor_flag", *[F.col(c).alias(f"_old_{c}") for c in VENUE_ATTRS])
    merged = ids.join(fresh, "venue_name", "left").join(old, "venue_name", "left")
    return merged.select(
        "venue_id",
        "venue_name",
        F.coalesce("city", "_old_city").alias("city"),
        F.coalesce("state", "_old_state").alias("state"),
        F.col("indoor_flag"),
        F.coalesce("latitude", "_old_latitude").alias("latitude"),
        F.coalesce("longitude", "_old_longitude").alias("longitude"),
    )


def fact_game(games: DataFrame, teams: DataFrame, dates: DataFrame, venues: DataFrame) -> DataFrame:
    """Game rows with names and dates replaced by dimension ids (dimension-sized joins)."""
    home = teams.select(F.col("team_name").alias("home_team"), F.col("team_id").alias("home_team_id"))
    away = teams.select(F.col("team_name").alias("away_team"), F.col("team_id").alias("away_team_id"))
    return (
        games.join(dates.select(F.col("date").alias("game_date"), "date_id"), "game_date")
        .join(home, "home_team")
        .join(away, "away_team")
        .join(venues.select("venue_name", "venue_id"), "venue_name")
        .select(
            "game_id", "date_id", "home_team_id", "away_team_id", "venue_id",
            "attendance", "home_score", "away_score", "start_time",
        )
    )


def fact_weather(games: DataFrame) -> DataFrame:
    """One row per loaded game, even when all three readings are null."""
    return games.select("game_id", "temperature_f", "precipitation", "wind_speed")


def build_star(ing: Ingest) -> Star:
    games = ing.loaded
    teams = dim_team(games)
    dates = dim_date(games)
    venues = dim_venue(games, ing.venues)
    return Star(teams, dates, venues, fact_game(games, teams, dates, venues), fact_weather(games))


def write_star(star: Star, folder: str) -> Star:
    """Write every table to ``folder/<table>`` and return the tables read back."""
    return Star(**{t: write_parquet(df, f"{folder}/{t}") for t, df in star.tables().items()})


def read_star(spark: SparkSession, folder: str) -> Star:
    return Star(**{t: spark.read.parquet(f"{folder}/{t}") for t in TABLES})


def star_games(star: Star) -> DataFrame:
    """Game rows by name and date, joined back from the star tables."""
    t = star.dim_team
    home = t.select(F.col("team_id").alias("home_team_id"), F.col("team_name").alias("home_team"))
    away = t.select(F.col("team_id").alias("away_team_id"), F.col("team_name").alias("away_team"))
    return (
        star.fact_game.join(star.dim_date.select("date_id", F.col("date").alias("game_date")), "date_id")
        .join(home, "home_team_id")
        .join(away, "away_team_id")
        .join(star.dim_venue.select("venue_id", "venue_name"), "venue_id")
        .join(star.fact_weather, "game_id", "left")
        .select(*GAME_COLUMNS)
    )


def load_star(spark: SparkSession, folder: str, out: str | None = None) -> tuple[Star, str]:
    """Full load of a landing folder into a fresh warehouse folder.

    Writes the five star tables, the quarantine side table and the audit row.
    Returns the written star and its folder.
    """
    pin_utc(spark)
    return load_landing(landing.Landing.read(spark, folder), out or new_run_dir(spark, "star"))


def load_landing(lnd: landing.Landing, out: str) -> tuple[Star, str]:
    """Load a set of landings into ``out``; see ``load_star``.

    Tables that do not need each other are written at the same time.
    """
    ing = Ingest(lnd).stage(f"{out}/current_games")
    games = ing.loaded
    with ThreadPoolExecutor() as pool:

        def write(name: str, table: DataFrame) -> Future[DataFrame]:
            return pool.submit(write_parquet, table, f"{out}/{name}")

        lookup, bad_rows = write("venue_lookup", ing.venues), write("quarantine", quarantine(lnd))
        team_rows, date_rows, weather = write("dim_team", dim_team(games)), write("dim_date", dim_date(games)), write("fact_weather", fact_weather(games))
        venues = lookup.result()
        vdim = write("dim_venue", dim_venue(games, venues)).result()
        teams, dates = team_rows.result(), date_rows.result()
        facts = write("fact_game", fact_game(games, teams, dates, vdim))
        write("ingest_audit", ing.audit(bad_rows.result(), venues)).result()
        return Star(teams, dates, vdim, facts.result(), weather.result()), out


def load_star_schema_job(spark: SparkSession, folder: str) -> DataFrame:
    star, _ = load_star(spark, folder)
    return star_games(star)


def resolve_surrogate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    star, _ = load_star(spark, folder)
    return star.fact_game.select("game_id", "date_id", "home_team_id", "away_team_id", "venue_id")


def quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all unusable landing rows with their raw body to a side table and list them."""
    pin_utc(spark)
    path = new_run_dir(spark, "quarantine")
    quarantine(landing.Landing.read(spark, folder)).write.parquet(path)
    return spark.read.parquet(path).select("source", "row_id", "reason")
