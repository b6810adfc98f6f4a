"""Ingest: landed responses -> current games, feeds, venues and weather.

Every step is set-based: each landing table is parsed once and the steps are
joins and keyed aggregates over all games of the batch, never a loop per game.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.latest import latest_per_key
from turnstile.operators.nearest import chosen_position
from turnstile.functions.numbers import celsius_to_whole_fahrenheit, finite_double, half_even_int
from turnstile.session import pin_utc, settle
from turnstile.sources import landing
from turnstile.sources.feeds import extract_game_feeds, latest_feeds
from turnstile.sources.schedule import flatten_schedule
from turnstile.sources.venues import extract_venues
from turnstile.sources.weather import measured_weather

ENTRY_ORDER = ["fetched_at", "page_id", "date_pos", "game_pos"]
CLEAN_COLUMNS = [
    "game_id", "start_time", "game_date", "home_team", "away_team",
    "venue_id", "venue_name", "status", "page_id",
]
GAME_COLUMNS = [
    "game_id", "game_date", "start_time", "home_team", "away_team", "venue_name",
    "attendance", "home_score", "away_score", "temperature_f", "precipitation", "wind_speed",
]


def valid_entries(flat: DataFrame) -> DataFrame:
    """Schedule entries with an id (neither null nor 0) and a start that parses, with their arrival order."""
    return flat.filter(
        F.col("game_pk").isNotNull() & (F.col("game_pk") != 0) & F.col("start_utc").isNotNull()
    ).select(
        F.col("game_pk").alias("game_id"),
        F.col("start_utc").alias("start_time"),
        F.to_date("start_utc").alias("game_date"),
        F.coalesce("home_team", F.lit("Unknown Home")).alias("home_team"),
        F.coalesce("away_team", F.lit("Unknown Away")).alias("away_team"),
        "venue_id",
        F.coalesce("venue_name", F.lit("Unknown Venue")).alias("venue_name"),
        "status",
        *ENTRY_ORDER,
    )


def current_entries(flat: DataFrame) -> DataFrame:
    """One valid schedule entry per game, keeping the arrival-order columns.

    The newest entry by (fetched_at, page_id, date_pos, game_pos) wins, so a
    later fetch moves a postponed game. Missing names get 'Unknown ...'.
    """
    return latest_per_key(valid_entries(flat), "game_id", ENTRY_ORDER)


def clean_games(flat: DataFrame) -> DataFrame:
    return current_entries(flat).select(*CLEAN_COLUMNS)


def _folded(name: str):
    """Lower-cased text without outer white space."""
    return F.lower(F.regexp_replace(F.col(name), r"^\s+|\s+$", ""))


def schedule_filter(games: DataFrame, start=None, end=None, team: str | None = None) -> DataFrame:
    """Games with start <= game_date <= end and, if given, ``team`` at home or away
    (compared trimmed and lower-cased; inner text and accents must match)."""
    cond = F.lit(True)
    if start is not None:
        cond &= F.col("game_date") >= F.lit(start).cast("date")
    if end is not None:
        cond &= F.col("game_date") <= F.lit(end).cast("date")
    if team is not None:
        want = team.strip().lower()
        cond &= (_folded("home_team") == want) | (_folded("away_team") == want)
    return games.filter(cond).select(
        "game_id", "game_date", "start_time", "home_team", "away_team", "venue_name"
    )


def feed_join(games: DataFrame, feeds: DataFrame) -> DataFrame:
    """Each game beside its latest parseable feed; games without one keep null feed columns."""
    latest = latest_feeds(extract_game_feeds(feeds)).select(
        F.col("game_pk").alias("game_id"),
        "feed_id",
        F.col("status").alias("feed_status"),
        "attendance",
        "home_score",
        "away_score",
    )
    return games.select("game_id", "game_date").join(latest, "game_id", "left")


def attendance_gate(joined: DataFrame) -> DataFrame:
    """Games the load skips, with 'no_feed', 'missing' or 'not_positive'."""
    reason = (
        F.when(F.col("feed_id").isNull(), F.lit("no_feed"))
        .when(F.col("attendance").isNull(), F.lit("missing"))
        .when(F.col("attendance") <= 0, F.lit("not_positive"))
    )
    return joined.select("game_id", "game_date", "attendance", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def venue_enrich(entries: DataFrame, venues: DataFrame, overrides: DataFrame) -> DataFrame:
    """City, state and coordinates per schedule venue name.

    The venue id is that of the name's newest entry; catalog values come by
    id. When a coordinate is missing and the exact name is in the fallback
    list, both coordinates are taken from it (even a null one).
    """
    names = latest_per_key(
        entries.select("venue_name", "venue_id", *ENTRY_ORDER), "venue_name", ENTRY_ORDER
    ).select("venue_name", "venue_id")
    catalog = venues.select("venue_id", "city", "state", "latitude", "longitude")
    fallback = overrides.select(
        F.col("venue_name"),
        F.lit(True).alias("_has_override"),
        F.col("latitude").alias("_o_lat"),
        F.col("longitude").alias("_o_lon"),
    )
    e = names.join(catalog, "venue_id", "left").join(fallback, "venue_name", "left")
    use = F.col("_has_override").isNotNull() & (
        F.col("latitude").isNull() | F.col("longitude").isNull()
    )
    return e.select(
        "venue_name",
        "venue_id",
        "city",
        "state",
        F.when(use, F.col("_o_lat")).otherwise(F.col("latitude")).alias("latitude"),
        F.when(use, F.col("_o_lon")).otherwise(F.col("longitude")).alias("longitude"),
    )


HOURLY = ["time", "temperature_2m", "precipitation", "windspeed_10m"]


def reading_columns(hours: str = "") -> list:
    """The reading nearest ``start_time`` (its position in ``_pos``) from hourly arrays, in whole units.

    ``hours`` names a struct that holds the arrays, if they are no columns themselves.
    """

    def at(series: str):
        return F.get(F.col(f"{hours}.{series}" if hours else series), F.col("_pos"))

    return [
        at("time").try_cast("timestamp_ntz").alias("reading_time"),
        celsius_to_whole_fahrenheit(finite_double(at("temperature_2m"))).alias("temperature_f"),
        half_even_int(finite_double(at("precipitation"))).alias("precipitation"),
        half_even_int(finite_double(at("windspeed_10m"))).alias("wind_speed"),
    ]


def nearest_weather_rows(games: DataFrame, responses: DataFrame) -> DataFrame:
    """One candidate reading per usable response of a known game.

    Responses are joined to their game first, so each response is reduced to
    one reading inside its own row (array lambdas) before any per-game pick.
    """
    usable = measured_weather(responses).select(F.col("game_pk").alias("game_id"), "response_id", "fetched_at", *HOURLY)
    joined = usable.join(games.select("game_id", "start_time"), "game_id")
    placed = joined.withColumn("_pos", chosen_position(F.col("time"), F.col("start_time")))
    return placed.select("game_id", "response_id", "fetched_at", *reading_columns())


def nearest_weather(games: DataFrame, responses: DataFrame) -> DataFrame:
    """Per game, the reading nearest its start from its latest usable response
    (latest fetched_at, then larger response_id); all null without one."""
    g = games.select("game_id", "start_time")
    reading = nearest_weather_rows(g, responses)
    chosen = latest_per_key(reading, "game_id", ["fetched_at", "response_id"]).drop("fetched_at")
    return g.select("game_id").join(chosen, "game_id", "left").select(
        "game_id", "response_id", "reading_time", "temperature_f", "precipitation", "wind_speed"
    )


FEED_COLUMNS = ["feed_id", "feed_status", "attendance", "home_score", "away_score"]
WEATHER_COLUMNS = ["response_id", "reading_time", "temperature_f", "precipitation", "wind_speed"]


class Ingest:
    """All derived frames of one load over a set of landings, built lazily.

    ``games`` holds one row per current game with its schedule entry, latest
    feed and chosen weather reading. ``stage`` writes it once so the star
    tables, the audit and the reports read files instead of re-parsing JSON.
    """

    def __init__(self, lnd: landing.Landing, games: DataFrame | None = None, entries: DataFrame | None = None):
        self.landing = lnd
        self._games = games
        self._entries = entries

    @property
    def entries(self) -> DataFrame:
        if self._games is not None:
            return self._games.select(*CLEAN_COLUMNS, *ENTRY_ORDER[:1], *ENTRY_ORDER[2:])
        if self._entries is not None:
            return self._entries
        return current_entries(flatten_schedule(self.landing.schedule_pages))

    @property
    def clean(self) -> DataFrame:
        return self.entries.select(*CLEAN_COLUMNS)

    @property
    def feed_join(self) -> DataFrame:
        if self._games is not None:
            return self._games.select("game_id", "game_date", *FEED_COLUMNS)
        return feed_join(self.clean, self.landing.game_feeds)

    @property
    def weather(self) -> DataFrame:
        if self._games is not None:
            return self._games.select("game_id", *WEATHER_COLUMNS)
        return nearest_weather(self.clean, self.landing.weather_responses)

    @property
    def gate(self) -> DataFrame:
        return attendance_gate(self.feed_join)

    @property
    def venues(self) -> DataFrame:
        return venue_enrich(
            self.entries, extract_venues(self.landing.venue_pages), self.landing.venue_overrides
        )

    @property
    def games(self) -> DataFrame:
        """Current games with feed and weather columns (one row per game)."""
        if self._games is not None:
            return self._games
        entries = self.entries
        clean = entries.select(*CLEAN_COLUMNS)
        fj = feed_join(clean, self.landing.game_feeds).drop("game_date")
        w = nearest_weather(clean, self.landing.weather_responses)
        return entries.join(fj, "game_id", "left").join(w, "game_id", "left")

    def with_entries(self) -> "Ingest":
        """Write the current schedule entries once and continue from them.

        Games, feeds, weather and venues all begin with the entries, and each
        would parse every schedule page again.
        """
        return Ingest(self.landing, self._games, settle(self.entries, "entries"))

    def stage(self, path: str) -> "Ingest":
        """Write ``games`` to ``path`` and continue from the written files."""
        from turnstile.sources.sinks import write_parquet

        return Ingest(self.landing, write_parquet(self.with_entries().games, path))

    @property
    def loaded(self) -> DataFrame:
        """Game rows of the load: positive attendance, with names and weather."""
        if self._games is not None:
            return self._games.filter(F.col("attendance") > 0).select(*GAME_COLUMNS)
        fj = self.feed_join.filter(F.col("attendance") > 0).select(
            "game_id", "attendance", "home_score", "away_score"
        )
        return (
            self.clean.join(fj, "game_id")
            .join(self.weather.select("game_id", "temperature_f", "precipitation", "wind_speed"), "game_id", "left")
            .select(*GAME_COLUMNS)
        )

    def audit(self, quarantined: DataFrame, venues: DataFrame | None = None) -> DataFrame:
        """One row of load counters (see ``ingest_audit``).

        ``quarantined`` is the side table of unusable landing rows, so bodies
        are not parsed again for the bad-row counts.
        """
        venues = venues if venues is not None else self.venues
        games = self.feed_join.join(
            self.weather.select("game_id", "temperature_f", "precipitation", "wind_speed"), "game_id", "left"
        ).join(self.clean.select("game_id", "venue_name"), "game_id")
        games = games.join(venues.select("venue_name", "latitude", "longitude"), "venue_name", "left")
        loaded = F.col("attendance") > 0
        has_coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        no_weather = (
            F.col("temperature_f").isNull() & F.col("precipitation").isNull() & F.col("wind_speed").isNull()
        )
        per_game = games.agg(
            F.count(F.lit(1)).alias("games_found"),
            F.count_if(loaded).alias("games_loaded"),
            F.count_if(~F.coalesce(loaded, F.lit(False))).alias("skipped_attendance"),
            F.count_if(loaded & ~has_coords).alias("missing_coordinates"),
            F.count_if(loaded & has_coords & no_weather).alias("missing_weather"),
        )
        src, bad = F.col("source"), F.col("reason").isin("null_body", "invalid_json")
        per_row = quarantined.agg(
            F.count_if((src == landing.SCHEDULE_PAGES) & bad).alias("bad_schedule_pages"),
            F.count_if((src == landing.GAME_FEEDS) & bad).alias("bad_feeds"),
            F.count_if((src == landing.WEATHER_RESPONSES) & bad).alias("bad_weather_rows"),
        )
        bad = per_row.select(F.struct(*per_row.columns)).scalar()
        return per_game.select("*", *[bad[c].alias(c) for c in per_row.columns])


def _ingest(spark: SparkSession, folder: str) -> Ingest:
    pin_utc(spark)
    return Ingest(landing.Landing.read(spark, folder))


# Jobs over a landing folder -------------------------------------------------


def schedule_flatten_job(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return flatten_schedule(landing.read_table(spark, folder, landing.SCHEDULE_PAGES))


def clean_games_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).clean


def schedule_filter_job(spark: SparkSession, folder: str, start=None, end=None, team=None) -> DataFrame:
    return schedule_filter(_ingest(spark, folder).clean, start, end, team)


def feed_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).feed_join


def attendance_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).gate


def venue_enrich_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).venues


def weather_nearest_join_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).weather


def ingest_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    from turnstile.sources.quarantine import quarantine

    ing = _ingest(spark, folder)
    return ing.audit(quarantine(ing.landing))


DEFAULT_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def game_feed_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return extract_game_feeds(landing.read_table(spark, folder, landing.GAME_FEEDS))


def venue_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return extract_venues(landing.read_table(spark, folder, landing.VENUE_PAGES))


def weather_hourly_unnest_job(spark: SparkSession, folder: str) -> DataFrame:
    from turnstile.sources.weather import unnest_hourly

    pin_utc(spark)
    return unnest_hourly(landing.read_table(spark, folder, landing.WEATHER_RESPONSES))


def weather_units_job(spark: SparkSession, folder: str) -> DataFrame:
    from turnstile.sources.weather import to_units, unnest_hourly

    pin_utc(spark)
    return to_units(unnest_hourly(landing.read_table(spark, folder, landing.WEATHER_RESPONSES)))


def utc_game_time_job(spark: SparkSession, folder: str) -> DataFrame:
    from turnstile.sources.schedule import utc_game_times

    pin_utc(spark)
    return utc_game_times(flatten_schedule(landing.read_table(spark, folder, landing.SCHEDULE_PAGES)))
