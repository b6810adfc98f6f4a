"""Reporting views: one row per game (history) and per published forecast."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans import features as feat
from turnstile.plans.ingest import Ingest
from turnstile.plans.star import star_games
from turnstile.plans.warehouse import FEATURES, star_of
from turnstile.session import new_run_dir, pin_utc
from turnstile.sources import landing
from turnstile.sources.snapshots import Snapshot, SnapshotStore

HISTORY_COLUMNS = [
    "game_id", "game_date", "attendance", "home_team", "away_team", "venue_name", "city", "state",
    "indoor_flag", "temperature_f", "precipitation_mm", "wind_kmh", "day_of_week", "weekend_flag",
    "month", "home_win_pct_10", "away_win_pct_10",
]
FORECAST_COLUMNS = [
    "game_id", "model_name", "run_ts_utc", "interval_method", "pred_attendance", "lo95", "hi95",
    "game_date", "home_team", "away_team", "venue_name", "city", "state", "indoor_flag",
    "temperature_f", "precipitation_mm", "wind_kmh", "day_of_week", "weekend_flag",
    "home_win_pct_10", "away_win_pct_10", "attendance",
]


@dataclass
class Loaded:
    """Loaded game rows (by name and date) and the venue attributes kept for them."""

    games: DataFrame
    venues: DataFrame
    stored_features: DataFrame | None = None

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str, stage: bool = False) -> "Loaded":
        """The games of a stored warehouse, if ``folder`` is one, else of a landing folder."""
        store = SnapshotStore(spark, folder)
        return cls.from_warehouse(store.current()) if store.exists() else cls.from_landing(spark, folder, stage)

    @classmethod
    def from_warehouse(cls, state: Snapshot) -> "Loaded":
        """The games of one state of the warehouse; no landing is read."""
        star = star_of(state)
        return cls(star_games(star), star.dim_venue, state.table(FEATURES))

    @classmethod
    def from_landing(cls, spark: SparkSession, folder: str, stage: bool = False) -> "Loaded":
        """Loaded games of a landing folder.

        Lazily planned by default: a single-pass report then lets Catalyst
        drop what it does not use (a report without weather columns never
        parses the weather landing). With ``stage`` the current games are
        written once to a fresh run folder first; jobs whose global thresholds
        read the view several times use that, so the bodies are parsed once.
        """
        pin_utc(spark)
        ing = Ingest(landing.Landing.read(spark, folder))
        if stage:
            ing = ing.stage(f"{new_run_dir(spark, 'views')}/current_games")
        return cls(ing.loaded, ing.venues.withColumn("indoor_flag", F.lit(None).cast("boolean")))

    def features(self, start=feat.DEFAULT_START, end=feat.DEFAULT_END) -> DataFrame:
        if self.stored_features is not None:
            return self.stored_features
        return feat.feature_table(self.games, start, end)


def _context(games: DataFrame, venues: DataFrame, features: DataFrame) -> DataFrame:
    """Games with venue attributes, unit-named weather and feature-table calendar and form."""
    v = venues.select("venue_name", "city", "state", F.coalesce("indoor_flag", F.lit(False)).alias("indoor_flag"))
    f = features.select("game_id", "day_of_week", "weekend_flag", "month", "home_win_pct_10", "away_win_pct_10")
    return (
        games.filter(F.col("attendance").isNotNull())
        .join(v, "venue_name")
        .join(f, "game_id", "left")
        .withColumnRenamed("precipitation", "precipitation_mm")
        .withColumnRenamed("wind_speed", "wind_kmh")
    )


def history_view(games: DataFrame, venues: DataFrame, features: DataFrame) -> DataFrame:
    """One row per loaded game with attendance.

    Calendar and form come from the feature row, so they are null for games
    outside the feature range; ``indoor_flag`` null reads as false.
    """
    return _context(games, venues, features).select(*HISTORY_COLUMNS)


def forecast_view(forecasts: DataFrame, games: DataFrame, venues: DataFrame, features: DataFrame) -> DataFrame:
    """One row per published (game_id, model_name) whose game is loaded; all models kept."""
    ctx = _context(games, venues, features).drop("month")
    return forecasts.select(
        "game_id", "model_name", "run_ts_utc", "interval_method", "pred_attendance", "lo95", "hi95"
    ).join(ctx, "game_id").select(*FORECAST_COLUMNS)


def history(spark: SparkSession, folder: str, stage: bool = False) -> DataFrame:
    """history_view over a warehouse or a landing folder (see ``Loaded.from_landing`` for ``stage``)."""
    ld = Loaded.of_folder(spark, folder, stage)
    return history_view(ld.games, ld.venues, ld.features())


def forecasts_in_view(spark: SparkSession, folder: str, stage: bool = False) -> DataFrame:
    """forecast_view of the forecasts published in a warehouse or a landing folder."""
    store = SnapshotStore(spark, folder)
    if store.exists():
        state = store.current()
        ld, published = Loaded.from_warehouse(state), state.table(landing.PUBLISHED_FORECASTS)
    else:
        ld, published = Loaded.from_landing(spark, folder, stage), landing.read_table(spark, folder, landing.PUBLISHED_FORECASTS)
    return forecast_view(published, ld.games, ld.venues, ld.features())


def view_filter(
    hist: DataFrame,
    team: str | None = None,
    start=None,
    end=None,
    weekend_only: bool = False,
    indoor_only: bool = False,
    temp_lo: float | None = None,
    temp_hi: float | None = None,
) -> DataFrame:
    """Conjunction of the report filters; an unknown temperature reads as ``temp_lo``.

    Unset bounds default to the data's own range (``filter_bounds``), which
    keeps every row.
    """
    cond = F.lit(True)
    if team is not None:
        cond &= F.col("home_team") == F.lit(team)
    if start is not None:
        cond &= F.col("game_date") >= F.lit(start).cast("date")
    if end is not None:
        cond &= F.col("game_date") <= F.lit(end).cast("date")
    if weekend_only:
        cond &= F.coalesce(F.col("weekend_flag"), F.lit(False))
    if indoor_only:
        cond &= F.coalesce(F.col("indoor_flag"), F.lit(False))
    if temp_lo is not None or temp_hi is not None:
        bounds = hist.agg(
            F.coalesce(F.min("temperature_f").cast("double"), F.lit(0.0)).alias("lo"),
            F.coalesce(F.max("temperature_f").cast("double"), F.lit(40.0)).alias("hi"),
        )
        lo = F.lit(float(temp_lo)) if temp_lo is not None else bounds.select("lo").scalar()
        hi = F.lit(float(temp_hi)) if temp_hi is not None else bounds.select("hi").scalar()
        cond &= F.coalesce(F.col("temperature_f").cast("double"), lo).between(lo, hi)
    return hist.filter(cond)


# Jobs over a landing folder -------------------------------------------------


def _features_of(spark: SparkSession, folder: str):
    return Loaded.from_landing(spark, folder)


def base_games_job(spark: SparkSession, folder: str) -> DataFrame:
    return feat.base_games(_features_of(spark, folder).games)


def eligible_games_job(spark: SparkSession, folder: str, start=feat.DEFAULT_START, end=feat.DEFAULT_END) -> DataFrame:
    return feat.eligible_games(feat.base_games(_features_of(spark, folder).games), start, end)


def team_results_job(spark: SparkSession, folder: str) -> DataFrame:
    return feat.team_results(feat.eligible_games(feat.base_games(_features_of(spark, folder).games)))


def rolling_win_pct_job(spark: SparkSession, folder: str) -> DataFrame:
    el = feat.eligible_games(feat.base_games(_features_of(spark, folder).games))
    return feat.rolling_win_pct(feat.team_results(el))


def home_away_pivot_job(spark: SparkSession, folder: str) -> DataFrame:
    el = feat.eligible_games(feat.base_games(_features_of(spark, folder).games))
    return feat.home_away_pivot(feat.rolling_win_pct(feat.team_results(el)))


def calendar_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    pin_utc(spark)
    return feat.calendar_columns(Ingest(landing.Landing.read(spark, folder)).clean)


def history_view_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole history. Its games are written first, so that no task joins them and sorts for the view at the same time."""
    return history(spark, folder, stage=True)


def forecast_view_job(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts_in_view(spark, folder)


def with_indoor_flags(hist: DataFrame, flags: DataFrame) -> DataFrame:
    """The history with each game's own ``indoor_flag`` from ``flags``; unknown reads as false."""
    own = flags.select("game_id", F.col("indoor_flag").alias("own"))
    return hist.join(own, "game_id", "left").withColumn("indoor_flag", F.coalesce("own", F.lit(False))).select(*hist.columns)


def view_filter_job(spark: SparkSession, folder: str, indoor_flags: DataFrame | None = None, **filters) -> DataFrame:
    """The game history under the report filters (the keyword arguments of ``view_filter``).

    ``indoor_flags`` is the table that ``rain_effect_by_roof`` writes; without it no game counts as indoor.
    """
    hist = history(spark, folder)
    return view_filter(hist if indoor_flags is None else with_indoor_flags(hist, indoor_flags), **filters).select(
        "game_id", "game_date", "home_team", "weekend_flag", "indoor_flag", "temperature_f", "attendance"
    )
