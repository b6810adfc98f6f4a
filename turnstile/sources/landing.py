"""Landed tables: one Parquet dataset per API, read from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEDULE_PAGES = "schedule_pages"
GAME_FEEDS = "game_feeds"
VENUE_PAGES = "venue_pages"
WEATHER_RESPONSES = "weather_responses"
VENUE_OVERRIDES = "venue_overrides"
PUBLISHED_FORECASTS = "published_forecasts"
WHAT_IF_SCENARIOS = "what_if_scenarios"

LANDING_TABLES = (SCHEDULE_PAGES, GAME_FEEDS, VENUE_PAGES, WEATHER_RESPONSES)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Landing:
    """The landed inputs of one load, as lazily read DataFrames.

    ``fetched_before``/``fetched_after`` restrict the four API landings by
    fetch time (the overrides list is always read whole), which is how batches
    of an incremental load are cut.
    """

    def __init__(self, tables: dict[str, DataFrame]):
        self.tables = tables

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Landing":
        names = LANDING_TABLES + (VENUE_OVERRIDES,)
        return cls({n: read_table(spark, folder, n) for n in names})

    def __getattr__(self, name: str) -> DataFrame:
        try:
            return self.__dict__["tables"][name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def where_fetched(self, condition) -> "Landing":
        """Apply a condition on ``fetched_at`` to the four API landings."""
        out = dict(self.tables)
        for n in LANDING_TABLES:
            out[n] = self.tables[n].filter(condition(self.tables[n]["fetched_at"]))
        return Landing(out)

    def of_games(self, ids: DataFrame) -> "Landing":
        """Only the feeds and weather responses of the games in ``ids`` (column ``game_pk``)."""
        kept = {n: self.tables[n].join(ids, "game_pk", "left_semi") for n in (GAME_FEEDS, WEATHER_RESPONSES)}
        return Landing(self.tables | kept)


def stream_path(folder: str, name: str) -> str:
    """Path pattern for a file stream over one landing dataset.

    A file stream watches a directory; the pattern selects this dataset's
    files (one file or a folder of parts) inside the landing folder.
    """
    return f"{folder.rstrip('/')}/{name}.parquet*"
