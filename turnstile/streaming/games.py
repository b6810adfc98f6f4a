"""Games kept current while schedule pages, feeds and weather responses arrive.

One stored table has a row for each game: its newest schedule entry, its newest
feed and its newest usable weather response, each null until it arrives. So the
landings may come in any order and at any pace. The newest of each is a maximum,
which neither the split into batches nor a repeated batch changes; a stream that
was stopped anywhere goes on from its checkpoint and ends with the same games.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.nearest import chosen_position
from turnstile.plans.ingest import CLEAN_COLUMNS, ENTRY_ORDER, GAME_COLUMNS, HOURLY, reading_columns, valid_entries
from turnstile.session import pin_utc, release, settle
from turnstile.sources import landing
from turnstile.sources.feeds import extract_game_feeds
from turnstile.sources.quarantine import row_problems
from turnstile.sources.schedule import flatten_schedule
from turnstile.sources.snapshots import SnapshotStore, parts_of
from turnstile.sources.weather import usable_weather

GAMES = "current_games"
ENTRY_VALUES = [c for c in CLEAN_COLUMNS if c not in ("game_id", "page_id")]
FEED_VALUES = ["status", "attendance", "home_score", "away_score"]


def _entries(pages: DataFrame) -> DataFrame:
    return valid_entries(flatten_schedule(pages)).select("game_id", F.struct(*ENTRY_ORDER, *ENTRY_VALUES).alias("entry"))


def _feeds(feeds: DataFrame) -> DataFrame:
    newest = F.struct("fetched_at", "feed_id", *FEED_VALUES).alias("feed")
    return extract_game_feeds(feeds).select(F.col("game_pk").alias("game_id"), newest)


def _responses(responses: DataFrame) -> DataFrame:
    newest = F.struct("fetched_at", "response_id", *HOURLY).alias("weather")
    return usable_weather(responses).select(F.col("game_pk").alias("game_id"), newest)


#: For each landing: its id column, and what its rows say about games. Each struct begins with its order of arrival.
READERS = {
    landing.SCHEDULE_PAGES: ("page_id", _entries),
    landing.GAME_FEEDS: ("feed_id", _feeds),
    landing.WEATHER_RESPONSES: ("response_id", _responses),
}


def _newest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("game_id").agg(*[F.max(c).alias(c) for c in rows.columns if c != "game_id"])


class GameStream:
    """A stream from a landing folder into the games stored under ``root``.

    ``root`` also has the stream's progress and the quarantine, so a later call with
    the same folder reads only what has landed since. Rows that can't be used are
    listed in ``quarantine`` with their reason. ``tables`` names the landings to read.
    """

    def __init__(self, spark: SparkSession, folder: str, root: str, tables: Sequence[str] = tuple(READERS)):
        pin_utc(spark)
        self.spark, self.folder, self.root, self.tables = spark, folder, root.rstrip("/"), tables
        self.store = SnapshotStore(spark, f"{self.root}/games")

    def _arriving(self, table: str, files_a_batch: int | None) -> DataFrame:
        path = landing.stream_path(self.folder, table)
        reader = self.spark.readStream.schema(self.spark.read.parquet(path).schema)
        return (reader.option("maxFilesPerTrigger", files_a_batch) if files_a_batch else reader).parquet(path)

    def _merge(self, batch: DataFrame, epoch: int) -> None:
        """Merge a batch into the stored games. Only parts of the table with a changed game are written."""
        fresh = settle(_newest(batch), "arrived")
        change = SnapshotStore(fresh.sparkSession, self.store.root).change()
        merged = fresh
        if GAMES in change.base:
            known = change.base.table(GAMES, parts_of(fresh, "game_id")).join(fresh.select("game_id"), "game_id", "left_semi")
            merged = settle(_newest(known.unionByName(fresh)), "merged")
        change.upsert(GAMES, merged, "game_id", "game_id")
        if change.next.files != change.base.files:
            change.commit()
        release(*{id(t): t for t in (fresh, merged)}.values())

    def run(self, files_a_batch: int | None = None, wait: bool = True, **trigger) -> GameStream:
        """Take in what has landed so far; with ``processingTime="1 minute"`` and ``wait=False``, keep on doing so."""
        arriving = {t: self._arriving(t, files_a_batch) for t in self.tables}
        updates = [READERS[t][1](rows) for t, rows in arriving.items()]
        unusable = [
            row_problems(rows, READERS[t][0], t == landing.WEATHER_RESPONSES).where("reason is not null").select(F.lit(t).alias("source"), "*")
            for t, rows in arriving.items()
        ]
        trigger = trigger or {"availableNow": True}
        both = [
            reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), updates).writeStream.foreachBatch(self._merge)
            .option("checkpointLocation", f"{self.root}/progress/games").trigger(**trigger).start(),
            reduce(DataFrame.unionByName, unusable).writeStream.format("parquet").option("path", f"{self.root}/quarantine")
            .option("checkpointLocation", f"{self.root}/progress/quarantine").trigger(**trigger).start(),
        ]
        if wait:
            for query in both:
                query.awaitTermination()
        return self

    def state(self) -> DataFrame:
        """Every game that any landing has named, as the last finished batch left it."""
        return self.store.current().table(GAMES)

    def entries(self) -> DataFrame:
        """The current schedule entry of each game."""
        return self.state().where("entry is not null").select("game_id", "entry.*").select(*CLEAN_COLUMNS)

    def feeds(self) -> DataFrame:
        """The latest feed of each game."""
        return self.state().where("feed is not null").select(F.col("game_id").alias("game_pk"), "feed.feed_id", "feed.fetched_at", *[f"feed.{c}" for c in FEED_VALUES])

    def readings(self) -> DataFrame:
        """The weather reading of each scheduled game that has a usable response."""
        return _with_reading(self.state().where("entry is not null and weather is not null")).select(
            "game_id", "weather.response_id", *reading_columns("weather")
        )

    def loaded(self) -> DataFrame:
        """The games with attendance, as a full load of the same landings gives them."""
        games = _with_reading(self.state().where("entry is not null and feed.attendance > 0"))
        values = games.select("game_id", *[f"entry.{c}" for c in ENTRY_VALUES], *[f"feed.{c}" for c in FEED_VALUES[1:]], *reading_columns("weather"))
        return values.select(*GAME_COLUMNS)


def _with_reading(state: DataFrame) -> DataFrame:
    return state.withColumn("_pos", chosen_position(F.col("weather.time"), F.col("entry.start_time")))
