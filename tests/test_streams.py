"""Streams over landings that arrive in any order, with stops and repeated batches. All landed rows are made up."""

import pytest
from landings import SCHEMAS, at, feed, game, page, weather, write

from turnstile.plans.ingest import Ingest
from turnstile.sources.landing import Landing
from turnstile.sources.snapshots import Change
from turnstile.streaming import jobs
from turnstile.streaming.games import GameStream

START = "2024-05-03T19:00:00Z"


def rows_of(table):
    return sorted(map(str, table.collect()))


def land(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_games_equal_a_full_load_after_every_arrival(spark, tmp_path):
    folder, root = write(spark, tmp_path / "in"), str(tmp_path / "state")
    arrivals = [
        ({"weather_responses": [weather(1, 1, at(4), 20.0)], "game_feeds": [feed(1, 1, at(4), 100), feed(2, 2, at(4), 50)]}, []),
        ({"schedule_pages": [page(1, at(2), game(1, START), game(3, START))]}, [(1, 100, 68)]),
        ({"game_feeds": [feed(3, 1, at(5), "n/a")], "schedule_pages": [page(2, at(3), game(2, START))]}, [(2, 50, None)]),
        ({"game_feeds": [feed(4, 1, at(6), "1,200"), feed(1, 1, at(4), 100)], "weather_responses": [weather(1, 1, at(4), 20.0), weather(2, 1, at(3), 5.0)]}, [(1, 1200, 68), (2, 50, None)]),
        ({"schedule_pages": [page(3, at(1), game(1, START, home="Too old")), (4, 1, at(1).date(), at(1).date(), at(9), "{cut")]}, [(1, 1200, 68), (2, 50, None)]),
    ]
    for tables, expected in arrivals:
        land(spark, folder, **tables)
        found = jobs.streaming_game_load(spark, folder, root)
        assert sorted((r.game_id, r.attendance, r.temperature_f) for r in found.collect()) == expected
        assert rows_of(found) == rows_of(Ingest(Landing.read(spark, folder)).loaded)
    aside = spark.read.parquet(f"{root}/quarantine").collect()
    assert [(r.source, r.row_id, r.reason) for r in aside] == [("schedule_pages", 4, "invalid_json")]


def test_a_stop_after_the_commit_changes_nothing(spark, tmp_path, monkeypatch):
    folder, stream = write(spark, tmp_path / "in"), None
    for n in range(1, 4):
        land(spark, folder, schedule_pages=[page(n, at(n), game(n, START), game(9, START, home=f"Home {n}"))], game_feeds=[feed(n, n, at(4), n), feed(10 + n, 9, at(n), n)])
    stream = GameStream(spark, folder, str(tmp_path / "state"))
    commit, done = Change.commit, []

    def stopped(change):
        done.append(commit(change))
        if len(done) == 2:
            raise RuntimeError("stopped")
        return done[-1]

    monkeypatch.setattr(Change, "commit", stopped)
    with pytest.raises(Exception, match="stopped"):
        stream.run(files_a_batch=1)
    assert len(done) == 2
    again = GameStream(spark, folder, str(tmp_path / "state")).run(files_a_batch=1)
    assert len(done) > 2
    assert rows_of(again.loaded()) == rows_of(Ingest(Landing.read(spark, folder)).loaded)
    assert again.loaded().count() == 4


def test_streams_of_whole_landings_equal_the_batch_results(spark, sf0001):
    assert rows_of(jobs.streaming_game_load(spark, sf0001)) == rows_of(Ingest(Landing.read(spark, sf0001)).loaded)
    feeds = Ingest(Landing.read(spark, sf0001)).feed_join.where("feed_id is not null")
    streamed = jobs.streaming_feed_upsert(spark, sf0001).withColumnRenamed("game_pk", "game_id").withColumnRenamed("status", "feed_status")
    assert rows_of(feeds.drop("game_date").select("game_id", "feed_id", "feed_status", "attendance")) == rows_of(
        streamed.join(feeds.select("game_id"), "game_id", "left_semi").select("game_id", "feed_id", "feed_status", "attendance")
    )
