"""Open requests and settling feeds on landings small enough to work out by hand."""

import datetime as dt
import json

from landings import at, feed, game, page, venues, weather, write

from turnstile.plans import fetches


def test_answered_requests_leave_the_list(spark, tmp_path):
    games = [
        game(1, "2024-05-03T01:30:00Z"), game(2, "2024-05-03T19:00:00Z"), game(3, "2024-05-03T19:00:00Z", status="Cancelled"),
        game(4, "2024-05-03T19:00:00Z", venue=2), game(5, "2024-05-03T19:00:00Z"), game(6, "2024-05-09T19:00:00Z"), game(7, "2024-05-20T19:00:00Z"),
    ]
    feeds = [feed(1, 1, at(4), 10), feed(2, 2, at(4), None), feed(4, 4, at(4), 10), feed(5, 5, at(4), 10), feed(6, 6, at(10), 10)]
    folder = write(
        spark, tmp_path / "in", schedule_pages=[page(1, at(2), *games)], game_feeds=feeds, venue_pages=[venues(1, at(1), "Town")],
        weather_responses=[weather(1, 5, at(3), 20.0), weather(2, 6, at(3), 20.0)],  # game 6 moved after its fetch
    )
    found = {tuple(r) for r in fetches.fetch_worklist(spark, folder, dt.datetime(2024, 5, 15, tzinfo=dt.timezone.utc)).collect()}
    day = {d: dt.date(2024, 5, d) for d in (2, 3, 9)}
    assert found == {("feed", 2, None, None, None, None), ("weather", 1, 1.0, 2.0, day[2], day[3]), ("weather", 6, 1.0, 2.0, day[9], day[9])}


def test_feeds_settle_at_the_start_of_the_last_run(spark):
    def with_pitch(row, pitch):
        body = json.loads(row[3])
        body["gameData"]["gameInfo"]["firstPitch"] = pitch
        return (*row[:3], json.dumps(body))

    rows = [feed(k, 1, at(k), n) for k, n in enumerate([900, 950, None, 950, 950], 1)]
    rows[1] = with_pitch(rows[1], "2024-05-03T12:00:00-06:00")
    rows += [feed(6, 2, at(6), 10), feed(7, 2, at(7), 0), with_pitch(feed(9, 3, at(8), 5), "soon"), feed(8, 3, at(8), 7), (10, 3, at(9), "{")]
    df = spark.createDataFrame(rows, "feed_id long, game_pk long, fetched_at timestamp, body string")
    found = {r.game_pk: tuple(r)[1:] for r in fetches.settling_feeds(df).collect()}
    assert found == {1: (950, dt.datetime(2024, 5, 3, 18), 4, at(4), 18.0, 5), 3: (5, None, 9, at(8), None, 2)}
