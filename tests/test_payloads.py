"""Landing bodies whose fields have unexpected types keep their other values; only malformed text is set aside."""

import datetime as dt

from pyspark.sql import functions as F

from turnstile.sources.feeds import extract_game_feeds
from turnstile.sources.quarantine import row_problems
from turnstile.sources.schedule import flatten_schedule
from turnstile.sources.venues import venue_entries
from turnstile.sources.weather import measured_weather, usable_weather

NOW = dt.datetime(2024, 5, 1)

# Bodies made up for the tests; one field of each has the wrong type.
PAGE = '{"dates": [{"date": "2024-05-01", "games": [{"gamePk": 1, "venue": "x"}, {"gamePk": 2, "venue": {"id": 3}}]}]}'
FEED = '{"gamePk": 1, "gameData": {"gameInfo": {"attendance": 5}}, "liveData": "n/a"}'
VENUES = '{"venues": [{"id": 7, "name": "Field", "location": "unknown"}, {"id": 8, "name": "Park"}]}'
WEATHER = '{"latitude": {}, "hourly": {"time": ["2024-05-01T00:00"], "temperature_2m": [20.5], "precipitation": "none"}}'


def test_schedule_page_keeps_games_beside_a_wrong_venue(spark):
    pages = spark.createDataFrame([(1, NOW, PAGE)], "page_id long, fetched_at timestamp, body string")
    rows = flatten_schedule(pages).orderBy("game_pk").collect()
    assert [(r.game_pk, r.venue_id) for r in rows] == [(1, None), (2, 3)]


def test_feed_keeps_attendance_beside_wrong_live_data(spark):
    feeds = spark.createDataFrame([(1, 1, NOW, FEED)], "feed_id long, game_pk long, fetched_at timestamp, body string")
    assert [(r.attendance, r.home_score) for r in extract_game_feeds(feeds).collect()] == [(5, None)]


def test_venue_page_keeps_entries_beside_a_wrong_location(spark):
    pages = spark.createDataFrame([(1, NOW, VENUES)], "page_id long, fetched_at timestamp, body string")
    assert {r.venue_id for r in venue_entries(pages).collect()} == {7, 8}


def test_weather_response_keeps_its_hours_beside_a_wrong_series(spark):
    columns = "response_id long, game_pk long, venue_id long, fetched_at timestamp, body string"
    row = usable_weather(spark.createDataFrame([(1, 1, 7, NOW, WEATHER)], columns)).first()
    assert row.temperature_2m == ["20.5"]


def test_readings_are_numbers_whatever_else_stands_among_them(spark):
    columns = "response_id long, game_pk long, venue_id long, fetched_at timestamp, body string"
    # Responses made up for the test.
    series = ['[1, 2.5, -3e1]', '["1", " 2.5 ", "n/a"]', '[null, "NaN", true]', '"none"', "[1.5, NaN]"]
    bodies = ['{"error": "no", "hourly": {"time": ["2024-05-01T00:00"], "temperature_2m": %s, "precipitation": [7]}}' % x for x in series]
    bodies += [WEATHER, bodies[0][:-4], bodies[1][:-1], '{"error": true, "hourly": {"time": ["2024-05-01T00:00"]}}', "null", None]
    rows = spark.createDataFrame([(k, 1, 7, NOW, b) for k, b in enumerate(bodies)], columns)
    found = {r.response_id: r.temperature_2m for r in measured_weather(rows).where("precipitation is null or precipitation[0] = 7").collect()}
    assert str(found.pop(4)) == "[1.5, nan]"
    assert found == {0: [1.0, 2.5, -30.0], 1: [1.0, 2.5, None], 2: [None, None, None], 3: None, 5: [20.5]}
    assert {r.response_id for r in usable_weather(rows).collect()} == {*found, 4}


def test_only_malformed_bodies_are_set_aside(spark):
    bodies = [PAGE, "[]", "{}", PAGE[:-3], PAGE + " stray", PAGE + "{}", "", None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")
    found = {r.row_id: r.reason for r in row_problems(rows, "page_id").where(F.col("reason").isNotNull()).collect()}
    assert found == {3: "invalid_json", 4: "invalid_json", 5: "invalid_json", 6: "invalid_json", 7: "null_body"}
