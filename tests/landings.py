"""Small landing folders for tests, built from games, feeds and weather given as plain values. All values are made up."""

import datetime as dt
import json

SCHEMAS = {
    "schedule_pages": "page_id long, sport_id int, range_start date, range_end date, fetched_at timestamp, body string",
    "game_feeds": "feed_id long, game_pk long, fetched_at timestamp, body string",
    "venue_pages": "page_id long, fetched_at timestamp, body string",
    "weather_responses": "response_id long, game_pk long, venue_id long, latitude double, longitude double, "
    "start_date date, end_date date, fetched_at timestamp, body string",
    "venue_overrides": "venue_name string, latitude double, longitude double",
}


def at(day, hour=12):
    """An instant in May 2024."""
    return dt.datetime(2024, 5, day, hour)


def game(pk, start, home="Home", away="Away", venue=1, status="Final"):
    return {
        "gamePk": pk, "gameDate": start, "status": {"detailedState": status},
        "teams": {"home": {"team": {"name": home}}, "away": {"team": {"name": away}}}, "venue": {"id": venue, "name": f"Park {venue}"},
    }


def page(number, fetched, *games):
    return (number, 1, fetched.date(), fetched.date(), fetched, json.dumps({"dates": [{"date": "2024-05-01", "games": list(games)}]}))


def feed(number, pk, fetched, attendance, home=3, away=1):
    runs = {"home": {"runs": home}, "away": {"runs": away}}
    body = {"gamePk": pk, "gameData": {"gameInfo": {"attendance": attendance}}, "liveData": {"linescore": {"teams": runs}}}
    return (number, pk, fetched, json.dumps(body))


def weather(number, pk, fetched, celsius):
    hours = {"time": ["2024-05-03T19:00"], "temperature_2m": [celsius], "precipitation": [0.0], "windspeed_10m": [5.0]}
    return (number, pk, 1, 1.0, 2.0, fetched.date(), fetched.date(), fetched, json.dumps({"hourly": hours}))


def venues(number, fetched, city):
    return (number, fetched, json.dumps({"venues": [{"id": 1, "name": "Park 1", "location": {"city": city, "latitude": 1, "longitude": 2}}]}))


def write(spark, folder, **tables):
    """A landing folder with the given rows of each table; tables left out are empty."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
