"""Roofs, capacities, weather gaps and exact quantiles on values small enough to work out by hand. All landed rows are made up."""

import json
import random

import pytest
from landings import at, game, page, write
from pyspark.sql import functions as F

from turnstile.operators.position import exact_quantile
from turnstile.plans import roofs, views, weather_gaps
from turnstile.plans.model_jobs import ForecastRun

START = "2024-05-03T19:10:00Z"


def said(number, pk, attendance, condition=None, temp=None, wind=None):
    body = {"gameData": {"gameInfo": {"attendance": attendance}, "weather": {"condition": condition, "temp": temp, "wind": wind}}}
    return (number, pk, at(4), json.dumps(body))


def catalog(number, day, *fields):
    entries = [{"id": i, "name": f"Park {i}", "fieldInfo": {"capacity": c, "roofType": r}} for i, c, r in fields]
    return (number, at(day), json.dumps({"venues": entries}))


def hours(number, pk, venue, day, *readings):
    time, temperature, rain, wind = zip(*readings)
    body = {"hourly": {"time": time, "temperature_2m": temperature, "precipitation": rain, "windspeed_10m": wind}}
    return (number, pk, venue, 1.0, 2.0, at(3).date(), at(3).date(), at(day), json.dumps(body))


def test_roof_and_capacity(spark, tmp_path):
    folder = write(
        spark, tmp_path / "in",
        schedule_pages=[page(1, at(2), *[game(k, START, venue=v) for k, v in enumerate([1, 1, 2, 2, 3, 4, None], 1)])],
        game_feeds=[said(1, 1, 9000), said(2, 2, "11,000"), said(3, 3, 30, "Roof Closed"), said(4, 4, 10, "Sunny"), said(5, 5, 7), said(6, 6, 0), said(7, 7, 5)],
        venue_pages=[catalog(1, 1, (1, "10,000", "Open"), (2, 40, "Dome"), (3, 0, None)), catalog(2, 2, (1, "n/a", "Dome"), (2, -5, "Retractable"))],
        weather_responses=[hours(1, 2, 1, 4, ("2024-05-03T19:00", 10, 1.0, 3))],
    )
    use = {r.venue_name: tuple(r)[1:] for r in roofs.venue_capacity_utilization(spark, folder).collect()}
    assert use["Park 1"] == (2024, 10000, 2, 10000.0, 1.0, 1)
    assert use["Park 2"] == (2024, 40, 2, 20.0, 0.5, 0)
    assert use["Park 3"] == (2024, None, 1, 7.0, None, None)
    out = str(tmp_path / "flags")
    effect = {(r.setting, r.wet): (r.games, r.relative_attendance) for r in roofs.rain_effect_by_roof(spark, folder, out).collect()}
    assert effect == {("indoor", False): (2, pytest.approx(1.2)), ("indoor", True): (1, 1.1), ("outdoor", False): (1, 0.5), ("unknown", False): (2, 1.0)}
    flags = spark.read.parquet(out)
    assert {r.game_id: r.indoor_flag for r in flags.collect()} == {1: True, 2: True, 3: True, 4: False, 5: None, 7: None}
    assert {r.game_id for r in views.view_filter_job(spark, folder, flags, indoor_only=True).collect()} == {1, 2, 3}


def test_relative_attendance_averages_to_one(spark, sf0001):
    rows = roofs.rain_effect_by_roof(spark, sf0001).collect()
    assert sum(r.games * r.relative_attendance for r in rows) / sum(r.games for r in rows) == pytest.approx(1)


def test_weather_gaps(spark, tmp_path):
    near = ("2024-05-03T19:00", 20, 2.0, 10)
    folder = write(
        spark, tmp_path / "in",
        schedule_pages=[page(1, at(2), *[game(k, START, venue=v) for k, v in enumerate([1, 1, 2, None, 1], 1)])],
        game_feeds=[said(1, 1, 5), said(2, 2, 5, temp="99", wind="1 mph"), said(3, 3, 5, temp="71", wind="12 mph, Calm"), said(4, 4, 5, temp="n/a", wind="Calm"), said(5, 5, 0)],
        weather_responses=[
            hours(1, 1, 1, 4, near), hours(1, 1, 1, 4, near), hours(2, 2, 1, 5, ("2024-05-03T19:00", 30, None, None), ("2024-05-03T20:00", 1, 9, 9)),
        ],
    )
    out = str(tmp_path / "weather")
    found = {r.game_id: tuple(r)[1:] for r in weather_gaps.backfill_game_weather(spark, folder, out).collect()}
    assert found == {
        2: (86, "loaded", 2, "venue", 10, "venue"),
        3: (71, "feed", None, None, 19, "feed"),
        4: (None, None, None, None, None, None),
    }
    assert {r.game_id for r in spark.read.parquet(out).collect()} == {1, 2, 3, 4}


def test_quantiles_equal_sparks_own(spark):
    rng = random.Random(5)
    for values in ([], [3.25], [None, 1.0, 2.0], [1.0] * 50 + [7.5], [rng.uniform(-3, 3) for _ in range(301)], [rng.expovariate(0.001) for _ in range(1000)], [1.0, float("nan")]):
        rows = spark.createDataFrame([(v,) for v in values], "v double")
        for q in (0.0, 0.5, 0.95, 1.0):
            expected = rows.agg(F.percentile("v", q)).first()[0]
            found = exact_quantile(rows, F.col("v"), q, "q").first()[0]
            assert found == (expected if expected is None else pytest.approx(expected, rel=1e-12, nan_ok=True))


def test_features_take_completed_weather(spark, sf0001):
    known, filled = (ForecastRun(spark, sf0001, fill_weather=fill).features.select("game_id", "temperature_f") for fill in (False, True))
    both = known.join(filled.withColumnRenamed("temperature_f", "filled"), "game_id").collect()
    assert len(both) == known.count() == filled.count()
    assert all(r.filled == r.temperature_f for r in both if r.temperature_f is not None)
