"""Small hand-built inputs for the rules that are easy to get wrong.

All rows here are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from turnstile.functions.numbers import attendance_number, celsius_to_whole_fahrenheit, half_even_int, half_up
from turnstile.functions.timeparse import iso_instant_to_utc
from turnstile.operators.merge import replace_by_key
from turnstile.operators.nearest import chosen_position
from turnstile.operators.position import dense_ids, global_position
from turnstile.plans import drivers as drv
from turnstile.plans import evaluate as ev
from turnstile.plans import features as feat
from turnstile.plans import forecast_report as fr
from turnstile.plans.split import TooFewRows, cut_points
from turnstile.sources.venues import newest_non_null


def test_attendance_text(spark):
    df = spark.createDataFrame([(" 41,234 ",), ("n/a",), ("1.5",), ("0",), ("-1",), ("",), (None,)], "a string")
    got = [r[0] for r in df.select(attendance_number(F.col("a"))).collect()]
    assert got == [41234, None, None, 0, -1, None, None]


def test_utc_day_of_offset_start(spark):
    df = spark.createDataFrame([("2025-04-04T19:10:00-07:00",), ("2025-04-05T02:10:00Z",), ("TBD",), ("",)], "t string")
    got = [r[0] for r in df.select(iso_instant_to_utc(F.col("t"))).collect()]
    assert got[:2] == [dt.datetime(2025, 4, 5, 2, 10)] * 2
    assert got[2:] == [None, None]
    rows = feat.calendar_columns(spark.createDataFrame([(dt.date(2025, 4, 5),)], "game_date date")).collect()
    assert (rows[0]["day_of_week"], rows[0]["weekend_flag"], rows[0]["game_type"]) == ("Saturday", True, "Weekend")


@pytest.mark.parametrize(
    "start, times, want",
    [
        ("2025-06-01 19:55:00", ["2025-06-01T19:00", "2025-06-01T20:00"], 0),  # own hour wins
        ("2025-06-01 19:00:00", ["2025-06-01T18:00", "2025-06-01T20:00"], 0),  # tie: earlier position
        ("2025-06-01 19:40:00", ["2025-06-01T17:00", "bad", "2025-06-01T20:00"], 2),  # nearest parseable
        ("2025-06-01 19:40:00", ["junk"], None),
    ],
)
def test_nearest_reading_position(spark, start, times, want):
    df = spark.createDataFrame([(times,)], "t array<string>").withColumn(
        "s", F.lit(start).cast("timestamp_ntz")
    )
    assert df.select(chosen_position(F.col("t"), F.col("s"))).first()[0] == want


def test_half_even_units(spark):
    df = spark.createDataFrame([(2.5, 0.5, 1.5), (-0.5, 2.5, 0.4)], "c double, p double, w double")
    got = df.select(
        celsius_to_whole_fahrenheit(F.col("c")), half_even_int(F.col("p")), half_even_int(F.col("w"))
    ).collect()
    assert [tuple(r) for r in got] == [(36, 0, 2), (31, 2, 0)]


def test_half_up_rates(spark):
    df = spark.createDataFrame([(5 / 16,), (1 / 3,), (0.0625,)], "x double")
    assert [r[0] for r in df.select(half_up(F.col("x"), 3)).collect()] == [0.313, 0.333, 0.063]


def test_rolling_form_excludes_current_game(spark):
    games = spark.createDataFrame(
        [
            (1, dt.date(2025, 4, 1), "Team A", "Team B", 5, 1),  # A wins
            (2, dt.date(2025, 4, 2), "Team A", "Team C", 0, 3),  # A loses
            (3, dt.date(2025, 4, 3), "Team C", "Team A", 2, 2),  # tie
            (4, dt.date(2025, 4, 4), "Team A", "Team B", 4, 1),  # A wins
        ],
        "game_id long, game_date date, home_team string, away_team string, home_score int, away_score int",
    )
    rates = feat.rolling_win_pct(feat.team_results(games)).filter("team = 'Team A'").orderBy("game_id")
    got = [r["win_pct_5"] for r in rates.collect()]
    assert got[0] is None and got[1] == 1.0 and got[2] == 0.5 and abs(got[3] - 1 / 3) < 1e-12


def test_split_sizes():
    with pytest.raises(TooFewRows):
        cut_points(29)
    a, b = cut_points(30)
    assert (a, b - a, 30 - b) == (21, 4, 5)
    a, b = cut_points(90)
    assert (a, b - a, 90 - b) == (62, 14, 14)


def test_q95_and_bounds(spark):
    df = spark.createDataFrame([(i, 5.0 + e) for i, e in enumerate([1, 2, 3, 10])], "game_id long, attendance double").withColumn(
        "pred_attendance", F.lit(5.0)
    )
    q = ev.residual_q95(df).first()[0]
    assert abs(q - 8.95) < 1e-9
    b = ev.with_intervals(df.limit(1), F.lit(q)).first()
    assert b["lo95"] == 0.0 and abs(b["hi95"] - 13.95) < 1e-9


def test_equal_predictions_are_low_demand(spark):
    view = spark.createDataFrame([(i, "m", 30000) for i in range(5)], "game_id long, model_name string, pred_attendance long")
    flags = {r["demand_flag"] for r in fr.demand_flags(view).collect()}
    assert flags == {"Low Demand"}


def test_cold_rule(spark):
    view = spark.createDataFrame(
        [(1, 0, 10, False), (2, 0, 10, True), (3, None, None, None), (4, 1, 70, True)],
        "game_id long, precipitation_mm int, temperature_f int, weekend_flag boolean",
    ).withColumn("hi95", F.lit(2)).withColumn("lo95", F.lit(1))
    got = {r["game_id"]: r["weather_risk_flag"] for r in fr.risk_flags(view).collect()}
    assert got == {1: True, 2: False, 3: False, 4: True}


def test_temperature_band_edges(spark):
    hist = spark.createDataFrame(
        [("T", t, 100) for t in (0, 60, 61, 121)], "home_team string, temperature_f int, attendance int"
    )
    got = sorted((r["bucket"], r["games"]) for r in drv.temperature_buckets(hist).collect())
    assert got == [("60-70", 1), ("<60", 1)]


def test_constant_column_correlation_is_null(spark):
    hist = spark.createDataFrame(
        [(100 * i, 0, 70 + i, 1, 0.5, 0.5) for i in range(4)],
        "attendance int, precipitation_mm int, temperature_f int, wind_kmh int, home_win_pct_10 double, away_win_pct_10 double",
    )
    r = {(x["x"], x["y"]): x["r"] for x in drv.correlation_matrix(hist).collect()}
    assert r[("attendance", "precipitation_mm")] is None
    assert abs(r[("attendance", "temperature_f")] - 1.0) < 1e-12


def test_newest_non_null_per_column(spark):
    entries = spark.createDataFrame(
        [(1, 1, "A", 1.0), (1, 2, None, 2.0)], "venue_id long, seq int, city string, latitude double"
    )
    got = newest_non_null(entries, "venue_id", ["city", "latitude"], ["seq"]).first()
    assert (got["city"], got["latitude"]) == ("A", 2.0)


def test_replace_by_key_is_idempotent_and_keeps_nulls(spark):
    target = spark.createDataFrame([(1, 70), (2, 60)], "game_id long, temperature_f int")
    batch = spark.createDataFrame([(1, None), (3, 80)], "game_id long, temperature_f int")
    once = replace_by_key(target, batch, ["game_id"])
    twice = replace_by_key(once, batch, ["game_id"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r["game_id"]: r["temperature_f"] for r in once.collect()} == {1: None, 2: 60, 3: 80}


def test_dense_ids_and_positions(spark):
    keys = spark.createDataFrame([(f"k{i:04d}",) for i in range(300)], "k string")
    ids = [r["id"] for r in dense_ids(keys, "k", 11, "id").collect()]
    assert sorted(ids) == list(range(11, 311))
    df = spark.createDataFrame([(i % 7, i) for i in range(100)], "b int, v int")
    pos = global_position(df, "b", ["v"], "p").orderBy("b", "v").collect()
    assert [r["p"] for r in pos] == list(range(100))
