"""Merges of a later batch into the star schema and the published forecasts."""

import datetime as dt

import pytest

from turnstile.plans import merge_jobs, model_jobs, star

VENUES = "venue_name string, city string, state string, latitude double, longitude double"


def test_venues_without_new_games_take_newer_attributes(spark):
    old = spark.createDataFrame(
        [(1, "North Park", "A", "AA", None, 1.0, 5.0), (2, "South Park", "B", "BB", True, 2.0, 6.0), (3, "Gone", "C", "CC", None, 3.0, 7.0)],
        "venue_id long, venue_name string, city string, state string, indoor_flag boolean, latitude double, longitude double",
    )
    games = spark.createDataFrame([("South Park",), ("New Park",)], "venue_name string")
    newest = spark.createDataFrame([("North Park", None, "AZ", 9.0, None), ("South Park", "B2", None, None, None), ("New Park", "N", None, None, 4.0), ("Unused", "U", "U", 0.0, 0.0)], VENUES)
    merged = star.dim_venue(games, newest, old)
    got = {r.venue_name: tuple(r)[2:] for r in merged.collect()}
    assert got == {
        "North Park": ("A", "AZ", None, 9.0, 5.0),
        "South Park": ("B2", "BB", True, 2.0, 6.0),
        "Gone": ("C", "CC", None, 3.0, 7.0),
        "New Park": ("N", None, None, None, 4.0),
    }
    assert star.dim_venue(games, newest, merged).exceptAll(merged).isEmpty()


def test_cutoff_splits_target_and_batch(spark, sf0001):
    late = merge_jobs.IncrementalLoad(spark, sf0001, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc))
    assert late.games.count() == 0 and late.target.fact_game.count() > 0
    early = merge_jobs.IncrementalLoad(spark, sf0001, dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc))
    assert early.target.fact_game.count() == 0 and early.games.count() == late.target.fact_game.count()


def test_published_forecasts_accumulate(spark, tmp_path):
    table = str(tmp_path / "forecasts")
    at = dt.datetime(2025, 5, 1)

    def rows(*found):
        schema = "game_id long, model_name string, run_ts_utc timestamp, interval_method string, pred_attendance long, lo95 long, hi95 long"
        return spark.createDataFrame([(i, model, at, "m", n, n, n) for i, model, n in found], schema)

    def state(df):
        return {(r.game_id, r.model_name): r.pred_attendance for r in df.collect()}

    landed = rows((1, "old", 10), (2, "a", 20))
    assert state(model_jobs.publish_version(table, rows((2, "a", 21)), landed)) == {(1, "old"): 10, (2, "a"): 21}
    (tmp_path / "forecasts" / "v2").mkdir()  # as a failed write leaves it
    both = model_jobs.publish_version(table, rows((2, "b", 30)), landed)
    assert state(both) == {(1, "old"): 10, (2, "a"): 21, (2, "b"): 30}
    with pytest.raises(ValueError):
        model_jobs.publish_version(table, rows((2, "b", 30)).drop("hi95"), landed)
    assert state(model_jobs.publish_version(table, rows((2, "b", 30)), landed)) == state(both)
