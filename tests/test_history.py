"""Versions of games, team strength and forecasts as of a moment, on values small enough to work out by hand."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from landings import at, feed, game, page, write

from turnstile.plans import history, ingest, strength


def test_versions_follow_every_change_and_no_repeat(spark, tmp_path):
    folder = write(
        spark, tmp_path / "in",
        schedule_pages=[page(1, at(2), game(1, "2024-05-03T19:00:00Z")), page(2, at(6), game(1, "2024-05-03T19:00:00Z")), page(3, at(9), game(1, "2024-05-08T19:00:00Z"))],
        game_feeds=[feed(1, 1, at(1), 5), feed(2, 1, at(4), 10), feed(3, 1, at(5), 10), feed(5, 1, at(7), 10), feed(4, 1, at(7), 99), feed(6, 1, at(8), 5), feed(7, 9, at(8), 5)],
    )
    found = [(r.game_id, r.revision, r.valid_from, r.valid_to, r.start_time.day, r.attendance) for r in history.game_revision_history(spark, folder).orderBy("revision").collect()]
    assert found == [
        (1, 1, at(2), at(4), 3, 5), (1, 2, at(4), at(8), 3, 10), (1, 3, at(8), at(9), 3, 5), (1, 4, at(9), None, 8, 5),
    ]


def test_open_versions_are_the_current_games(spark, sf0001):
    current = ingest.clean_games_job(spark, sf0001).join(ingest.feed_join_job(spark, sf0001).drop("game_date"), "game_id").select("game_id", *history.VERSIONED)
    open_ = history.game_revision_history(spark, sf0001).where("valid_to is null").select(*current.columns)
    assert current.exceptAll(open_).isEmpty() and open_.exceptAll(current).isEmpty()


GAMES = "game_id long, game_date date, home_team string, away_team string, attendance int, home_score int, away_score int"


def played(*found):
    """(home, away, home score, away score) of games in 2024; made up."""
    return [(k, dt.date(2024, 5, 1), home, away, 10, h, a) for k, (home, away, h, a) in enumerate(found)]


def test_a_single_game(spark):
    found = {r.team: (r.games, r.wins, round(r.strength, 4), round(r.opponent_strength, 4)) for r in strength.team_strength(spark.createDataFrame(played(("A", "B", 2, 1)), GAMES)).collect()}
    assert found == {"A": (1, 1, 1.6956, 0.5898), "B": (1, 0, 0.5898, 1.6956)}


def test_a_strength_step_sends_no_teams_to_the_driver(spark):
    pairs = spark.createDataFrame([(2025, "A", "B", 1, 1), (2025, "B", "A", 1, 0)], "season int, team string, opponent string, games long, wins long")
    state = pairs.selectExpr("season", "team", "games", "wins", "0D x", "array(0D) xs", "array(0D) steps")
    assert "Broadcast" not in strength._step(state, pairs)._jdf.queryExecution().executedPlan().toString()


def test_strengths_explain_all_wins(spark):
    """Leagues that never meet, an unbeaten team, two seasons, and games that don't count."""
    games = [("A", "B", 1, 0)] * 9 + [("B", "C", 1, 0), ("C", "B", 3, 0), ("A", "C", 5, 0), ("X", "Y", 0, 1), ("Y", "Z", 0, 1), ("Z", "X", 0, 1), ("A", "B", 2, 2), ("A", "A", 2, 1), ("A", "C", None, 1)]
    rows = played(*games) + [(99, dt.date(2023, 5, 1), "A", "B", 10, 0, 1), (100, dt.date(2023, 5, 1), "A", "B", 0, 0, 1)]
    found = {(r.season, r.team): r for r in strength.team_strength(spark.createDataFrame(rows, GAMES)).collect()}
    assert len(found) == 8
    expected = defaultdict(float)
    for season, home, away in [(2024, h, a) for h, a, x, y in games if h != a and x is not None and x != y] + [(2023, "A", "B")]:
        for team, other in ((home, away), (away, home)):
            s, o = found[season, team].strength, found[season, other].strength
            expected[season, team] += s / (s + o)
    for key, r in found.items():
        assert math.isclose(r.wins + 1, 2 * r.strength / (r.strength + 1) + expected[key], rel_tol=1e-8)


def test_no_games_have_no_ratings(spark):
    assert strength.team_strength(spark.createDataFrame([], GAMES)).count() == 0
