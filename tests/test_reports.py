"""Report filters and approximate quartiles. All rows built here are made up for the test."""

import json

import numpy as np

from turnstile.plans import drivers as drv
from turnstile.plans import report_jobs as rj
from turnstile.plans.views import view_filter


def test_approximate_quartiles_of_every_team_size(spark):
    rng = np.random.default_rng(3)
    teams = {f"team {n}": np.sort(rng.choice(60_000, n, replace=False)) for n in range(1, 201)}
    rows = [(team, int(a)) for team, values in teams.items() for a in values]
    found = drv.approx_team_quartiles(spark.createDataFrame(rows, "home_team string, attendance int")).collect()
    assert len(found) == len(teams)
    for row in found:
        values = teams[row.home_team]
        assert row.games == len(values)
        for p, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            low, high = np.quantile(values, [p - 0.01, p + 0.01])
            allowed = values[(values >= low) & (values <= high)]
            assert got in (allowed if len(allowed) else values), (row, p)


def test_each_filter_changes_the_view(spark):
    columns = "game_id int, home_team string, game_date string, weekend_flag boolean, indoor_flag boolean, temperature_f int"
    view = spark.createDataFrame(
        [
            (1, "Foxes", "2025-04-01", False, None, 50),
            (2, "Foxes", "2025-04-05", True, True, None),
            (3, "Owls", "2025-04-06", None, False, 90),
            (4, None, "2025-05-01", True, False, 70),
        ],
        columns,
    ).selectExpr("* except (game_date)", "cast(game_date as date) as game_date")

    def kept(**filters):
        return sorted(r.game_id for r in view_filter(view, **filters).collect())

    assert kept() == [1, 2, 3, 4]
    assert kept(team="Foxes") == [1, 2]
    assert kept(start="2025-04-05") == [2, 3, 4]
    assert kept(end="2025-04-05") == [1, 2]
    assert kept(weekend_only=True) == [2, 4]
    assert kept(indoor_only=True) == [2]
    assert kept(temp_lo=60) == [2, 3, 4]
    assert kept(temp_hi=70) == [1, 2, 4]


def test_forecast_page_follows_its_filters(spark, sf0001):
    def forecasts(**filters):
        page = rj.executive_forecast_page(spark, sf0001, **filters).where("section = 'forecasts'")
        return [json.loads(r.payload) for r in page.collect()]

    everything = forecasts()
    team = next(f["home_team"] for f in everything if f.get("home_team"))
    assert forecasts(team=team) and len(forecasts(team=team)) == sum(f.get("home_team") == team for f in everything)
