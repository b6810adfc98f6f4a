"""The stored warehouse: one state for all readers, refreshes that change only what is new, loads that survive a stop."""

import pytest
from landings import at, feed, game, page, venues, weather, write

from turnstile.plans import report_jobs, star, views, warehouse
from turnstile.sources import landing
from turnstile.sources.snapshots import Change, Conflict, SnapshotStore


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Game 1 moves and gains attendance, game 2 loses it in a later feed, game 3 arrives last."""
    return write(
        spark, tmp_path_factory.mktemp("landings") / "in",
        schedule_pages=[
            page(1, at(1), game(1, "2024-05-03T19:00:00Z"), game(2, "2024-05-04T19:00:00Z", home="Other")),
            page(2, at(6), game(1, "2024-05-05T19:00:00Z"), game(3, "2024-05-06T19:00:00Z", away="Third", venue=2)),
        ],
        game_feeds=[feed(1, 1, at(4), "n/a"), feed(2, 2, at(5), 900), feed(3, 1, at(6), 1000), feed(4, 2, at(7), None), feed(5, 3, at(8), 500)],
        weather_responses=[weather(1, 1, at(4), 20.0), weather(2, 1, at(7), 10.0)],
        venue_pages=[venues(1, at(1), "Old Town"), venues(2, at(7), "New Town")],
    )


def test_refresh_reports_what_changed_and_a_third_changes_nothing(spark, folder, tmp_path):
    root = str(tmp_path / "w")
    found = {r.table_name: tuple(r)[1:] for r in warehouse.refresh_warehouse(spark, folder, at(5, 13), root).collect()}
    assert found == {
        "dim_team": (4, 2, 0, 0), "dim_date": (3, 2, 0, 0), "dim_venue": (2, 1, 1, 0),
        "fact_game": (3, 2, 0, 0), "fact_weather": (3, 2, 0, 0), "ml_features_attendance": (0, 0, 0, 0),
    }
    store = warehouse.Warehouse(spark, root)
    before = store.store.current()
    after = store.refresh(landing.Landing.read(spark, folder), after=at(5, 13))
    assert all(tuple(r)[2:] == (0, 0, 0) for r in warehouse.changes(before, after).collect())
    assert {n: p for n, p in before.files.items() if n != warehouse.FEATURES} == {n: p for n, p in after.files.items() if n != warehouse.FEATURES}


def test_reports_read_the_warehouse_alone(spark, folder, tmp_path):
    root = str(tmp_path / "w")
    warehouse.Warehouse(spark, root).refresh(landing.Landing.read(spark, folder))
    assert rows(views.history(spark, root)) == rows(views.history(spark, folder))
    files = views.history(spark, root).inputFiles()
    assert files and all(f"{root}/data/" in f for f in files)
    assert rows(report_jobs.team_avg_attendance(spark, root)) == rows(report_jobs.team_avg_attendance(spark, folder))


@pytest.mark.parametrize("group", [1, 2])
def test_a_stopped_load_ends_like_an_uninterrupted_one(spark, folder, tmp_path, monkeypatch, group):
    lnd = landing.Landing.read(spark, folder)
    whole = warehouse.Warehouse(spark, str(tmp_path / "whole")).load_batches(lnd)
    stopped = warehouse.Warehouse(spark, str(tmp_path / "stopped"))
    commit, calls = Change.commit, []

    def fail_at_second(change):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return commit(change)

    with monkeypatch.context() as patch:
        patch.setattr(Change, "commit", fail_at_second)
        with pytest.raises(RuntimeError, match="stopped"):
            stopped.load_batches(lnd, days_together=group)
    assert stopped.store.current().table(warehouse.BATCHES).count() == group
    ended = stopped.load_batches(lnd, days_together=3)
    assert rows(star.star_games(warehouse.star_of(ended))) == rows(star.star_games(warehouse.star_of(whole)))
    assert rows(ended.table(warehouse.BATCHES)) == rows(whole.table(warehouse.BATCHES))
    games = {r.game_id: (r.game_date.day, r.attendance, r.temperature_f) for r in star.star_games(warehouse.star_of(ended)).collect()}
    assert games == {1: (5, 1000, 50), 2: (4, 900, None), 3: (6, 500, None)}  # a later null doesn't remove game 2
    assert stopped.load_batches(lnd).number == ended.number  # nothing is left to do


def test_tables_switch_together_and_writers_do_not_overwrite_each_other(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "s"))
    first = store.change()
    first.upsert("a", spark.range(3).selectExpr("id", "0 as v"), "id", "id")
    first.replace("b", spark.range(1))
    assert not store.exists() and not store.current().files
    first.commit()
    reader, late, change = store.current(), store.change(), store.change()
    change.upsert("a", spark.createDataFrame([(2, 5), (250_000, 1)], "id long, v int"), "id", "id")
    change.replace("b", spark.range(0))
    assert rows(store.current().table("a")) == [(0, 0), (1, 0), (2, 0)]
    change.commit()
    assert rows(store.current().table("a")) == [(0, 0), (1, 0), (2, 5), (250_000, 1)] and store.current().table("b").count() == 0
    assert rows(reader.table("a")) == [(0, 0), (1, 0), (2, 0)]
    late.replace("b", spark.range(9))
    with pytest.raises(Conflict):
        late.commit()
    only = store.change()
    only.upsert("a", spark.createDataFrame([(250_001, 1), (2, 5)], "id long, v int"), "id", "id")
    after = only.commit()
    assert after.files["a"][0] == store.state(2).files["a"][0] and after.files["a"][2] != store.state(2).files["a"][2]
