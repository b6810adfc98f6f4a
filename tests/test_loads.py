"""How often a load reads its landings."""

import pytest
from landings import at, feed, game, page, weather, write

from turnstile.plans.ingest import Ingest
from turnstile.plans.merge_jobs import batch_games
from turnstile.sources.landing import Landing


@pytest.fixture
def counted(spark, tmp_path):
    """Made-up landings of three games, and a counter of the schedule pages that were read."""
    starts = {1: "2024-05-03T19:00:00Z", 2: "2024-05-03T14:00:00-05:00", 3: "2024-05-04T19:00:00Z"}
    lnd = Landing.read(spark, write(
        spark, tmp_path / "in",
        schedule_pages=[page(pk, at(pk), game(pk, start)) for pk, start in starts.items()],
        game_feeds=[feed(pk, pk, at(9), 1000 * pk) for pk in starts],
        weather_responses=[weather(pk, pk, at(9), 10.0 * pk) for pk in starts],
    ))
    reads = spark.sparkContext.accumulator(0)

    def counting(batches):
        for b in batches:
            reads.add(len(b))
            yield b

    pages = lnd.schedule_pages.mapInPandas(counting, lnd.schedule_pages.schema)
    return Landing(lnd.tables | {"schedule_pages": pages}), reads


def test_a_staged_load_reads_every_schedule_page_once(counted, tmp_path):
    lnd, reads = counted
    loaded = Ingest(lnd).stage(f"{tmp_path}/games").loaded
    found = loaded.orderBy("game_id").select("game_id", "attendance", "temperature_f", loaded.start_time.cast("string")).collect()
    assert [tuple(r) for r in found] == [
        (1, 1000, 50, "2024-05-03 19:00:00"), (2, 2000, 68, "2024-05-03 19:00:00"), (3, 3000, 86, "2024-05-04 19:00:00"),
    ]
    assert reads.value == 3


def test_a_batch_and_its_venues_read_every_schedule_page_once(spark, counted):
    lnd, reads = counted
    known = Ingest(lnd).with_entries()
    found = batch_games(known, spark.createDataFrame([(2,), (3,)], "game_id long"))
    assert {r.game_id: r.attendance for r in found.collect()} == {2: 2000, 3: 3000}
    assert {r.venue_name for r in known.venues.collect()} == {"Park 1"}
    assert reads.value == 3
