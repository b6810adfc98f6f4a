"""Laws over whole landing folders: audit identity, stream = batch, merge = full load, model."""

from pyspark.sql import functions as F

from turnstile.plans import ingest, merge_jobs, star
from turnstile.plans import model_jobs as mj
from turnstile.streaming import jobs as stream


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_audit_identity_and_quarantine(spark, sf001):
    audit = ingest.ingest_audit_job(spark, sf001).first()
    assert audit["games_found"] == audit["games_loaded"] + audit["skipped_attendance"]
    q = star.quarantine_job(spark, sf001)
    assert q.count() == q.select("source", "row_id").distinct().count()
    assert {r["reason"] for r in q.collect()} <= {"null_body", "invalid_json", "error_response"}


def test_load_keys_unique_and_rerun_stable(spark, sf0001):
    s1, _ = star.load_star(spark, sf0001)
    for name, key in [("dim_team", "team_name"), ("dim_date", "date"), ("dim_venue", "venue_name"), ("fact_game", "game_id"), ("fact_weather", "game_id")]:
        df = getattr(s1, name)
        assert df.count() == df.select(key).distinct().count(), name
    assert s1.fact_weather.count() == s1.fact_game.count()
    s2, _ = star.load_star(spark, sf0001)
    assert _set(star.star_games(s1)) == _set(star.star_games(s2))


def test_streams_equal_batch(spark, sf0001):
    assert _set(stream.streaming_schedule_upsert(spark, sf0001)) == _set(ingest.clean_games_job(spark, sf0001))
    batch_weather = ingest.weather_nearest_join_job(spark, sf0001).filter(F.col("response_id").isNotNull())
    assert _set(stream.streaming_weather_landing(spark, sf0001)) == _set(batch_weather)


def test_incremental_merge_matches_full_load(spark, sf001):
    run = merge_jobs.IncrementalLoad(spark, sf001)
    merged = run.merged()
    full = star.load_star_schema_job(spark, sf001)
    merged_games = star.star_games(merged)
    # every fully loaded game is in the merged state with the same values
    assert full.exceptAll(merged_games).count() == 0
    # extra merged rows are only old rows of games the full load no longer loads
    extra = merged_games.join(full.select("game_id"), "game_id", "left_anti")
    assert extra.join(star.star_games(run.target), list(extra.columns), "left_anti").count() == 0
    # existing ids are kept
    kept = run.target.dim_team.join(merged.dim_team, ["team_id", "team_name"]).count()
    assert kept == run.target.dim_team.count()
    # applying the same batch again changes nothing
    again = merge_jobs.merge_star(merged, run.games, run.venues)
    assert _set(star.star_games(again)) == _set(merged_games)


def test_forest_beats_mean_and_reloads(spark, sf0001):
    run = mj.ForecastRun(spark, sf0001)
    scored = run.scored
    mean = run.train.agg(F.avg("attendance")).first()[0]
    test = scored.filter("split = 'test'")
    mae = test.agg(F.avg(F.abs(F.col("attendance") - F.col("pred_attendance")))).first()[0]
    base = test.agg(F.avg(F.abs(F.col("attendance") - F.lit(mean)))).first()[0]
    assert mae < base
    again = mj.score_saved_model(spark, sf0001, {"random_forest": run.model_path, "missing": run.out + "/nope"})
    pairs = again.join(scored.select("game_id", F.col("pred_attendance").alias("p0")), "game_id")
    assert pairs.filter(F.abs(F.col("pred_attendance") - F.col("p0")) > 1e-9 * F.abs(F.col("p0"))).count() == 0
    assert again.select("model_name").distinct().count() == 1
