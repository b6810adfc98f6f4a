"""Each job against its expected-result SQL, evaluated by DuckDB over the same landing tables."""

import pytest

from compare import assert_same, duck
from turnstile.plans import ingest, report_jobs as rj, star, views
from turnstile.plans.oracles import ORACLES

JOBS = {
    "schedule_flatten": ingest.schedule_flatten_job,
    "game_feed_extract": ingest.game_feed_extract_job,
    "clean_games": ingest.clean_games_job,
    "feed_join": ingest.feed_join_job,
    "attendance_gate": ingest.attendance_gate_job,
    "venue_extract": ingest.venue_extract_job,
    "venue_enrich": ingest.venue_enrich_job,
    "weather_nearest_join": ingest.weather_nearest_join_job,
    "load_star_schema": star.load_star_schema_job,
    "base_games": views.base_games_job,
    "eligible_games": views.eligible_games_job,
    "team_results": views.team_results_job,
    "rolling_win_pct": views.rolling_win_pct_job,
    "home_away_pivot": views.home_away_pivot_job,
    "build_feature_table": lambda s, f: views.Loaded.from_landing(s, f).features(),
    "history_view": views.history_view_job,
    "forecast_view": views.forecast_view_job,
    "team_avg_attendance": rj.team_avg_attendance,
    "top_teams": rj.top_teams,
    "driver_kpis": rj.driver_kpis,
    "filter_bounds": rj.filter_bounds,
    "team_summary": rj.team_summary,
    "team_day_of_week_stats": rj.team_day_of_week_stats,
    "weekend_lift": rj.weekend_lift,
    "temperature_buckets": rj.temperature_buckets,
    "top_opponents": rj.top_opponents,
    "team_baselines": rj.team_baselines,
    "risk_flags": rj.risk_flags,
    "demand_flags": rj.demand_flags,
    "forecast_flags": rj.forecast_flags,
    "flag_counts": rj.flag_counts,
    "forecast_kpis": rj.forecast_kpis,
    "daily_forecast": rj.daily_forecast,
    "published_forecast_accuracy": rj.published_forecast_accuracy,
    "team_list": rj.team_list,
    "correlation_matrix": rj.correlation_matrix,
    "strongest_driver": rj.strongest_driver,
    "team_correlations": rj.team_correlations,
    "ols_trendlines": rj.ols_trendlines,
    "top_teams_semi_join": rj.top_teams_semi_join,
    "day_team_heatmap": rj.day_team_heatmap,
    "team_variability": rj.team_variability,
    "win_pct_buckets": rj.win_pct_buckets,
    "priority_games": rj.priority_games,
    "priority_cards": rj.priority_cards,
    "calendar_columns": views.calendar_columns_job,
    "utc_game_time": ingest.utc_game_time_job,
    "weather_hourly_unnest": ingest.weather_hourly_unnest_job,
    "weather_units": ingest.weather_units_job,
    "export_feature_splits": lambda s, f: split_of_features(s, f),
    "ingest_audit": ingest.ingest_audit_job,
}


def split_of_features(spark, folder):
    from turnstile.plans.split import chronological_split

    return chronological_split(views.Loaded.from_landing(spark, folder).features()).select("game_id", "game_date", "split")


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_expected_sql(spark, sf001, con, name):
    df = JOBS[name](spark, sf001)
    cur = con.execute(ORACLES[name])
    expected = cur.fetchall()
    ref_cols = [d[0] for d in cur.description]
    assert df.columns == ref_cols, f"columns {df.columns} != {ref_cols}"
    assert_same(df.collect(), expected, df.columns)
