"""Report jobs over a landing folder: each takes (spark, folder) and returns a DataFrame.

The history and forecast views are planned lazily from the landings, so each
report is one Catalyst plan from the raw responses to its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.plans import drivers as drv
from turnstile.plans import forecast_report as fr
from turnstile.plans import scenarios as sc
from turnstile.plans.views import forecasts_in_view, history, view_filter
from turnstile.sources import landing


def team_list(spark: SparkSession, folder: str) -> DataFrame:
    return drv.team_list(history(spark, folder))


def filter_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return drv.filter_bounds(history(spark, folder))


def driver_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return drv.driver_kpis(history(spark, folder))


def team_avg_attendance(spark: SparkSession, folder: str) -> DataFrame:
    return drv.team_avg_attendance(history(spark, folder))


def top_teams(spark: SparkSession, folder: str) -> DataFrame:
    return drv.top_teams(history(spark, folder))


def top_teams_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    return drv.top_teams_semi_join(history(spark, folder))


def day_team_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return drv.day_team_heatmap(drv.top_teams_semi_join(history(spark, folder)))


def team_variability(spark: SparkSession, folder: str) -> DataFrame:
    return drv.team_variability(drv.top_teams_semi_join(history(spark, folder)))


def weekend_lift(spark: SparkSession, folder: str) -> DataFrame:
    return drv.weekend_lift(history(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return drv.correlation_matrix(history(spark, folder))


def ols_trendlines(spark: SparkSession, folder: str) -> DataFrame:
    return drv.ols_trendlines(history(spark, folder))


def strongest_driver(spark: SparkSession, folder: str) -> DataFrame:
    return drv.strongest_driver(drv.correlation_matrix(history(spark, folder)))


def team_summary(spark: SparkSession, folder: str) -> DataFrame:
    return drv.team_summary(history(spark, folder))


def approx_team_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return drv.approx_team_quartiles(history(spark, folder))


def team_day_of_week_stats(spark: SparkSession, folder: str) -> DataFrame:
    return drv.team_day_of_week_stats(history(spark, folder))


def team_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return drv.team_correlations(history(spark, folder))


def temperature_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return drv.temperature_buckets(history(spark, folder))


def win_pct_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return drv.win_pct_buckets(history(spark, folder))


def top_opponents(spark: SparkSession, folder: str) -> DataFrame:
    return drv.top_opponents(history(spark, folder))


def risk_flags(spark: SparkSession, folder: str) -> DataFrame:
    return fr.risk_flags(forecasts_in_view(spark, folder)).select(
        "game_id", "model_name", "interval_width", "weather_risk_flag"
    )


def demand_flags(spark: SparkSession, folder: str) -> DataFrame:
    return fr.demand_flags(forecasts_in_view(spark, folder, stage=True)).select(
        "game_id", "model_name", "pred_attendance", "q15", "q85", "demand_flag"
    )


def approx_demand_flags(spark: SparkSession, folder: str) -> DataFrame:
    return fr.demand_flags(forecasts_in_view(spark, folder, stage=True), approximate=True).select(
        "game_id", "model_name", "pred_attendance", "q15", "q85", "demand_flag"
    )


def forecast_flags(spark: SparkSession, folder: str) -> DataFrame:
    return fr.forecast_flags(forecasts_in_view(spark, folder, stage=True)).select(*fr.FLAG_COLUMNS)


def forecast_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return fr.forecast_kpis(forecasts_in_view(spark, folder))


def daily_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return fr.daily_forecast(forecasts_in_view(spark, folder))


def flag_counts(spark: SparkSession, folder: str) -> DataFrame:
    return fr.flag_counts(fr.forecast_flags(forecasts_in_view(spark, folder, stage=True)))


def priority_games(spark: SparkSession, folder: str) -> DataFrame:
    return fr.priority_games(fr.forecast_flags(forecasts_in_view(spark, folder, stage=True)))


def priority_cards(spark: SparkSession, folder: str) -> DataFrame:
    return fr.priority_cards(fr.forecast_flags(forecasts_in_view(spark, folder, stage=True)))


def published_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return fr.published_forecast_accuracy(forecasts_in_view(spark, folder))


def team_baselines(spark: SparkSession, folder: str) -> DataFrame:
    return sc.team_baselines(history(spark, folder))


def _effects(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The scenarios' effects and the history, whose games are written first: no task joins them and the view at the same time."""
    hist = history(spark, folder, stage=True)
    scenarios = landing.read_table(spark, folder, landing.WHAT_IF_SCENARIOS)
    return sc.scenario_effects(scenarios, sc.team_baselines(hist)), hist


def scenario_scores(spark: SparkSession, folder: str) -> DataFrame:
    eff, _ = _effects(spark, folder)
    return eff.select("scenario_id", "matched_team", "multiplier", "pred_attendance", "lo95", "hi95")


def scenario_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    eff, _ = _effects(spark, folder)
    return sc.scenario_breakdown(eff)


def scenario_vs_history(spark: SparkSession, folder: str) -> DataFrame:
    eff, hist = _effects(spark, folder)
    return sc.scenario_vs_history(eff, hist)


def executive_forecast_page(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """The forecast page as one long table: section and a JSON payload per row.

    ``filters`` are the keyword arguments of ``view_filter``; demand thresholds
    follow from the forecasts that pass them.
    """
    flagged = fr.forecast_flags(view_filter(forecasts_in_view(spark, folder, stage=True), **filters))
    sections = {
        "forecasts": flagged.select(*fr.FLAG_COLUMNS),
        "kpis": fr.forecast_kpis(flagged),
        "daily": fr.daily_forecast(flagged),
        "flag_counts": fr.flag_counts(flagged),
        "priority_games": fr.priority_games(flagged),
        "priority_cards": fr.priority_cards(flagged),
    }
    return _page(sections)


def attendance_drivers_page(spark: SparkSession, folder: str, **filters) -> DataFrame:
    """The drivers page as one long table: section and a JSON payload per row.

    ``filters`` are the keyword arguments of ``view_filter``.
    """
    hist = view_filter(history(spark, folder, stage=True), **filters)
    top_hist = drv.top_teams_semi_join(hist)
    corr = drv.correlation_matrix(hist)
    sections = {
        "kpis": drv.driver_kpis(hist),
        "top_teams": drv.top_teams(hist),
        "trendlines": drv.ols_trendlines(hist),
        "heatmap": drv.day_team_heatmap(top_hist),
        "variability": drv.team_variability(top_hist),
        "correlations": corr,
        "strongest_driver": drv.strongest_driver(corr),
        "weekend_lift": drv.weekend_lift(hist).filter(F.col("home_team").isNull()),
    }
    return _page(sections)


def _page(sections: dict[str, DataFrame]) -> DataFrame:
    parts = [
        df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("payload"))
        for name, df in sections.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
