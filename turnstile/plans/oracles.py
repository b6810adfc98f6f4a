"""Expected-result SQL (DuckDB dialect) for queries whose result SQL can state exactly.

The landing tables are registered as views under their own names. The SQL is
written independently of the Spark plans (DuckDB's own JSON reader, timestamp
parser and window functions), so agreement between the two is evidence that
both follow the stated rules. Shared stages are common table expressions.
"""

# Stage definitions, each a CTE body; later stages refer to earlier ones by name.
_STAGES = {
    "sched_pages": r"""
        SELECT page_id, fetched_at, json_transform(body, '{"dates":[{"games":[{"gamePk":"VARCHAR",
          "gameDate":"VARCHAR","status":{"detailedState":"VARCHAR"},
          "teams":{"home":{"team":{"name":"VARCHAR"}},"away":{"team":{"name":"VARCHAR"}}},
          "venue":{"id":"VARCHAR","name":"VARCHAR"}}]}]}') AS j
        FROM schedule_pages WHERE body IS NOT NULL AND json_valid(body)""",
    "sched_dates": r"""
        SELECT page_id, fetched_at, date_pos, j.dates[date_pos + 1].games AS games
        FROM (SELECT page_id, fetched_at, j, unnest(range(len(j.dates))) AS date_pos FROM sched_pages)""",
    "sched_games": r"""
        SELECT page_id, fetched_at, date_pos, game_pos, games[game_pos + 1] AS g
        FROM (SELECT *, unnest(range(len(games))) AS game_pos FROM sched_dates)""",
    "flat": r"""
        SELECT page_id, fetched_at, CAST(date_pos AS INTEGER) AS date_pos, CAST(game_pos AS INTEGER) AS game_pos,
          CASE WHEN regexp_full_match(regexp_replace(g.gamePk, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
               THEN TRY_CAST(regexp_replace(g.gamePk, '^\s+|\s+$', '', 'g') AS BIGINT) END AS game_pk,
          g.gameDate AS game_date_text,
          CASE WHEN regexp_full_match(g.gameDate,
                 '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})')
               THEN CAST(TRY_CAST(g.gameDate AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS start_utc,
          g.teams.home.team.name AS home_team, g.teams.away.team.name AS away_team,
          CASE WHEN regexp_full_match(regexp_replace(g.venue.id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
               THEN TRY_CAST(regexp_replace(g.venue.id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS venue_id,
          g.venue.name AS venue_name, g.status.detailedState AS status
        FROM sched_games""",
    "entries": r"""
        SELECT game_pk AS game_id, start_utc AS start_time, CAST(start_utc AS DATE) AS game_date,
          coalesce(home_team, 'Unknown Home') AS home_team, coalesce(away_team, 'Unknown Away') AS away_team,
          venue_id, coalesce(venue_name, 'Unknown Venue') AS venue_name, status, page_id,
          fetched_at, date_pos, game_pos
        FROM flat WHERE game_pk IS NOT NULL AND game_pk <> 0 AND start_utc IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY game_pk
          ORDER BY fetched_at DESC, page_id DESC, date_pos DESC, game_pos DESC) = 1""",
    "feeds_x": r"""
        SELECT feed_id, game_pk, fetched_at, j.gameData.status.detailedState AS status,
          CASE WHEN regexp_full_match(regexp_replace(replace(j.gameData.gameInfo.attendance, ',', ''), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
               THEN TRY_CAST(regexp_replace(replace(j.gameData.gameInfo.attendance, ',', ''), '^\s+|\s+$', '', 'g') AS INTEGER) END AS attendance,
          CASE WHEN regexp_full_match(j.liveData.linescore.teams.home.runs, '-?[0-9]+')
               THEN TRY_CAST(j.liveData.linescore.teams.home.runs AS INTEGER) END AS home_score,
          CASE WHEN regexp_full_match(j.liveData.linescore.teams.away.runs, '-?[0-9]+')
               THEN TRY_CAST(j.liveData.linescore.teams.away.runs AS INTEGER) END AS away_score
        FROM (SELECT *, json_transform(body, '{"gameData":{"status":{"detailedState":"VARCHAR"},
                "gameInfo":{"attendance":"VARCHAR"}},"liveData":{"linescore":{"teams":
                {"home":{"runs":"VARCHAR"},"away":{"runs":"VARCHAR"}}}}}') AS j
              FROM game_feeds WHERE body IS NOT NULL AND json_valid(body))""",
    "feed_latest": r"""
        SELECT * FROM feeds_x
        QUALIFY row_number() OVER (PARTITION BY game_pk ORDER BY fetched_at DESC, feed_id DESC) = 1""",
    "feed_join": r"""
        SELECT e.game_id, e.game_date, f.feed_id, f.status AS feed_status, f.attendance, f.home_score, f.away_score
        FROM entries e LEFT JOIN feed_latest f ON f.game_pk = e.game_id""",
    "wx": r"""
        SELECT response_id, game_pk, fetched_at, j.hourly AS h
        FROM (SELECT *, json_transform(body, '{"error":"VARCHAR","hourly":{"time":["VARCHAR"],
                "temperature_2m":["VARCHAR"],"precipitation":["VARCHAR"],"windspeed_10m":["VARCHAR"]}}') AS j
              FROM (SELECT DISTINCT * FROM weather_responses) WHERE body IS NOT NULL AND json_valid(body))
        WHERE coalesce(lower(j.error), '') <> 'true' AND len(j.hourly.time) > 0""",
    "wx_latest": r"""
        SELECT w.*, e.start_time FROM wx w JOIN entries e ON e.game_id = w.game_pk
        QUALIFY row_number() OVER (PARTITION BY w.game_pk ORDER BY w.fetched_at DESC, w.response_id DESC) = 1""",
    "wx_pos": r"""
        SELECT game_pk, response_id, h, pos, h.time[pos + 1] AS t, start_time
        FROM (SELECT *, unnest(range(len(h.time))) AS pos FROM wx_latest)""",
    "wx_choice": r"""
        SELECT game_pk, response_id, any_value(h) AS h,
          coalesce(min(pos) FILTER (WHERE starts_with(t, strftime(start_time, '%Y-%m-%dT%H'))),
                   arg_min(pos, CAST(abs(epoch_us(TRY_CAST(t AS TIMESTAMP)) - epoch_us(start_time)) AS HUGEINT) * 1000000 + pos)
                     FILTER (WHERE TRY_CAST(t AS TIMESTAMP) IS NOT NULL)) AS pos
        FROM wx_pos GROUP BY game_pk, response_id""",
    "weather": r"""
        SELECT e.game_id, c.response_id, TRY_CAST(c.h.time[c.pos + 1] AS TIMESTAMP) AS reading_time,
          CAST(round_even(TRY_CAST(c.h.temperature_2m[c.pos + 1] AS DOUBLE) * 9.0 / 5.0 + 32.0, 0) AS INTEGER) AS temperature_f,
          CAST(round_even(TRY_CAST(c.h.precipitation[c.pos + 1] AS DOUBLE), 0) AS INTEGER) AS precipitation,
          CAST(round_even(TRY_CAST(c.h.windspeed_10m[c.pos + 1] AS DOUBLE), 0) AS INTEGER) AS wind_speed
        FROM entries e LEFT JOIN wx_choice c ON c.game_pk = e.game_id""",
    "venue_entries": r"""
        SELECT page_id, fetched_at, pos,
          TRY_CAST(v.id AS BIGINT) AS venue_id, v.location.city AS city,
          CASE WHEN coalesce(v.location.state, '') <> '' THEN v.location.state ELSE v.location.stateAbbrev END AS state,
          TRY_CAST(coalesce(v.location.latitude, v.location.defaultCoordinates.latitude) AS DOUBLE) AS latitude,
          TRY_CAST(coalesce(v.location.longitude, v.location.defaultCoordinates.longitude) AS DOUBLE) AS longitude,
          v.name AS venue_name
        FROM (SELECT page_id, fetched_at, pos, j.venues[pos + 1] AS v
              FROM (SELECT *, unnest(range(len(j.venues))) AS pos
                    FROM (SELECT page_id, fetched_at, json_transform(body, '{"venues":[{"id":"VARCHAR","name":"VARCHAR",
                            "location":{"city":"VARCHAR","state":"VARCHAR","stateAbbrev":"VARCHAR","latitude":"VARCHAR",
                            "longitude":"VARCHAR","defaultCoordinates":{"latitude":"VARCHAR","longitude":"VARCHAR"}}}]}') AS j
                          FROM venue_pages WHERE body IS NOT NULL AND json_valid(body))))
        WHERE TRY_CAST(v.id AS BIGINT) IS NOT NULL""",
    "venues_x": r"""
        SELECT venue_id,
          last(venue_name ORDER BY fetched_at, page_id, pos) FILTER (WHERE venue_name IS NOT NULL) AS venue_name,
          last(city ORDER BY fetched_at, page_id, pos) FILTER (WHERE city IS NOT NULL) AS city,
          last(state ORDER BY fetched_at, page_id, pos) FILTER (WHERE state IS NOT NULL) AS state,
          last(latitude ORDER BY fetched_at, page_id, pos) FILTER (WHERE latitude IS NOT NULL) AS latitude,
          last(longitude ORDER BY fetched_at, page_id, pos) FILTER (WHERE longitude IS NOT NULL) AS longitude
        FROM venue_entries GROUP BY venue_id""",
    "venue_names": r"""
        SELECT venue_name, venue_id FROM entries
        QUALIFY row_number() OVER (PARTITION BY venue_name
          ORDER BY fetched_at DESC, page_id DESC, date_pos DESC, game_pos DESC) = 1""",
    "venues": r"""
        SELECT n.venue_name, n.venue_id, x.city, x.state,
          CASE WHEN o.venue_name IS NOT NULL AND (x.latitude IS NULL OR x.longitude IS NULL) THEN o.latitude ELSE x.latitude END AS latitude,
          CASE WHEN o.venue_name IS NOT NULL AND (x.latitude IS NULL OR x.longitude IS NULL) THEN o.longitude ELSE x.longitude END AS longitude
        FROM venue_names n LEFT JOIN venues_x x ON x.venue_id = n.venue_id
        LEFT JOIN venue_overrides o ON o.venue_name = n.venue_name""",
    "loaded": r"""
        SELECT e.game_id, e.game_date, e.start_time, e.home_team, e.away_team, e.venue_name,
          f.attendance, f.home_score, f.away_score, w.temperature_f, w.precipitation, w.wind_speed
        FROM entries e JOIN feed_join f ON f.game_id = e.game_id JOIN weather w ON w.game_id = e.game_id
        WHERE f.attendance > 0""",
    "base": r"""
        SELECT game_id, game_date, CAST(year(game_date) AS INTEGER) AS season, home_team, away_team, venue_name,
          attendance, dayname(game_date) AS day_of_week, isodow(game_date) >= 6 AS weekend_flag,
          CAST(month(game_date) AS INTEGER) AS month, start_time AS start_time_utc, temperature_f,
          precipitation AS precipitation_mm, wind_speed AS wind_kmh, home_score, away_score
        FROM loaded""",
    "eligible": r"""
        SELECT game_id, game_date, home_team, away_team, home_score, away_score FROM base
        WHERE attendance > 0 AND home_score IS NOT NULL AND away_score IS NOT NULL
          AND game_date BETWEEN DATE '2025-03-20' AND DATE '2025-10-05'""",
    "results": r"""
        SELECT game_id, 'home' AS side, game_date, home_team AS team, home_score AS team_score,
          away_score AS opponent_score, CAST(home_score > away_score AS INTEGER) AS win FROM eligible
        UNION ALL
        SELECT game_id, 'away', game_date, away_team, away_score, home_score,
          CAST(away_score > home_score AS INTEGER) FROM eligible""",
    "rolling": r"""
        SELECT game_id, side, team,
          avg(win) OVER (PARTITION BY team ORDER BY game_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS win_pct_5,
          avg(win) OVER (PARTITION BY team ORDER BY game_date, game_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS win_pct_10,
          avg(win) OVER (PARTITION BY team ORDER BY game_date, game_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS win_pct_20
        FROM results""",
    "form_pivot": r"""
        SELECT game_id,
          CAST(round(CAST(max(win_pct_5) FILTER (WHERE side = 'home') AS DECIMAL(38, 18)), 3) AS DOUBLE) AS home_win_pct_5,
          CAST(round(CAST(max(win_pct_10) FILTER (WHERE side = 'home') AS DECIMAL(38, 18)), 3) AS DOUBLE) AS home_win_pct_10,
          CAST(round(CAST(max(win_pct_20) FILTER (WHERE side = 'home') AS DECIMAL(38, 18)), 3) AS DOUBLE) AS home_win_pct_20,
          CAST(round(CAST(max(win_pct_5) FILTER (WHERE side = 'away') AS DECIMAL(38, 18)), 3) AS DOUBLE) AS away_win_pct_5,
          CAST(round(CAST(max(win_pct_10) FILTER (WHERE side = 'away') AS DECIMAL(38, 18)), 3) AS DOUBLE) AS away_win_pct_10,
          CAST(round(CAST(max(win_pct_20) FILTER (WHERE side = 'away') AS DECIMAL(38, 18)), 3) AS DOUBLE) AS away_win_pct_20
        FROM rolling GROUP BY game_id""",
    "features": r"""
        SELECT b.game_id, b.game_date, b.season, b.home_team, b.away_team, b.venue_name, b.attendance,
          b.day_of_week, b.weekend_flag, b.month, b.start_time_utc, b.temperature_f, b.precipitation_mm, b.wind_kmh,
          p.home_win_pct_5, p.home_win_pct_10, p.home_win_pct_20, p.away_win_pct_5, p.away_win_pct_10, p.away_win_pct_20
        FROM base b JOIN form_pivot p ON p.game_id = b.game_id""",
    "history": r"""
        SELECT l.game_id, l.game_date, l.attendance, l.home_team, l.away_team, l.venue_name, v.city, v.state,
          FALSE AS indoor_flag, l.temperature_f, l.precipitation AS precipitation_mm, l.wind_speed AS wind_kmh,
          f.day_of_week, f.weekend_flag, f.month, f.home_win_pct_10, f.away_win_pct_10
        FROM loaded l JOIN venues v ON v.venue_name = l.venue_name LEFT JOIN features f ON f.game_id = l.game_id
        WHERE l.attendance IS NOT NULL""",
    "fview": r"""
        SELECT p.game_id, p.model_name, p.run_ts_utc, p.interval_method, p.pred_attendance, p.lo95, p.hi95,
          h.game_date, h.home_team, h.away_team, h.venue_name, h.city, h.state, h.indoor_flag, h.temperature_f,
          h.precipitation_mm, h.wind_kmh, h.day_of_week, h.weekend_flag, h.home_win_pct_10, h.away_win_pct_10,
          h.attendance
        FROM (SELECT DISTINCT * FROM published_forecasts) p JOIN history h ON h.game_id = p.game_id""",
    "flagged": r"""
        SELECT *, hi95 - lo95 AS interval_width,
          (coalesce(precipitation_mm, 0) >= 1 OR (coalesce(temperature_f, 20) <= 10 AND NOT coalesce(weekend_flag, FALSE))) AS weather_risk_flag,
          (SELECT quantile_cont(pred_attendance, 0.15) FROM fview) AS q15,
          (SELECT quantile_cont(pred_attendance, 0.85) FROM fview) AS q85
        FROM fview""",
    "flags": r"""
        SELECT *, CASE WHEN pred_attendance <= q15 THEN 'Low Demand' WHEN pred_attendance >= q85 THEN 'High Demand'
                       ELSE 'Normal' END AS demand_flag,
          CASE WHEN weather_risk_flag THEN 'Weather Risk'
               WHEN pred_attendance > q15 AND pred_attendance >= q85 THEN 'High Crowd' ELSE 'Monitor' END AS forecast_flag
        FROM flagged""",
}

_ORDER = list(_STAGES)


def with_stages(final: str) -> str:
    """Prefix ``final`` with every stage it needs (all earlier stages, in order)."""
    needed = [n for n in _ORDER if n in final]
    # include the dependencies of the stages used, transitively
    changed = True
    while changed:
        changed = False
        for n in list(needed):
            for m in _ORDER:
                if m not in needed and m in _STAGES[n]:
                    needed.append(m)
                    changed = True
    ctes = ",\n".join(f"{n} AS ({_STAGES[n]})" for n in _ORDER if n in needed)
    return f"WITH {ctes}\n{final}"


SCHEDULE_FLATTEN = with_stages("SELECT * FROM flat")
GAME_FEED_EXTRACT = with_stages("SELECT * FROM feeds_x")
CLEAN_GAMES = with_stages(
    "SELECT game_id, start_time, game_date, home_team, away_team, venue_id, venue_name, status, page_id FROM entries"
)
FEED_JOIN = with_stages("SELECT * FROM feed_join")
ATTENDANCE_GATE = with_stages(
    """SELECT game_id, game_date, attendance,
         CASE WHEN feed_id IS NULL THEN 'no_feed' WHEN attendance IS NULL THEN 'missing' ELSE 'not_positive' END AS reason
       FROM feed_join WHERE attendance IS NULL OR attendance <= 0"""
)
VENUE_EXTRACT = with_stages("SELECT venue_id, venue_name, city, state, latitude, longitude FROM venues_x")
VENUE_ENRICH = with_stages("SELECT * FROM venues")
WEATHER_NEAREST_JOIN = with_stages("SELECT * FROM weather")
LOADED_GAMES = with_stages("SELECT * FROM loaded")
BASE_GAMES = with_stages("SELECT * FROM base")
ELIGIBLE_GAMES = with_stages("SELECT * FROM eligible")
TEAM_RESULTS = with_stages("SELECT * FROM results")
ROLLING_WIN_PCT = with_stages("SELECT * FROM rolling")
HOME_AWAY_PIVOT = with_stages("SELECT * FROM form_pivot")
FEATURE_TABLE = with_stages("SELECT * FROM features")
HISTORY_VIEW = with_stages("SELECT * FROM history")
FORECAST_VIEW = with_stages("SELECT * FROM fview")
TEAM_AVG_ATTENDANCE = with_stages(
    "SELECT home_team, avg(attendance) AS avg_attendance, count(*) AS games FROM history "
    "WHERE home_team IS NOT NULL GROUP BY home_team"
)
TOP_TEAMS = with_stages(
    """SELECT CAST(row_number() OVER (ORDER BY avg(attendance) DESC, home_team) AS INTEGER) AS rank,
         home_team, avg(attendance) AS avg_attendance
       FROM history WHERE home_team IS NOT NULL GROUP BY home_team ORDER BY rank LIMIT 12"""
)
DRIVER_KPIS = with_stages(
    "SELECT count(*) AS games, avg(attendance) AS avg_attendance, avg(temperature_f) AS avg_temperature, "
    "avg(home_win_pct_10) AS avg_home_win_pct FROM history"
)
FILTER_BOUNDS = with_stages(
    "SELECT min(game_date) AS min_date, max(game_date) AS max_date, "
    "coalesce(CAST(min(temperature_f) AS DOUBLE), 0.0) AS temp_min, coalesce(CAST(max(temperature_f) AS DOUBLE), 40.0) AS temp_max FROM history"
)
TEAM_SUMMARY = with_stages(
    """SELECT home_team, count(*) AS games, min(game_date) AS first_date, max(game_date) AS last_date,
         avg(attendance) AS mean, stddev_samp(attendance) AS std, min(attendance) AS min,
         quantile_cont(attendance, 0.25) AS p25, quantile_cont(attendance, 0.5) AS p50,
         quantile_cont(attendance, 0.75) AS p75, max(attendance) AS max
       FROM history WHERE home_team IS NOT NULL GROUP BY home_team"""
)
TEAM_DAY_OF_WEEK_STATS = with_stages(
    """SELECT home_team, day_of_week, count(*) AS games, avg(attendance) AS mean_attendance,
         median(attendance) AS median_attendance
       FROM history WHERE home_team IS NOT NULL AND day_of_week IS NOT NULL GROUP BY ALL"""
)
WEEKEND_LIFT = with_stages(
    """SELECT home_team, weekend_avg, weekday_avg, weekend_avg - weekday_avg AS lift FROM (
         SELECT NULL AS home_team, avg(attendance) FILTER (WHERE weekend_flag) AS weekend_avg,
           avg(attendance) FILTER (WHERE NOT weekend_flag) AS weekday_avg FROM history
         UNION ALL
         SELECT home_team, avg(attendance) FILTER (WHERE weekend_flag),
           avg(attendance) FILTER (WHERE NOT weekend_flag) FROM history WHERE home_team IS NOT NULL GROUP BY home_team)"""
)
TEMPERATURE_BUCKETS = with_stages(
    """SELECT home_team, bucket, avg(attendance) AS avg_attendance, count(*) AS games FROM (
         SELECT home_team, attendance, CASE
           WHEN temperature_f > 0 AND temperature_f <= 60 THEN '<60'
           WHEN temperature_f > 60 AND temperature_f <= 70 THEN '60-70'
           WHEN temperature_f > 70 AND temperature_f <= 80 THEN '70-80'
           WHEN temperature_f > 80 AND temperature_f <= 90 THEN '80-90'
           WHEN temperature_f > 90 AND temperature_f <= 120 THEN '90+' END AS bucket
         FROM history WHERE home_team IS NOT NULL) WHERE bucket IS NOT NULL GROUP BY ALL"""
)
TOP_OPPONENTS = with_stages(
    """SELECT home_team, CAST(rank AS INTEGER) AS rank, away_team, avg_attendance, games FROM (
         SELECT home_team, away_team, avg(attendance) AS avg_attendance, count(*) AS games,
           row_number() OVER (PARTITION BY home_team ORDER BY avg(attendance) DESC, away_team) AS rank
         FROM history WHERE home_team IS NOT NULL AND away_team IS NOT NULL GROUP BY home_team, away_team)
       WHERE rank <= 10"""
)
TEAM_BASELINES = with_stages(
    """SELECT h.home_team, count(*) AS games, any_value(m.base) AS base_attendance,
         avg(abs(h.attendance - m.base)) AS mad,
         coalesce(avg(h.temperature_f), 68.0) AS avg_temp, coalesce(avg(h.precipitation_mm), 0.0) AS avg_precip,
         coalesce(avg(h.home_win_pct_10), 0.5) AS avg_win
       FROM history h JOIN (SELECT home_team, avg(attendance) AS base FROM history GROUP BY home_team) m
         ON m.home_team = h.home_team
       GROUP BY h.home_team"""
)
RISK_FLAGS = with_stages("SELECT game_id, model_name, interval_width, weather_risk_flag FROM flagged")
DEMAND_FLAGS = with_stages("SELECT game_id, model_name, pred_attendance, q15, q85, demand_flag FROM flags")
FORECAST_FLAGS = with_stages(
    "SELECT game_id, model_name, game_date, home_team, away_team, venue_name, pred_attendance, lo95, hi95, forecast_flag FROM flags"
)
FLAG_COUNTS = with_stages("SELECT forecast_flag AS flag, count(*) AS games FROM flags GROUP BY forecast_flag")
FORECAST_KPIS = with_stages(
    "SELECT count(*) AS games, avg(pred_attendance) AS avg_pred, max(pred_attendance) AS max_pred, "
    "avg(hi95 - lo95) AS avg_width, max(run_ts_utc) AS latest_run FROM fview"
)
DAILY_FORECAST = with_stages(
    "SELECT game_date, avg(pred_attendance) AS avg_pred_attendance, avg(lo95) AS avg_lo95, avg(hi95) AS avg_hi95, "
    "count(*) AS games FROM fview GROUP BY game_date"
)
PUBLISHED_FORECAST_ACCURACY = with_stages(
    """SELECT model_name, count(*) AS n, avg(abs(attendance - pred_attendance)) AS mae,
         sqrt(avg((attendance - pred_attendance) * (attendance - pred_attendance))) AS rmse,
         1 - avg((attendance - pred_attendance) * (attendance - pred_attendance)) / nullif(var_pop(attendance), 0) AS r2,
         avg(hi95 - lo95) AS mean_width,
         avg(CAST(attendance BETWEEN lo95 AND hi95 AS DOUBLE)) AS coverage
       FROM fview WHERE attendance IS NOT NULL GROUP BY model_name"""
)

TEAM_LIST = with_stages(
    """SELECT CAST(row_number() OVER (ORDER BY home_team) AS INTEGER) AS position, home_team
       FROM (SELECT DISTINCT home_team FROM history WHERE home_team IS NOT NULL)"""
)
_CORR_COLUMNS = ["attendance", "temperature_f", "precipitation_mm", "wind_kmh", "home_win_pct_10", "away_win_pct_10"]


def _pair_r(x: str, y: str) -> str:
    """Pearson r on complete pairs; null below two pairs or for a constant side."""
    mx = f"CASE WHEN {y} IS NOT NULL THEN CAST({x} AS DOUBLE) END"
    my = f"CASE WHEN {x} IS NOT NULL THEN CAST({y} AS DOUBLE) END"
    return f"covar_samp({mx}, {my}) / nullif(stddev_samp({mx}) * stddev_samp({my}), 0)"


CORRELATION_MATRIX = with_stages(
    " UNION ALL ".join(
        f"SELECT '{x}' AS x, '{y}' AS y, {_pair_r(x, y)} AS r FROM history" for x in _CORR_COLUMNS for y in _CORR_COLUMNS
    )
)
STRONGEST_DRIVER = with_stages(
    "SELECT x AS driver, r FROM ("
    + " UNION ALL ".join(
        f"SELECT '{x}' AS x, {i} AS k, {_pair_r(x, 'attendance')} AS r FROM history"
        for i, x in enumerate(_CORR_COLUMNS[1:])
    )
    + ") WHERE r IS NOT NULL ORDER BY abs(r) DESC, k LIMIT 1"
)
TEAM_CORRELATIONS = with_stages(
    " UNION ALL ".join(
        f"SELECT home_team, '{x}' AS x, {_pair_r('attendance', x)} AS r FROM history WHERE home_team IS NOT NULL GROUP BY home_team"
        for x in _CORR_COLUMNS[1:]
    )
)
OLS_TRENDLINES = with_stages(
    " UNION ALL ".join(
        f"""SELECT '{x}' AS x, CASE WHEN weekend_flag THEN 'Weekend' ELSE 'Weekday' END AS game_type,
              count({x}) AS n,
              covar_samp(CASE WHEN attendance IS NOT NULL THEN CAST({x} AS DOUBLE) END, CAST(attendance AS DOUBLE))
                / nullif(var_samp(CASE WHEN attendance IS NOT NULL THEN CAST({x} AS DOUBLE) END), 0) AS slope,
              avg(CASE WHEN {x} IS NOT NULL THEN CAST(attendance AS DOUBLE) END)
                - covar_samp(CASE WHEN attendance IS NOT NULL THEN CAST({x} AS DOUBLE) END, CAST(attendance AS DOUBLE))
                  / nullif(var_samp(CASE WHEN attendance IS NOT NULL THEN CAST({x} AS DOUBLE) END), 0)
                  * avg(CASE WHEN attendance IS NOT NULL THEN CAST({x} AS DOUBLE) END) AS intercept,
              power({_pair_r(x, 'attendance')}, 2) AS r2
            FROM history WHERE weekend_flag IS NOT NULL GROUP BY weekend_flag"""
        for x in ["temperature_f", "home_win_pct_10"]
    )
)
TOP_HISTORY = """(SELECT * FROM history WHERE home_team IN (
    SELECT home_team FROM history WHERE home_team IS NOT NULL GROUP BY home_team
    ORDER BY avg(attendance) DESC, home_team LIMIT 12))"""
TOP_TEAMS_SEMI_JOIN = with_stages(f"SELECT game_id, game_date, home_team, day_of_week, attendance FROM {TOP_HISTORY}")
DAY_TEAM_HEATMAP = with_stages(
    f"""SELECT day_of_week, CAST(isodow(min(game_date)) AS INTEGER) AS day_order, home_team, avg(attendance) AS avg_attendance
        FROM {TOP_HISTORY} WHERE day_of_week IS NOT NULL GROUP BY day_of_week, home_team"""
)
TEAM_VARIABILITY = with_stages(
    f"SELECT home_team, avg(attendance) AS avg_attendance, stddev_samp(attendance) AS std_attendance FROM {TOP_HISTORY} GROUP BY home_team"
)
WIN_PCT_BUCKETS = with_stages(
    """SELECT home_team, bucket, avg(attendance) AS avg_attendance, count(*) AS games FROM (
         SELECT home_team, attendance, CASE
           WHEN home_win_pct_10 > 0 AND home_win_pct_10 <= 0.3 THEN 'Low'
           WHEN home_win_pct_10 > 0.3 AND home_win_pct_10 <= 0.5 THEN 'Below Avg'
           WHEN home_win_pct_10 > 0.5 AND home_win_pct_10 <= 0.7 THEN 'Above Avg'
           WHEN home_win_pct_10 > 0.7 AND home_win_pct_10 <= 1.0 THEN 'High' END AS bucket
         FROM history WHERE home_team IS NOT NULL) WHERE bucket IS NOT NULL GROUP BY ALL"""
)
_RANKED = """SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, {cols}
   FROM flags WHERE {cand} OR NOT (SELECT bool_or({cand}) FROM flags) ORDER BY rank LIMIT {k}"""
PRIORITY_GAMES = with_stages(
    _RANKED.format(
        order="forecast_flag, pred_attendance DESC, game_id, model_name",
        cols="game_id, model_name, game_date, home_team, away_team, venue_name, pred_attendance, lo95, hi95, forecast_flag",
        cand="(forecast_flag <> 'Monitor' OR pred_attendance >= q85)",
        k=12,
    )
)
PRIORITY_CARDS = with_stages(
    _RANKED.format(
        order="pred_attendance DESC, game_id, model_name",
        cols="game_id, model_name, game_date, home_team, away_team, pred_attendance, lo95, hi95, forecast_flag",
        cand="(forecast_flag <> 'Monitor')",
        k=5,
    )
)
CALENDAR_COLUMNS = with_stages(
    """SELECT game_date, CAST(year(game_date) AS INTEGER) AS season, CAST(month(game_date) AS INTEGER) AS month,
         dayname(game_date) AS day_of_week, isodow(game_date) >= 6 AS weekend_flag,
         CASE WHEN isodow(game_date) >= 6 THEN 'Weekend' ELSE 'Weekday' END AS game_type
       FROM (SELECT DISTINCT game_date FROM entries)"""
)
UTC_GAME_TIME = with_stages(
    """SELECT game_date_text, start_utc, CAST(start_utc AS DATE) AS game_date, dayname(start_utc) AS day_of_week,
         isodow(start_utc) >= 6 AS weekend_flag
       FROM (SELECT DISTINCT game_date_text, start_utc FROM flat WHERE game_date_text IS NOT NULL)"""
)
WEATHER_HOURLY_UNNEST = with_stages(
    """SELECT response_id, CAST(pos AS INTEGER) AS pos, game_pk, venue_id, fetched_at,
         TRY_CAST(h.time[pos + 1] AS TIMESTAMP) AS reading_time,
         TRY_CAST(h.temperature_2m[pos + 1] AS DOUBLE) AS temperature_c,
         TRY_CAST(h.precipitation[pos + 1] AS DOUBLE) AS precipitation_mm,
         TRY_CAST(h.windspeed_10m[pos + 1] AS DOUBLE) AS wind_kmh
       FROM (SELECT *, unnest(range(len(h.time))) AS pos FROM (
         SELECT response_id, game_pk, venue_id, fetched_at, j.hourly AS h
         FROM (SELECT *, json_transform(body, '{"error":"VARCHAR","hourly":{"time":["VARCHAR"],
                 "temperature_2m":["VARCHAR"],"precipitation":["VARCHAR"],"windspeed_10m":["VARCHAR"]}}') AS j
               FROM (SELECT DISTINCT * FROM weather_responses) WHERE body IS NOT NULL AND json_valid(body))
         WHERE coalesce(lower(j.error), '') <> 'true' AND len(j.hourly.time) > 0))"""
)
WEATHER_UNITS = (
    "SELECT response_id, pos, CAST(round_even(temperature_c * 9.0 / 5.0 + 32.0, 0) AS INTEGER) AS temperature_f, "
    "CAST(round_even(precipitation_mm, 0) AS INTEGER) AS precipitation, CAST(round_even(wind_kmh, 0) AS INTEGER) AS wind_speed "
    f"FROM ({WEATHER_HOURLY_UNNEST})"
)
EXPORT_FEATURE_SPLITS = with_stages(
    """SELECT game_id, game_date, CASE WHEN rn <= floor(n * 0.70) THEN 'train'
                                      WHEN rn <= floor(n * 0.85) THEN 'valid' ELSE 'test' END AS split
       FROM (SELECT game_id, game_date, row_number() OVER (ORDER BY game_date, game_id) AS rn,
               count(*) OVER () AS n FROM features WHERE attendance IS NOT NULL)"""
)
INGEST_AUDIT = with_stages(
    """SELECT
         (SELECT count(*) FROM entries) AS games_found,
         (SELECT count(*) FROM loaded) AS games_loaded,
         (SELECT count(*) FROM feed_join WHERE attendance IS NULL OR attendance <= 0) AS skipped_attendance,
         (SELECT count(*) FROM loaded l JOIN venues v USING (venue_name) WHERE v.latitude IS NULL OR v.longitude IS NULL) AS missing_coordinates,
         (SELECT count(*) FROM loaded l JOIN venues v USING (venue_name)
            WHERE v.latitude IS NOT NULL AND v.longitude IS NOT NULL
              AND l.temperature_f IS NULL AND l.precipitation IS NULL AND l.wind_speed IS NULL) AS missing_weather,
         (SELECT count(*) FROM schedule_pages WHERE body IS NULL OR NOT json_valid(body)) AS bad_schedule_pages,
         (SELECT count(*) FROM game_feeds WHERE body IS NULL OR NOT json_valid(body)) AS bad_feeds,
         (SELECT count(DISTINCT response_id) FROM weather_responses WHERE body IS NULL OR NOT json_valid(body)) AS bad_weather_rows"""
)

ORACLES: dict[str, str] = {
    "schedule_flatten": SCHEDULE_FLATTEN,
    "game_feed_extract": GAME_FEED_EXTRACT,
    "clean_games": CLEAN_GAMES,
    "feed_join": FEED_JOIN,
    "attendance_gate": ATTENDANCE_GATE,
    "venue_extract": VENUE_EXTRACT,
    "venue_enrich": VENUE_ENRICH,
    "weather_nearest_join": WEATHER_NEAREST_JOIN,
    "load_star_schema": LOADED_GAMES,
    "base_games": BASE_GAMES,
    "eligible_games": ELIGIBLE_GAMES,
    "team_results": TEAM_RESULTS,
    "rolling_win_pct": ROLLING_WIN_PCT,
    "home_away_pivot": HOME_AWAY_PIVOT,
    "build_feature_table": FEATURE_TABLE,
    "history_view": HISTORY_VIEW,
    "forecast_view": FORECAST_VIEW,
    "team_avg_attendance": TEAM_AVG_ATTENDANCE,
    "top_teams": TOP_TEAMS,
    "driver_kpis": DRIVER_KPIS,
    "filter_bounds": FILTER_BOUNDS,
    "team_summary": TEAM_SUMMARY,
    "team_day_of_week_stats": TEAM_DAY_OF_WEEK_STATS,
    "weekend_lift": WEEKEND_LIFT,
    "temperature_buckets": TEMPERATURE_BUCKETS,
    "top_opponents": TOP_OPPONENTS,
    "team_baselines": TEAM_BASELINES,
    "risk_flags": RISK_FLAGS,
    "demand_flags": DEMAND_FLAGS,
    "forecast_flags": FORECAST_FLAGS,
    "flag_counts": FLAG_COUNTS,
    "forecast_kpis": FORECAST_KPIS,
    "daily_forecast": DAILY_FORECAST,
    "published_forecast_accuracy": PUBLISHED_FORECAST_ACCURACY,
    "team_list": TEAM_LIST,
    "correlation_matrix": CORRELATION_MATRIX,
    "strongest_driver": STRONGEST_DRIVER,
    "team_correlations": TEAM_CORRELATIONS,
    "ols_trendlines": OLS_TRENDLINES,
    "top_teams_semi_join": TOP_TEAMS_SEMI_JOIN,
    "day_team_heatmap": DAY_TEAM_HEATMAP,
    "team_variability": TEAM_VARIABILITY,
    "win_pct_buckets": WIN_PCT_BUCKETS,
    "priority_games": PRIORITY_GAMES,
    "priority_cards": PRIORITY_CARDS,
    "calendar_columns": CALENDAR_COLUMNS,
    "utc_game_time": UTC_GAME_TIME,
    "weather_hourly_unnest": WEATHER_HOURLY_UNNEST,
    "weather_units": WEATHER_UNITS,
    "export_feature_splits": EXPORT_FEATURE_SPLITS,
    "ingest_audit": INGEST_AUDIT,
}
