"""Model inputs and the ridge regression against values computed by hand and in closed form."""

import datetime as dt

import numpy as np
import pytest
from turnstile.plans import ridge

FEATURES = (
    "game_id long, game_date date, split string, attendance int, temperature_f int, precipitation_mm int, wind_kmh int, home_win_pct_10 double, "
    "away_win_pct_10 double, month int, day_of_week string, weekend_flag boolean, home_team string, away_team string, venue_name string"
)


def made_up(n=60, wind=True):
    """Games with invented values; without ``wind`` no game has any."""
    rng, rows = np.random.default_rng(2), []
    for k in range(n):
        day = dt.date(2025, 4, 1) + dt.timedelta(days=k)
        temperature = None if k % 7 == 3 else int(rng.integers(50, 90))
        crowd = 20_000 + 3_000 * (k % 3) + 100 * (temperature or 70) + int(rng.integers(0, 500))
        rows.append((k, day, "train", crowd, temperature, int(rng.integers(0, 3)), int(rng.integers(0, 20)) if wind else None, 0.5, float(rng.random()), day.month,
                     day.strftime("%A"), day.weekday() > 4, f"T{k % 3}", f"T{(k + 1) % 3}", None if k == 5 else f"P{k % 3}"))
    return rows


def test_weights_are_found_in_fewer_products_than_there_are_weights():
    rng = np.random.default_rng(6)
    x = np.eye(300)[rng.integers(0, 300, 4000)] + np.eye(300)[rng.integers(0, 300, 4000)]
    system, right, asked = x.T @ x + np.eye(300), x.T @ rng.normal(size=4000), []
    found = ridge.solve(lambda v: asked.append(1) or system @ v, right, np.diag(system))
    assert np.allclose(found, np.linalg.solve(system, right), atol=1e-10) and len(asked) < 60
