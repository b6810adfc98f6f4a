"""Row-set comparison of a Spark result with a DuckDB expected result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

LANDING = [
    "schedule_pages", "game_feeds", "venue_pages", "weather_responses",
    "venue_overrides", "published_forecasts", "what_if_scenarios",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same(spark_rows, duck_rows, columns) -> None:
    s, d = rows_of(spark_rows), rows_of(duck_rows)
    assert len(s) == len(d), f"row count {len(s)} != {len(d)}"
    for i, (rs, rd) in enumerate(zip(s, d)):
        ok = len(rs) == len(rd) and all(close(x, y) for x, y in zip(rs, rd))
        assert ok, f"row {i} differs:\n spark {dict(zip(columns, rs))}\n duck  {dict(zip(columns, rd))}"
