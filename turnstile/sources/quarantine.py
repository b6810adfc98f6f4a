"""Side table of landing rows that cannot be used, with their raw body."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.sources import landing
from turnstile.sources.payloads import is_json


def row_problems(df: DataFrame, id_col: str, weather: bool = False) -> DataFrame:
    """row_id, body and reason for every row (reason null when usable)."""
    body = F.col("body")
    reason = F.when(body.isNull(), F.lit("null_body")).when(~is_json(body), F.lit("invalid_json"))
    if weather:
        reason = reason.when(F.lower(F.get_json_object(body, "$.error")) == "true", F.lit("error_response"))
    return df.select(F.col(id_col).cast("bigint").alias("row_id"), "body", reason.alias("reason"))


def quarantine(lnd: landing.Landing) -> DataFrame:
    """source, row_id, reason and body for every unusable landing row.

    Reasons: 'null_body', 'invalid_json' (for example truncated) and, for
    weather, 'error_response'. Exact repeated weather rows count once. Rows
    that parse are never listed, even when inner fields are junk.
    """
    parts = [
        (landing.SCHEDULE_PAGES, row_problems(lnd.schedule_pages, "page_id")),
        (landing.GAME_FEEDS, row_problems(lnd.game_feeds, "feed_id")),
        (landing.VENUE_PAGES, row_problems(lnd.venue_pages, "page_id")),
        (
            landing.WEATHER_RESPONSES,
            row_problems(lnd.weather_responses, "response_id", weather=True)
            .filter(F.col("reason").isNotNull())
            .dropDuplicates(["row_id"]),
        ),
    ]
    tagged = [
        df.filter(F.col("reason").isNotNull()).select(F.lit(name).alias("source"), "row_id", "reason", "body")
        for name, df in parts
    ]
    return reduce(DataFrame.unionByName, tagged)
