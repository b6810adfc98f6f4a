"""Hourly-weather landings: parallel arrays aligned on ``hourly.time``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.functions.numbers import celsius_to_whole_fahrenheit, finite_double, half_even_int
from turnstile.sources.payloads import CORRUPT, READINGS, WEATHER, parsed, values_of

KEYS = ("response_id", "game_pk", "venue_id", "fetched_at")
SERIES = ("time", "temperature_2m", "precipitation", "windspeed_10m")


def usable_weather(responses: DataFrame) -> DataFrame:
    """Responses with at least one hour, reduced to keys and the four hourly arrays.

    The body text is dropped right after parsing, so later shuffles move only
    the arrays.
    """
    return _with_hours(parsed(responses, WEATHER, *KEYS))


def measured_weather(responses: DataFrame) -> DataFrame:
    """The rows of :func:`usable_weather` with numbers for readings; text that is no finite number gives null.

    Numbers are much quicker to read as such than as text. Only a body with
    something else among them is read as text first.
    """
    text = F.get(F.transform(F.array(values_of("body", WEATHER)), _in_numbers), 0)
    return _with_hours(parsed(responses, READINGS, *KEYS, instead=text))


def _in_numbers(j: Column) -> Column:
    """The values of a body read as text, in the form of ``READINGS``."""
    readings = [F.transform(j["hourly"][s], finite_double).alias(s) for s in SERIES[1:]]
    hourly = F.when(j["hourly"].isNotNull(), F.struct(j["hourly"]["time"].alias("time"), *readings))
    return F.struct(j["error"].alias("error"), hourly.alias("hourly"), j[CORRUPT].alias(CORRUPT))


def _with_hours(rows: DataFrame) -> DataFrame:
    failed = F.lower(F.coalesce("j.error", F.lit(""))) == "true"
    return rows.filter(~failed & (F.size("j.hourly.time") > 0)).select(*KEYS, *[F.col(f"j.hourly.{s}").alias(s) for s in SERIES])


def unnest_hourly(responses: DataFrame) -> DataFrame:
    """One row per response and hour position; exact repeated responses count once."""
    return hourly_readings(usable_weather(responses).dropDuplicates(["response_id"]))


def hourly_readings(usable: DataFrame) -> DataFrame:
    """One row per hour position of each given response."""
    exploded = usable.select(
        "response_id",
        "game_pk",
        "venue_id",
        "fetched_at",
        "temperature_2m",
        "precipitation",
        "windspeed_10m",
        F.posexplode("time").alias("pos", "t"),
    )
    return exploded.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        "game_pk",
        "venue_id",
        "fetched_at",
        F.col("t").try_cast("timestamp_ntz").alias("reading_time"),
        finite_double(F.get("temperature_2m", F.col("pos"))).alias("temperature_c"),
        finite_double(F.get("precipitation", F.col("pos"))).alias("precipitation_mm"),
        finite_double(F.get("windspeed_10m", F.col("pos"))).alias("wind_kmh"),
    )


def to_units(hourly: DataFrame) -> DataFrame:
    """Whole degrees F, mm and km/h, each rounded half to even."""
    return hourly.select(
        "response_id",
        "pos",
        celsius_to_whole_fahrenheit(F.col("temperature_c")).alias("temperature_f"),
        half_even_int(F.col("precipitation_mm")).alias("precipitation"),
        half_even_int(F.col("wind_kmh")).alias("wind_speed"),
    )
