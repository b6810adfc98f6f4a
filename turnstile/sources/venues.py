"""Venue catalog landings: location per venue id, newest non-null value per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.numbers import attendance_number, finite_double, whole_number
from turnstile.sources.payloads import VENUES, parsed

VENUE_ATTRIBUTES = ("venue_name", "city", "state", "latitude", "longitude")
FIELD_ATTRIBUTES = ("capacity", "roof_type")
ENTRY_ORDER = ["fetched_at", "page_id", "pos"]


def venue_entries(pages: DataFrame) -> DataFrame:
    """Catalog entries with an id, typed, with their (fetched_at, page_id, pos) order."""
    entries = parsed(pages, VENUES, "page_id", "fetched_at").select(
        "page_id", "fetched_at", F.posexplode("j.venues").alias("pos", "v")
    )
    loc = F.col("v.location")
    state = F.when(F.coalesce(loc["state"], F.lit("")) != "", loc["state"]).otherwise(
        loc["stateAbbrev"]
    )
    capacity = attendance_number(F.col("v.fieldInfo.capacity"))
    return entries.select(
        "page_id",
        "fetched_at",
        F.col("pos").cast("int").alias("pos"),
        whole_number(F.col("v.id")).alias("venue_id"),
        F.col("v.name").alias("venue_name"),
        loc["city"].alias("city"),
        state.alias("state"),
        finite_double(F.coalesce(loc["latitude"], loc["defaultCoordinates"]["latitude"])).alias("latitude"),
        finite_double(F.coalesce(loc["longitude"], loc["defaultCoordinates"]["longitude"])).alias("longitude"),
        F.when(capacity > 0, capacity).alias("capacity"),
        F.col("v.fieldInfo.roofType").alias("roof_type"),
    ).filter(F.col("venue_id").isNotNull())


def newest_non_null(entries: DataFrame, key: str, columns, order_cols) -> DataFrame:
    """Per key, each column's value at the newest entry where it is non-null."""
    order = F.struct(*order_cols)
    aggs = [F.max_by(c, F.when(F.col(c).isNotNull(), order)).alias(c) for c in columns]
    return entries.groupBy(key).agg(*aggs)


def extract_venues(pages: DataFrame) -> DataFrame:
    """One row per venue id seen in any parseable catalog page."""
    return newest_non_null(venue_entries(pages), "venue_id", VENUE_ATTRIBUTES, ENTRY_ORDER)


def extract_fields(pages: DataFrame) -> DataFrame:
    """Capacity (above 0) and roof type per venue id, each from the newest catalog entry that has it."""
    return newest_non_null(venue_entries(pages), "venue_id", FIELD_ATTRIBUTES, ENTRY_ORDER)
