"""Calendar columns that depend only on a DATE, never on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English day names, Monday first, with their report order.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def day_name(d: Column) -> Column:
    """Full English day name; Spark formats dates with the US locale. Null stays null."""
    return F.date_format(d, "EEEE")


def weekend_flag(d: Column) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(d) >= 5


def day_order(name: Column) -> Column:
    """1 for Monday through 7 for Sunday; null for anything else."""
    return F.array_position(F.array(*[F.lit(n) for n in DAY_NAMES]), name).cast("int")


def game_type(weekend: Column) -> Column:
    """'Weekend' / 'Weekday' label of a weekend flag (null stays null)."""
    return F.when(weekend, F.lit("Weekend")).when(~weekend, F.lit("Weekday"))


def utc_date_of_instant(ts: Column) -> Column:
    """UTC calendar date of a TIMESTAMP instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
