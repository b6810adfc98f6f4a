"""Lenient number parsing and rounding rules.

Payload leaves are read as text so one bad value never loses a record; these
expressions turn that text into typed values, or null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"^[+-]?[0-9]+$"


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def whole_number(text: Column, type_name: str = "bigint") -> Column:
    """Text that is an optionally signed whole number (outer blanks allowed), else null."""
    t = strip_outer_space(text)
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast(type_name))


def attendance_number(text: Column) -> Column:
    """Attendance text: commas removed and outer blanks trimmed, then a whole number."""
    t = strip_outer_space(F.regexp_replace(text, ",", ""))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("int"))


def runs_number(text: Column) -> Column:
    """Runs given as a whole JSON number or digit text, else null."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("int"))


def finite_double(text: Column) -> Column:
    """Numeric text as DOUBLE; other text, NaN and infinities give null."""
    d = strip_outer_space(text).try_cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) < F.lit(float("inf"))), d)


def half_even_int(x: Column) -> Column:
    """Round half to even to a whole number, as INT."""
    return F.bround(x, 0).try_cast("int")


def celsius_to_whole_fahrenheit(c: Column) -> Column:
    """Degrees C to whole degrees F in double precision, rounding half to even."""
    return half_even_int(c * F.lit(9.0) / F.lit(5.0) + F.lit(32.0))


def half_up(x: Column, places: int) -> Column:
    """Round half away from zero, exact in decimal: 0.3125 -> 0.313."""
    return F.round(x.cast("decimal(38,18)"), places).cast("double")
