"""Nearest-hour reading inside one response's arrays, without exploding them.

Array lambdas run per row inside whole-stage code, so choosing the reading for
a game costs no shuffle once the game's chosen response is beside it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.functions.timeparse import utc_hour_prefix

#: Length of 'YYYY-MM-DDTHH'.
HOUR_TEXT = 13


def chosen_position(times: Column, start: Column) -> Column:
    """0-based position of the reading to use for a start time (TIMESTAMP_NTZ).

    First choice: the first entry whose text begins with the start's UTC hour
    'YYYY-MM-DDTHH'. Otherwise the parseable entry nearest the exact start,
    the earlier position winning ties. Null when no entry parses.
    """
    prefix = utc_hour_prefix(start)
    # The prefix stays outside the lambda, so that it is made once a row and not once an hour.
    hours = F.transform(times, lambda t: F.substring(t, 1, HOUR_TEXT))
    own_hour = (F.nullif(F.array_position(hours, prefix), F.lit(0)) - 1).cast("int")
    indexed = F.transform(times, lambda t, i: F.struct(i.alias("i"), t.alias("t")))
    distances = F.transform(
        F.filter(indexed, lambda s: s["t"].try_cast("timestamp_ntz").isNotNull()),
        lambda s: F.struct(
            F.abs(F.timestamp_diff("MICROSECOND", start, s["t"].try_cast("timestamp_ntz"))).alias("d"),
            s["i"].alias("i"),
        ),
    )
    nearest = F.array_min(distances)["i"]
    return F.coalesce(own_hour, nearest)
