"""ISO-8601 instants to UTC wall-clock time, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# date, 'T', time with optional seconds and fraction, then 'Z' or a +hh:mm / -hh:mm / +hhmm offset
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(Z|[+-]\d{2}:?\d{2})$"


def iso_instant_to_utc(text: Column) -> Column:
    """Text with a 'Z' or numeric offset -> TIMESTAMP_NTZ holding the UTC time; else null.

    Text that ends in 'Z' holds the UTC time as it is; only other text is taken apart.
    """
    ok = text.rlike(ISO_INSTANT)
    local = F.concat_ws(
        " ", F.regexp_extract(text, ISO_INSTANT, 1), F.regexp_extract(text, ISO_INSTANT, 2)
    ).try_cast("timestamp_ntz")
    zone = F.regexp_extract(text, ISO_INSTANT, 3)
    digits = F.regexp_replace(zone, ":", "")
    sign = F.when(F.substring(digits, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_sec = F.when(zone == "Z", F.lit(0)).otherwise(
        sign
        * (
            F.substring(digits, 2, 2).cast("int") * 3600
            + F.substring(digits, 4, 2).cast("int") * 60
        )
    )
    utc = F.substring(text, F.lit(1), F.length(text) - 1).try_cast("timestamp_ntz")
    return F.when(ok, F.when(text.endswith("Z"), utc).otherwise(F.timestamp_add("SECOND", -offset_sec, local)))


def utc_hour_prefix(ts_ntz: Column) -> Column:
    """'YYYY-MM-DDTHH' of a UTC wall-clock time."""
    return F.date_format(ts_ntz, "yyyy-MM-dd'T'HH")
