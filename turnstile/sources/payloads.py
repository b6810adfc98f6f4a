"""Explicit schemas of the landed API responses.

Every leaf is read as STRING: Spark's JSON reader gives a number's text for a
string field, so a value landed as 41234, "41,234" or "n/a" survives parsing
and is typed later by a lenient expression. The ``_corrupt_record`` field
receives the raw text of a body that does not parse (for example truncated).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
CORRUPT = "_corrupt_record"


def _struct(**fields: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(k, v) for k, v in fields.items()])


def _with_corrupt(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(CORRUPT, S)])


_team = _struct(team=_struct(name=S))

SCHEDULE = _with_corrupt(
    _struct(
        dates=T.ArrayType(
            _struct(
                games=T.ArrayType(
                    _struct(
                        gamePk=S,
                        gameDate=S,
                        status=_struct(detailedState=S),
                        teams=_struct(home=_team, away=_team),
                        venue=_struct(id=S, name=S),
                    )
                ),
            )
        ),
    )
)

_side = _struct(runs=S, hits=S, errors=S)
GAME_FEED = _with_corrupt(
    _struct(
        gamePk=S,
        gameData=_struct(
            status=_struct(detailedState=S),
            gameInfo=_struct(attendance=S, firstPitch=S, gameDurationMinutes=S),
            weather=_struct(condition=S, temp=S, wind=S),
        ),
        liveData=_struct(linescore=_struct(teams=_struct(home=_side, away=_side))),
    )
)

_coords = _struct(latitude=S, longitude=S)
VENUES = _with_corrupt(
    _struct(
        venues=T.ArrayType(
            _struct(
                id=S,
                name=S,
                location=_struct(
                    city=S,
                    state=S,
                    stateAbbrev=S,
                    latitude=S,
                    longitude=S,
                    defaultCoordinates=_coords,
                ),
                fieldInfo=_struct(capacity=S, roofType=S),
            )
        )
    )
)

_series = T.ArrayType(S)
WEATHER = _with_corrupt(
    _struct(
        latitude=S,
        longitude=S,
        error=S,
        reason=S,
        hourly=_struct(time=_series, temperature_2m=_series, precipitation=_series, windspeed_10m=_series),
    )
)
_numbers = T.ArrayType(T.DoubleType())
#: What the nearest-hour pick needs of a weather response, with the readings as numbers.
READINGS = _with_corrupt(
    _struct(error=S, hourly=_struct(time=_series, temperature_2m=_numbers, precipitation=_numbers, windspeed_10m=_numbers))
)


def is_json(body: Column) -> Column:
    """Whether a body is one JSON value; the brackets show text after it, and a second or no value."""
    return F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))).eqNullSafe(1)


def values_of(body: str, schema: T.StructType) -> Column:
    """The values that a body has for the schema's fields; null for a null body."""
    return F.from_json(body, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def parsed(rows: DataFrame, schema: T.StructType, *keep: str, instead: Column | None = None) -> DataFrame:
    """The rows whose ``body`` is JSON: the columns ``keep``, and the body's values in ``j``.

    The parser also reports valid JSON whose fields have other types than the
    schema's. Such a body is usable: its other fields keep their values. Only a
    reported body is looked at again.

    A generator hands ``j`` on. Spark then parses each body once, however many
    columns and filters use its values; it would repeat a plain expression in each.
    ``instead`` takes the place of the values of a reported body.
    """
    values = F.array(values_of("body", schema))
    if instead is not None:
        values = F.transform(values, lambda j: F.when(j[CORRUPT].isNull(), j).otherwise(instead))
    usable = F.filter(values, lambda j: j.isNotNull() & (j[CORRUPT].isNull() | is_json(F.col("body"))))
    return rows.select(*keep, F.explode(usable).alias("j"))
