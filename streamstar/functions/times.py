"""Stream start times and their calendar parts.

A start time is accepted only in the exact form YYYY-MM-DDTHH:MM:SS with an
optional trailing 'Z', and only when it names a real date and time. It is read
as wall-clock time: the 'Z' shifts nothing and no session time zone applies,
so values are TIMESTAMP_NTZ. Anything else (a space for 'T', fractions,
offsets, a bare date, 'NaN', empty text) yields NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STREAM_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stream_time(c="stream_time") -> Column:
    """TIMESTAMP_NTZ of a well-formed start time, else NULL."""
    c = _col(c)
    return F.when(c.rlike(STREAM_TIME_SHAPE),
                  F.substring(c, 1, 19).try_cast("timestamp_ntz"))


# The calendar parts stored in the time dimension, in column order.
CALENDAR_PARTS = ["hour", "day", "week", "month", "year", "weekday"]


def calendar_part(name: str, c="time_id") -> Column:
    """One calendar part of a timestamp, as INT, aliased to ``name``.

    ``week`` is the ISO-8601 week, stored beside the calendar year, so
    2016-01-01 is week 53 of 2016 and 2014-12-29 is week 1 of 2014.
    ``weekday`` counts from Sunday 0 to Saturday 6.
    """
    c = _col(c)
    parts = {
        "hour": F.hour(c),
        "day": F.dayofmonth(c),
        "week": F.weekofyear(c),
        "month": F.month(c),
        "year": F.year(c),
        "weekday": F.dayofweek(c) - 1,
    }
    return parts[name].cast("int").alias(name)


def calendar_parts(c="time_id") -> list[Column]:
    """All calendar parts of the time dimension."""
    return [calendar_part(name, c) for name in CALENDAR_PARTS]
