"""Strict day parsing for the ``yyyy-MM-dd`` strings inside bookings and weather.

A string is a day only when it reads as ``yyyy-MM-dd`` and names a real
calendar day; anything else (``2017-02-30``, ``n/a``, ``01/08/2017``, empty)
is malformed and parses to null instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

OK, MISSING, MALFORMED = "ok", "missing", "malformed"


def parse_day(col: Column | str) -> Column:
    """The date a ``yyyy-MM-dd`` string names; null when missing or malformed.

    A cast reads a day several times faster than a format does, but takes other
    spellings too, so the spelling is checked first.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DAY), c.try_cast("date"))


def day_state(col: Column | str) -> Column:
    """``ok``, ``missing`` (null) or ``malformed`` for a day string."""
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull(), F.lit(MISSING))
        .when(parse_day(c).isNull(), F.lit(MALFORMED))
        .otherwise(F.lit(OK))
    )


def days_between(end: Column | str, start: Column | str) -> Column:
    """Whole days from ``start`` to ``end``; null when either is missing or malformed."""
    return F.datediff(parse_day(end), parse_day(start))


def parse_utc_time(col: Column | str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` string read as an instant in UTC, whatever the session
    time zone; null when it does not read."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(TIME), F.concat(c, F.lit("Z")).try_cast("timestamp"))
