"""Parsing of price-tick text lines ``epoch_millis,symbol,price``.

A line parses when it has exactly three comma-separated fields: integer epoch
milliseconds within the timestamp range, a non-empty symbol and a decimal price. Anything else is
malformed. Parsing is one projection of built-in expressions, so it stays in
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of the first and last instant a timestamp holds, in the years 1 to 9999.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999
INTEGER_TEXT = r"^-?[0-9]+$"
PRICE_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def is_wellformed(line: Column | str = "line") -> Column:
    """True when the line parses as a tick; false (never null) otherwise."""
    c = F.col(line) if isinstance(line, str) else line
    parts = _fields(c)
    ok = (
        (F.size(parts) == 3)
        & F.get(parts, 0).rlike(INTEGER_TEXT)
        & (F.length(F.get(parts, 1)) > 0)
        & F.get(parts, 2).rlike(PRICE_TEXT)
        & F.get(parts, 0).try_cast("long").between(FIRST_MILLIS, LAST_MILLIS)
    )
    return F.coalesce(ok, F.lit(False))


def tick_time(line: Column | str = "line") -> Column:
    """The tick's instant from its epoch milliseconds."""
    c = F.col(line) if isinstance(line, str) else line
    millis = F.get(_fields(c), 0).try_cast("long")
    return F.timestamp_millis(F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), millis))


def tick_symbol(line: Column | str = "line") -> Column:
    """The tick's symbol, as written."""
    c = F.col(line) if isinstance(line, str) else line
    return F.get(_fields(c), 1)


def tick_value(line: Column | str = "line") -> Column:
    """The tick's price."""
    c = F.col(line) if isinstance(line, str) else line
    return F.get(_fields(c), 2).try_cast("double")
