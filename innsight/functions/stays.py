"""Stay classes: a booking's length of stay in nights, and the most popular class.

Nights are the days from check-in to check-out. A stay falls in exactly one
class, or in none when its nights are unknown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from innsight.functions.dates import days_between

# Stay classes in priority order, with their inclusive night ranges. Stays of
# 0 nights or fewer, or of more than 30, are erroneous data. Ties for the most
# popular class go to the class listed first.
ERRONEOUS = "erroneous_data"
STAY_CLASSES = ("erroneous_data", "short_stay", "standard_stay", "standard_extended_stay", "long_stay")
STAY_RANGES = {
    "short_stay": (1, 1),
    "standard_stay": (2, 7),
    "standard_extended_stay": (8, 14),
    "long_stay": (15, 30),
}


def nights(ci: Column | str = "srch_ci", co: Column | str = "srch_co") -> Column:
    """Nights of a stay; null when either date is missing or malformed."""
    return days_between(co, ci)


def stay_class(n: Column) -> Column:
    """The class name for a number of nights; null when nights is null."""
    expr = F.when(n.isNull(), F.lit(None).cast("string"))
    for name, (lo, hi) in STAY_RANGES.items():
        expr = expr.when(n.between(lo, hi), F.lit(name))
    return expr.otherwise(F.lit(ERRONEOUS))


def class_counts(cls: Column, suffix: str = "_cnt") -> list[Column]:
    """One aggregate per class: the number of rows in that class."""
    return [F.count_if(cls == F.lit(name)).alias(name + suffix) for name in STAY_CLASSES]


def most_popular_count(count_cols: list[str]) -> Column:
    """The greatest of the class counts."""
    return F.greatest(*[F.col(c) for c in count_cols])


def most_popular_type(count_cols: list[str], top: Column) -> Column:
    """The first class, in priority order, whose count equals ``top``."""
    expr = None
    for name, c in zip(STAY_CLASSES, count_cols):
        cond = F.col(c) == top
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(STAY_CLASSES[-1]))
