"""Sums that do not depend on the order or grouping of their rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_sum(value: str | Column) -> Column:
    """Sum of a double column, added up as decimals; null when all values are null.

    Adding doubles rounds at every step, so 1.1 + 2.2 - 3.3 is not 0 and the
    result changes with the order of rows. Values with up to 12 digits on
    either side of the point are added exactly; the few others as doubles.
    """
    v = F.col(value) if isinstance(value, str) else value
    decimal = v.try_cast("decimal(24,12)").cast("decimal(28,12)")
    fits = F.coalesce(decimal.cast("double") == v, F.lit(False))
    exact = F.coalesce(F.sum(F.when(fits, decimal)).cast("double"), F.lit(0.0))
    rest = F.coalesce(F.sum(F.when(~fits, v)), F.lit(0.0))
    return F.when(F.count(v) > 0, exact + rest)
