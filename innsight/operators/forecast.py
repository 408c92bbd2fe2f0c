"""Expected check-ins per hotel for the coming months.

A single hotel has few check-ins a month, too few to show a season of its own.
So a hotel's forecast is its share of all check-ins, recent months counting
more, times what all hotels together can expect in that calendar month. The
busier the hotel, the more its own count of the same month a year earlier moves
the forecast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.functions.dates import parse_day

HALF_LIFE = 12
"""Months after which a month counts half as much."""
PRIOR_CHECKINS = 30
"""Expected check-ins at which the same month a year earlier weighs as much as the hotel's share."""


def checkin_forecast(bookings: DataFrame, start: str, months: int = 3) -> DataFrame:
    """``hotel_id, month, expected, actual`` for ``months`` months from ``start``, a month's first day.

    There is a row for every hotel with a check-in before ``start``. Only those
    check-ins shape ``expected``; ``actual`` counts what came. Bookings without
    hotel or readable check-in are left out, and repeated records count each time.
    """
    first, day = F.lit(start).cast("date"), parse_day("srch_ci")
    month, n, past = F.col("month"), F.col("n"), F.col("month") < first
    counts = (bookings.where(F.col("hotel_id").isNotNull() & day.isNotNull())
              .groupBy("hotel_id", F.trunc(day, "month").alias("month")).agg(F.count(F.lit(1)).alias("n")))
    weight = F.pow(F.lit(0.5), F.months_between(first, month) / HALF_LIFE)
    ahead = [F.add_months(first, k) for k in range(months)]

    def in_month(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(month == which, n)), F.lit(0))

    hotels = counts.groupBy("hotel_id").agg(
        F.max(past).alias("known"), F.sum(F.when(past, weight * n)).alias("recent"),
        F.array(*[F.struct(m.alias("ahead"), in_month(m).alias("actual"),
                           F.when(F.add_months(m, -12) < first, in_month(F.add_months(m, -12))).alias("year_before"))
                  for m in ahead]).alias("months"))
    # One row per month ahead.
    same = F.month("month") == F.month("ahead")
    everyone = (counts.where(past).groupBy("month").agg(F.sum("n").alias("n"))
                .select("month", "n", weight.alias("weight"), F.explode(F.array(*ahead)).alias("ahead"))
                .groupBy("ahead").agg(
                    F.sum(F.col("weight") * n).alias("all_recent"),
                    F.coalesce(F.try_divide(F.sum(F.when(same, F.col("weight") * n)), F.sum(F.when(same, F.col("weight")))),
                               F.try_divide(F.sum(F.col("weight") * n), F.sum("weight"))).alias("all_expected")))
    by_share = F.coalesce(F.try_divide("recent", "all_recent") * F.col("all_expected"), F.lit(0.0))
    own = F.coalesce("year_before", by_share)
    return (hotels.where("known").select("hotel_id", "recent", F.inline("months")).join(everyone, "ahead")
            .select("hotel_id", F.col("ahead").alias("month"),
                    (by_share * (PRIOR_CHECKINS + own) / (PRIOR_CHECKINS + by_share)).alias("expected"),
                    F.col("actual").cast("long").alias("actual")))
