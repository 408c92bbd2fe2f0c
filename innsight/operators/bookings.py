"""Booking preparation and data-quality reports.

Clean bookings are the bookings of hotels that have stats, carrying those
stats and the year and month of their check-in; the rejects are the rest.
Repeated records are kept everywhere: a booking delivered twice counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.functions.dates import OK, day_state, parse_day
from innsight.schemas import BOOKING, NARROW_BOOKING


# Number of keys that one hotel's bookings are dealt over when they meet its stats.
SALTS = 16


def clean_bookings(bookings: DataFrame, stats: DataFrame) -> DataFrame:
    """All 20 booking columns plus ``clean_hotel_id, idle_days, checkin_count,
    date_year, date_month`` for every booking whose hotel has stats.

    Year and month are null when the check-in is missing or malformed. Each
    hotel's stats are there once per salt, and its bookings are dealt over the
    salts, so no task has to take all bookings of a busy hotel. Adaptive
    skew-join handling alone leaves a hotel whole up to a fixed size.
    """
    s = stats.select(F.col("hotel_id").alias("clean_hotel_id"), "idle_days", "checkin_count",
                     F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    dealt = F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")
    ci = parse_day("srch_ci")
    return (bookings.select(*[f.name for f in BOOKING.fields])
            .join(s, (F.col("hotel_id") == F.col("clean_hotel_id")) & (dealt == F.col("salt")), "inner")
            .drop("salt")
            .withColumn("date_year", F.year(ci))
            .withColumn("date_month", F.month(ci)))


def clean_rejects(bookings: DataFrame, stats: DataFrame) -> DataFrame:
    """Bookings left out of the clean bookings: null hotel or a hotel without stats."""
    ids = stats.select("hotel_id")
    b = bookings.select("id", "hotel_id", "srch_ci", "srch_co")
    return b.join(ids, "hotel_id", "left_anti").select("id", "hotel_id", "srch_ci", "srch_co")


def date_rejects(bookings: DataFrame) -> DataFrame:
    """Bookings whose check-in or check-out is missing or malformed, with the reason."""
    return (bookings.select("id", "hotel_id", "srch_ci", "srch_co",
                            day_state("srch_ci").alias("ci_state"),
                            day_state("srch_co").alias("co_state"))
            .where((F.col("ci_state") != OK) | (F.col("co_state") != OK)))


def repeated_records(bookings: DataFrame) -> DataFrame:
    """Booking ids that arrived more than once, with the number of copies."""
    return (bookings.groupBy("id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def counts_per_month(bookings: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Clean bookings counted per ``keys``, of hotel_id, date_year and date_month (nulls form
    their own group).

    Bookings are counted per hotel and month before they meet the stats, so a
    hotel with most of the bookings is a few rows by then. The stats hold a
    hotel once; a semi-join would be moved back below the count.
    """
    ci = parse_day("srch_ci")
    per_hotel = (bookings.where(F.col("hotel_id").isNotNull())
                 .groupBy("hotel_id", F.year(ci).alias("date_year"), F.month(ci).alias("date_month"))
                 .agg(F.count(F.lit(1)).alias("bookings")))
    clean = per_hotel.join(stats.select("hotel_id"), "hotel_id")
    return clean.groupBy(*keys).agg(F.sum("bookings").alias("bookings"))


def counted_stays(bookings: DataFrame) -> DataFrame:
    """One row per ``hotel_id, srch_ci, srch_co`` of the bookings with a hotel, with the number of
    ``bookings`` and the sum of their ``srch_children_cnt`` (null if all are null)."""
    return (bookings.where(F.col("hotel_id").isNotNull()).groupBy("hotel_id", "srch_ci", "srch_co")
            .agg(F.count(F.lit(1)).alias("bookings"), F.sum("srch_children_cnt").alias("srch_children_cnt")))


def narrow(df: DataFrame) -> DataFrame:
    """The five booking columns the stay jobs read."""
    return df.select(*[f.name for f in NARROW_BOOKING.fields])

