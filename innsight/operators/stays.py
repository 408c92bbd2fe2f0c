"""Stay profiles: bookings classed by length of stay, counted per hotel, a
historical baseline, and current-year counts merged onto it.

The same aggregate expressions serve the batch functions here and the
streaming queries in :mod:`innsight.streaming.stays`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import parse_utc_time
from innsight.functions.stays import (STAY_CLASSES, class_counts, most_popular_count,
                                      most_popular_type, nights, stay_class)

COUNT_COLS = [c + "_cnt" for c in STAY_CLASSES]
BASELINE_COLS = ["group_hotel_id", "erroneous_data_cnt", "short_stay_cnt", "standard_stay_cnt",
                 "standard_extended_stay_cnt", "long_stay_cnt", "most_popular_stay_cnt",
                 "most_popular_stay_type"]


def with_stay(df: DataFrame) -> DataFrame:
    """Adds ``nights`` and ``stay_type``."""
    return df.withColumn("nights", nights()).withColumn("stay_type", stay_class(F.col("nights")))


def stay_per_booking(bookings: DataFrame) -> DataFrame:
    """``id, hotel_id, nights, stay_type`` for every booking."""
    return with_stay(bookings.select("id", "hotel_id", "srch_ci", "srch_co")).select(
        "id", "hotel_id", F.col("nights").cast("int").alias("nights"), "stay_type")


def profile_aggs() -> list[Column]:
    """Total nights and the five class counts."""
    return [F.sum("nights").cast("long").alias("durationSum"), *class_counts(F.col("stay_type"))]


def counted_class_aggs(suffix: str = "_cnt") -> list[Column]:
    """The five class counts of rows that stand for ``bookings`` bookings each."""
    return [F.sum(F.when(F.col("stay_type") == c, F.col("bookings")).otherwise(0)).cast("long").alias(c + suffix)
            for c in STAY_CLASSES]


def with_top_class(df: DataFrame, count_cols: list[str], cnt_name: str, type_name: str) -> DataFrame:
    """Adds the greatest class count and the first class reaching it."""
    top = most_popular_count(count_cols)
    return df.withColumn(cnt_name, top).withColumn(type_name, most_popular_type(count_cols, F.col(cnt_name)))


def class_profile(bookings: DataFrame, key: str = "hotel_id", key_alias: str | None = None) -> DataFrame:
    """Per non-null ``key``: durationSum, the five class counts and the most popular class."""
    alias = key_alias or key
    agg = (with_stay(bookings.where(F.col(key).isNotNull()))
           .groupBy(F.col(key).alias(alias)).agg(*profile_aggs()))
    return with_top_class(agg, COUNT_COLS, "most_popular_stay_cnt", "most_popular_stay_type")


def stay_baseline(enriched: DataFrame) -> DataFrame:
    """The historical stay profile per hotel, named as the baseline snapshots store it,
    from enriched stays that stand for ``bookings`` bookings each."""
    agg = with_stay(enriched).groupBy(F.col("hotel_id").alias("group_hotel_id")).agg(
        F.sum(F.col("nights") * F.col("bookings")).cast("long").alias("durationSum"), *counted_class_aggs())
    return with_top_class(agg, COUNT_COLS, "most_popular_stay_cnt", "most_popular_stay_type").select(
        "group_hotel_id", "durationSum", *COUNT_COLS, "most_popular_stay_cnt", "most_popular_stay_type")


VERSION = "saved_at"


def baseline_versions(bookings: DataFrame) -> DataFrame:
    """The stay profile of every hotel as known at the start of each month (UTC) in which bookings were made.

    One row per hotel and month ``saved_at`` (seconds since 1970), from the
    bookings made before it; a hotel has none before its first booking. Bookings
    without a readable ``date_time`` count in none. Bookings are counted per
    hotel and month once; the versions add these few rows up.
    """
    month = F.unix_timestamp(parse_utc_time(F.concat(F.substring("date_time", 1, 7), F.lit("-01 00:00:00"))))
    timed = bookings.where(parse_utc_time("date_time").isNotNull()).withColumn("month", month)
    months = sorted(r["month"] for r in timed.select("month").distinct().collect())
    counts = with_stay(timed.where(F.col("hotel_id").isNotNull())).groupBy("hotel_id", "month").agg(*profile_aggs())
    in_order = Window.partitionBy("hotel_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = counts.select("hotel_id", "month", F.lead("month").over(in_order).alias("next"),
                           *[F.sum(c).over(so_far).alias(c) for c in ("durationSum", *COUNT_COLS)])
    known = F.filter(F.lit(months).cast("array<long>"),
                     lambda m: (m > F.col("month")) & (m <= F.coalesce(F.col("next"), m)))
    versions = totals.withColumn(VERSION, F.explode(known)).drop("month", "next")
    return with_top_class(versions, COUNT_COLS, "most_popular_stay_cnt", "most_popular_stay_type")


def seeded_as_of(bookings: DataFrame, baselines: DataFrame) -> DataFrame:
    """Each booking with its hotel's row in the newest baseline saved at or before it was made.

    ``baselines`` holds every saved version, told apart by ``saved_at``. Only the
    times of the versions come to the driver. Hotels not in that baseline drop out.
    """
    times = [r[VERSION] for r in baselines.select(VERSION).distinct().collect()]
    made = F.unix_timestamp(parse_utc_time("date_time"))
    versions = F.lit(times).cast("array<long>")
    # As an element of an array, the time is read from its text once per booking, not once per version.
    newest = F.transform(F.array(made), lambda at: F.array_max(F.filter(versions, lambda t: t <= at)))[0]
    booked = bookings.select("id", "hotel_id", "date_time", newest.alias(VERSION))
    return booked.join(baselines, ["hotel_id", VERSION]).select(
        "id", "hotel_id", "date_time", F.timestamp_seconds(VERSION).alias("baseline_time"), "durationSum", *COUNT_COLS,
        "most_popular_stay_cnt", "most_popular_stay_type")


def salted_baseline(baseline: DataFrame, salts: int) -> DataFrame:
    """Each hotel's baseline once per ``salt`` from 0 to ``salts - 1``."""
    return baseline.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))


def seeded_bookings(current: DataFrame, baseline: DataFrame, salts: int = 1) -> DataFrame:
    """Current bookings carrying their hotel's baseline; hotels without one drop out.

    The baseline holds one row per hotel, so every booking appears once. With
    more than one salt it comes from :func:`salted_baseline`, and a hotel's
    bookings are dealt out over as many keys; streams need this for busy
    hotels, as they have no adaptive skew handling.
    """
    on = F.col("group_hotel_id") == F.col("hotel_id")
    if salts > 1:
        dealt = F.pmod(F.xxhash64(*current.columns), F.lit(salts)).cast("int")
        current = current.withColumn("booking_salt", dealt)
        on &= F.col("salt") == F.col("booking_salt")
    return (baseline.join(current, on, "inner")
            .select(*BASELINE_COLS, "hotel_id", "user_id", "srch_ci", "srch_co", "srch_children_cnt"))


def merge_aggs() -> list[Column]:
    """Aggregates of seeded bookings per hotel: the baseline counts (equal on every row
    of a hotel, so taken once with ``max``), current class counts and children."""
    base = [F.max(c).alias("base_" + c) for c in COUNT_COLS]
    return [*base, *class_counts(F.col("stay_type"), "_now"),
            F.sum("srch_children_cnt").cast("long").alias("children_cnt")]


def merged_from_aggregate(agg: DataFrame) -> DataFrame:
    """Baseline plus current counts, children flag and the most popular class."""
    totals = [(F.col("base_" + c + "_cnt") + F.col(c + "_now")).cast("long").alias(c) for c in STAY_CLASSES]
    out = agg.select("hotel_id", *totals, "children_cnt",
                     F.coalesce(F.col("children_cnt") > 0, F.lit(False)).alias("with_children"))
    out = with_top_class(out, list(STAY_CLASSES), "most_popular_stay_cnt_new", "most_popular_stay_type_new")
    return out


def merged_profile(seeded: DataFrame) -> DataFrame:
    """Merged stay profile per hotel from seeded bookings."""
    agg = with_stay(seeded).groupBy("hotel_id").agg(*merge_aggs())
    return merged_from_aggregate(agg)


def merged_profile_from_parts(current: DataFrame, baseline: DataFrame) -> DataFrame:
    """Merged stay profile from the current year's counted stays and the baseline.

    Stays are reduced to one row per hotel first, so the join moves one row per
    hotel instead of one per booking.
    """
    now = (with_stay(current).groupBy("hotel_id")
           .agg(*counted_class_aggs("_now"),
                F.sum("srch_children_cnt").cast("long").alias("children_cnt")))
    base = baseline.select(F.col("group_hotel_id").alias("hotel_id"),
                           *[F.col(c).alias("base_" + c) for c in COUNT_COLS])
    return merged_from_aggregate(now.join(base, "hotel_id", "inner"))


def profile_by_place(bookings: DataFrame, hotels: DataFrame, keys: tuple[str, ...] = ("country",)) -> DataFrame:
    """Class counts of bookings per place (``keys`` of the hotel messages they pair with).

    Bookings are first counted per hotel so the join to messages moves one row
    per hotel, not one per booking; re-sent messages pair again.
    """
    per_hotel = (with_stay(bookings.select("hotel_id", "srch_ci", "srch_co")
                           .where(F.col("hotel_id").isNotNull()))
                 .groupBy("hotel_id").agg(*class_counts(F.col("stay_type"))))
    h = hotels.select(F.col("id").alias("hotel_id"), *keys).where(F.col("hotel_id").isNotNull())
    return (per_hotel.join(h, "hotel_id", "inner").groupBy(*keys)
            .agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLS]))


def profile_by_country(bookings: DataFrame, hotels: DataFrame) -> DataFrame:
    """Class counts of bookings per hotel country."""
    return profile_by_place(bookings, hotels, ("country",))


def counts_by_booking_window(bookings: DataFrame, size: str = "10 minutes", delay: str | None = None) -> DataFrame:
    """Class counts per hotel in tumbling windows of booking time (UTC, epoch-aligned).

    ``delay`` sets a watermark on the booking time, for streams.
    """
    t = parse_utc_time("date_time")
    df = (with_stay(bookings.select("hotel_id", "date_time", "srch_ci", "srch_co"))
          .withColumn("booked_at", t)
          .where(F.col("hotel_id").isNotNull() & F.col("booked_at").isNotNull()))
    if delay:
        df = df.withWatermark("booked_at", delay)
    agg = df.groupBy("hotel_id", F.window("booked_at", size).alias("w")).agg(*class_counts(F.col("stay_type")))
    return agg.select("hotel_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *COUNT_COLS)
