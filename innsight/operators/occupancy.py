"""Hotel occupancy: idle days between stays and check-ins per hotel, and totals.

Idle days
---------
Within a hotel, bookings are ordered by check-in then check-out, as raw
strings in code-point order with nulls first. A booking's gap is the days from
the previous booking's check-out to its own check-in, counted as 0 for the
hotel's first booking, when either date is missing or malformed, or when
negative. Only after the gaps are taken are bookings without both dates left
out. A hotel's idle days are the sum of the kept bookings' gaps and its
check-ins the number of kept bookings.

Plan
----
A per-hotel window over raw bookings would sort each hotel in one task, and one
hotel can hold a large share of all bookings. Instead:

1. Bookings are counted per distinct ``(hotel, check-in, check-out)``; the
   partial aggregation combines map-side, so a hot hotel is reduced before any
   shuffle. Repeated equal pairs are interchangeable: the first copy follows
   the previous key, every further copy follows an equal copy.
2. The days are read from their texts once per distinct key.
3. A window per hotel hands each key the check-out of the key before it.

Each window partition holds distinct date strings of one hotel, not bookings,
so its size does not grow with the booking volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.functions.dates import parse_day
from innsight.operators.expand import repeat_rows

HOTEL, CI, CO = "hotel_id", "srch_ci", "srch_co"


def _gap(day: str, since: str) -> Column:
    """Days from column ``since`` to column ``day``; 0 when unknown or negative."""
    return F.greatest(F.datediff(day, since), F.lit(0))


def _kept(ci: Column, co: Column) -> Column:
    return ci.isNotNull() & co.isNotNull()


def counted_keys(bookings: DataFrame) -> DataFrame:
    """Distinct (hotel, check-in, check-out) with the number of ``copies``."""
    return (bookings.select(HOTEL, CI, CO).where(F.col(HOTEL).isNotNull())
            .groupBy(HOTEL, CI, CO).agg(F.count(F.lit(1)).alias("copies")))


def hotel_stats(bookings: DataFrame) -> DataFrame:
    """``hotel_id, idle_days, checkin_count``: one row per hotel with a kept booking."""
    return stats_of_keys(counted_keys(bookings))


def stats_of_keys(counted: DataFrame) -> DataFrame:
    """:func:`hotel_stats` from distinct ``hotel_id, srch_ci, srch_co`` and their ``copies``."""
    return _gaps_of_keys(counted).groupBy(HOTEL).agg(*_totals())


def _totals() -> list[Column]:
    """Idle days and check-ins of :func:`gap_keys`."""
    return [F.sum(F.col("first_gap") + (F.col("copies") - 1) * F.col("repeat_gap")).cast("long").alias("idle_days"),
            F.sum("copies").cast("long").alias("checkin_count")]


def gap_keys(bookings: DataFrame) -> DataFrame:
    """Per kept distinct (hotel, check-in, check-out): ``copies``, the first copy's
    ``prev_checkout`` and ``first_gap``, and ``repeat_gap``, the gap of every further
    copy (which follows an equal copy).

    The window holds a hotel's distinct pairs of dates, however many bookings it has.
    """
    return _gaps_of_keys(counted_keys(bookings))


def _gaps_of_keys(counted: DataFrame) -> DataFrame:
    in_hotel = Window.partitionBy(HOTEL).orderBy(F.col(CI).asc_nulls_first(), F.col(CO).asc_nulls_first())
    return (counted.withColumns({"ci_day": parse_day(CI), "co_day": parse_day(CO)})
            .withColumns({"prev_checkout": F.lag(CO).over(in_hotel), "prev_day": F.lag("co_day").over(in_hotel)})
            .where(_kept(F.col(CI), F.col(CO)))
            .withColumns({"first_gap": _gap("ci_day", "prev_day"), "repeat_gap": _gap("ci_day", "co_day")})
            .drop("ci_day", "co_day", "prev_day"))


def idle_gaps(bookings: DataFrame) -> DataFrame:
    """One row per kept booking: ``hotel_id, srch_ci, srch_co, prev_checkout, gap``.

    Per hotel, the gaps sum to its idle days.
    """
    first = F.struct("prev_checkout", F.col("first_gap").alias("gap"), F.lit(1).cast("long").alias("rows"))
    repeats = F.struct(F.col(CO).alias("prev_checkout"), F.col("repeat_gap").alias("gap"),
                       (F.col("copies") - 1).alias("rows"))
    gaps = gap_keys(bookings).select(HOTEL, CI, CO, F.inline(F.array(first, repeats)))
    return repeat_rows(gaps, "rows").drop("rows")


def idle_days_by_month(bookings: DataFrame) -> DataFrame:
    """Idle days and check-ins per hotel and check-in year and month (null when the
    check-in is malformed); per hotel they add up to its idle days and check-ins."""
    keys = gap_keys(bookings)
    day = parse_day(CI)
    return (keys.groupBy(HOTEL, F.year(day).alias("date_year"), F.month(day).alias("date_month"))
            .agg(*_totals()))


def top_hotels(stats: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hotels with most check-ins (ties to the smaller id), ranked 1..k."""
    order = [F.col("checkin_count").desc(), F.col(HOTEL).asc()]
    top = stats.orderBy(*order).limit(k)
    # The ranking window runs over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      HOTEL, "idle_days", "checkin_count")


def join_messages_to_stats(hotels: DataFrame, stats: DataFrame) -> DataFrame:
    """Each decoded hotel message paired with its hotel's stats (inner join on id).

    Re-sent messages pair again. The join strategy is left to the optimizer:
    stats hold one row per hotel, and adaptive execution broadcasts them only
    when their measured size is under the broadcast threshold.
    """
    return hotels.join(stats.withColumnRenamed(HOTEL, "clean_hotel_id"),
                       hotels["id"] == F.col("clean_hotel_id"), "inner")


def totals_by(joined: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Sums of ``measures`` per distinct ``keys`` (nulls form their own group)."""
    return joined.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


def unmatched_stats(stats: DataFrame, hotels: DataFrame) -> DataFrame:
    """Stats rows whose hotel is in no decodable message."""
    ids = hotels.select(F.col("id").alias(HOTEL)).where(F.col(HOTEL).isNotNull())
    return stats.join(ids, HOTEL, "left_anti")


def nightly_occupancy(bookings: DataFrame, most_nights: int = 30) -> DataFrame:
    """Stays, rooms and guests per hotel and night, over stays of 1 to ``most_nights`` nights.

    A stay takes every night from check-in to the day before check-out; null
    room and guest numbers add 0. Stays are added on the day they begin and
    taken off on the day they end; running sums give the nights between. So no
    task holds a row for every night of every stay, and a hotel's window has
    one row per day at most.
    """
    def number(*names: str) -> Column:
        return sum((F.coalesce(F.col(n), F.lit(0)) for n in names), F.lit(0)).cast("long")

    counts = ["stays", "rooms", "guests"]
    stays = (bookings.where(F.col("hotel_id").isNotNull())
             .select("hotel_id", parse_day("srch_ci").alias("ci"), parse_day("srch_co").alias("co"), F.lit(1).cast("long").alias("stays"),
                     number("srch_rm_cnt").alias("rooms"), number("srch_adults_cnt", "srch_children_cnt").alias("guests"))
             .where(F.datediff("co", "ci").between(1, most_nights)))
    begin = F.struct(F.col("ci").alias("day"), *counts)
    end = F.struct(F.col("co").alias("day"), *[(-F.col(c)).alias(c) for c in counts])
    changes = (stays.select("hotel_id", F.inline(F.array(begin, end))).groupBy("hotel_id", "day")
               .agg(*[F.sum(c).alias(c) for c in counts]))
    by_day = Window.partitionBy("hotel_id").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select("hotel_id", "day", F.lead("day").over(by_day).alias("next"),
                            *[F.sum(c).over(so_far).alias(c) for c in counts])
    return levels.where(F.col("stays") > 0).select(
        "hotel_id", F.explode(F.sequence("day", F.date_sub("next", 1))).alias("night"), *counts)
