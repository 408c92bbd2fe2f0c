"""Hotel occupancy jobs over a folder of tables.

Hotel stats (idle days and check-ins per hotel) come from raw bookings; city
and country totals join them to hotel messages read from the hotel topic from
the earliest offset; clean bookings are the bookings of hotels with stats,
rewritten as Avro partitioned by check-in year and month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.operators import bookings as bk
from innsight.operators import forecast
from innsight.operators import occupancy as occ
from innsight.operators.weather import decode_hotels
from innsight.plans.tables import Tables
from innsight.schemas import CLEAN_BOOKING, NARROW_BOOKING
from innsight.session import new_work_dir
from innsight.sources.files import cluster_for_partitioned_write, read_avro, write_avro
from innsight.sources.topics import read_topic

CLEAN_PARTITIONS = ["date_year", "date_month"]


def hotel_messages(spark: SparkSession, folder: str, with_geohash: bool = False) -> DataFrame:
    """Every hotel message from the earliest offset, decoded."""
    t = Tables(spark, folder)
    return decode_hotels(read_topic(spark, t.hotel_topic), with_geohash=with_geohash)


def hotel_idle_days(spark: SparkSession, folder: str) -> DataFrame:
    """Idle days and check-ins per hotel from raw bookings."""
    return occ.hotel_stats(Tables(spark, folder).bookings)


def booking_idle_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """The gap before each kept booking, the detail behind hotel idle days."""
    return occ.idle_gaps(Tables(spark, folder).bookings)


def idle_days_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Idle days and check-ins per hotel and check-in month."""
    return occ.idle_days_by_month(Tables(spark, folder).bookings)


def nightly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Stays, rooms and guests per hotel and night."""
    return occ.nightly_occupancy(Tables(spark, folder).bookings)


def checkin_forecast(spark: SparkSession, folder: str, start: str = "2017-10-01") -> DataFrame:
    """Expected and actual check-ins per hotel for the three months from ``start``."""
    return forecast.checkin_forecast(Tables(spark, folder).bookings, start)


def top_hotels_by_checkins(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k hotels with most check-ins, ranked."""
    return occ.top_hotels(hotel_idle_days(spark, folder), k)


def _joined(spark: SparkSession, folder: str) -> DataFrame:
    return occ.join_messages_to_stats(hotel_messages(spark, folder), hotel_idle_days(spark, folder))


def checkins_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins per decoded city string of the hotel messages."""
    return occ.totals_by(_joined(spark, folder), ["city"], ["checkin_count"])


def checkins_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins per decoded country string of the hotel messages."""
    return occ.totals_by(_joined(spark, folder), ["country"], ["checkin_count"])


def occupancy_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins and idle days per (country, city)."""
    return occ.totals_by(_joined(spark, folder), ["country", "city"], ["checkin_count", "idle_days"])


def occupancy_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins and idle days per country."""
    return occ.totals_by(_joined(spark, folder), ["country"], ["checkin_count", "idle_days"])


def unmatched_hotel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel stats whose hotel is in no decodable hotel message."""
    return occ.unmatched_stats(hotel_idle_days(spark, folder), hotel_messages(spark, folder))


def clean_bookings_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bookings, computed (not written)."""
    b = Tables(spark, folder).bookings
    return bk.clean_bookings(b, occ.hotel_stats(b))


def write_clean_bookings(clean: DataFrame, out: str) -> None:
    """Overwrite ``out`` with clean bookings as Avro partitioned by year and month.

    Rows are rebalanced by year and month first, so each task writes into few
    folders and a busy month is split over several tasks; a null year and
    month go to the null partition.
    """
    write_avro(cluster_for_partitioned_write(clean, CLEAN_PARTITIONS), out, mode="overwrite",
               partition_by=CLEAN_PARTITIONS)


def read_clean_bookings(spark: SparkSession, out: str) -> DataFrame:
    """Clean bookings read back from their partitioned Avro folder."""
    return read_avro(spark, out, schema=CLEAN_BOOKING)


def clean_bookings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write clean bookings to ``out`` (a new working folder by default) and read them back."""
    out = out or new_work_dir(spark, "clean_bookings")
    write_clean_bookings(clean_bookings_rows(spark, folder), out)
    return read_clean_bookings(spark, out)


def clean_bookings_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Bookings left out of the clean bookings."""
    b = Tables(spark, folder).bookings
    return bk.clean_rejects(b, occ.hotel_stats(b))


def checkins_by_hotel_month(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bookings per hotel and check-in month."""
    b = Tables(spark, folder).bookings
    return bk.counts_per_month(b, occ.hotel_stats(b), ["hotel_id", "date_year", "date_month"])


def bookings_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bookings per year and month partition."""
    b = Tables(spark, folder).bookings
    return bk.counts_per_month(b, occ.hotel_stats(b), CLEAN_PARTITIONS)


def read_year(spark: SparkSession, clean_folder: str, year: int) -> DataFrame:
    """One year's clean bookings with the narrow schema, reading only that year's folders; no rows
    for a year without bookings."""
    cols = [f.name for f in NARROW_BOOKING.fields]
    df = read_avro(spark, clean_folder,
                   schema=T.StructType(NARROW_BOOKING.fields + [T.StructField("date_year", T.IntegerType()),
                                                                T.StructField("date_month", T.IntegerType())]))
    return df.where(F.col("date_year") == F.lit(int(year))).select(*cols, "date_year")


def bookings_of_year(spark: SparkSession, folder: str, year: int = 2017, out: str | None = None) -> DataFrame:
    """Write the clean bookings and read back one year with the narrow schema."""
    out = out or new_work_dir(spark, "clean_bookings")
    write_clean_bookings(clean_bookings_rows(spark, folder), out)
    return read_year(spark, out, year)


def booking_date_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bookings with a missing or malformed date, written to a quarantine folder."""
    out = out or new_work_dir(spark, "booking_date_rejects")
    bk.date_rejects(Tables(spark, folder).bookings).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def repeated_booking_records(spark: SparkSession, folder: str) -> DataFrame:
    """Booking ids delivered more than once."""
    return bk.repeated_records(Tables(spark, folder).bookings)


def _show(title: str) -> Callable[[DataFrame], None]:
    def show(df: DataFrame) -> None:
        print(title)
        df.show(20, truncate=False)
    return show


def occupancy_batch_job(spark: SparkSession, folder: str, out: str | None = None,
                        report_city: Callable[[DataFrame], None] | None = None,
                        report_country: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """The batch entry point.

    Hotel stats are computed once and saved as a table in the working folder;
    every output reads that table, so stats are neither recomputed nor lost
    with an executor. City and country totals are reported (shown by default);
    clean bookings are written to ``out``. Returns hotel messages joined to
    their stats.
    """
    work = new_work_dir(spark, "occupancy")
    out = out or f"{work}/clean_bookings"
    b = Tables(spark, folder).bookings
    occ.hotel_stats(b).write.mode("overwrite").parquet(f"{work}/hotel_stats")
    stats = spark.read.parquet(f"{work}/hotel_stats")
    joined = occ.join_messages_to_stats(hotel_messages(spark, folder), stats)
    (report_city or _show("check-ins by city"))(occ.totals_by(joined, ["city"], ["checkin_count"]))
    (report_country or _show("check-ins by country"))(occ.totals_by(joined, ["country"], ["checkin_count"]))
    write_clean_bookings(bk.clean_bookings(b, stats), out)
    return joined.select("id", "name", "country", "city", "address", "clean_hotel_id",
                         "idle_days", "checkin_count")

