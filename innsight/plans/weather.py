"""Weather jobs over a folder of tables: decoding weather and hotel messages,
daily means per geohash cell, hotels joined to the weather of their cell, and
bookings enriched with the weather of their check-in day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.operators import weather as wx
from innsight.operators.bookings import counted_stays, narrow
from innsight.operators.nearest import measuring_points, nearest_points, on_globe
from innsight.operators.occupancy import stats_of_keys
from innsight.plans.occupancy import clean_bookings_rows, hotel_messages
from innsight.plans.tables import Tables
from innsight.schemas import ENRICHED_BOOKING, HOTEL_WEATHER
from innsight.session import new_work_dir
from innsight.sources.files import read_avro, write_avro
from innsight.sources.topics import read_topic


def weather_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every weather message record from the earliest offset."""
    t = Tables(spark, folder)
    return read_topic(spark, t.weather_topic)


def decode_weather_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Weather messages decoded by the declared message schema."""
    return wx.decode_weather(weather_records(spark, folder))


def decode_hotel_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel messages decoded by the six-field schema, geohash included."""
    return hotel_messages(spark, folder, with_geohash=True)


def current_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """The current hotel list: each hotel as its newest message has it."""
    return wx.newest_hotels(read_topic(spark, Tables(spark, folder).hotel_topic))


def read_hotel_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel messages decoded by the five-field schema."""
    return hotel_messages(spark, folder, with_geohash=False)


def weather_message_rejects(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Weather messages split in one pass into ``status=accepted`` and ``status=rejected``
    folders; returns the rejected ones."""
    out = out or new_work_dir(spark, "weather_triage")
    (wx.weather_triage(weather_records(spark, folder))
     .select("partition", "offset", "raw", "status")
     .write.mode("overwrite").partitionBy("status").parquet(out))
    triaged = spark.read.schema("partition int, offset long, raw string, status string").parquet(out)
    return triaged.where(F.col("status") == wx.REJECTED).select("partition", "offset", "raw")


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Mean temperature per geohash cell and day, above zero."""
    return wx.daily_weather(weather_records(spark, folder))


def hotel_weather_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Hotels joined to the daily means of their cell, computed (not written)."""
    return wx.hotel_weather(hotel_messages(spark, folder, with_geohash=True), daily_weather(spark, folder))


def hotel_weather(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hotels joined to the daily means of their cell, appended to an Avro folder."""
    out = out or new_work_dir(spark, "hotel_weather")
    write_avro(hotel_weather_rows(spark, folder), out, mode="append")
    return read_avro(spark, out, schema=HOTEL_WEATHER)


def hotels_without_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Hotel messages whose cell never has a daily mean above zero."""
    return wx.hotels_without_weather(hotel_messages(spark, folder, with_geohash=True),
                                     daily_weather(spark, folder))


def enriched_bookings_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bookings joined to their hotel's weather on the check-in day, computed (not written)."""
    return wx.enriched_bookings(narrow(clean_bookings_rows(spark, folder)), hotel_weather_rows(spark, folder))


def enriched_bookings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Clean bookings joined to their hotel's weather on the check-in day, written as Avro."""
    out = out or new_work_dir(spark, "enriched_bookings")
    write_avro(enriched_bookings_rows(spark, folder), out, mode="overwrite")
    return read_avro(spark, out, schema=ENRICHED_BOOKING)


def clean_stays(counted: DataFrame) -> DataFrame:
    """Those of the bookings counted per hotel and dates whose hotel has stats."""
    stats = stats_of_keys(counted.select("hotel_id", "srch_ci", "srch_co", F.col("bookings").alias("copies")))
    return counted.join(stats.select("hotel_id"), "hotel_id")


def enriched_stays(spark: SparkSession, folder: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean bookings counted per hotel and dates (``clean``, if at hand), joined to the weather of the check-in day."""
    if clean is None:
        clean = clean_stays(counted_stays(Tables(spark, folder).bookings))
    return wx.enriched_counts(clean, hotel_weather_rows(spark, folder))


def warm_day_checkins_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched bookings per hotel city and weather day."""
    return wx.warm_day_checkins_by_city(enriched_stays(spark, folder))


def checkins_by_temperature_band(spark: SparkSession, folder: str, width: float = 5.0) -> DataFrame:
    """Enriched bookings per hotel country and 5-degree band of the day's mean temperature."""
    return wx.checkins_by_temperature_band(enriched_stays(spark, folder), width)


def stay_weather(spark: SparkSession, folder: str) -> DataFrame:
    """The weather guests had over their whole stay: mean, first and last day."""
    return wx.stay_weather(Tables(spark, folder).bookings, hotel_messages(spark, folder, with_geohash=True),
                           daily_weather(spark, folder))


def weather_readings_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and mean Celsius per day of the raw weather readings."""
    return wx.readings_per_day(Tables(spark, folder).weather)


def nearest_weather_point(spark: SparkSession, folder: str) -> DataFrame:
    """The measuring point nearest to each hotel, how far it is and how many readings it has."""
    t, path = Tables(spark, folder), f"{new_work_dir(spark, 'nearest')}/points"
    measuring_points(t.weather).write.parquet(path)
    hotels = t.hotels.select("id", "latitude", "longitude").where(on_globe("latitude", "longitude")).distinct()
    near = nearest_points(hotels.select("latitude", "longitude").distinct(), spark.read.parquet(path))
    return hotels.join(near, ["latitude", "longitude"]).select(
        "id", "latitude", "longitude", "point_lat", "point_lng", "distance_km", "readings")
