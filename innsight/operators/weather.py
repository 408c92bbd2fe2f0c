"""Weather: decoding weather messages, daily means per geohash cell, and the
join of hotels to the daily weather of their cell.

A temperature counts when the message carries a JSON number or a string
holding a decimal number. A day's mean is kept only when strictly above zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from innsight.functions.dates import parse_day
from innsight.functions.messages import decimal_value, decoded_fields, value_text
from innsight.functions.stays import STAY_RANGES, nights
from innsight.functions.sums import exact_sum
from innsight.schemas import HOTEL_MESSAGE, HOTEL_MESSAGE_GEO, WEATHER_MESSAGE


def decode_weather(records: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Weather messages as ``lng, lat, weather_date, geoHash, temperature`` (text)."""
    return records.select(*keep, *decoded_fields(WEATHER_MESSAGE))


def decode_hotels(records: DataFrame, with_geohash: bool = True,
                  keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Hotel messages decoded by the five-field schema, plus ``geoHash`` when asked."""
    schema = HOTEL_MESSAGE_GEO if with_geohash else HOTEL_MESSAGE
    return records.select(*keep, *decoded_fields(schema))


def newest_hotels(records: DataFrame) -> DataFrame:
    """One row per decoded hotel id, from its message with the latest timestamp (then the
    highest offset and partition), so that joins don't count re-sent hotels twice.

    Fields missing in that message are null, even if an older one had them.
    """
    place = ["timestamp", "offset", "partition"]
    hotels = decode_hotels(records, keep=tuple(place)).where(F.col("id").isNotNull())
    fields = [c for c in hotels.columns if c not in ("id", *place)]
    newest = hotels.groupBy("id").agg(F.max(F.struct(*place, *fields)).alias("m"))
    return newest.select("id", *[f"m.{c}" for c in (*fields, "partition", "offset", "timestamp")])


def with_reading(decoded: DataFrame) -> DataFrame:
    """Adds ``reading``: the temperature as a number when it counts, else null."""
    return decoded.withColumn("reading", decimal_value("temperature"))


ACCEPTED, REJECTED = "accepted", "rejected"


def weather_triage(records: DataFrame) -> DataFrame:
    """Every message with ``status``: rejected when it cannot feed a daily mean (no
    cell, no day, or no counting temperature), else accepted; ``raw`` is the value text."""
    d = with_reading(records.select("partition", "offset", value_text("value").alias("raw"),
                                    *decoded_fields(WEATHER_MESSAGE)))
    bad = F.col("geoHash").isNull() | F.col("weather_date").isNull() | F.col("reading").isNull()
    return d.withColumn("status", F.when(bad, F.lit(REJECTED)).otherwise(F.lit(ACCEPTED)))


def weather_rejects(records: DataFrame) -> DataFrame:
    """Messages that cannot feed a daily mean."""
    return weather_triage(records).where(F.col("status") == REJECTED).select("partition", "offset", "raw")


def daily_sums(decoded: DataFrame, *more: Column) -> DataFrame:
    """Per (geoHash, weather_date): sum and number of counting temperatures, and ``more`` aggregates.

    Sums and counts are what a streaming aggregate keeps as state; the mean is
    taken from them after the aggregate.
    """
    d = with_reading(decoded)
    return (d.groupBy("geoHash", "weather_date")
            .agg(exact_sum("reading").alias("reading_sum"), F.count("reading").alias("reading_count"), *more))


def daily_means(sums: DataFrame) -> DataFrame:
    """``weatherDate, geoHash, averageTemperature`` for groups with a mean above 0."""
    mean = F.col("reading_sum") / F.col("reading_count")
    return (sums.select(F.col("weather_date").alias("weatherDate"), "geoHash",
                        F.when(F.col("reading_count") > 0, mean).alias("averageTemperature"))
            .where(F.col("averageTemperature") > 0))


def daily_weather(weather_records: DataFrame) -> DataFrame:
    """Mean temperature per geohash cell and day, keeping means strictly above 0."""
    return daily_means(daily_sums(decode_weather(weather_records, keep=())))


def hotel_weather(hotels: DataFrame, daily: DataFrame) -> DataFrame:
    """Each decoded hotel message paired with every daily mean of its cell.

    Both sides grow with the data (hotels, cells times days), so no side is
    forced into a broadcast; the optimizer broadcasts one only below the
    measured-size threshold.
    """
    h = hotels.where(F.col("geoHash").isNotNull())
    return (h.join(daily, "geoHash", "inner")
            .select("geoHash", "name", "country", "city", "address",
                    F.col("id").alias("idPk"), "weatherDate", "averageTemperature"))


def hotels_without_weather(hotels: DataFrame, daily: DataFrame) -> DataFrame:
    """Hotel messages whose cell never has a daily mean above 0 (or that have no cell)."""
    cells = daily.select("geoHash").distinct()
    return (hotels.join(cells, "geoHash", "left_anti")
            .select("partition", "offset", "id", "geoHash"))


def enriched_bookings(clean_narrow: DataFrame, hotel_wx: DataFrame) -> DataFrame:
    """Clean bookings paired with their hotel's weather on the check-in day.

    Joined on hotel id and the check-in string equal to the weather day.
    """
    hw = hotel_wx.select("weatherDate", "averageTemperature", "idPk", "name", "country", "city", "address")
    return (clean_narrow.join(hw, (F.col("hotel_id") == F.col("idPk")) & (F.col("srch_ci") == F.col("weatherDate")),
                              "inner")
            .select("hotel_id", "user_id", "srch_ci", "srch_co", "srch_children_cnt", "weatherDate",
                    "averageTemperature", "idPk", "name", "country", "city", "address"))


def stay_weather(bookings: DataFrame, hotels: DataFrame, daily: DataFrame) -> DataFrame:
    """The weather of each booking's whole stay, check-in and check-out day included.

    One row per booking of 1 to 30 nights and geohash cell of its hotel, with the
    number of days that have a daily mean, their mean, and the first and last of
    them; stays without any such day drop out. The weather is worked out once per
    hotel and dates, so a busy hotel's bookings don't multiply the days joined.
    """
    key = ["hotel_id", "srch_ci", "srch_co"]
    longest = max(high for _, high in STAY_RANGES.values())
    stays = bookings.where(F.col("hotel_id").isNotNull() & nights().between(1, longest)).select("id", *key)
    days = stays.select(*key).distinct().withColumn(
        "day", F.explode(F.sequence(parse_day("srch_ci"), parse_day("srch_co"))))
    cells = hotels.select(F.col("id").alias("hotel_id"), "geoHash").distinct()
    means = cells.join(daily, "geoHash").select("hotel_id", "geoHash", parse_day("weatherDate").alias("day"),
                                                "averageTemperature")
    weather = days.join(means, ["hotel_id", "day"]).groupBy(*key, "geoHash").agg(
        F.count("*").alias("weather_days"), F.avg("averageTemperature").alias("mean_temperature"),
        F.min_by("averageTemperature", "day").alias("first_temperature"),
        F.max_by("averageTemperature", "day").alias("last_temperature"))
    return stays.join(weather, key).select("id", *key, "geoHash", "weather_days", "mean_temperature",
                                           "first_temperature", "last_temperature")


def readings_per_day(weather: DataFrame) -> DataFrame:
    """Readings and mean Celsius temperature per day of the by-day weather table."""
    return weather.groupBy("wthr_date").agg(F.count(F.lit(1)).alias("readings"),
                                            F.avg("avg_tmpr_c").alias("mean_tmpr_c"))


def enriched_counts(stays: DataFrame, hotel_wx: DataFrame) -> DataFrame:
    """Counted stays (one row per hotel and dates) paired with their hotel's weather on
    the check-in day: the enriched bookings, with equal ones as one row and its count."""
    return stays.join(hotel_wx, (F.col("hotel_id") == F.col("idPk")) & (F.col("srch_ci") == F.col("weatherDate")))


def _counted(keys: GroupedData) -> DataFrame:
    mean = exact_sum(F.col("averageTemperature") * F.col("bookings")) / F.sum("bookings")
    return keys.agg(F.sum("bookings").alias("bookings"), mean.alias("mean_temperature"))


def warm_day_checkins_by_city(enriched: DataFrame) -> DataFrame:
    """Enriched bookings (counted) per hotel city and weather day, with the mean temperature."""
    return _counted(enriched.groupBy("city", "weatherDate"))


def checkins_by_temperature_band(enriched: DataFrame, width: float = 5.0) -> DataFrame:
    """Enriched bookings (counted) per hotel country and band of the check-in day's mean
    temperature: bands are ``[band_start, band_start + width)`` degrees Celsius."""
    band = (F.floor(F.col("averageTemperature") / F.lit(width)) * F.lit(width)).cast("double")
    return _counted(enriched.groupBy("country", band.alias("band_start")))
