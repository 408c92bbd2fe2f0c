"""Declared schemas of the datasets the jobs read and write.

Dates inside bookings and weather are ``yyyy-MM-dd`` strings, as delivered by
the source systems; they are parsed only inside expressions.
"""

from pyspark.sql import types as T

_L, _I, _S, _D, _B = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType()


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Booking search record: the 20 fields of the booking reader schema.
BOOKING = _struct(
    ("id", _L), ("date_time", _S), ("site_name", _I), ("posa_continent", _I),
    ("user_location_country", _I), ("user_location_region", _I), ("user_location_city", _I),
    ("orig_destination_distance", _D), ("user_id", _I), ("is_mobile", _I), ("is_package", _I),
    ("channel", _I), ("srch_ci", _S), ("srch_co", _S), ("srch_adults_cnt", _I),
    ("srch_children_cnt", _I), ("srch_rm_cnt", _I), ("srch_destination_id", _I),
    ("srch_destination_type_id", _I), ("hotel_id", _L),
)

# The booking columns the stay jobs need.
NARROW_BOOKING = _struct(
    ("hotel_id", _L), ("user_id", _I), ("srch_ci", _S), ("srch_co", _S), ("srch_children_cnt", _I),
)

# Bookings with their hotel's stats and check-in year and month (partition columns last).
CLEAN_BOOKING = T.StructType(
    BOOKING.fields
    + _struct(("clean_hotel_id", _L), ("idle_days", _L), ("checkin_count", _L),
              ("date_year", _I), ("date_month", _I)).fields
)

# Hotel list as loaded from CSV.
HOTEL = _struct(
    ("id", _L), ("name", _S), ("country", _S), ("city", _S), ("address", _S),
    ("latitude", _D), ("longitude", _D),
)

# Hotel message on the hotel topic: the batch job reads five fields ...
HOTEL_MESSAGE = _struct(("id", _L), ("name", _S), ("country", _S), ("city", _S), ("address", _S))
# ... the streaming jobs read the geohash cell as well.
HOTEL_MESSAGE_GEO = T.StructType(HOTEL_MESSAGE.fields + [T.StructField("geoHash", _S, True)])

# Weather message on the weather topic; the temperature is kept as text.
WEATHER_MESSAGE = _struct(
    ("lng", _D), ("lat", _D), ("weather_date", _S), ("geoHash", _S), ("temperature", _S),
)

# Raw daily weather readings.
WEATHER = _struct(("lng", _D), ("lat", _D), ("avg_tmpr_f", _D), ("avg_tmpr_c", _D), ("wthr_date", _S))
# The by-day weather table: no Fahrenheit, partitioned by the day string.
WEATHER_BY_DAY = _struct(("lng", _D), ("lat", _D), ("avg_tmpr_c", _D), ("wthr_date", _S))

# Mean temperature per geohash cell and day.
DAILY_WEATHER = _struct(("weatherDate", _S), ("geoHash", _S), ("averageTemperature", _D))

# Hotels joined to daily weather.
HOTEL_WEATHER = _struct(
    ("geoHash", _S), ("name", _S), ("country", _S), ("city", _S), ("address", _S),
    ("idPk", _L), ("weatherDate", _S), ("averageTemperature", _D),
)

# Clean bookings joined to their hotel's weather on the check-in day.
ENRICHED_BOOKING = _struct(
    ("hotel_id", _L), ("user_id", _I), ("srch_ci", _S), ("srch_co", _S), ("srch_children_cnt", _I),
    ("weatherDate", _S), ("averageTemperature", _D), ("idPk", _L), ("name", _S),
    ("country", _S), ("city", _S), ("address", _S),
)

# Historical stay profile per hotel.
STAY_BASELINE = _struct(
    ("group_hotel_id", _L), ("durationSum", _L), ("erroneous_data_cnt", _L), ("short_stay_cnt", _L),
    ("standard_stay_cnt", _L), ("standard_extended_stay_cnt", _L), ("long_stay_cnt", _L),
    ("most_popular_stay_cnt", _L), ("most_popular_stay_type", _S),
)

# Current-year bookings carrying their hotel's baseline.
SEEDED_BOOKING = T.StructType(
    [f for f in STAY_BASELINE.fields if f.name != "durationSum"] + NARROW_BOOKING.fields
)

# Baseline plus current-year stay counts per hotel.
MERGED_PROFILE = _struct(
    ("hotel_id", _L), ("erroneous_data", _L), ("short_stay", _L), ("standard_stay", _L),
    ("standard_extended_stay", _L), ("long_stay", _L), ("children_cnt", _L), ("with_children", _B),
    ("most_popular_stay_cnt_new", _L), ("most_popular_stay_type_new", _S),
)

# Records of a message topic, as a Kafka source delivers them.
MESSAGE_RECORD = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", _S), ("partition", _I),
    ("offset", _L), ("timestamp", T.TimestampType()), ("timestampType", _I),
)

# Text lines of price ticks with their delivery number.
TICK_LINE = _struct(("arrival", _I), ("line", _S))

# A parsed tick.
TICK = _struct(("time", T.TimestampType()), ("symbol", _S), ("value", _D))
