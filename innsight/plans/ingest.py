"""Loading raw drops into tables, and publishing tables as messages.

- Hotels arrive as headerless, quoted, backslash-escaped CSV; bookings as
  Avro files read with the 20-field reader schema; raw weather as Parquet.
- Weather is rewritten into a table laid out by day (one folder per
  ``wthr_date``, without Fahrenheit), so a day's readings are read by
  partition pruning alone. Reloads replace only the days they contain.
- Hotels and one day's weather are published as JSON messages with a null key.
- All hotels and readings are published with the geohash cell of their position,
  as the messages that the occupancy and weather jobs read.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.functions.geohash import geohash
from innsight.functions.messages import decode, encode
from innsight.operators.weather import newest_hotels
from innsight.schemas import BOOKING, HOTEL, HOTEL_MESSAGE_GEO, WEATHER, WEATHER_BY_DAY
from innsight.sources import catalog
from innsight.sources.files import AVRO, HOTEL_CSV_OPTIONS, read_avro, read_hotels_csv, write_partitioned
from innsight.plans.tables import HOTEL_TOPIC, WEATHER_TOPIC, Tables
from innsight.sources.topics import Topic, as_records, publish, read_topic
from innsight.session import new_work_dir, table_path

DATABASE = "innsight"
DAY = "wthr_date"


# Spark SQL types and the Avro primitive types they are stored as.
_AVRO_TYPES = {"bigint": "long", "int": "int", "string": "string", "double": "double", "boolean": "boolean"}


def _avro_type(dt) -> str:
    return _AVRO_TYPES[dt.simpleString()]


def avro_reader_schema(schema=BOOKING, name: str = "booking") -> str:
    """An Avro reader schema (JSON) with every field a nullable union."""
    return json.dumps({
        "type": "record", "name": name,
        "fields": [{"name": f.name, "type": ["null", _avro_type(f.dataType)], "default": None}
                   for f in schema.fields],
    })


def load_hotels_csv(spark: SparkSession, csv_folder: str, register: bool = True, database: str = DATABASE) -> DataFrame:
    """The hotel CSV drop as a typed table, registered as an external table."""
    if register:
        return catalog.register_table(spark, database, "hotel", csv_folder, "csv", HOTEL,
                                      options=dict(HOTEL_CSV_OPTIONS))
    return read_hotels_csv(spark, csv_folder, HOTEL)


def load_bookings_avro(spark: SparkSession, avro_folder: str, register: bool = True,
                       database: str = DATABASE) -> DataFrame:
    """The booking Avro drop read with the 20-field reader schema, registered as an external table."""
    reader_schema = avro_reader_schema()
    if register:
        return catalog.register_table(spark, database, "bookings", avro_folder, AVRO, BOOKING,
                                      options={"avroSchema": reader_schema})
    return read_avro(spark, avro_folder, reader_schema_json=reader_schema)


def load_weather_by_day(spark: SparkSession, raw: DataFrame, out: str, dynamic: bool = False) -> None:
    """Write readings into ``out`` laid out by day, without Fahrenheit.

    With ``dynamic``, only the days present in ``raw`` are replaced; otherwise
    the whole table is. A null day goes to the default partition folder.
    """
    rows = raw.select("lng", "lat", "avg_tmpr_c", DAY)
    write_partitioned(rows, out, [DAY], fmt="parquet", mode="overwrite", dynamic_overwrite=dynamic)


def read_weather_by_day(spark: SparkSession, out: str) -> DataFrame:
    """The by-day table; the day stays a string (declared, not inferred)."""
    return spark.read.schema(WEATHER_BY_DAY).parquet(out)


def weather_day(spark: SparkSession, by_day: str, day: str) -> DataFrame:
    """One day's readings; the filter on the partition column prunes to that day's folder."""
    return read_weather_by_day(spark, by_day).where(F.col(DAY) == F.lit(day))


def read_raw_weather(spark: SparkSession, path: str) -> DataFrame:
    """Raw readings from Parquet files with the declared five-column schema; ``path``
    may be a glob such as ``weather/*/*/*/*.parquet`` for files nested by date."""
    return spark.read.schema(WEATHER).parquet(path)


def ingest_weather_by_day(spark: SparkSession, folder: str, out: str | None = None,
                          raw_path: str | None = None, database: str = DATABASE) -> DataFrame:
    """Raw weather readings (declared five-column schema) into the by-day table,
    with the raw and by-day tables registered in the catalog. ``raw_path`` (a
    path or glob) defaults to the folder's weather table."""
    raw_path = raw_path or table_path(folder, "weather")
    raw = read_raw_weather(spark, raw_path)
    out = out or new_work_dir(spark, "weather_by_day")
    load_weather_by_day(spark, raw, out)
    catalog.register_table(spark, database, "weather", raw_path, "parquet", WEATHER)
    catalog.register_table(spark, database, "weather_by_day", out, "parquet", WEATHER_BY_DAY, partition_by=[DAY])
    return spark.table(f"{database}.weather_by_day").select("lng", "lat", "avg_tmpr_c", DAY)


def reload_weather_days(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load 2016's readings, then reload December 2016 onwards; only reloaded days are replaced."""
    raw = Tables(spark, folder).weather
    out = out or new_work_dir(spark, "weather_by_day")
    load_weather_by_day(spark, raw.where(F.col(DAY).startswith("2016")), out)
    load_weather_by_day(spark, raw.where(F.col(DAY) >= F.lit("2016-12-01")), out, dynamic=True)
    return read_weather_by_day(spark, out)


def weather_day_slice(spark: SparkSession, folder: str, day: str = "2016-10-01",
                      by_day: str | None = None) -> DataFrame:
    """One day's readings from the by-day table, reading only that day's folder."""
    if by_day is None:
        by_day = new_work_dir(spark, "weather_by_day")
        load_weather_by_day(spark, Tables(spark, folder).weather, by_day)
    return weather_day(spark, by_day, day).select("lng", "lat", "avg_tmpr_c")


def publish_weather_day(spark: SparkSession, folder: str, day: str = "2016-10-01",
                        topic: Topic | None = None, by_day: str | None = None) -> DataFrame:
    """One day's readings published as JSON messages, Celsius as the temperature."""
    work = new_work_dir(spark, "publish_weather")
    if by_day is None:
        by_day = f"{work}/weather_by_day"
        load_weather_by_day(spark, Tables(spark, folder).weather, by_day)
    topic = topic or Topic(WEATHER_TOPIC, path=f"{work}/topic")
    rows = weather_day(spark, by_day, day).select(
        F.col("avg_tmpr_c").alias("temperature"), "lng", "lat", F.col(DAY).alias("weather_date"))
    publish(as_records(rows, encode("temperature", "lng", "lat", "weather_date")), topic)
    return _read_published(spark, topic, rows.schema)


def publish_hotels(spark: SparkSession, folder: str, n: int = 100, topic: Topic | None = None) -> DataFrame:
    """The first ``n`` hotels by id published as JSON messages with all seven fields."""
    topic = topic or Topic(HOTEL_TOPIC, path=new_work_dir(spark, "publish_hotels"))
    rows = Tables(spark, folder).hotels.select(*HOTEL.fieldNames()).orderBy("id").limit(n)
    publish(as_records(rows, encode(*HOTEL.fieldNames())), topic)
    return _read_published(spark, topic, HOTEL)


def enrich_weather_topic(spark: SparkSession, folder: str, topic: Topic | None = None) -> DataFrame:
    """Every raw reading published with its geohash cell, as the daily weather job reads it."""
    topic = topic or Topic(WEATHER_TOPIC, path=new_work_dir(spark, "enrich_weather"))
    rows = Tables(spark, folder).weather.select(
        "lng", "lat", F.col(DAY).alias("weather_date"), geohash("lng", "lat").alias("geoHash"),
        F.col("avg_tmpr_c").alias("temperature"))
    publish(as_records(rows, encode(*rows.columns)), topic)
    return _read_published(spark, topic, rows.schema)


def enrich_hotel_topic(spark: SparkSession, folder: str, topic: Topic | None = None) -> DataFrame:
    """Every hotel published with its geohash cell, as the occupancy and hotel weather jobs read it."""
    topic = topic or Topic(HOTEL_TOPIC, path=new_work_dir(spark, "enrich_hotels"))
    rows = Tables(spark, folder).hotels.withColumn("geoHash", geohash("longitude", "latitude"))
    publish(as_records(rows, encode(*HOTEL_MESSAGE_GEO.fieldNames())), topic)
    return _read_published(spark, topic, HOTEL_MESSAGE_GEO)


CHANGE_FIELDS = ("name", "country", "city", "address", "geoHash")


def publish_hotel_changes(spark: SparkSession, folder: str, topic: Topic | None = None, quarantine: str | None = None) -> DataFrame:
    """Hotels of the list that are new or differ from their newest message, published to the hotel topic.

    Returns each published hotel with its ``change`` (``new`` or ``changed``) and
    the partition and offset of its message. Rows that agree in all fields count
    as one; hotels whose rows don't agree are written to ``quarantine`` instead.
    Hotels without id are left out.
    """
    work = new_work_dir(spark, "hotel_changes")
    topic = topic or Topic(HOTEL_TOPIC, path=f"{work}/topic")
    listed = (Tables(spark, folder).hotels.where(F.col("id").isNotNull()).withColumn("geoHash", geohash("longitude", "latitude"))
              .select("id", F.struct(*CHANGE_FIELDS).alias("hotel")))
    hotels = listed.groupBy("id").agg(F.min("hotel").alias("hotel"), F.max("hotel").alias("other"))
    agree = F.col("hotel").eqNullSafe(F.col("other"))
    (listed.join(hotels.where(~agree).select("id"), "id", "left_semi").distinct().select("id", "hotel.*")
     .write.mode("overwrite").parquet(quarantine or f"{work}/quarantine"))
    known = newest_hotels(read_topic(spark, topic)).select("id", F.struct(*CHANGE_FIELDS).alias("known"))
    change = F.when(F.col("known").isNull(), "new").when(~F.col("known").eqNullSafe(F.col("hotel")), "changed")
    changes = f"{work}/changes"
    (hotels.where(agree).select("id", "hotel").join(known, "id", "left")
     .withColumn("change", change).where("change IS NOT NULL").select("id", "change", "hotel.*").write.parquet(changes))
    changed = spark.read.parquet(changes)
    publish(as_records(changed, encode(*HOTEL_MESSAGE_GEO.fieldNames())), topic)
    return changed.join(newest_hotels(read_topic(spark, topic)).select("id", "partition", "offset"), "id")


def _read_published(spark: SparkSession, topic: Topic, schema) -> DataFrame:
    msgs = read_topic(spark, topic).select(decode(schema).alias("m"), F.col("value").cast("string").alias("value"))
    return msgs.select(*[F.col("m").getField(c).alias(c) for c in schema.fieldNames()], "value")


def register_tables(spark: SparkSession, hotel_csv: str, booking_avro: str, weather_parquet: str,
                    database: str = DATABASE) -> DataFrame:
    """Create the database and register the external hotel (CSV), booking (Avro, reader
    schema) and raw weather (Parquet) tables over their folders, replacing earlier
    registrations; one row per table with its location and row count."""
    specs = [
        ("hotel", hotel_csv, "csv", HOTEL, dict(HOTEL_CSV_OPTIONS)),
        ("bookings", booking_avro, AVRO, BOOKING, {"avroSchema": avro_reader_schema()}),
        ("weather", weather_parquet, "parquet", WEATHER, None),
    ]
    out = None
    for name, path, fmt, schema, options in specs:
        catalog.drop_table(spark, database, name)
        df = catalog.register_table(spark, database, name, path, fmt, schema, options=options)
        one = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(database).alias("database"), F.lit(name).alias("table"), F.lit(path).alias("location"), "rows")
        out = one if out is None else out.unionByName(one)
    return out
