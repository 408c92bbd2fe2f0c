"""Loading drops (CSV, Avro, by-day weather), catalog tables and publishing."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from innsight.plans import ingest
from innsight.schemas import BOOKING, HOTEL, NARROW_BOOKING
from innsight.sources.files import AVRO, write_hotels_csv

from conftest import rows

# Hotel rows with awkward text; made up for the test.
AWKWARD_HOTELS = [
    (1, 'Hotel "Quoted", Inn', "Ventuland", " torzenia", "1 Main St\\", 1.5, -2.25),
    (2, "Back\\slash \\\"mix\"", "RINBRA", "Rinbra ", None, None, None),
    (3, "Café 東京 ホテル", None, "Kyoto", "", 35.0, 135.0),
    (4, "x" * 300, "A", "B", "addr, with comma", 0.0, 0.0),
]


def test_hotel_csv_round_trip_keeps_every_value(spark, work):
    df = spark.createDataFrame(AWKWARD_HOTELS, HOTEL)
    write_hotels_csv(df, f"{work}/csv")
    back = ingest.load_hotels_csv(spark, f"{work}/csv", register=False)
    assert sorted(tuple(r) for r in back.collect()) == sorted(AWKWARD_HOTELS)
    lines = [r[0] for r in spark.read.text(f"{work}/csv").collect()]
    assert '"3","Café 東京 ホテル",,"Kyoto","","35.0","135.0"' in lines


def test_hotel_csv_registered_as_external_table(spark, work, sf0001):
    hotels = spark.read.parquet(f"{sf0001}/hotels.parquet")
    write_hotels_csv(hotels, f"{work}/csv")
    table = ingest.load_hotels_csv(spark, f"{work}/csv")
    assert rows(table) == rows(hotels.select(*HOTEL.fieldNames()))
    assert spark.catalog.tableExists("hotel", ingest.DATABASE)


def test_bookings_avro_reader_schema_and_narrow_projection(spark, work, sf0001):
    b = spark.read.parquet(f"{sf0001}/bookings.parquet")
    b.write.format(AVRO).save(f"{work}/avro")
    full = ingest.load_bookings_avro(spark, f"{work}/avro", register=False)
    assert full.schema.fieldNames() == BOOKING.fieldNames()
    assert rows(full) == rows(b)
    narrow_cols = ["hotel_id", "user_id", "srch_ci", "srch_co", "srch_children_cnt"]
    narrow = spark.read.format(AVRO).schema(NARROW_BOOKING).load(f"{work}/avro")
    assert rows(narrow) == rows(b.select(*narrow_cols))


def test_reader_schema_is_all_nullable_unions():
    schema = json.loads(ingest.avro_reader_schema())
    assert [f["name"] for f in schema["fields"]] == BOOKING.fieldNames()
    assert all(f["type"][0] == "null" for f in schema["fields"])


def test_weather_by_day_layout_and_null_day(spark, work, odd):
    raw = spark.read.parquet(f"{odd}/weather.parquet")
    ingest.load_weather_by_day(spark, raw, f"{work}/by_day")
    back = ingest.read_weather_by_day(spark, f"{work}/by_day")
    assert dict(back.dtypes)["wthr_date"] == "string"
    assert rows(back) == rows(raw.select("lng", "lat", "avg_tmpr_c", "wthr_date"))


def test_reload_replaces_only_loaded_days_and_is_idempotent(spark, work, sf0001):
    raw = spark.read.parquet(f"{sf0001}/weather.parquet")
    first = ingest.reload_weather_days(spark, sf0001, out=f"{work}/t")
    want = rows(raw.where(F.col("wthr_date").isNotNull()).select("lng", "lat", "avg_tmpr_c", "wthr_date"))
    assert rows(first) == want
    ingest.load_weather_by_day(spark, raw.where(F.col("wthr_date") >= "2016-12-01"), f"{work}/t", dynamic=True)
    assert rows(ingest.read_weather_by_day(spark, f"{work}/t")) == want


def test_day_slice_reads_one_partition(spark, work, sf0001):
    raw = spark.read.parquet(f"{sf0001}/weather.parquet")
    ingest.load_weather_by_day(spark, raw, f"{work}/d")
    df = ingest.weather_day(spark, f"{work}/d", "2016-10-01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(wthr_date" in plan and "2016-10-01" in plan
    assert rows(df.select("lng", "lat", "avg_tmpr_c")) == rows(
        raw.where("wthr_date = '2016-10-01'").select("lng", "lat", "avg_tmpr_c"))


def test_publish_hotels_takes_first_hundred_by_id(spark, sf0001):
    got = ingest.publish_hotels(spark, sf0001, n=5)
    ids = sorted(r.id for r in got.collect())
    want = sorted(r.id for r in spark.read.parquet(f"{sf0001}/hotels.parquet").orderBy("id").limit(5).collect())
    assert ids == want
    assert all(json.loads(r.value)["id"] == r.id for r in got.collect())


def test_publish_weather_day_messages(spark, sf0001):
    got = ingest.publish_weather_day(spark, sf0001, day="2016-10-01")
    raw = spark.read.parquet(f"{sf0001}/weather.parquet").where("wthr_date = '2016-10-01'")
    assert rows(got.select("temperature", "lng", "lat", "weather_date")) == rows(
        raw.select(F.col("avg_tmpr_c").alias("temperature"), "lng", "lat", F.col("wthr_date").alias("weather_date")))
    assert all(set(json.loads(r.value)) <= {"temperature", "lng", "lat", "weather_date"} for r in got.collect())


def test_register_tables_lists_three_tables(spark, work, sf0001):
    write_hotels_csv(spark.read.parquet(f"{sf0001}/hotels.parquet"), f"{work}/h")
    spark.read.parquet(f"{sf0001}/bookings.parquet").write.format(AVRO).save(f"{work}/b")
    out = ingest.register_tables(spark, f"{work}/h", f"{work}/b", f"{sf0001}/weather.parquet")
    counts = {r.table: r.rows for r in out.collect()}
    assert counts == {"hotel": spark.read.parquet(f"{sf0001}/hotels.parquet").count(),
                      "bookings": spark.read.parquet(f"{sf0001}/bookings.parquet").count(),
                      "weather": spark.read.parquet(f"{sf0001}/weather.parquet").count()}


def test_raw_weather_read_from_nested_folders(spark, work, sf0001):
    raw = spark.read.parquet(f"{sf0001}/weather.parquet")
    early = F.coalesce(F.col("wthr_date") < "2017-01-01", F.lit(True))
    raw.where(early).write.parquet(f"{work}/nested/2016/all/days")
    raw.where(~early).write.parquet(f"{work}/nested/2017/all/days")
    got = ingest.read_raw_weather(spark, f"{work}/nested/*/*/*/*.parquet")
    assert rows(got) == rows(raw)


def test_published_hotels_round_trip(spark, odd):
    hotels = spark.read.parquet(f"{odd}/hotels.parquet")
    got = ingest.publish_hotels(spark, odd, n=1000)
    assert rows(got.drop("value")) == rows(hotels.select(*HOTEL.fieldNames()))
