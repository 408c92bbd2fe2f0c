"""Column functions: strict days, stay classes, message decoding, tick lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from innsight.functions.dates import day_state, parse_day, parse_utc_time
from innsight.functions.messages import decimal_value, decoded_fields
from innsight.functions.stays import most_popular_count, most_popular_type, stay_class
from innsight.functions.ticks import is_wellformed, tick_symbol, tick_time, tick_value
from innsight.operators.ticks import parse_ticks
from innsight.schemas import HOTEL_MESSAGE, WEATHER_MESSAGE


@pytest.mark.parametrize("text,expected", [
    ("2017-02-28", dt.date(2017, 2, 28)),
    ("2016-02-29", dt.date(2016, 2, 29)),
    ("2017-02-30", None), ("2016-13-01", None), ("n/a", None), ("TBD", None), ("", None),
    ("01/08/2017", None), ("2017/08/01", None), ("0000-00-00", None), (None, None),
])
def test_parse_day_is_strict(spark, text, expected):
    got = spark.createDataFrame([(text,)], "s string").select(parse_day("s").alias("d")).first().d
    assert got == expected


def test_days_and_times_read_as_by_their_formats_without_a_formatter(spark):
    days = ["2017-02-28", "2017-02-28\n", " 2017-02-28", "2017-02-28 ", "2017-2-28", "2017-02-8 ", "2017-02-8T", "2017-02", "2017",
            "0000-01-01", "0001-01-01", "9999-12-31", "2017-02-28T00", "+2017-02-28", "1900-02-29", "２017-02-28", "2017-00-10"]
    times = [f"{d} {t}" for d in ("2017-03-12", "2017-02-30", "0000-01-01", "0001-01-01")
             for t in ("02:30:00", "23:59:59", "24:00:00", "12:60:00", "12:00:60", "1:00:00", "12:00", "12:00:00.5", "12:00:00Z", "12:00:00 ")]
    df = spark.createDataFrame([(t,) for t in days + times], "s string")
    got = df.select("s", F.unix_date(parse_day("s")).alias("day"), F.unix_micros(parse_utc_time("s")).alias("time"),
                    F.unix_date(F.try_to_date("s", "yyyy-MM-dd")).alias("day_by_format"),
                    F.unix_micros(F.try_to_timestamp(F.concat("s", F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))).alias("time_by_format")).collect()
    assert [(r.s, r.day, r.time) for r in got] == [(r.s, r.day_by_format, r.time_by_format) for r in got]
    plan = df.select(parse_day("s"), parse_utc_time("s"))._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" not in plan.lower()


def test_day_state(spark):
    df = spark.createDataFrame([("2017-01-01",), (None,), ("2017-02-30",)], "s string")
    assert [r.st for r in df.select(day_state("s").alias("st")).collect()] == ["ok", "missing", "malformed"]


def test_parse_utc_time_ignores_session_zone(spark):
    df = spark.createDataFrame([("2017-03-14 05:12:37",), ("bad",), (None,)], "s string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.t for r in df.select(F.unix_timestamp(parse_utc_time("s")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1489468357, None, None]


@pytest.mark.parametrize("nights,cls", [
    (-1, "erroneous_data"), (0, "erroneous_data"), (31, "erroneous_data"), (1, "short_stay"),
    (2, "standard_stay"), (7, "standard_stay"), (8, "standard_extended_stay"), (14, "standard_extended_stay"),
    (15, "long_stay"), (30, "long_stay"), (None, None),
])
def test_stay_class_ranges(spark, nights, cls):
    df = spark.createDataFrame([(nights,)], "n int")
    assert df.select(stay_class(F.col("n")).alias("c")).first().c == cls


@pytest.mark.parametrize("counts,top,name", [
    ((0, 2, 2, 0, 2), 2, "short_stay"),
    ((0, 0, 0, 0, 0), 0, "erroneous_data"),
    ((1, 1, 3, 3, 0), 3, "standard_stay"),
    ((0, 0, 0, 0, 5), 5, "long_stay"),
])
def test_most_popular_ties_go_to_earlier_class(spark, counts, top, name):
    cols = ["a", "b", "c", "d", "e"]
    df = spark.createDataFrame([counts], ", ".join(f"{c} long" for c in cols))
    r = df.withColumn("t", most_popular_count(cols)).select(
        "t", most_popular_type(cols, F.col("t")).alias("n")).first()
    assert (r.t, r.n) == (top, name)


def test_message_decoding_edges(spark):
    # Made-up message values covering the decoding rules.
    values = ['{"id":1,"name":"a"}', '{"id":"1","name":"b"}', '{"Id":1}', 'nope', '', None,
              '{"id": 5, "name": "x"', '{"id":2,"name":"c","extra":true}']
    df = spark.createDataFrame([(v.encode() if v is not None else None,) for v in values], "value binary")
    got = [(r.id, r.name) for r in df.select(*decoded_fields(HOTEL_MESSAGE)).collect()]
    assert got == [(1, "a"), (None, "b"), (None, None), (None, None), (None, None), (None, None),
                   (None, None), (2, "c")]


def test_temperature_counts_only_numbers(spark):
    values = ['{"temperature": 2.5}', '{"temperature": "4"}', '{"temperature": "n/a"}',
              '{"temperature": null}', '{}', '{"temperature": "NaN"}', '{"temperature": -3}']
    df = spark.createDataFrame([(v.encode(),) for v in values], "value binary")
    got = [r.v for r in df.select(*decoded_fields(WEATHER_MESSAGE))
           .select(decimal_value("temperature").alias("v")).collect()]
    assert got == [2.5, 4.0, None, None, None, None, -3.0]


@pytest.mark.parametrize("line,ok", [
    ("1488360600482,ZPN,95.48", True), ("1488360600482,ZPN,95", True),
    ("", False), ("DDHT,1488361295391,62.28", False), ("1488365536623,QGFJ", False),
    ("1488365695240;QWH;65.36", False), ("x1488366093783,NZHW,85.03", False),
    ("1488366182327,ZPN,n/a", False), ("1488366182327,,1.0", False), ("1,A,2,3", False),
])
def test_tick_line_shapes(spark, line, ok):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(is_wellformed("line").alias("ok")).first().ok is ok


def test_tick_fields(spark):
    df = spark.createDataFrame([("1488360600482,ZPN,95.48",)], "line string")
    r = df.select(F.unix_millis(tick_time("line")).alias("ms"), tick_symbol("line").alias("s"),
                  tick_value("line").alias("v")).first()
    assert (r.ms, r.s, r.v) == (1488360600482, "ZPN", 95.48)


def test_tick_parse_fail_mode_stops_and_drop_mode_goes_on(spark):
    lines = spark.createDataFrame([(0, "1000,A,1.5"), (0, "oops")], "arrival int, line string")
    assert parse_ticks(lines, "drop").count() == 1
    with pytest.raises(Exception, match="malformed tick line"):
        parse_ticks(lines).collect()
