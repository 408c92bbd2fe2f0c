"""Results written out by hand for small inputs. All bookings and messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from innsight.functions.ticks import is_wellformed
from innsight.operators import bookings as bk
from innsight.operators import occupancy as occ
from innsight.operators import stays as st
from innsight.operators import weather as wx
from innsight.plans import occupancy, weather
from innsight.plans.ticks import TickRun
from innsight.schemas import BOOKING
from innsight.sources.batch_log import BatchLog
from innsight.sources.catalog import drop_table
from innsight.sources.files import AVRO
from innsight.sources.snapshots import SnapshotSink, read_newest_snapshot
from innsight.sources.topics import Topic, read_topic_stream
from innsight.streaming import stays as ss
from innsight.streaming import weather as sw
from innsight.streaming.runner import run_to_end, session_settings

DAY, MORNING = dt.date, dt.datetime(2017, 3, 1, 9, 30)
RECORD = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")


def bookings(spark, rows, columns="hotel_id srch_ci srch_co srch_rm_cnt srch_adults_cnt srch_children_cnt date_time"):
    """Booking records with the given columns, all others null."""
    names = columns.split()
    full = [tuple(dict(zip(names, r)).get(f.name) for f in BOOKING.fields) for r in rows]
    return spark.createDataFrame(full, BOOKING)


def messages(spark, values, topic="weather"):
    rows = [(None, bytearray(json.dumps(v).encode()), topic, 0, i, MORNING + dt.timedelta(minutes=i), 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD)


def found(df):
    return sorted(map(tuple, df.collect()), key=repr)


READINGS = [("aaaa", 1.1), ("aaaa", 2.2), ("aaaa", -3.3), ("bbbb", 0.1), ("bbbb", 0.2), ("bbbb", None), ("cccc", 1e30), ("dddd", -1.0)]


def test_mean_of_exactly_zero_is_dropped_however_the_feed_is_cut(spark, work):
    feed = messages(spark, [{"weather_date": "2017-01-01", "geoHash": g, "temperature": t} for g, t in READINGS])
    expected = [("2017-01-01", "bbbb", pytest.approx(0.15, abs=1e-15)), ("2017-01-01", "cccc", 1e30)]
    assert found(wx.daily_weather(feed)) == expected
    for cut in ("offset < 2", "offset >= 2"):
        feed.where(cut).write.mode("append").parquet(f"{work}/feed")
        records = read_topic_stream(spark, Topic("weather", path=f"{work}/feed"), max_per_trigger=1)
        run_to_end(sw.start_daily_weather(spark, records, f"{work}/checkpoint", f"{work}/daily"))
    assert found(sw.read_daily_weather(spark, f"{work}/daily")) == expected


def test_replayed_batch_is_published_once(spark, work):
    topic = Topic("daily", path=f"{work}/topic")
    sums = spark.createDataFrame([("aaaa", "2017-01-01", 6.0, 2), ("bbbb", "2017-01-01", 0.0, 1)],
                                 "geoHash string, weather_date string, reading_sum double, reading_count long")
    sink = sw.DailyWeatherSink(f"{work}/snapshots", topic)
    for batch in (0, 1, 1):
        sink(sums, batch)
    assert found(sw.read_published_daily(spark, topic)) == [("2017-01-01", "aaaa", 3.0, "aaaa", 1)]
    assert sw.read_published_daily(spark, topic, last_batch_only=False).count() == 2


def test_current_hotels_take_the_newest_message(spark):
    feed = messages(spark, [{"id": 1, "name": "Old", "country": "X"}, {"id": "1", "name": "Quoted"}, {"id": 2, "name": "B"},
                            {"id": 1, "name": "New", "geoHash": "gggg"}, None], topic="hotels")
    rows = wx.newest_hotels(feed).select("id", "name", "country", "geoHash", "offset")
    assert found(rows) == [(1, "New", None, "gggg", 3), (2, "B", None, None, 2)]


STAYS = [(7, "2017-03-01", "2017-03-03", 1, 2, None), (7, "2017-03-01", "2017-03-03", 1, 2, None), (7, "2017-03-02", "2017-03-03", 2, 1, 3),
         (7, "2017-03-05", "2017-03-05", 1, 1, 1), (7, "2017-03-01", "2017-04-01", 1, 1, 1), (7, "2017-02-30", "2017-03-02", 1, 1, 1),
         (None, "2017-03-01", "2017-03-02", 1, 1, 1), (8, "2017-03-01", "2017-03-31", None, None, None)]


def test_nightly_occupancy(spark):
    rows = occ.nightly_occupancy(bookings(spark, STAYS))
    assert found(rows.where("hotel_id = 7")) == [(7, DAY(2017, 3, 1), 2, 2, 4), (7, DAY(2017, 3, 2), 3, 4, 8)]
    assert rows.where("hotel_id = 8 AND stays = 1 AND rooms = 0 AND guests = 0").count() == 30


def test_month_counts_of_clean_bookings(spark):
    b = bookings(spark, STAYS + [(9, None, None)])
    counts = bk.counts_per_month(b, occ.hotel_stats(b), ["hotel_id", "date_year", "date_month"])
    assert found(counts) == [(7, 2017, 3, 5), (7, None, None, 1), (8, 2017, 3, 1)]


def test_baseline_and_temperature_reports_weigh_counted_stays(spark):
    b = bookings(spark, STAYS)
    hotels = spark.createDataFrame([(7, "2017-03-01", 4.0, "Rome", "Italy"), (7, "2017-03-02", 7.0, "Rome", "Italy")],
                                   "idPk long, weatherDate string, averageTemperature double, city string, country string")
    enriched = wx.enriched_counts(bk.counted_stays(b).join(occ.hotel_stats(b), "hotel_id"), hotels)
    assert found(wx.warm_day_checkins_by_city(enriched)) == [("Rome", "2017-03-01", 3, 4.0), ("Rome", "2017-03-02", 1, 7.0)]
    assert found(wx.checkins_by_temperature_band(enriched)) == [("Italy", 0.0, 3, 4.0), ("Italy", 5.0, 1, 7.0)]
    row = st.stay_baseline(enriched).first()
    assert (row["group_hotel_id"], row["durationSum"]) == (7, 2 + 2 + 1 + 31)
    assert sum(row[c] for c in st.COUNT_COLS) == 4


def test_weather_of_whole_stays(spark):
    b = bookings(spark, [(1, *STAYS[0][:3]), (2, *STAYS[0][:3]), (3, 7, "2017-03-05", "2017-03-05"), (4, 7, "2017-03-01", "2017-04-01"),
                         (5, 7, "2017-03-03", "2017-03-04"), (6, None, "2017-03-01", "2017-03-03"), (7, 8, "2017-03-01", "2017-03-03")],
                 "id hotel_id srch_ci srch_co")
    hotels = spark.createDataFrame([(7, "aaaa"), (7, "aaaa"), (7, "bbbb"), (8, None), (None, "aaaa")], "id long, geoHash string")
    daily = spark.createDataFrame([("2017-03-01", "aaaa", 4.0), ("2017-03-03", "aaaa", 7.0), ("2017-03-02", "bbbb", 1.0),
                                   ("2017-02-28", "aaaa", 90.0), ("n/a", "aaaa", 90.0)],
                                  "weatherDate string, geoHash string, averageTemperature double")
    stay = (7, "2017-03-01", "2017-03-03")
    assert found(wx.stay_weather(b, hotels, daily)) == [
        (1, *stay, "aaaa", 2, 5.5, 4.0, 7.0), (1, *stay, "bbbb", 1, 1.0, 1.0, 1.0), (2, *stay, "aaaa", 2, 5.5, 4.0, 7.0),
        (2, *stay, "bbbb", 1, 1.0, 1.0, 1.0), (5, 7, "2017-03-03", "2017-03-04", "aaaa", 1, 7.0, 7.0, 7.0)]


@pytest.mark.parametrize("job", [occupancy.checkins_by_hotel_month, occupancy.bookings_per_month, weather.warm_day_checkins_by_city,
                                 weather.checkins_by_temperature_band])
def test_counts_join_no_single_bookings(spark, sf0001, job):
    """Every branch that reads bookings aggregates them before its first join."""
    plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan()

    def scans(node, joined):
        joined = joined or node.nodeName() == "Join"
        if node.nodeName() == "Aggregate":
            joined = False
        if node.children().isEmpty():
            return [joined] if "srch_ci" in node.toString() else []
        return [s for k in range(node.children().size()) for s in scans(node.children().apply(k), joined)]

    assert scans(plan, False) and not any(scans(plan, False))


def test_booking_windows_as_a_stream(spark, work):
    at = ["2017-01-01 10:01:00", "2017-01-01 10:09:59", "2017-01-01 10:12:00", None, "2017-01-01 10:12:30", "2017-01-01 12:00:00"]
    rows = bookings(spark, [(7, "2017-03-01", "2017-03-03", 1, 1, 0, t) for t in at] + [(None, None, None, 1, 1, 0, at[0])])
    for cut in ("date_time IS NULL OR date_time < '2017-01-01 10:12:15'", "date_time >= '2017-01-01 10:12:15'"):
        rows.where(cut).repartition(2).write.mode("append").format(AVRO).save(f"{work}/landing")
        stream = ss.read_avro_stream(spark, f"{work}/landing", BOOKING, bytes_per_trigger=1 << 30)
        run_to_end(ss.start_booking_windows(spark, stream, f"{work}/checkpoint", f"{work}/log"))
    counts = ss.read_booking_windows(spark, f"{work}/log")
    total = sum(F.col(c) for c in st.COUNT_COLS)
    assert found(counts.select(F.date_format("window_start", "HH:mm"), total)) == [("10:00", 2), ("10:10", 2), ("12:00", 1)]
    assert found(counts) == found(st.counts_by_booking_window(rows))


def test_newest_booking_windows_are_found_without_sorting(spark, work):
    start, end = dt.datetime(2017, 1, 1, 10), dt.datetime(2017, 1, 1, 10, 10)
    for batch_id, counts in enumerate([(0, 1, 0, 0, 0), (0, 1, 2, 0, 0)]):
        BatchLog(f"{work}/log")(spark.createDataFrame([(7, start, end, *counts)], ss.BOOKING_WINDOW), batch_id)
    newest = ss.read_booking_windows(spark, f"{work}/log")
    assert found(newest.select(*st.COUNT_COLS)) == [(0, 1, 2, 0, 0)]
    assert "SortAggregate" not in newest._jdf.queryExecution().executedPlan().toString()


def test_tick_sums_from_text_files(spark, work):
    start = 1_488_360_600_000
    deliveries = ([f"{start},A,0.1", f"{start + 1},B,0.2", "", f"{start + 10_000},A,5", "922337203685477599,A,1.0"],
                  [f"{start + 30_000},A,1"], [f"{start + 2},A,100", f"{start + 30_000},A,2"])
    for arrival, lines in enumerate(deliveries):
        df = spark.createDataFrame([(x,) for x in lines], "value string")
        df.coalesce(1).write.text(f"{work}/ticks/arrival={arrival}")
    sums = TickRun(spark, f"{work}/ticks", work=f"{work}/run", text=True).sums()
    assert [r["sum"] for r in sums.orderBy("window_start").collect()] == [0.3, 5.0, 3.0]


def test_tick_times_out_of_range_are_malformed(spark):
    lines = ["922337203685477599,A,1.0", "253402300799999,A,1.0", "253402300800000,A,1.0", "-62135596800001,A,1", "0,A,1"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in df.select(is_wellformed("line")).collect()] == [False, True, False, False, True]


def test_year_without_bookings_has_no_rows(spark, sf0001):
    assert occupancy.bookings_of_year(spark, sf0001, year=1999).count() == 0


def test_busy_hotel_is_dealt_over_tasks(spark):
    current = bookings(spark, [(7, "2017-03-01", f"2017-03-{2 + i % 20:02d}") for i in range(500)] + [(9, None, None)])
    current = current.withColumn("user_id", F.pmod(F.monotonically_increasing_id(), F.lit(997)).cast("int"))
    baseline = spark.createDataFrame([(7, *[1] * 6, "short_stay"), (8, *[2] * 6, "long_stay")],
                                     ", ".join(f"{c} {'string' if c.endswith('type') else 'long'}" for c in st.BASELINE_COLS))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}):
        plain = found(st.seeded_bookings(current, baseline))
        salted = st.seeded_bookings(current, st.salted_baseline(baseline, 16), salts=16)
        assert salted.select(F.spark_partition_id()).distinct().count() > 1
        assert found(salted) == plain and len(plain) == 500


def test_sink_keeps_the_newest_snapshots(spark, work):
    sink = SnapshotSink(f"{work}/kept", fmt="parquet", keep=2)
    for batch in (0, 1, 1, 2, 3):
        sink(spark.range(batch), batch)
    assert read_newest_snapshot(spark, f"{work}/kept", spark.range(1).schema, "parquet").count() == 3
    left = spark.read.parquet(f"{work}/kept/batch_id=*").select(F.input_file_name().alias("file"))
    assert {r["file"].split("batch_id=")[1][0] for r in left.collect()} == {"2", "3"}


def test_idle_gaps_of_repeated_and_null_dates(spark):
    rows = [(7, None, "2017-03-02"), (7, "2017-03-05", "2017-03-06"), (7, "2017-03-05", "2017-03-06"), (7, "2017-03-05", None),
            (7, "2017-03-09", "2017-03-10"), (None, "2017-03-01", "2017-03-02")]
    gaps = occ.idle_gaps(bookings(spark, rows))
    assert found(gaps) == [(7, "2017-03-05", "2017-03-06", "2017-03-06", 0), (7, "2017-03-05", "2017-03-06", None, 0),
                           (7, "2017-03-09", "2017-03-10", "2017-03-06", 3)]
    assert gaps._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
