"""Results kept up to date while input streams in: restarts, replays, late rows and bounded state."""

from __future__ import annotations

import datetime as dt
import os
import re
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.operators.occupancy import hotel_stats
from innsight.operators.stays import baseline_versions, class_profile, seeded_as_of
from innsight.operators.ticks import DROP, late_ticks, parse_ticks, price_bars
from innsight.operators.weather import daily_weather
from innsight.plans.ingest import enrich_hotel_topic, publish_hotel_changes
from innsight.schemas import BOOKING, ENRICHED_BOOKING, HOTEL, HOTEL_WEATHER, MESSAGE_RECORD, NARROW_BOOKING
from innsight.sources.batch_log import BatchLog
from innsight.sources.files import AVRO, read_avro
from innsight.sources.topics import Topic, as_records, publish, read_topic, read_topic_stream
from innsight.operators.weather import newest_hotels
from innsight.streaming import stays as ss
from innsight.streaming import ticks as st
from innsight.streaming import weather as sw
from innsight.streaming.occupancy import read_idle_days, read_idle_days_history, start_idle_days
from innsight.streaming.runner import run_to_end

from conftest import rows

NUMBER = T.StructType([T.StructField("x", T.LongType())])


def land(df, folder, fmt=AVRO):
    """Append ``df`` as one file that is newer than all in ``folder``."""
    def files():
        return {os.path.join(folder, n) for n in (os.listdir(folder) if os.path.isdir(folder) else []) if n.startswith("part-")}
    before = files()
    df.coalesce(1).write.mode("append").format(fmt).save(folder)
    for f in files() - before:
        os.utime(f, (time.time() + len(before),) * 2)


def bookings(spark, *made):
    """Bookings made up for the test, of (id, date_time, srch_ci, srch_co, hotel_id)."""
    at = [BOOKING.fieldNames().index(c) for c in ("id", "date_time", "srch_ci", "srch_co", "hotel_id")]
    records = []
    for values in made:
        record = [None] * len(BOOKING)
        for place, value in zip(at, values):
            record[place] = value
        records.append(tuple(record))
    return spark.createDataFrame(records, BOOKING)


# ---- log of micro-batches ----------------------------------------------------------

def numbers(spark, *xs):
    return spark.createDataFrame([(x,) for x in xs], NUMBER).repartition(3)


def test_compaction_changes_no_row(spark, work):
    log = BatchLog(work)
    for n in range(4):
        log(numbers(spark, n, 10 + n), n)
    early = log.read(spark, NUMBER)
    want = rows(early)
    log.compact(spark, NUMBER)
    assert rows(log.read(spark, NUMBER)) == rows(early) == want
    assert len(log.read(spark, NUMBER).inputFiles()) < len(early.inputFiles())
    log.compact(spark, NUMBER)
    log(numbers(spark, 99), 4)
    assert rows(log.read(spark, NUMBER)) == sorted([*want, (99, 4)], key=repr)


def test_replay_of_merged_micro_batch_replaces_its_rows(spark, work):
    log = BatchLog(work)
    for n in range(3):
        log(numbers(spark, n), n)
    log.compact(spark, NUMBER)
    log(numbers(spark, 7, 8), 2)
    want = [(0, 0), (1, 1), (7, 2), (8, 2)]
    assert rows(log.read(spark, NUMBER)) == want
    log.compact(spark, NUMBER)
    assert rows(log.read(spark, NUMBER)) == want
    log(numbers(spark, 5), 0)
    assert rows(log.read(spark, NUMBER)) == [(1, 1), (5, 0), (7, 2), (8, 2)]


def test_merge_stopped_halfway_is_not_read(spark, work, monkeypatch):
    log = BatchLog(work)
    log(numbers(spark, 1), 0)

    def stop(*_):
        raise InterruptedError
    monkeypatch.setattr(log, "_record", stop)
    with pytest.raises(InterruptedError):
        log.compact(spark, NUMBER)
    monkeypatch.undo()
    assert rows(log.read(spark, NUMBER)) == [(1, 0)]
    log.compact(spark, NUMBER)
    assert rows(log.read(spark, NUMBER)) == [(1, 0)]


# ---- two live streams --------------------------------------------------------------

def test_live_join_lets_go_of_rows_and_survives_a_restart(spark, work):
    def day(n):
        return str(dt.date(2017, 1, 1) + dt.timedelta(days=n))

    made, waiting = [], []
    for part in range(6):
        days = range(part * 10, part * 10 + 10)
        stays = spark.createDataFrame([(h, 1, day(n), day(n + 1), 0) for n in days for h in (1, 1, 2)] + [(1, 1, "n/a", None, 0)],
                                      NARROW_BOOKING)
        weather = spark.createDataFrame([("u", "n", "c", "t", "a", 1, day(n), float(n)) for n in days if n % 2] * 2, HOTEL_WEATHER)
        land(stays, f"{work}/b")
        land(weather, f"{work}/w")
        made += [(1, day(n), float(n)) for n in days if n % 2 for _ in range(4)]
        if part in (2, 5):  # started again for the second half
            query = run_to_end(ss.start_enriched_live(spark, ss.read_avro_stream(spark, f"{work}/b", NARROW_BOOKING, 1),
                                                      ss.read_avro_stream(spark, f"{work}/w", HOTEL_WEATHER, 1),
                                                      f"{work}/checkpoint", f"{work}/out"))
            waiting += [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
    found = read_avro(spark, f"{work}/out", schema=ENRICHED_BOOKING).select("hotel_id", "srch_ci", "averageTemperature")
    assert rows(found) == sorted(made, key=repr)
    assert max(waiting) < 6 * 40 / 2


# ---- processing time ---------------------------------------------------------------

def test_arrival_windows_follow_the_clock_and_add_up(spark, work):
    first = bookings(spark, (1, None, "2017-01-01", "2017-01-02", 5), (2, None, "2017-01-01", "2017-01-04", 5), (3, None, "x", None, None))
    second = bookings(spark, (4, None, "2017-05-01", "2017-05-02", 5), (5, None, None, None, 6))
    ticks = iter([1000.0, 1900.0])
    for part in (first, second):
        land(part, f"{work}/in")
        run_to_end(ss.start_arrival_windows(spark, ss.read_avro_stream(spark, f"{work}/in", BOOKING, 1), f"{work}/checkpoint",
                                            f"{work}/profile", clock=lambda n: next(ticks)))
    found = ss.read_arrival_windows(spark, f"{work}/profile").withColumn("start", F.unix_timestamp("window_start"))
    assert rows(found, ["hotel_id", "start", "durationSum", "short_stay_cnt", "standard_stay_cnt"]) == [
        (5, 1800, 1, 1, 0), (5, 600, 4, 1, 1), (6, 1800, None, 0, 0)]
    # Replayed later, a micro-batch keeps its first time and replaces its counts.
    ss.ArrivalProfileSink(f"{work}/profile", clock=lambda n: 9999.0)(first, 0)
    again = ss.read_arrival_windows(spark, f"{work}/profile").withColumn("start", F.unix_timestamp("window_start"))
    assert rows(again) == rows(found)
    summed = again.groupBy("hotel_id").agg(F.sum("short_stay_cnt").alias("n"))
    assert rows(summed) == rows(class_profile(first.unionByName(second)).select("hotel_id", F.col("short_stay_cnt").alias("n")))


# ---- weather changes ---------------------------------------------------------------

def weather_records(spark, day, *messages):
    """Weather messages made up for the test, of (cell, weather day, temperature)."""
    sent = dt.datetime(2017, 1, day, 12)
    values = [f'{{"geoHash":"{c}","weather_date":"{d}","temperature":{t}}}'.encode() for c, d, t in messages]
    return spark.createDataFrame([(None, bytearray(v), "weather", 0, 100 * day + k, sent, 0) for k, v in enumerate(values)],
                                 MESSAGE_RECORD)


def test_weather_changes_hold_only_what_changed(spark, work):
    parts = [weather_records(spark, 1, ("a", "d1", 4), ("b", "d1", -2), ("c", "d1", 1)),
             weather_records(spark, 2, ("a", "d1", -10), ("b", "d1", '"n/a"')),
             weather_records(spark, 3, ("a", "d1", 12), ("b", "d1", 8))]
    so_far = None
    for part in parts:
        so_far = part if so_far is None else so_far.unionByName(part)
        land(part, f"{work}/in", "parquet")
        run_to_end(sw.start_weather_changes(spark, read_topic_stream(spark, Topic("weather", path=f"{work}/in"), 1),
                                            f"{work}/checkpoint", f"{work}/log"))
        assert rows(sw.read_changed_weather(spark, f"{work}/log")) == rows(daily_weather(so_far))
    changes = sw.read_weather_changes(spark, f"{work}/log")
    # Without new input a last micro-batch may run, so the order counts, not the number.
    order = {n: k for k, n in enumerate(sorted({r["batch_id"] for r in changes.collect()}))}
    assert sorted((order[r["batch_id"]], r["geoHash"], r["change"], r["averageTemperature"]) for r in changes.collect()
                  if r["change"] == "set") == [(0, "a", "set", 4.0), (0, "c", "set", 1.0), (2, "a", "set", 2.0), (2, "b", "set", 3.0)]
    assert [(order[r["batch_id"]], r["geoHash"], r["averageTemperature"]) for r in changes.where("change = 'withdrawn'").collect()] == [(1, "a", None)]


# ---- idle days ---------------------------------------------------------------------

def test_idle_days_after_each_delivery_equal_those_of_all_bookings_so_far(spark, work):
    parts = [bookings(spark, (1, "2016-01-01 00:00:00", "2017-01-01", "2017-01-03", 1), (2, "2016-01-02 00:00:00", "2017-01-20", "2017-01-22", 1),
                      (3, None, "2017-01-01", "2017-01-02", 2)),
             bookings(spark, (4, "2016-02-01 00:00:00", "2017-01-10", "2017-01-12", 1), (4, "2016-02-01 00:00:00", "2017-01-10", "2017-01-12", 1)),
             bookings(spark, (5, "2016-03-01 00:00:00", None, "2017-01-12", 3), (6, "2016-03-01 00:00:00", "2017-03-01", "n/a", 2))]
    so_far = None
    for part in parts:
        so_far = part if so_far is None else so_far.unionByName(part)
        land(part, f"{work}/in")
        run_to_end(start_idle_days(spark, ss.read_avro_stream(spark, f"{work}/in", BOOKING, 1), f"{work}/checkpoint", f"{work}/idle"))
        assert rows(read_idle_days(spark, f"{work}/idle")) == rows(hotel_stats(so_far))
    history = read_idle_days_history(spark, f"{work}/idle")
    assert rows(history, ["batch_id", "hotel_id", "idle_days"]) == [(0, 1, 17), (0, 2, 0), (1, 1, 15), (2, 2, 58)]


# ---- baselines as of the booking ---------------------------------------------------

def test_each_booking_carries_the_newest_baseline_saved_before_it(spark):
    made = [(i, f"2016-{1 + i * 7 % 5:02d}-{1 + i % 28:02d} 10:00:00", "2017-01-01", f"2017-01-{2 + i % 9:02d}", i % 3 or None) for i in range(40)]
    made += [(90, "2016-03-01 00:00:00", "2017-01-01", "2017-01-02", 1), (91, None, "2017-01-01", "2017-01-02", 1), (92, "soon", None, None, 2),
             (93, "2016-05-09 00:00:00", "x", None, 7), (94, "2016-06-09 00:00:00", "x", None, 7)]
    df = bookings(spark, *made)
    want = []
    for i, booked, _, _, hotel in made:
        if hotel and booked and booked != "soon":
            month = booked[:7]
            before = [m for m in made if m[4] == hotel and m[1] and m[1][:7] < month]
            if before:
                nights = [int(co[-2:]) - 1 for _, _, ci, co, _ in before if ci != "x"]
                want.append((i, f"{month}-01", sum(nights) if nights else None, sum(n == 1 for n in nights)))
    found = seeded_as_of(df, baseline_versions(df)).withColumn("saved", F.date_format("baseline_time", "yyyy-MM-dd"))
    assert rows(found, ["id", "saved", "durationSum", "short_stay_cnt"]) == sorted(want, key=repr)


def test_booking_times_are_not_parsed_once_per_baseline_version(spark):
    """The search through the versions holds no parsing of the booking's time."""
    df = bookings(spark, *[(i, f"2016-0{1 + i}-02 10:00:00", "2017-01-01", "2017-01-02", 1) for i in range(5)])
    plan = seeded_as_of(df, baseline_versions(df))._jdf.queryExecution().optimizedPlan().toString()
    searches = re.findall(r"filter\(.*?lambdafunction\(\((.*?) <= (.*?)\), ", plan)
    assert searches and all("date_time" not in part for search in searches for part in search)


# ---- numbered topics ---------------------------------------------------------------

def test_published_messages_continue_their_offsets(spark, work):
    topic = Topic("t", path=work, partitions=3)
    for n in (50, 1, 70):
        publish(as_records(spark.range(n).repartition(5), F.col("id").cast("string")), topic)
    found = read_topic(spark, topic).collect()
    assert len(found) == 121
    for p in range(3):
        by_offset = sorted((r["offset"], r["timestamp"]) for r in found if r["partition"] == p)
        assert [o for o, _ in by_offset] == list(range(len(by_offset)))
        assert [t for _, t in by_offset] == sorted(t for _, t in by_offset)


def test_only_changed_hotels_are_published(spark, work):
    def hotels(*listed):
        df = spark.createDataFrame([(i, name, "c", "t", None, 10.0, 20.0) for i, name in listed], HOTEL)
        df.write.mode("overwrite").parquet(f"{work}/hotels.parquet")

    topic = Topic("hotels", path=f"{work}/topic")
    hotels((1, "one"), (2, None), (3, "three"))
    enrich_hotel_topic(spark, work, topic)
    enrich_hotel_topic(spark, work, topic)
    assert newest_hotels(read_topic(spark, topic)).count() == 3
    hotels((1, "one"), (1, "one"), (2, "two"), (3, "three"), (3, "drei"), (4, 'fo"ur\\'))
    found = publish_hotel_changes(spark, work, topic, f"{work}/quarantine")
    assert rows(found, ["id", "change", "name"]) == [(2, "changed", "two"), (4, "new", 'fo"ur\\')]
    assert rows(spark.read.parquet(f"{work}/quarantine"), ["id", "name"]) == [(3, "drei"), (3, "three")]
    assert rows(newest_hotels(read_topic(spark, topic)), ["id", "name"]) == [(1, "one"), (2, "two"), (3, "three"), (4, 'fo"ur\\')]
    assert publish_hotel_changes(spark, work, topic).count() == 0


# ---- ticks -------------------------------------------------------------------------

def test_late_ticks_come_out_across_a_restart(spark, work):
    deliveries = [["1000,A,1", "9000,A,2"], ["21000,A,4"], ["2000,A,8", "22000,A,16"], ["3000,A,32", "31000,A,64", "bad"]]
    lines = [spark.createDataFrame([(x,) for x in d], "line string") for d in deliveries]
    for half in (0, 2):
        for n in (half, half + 1):
            lines[n].coalesce(1).write.parquet(f"{work}/in/arrival={n}")
            time.sleep(0.05)
        run_to_end(st.start_late_ticks(spark, st.read_tick_deliveries(spark, f"{work}/in"), f"{work}/checkpoint", f"{work}/late"))
    whole = spark.createDataFrame([(n, x) for n, d in enumerate(deliveries) for x in d], "arrival int, line string")
    found = st.read_late_ticks(spark, f"{work}/late")
    assert rows(found) == rows(late_ticks(parse_ticks(whole, DROP)))
    assert found.count() == 2


def test_price_bars(spark):
    lines = ["1000,A,5", "1000,A,4", "2000,A,9", "3000,A,1", "3000,A,2", "25000,A,7", "1000,B,3"]
    bars = price_bars(parse_ticks(spark.createDataFrame([(0, x) for x in lines], "arrival int, line string"), DROP))
    assert rows(bars, ["symbol", "open", "high", "low", "close", "ticks", "previous_close"]) == [
        ("A", 4.0, 9.0, 1.0, 2.0, 5, None), ("A", 7.0, 7.0, 7.0, 7.0, 1, 2.0), ("B", 3.0, 3.0, 3.0, 3.0, 1, None)]
