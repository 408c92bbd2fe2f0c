"""Streaming jobs: late data per output mode, replay-safe snapshots, stream equals
batch across micro-batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.operators.stays import merged_profile
from innsight.operators.weather import daily_weather, decode_hotels, hotel_weather
from innsight.schemas import DAILY_WEATHER, MESSAGE_RECORD, SEEDED_BOOKING
from innsight.sources.files import AVRO
from innsight.sources.snapshots import SnapshotSink, read_newest_snapshot
from innsight.sources.topics import Topic, read_topic, read_topic_stream
from innsight.streaming import stays as ss
from innsight.streaming import ticks as st
from innsight.streaming import weather as sw
from innsight.streaming.runner import run_to_end

from conftest import rows

EPOCH = dt.datetime(1970, 1, 1)


def _files(folder):
    out = set()
    for root, _d, names in os.walk(folder):
        out |= {os.path.join(root, n) for n in names if n.endswith(".parquet") and not n.startswith(("_", "."))}
    return out


def land(df, folder, sub=""):
    """Append ``df`` as one file to ``folder`` with a modification time newer than all before."""
    before = _files(folder) if os.path.isdir(folder) else set()
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{sub}" if sub else folder)
    stamp = time.time() - 1000 + len(before)
    for f in _files(folder) - before:
        os.utime(f, (stamp, stamp))


# Late-data fixture: deliveries of (epoch ms, value); made up for the test.
DELIVERIES = [[(1000, 1), (9000, 2)], [(21000, 4)], [(2000, 8), (22000, 16)], [(3000, 32), (31000, 64)]]


def land_ticks(spark, folder, deliveries, first=0):
    for i, batch in enumerate(deliveries, start=first):
        lines = spark.createDataFrame([(f"{ms},A,{v}",) for ms, v in batch], "line string")
        land(lines, folder, f"arrival={i}")


def secs(df, col="window_start"):
    return {int((r[col] - EPOCH).total_seconds()): r["sum"] for r in df.collect()}


def test_update_mode_drops_late_ticks(spark, work):
    land_ticks(spark, f"{work}/in", DELIVERIES)
    run_to_end(st.start_changelog(spark, st.read_tick_deliveries(spark, f"{work}/in"), f"{work}/ck", f"{work}/log"))
    log = st.read_changelog(spark, f"{work}/log")
    per_arrival = {}
    for r in log.collect():
        per_arrival.setdefault(r.arrival, {})[int((r.window_start - EPOCH).total_seconds())] = r["sum"]
    assert per_arrival == {0: {0: 3.0}, 1: {20: 4.0}, 2: {20: 20.0}, 3: {30: 64.0}}
    assert secs(st.final_values(log)) == {0: 3.0, 20: 20.0, 30: 64.0}
    logged = st.read_changelog(spark, f"{work}/log", with_batch_id=True)
    assert secs(st.final_values(logged)) == {0: 3.0, 20: 20.0, 30: 64.0}


def test_append_mode_emits_closed_windows_once(spark, work):
    land_ticks(spark, f"{work}/in", DELIVERIES)
    out = f"{work}/out"
    run_to_end(st.start_append(spark, st.read_tick_deliveries(spark, f"{work}/in"), f"{work}/ck", out))
    assert secs(spark.read.schema(st.WINDOW_SUMS).parquet(out)) == {0: 3.0, 20: 20.0}


def test_complete_mode_keeps_late_ticks(spark, work):
    land_ticks(spark, f"{work}/in", DELIVERIES)
    run_to_end(st.start_complete(spark, st.read_tick_deliveries(spark, f"{work}/in"), f"{work}/ck", f"{work}/snap"))
    assert secs(st.read_complete(spark, f"{work}/snap")) == {0: 43.0, 20: 20.0, 30: 64.0}


def test_tick_restart_keeps_watermark_and_state(spark, work):
    land_ticks(spark, f"{work}/in", DELIVERIES[:2])

    def lines():
        return st.read_tick_deliveries(spark, f"{work}/in")

    run_to_end(st.start_changelog(spark, lines(), f"{work}/ck", f"{work}/log"))
    land_ticks(spark, f"{work}/in", DELIVERIES[2:], first=2)
    run_to_end(st.start_changelog(spark, lines(), f"{work}/ck", f"{work}/log"))
    assert secs(st.final_values(st.read_changelog(spark, f"{work}/log"))) == {0: 3.0, 20: 20.0, 30: 64.0}


def test_snapshot_replay_replaces_and_empty_snapshot_reads_empty(spark, work):
    sink = SnapshotSink(work, fmt="parquet")
    schema = "k string, v long"
    sink(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    sink(spark.createDataFrame([("a", 5)], schema), 0)
    s = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    assert [tuple(r) for r in read_newest_snapshot(spark, work, s, fmt="parquet").collect()] == [("a", 5)]
    sink(spark.createDataFrame([], schema), 1)
    assert read_newest_snapshot(spark, work, s, fmt="parquet").count() == 0


def test_nothing_committed_reads_empty(spark, work):
    assert read_newest_snapshot(spark, work, DAILY_WEATHER).count() == 0


def _weather_records(spark, items, start_offset):
    # Made-up weather messages: (geohash, day, temperature JSON text).
    recs = [(None, ('{"geoHash":"%s","weather_date":"%s","temperature":%s}' % m).encode(), "weather", 0,
             start_offset + i, dt.datetime(2017, 1, 1), 0) for i, m in enumerate(items)]
    return spark.createDataFrame(recs, MESSAGE_RECORD)


def test_daily_mean_that_falls_to_zero_disappears(spark, work):
    topic = Topic("weather", path=f"{work}/feed")
    land(_weather_records(spark, [("u4pr", "2016-10-01", "2.0"), ("u4ps", "2016-10-01", "1")], 0), topic.path)
    land(_weather_records(spark, [("u4pr", "2016-10-01", "-2.0"), ("u4ps", "2016-10-01", "\"n/a\"")], 2), topic.path)
    run_to_end(sw.start_daily_weather(spark, read_topic_stream(spark, topic, 1), f"{work}/ck", f"{work}/snap"))
    got = {(r.geoHash, r.averageTemperature) for r in sw.read_daily_weather(spark, f"{work}/snap").collect()}
    assert got == {("u4ps", 1.0)}


def test_daily_weather_stream_equals_batch_across_restart(spark, work, sf0001):
    feed = spark.read.parquet(f"{sf0001}/weather_feed.parquet")
    topic = Topic("weather", path=f"{work}/feed")
    cut = feed.agg(F.max("offset")).first()[0] // 2
    for lo, hi in [(0, cut // 2), (cut // 2, cut)]:
        land(feed.where((F.col("offset") >= lo) & (F.col("offset") < hi)), topic.path)
    run_to_end(sw.start_daily_weather(spark, read_topic_stream(spark, topic, 1), f"{work}/ck", f"{work}/snap"))
    land(feed.where(F.col("offset") >= cut), topic.path)
    run_to_end(sw.start_daily_weather(spark, read_topic_stream(spark, topic, 1), f"{work}/ck", f"{work}/snap"))
    assert rows(sw.read_daily_weather(spark, f"{work}/snap")) == rows(daily_weather(read_topic(spark, topic)))
    assert rows(sw.read_daily_weather(spark, f"{work}/snap")) == rows(daily_weather(feed))


def test_merged_profile_stream_counts_baseline_once(spark, work):
    # Baseline (0, 3, 1, 0, 0); new stays of 2, 5 and 7 nights with 0, 1 and no children.
    base = (11, 0, 3, 1, 0, 0, 3, "short_stay")
    seeded = [base + (11, 1, "2017-05-01", "2017-05-03", 0),
              base + (11, 2, "2017-05-01", "2017-05-06", 1),
              base + (11, 3, "2017-06-01", "2017-06-08", None)]
    df = spark.createDataFrame(seeded, SEEDED_BOOKING)
    folder = f"{work}/seeded"
    for r in seeded:
        df.where(F.col("user_id") == r[9]).write.mode("append").format(AVRO).save(folder)
    run_to_end(ss.start_merged(spark, ss.seeded_stream(spark, folder, 1), f"{work}/ck", f"{work}/snap"))
    got = ss.read_merged(spark, f"{work}/snap").first()
    assert (got.erroneous_data, got.short_stay, got.standard_stay, got.standard_extended_stay, got.long_stay) == \
        (0, 3, 4, 0, 0)
    assert (got.children_cnt, got.with_children) == (1, True)
    assert (got.most_popular_stay_cnt_new, got.most_popular_stay_type_new) == (4, "standard_stay")
    assert rows(merged_profile(df)) == rows(ss.read_merged(spark, f"{work}/snap"))


def test_running_hotel_join_picks_up_newer_daily_snapshot(spark, work, sf0001):
    feed = spark.read.parquet(f"{sf0001}/weather_feed.parquet")
    hotels = spark.read.parquet(f"{sf0001}/hotel_feed.parquet")
    wtopic, htopic = Topic("weather", path=f"{work}/wfeed"), Topic("hotels", path=f"{work}/hfeed")
    cut = feed.agg(F.max("offset")).first()[0] // 2
    hcut = hotels.agg(F.max("offset")).first()[0] // 2

    def daily_run():
        run_to_end(sw.start_daily_weather(spark, read_topic_stream(spark, wtopic), f"{work}/wck", f"{work}/daily"))
        return sw.read_daily_weather(spark, f"{work}/daily")

    def hotel_run():
        run_to_end(sw.start_hotel_weather_newest(spark, read_topic_stream(spark, htopic), f"{work}/daily",
                                                 f"{work}/hck", f"{work}/hw"))

    land(feed.where(F.col("offset") < cut), wtopic.path)
    first_daily = daily_run()
    first_hotels = hotels.where(F.col("offset") < hcut)
    land(first_hotels, htopic.path)
    hotel_run()
    land(feed.where(F.col("offset") >= cut), wtopic.path)
    second_daily = daily_run()
    second_hotels = hotels.where(F.col("offset") >= hcut)
    land(second_hotels, htopic.path)
    hotel_run()
    want = hotel_weather(decode_hotels(first_hotels, keep=()), first_daily).unionByName(
        hotel_weather(decode_hotels(second_hotels, keep=()), second_daily))
    assert rows(sw.read_hotel_weather_batches(spark, f"{work}/hw")) == rows(want)
