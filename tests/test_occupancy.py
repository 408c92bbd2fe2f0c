"""Idle days, check-ins and clean bookings, against worked examples and a brute force."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as hs
from pyspark.sql import Window
from pyspark.sql import functions as F

from innsight.functions.dates import parse_day
from innsight.operators import bookings as bk
from innsight.operators import occupancy as occ
from innsight.operators.expand import repeat_rows
from innsight.plans.occupancy import read_clean_bookings, write_clean_bookings
from innsight.schemas import BOOKING
from innsight.streaming.runner import session_settings

# Worked example: (hotel, check-in, check-out) in 2017; made up for the test.
EXAMPLE = [
    (1, "2017-01-01", "2017-01-03"), (1, "2017-01-05", "2017-01-06"), (1, "2017-01-06", "2017-01-20"),
    (1, "2017-01-08", "2017-01-09"), (1, "2017-01-12", "2017-01-13"),
    (2, None, "2017-02-01"), (2, "2017-02-04", "2017-02-05"),
    (3, "2017-03-01", "2017-03-02"), (3, "2017-03-05", None), (3, "2017-03-10", "2017-03-11"),
    (4, None, None),
    (5, "bad", "2017-04-02"),
]
EXPECTED = {1: (5, 5), 2: (3, 1), 3: (0, 2), 5: (0, 1)}


def bookings_df(spark, triples):
    rows = [(i, None, None, None, None, None, None, None, None, None, None, None, ci, co,
             None, None, None, None, None, h) for i, (h, ci, co) in enumerate(triples)]
    return spark.createDataFrame(rows, BOOKING)


def brute_stats(bookings):
    """Idle days by a plain per-hotel window over every row."""
    w = Window.partitionBy("hotel_id").orderBy(F.col("srch_ci").asc_nulls_first(), F.col("srch_co").asc_nulls_first())
    d = F.datediff(parse_day("srch_ci"), parse_day(F.lag("srch_co").over(w)))
    return (bookings.where(F.col("hotel_id").isNotNull())
            .withColumn("gap", F.when(d > 0, d).otherwise(0))
            .where(F.col("srch_ci").isNotNull() & F.col("srch_co").isNotNull())
            .groupBy("hotel_id").agg(F.sum("gap").alias("idle_days"), F.count("*").alias("checkin_count")))


def as_dict(df):
    return {r.hotel_id: (r.idle_days, r.checkin_count) for r in df.collect()}


def test_worked_example(spark):
    b = bookings_df(spark, EXAMPLE)
    assert as_dict(occ.hotel_stats(b)) == EXPECTED


def test_gaps_sum_to_idle_days(spark):
    b = bookings_df(spark, EXAMPLE)
    gaps = occ.idle_gaps(b).groupBy("hotel_id").agg(F.sum("gap").alias("g"), F.count("*").alias("n"))
    assert {r.hotel_id: (r.g, r.n) for r in gaps.collect()} == EXPECTED
    first = occ.idle_gaps(b).where("hotel_id = 1 AND srch_ci = '2017-01-12'").first()
    assert (first.prev_checkout, first.gap) == ("2017-01-09", 3)


def test_clean_bookings_keep_eleven_with_two_null_partitions(spark, work):
    b = bookings_df(spark, EXAMPLE)
    write_clean_bookings(bk.clean_bookings(b, occ.hotel_stats(b)), work)
    clean = read_clean_bookings(spark, work)
    assert clean.count() == 11
    assert clean.where(F.col("date_year").isNull()).count() == 2
    assert bk.clean_rejects(b, occ.hotel_stats(b)).count() == 1


def _random_bookings(seed, n, hotels=4):
    rnd = random.Random(seed)
    days = ["2017-01-0%d" % d for d in range(1, 10)] + [None, "bad", "2017-02-30", ""]
    return [(rnd.choice([*range(hotels), None]), rnd.choice(days), rnd.choice(days)) for _ in range(n)]


def test_matches_brute_force_on_random_rows_with_repeats(spark):
    for seed in range(4):
        triples = _random_bookings(seed, 300)
        triples += triples[:50]  # repeated records
        b = bookings_df(spark, triples)
        assert as_dict(occ.hotel_stats(b)) == as_dict(brute_stats(b))


def test_matches_brute_force_on_odd_rows(spark, odd):
    b = spark.read.parquet(f"{odd}/bookings.parquet")
    assert as_dict(occ.hotel_stats(b)) == as_dict(brute_stats(b))


def test_hot_hotel_and_hot_key(spark):
    """One hotel and one (check-in, check-out) pair holding most rows."""
    triples = [(7, "2017-05-01", "2017-05-03")] * 3000 + [(7, "2017-05-02", "2017-04-30")] * 500
    triples += [(8, "2017-05-01", "2017-05-02"), (7, None, "2017-05-09")]
    b = bookings_df(spark, triples)
    assert as_dict(occ.hotel_stats(b)) == as_dict(brute_stats(b))
    gaps = occ.idle_gaps(b)
    assert gaps.count() == 3501
    assert gaps.groupBy("hotel_id").agg(F.sum("gap")).orderBy("hotel_id").collect() == \
        [tuple(r) for r in brute_stats(b).select("hotel_id", "idle_days").orderBy("hotel_id").collect()]


def test_repeat_rows_chunks(spark):
    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 0), ("d", 7)], "k string, n long")
    out = repeat_rows(df, "n", chunk_rows=3)
    assert sorted((r.k, r.c) for r in out.groupBy("k").agg(F.count("*").alias("c")).collect()) == \
        [("a", 10), ("b", 1), ("d", 7)]


def test_top_hotels_ranks_ties_by_id(spark):
    stats = spark.createDataFrame([(3, 1, 5), (1, 2, 5), (2, 0, 9)], "hotel_id long, idle_days long, checkin_count long")
    got = [(r.rank, r.hotel_id) for r in occ.top_hotels(stats, 2).collect()]
    assert got == [(1, 2), (2, 1)]


def test_stats_plan_has_no_single_partition_exchange(spark, sf0001):
    b = spark.read.parquet(f"{sf0001}/bookings.parquet")
    plan = occ.hotel_stats(b)._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "ReadSchema: struct<srch_ci:string,srch_co:string,hotel_id:bigint>" in plan


def test_idle_days_property_against_brute_force(spark):
    """Generated bookings (few hotels, a small calendar, malformed and missing
    dates, repeats) give the brute-force answer, whatever their order."""
    day = hs.sampled_from(["2017-01-01", "2017-01-02", "2017-01-04", "2017-01-09", None, "x", "2017-02-31"])
    booking = hs.tuples(hs.sampled_from([1, 2, None]), day, day)

    @settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
    @given(hs.lists(booking, min_size=1, max_size=40))
    def check(triples):
        b = bookings_df(spark, triples)
        assert as_dict(occ.hotel_stats(b)) == as_dict(brute_stats(b))
        assert as_dict(occ.hotel_stats(bookings_df(spark, list(reversed(triples))))) == as_dict(brute_stats(b))

    check()


def test_busy_hotels_bookings_are_dealt_over_tasks(spark):
    """Bookings made up for the test: one hotel holds nearly all."""
    made = spark.range(400).select("id", F.when(F.col("id") < 390, 1).otherwise(F.col("id")).alias("hotel_id"),
                                   F.lit("2017-01-05").alias("srch_ci"), F.lit("2017-01-06").alias("srch_co"))
    made = made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in BOOKING.fields])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, settings):
        tasks = (bk.clean_bookings(made, occ.hotel_stats(made)).where("hotel_id = 1")
                 .groupBy(F.spark_partition_id().alias("task")).count().collect())
    assert sum(r["count"] for r in tasks) == 390
    assert len(tasks) > 2 and max(r["count"] for r in tasks) < 300


def test_hotel_stats_read_each_day_once(spark):
    rows = [(7, "2017-01-01", "2017-01-03"), (7, "2017-01-05", "2017-01-06"), (7, "2017-01-05", "2017-01-06"), (7, "2017-01-09", None)]
    stats = occ.hotel_stats(spark.createDataFrame(rows, "hotel_id long, srch_ci string, srch_co string"))
    assert [tuple(r) for r in stats.collect()] == [(7, 2, 3)]
    assert stats._jdf.queryExecution().optimizedPlan().toString().upper().count("RLIKE") == 2


def test_nights_are_not_spread_out_before_they_are_added_up(spark):
    rows = [(7, "2017-01-01", "2017-01-31", 1, 2, None), (7, "2017-01-01", "2017-01-03", 2, 1, 1), (7, "2017-01-03", "2017-01-04", None, 3, 0),
            (7, "2017-02-10", "2017-02-11", 1, 1, 1), (7, "2017-02-11", "2017-02-11", 1, 1, 1), (7, "2017-03-01", "2017-04-01", 1, 1, 1),
            (8, "2017-01-02", "2017-01-03", 1, 1, 0), (8, None, "2017-01-03", 1, 1, 0), (None, "2017-01-02", "2017-01-03", 1, 1, 0)]
    stays = spark.createDataFrame(rows, "hotel_id long, srch_ci string, srch_co string, srch_rm_cnt int, srch_adults_cnt int, srch_children_cnt int")
    nights = occ.nightly_occupancy(stays)
    found = {(r["hotel_id"], str(r["night"])): (r["stays"], r["rooms"], r["guests"]) for r in nights.collect()}
    january = {(7, f"2017-01-{d:02d}"): (1, 1, 2) for d in range(4, 31)}
    assert found == january | {(7, "2017-01-01"): (2, 3, 4), (7, "2017-01-02"): (2, 3, 4), (7, "2017-01-03"): (2, 1, 5),
                               (7, "2017-02-10"): (1, 1, 2), (8, "2017-01-02"): (1, 1, 1)}
    plan = nights._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("explode(sequence") < plan.index("Aggregate")  # the plan's last steps come first
