"""The booking ledger, the search for the nearest measuring point and the check-in forecast on rows made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from innsight.operators.forecast import checkin_forecast
from innsight.operators.nearest import measuring_points, nearest_points
from innsight.plans.ledger import LEDGER, load_delivery, read_ledger
from innsight.schemas import BOOKING


def bookings(spark, *rows):
    """Bookings with the given id, hotel and check-in, all else null."""
    given = spark.createDataFrame(rows, "id long, hotel_id long, srch_ci string")
    return given.selectExpr(*[c if c in given.columns else f"CAST(NULL AS {BOOKING[c].dataType.simpleString()}) AS {c}"
                              for c in BOOKING.fieldNames()])


def files(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_ledger_holds_each_booking_once_and_leaves_other_months_alone(spark, work):
    path = f"{work}/ledger"
    assert read_ledger(spark, path).count() == 0
    first = [(1, 7, "2017-01-05"), (1, 7, "2017-01-05"), (2, None, "2017-02-01"), (3, 7, None), (4, 7, "2017-02-30")]
    assert load_delivery(spark, bookings(spark, *first), path) == 3
    before = files(path)
    assert load_delivery(spark, bookings(spark, *first), path) == 0
    assert files(path) == before
    assert load_delivery(spark, bookings(spark, *first, (5, 8, "2017-02-09")), path) == 1
    kept = {f for f in before if "date_month=2" not in f}
    assert kept and kept < files(path) and not (before - kept) & files(path)
    assert load_delivery(spark, bookings(spark, (6, 8, "n/a")), path) == 1
    found = read_ledger(spark, path)
    assert found.schema == LEDGER
    assert sorted((r["id"], r["date_year"], r["date_month"]) for r in found.collect()) == [
        (1, 2017, 1), (2, 2017, 2), (3, None, None), (4, None, None), (5, 2017, 2), (6, None, None)]


def plain_km(a, b, c, d):
    u, v = ((math.cos(math.radians(p)) * math.cos(math.radians(q)), math.cos(math.radians(p)) * math.sin(math.radians(q)),
             math.sin(math.radians(p))) for p, q in ((a, b), (c, d)))
    return 2 * 6371 * math.atan2(math.dist(u, v), math.dist(u, [-x for x in v]))


def test_nearest_point_equals_brute_force(spark):
    rng = random.Random(4)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    places += [(90.0, 0.0), (-90.0, 50.0), (0.0, 180.0), (0.0, 0.0), (10.0, -179.99)]
    spread = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(100)] + [(10.0, 179.99), (90.0, 12.0)]
    crowd = [(40 + rng.random() / 50, 20 + rng.random() / 50) for _ in range(200)]
    positions = spark.createDataFrame(places, "latitude double, longitude double")
    for points in (spread + crowd, crowd, [(0.0, -0.5)]):
        readings = [(la, ln, 1.0) for la, ln in points] + [(points[0][0], points[0][1], 2.0), (5.0, 5.0, None),
                                                           (91.0, 5.0, 1.0), (None, 5.0, 1.0)]
        found = nearest_points(positions, measuring_points(
            spark.createDataFrame(readings, "lat double, lng double, avg_tmpr_c double"))).collect()
        assert sorted((r["latitude"], r["longitude"]) for r in found) == sorted(places)
        for r in found:
            here, there = (r["latitude"], r["longitude"]), (r["point_lat"], r["point_lng"])
            assert abs(r["distance_km"] - min(plain_km(*here, *p) for p in points)) < 1e-6
            assert abs(r["distance_km"] - plain_km(*here, *there)) < 1e-6
            assert r["readings"] == (2 if there == points[0] else 1)
    assert nearest_points(positions, measuring_points(spark.createDataFrame(
        [], "lat double, lng double, avg_tmpr_c double"))).count() == 0


def test_forecast_learns_only_from_the_past(spark):
    rows = [(i, 1, f"{year}-{month:02d}-11") for year in (2015, 2016) for month in range(1, 13) for i in range(month)]
    rows += [(1, 2, "2016-05-01"), (2, 2, "2016-13-01"), (3, 3, "2017-01-05"), (4, None, "2016-05-01"), (5, 4, "0001-01-01")]
    later = [(9, 1, "2017-01-31")] * 5 + [(9, 2, "2017-03-01"), (9, 1, "2017-04-01")]

    def run(data):
        return {(r["hotel_id"], r["month"]): (r["expected"], r["actual"])
                for r in checkin_forecast(bookings(spark, *data), "2017-01-01").collect()}

    plain, more = run(rows), run(rows + later)
    months = [dt.date(2017, m, 1) for m in (1, 2, 3)]
    assert set(plain) == set(more) == {(h, m) for h in (1, 2, 4) for m in months}
    assert {k: round(e, 9) for k, (e, _) in plain.items()} == {k: round(e, 9) for k, (e, _) in more.items()}
    assert all(e >= 0 for e, _ in plain.values()) and plain[1, months[0]][0] < plain[1, months[2]][0]
    assert [more[1, m][1] for m in months] == [5, 0, 0] and more[2, months[2]][1] == 1
    assert checkin_forecast(bookings(spark, (1, 1, "2018-01-01")), "2017-01-01").count() == 0


def test_forecast_beats_repeating_the_year_before(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/bookings.parquet")
    days = rows.selectExpr("hotel_id", "try_to_date(srch_ci, 'yyyy-MM-dd') AS day").where("day >= '2016-10-01' AND day < '2017-01-01'")
    before = {(r[0], r[1]): r[2] for r in days.selectExpr("hotel_id", "date(add_months(trunc(day, 'month'), 12)) AS month")
              .groupBy("hotel_id", "month").count().collect()}
    found = checkin_forecast(rows, "2017-10-01").collect()
    error = sum(abs(r["expected"] - r["actual"]) for r in found)
    assert error < 0.9 * sum(abs(before.get((r["hotel_id"], r["month"]), 0) - r["actual"]) for r in found)
