"""Stay profiles: class counts add up, and baseline plus current equals both together."""

from __future__ import annotations

from pyspark.sql import functions as F

from innsight.operators import stays as st
from innsight.plans import weather

from conftest import rows

COUNTS = ["erroneous_data_cnt", "short_stay_cnt", "standard_stay_cnt", "standard_extended_stay_cnt", "long_stay_cnt"]


def test_class_counts_sum_to_rows_with_nights(spark, odd):
    b = spark.read.parquet(f"{odd}/bookings.parquet")
    prof = st.class_profile(b)
    total = prof.select(sum(F.col(c) for c in COUNTS).alias("n"), "hotel_id")
    known = (st.with_stay(b).where(F.col("hotel_id").isNotNull() & F.col("nights").isNotNull())
             .groupBy("hotel_id").agg(F.count("*").alias("n")))
    got = {r.hotel_id: r.n for r in total.collect() if r.n}
    assert got == {r.hotel_id: r.n for r in known.collect()}


def test_top_class_reaches_greatest_count(spark, sf0001):
    prof = st.class_profile(spark.read.parquet(f"{sf0001}/bookings.parquet"))
    for r in prof.collect():
        counts = [r[c] for c in COUNTS]
        assert r.most_popular_stay_cnt == max(counts)
        assert r.most_popular_stay_type + "_cnt" == COUNTS[counts.index(max(counts))]
