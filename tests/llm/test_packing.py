"""Packing: buckets against all possible boundaries, batches within their budget."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.llm.packing import best_buckets, length_buckets, pack
from innsight.llm.text import file_order


@pytest.mark.parametrize("seed", range(5))
def test_buckets_have_the_least_padding(seed):
    rng = np.random.default_rng(seed)
    lengths = np.sort(rng.choice(100, 9, replace=False))
    docs = rng.integers(1, 20, 9)
    found = best_buckets(lengths, docs, docs * lengths, 4)
    least = min(sum(d * (lengths[min(c for c in (*cut, 8) if c >= i)] - lengths[i]) for i, d in enumerate(docs))
                for cut in combinations(range(8), 3))
    assert sum(b.padding for b in found) == least
    assert sum(b.docs for b in found) == docs.sum() and found[-1].length == lengths[-1]


def test_batches(spark):
    docs = spark.range(5000).select("id", F.when(F.col("id") != 9, F.col("id") % 300).alias("n"), F.lit(0).alias("_row"))
    docs = docs.unionByName(spark.createDataFrame([(-1, 90_000, 0)], docs.schema))
    rows = pack(docs, F.col("n"), buckets=5, token_budget=1000, part_rows=500).collect()
    assert len(rows) == 5001 and {len(r) for r in rows} == {4}
    batches = {}
    for r in rows:
        assert r["pack"]["tokens"] == (r["n"] or 0) <= r["pack"]["length"]
        batches.setdefault(r["pack"]["batch"], []).append(r["pack"])
    for batch in batches.values():
        assert len({p["length"] for p in batch}) == 1
        assert sorted(p["slot"] for p in batch) == list(range(len(batch)))
        assert len(batch) * batch[0]["length"] <= 1000 or len(batch) == 1
    assert sum(r["pack"]["length"] for r in rows) < 1.3 * sum(r["pack"]["tokens"] for r in rows)


def test_all_batches_but_a_buckets_last_are_full(spark):
    docs = spark.range(20_000).select("id", (F.col("id") % 8 + 1).alias("n"))
    packed = pack(docs, F.col("n"), buckets=2, token_budget=8000, part_rows=300)
    batches = packed.groupBy("pack.length", "pack.batch").count().collect()
    for length in {r["length"] for r in batches}:
        sizes = sorted(r["count"] for r in batches if r["length"] == length)
        assert len(sizes) > 1 and set(sizes[1:]) == {8000 // length} and sizes[0] <= 8000 // length


def test_classes_stay_few_and_exact_for_short_lengths(spark):
    docs = spark.range(200_000).withColumn("id", F.col("id") * 1000)
    assert sum(b.docs for b in length_buckets(docs, F.col("id"))) == 200_000
    short = length_buckets(spark.range(60), F.col("id"), 60)
    assert len(short) == 60 and not any(b.padding for b in short)


def test_empty_table_and_only_empty_documents(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")
    assert pack(docs.limit(0), F.length("text")).count() == 0
    assert {r["pack"]["tokens"] for r in pack(docs, F.length("text")).collect()} == {0}


def test_documents_keep_the_order_of_their_files(spark, work):
    spark.range(30_000).select("id", (F.col("id") % 7 + 1).alias("n"), F.lit(1).alias("pack")).repartitionByRange(4, "id") \
        .sortWithinPartitions("id").write.parquet(work)
    docs = spark.read.parquet(work)
    found = pack(docs, F.col("n"), buckets=3, token_budget=500, order=file_order(docs)).select("id", "pack.*").collect()
    assert len(found) == 30_000
    by_bucket = {}
    for r in found:
        bucket, batch = map(int, r["batch"].split("-"))
        by_bucket.setdefault(bucket, []).append((batch, r["slot"], r["id"]))
    assert len(by_bucket) == 3
    for places in by_bucket.values():
        ids = [i for *_, i in sorted(places)]
        assert ids == sorted(ids)


def test_length_is_computed_once(spark):
    docs = spark.createDataFrame([("a b",), ("c",)], "text string").repartition(2)
    plan = pack(docs, F.regexp_count("text", F.lit("[a-z]")))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[a-z]") == 1


def test_rows_without_files_have_no_file_order(spark):
    assert file_order(spark.range(3)) is None
