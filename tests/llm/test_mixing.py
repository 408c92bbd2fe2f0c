"""Mixing: targets by hand, shares and budget of the mix."""

import math
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from innsight.llm.mixing import TICKS, mix, mixed, repeating_weights, target_sizes
from innsight.llm.text import row_hash


def targets(spark, sizes, weights, share, rounds=2):
    df = repeating_weights(spark.createDataFrame(sizes, "source string, source_size long"), weights)
    return {r["source"]: r["target"] for r in target_sizes(df, share, rounds).collect()}


def test_targets_share_the_excess_by_weight(spark):
    # 300 words to share 5:2:1. "a" would get 187.5 and stops at 20; the other 280 go 2:1, where "b" stops at 100.
    found = targets(spark, [("a", 10), ("b", 50), (None, 140)], (5, 2, 1), 1.5)
    assert found == {"a": 20.0, "b": 100.0, None: pytest.approx(180.0)}


def test_weights_repeat_and_null_comes_last(spark):
    found = targets(spark, [("a", 100), ("B", 100), ("é", 100), (None, 100)], (3, 1), 0.5)
    assert found == {"B": 75.0, "a": 25.0, "é": 75.0, None: 25.0}


def test_everything_when_the_share_is_all_it_can_take(spark):
    assert targets(spark, [("a", 10), ("b", 0)], (1,), 2.0) == {"a": 20.0, "b": 0.0}


@pytest.fixture
def docs(spark):
    # One source holds most rows; sizes from 0 to 6, some null; columns named like those the mix adds.
    return spark.range(6000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 10 < 6, "big").when(F.col("id") % 10 < 8, "mid")
        .when(F.col("id") % 10 < 9, "small").alias("source"),
        F.when(F.col("id") % 7 > 0, F.col("id") % 7).alias("size"), F.lit("own").alias("target"), F.lit(1).alias("mix_"))


def test_each_source_gets_its_target(docs):
    taken = mix(docs, F.col("size"), (5, 2, 1), 1.5).withColumn("taken", F.size("mix.times") * F.col("mix.size"))
    rows = taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("mix.target").alias("target"),
                                       F.max(F.size("mix.times")).alias("most")).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["taken"] == pytest.approx(r["target"], rel=0.01) and r["most"] <= 2
    again = mix(docs.repartition(7), F.col("size"), (5, 2, 1), 1.5)
    assert again.select("doc_id", F.size("mix.times")).exceptAll(taken.select("doc_id", F.size("mix.times"))).count() == 0


def test_small_sources_beside_large_ones_get_their_target(spark):
    # Two large sources, one of a single document, and one whose last document may be its longest; both go round twice.
    docs = spark.range(40_000).select("id", F.concat(F.lit("large"), F.col("id") % 2).alias("source"), F.lit(10).alias("size"))
    small = spark.createDataFrame([(-1, "one", 400), (-2, "two", 900), (-3, "two", 100)], docs.schema)
    taken = mix(docs.unionByName(small), F.col("size"), (1,), 1.5).where("id < 0")
    assert {r["id"]: len(r["mix"]["times"]) for r in taken.collect()} == {-1: 2, -2: 2, -3: 2}


def test_mix_keeps_shares_from_its_start(docs):
    order = mixed(docs, F.col("size"), (5, 2, 1), 1.5)
    assert order.schema == docs.schema
    rows = order.collect()
    assert sum(r["size"] or 0 for r in rows) <= 1.5 * sum(r["size"] or 0 for r in docs.collect())

    def big_share(part):
        return sum(r["size"] or 0 for r in part if r["source"] == "big") / sum(r["size"] or 0 for r in part)

    assert big_share(rows[:len(rows) // 4]) == pytest.approx(big_share(rows), abs=0.03)


def test_null_sources_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, None, 3), (1, None, 3), (2, "a", None)], "doc_id long, source string, size long")
    assert sorted(map(tuple, mixed(docs, F.col("size"), share=1.0).collect()), key=repr) == [
        (1, None, 3), (1, None, 3), (2, "a", None)]
    assert mixed(docs.limit(0), F.col("size")).count() == 0


def test_column_named_like_the_result_is_replaced(spark, docs):
    named = docs.withColumn("mix", F.lit("old")).withColumn("_queue", F.lit(1))
    found = mix(named, F.lit(3), (5, 2, 1), 1.5)
    assert found.columns == named.columns and found.schema["mix"].dataType.typeName() == "struct"
    assert found.count() == docs.count()


def test_mix_equals_a_plain_queue(spark):
    docs = spark.range(300).select("id", F.when(F.col("id") % 10 > 0, F.concat(F.lit("s"), F.col("id") % 10 % 4)).alias("source"),
                                   (F.col("id") * 37 % 90).alias("size"))
    found = {r["id"]: r["mix"] for r in mix(docs, F.col("size"), (5, 2, 1), 1.5).collect()}
    queues = {}
    for r in docs.withColumn("ticket", F.xxhash64(F.lit(0), row_hash(docs))).collect():
        queues.setdefault(r["source"], []).append((r["ticket"] % 2 ** 64, r["id"], r["size"]))
    copies = []
    for queue in queues.values():
        sent, target = 0, found[queue[0][1]]["target"]
        for _ in range(2):
            for _, doc, size in sorted(queue):
                sent += size
                copies.append((math.ceil(sent / target * TICKS * (1 - 1e-12)), sent / target, doc, size))
    budget, total, times = 1.5 * sum(size for *_, size in copies) / 2, 0, {doc: [] for doc in found}
    for _, step in groupby(sorted(copies), key=lambda c: c[0]):
        step = list(step)
        total += sum(size for *_, size in step)
        if total > budget * (1 + 1e-12):
            break
        for _, time, doc, _ in step:
            times[doc].append(time)
    assert {doc: m["times"] for doc, m in found.items()} == {doc: pytest.approx(t) for doc, t in times.items()}
