"""Packing documents into batches of similar length, so that little is padding.

A batch is padded to its bucket's length. A histogram of all lengths decides
the buckets: dynamic programming finds the boundaries with the least padding
in total. Inside a bucket, documents fill batches up to a token budget. They
are numbered in parts, each going on where the one before ends, so a bucket is
spread over many tasks and only its last batch is not full.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.text import free_name, row_hash, saved

BUCKETS = 16
TOKEN_BUDGET = 65536
"""Padded tokens in a batch."""
PART_ROWS = 4096
"""Documents of a bucket that are numbered together, at most about so many..."""
PART_BATCHES = 64
"""... and filling about so many batches, which bounds a task also where documents are long."""


@dataclass(frozen=True)
class Bucket:
    length: int
    """Every document of the bucket is padded to this length."""
    docs: int
    padding: int


def _length_class(length: Column) -> Column:
    """``length`` rounded up to six significant bits, so there are only some hundred classes at any scale."""
    bits = F.greatest(F.ceil(F.log2(F.greatest(length, F.lit(1)))) - 6, F.lit(0)).cast("int")
    step = F.pow(F.lit(2.0), bits).cast("long")
    return F.ceil(length / step) * step


def best_buckets(lengths: np.ndarray, docs: np.ndarray, tokens: np.ndarray, buckets: int = BUCKETS) -> list[Bucket]:
    """The boundaries that minimise padding, by dynamic programming.

    ``lengths`` (ascending), ``docs`` and ``tokens`` hold each length class's
    longest document, number of documents and total tokens.
    """
    n, k = len(lengths), min(buckets, len(lengths))
    docs_to, tokens_to = np.concatenate(([0], np.cumsum(docs))), np.concatenate(([0], np.cumsum(tokens)))
    # padding[i, j]: of one bucket over classes i..j
    padding = (docs_to[1:] - docs_to[:-1, None]) * lengths - (tokens_to[1:] - tokens_to[:-1, None])
    padding = np.where(np.arange(n)[:, None] <= np.arange(n), padding.astype(float), np.inf)
    least, starts = padding[0] if n else padding, []
    for _ in range(1, k):
        total = np.concatenate(([np.inf], least[:-1]))[:, None] + padding
        starts.append(np.argmin(total, axis=0))
        least = total[starts[-1], np.arange(n)]
    found, end = [], n - 1
    for start in [*(s for s in reversed(starts)), None]:
        first = 0 if start is None else int(start[end])
        if n:
            found.append(Bucket(int(lengths[end]), int(docs_to[end + 1] - docs_to[first]), int(padding[first, end])))
        end = first - 1
    return found[::-1]


def length_buckets(docs: DataFrame, length: Column, buckets: int = BUCKETS) -> list[Bucket]:
    """The best buckets for all of ``docs``; only the histogram's few hundred rows leave the executors."""
    histogram = (docs.select(F.coalesce(length, F.lit(0)).cast("long").alias("n"))
                 .groupBy(_length_class(F.col("n")).alias("class"))
                 .agg(F.max("n").alias("longest"), F.count("*").alias("docs"), F.sum("n").alias("tokens"))
                 .orderBy("class").collect())
    columns = np.array([[r["longest"], r["docs"], r["tokens"]] for r in histogram], dtype=np.int64).reshape(-1, 3)
    return best_buckets(*columns.T, buckets)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def pack(docs: DataFrame, length: Column, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET,
         part_rows: int = PART_ROWS, into: str = "pack", order: Column | None = None) -> DataFrame:
    """``docs`` with a column ``into``: a struct of ``tokens``, ``length``, ``batch`` and ``slot``.

    ``length`` is what the document is padded to, ``batch`` names its batch
    and ``slot`` is its place in there, from 0. A batch holds as many documents
    as fit the budget at that length; a document longer than the budget is a
    batch of its own. A null length is 0. An empty table stays empty. A column
    named like ``into`` is replaced.

    Inside a bucket, documents follow ``order``, a struct of ``part`` and
    ``row`` such as :func:`~innsight.llm.text.file_order` gives, each part small
    enough for one task. By default they are shuffled.
    """
    row, spot = free_name(docs, "_row"), free_name(docs, "_spot")
    key = F.struct(F.lit("").alias("part"), row_hash(docs).alias("row")) if order is None else order
    # A row's length, part and place depend on the row alone, so they are the same when it is read again.
    rows = docs.withColumn(row, F.struct(F.coalesce(length, F.lit(0)).cast("long").alias("tokens"), key.alias("order")))
    slim = saved(rows.select(row))
    found = length_buckets(slim, F.col(row)["tokens"], buckets)
    lengths = F.array(*[F.lit(b.length).cast("long") for b in found] or [F.lit(0).cast("long")])
    most = [max(1, min(part_rows, PART_BATCHES * token_budget // max(1, b.length))) for b in found]
    parts = F.array(*[F.lit(-(-b.docs // m)) for b, m in zip(found, most)] or [F.lit(1)])

    def placed(rows: DataFrame) -> DataFrame:
        """``rows`` with the bucket of each row, and its part there."""
        def place(r: Column) -> Column:
            bucket = sum((F.when(r["tokens"] > b.length, 1).otherwise(0) for b in found[:-1]), F.lit(0))
            part = F.pmod(r["order"]["row"], F.get(parts, bucket)).cast("string") if order is None else r["order"]["part"]
            return F.struct(r["tokens"].alias("tokens"), r["order"]["row"].alias("row"), bucket.alias("bucket"),
                            F.get(lengths, bucket).alias("length"), part.alias("part"))
        return rows.withColumn(row, once(F.col(row), place))

    at, before = F.col(row), F.col(spot)
    earlier = Window.partitionBy("bucket").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = (placed(slim).groupBy(at["bucket"].alias("bucket"), at["part"].alias("part")).count()
              .select(F.struct("bucket", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("docs")).alias(spot)))
    # Plain equality would add a filter on both keys, which counts every row's length again.
    same = at["bucket"].eqNullSafe(before["bucket"]) & at["part"].eqNullSafe(before["part"])
    rows = placed(rows).join(counts, same)
    place = before["docs"] + F.row_number().over(Window.partitionBy(at["bucket"], at["part"]).orderBy(at["row"])) - 1
    fits = F.greatest(F.floor(F.lit(token_budget) / F.greatest(at["length"], F.lit(1))), F.lit(1))
    return rows.withColumn(spot, place).withColumn(into, F.struct(
        at["tokens"].alias("tokens"), at["length"].alias("length"),
        F.concat_ws("-", at["bucket"], F.floor(before / fits)).alias("batch"), (before % fits).alias("slot"))).drop(row, spot)
