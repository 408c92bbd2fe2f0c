"""Mixing sources to target sizes by weighted fair queueing.

Each source's documents are shuffled, and each document gets a virtual finish
time: the words its source has sent up to and including it, divided by the
source's target. In the order of these times every source keeps its share at
any point, so the mix is the head of that order, cut where it reaches the
total budget. A source whose target exceeds its size goes round again.

Running totals are built from the totals of a few thousand slices of each
source, so a source that holds most of the corpus is still spread over many
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.text import free_name, row_hash, saved

SLICE_BITS = 12
"""Each source is cut into ``2 ** SLICE_BITS`` slices of its shuffled order."""
TICKS = 4096
"""Steps of virtual time up to the moment when every source has reached its target."""
ROUNDING = 1e-12
"""Relative error of computed times and targets that doesn't count."""


def repeating_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sizes`` (one row per ``source``) with a ``weight``: the given ones in turn, by source name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(values, place % len(weights)))


def target_sizes(sizes: DataFrame, share: float, rounds: int) -> DataFrame:
    """``(source, source_size, target)`` from ``(source, source_size, weight)``.

    Targets share out ``share`` times all sizes by weight. None exceeds
    ``rounds`` times its source's size; what a source can't take goes to the
    others by weight.
    """
    cap = F.col("source_size") * rounds
    order = Window.orderBy(cap / F.col("weight"), "source")
    full = sizes.withColumns({
        "caps_before": F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "weights_left": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
        "budget": F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding,
                                                             Window.unboundedFollowing)) * share})
    # Sources fill up in this order; the first that doesn't sets the level for itself and all after it.
    level = (F.col("budget") - F.col("caps_before")) / F.col("weights_left")
    full = full.withColumn("level", F.when(level * F.col("weight") < cap, level))
    level = F.first("level", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return full.select("source", "source_size",
                       F.coalesce(level * F.col("weight"), cap.cast("double")).alias("target"))


def mix(docs: DataFrame, size: Column, weights: Sequence[float] = (1,), share: float = 1.0, rounds: int = 2,
        source_col: str = "source", into: str = "mix", seed: int = 0) -> DataFrame:
    """``docs`` with a column ``into``: a struct of ``size``, ``source_size``, ``target`` and ``times``.

    ``times`` holds the virtual finish time of each copy of the document that
    the mix takes: none, one, or up to ``rounds`` of them. Null is a source of
    its own, and a null size is 0. Documents of a source without any words are
    taken once. Rows that are equal in all columns are interchangeable. A
    column named like ``into`` is replaced.
    """
    row, queue = free_name(docs, "_row"), free_name(docs, "_queue")
    rows = docs.withColumn(row, F.struct(F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                                         F.col(source_col).alias("source"),
                                         F.xxhash64(F.lit(seed), row_hash(docs)).alias("ticket")))
    slim = saved(rows.select(row))
    source, part = F.col(f"{row}.source"), F.shiftrightunsigned(f"{row}.ticket", 64 - SLICE_BITS)

    slices = saved(slim.groupBy(source.alias("source"), part.alias("part")).agg(F.sum(f"{row}.size").alias("words")))
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = saved(target_sizes(repeating_weights(sizes, weights), share, rounds))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).alias("slices")
    slices = saved(slices.join(targets.alias("t"), F.col("slices.source").eqNullSafe(F.col("t.source"))).select(
        F.struct("slices.source", "part", "before", "source_size", "target").alias("slice"))
        .withColumnRenamed("slice", queue))

    def queued(rows: DataFrame) -> DataFrame:
        """``rows`` with ``queue``, its times being those of every round."""
        at = F.col(queue)
        placed = rows.join(slices, source.eqNullSafe(at["source"]) & (part == at["part"]))
        sent = at["before"] + F.sum(f"{row}.size").over(
            Window.partitionBy(at["source"], at["part"]).orderBy(f"{row}.ticket")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        placed = placed.withColumn(queue, at.withField("before", sent))
        times = F.array(*[(at["before"] + at["source_size"] * r) / at["target"] for r in range(rounds)])
        return placed.withColumn(queue, F.struct(
            F.col(f"{row}.size").alias("size"), at["source_size"].alias("source_size"), at["target"].alias("target"),
            F.when(at["target"] > 0, times).otherwise(F.array(F.lit(0.0))).alias("times"))).drop(row)

    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    end = _last_tick(queued(slim).select(F.explode(f"{queue}.times").alias("time"), f"{queue}.size"), budget)
    taken = F.filter(F.col(queue)["times"], lambda t: _tick(t) <= end)
    return queued(rows).withColumn(into, F.col(queue).withField("times", taken)).drop(queue)


def _tick(time: Column) -> Column:
    """The step that ``time`` is in; steps include their end, so that step ``TICKS`` always fits the budget."""
    return F.least(F.ceil(time * (TICKS * (1 - ROUNDING))), F.lit(2 * TICKS))


def _last_tick(copies: DataFrame, budget: float) -> int:
    """The last step of virtual time by which the copies finished hold no more words than the budget."""
    ticks = copies.groupBy(_tick(F.col("time")).alias("tick")).agg(F.sum("size").alias("size"))
    running = ticks.withColumn("sent", F.sum("size").over(Window.orderBy("tick")))
    last = running.where(F.col("sent") <= budget * (1 + 2 * ROUNDING)).agg(F.max("tick")).first()[0]
    return -1 if last is None else last


def mixed(docs: DataFrame, size: Column, weights: Sequence[float] = (1,), share: float = 1.0, rounds: int = 2,
          source_col: str = "source", seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs`` in the order of their virtual finish times, repeats included."""
    into, time = free_name(docs, "_mix"), free_name(docs, "_time")
    taken = mix(docs, size, weights, share, rounds, source_col, into, seed)
    return taken.withColumn(time, F.explode(f"{into}.times")).drop(into).orderBy(time).drop(time)
