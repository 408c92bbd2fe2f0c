"""Connected components of a graph too large for one machine.

Links are rewired in alternating "large star" and "small star" steps until
every node hangs on the smallest node of its component. Each step is an
aggregation and a join, so no task ever holds a node's whole neighbourhood: a
hub's links are reduced on the map side, and adaptive execution splits its
join partition.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.text import saved


def connected_components(edges: DataFrame, source: str = "a", target: str = "b") -> DataFrame:
    """One row ``(node, component)`` for every node on a link between two different nodes.

    ``component`` is the smallest node reachable. Links with a null end, links
    of a node to itself and repeated links change nothing; nodes without other
    links are left out, as they are components of their own.
    """
    a, b = F.col(source), F.col(target)
    links = saved(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = _state(links)
    while before[0]:
        links = saved(_small_star(_large_star(links)))
        after = _state(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.join(least, "u").where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Number of links and two order-free checksums; equal states mean nothing moved."""
    h = F.xxhash64("u", "v")
    return tuple(links.agg(F.count("*"), F.sum(h.bitwiseAND(0xFFFFFFFF)), F.bit_xor(h)).first())


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the linked positions ``a[i]``, ``b[i]`` in ``root``, in place.

    ``root`` maps each position to the smallest position of its group so far
    (start with ``np.arange(n)``); it stays so for all links seen.
    """
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up
