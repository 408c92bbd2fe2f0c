"""Near-duplicate embeddings, found with a product-quantised inverted index.

Vectors lie in the list of their nearest coarse centroid. What remains after
subtracting the centroid is stored as one code per subspace. A vector looks
for its neighbours in every list that can hold one, and there compares itself
with the codes through a table of distances; only what survives is compared
exactly.

Nothing is lost on the way. A neighbour lies within a known distance, so a
list can be left out only if the plane between the two centroids is further
away than that, and a code only if its distance exceeds it by more than the
stored error of that code. The centroids and codes are fitted on a sample, but
the result does not depend on how well they fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.components import connected_components, join_roots
from innsight.llm.text import saved

LEAST_COSINE = 0.98
SAMPLE_ROWS = 16384
"""Vectors that the index is fitted on."""
LIST_ROWS = 4096
"""Vectors per list that the number of centroids aims for, and the most compared in one block."""
MOST_LISTS = 1024
SUBSPACE, CODES, STEPS = 8, 64, 8
"""Dimensions of a subspace, codes for each, and steps of every k-means."""
SLACK = 1e-4
"""Added to distances in single precision, so that rounding excludes nothing."""


def k_means(points: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """Up to ``k`` centroids of ``points``."""
    centroids = np.random.default_rng(seed).permutation(points)[:k].copy()
    for _ in range(STEPS):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        count = np.bincount(nearest, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, points)
        centroids[count > 0] = total[count > 0] / count[count > 0, None]
    return centroids


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


@dataclass
class VectorIndex:
    """Coarse centroids, and for each subspace the codes of what remains."""

    centroids: np.ndarray
    codebooks: list[np.ndarray]
    reach: float
    """Distance of unit vectors at the least cosine."""

    @classmethod
    def fit(cls, sample: np.ndarray, rows: int, least_cosine: float) -> VectorIndex:
        centroids = k_means(sample, int(min(MOST_LISTS, max(1, rows // LIST_ROWS), len(sample))))
        rest = sample - centroids[squared_distances(sample, centroids).argmin(axis=1)]
        codebooks = [k_means(rest[:, s:s + SUBSPACE], CODES) for s in range(0, sample.shape[1], SUBSPACE)]
        return cls(centroids, codebooks, float(np.sqrt(2 - 2 * least_cosine)))

    def lists(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The list of each vector, and which lists can hold a neighbour of it."""
        d = squared_distances(units, self.centroids)
        own = d.argmin(axis=1)
        between = np.sqrt(squared_distances(self.centroids, self.centroids))[own]
        return own, d - d[np.arange(len(d)), own][:, None] <= 2 * (self.reach + SLACK) * between + SLACK

    def encode(self, units: np.ndarray, centroid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One code per subspace, and the distance between each vector and what its codes stand for."""
        rest, codes, error = units - centroid, [], np.zeros(len(units))
        for k, book in enumerate(self.codebooks):
            d = squared_distances(rest[:, k * SUBSPACE:(k + 1) * SUBSPACE], book)
            codes.append(d.argmin(axis=1))
            error += d.min(axis=1)
        return np.array(codes), np.sqrt(error)

    def coded_distances(self, units: np.ndarray, centroid: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distance of every vector to every coded one, summed from a table per subspace."""
        rest, total = units - centroid, 0
        for k, book in enumerate(self.codebooks):
            total = total + squared_distances(rest[:, k * SUBSPACE:(k + 1) * SUBSPACE], book)[:, codes[k]]
        return np.sqrt(total)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """One row per vector, each scaled by a power of two to about length 1.

    That changes no cosine, and squares of very small or large numbers stay in range.
    """
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _units(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def linked_vectors(index: VectorIndex, centroid: np.ndarray, vectors: np.ndarray, copies: np.ndarray,
                   at_home: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a block the number of others linked to it, and the first position of its group.

    Pairs have at least one vector that is at home in the block, so each pair
    is found in one block only.
    """
    order = np.argsort(~at_home, kind="stable")
    vectors, copies, home = vectors[order], copies[order], int(at_home.sum())
    units, norms = _units(vectors), np.linalg.norm(vectors, axis=1)
    codes, error = index.encode(units[:home], centroid)
    links, root = np.zeros(len(vectors), dtype=np.int64), np.arange(len(vectors))
    for s in range(0, len(vectors), 512):
        near = index.coded_distances(units[s:s + 512], centroid, codes) <= index.reach + error + SLACK
        near &= np.arange(home) < np.arange(s, s + len(near))[:, None]
        a, b = np.nonzero(near)
        for c in range(0, len(a), 1 << 16):
            i, j = a[c:c + (1 << 16)] + s, b[c:c + (1 << 16)]
            same = np.einsum("nd,nd->n", vectors[i], vectors[j]) / (norms[i] * norms[j]) >= least_cosine
            i, j = i[same], j[same]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            join_roots(root, i, j)
    back = np.argsort(order)
    return links[back], order[root[back]]


def vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                  least_cosine: float = LEAST_COSINE) -> DataFrame:
    """One row per row of ``vectors``: ``id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and not null, their
    lengths are equal and their cosine, in double precision, is at least
    ``least_cosine``. ``n_links`` counts the vectors linked to one,
    ``component_id`` is the smallest id reachable, and ``kept`` marks the
    vector with that id. Vectors that are null, empty, all zero, or that hold
    null or non-finite numbers link with nothing, nor do vectors without id.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite
                        & F.exists("v", lambda x: x != 0), F.lit(False))
    # Equal vectors go through the search as one.
    distinct = saved(rows.where(usable).groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    sizes = [r[0] for r in distinct.select(F.size("v")).distinct().collect()]
    found = [_search(distinct.where(F.size("v") == n), least_cosine) for n in sizes]
    if not found:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = saved(links)
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(links, "id", "root").withColumnRenamed("node", "id")
    known = distinct.join(counts, "id", "left").join(groups, "id", "left").select(
        "label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    lone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (rows.where(usable).join(known, ["label", "v"]).select("id", "n_links", "component_id").unionByName(lone)
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))


def _search(rows: DataFrame, least_cosine: float) -> DataFrame:
    """``(id, links, root)`` per block and linked vector; ``rows`` are distinct vectors of one length."""
    sample = rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("v").toArrow()["v"].combine_chunks()
    index = VectorIndex.fit(_units(_matrix(sample)), rows.count(), least_cosine)
    id_type, label_type = (rows.schema[c].dataType.simpleString() for c in ("id", "label"))

    @F.arrow_udf("struct<own: int, others: array<int>>")
    def lists(vectors: pa.Array) -> pa.Array:
        own, near = index.lists(_units(_matrix(vectors)))
        # Of two lists, the vectors of the lower one visit the higher one.
        near &= np.arange(near.shape[1]) > own[:, None]
        others = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(near.sum(axis=1)))).astype(np.int32),
                                          pa.array(np.nonzero(near)[1].astype(np.int32)))
        return pa.StructArray.from_arrays([pa.array(own.astype(np.int32)), others], names=["own", "others"])

    placed = saved(rows.withColumn("lists", lists("v")))
    blocks = saved(placed.groupBy("label", F.col("lists.own").alias("list"))
                   .agg(F.ceil(F.count("*") / LIST_ROWS).alias("blocks")))
    home = (placed.withColumn("list", F.col("lists.own")).join(blocks, ["label", "list"])
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks")))
    columns = ["label", "list", "block", "id", "v", "copies", "at_home"]
    # A long list is cut into blocks; vectors of one block visit the later ones.
    later = home.withColumn("block", F.explode(F.sequence(F.col("block") + 1, F.col("blocks")))).where("block < blocks")
    visits = (placed.withColumn("list", F.explode("lists.others")).join(blocks, ["label", "list"])
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))
    dealt = home.withColumn("at_home", F.lit(True)).select(columns)
    for more in (later, visits):
        dealt = dealt.unionByName(more.withColumn("at_home", F.lit(False)).select(columns))

    def linked(block: pa.Table) -> pa.Table:
        vectors = _matrix(block["v"].combine_chunks())
        links, root = linked_vectors(index, index.centroids[block["list"][0].as_py()], vectors,
                                     block["copies"].to_numpy(), block["at_home"].to_numpy(), least_cosine)
        some = np.flatnonzero(links)
        return pa.table({"id": block["id"].take(some), "links": links[some], "root": block["id"].take(root[some])})

    return dealt.groupBy("label", "list", "block").applyInArrow(linked, f"id {id_type}, links long, root {id_type}")
