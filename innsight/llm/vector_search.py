"""Exact top-k search by inner product in an impact-ordered index.

The index of a block of vectors keeps, for every dimension and every quantised
size of an entry, which vectors have such an entry there. These posting
segments are processed by falling size, the largest contributions first, for
many queries at a time. What a vector has not yet contributed is bounded by the
length of its rest, so after each size it is known which vectors can still be
among the best. When scoring those exactly is less work than the segments
that remain, the search stops: none that could belong to the result is left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.text import saved

LEVELS = 16
"""Sizes that entries are quantised to."""
BLOCK_ROWS = 4096
"""Vectors of one index."""
QUERY_ROWS = 8192
"""Queries that visit an index together."""
QUERIES_AT_ONCE = 256
LARGEST = 1 << 24
"""Vectors with entries beyond this take no part, so that scores fit a long."""
ROUNDING = 2.0 ** -22
"""Greatest error, relative to both lengths, of one step of a sum in single precision."""


class ImpactIndex:
    """Posting segments of a block of vectors, by falling impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.step = max(float(np.abs(vectors).max(initial=0)), 1.0) / LEVELS
        # An entry of impact i stands for i steps, to the nearest; those of impact 0 are never posted.
        impact = np.rint(vectors / self.step).astype(np.int64)
        self.segments: list[list[tuple[int, float, np.ndarray]]] = []
        self.rest: list[np.ndarray] = []
        rest = vectors.astype(np.float64)
        for level in range(LEVELS, 0, -1):
            found = []
            for sign in (1, -1):
                dims, rows = np.nonzero(impact.T == sign * level)
                cuts = np.flatnonzero(np.diff(dims)) + 1
                found += [(int(d[0]), sign * level * self.step, r) for d, r in zip(np.split(dims, cuts), np.split(rows, cuts)) if len(d)]
                rest[rows, dims] -= sign * level * self.step
            self.segments.append(found)
            self.rest.append(np.linalg.norm(rest, axis=1))
        self.lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)

    def best(self, queries: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, vector and score of the ``k`` best of each query; of equal scores, the vectors that come first.

        ``own`` marks, for each query, the vectors that don't count.
        """
        score = np.zeros((len(self.vectors), len(queries)), dtype=np.float32)
        score[own.T] = -np.inf
        size = np.linalg.norm(queries.astype(np.float64), axis=1).astype(np.float32)
        left = sum(len(rows) for level in self.segments for _, _, rows in level) * len(queries)
        slack = ROUNDING * (self.vectors.shape[1] + 1) * self.lengths
        least = min(k, len(self.vectors))
        for level, rest in zip(self.segments, self.rest):
            for dim, impact, rows in level:
                score[rows] += queries[:, dim].astype(np.float32) * np.float32(impact)
                left -= len(rows) * len(queries)
            doubt = (rest + slack).astype(np.float32)[:, None] * size
            # At least k vectors reach the k-th highest lower bound.
            reached = np.partition(score - doubt, -least, axis=0)[-least]
            possible = (score + doubt >= reached) & (score > -np.inf)
            if np.count_nonzero(possible) * self.vectors.shape[1] <= left or not left:
                break
        query, row = np.nonzero(possible.T)
        exact = np.concatenate([np.einsum("nd,nd->n", queries[query[s:s + 65536]], self.vectors[row[s:s + 65536]])
                                for s in range(0, len(query), 65536)] or [np.zeros(0, dtype=np.int64)])
        order = np.lexsort((row, -exact, query))
        place = np.arange(len(order)) - np.searchsorted(query, query)
        order = order[place < k]
        return query[order], row[order], exact[order]


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    """One row per vector, with zeros for entries that are missing at its end."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), size), dtype=np.int64)
    out[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _matches(asked: pa.Table, found: pa.Table, query: np.ndarray, row: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"query": asked["row"].take(query), "query_id": asked["id"].take(query), "id": found["id"].take(row),
                     "row": found["row"].take(row), "score": score})


def top_matches(vectors: DataFrame, k: int, is_query: str, vector_col: str = "x", id_col: str = "vec_id") -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` vectors of highest inner product with each query, from rank 1.

    ``vector_col`` is an array of whole numbers; ``is_query`` is a condition in
    SQL that picks the rows to search for. Every other row is a candidate, also
    one with an equal vector or the same id. Ties go to the smaller id. A
    shorter vector counts as filled up with zeros. Rows take no part if their id
    or vector is null, or an entry is null or beyond 2 ** 24.
    """
    usable = F.forall("x", lambda c: F.coalesce(c.between(-LARGEST, LARGEST), F.lit(False)))
    rows = saved(vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x"),
                                F.expr(is_query).alias("asks")).where(F.col("id").isNotNull() & usable)
                 .withColumn("row", F.monotonically_increasing_id()))
    # Of equal vectors, only the k + 1 smallest ids can be in a result, one of them the query's own.
    copies = Window.partitionBy("x").orderBy("id", "row")
    found = saved(rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy", "asks"))
    asked = rows.where("asks").drop("asks")
    blocks, turns = (max(1, -(-df.count() // size)) for df, size in ((found, BLOCK_ROWS), (asked, QUERY_ROWS)))
    dealt = F.xxhash64("row")

    def visits(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    both = (found.select("*", F.lit(False).alias("asks"), F.pmod(dealt, F.lit(blocks)).cast("int").alias("block"), visits(turns).alias("turn"))
            .unionByName(asked.select("*", F.lit(True).alias("asks"), visits(blocks).alias("block"),
                                      F.pmod(dealt, F.lit(turns)).cast("int").alias("turn"))))

    def search(block: pa.Table) -> pa.Table:
        asks = block["asks"].combine_chunks()
        asked, found = block.filter(asks), block.filter(pc.invert(asks)).sort_by([("id", "ascending"), ("row", "ascending")])
        parts = [_matches(asked.slice(0, 0), found.slice(0, 0), *[np.zeros(0, dtype=np.int64)] * 3)]
        if len(asked) and len(found):
            size = max(1, pc.max(pc.list_value_length(block["x"])).as_py())
            index, queries = ImpactIndex(_matrix(found["x"], size)), _matrix(asked["x"], size)
            for s in range(0, len(queries), QUERIES_AT_ONCE):
                some = asked.slice(s, QUERIES_AT_ONCE)
                own = some["row"].to_numpy()[:, None] == found["row"].to_numpy()
                parts.append(_matches(some, found, *index.best(queries[s:s + QUERIES_AT_ONCE], own, k)))
        return pa.concat_tables(parts)

    id_type = rows.schema["id"].dataType.simpleString()
    scores = both.groupBy("block", "turn").applyInArrow(search, f"query long, query_id {id_type}, id {id_type}, row long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
