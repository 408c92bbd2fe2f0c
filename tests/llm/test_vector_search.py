"""Top-k search by inner product against brute force."""

import numpy as np
import pytest

from innsight.llm import vector_search
from innsight.llm.vector_search import top_matches


def brute_force(rows, k, asks):
    """``(query_id, rank, id, score)`` by scoring every pair of rows."""
    usable = [(i, v) for i, v in rows if i is not None and v is not None and all(x is not None and abs(x) <= 1 << 24 for x in v)]
    found = []
    for q, (i, v) in enumerate(usable):
        if asks(i):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for r, (j, w) in enumerate(usable) if r != q)
            found += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(scores[:k])]
    return sorted(found)


@pytest.mark.parametrize("block, turn", [(4096, 8192), (60, 7)])
def test_equals_brute_force(spark, monkeypatch, block, turn):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", turn)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 5)
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 150, size=(8, 20))
    vectors = np.floor(centres[rng.integers(0, 8, 400)] + rng.normal(0, 40, size=(400, 20))).astype(int).tolist()
    rows = list(enumerate(vectors))
    rows += [(400 + i, vectors[10]) for i in range(30)] + [(500, [0] * 20), (510, []), (511, [5]), (520, vectors[3][:7])]
    rows += [(None, vectors[0]), (530, None), (531, [None, 1]), (540, [1 << 30]), (550, vectors[10]), (550, vectors[10])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, x array<long>, row string").repartition(4)
    found = sorted(map(tuple, top_matches(df, 6, "id % 10 = 0").collect()))
    assert found == brute_force(rows, 6, lambda i: i % 10 == 0)


def test_search_stops_before_the_smallest_impacts():
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 200, size=(40, 32))
    index = vector_search.ImpactIndex(np.rint(np.repeat(centres, 20, axis=0) + rng.normal(0, 5, size=(800, 32))).astype(np.int64))
    nowhere = 10 ** 6
    index.segments[-1] = [(nowhere, impact, rows) for _, impact, rows in index.segments[-1]]  # fails if it is read
    query, row, score = index.best(index.vectors[:3], np.eye(3, 800, dtype=bool), 10)
    exact = index.vectors[:3] @ index.vectors.T
    for q in range(3):
        assert sorted(score[query == q]) == sorted(np.delete(exact[q], q))[-10:]


def test_fewer_rows_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, x array<int>")
    assert [tuple(r) for r in top_matches(df, 5, "id = 0").collect()] == [(0, 1, 1, 11)]
    assert top_matches(df.limit(1), 5, "id = 0").count() == 0
    assert top_matches(df.limit(0), 5, "id = 0").count() == 0
    assert top_matches(df, 5, "id = 7").count() == 0
