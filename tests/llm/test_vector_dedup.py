"""Near-duplicate vectors against brute force."""

import numpy as np
import pytest

from innsight.llm import vector_dedup
from innsight.llm.vector_dedup import vector_groups


def brute_force(rows, least):
    """Links of every vector, and the smallest id reachable, by comparing all pairs."""
    def usable(v, label):
        return v is not None and label is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)

    links = {i: set() for i, _, _ in rows}
    for i, v, a in rows:
        for j, w, b in rows:
            if i < j and a == b and usable(v, a) and usable(w, b) and len(v) == len(w):
                if np.dot(v, w) / np.sqrt(np.dot(v, v) * np.dot(w, w)) >= least:
                    links[i].add(j)
                    links[j].add(i)
    found = {}
    for i in sorted(links):
        todo = [i]
        while todo:
            k = todo.pop()
            if k not in found:
                found[k] = i
                todo += links[k]
    return {i: (len(links[i]), found[i]) for i in links}


@pytest.mark.parametrize("list_rows", [10, 4096])
def test_groups_equal_brute_force(spark, monkeypatch, list_rows):
    monkeypatch.setattr(vector_dedup, "LIST_ROWS", list_rows)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 12)).astype(np.float32)
    vectors = [*base, *(base[i % 6] + rng.normal(0, 0.12, 12).astype(np.float32) for i in range(90)), base[0] * 3, base[1], base[1]]
    rows = [(i, [float(x) for x in v], i % 2 if i < 60 else 1) for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    for v in (None, [], [0.0] * 12, [None] + [1.0] * 11, [nan] * 12, [inf] * 12, [1.0, 2.0], [2.0, 4.0]):
        rows.append((len(rows), v, 1))
    rows += [(len(rows), rows[0][1], None), (len(rows) + 1, rows[0][1], None)]
    df = spark.createDataFrame([(*r, 5) for r in rows], "vec_id long, embedding array<float>, label int, links int").repartition(5)
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in vector_groups(df).collect()}
    assert found == brute_force(rows, 0.98)
    assert max(n for n, _ in found.values()) > 3


def test_large_group_of_equal_vectors_is_searched_once(spark):
    df = spark.range(20_000).selectExpr("id AS vec_id", "array(1.0F, IF(id % 2 = 0, 2.0F, 2.001F)) AS embedding", "0 AS label")
    rows = vector_groups(df).groupBy("n_links", "component_id").count().collect()
    assert [tuple(r) for r in rows] == [(19_999, 0, 20_000)]


def test_only_unusable_vectors_and_empty_table(spark):
    df = spark.createDataFrame([(1, None, 1), (1, None, 1), (None, [1.0], 1)], "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, vector_groups(df).collect()), key=repr) == [(1, 0, 1, True), (1, 0, 1, True), (None, 0, None, True)]
    assert vector_groups(df.limit(0)).count() == 0


def test_very_small_and_large_numbers(spark):
    """Vectors link by their direction alone, also where squares leave the range of a double."""
    rows = [(1, [0.0, 1e-200, 0.0]), (2, [0.0, 1e200, 1e190]), (3, [0.0, 3.0, 0.0]), (4, [5e-324, 0.0, 0.0]), (5, [1e308, 1e290, 0.0]),
            (6, [1e-300, 1e-300, 1e-300]), (7, [0.0, 0.0, -2.0])]
    found = vector_dedup.vector_groups(spark.createDataFrame([(i, v, 0) for i, v in rows],
                                                             "vec_id long, embedding array<double>, label int"))
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == {
        1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (0, 7)}
