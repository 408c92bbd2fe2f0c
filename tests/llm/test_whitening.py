"""Whitened vectors against a plain eigendecomposition, and exact sums against Python integers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from innsight.llm.whitening import grid, squared_lengths, whiten


def test_equals_eigendecomposition(spark):
    rng = np.random.default_rng(6)
    spread = 10.0 ** np.linspace(4, 1, 9)
    x = np.floor(rng.normal(size=(600, 9)) * spread @ np.linalg.qr(rng.normal(size=(9, 9)))[0]).astype(int) + 1_000_000
    rows = [(i, v, 1) for i, v in enumerate(x.tolist())] + [(1000 + i, x[0].tolist(), 1) for i in range(300)]
    df = spark.createDataFrame([*rows, (2000, None, 1), (2001, [], 1), (2002, [5], 1), (None, x[1].tolist(), 1)],
                               "vec_id long, x array<long>, n int").repartition(5)
    found = {r["id"]: r for r in whiten(df, 4).collect()}
    assert set(found) == {i for i, *_ in rows} | {None}
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    centred = (n * fit - total) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    want = (n * x - total) / n @ vectors / np.sqrt(values)
    got = np.array([found[i]["whitened"] for i in range(len(x))])
    signs = np.sign((want * got).sum(axis=0))
    assert np.allclose(got * signs, want, atol=1e-8)
    row = found[1000]
    assert row["n"] == n and row["deviation"] == sum(int(d) ** 2 for d in n * x[0] - total)
    assert row["identity_error"] < 1e-9
    assert row["explained"] == pytest.approx((values / np.trace(centred.T @ centred / n)).tolist(), rel=1e-9)


def test_dimensions_without_variance_of_their_own_have_no_axis(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [int(a), 7, int(b), int(a), int(a - 3 * b)]) for i, (a, b) in enumerate(rng.integers(-99, 99, size=(200, 2)))]
    found = whiten(spark.createDataFrame(rows, "vec_id long, x array<long>"), 16).collect()
    assert {len(r["whitened"]) for r in found} == {2} and found[0]["identity_error"] < 1e-9


def test_equal_vectors_and_empty_table(spark):
    df = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, x array<long>")
    assert sorted((r["id"], r["n"], r["deviation"], r["whitened"]) for r in whiten(df, 2).collect()) == [(1, 1, 0, []), (2, 1, 0, [])]
    assert whiten(df.limit(0), 2).count() == 0


def test_squared_lengths_beyond_64_bits():
    rows = [[3 << 40, -5], [-(1 << 45), (1 << 45) - 1], [0, 0]]
    assert squared_lengths(np.array(rows)).to_pylist() == [sum(x * x for x in r) for r in rows]


def test_grid(spark):
    df = spark.createDataFrame([([0.5, -0.51],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)], "v array<float>")
    assert [r[0] for r in df.select(grid(F.col("v"), 10, 100)).collect()] == [[105, 94], None, None, None, None, []]
