"""Whitened embeddings: the solver against NumPy's, and whole tables against plain arithmetic."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import whitening

RNG = np.random.default_rng(3)
TURN = np.linalg.qr(RNG.standard_normal((40, 40)))[0]


@pytest.mark.parametrize("matrix", [
    RNG.standard_normal((1, 1)), RNG.standard_normal((64, 64)), np.eye(20), np.diag([0.0, 3, 0, 2, 2]),
    (TURN * np.append(np.full(9, 3.0), np.linspace(1, 2, 31))) @ TURN.T, (TURN * np.logspace(0, -7, 40)) @ TURN.T,
    np.kron(np.eye(6), RNG.standard_normal((6, 6))), np.hstack([TURN[:, :20]] * 2),
])
def test_directions_of_a_triangle(matrix):
    triangle = np.linalg.qr(matrix, mode="r")
    values, directions = whitening.principal_directions(triangle, 8)
    want = np.linalg.svd(triangle, compute_uv=False) ** 2
    assert np.allclose(values, want, rtol=1e-9, atol=1e-18 * want[0])
    some = values[:8] > 1e-12 * values[0]
    directions = directions[:, some]
    assert np.abs(directions.T @ directions - np.eye(some.sum())).max() < 1e-11
    assert np.abs(triangle.T @ triangle @ directions - directions * values[:8][some]).max() < 1e-12 * values[0]


def test_all_rows_of_a_table(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((500, 12)) @ rng.standard_normal((12, 12)) / 5).astype(np.float32)
    rows = [(i, v.tolist(), 7) for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    rows += [(1000 + i, v, 7) for i, v in enumerate(odd)] + rows[:3]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").repartition(5)
    got = sorted(whitening.whiten(df).collect(), key=lambda r: r.vec_id)

    x = np.floor(1024 * np.vstack([vectors, vectors[:3]]).astype(float)).astype(np.int64) + 100_000
    x = x[np.argsort(np.append(np.arange(500), [0, 1, 2]), kind="stable")]
    n, centred = len(x), x - x.mean(axis=0)
    assert [r.vec_id for r in got] == sorted([*range(500), 0, 1, 2])
    assert [int(r.deviation) for r in got] == ((n * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    want, have = centred @ directions[:, :8] / np.sqrt(values[:8]), np.array([r.whitened for r in got])
    assert np.allclose(np.abs(have), np.abs(want), atol=1e-8)
    assert np.allclose(got[0].explained, values[:8] / values.sum(), rtol=1e-10)
    assert {r.n for r in got} == {n} and {r.identity_error < 1e-10 for r in got} == {True}


def test_small_constant_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).collect()
    assert [(r.whitened, r.deviation, r.identity_error) for r in same] == [([None, None], 0, 0)] * 2
    two = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0, 5.0]), (2, [1.0, 4.0, 5.0])], schema)).collect()
    assert sorted(abs(r.whitened[0]) for r in two) == pytest.approx([1, 1])
    assert two[0].whitened[1:] == [None, None]


def test_deviations_beyond_64_bits():
    totals = whitening.Totals(10**14, (0, 5))
    assert totals.deviations(np.array([[10**6, -(10**6)]])).tolist() == [[10**20, -(10**20) - 5]]
