"""PageRank, transition weights and two-coin EM on small hand-checked inputs."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import graph, mixture

SIX_EDGES = [(0, 1), (0, 2), (1, 0), (1, 2), (2, 1), (3, 2), (3, 4), (3, 5), (5, 3), (5, 4)]


def test_pagerank_six_vertices(spark):
    vertices = spark.createDataFrame([(i,) for i in range(6)], "id long")
    edges = spark.createDataFrame([(s, d, 1.0) for s, d in SIX_EDGES], "src long, dst long, weight double")
    result = graph.pagerank(vertices, edges, 0.85, 1e-8, 1000)
    got = {r["id"]: r["rank"] for r in result.ranks.collect()}
    want = [0.783415, 1.490389, 1.185220, 0.243013, 0.311866, 0.218854]
    for i, w in enumerate(want):
        assert got[i] == pytest.approx(w, abs=1e-5)
    assert sum(got.values()) == pytest.approx(4.232757, abs=1e-5)
    assert result.change < 1e-8


def test_pagerank_solves_linear_system(spark):
    rng = np.random.default_rng(3)
    n = 40
    pairs = {(int(a), int(b)) for a, b in rng.integers(0, n, size=(150, 2))}
    weights = [(a, b, float(rng.integers(0, 4))) for a, b in sorted(pairs)]
    vertices = spark.createDataFrame([(i,) for i in range(n)], "id long")
    edges = spark.createDataFrame(weights, "src long, dst long, weight double")
    got = {r["id"]: r["rank"] for r in graph.pagerank(vertices, edges, links_per_part=2).ranks.collect()}
    a = np.zeros((n, n))
    for s, d, w in weights:
        a[s, d] += w
    tot = a.sum(axis=1, keepdims=True)
    p = np.divide(a, tot, out=np.zeros_like(a), where=tot > 0)
    want = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15))
    assert np.allclose([got[i] for i in range(n)], want, atol=1e-6)


def test_transition_weights_sum_duplicates_and_drop_zero(spark):
    edges = spark.createDataFrame(
        [(1, 2, 1.0), (1, 2, 2.0), (1, 3, 1.0), (1, 1, 1.0), (2, 3, 0.0), (4, 5, 0.0)],
        "src long, dst long, weight double",
    )
    rows = {(r["src"], r["dst"]): (r["weight"], r["share"]) for r in graph.transition_weights(edges).collect()}
    assert rows == {(1, 2): (3.0, 0.6), (1, 3): (1.0, 0.2), (1, 1): (1.0, 0.2)}


def _trials(spark, heads):
    rows = [(i, [1] * h + [0] * (10 - h)) for i, h in enumerate(heads)]
    rows.append((99, []))
    return spark.createDataFrame(rows, "trial_id long, outcomes array<int>")


def test_em_step_five_rows(spark):
    r = mixture.em_step(_trials(spark, [5, 8, 8, 4, 7]), 0.7, 0.5).first()
    assert r["theta_a"] == pytest.approx(0.722565, abs=1e-6)
    assert r["theta_b"] == pytest.approx(0.532769, abs=1e-6)


def test_em_fixed_point_and_likelihood(spark):
    r = mixture.em(_trials(spark, [5, 8, 8, 4, 7]), 0.7, 0.5)
    assert r.theta_a == pytest.approx(0.722253, abs=1e-5)
    assert r.theta_b == pytest.approx(0.555435, abs=1e-5)
    assert r.rounds > 1


def test_cnn_gradient_matches_finite_differences():
    from quarry.operators import cnn

    rng = np.random.default_rng(0)
    p = {k: rng.normal(0, 0.2, size=cnn.SHAPES[k]) for k in cnn.ORDER}
    x = rng.uniform(0, 1, size=(3, 28, 28, 1))
    y = np.array([1, 4, 7])

    def loss(q):
        out, _ = cnn.forward(q, x)
        return ((out - np.eye(10)[y]) ** 2).sum() / 30

    g, _, _ = cnn.gradient(p, x, y, 3)
    for k in cnn.ORDER:
        for _ in range(3):
            idx = tuple(int(rng.integers(0, s)) for s in cnn.SHAPES[k])
            plus = {kk: v.copy() for kk, v in p.items()}
            minus = {kk: v.copy() for kk, v in p.items()}
            plus[k][idx] += 1e-5
            minus[k][idx] -= 1e-5
            assert (loss(plus) - loss(minus)) / 2e-5 == pytest.approx(g[k][idx], rel=1e-4, abs=1e-7)


def test_pagerank_needs_few_rounds(spark):
    """Plain rounds at damping 0.85 would take over a hundred."""
    rng = np.random.default_rng(5)
    rows = [(int(a), int(b), 1.0) for a, b in rng.integers(0, 300, size=(3000, 2))]
    edges = spark.createDataFrame(rows, "src long, dst long, weight double")
    result = graph.pagerank(spark.range(300), edges, tol=1e-9)
    assert result.change < 1e-9 and result.rounds <= 50
    p = np.zeros((300, 300))
    for s, d, w in rows:
        p[s, d] += w
    p /= np.maximum(p.sum(axis=1, keepdims=True), 1)
    want = np.linalg.solve(np.eye(300) - 0.85 * p.T, np.full(300, 0.15))
    got = {r["id"]: r["rank"] for r in result.ranks.collect()}
    assert np.allclose([got[i] for i in range(300)], want, atol=1e-8)


def test_cnn_step_reads_its_own_images_only(spark):
    from quarry.operators import cnn

    images = spark.range(1000).selectExpr("id AS image_id", "array(float(id)) AS pixels", "int(id % 10) AS digit")
    dealt, size = cnn.deal_batches(images, "pixels", "digit", "image_id", steps=3, batch=22, seed=42, shares=4)
    shares = dealt.rdd.glom().collect()
    assert size == 22
    assert [len(s) for s in shares] == [6, 6, 5, 5] * 3
    assert len({r["x"][0] for s in shares for r in s}) == 66
    assert all(r["y"] == r["x"][0] % 10 for s in shares for r in s)


@pytest.mark.parametrize("n", [25, 70])
def test_cnn_training_equals_plain_loop(spark, n):
    from pyspark.sql import functions as F

    from quarry.operators import cnn

    rng = np.random.default_rng(5)
    x, y = rng.random((n, 784)).astype(np.float32), rng.integers(0, 10, size=n)
    rows = [(i, x[i].tolist(), int(y[i])) for i in range(n)]
    images = spark.createDataFrame(rows, "image_id long, pixels array<float>, digit int")
    got = cnn.train(images, steps=4, batch=40, rate=0.1, log_every=2)

    order = [r["image_id"] for r in images.orderBy(F.xxhash64("image_id", F.lit(42)), "image_id").collect()]
    p, size, correct, logged = cnn.init_params(42), min(40, n), 0, []
    for s in range(4):
        i = [order[(s * size + k) % n] for k in range(size)]
        g, loss, right = cnn.gradient(p, x[i].astype(float).reshape(-1, 28, 28, 1), y[i], size)
        p = {k: p[k] - 0.1 * g[k] for k in p}
        correct += right
        if s in (0, 1, 3):
            logged.append((s + 1, loss / (size * 10), correct / ((s + 1) * size)))
    assert np.allclose(cnn.flatten(got.params), cnn.flatten(p), rtol=0, atol=1e-9)
    assert np.allclose(got.log_rows, logged)
