"""Model jobs checked against brute-force NumPy versions and their stated laws."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import cluster, features
from quarry.plans import specimens


def _points(spark, rows):
    return spark.createDataFrame(rows, "id long, features array<double>, label int")


def test_minmax_bounds_and_constant_position(spark):
    df = _points(spark, [(1, [1.0, 5.0, 2.0], 0), (2, [3.0, 5.0, 4.0], 1), (3, [2.0, 5.0, 0.0], 1), (4, None, 0)])
    got = {r["id"]: r["scaled"] for r in features.minmax_scale(df, "features").collect()}
    assert got == {1: [0.0, 0.0, 0.5], 2: [1.0, 0.0, 1.0], 3: [0.5, 0.0, 0.0]}
    wide = {r["id"]: r["scaled"] for r in features.minmax_scale(df, "features", -1.0, 1.0).collect()}
    assert wide[1] == [-1.0, -1.0, 0.0] and wide[2] == [1.0, -1.0, 1.0]


def test_split_is_a_function_of_the_id(spark):
    df = spark.range(20000).withColumnRenamed("id", "specimen_id")
    a = {r[0]: r[1] for r in features.train_test_split(df, "specimen_id").select("specimen_id", "is_test").collect()}
    b = {r[0]: r[1] for r in features.train_test_split(df.repartition(7).orderBy(F.rand(1)), "specimen_id")
         .select("specimen_id", "is_test").collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.2) <= 1.2 / np.sqrt(len(a))


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_tree_node_laws(spark, sf):
    nodes = {r["node_id"]: r for r in specimens.tree_node_profile(spark, sf).collect()}
    train_rows = specimens.specimen_split(spark, sf).where(~F.col("is_test")).count()
    assert nodes[0]["rows"] == train_rows and nodes[0]["parent"] is None
    for r in nodes.values():
        assert sum(r["class_counts"]) == r["rows"]
        if r["left"] is not None:
            assert nodes[r["left"]]["rows"] + nodes[r["right"]]["rows"] == r["rows"]
            assert nodes[r["left"]]["parent"] == r["node_id"]
        counts = r["class_counts"]
        assert r["majority"] == max(range(3), key=lambda k: (counts[k], -k))
        assert r["gini"] == pytest.approx(1 - sum((c / r["rows"]) ** 2 for c in counts))


def test_boosting_beats_majority(spark, sf):
    out = specimens.flipped_adaboost(spark, sf)
    stats = out.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")), F.avg("label")).first()
    majority = max(stats[1], 1 - stats[1])
    assert stats[0] > majority


def test_kmeans_laws_and_minibatch_inertia(spark, sf):
    summary = {r["cluster"]: r for r in specimens.specimen_cluster_summary(spark, sf).collect()}
    assert len(summary) == 4 and all(r["points"] > 0 for r in summary.values())
    pts = specimens.cluster_points(spark, sf)
    centres = [summary[c]["centre"] for c in sorted(summary)]
    km = sum(r["inertia"] for r in summary.values())
    assigned = specimens.specimen_kmeans(spark, sf).join(pts, "specimen_id")
    x = np.array([r["x"] for r in assigned.collect()])
    lab = np.array([r["cluster"] for r in assigned.collect()])
    d = ((x[:, None, :] - np.array(centres)[None]) ** 2).sum(axis=2)
    assert np.allclose(d[np.arange(len(x)), [sorted(summary).index(c) for c in lab]], d.min(axis=1))
    mb = specimens.specimen_minibatch_kmeans(spark, sf).join(pts, "specimen_id").collect()
    xm = np.array([r["x"] for r in mb])
    lm = np.array([r["cluster"] for r in mb])
    mb_inertia = sum(((xm[lm == c] - xm[lm == c].mean(axis=0)) ** 2).sum() for c in set(lm))
    assert mb_inertia <= 1.5 * km


def _dbscan_reference(x, ids, eps, min_samples):
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    nb = d <= eps
    core = nb.sum(axis=1) >= min_samples
    label = np.full(len(x), -1, dtype=np.int64)
    comp = {}
    for i in np.where(core)[0]:
        if i in comp:
            continue
        stack, members = [i], []
        comp[i] = i
        while stack:
            u = stack.pop()
            members.append(u)
            for v in np.where(nb[u] & core)[0]:
                if v not in comp:
                    comp[v] = i
                    stack.append(v)
        name = min(ids[m] for m in members)
        for m in members:
            label[m] = name
    for i in np.where(~core)[0]:
        adj = [label[j] for j in np.where(nb[i] & core)[0]]
        if adj:
            label[i] = min(adj)
    return label, core


def test_dbscan_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(c, 0.04, size=(80, 3)) for c in [(0.2, 0.2, 0.2), (0.7, 0.7, 0.3)]]
                  + [rng.uniform(0, 1, size=(40, 3))])
    x = np.vstack([x, x[:10]])  # identical features under other ids
    ids = np.arange(1000, 1000 + len(x))
    df = spark.createDataFrame([(int(i), [float(v) for v in r]) for i, r in zip(ids, x)], "id long, f array<double>")
    got = {r["id"]: (r["cluster"], r["is_core"]) for r in cluster.dbscan(df, "id", "f", 0.1, 8).collect()}
    want, core = _dbscan_reference(x, ids, 0.1, 8)
    assert all(got[int(i)] == (int(w), bool(c)) for i, w, c in zip(ids, want, core))


@pytest.mark.parametrize(("dims", "eps", "least"), [(1, 0.01, 5), (2, 0.05, 12), (4, 0.2, 6)])
def test_dbscan_on_dense_and_thin_shapes(spark, dims, eps, least):
    """Crowded cells, two parallel lines just too far apart, and loose points between them."""
    rng = np.random.default_rng(dims)
    x = rng.uniform(0, 1, (150, dims))
    for offset in (0.0, 1.02 * eps, 4 * eps):
        line = rng.uniform(0, 1, (400, dims)) * [1.0, *[0.0] * (dims - 1)]
        x = np.vstack([x, line + offset * np.eye(dims)[-1]])
    x = np.vstack([x, rng.normal(0.5, eps / 20, (300, dims))])
    ids = rng.permutation(len(x)) * 3
    df = spark.createDataFrame([(int(i), [float(v) for v in r]) for i, r in zip(ids, x)], "id long, f array<double>")
    got = {r["id"]: (r["cluster"], r["is_core"]) for r in cluster.dbscan(df, "id", "f", eps, least).collect()}
    want, core = _dbscan_reference(x, ids, eps, least)
    assert all(got[int(i)] == (int(w), bool(c)) for i, w, c in zip(ids, want, core))
    assert cluster.dbscan(df.limit(0), "id", "f", eps, least).count() == 0


def test_som_learns_and_uses_off_diagonal_units(spark):
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(c, 0.1, size=(40, 2)) for c in [(-0.6, 0.5), (0.6, 0.4), (0.0, -0.7)]])
    df = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(x)], "id long, f array<double>")
    start = cluster.som_fit(df, "f", 6, 6, epochs=0)
    model = cluster.som_fit(df, "f", 6, 6, epochs=15)
    assert not np.allclose(start.weights, model.weights)
    units = {r[0] for r in df.select(model.winner(F.col("f"))).collect()}
    assert any(u // 6 != u % 6 for u in units)
