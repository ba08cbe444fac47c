"""Neighbour search: exact answers with cells ruled out, and cells chosen by recall."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import neighbors


@pytest.fixture(scope="module")
def tables(spark):
    rng = np.random.default_rng(4)
    middle = rng.uniform(-1, 1, (12, 10)) * 3
    x = np.vstack([m + rng.normal(0, 0.2, (150, 10)) for m in middle])
    x[100:140] = x[0]  # many rows at one point: ties by id
    labels = np.repeat(np.arange(12), 150) % 5
    q = np.vstack([x[::60], rng.uniform(-4, 4, (20, 10))])
    train = spark.createDataFrame([(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, labels))], "id long, x array<double>, label int")
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(q)], "id long, x array<double>")
    return x, q, train, queries


def test_exact_search_measures_few_distances(spark, tables, monkeypatch):
    x, q, train, queries = tables
    cells = neighbors.build_cells(train, 24, block_rows=50)
    found = neighbors._exact_candidates(cells, queries, 7).toPandas().sort_values(["qid", "dist", "tid"])
    for i, v in enumerate(q):
        d = ((x - v) ** 2).sum(axis=1)
        want = d[np.lexsort((np.arange(len(x)), d))[:7]]
        assert np.allclose(found[found.qid == i].dist[:7], want)
    # A block answers with up to seven rows: the number of answers tells how many blocks were met.
    blocks = sum(f[1] for f in cells.facts.values())
    assert len(found) < 7 * blocks * len(q) / 3


def test_queries_are_read_once(spark, tables, scratch):
    """The second look into cells goes on from what the first one stored."""
    _, _, train, queries = tables
    queries.write.parquet(f"{scratch}/queries")
    found = neighbors._exact_candidates(neighbors.build_cells(train, 24), spark.read.parquet(f"{scratch}/queries"), 7)
    assert found.inputFiles() and not [f for f in found.inputFiles() if f"{scratch}/queries" in f]


def test_repeated_queries_and_none(spark, tables):
    _, q, train, queries = tables
    once = {r.qid: r.prediction for r in neighbors.knn_exact(train, queries, 7).collect()}
    found = neighbors.knn_exact(train, queries.unionByName(queries.where("id = 3")), 7).collect()
    assert len(found) == len(once) == len(q) and {r.neighbours for r in found} == {7}
    assert all(once[r.qid] == r.prediction for r in found if r.qid != 3)
    assert neighbors.knn_exact(train, queries.limit(0), 7).isEmpty()


def test_more_neighbours_than_rows(spark, tables):
    _, _, train, queries = tables
    few = train.where("id < 5")
    assert {r.neighbours for r in neighbors.knn_exact(few, queries, 20).collect()} == {5}


def test_chosen_cells_hold_nearly_all_neighbours(spark, tables):
    _, q, train, queries = tables
    exact = {r.qid: r.prediction for r in neighbors.knn_exact(train, queries, 7).collect()}
    approx = {r.qid: r.prediction for r in neighbors.knn_ivf(train, queries, 7).collect()}
    assert len(exact) == len(approx) == len(q)
    assert np.mean([exact[i] == approx[i] for i in exact]) >= 0.95


def test_a_block_holds_few_distances_at_a_time():
    """Memory follows the training block, not the number of queries that meet it."""
    import tracemalloc

    import pyarrow as pa

    rng = np.random.default_rng(2)

    def table(n, **more):
        x = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * 8, pa.array(rng.random(n * 8, np.float32)))
        return pa.table({"id": np.arange(n), "x": x, **more})

    q, t = table(6000), table(1000, label=np.zeros(1000, np.int32))
    tracemalloc.start()
    found = neighbors._local_top_k(q, t, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows == 18_000 and peak < 6000 * 1000 * 8 / 2
