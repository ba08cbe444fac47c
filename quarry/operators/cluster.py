"""Clustering on array-valued points: k-means (MLlib), mini-batch k-means,
DBSCAN and a self-organizing map.

Points are rows ``(id, features ARRAY<DOUBLE>)``. Centres and codebooks are
small and applied back with unrolled built-in expressions.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.features import argmax, dot, squared_distance
from quarry.session import materialize, remove_own_output

log = logging.getLogger(__name__)


def nearest_centre(features: Column, centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the smaller index."""
    d = F.array(*[squared_distance(features, c) for c in centres])
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


# ------------------------------------------------------------------ k-means


def kmeans(points: DataFrame, features: str, k: int = 4, seed: int = 42, max_iter: int = 300):
    """MLlib k-means (k-means|| start), iterated until no centre moves."""
    data = points.select(array_to_vector(features).alias("features"))
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0).fit(data)


def assign(points: DataFrame, features: str, centres: Sequence[Sequence[float]], out: str = "cluster") -> DataFrame:
    return points.withColumn(out, nearest_centre(F.col(features), centres))


def cluster_summary(assigned: DataFrame, features: str, cluster: str = "cluster") -> DataFrame:
    """Per cluster: point count, centre (mean of its points) and inertia about that centre."""
    cells = assigned.select(cluster, F.posexplode(features).alias("j", "x"))
    means = cells.groupBy(cluster, "j").agg(F.avg("x").alias("mu"))
    centres = means.groupBy(cluster).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("j", "mu"))), lambda s: s["mu"]).alias("centre")
    )
    joined = assigned.select(cluster, features).join(F.broadcast(centres), cluster)
    sq = F.aggregate(
        F.zip_with(features, "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
    )
    return joined.groupBy(cluster).agg(
        F.count("*").alias("points"), F.first("centre").alias("centre"), F.sum(sq).alias("inertia")
    ).select(F.col(cluster).cast("int").alias("cluster"), "points", "centre", "inertia")


@dataclass
class MiniBatchResult:
    centres: list[list[float]]
    inertia: float


def minibatch_kmeans(
    points: DataFrame,
    id_col: str,
    features: str,
    k: int = 4,
    batch_size: int = 25,
    rounds: int = 100,
    seed: int = 42,
) -> tuple[list[list[float]], np.ndarray]:
    """Mini-batch k-means (Sculley 2010): centres, and how many draws moved each.

    A seeded hash deals each point into at most a few of the rounds, so that a
    round draws about ``batch_size`` points; small tables are drawn from
    repeatedly. Each round assigns its points to the nearest centres and sums
    them per centre, all distributed; a centre then moves to the running mean of
    everything ever assigned to it. Centres start from one round of k-means
    over all drawn points.
    """
    n = points.count()
    want = rounds * batch_size
    turns = max(1, -(-want // max(n, 1)))
    share = F.xxhash64(F.lit(seed), F.col(id_col), F.col("turn")).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)
    drawn = (
        points.select(id_col, features, F.explode(F.sequence(F.lit(1), F.lit(turns))).alias("turn"))
        .select(features, F.floor(share * (rounds * n * turns / want)).alias("round"))
        .where(F.col("round") < rounds)
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    centres = np.array(kmeans(drawn, features, k, seed, max_iter=1).clusterCenters(), dtype=float)
    counts = np.zeros(k)
    d = centres.shape[1]
    for r in range(rounds):
        moved = (
            drawn.where(F.col("round") == r)
            .groupBy(nearest_centre(F.col(features), centres.tolist()).alias("c"))
            .agg(F.count("*"), *(F.sum(F.element_at(features, j + 1)) for j in range(d)))
        )
        for c, m, *total in moved.collect():  # one row per centre
            counts[c] += m
            centres[c] += (np.array(total) - m * centres[c]) / counts[c]
    drawn.unpersist()
    return centres.tolist(), counts


def inertia(assigned: DataFrame, features: str, centres: Sequence[Sequence[float]], cluster: str = "cluster") -> float:
    sq = F.element_at(F.array(*[squared_distance(F.col(features), c) for c in centres]), F.col(cluster) + 1)
    return float(assigned.agg(F.sum(sq)).first()[0] or 0.0)


# ------------------------------------------------------------------- DBSCAN


def _cells_to_probe(cells: DataFrame, reach: int, grid_dims: int) -> DataFrame:
    """(a, b) with their boxes: every two different cells that may be ``reach`` steps apart or less.

    Cells meet in blocks of ``reach`` steps over their first ``grid_dims`` coordinates; each
    looks into the 3^g blocks around its own, so this is an equi-join.
    """
    block = [F.floor(F.element_at("cell", j + 1) / F.lit(reach)) for j in range(grid_dims)]
    steps = np.array(np.meshgrid(*[[-1, 0, 1]] * grid_dims)).T.reshape(-1, grid_dims)
    around = F.explode(F.array(*[F.array(*[b + F.lit(int(o)) for b, o in zip(block, step)]) for step in steps]))
    one = cells.select(F.col("cell").alias("a"), F.col("lo").alias("lo_a"), F.col("hi").alias("hi_a"), around.alias("block"))
    other = cells.select(F.col("cell").alias("b"), F.col("lo").alias("lo_b"), F.col("hi").alias("hi_b"), F.array(*block).alias("block"))
    return one.join(other, "block").where("a <> b").drop("block")


def _box_distances(dims: int) -> tuple[Column, Column]:
    """Squares of the least and the greatest distance between points of boxes a and b."""
    near = far = F.lit(0.0)
    for j in range(1, dims + 1):
        lo_a, hi_a, lo_b, hi_b = (F.element_at(c, j) for c in ("lo_a", "hi_a", "lo_b", "hi_b"))
        gap = F.greatest(F.lit(0.0), lo_b - hi_a, lo_a - hi_b)
        span = F.greatest(hi_b - lo_a, hi_a - lo_b)
        near, far = near + gap * gap, far + span * span
    return near, far


def _boxes(sites: DataFrame, keys: list[str], dims: int, *more: Column) -> DataFrame:
    """The smallest box around the sites of every group."""
    sides = [F.array(*[pick(F.element_at("f", j + 1)) for j in range(dims)]) for pick in (F.min, F.max)]
    return sites.groupBy(*keys).agg(sides[0].alias("lo"), sides[1].alias("hi"), *more)


def _linked_cells(core: DataFrame, pairs: DataFrame, side: float, eps: float, dims: int) -> DataFrame:
    """Those of ``pairs`` (a, b) of which some core points are within ``eps`` of each other.

    Both cells are halved again and again. Parts too far apart are dropped; parts whose
    points are all near enough link their cells, which then need no more halving.
    """
    near, far = _box_distances(dims)
    open_pairs = pairs.select("a", "b", F.col("a").alias("part_a"), F.col("b").alias("part_b"))
    found, halved = None, 0
    while True:
        halved += 1
        part = F.array(*[F.floor(F.element_at("f", j + 1) / F.lit(side / 2**halved)).cast("long") for j in range(dims)])
        parent = F.array(*[F.floor(F.element_at("f", j + 1) / F.lit(side / 2 ** (halved - 1))).cast("long") for j in range(dims)])
        parts = _boxes(core.withColumn("part", part).withColumn("parent", parent), ["parent", "part"], dims)
        of = lambda s: parts.select(F.col("parent").alias(f"part_{s}"), F.col("part").alias(f"new_{s}"), F.col("lo").alias(f"lo_{s}"), F.col("hi").alias(f"hi_{s}"))
        met = open_pairs.join(of("a"), "part_a").join(of("b"), "part_b").withColumn("linked", far <= eps * eps).where(near <= eps * eps)
        done = F.max("linked").over(Window.partitionBy("a", "b"))
        rows = met.select("a", "b", F.col("new_a").alias("part_a"), F.col("new_b").alias("part_b"), "linked", done.alias("done"))
        kept, _ = materialize(rows.where("linked OR NOT done"), "cell_links")
        new = kept.where("linked").select("a", "b").distinct()
        found = new if found is None else found.unionByName(new)
        open_pairs = kept.where("NOT done").drop("linked", "done")
        if open_pairs.isEmpty():
            return found


def dbscan(points: DataFrame, id_col: str, features: str, eps: float = 0.1, min_samples: int = 20,
           grid_dims: int = 3) -> DataFrame:
    """Density-based clusters (Ester et al. 1996); noise is -1.

    A neighbourhood is every point within ``eps`` (itself included); a core
    point has at least ``min_samples`` of them. Core points within ``eps`` are
    linked transitively; a cluster is named by its smallest core id; a border
    point takes the smallest name among adjacent clusters.

    Points with identical features are merged into weighted sites. Sites are
    sorted into cells so small that all points of a cell are neighbours: a cell of
    ``min_samples`` points holds core points only, and a cell's core points share
    their cluster, both without measuring a distance. Distances are
    measured from the sites of thinner cells, of which there are few around
    any point. Cells are linked side by side first; only those that are still in
    different clusters are compared further.
    """
    spark = points.sparkSession
    first = points.select(F.size(features).alias("n")).first()
    if first is None:
        return points.select(id_col, F.lit(-1).cast("bigint").alias("cluster"), F.lit(False).alias("is_core"))
    dims, limit = first.n, eps * eps
    side = eps / math.sqrt(dims) * (1 - 1e-9)
    reach, grid = math.ceil(eps / side) + 1, min(grid_dims, dims)
    cell = F.array(*[F.floor(F.element_at("f", j + 1) / F.lit(side)).cast("long") for j in range(dims)])
    sites = points.groupBy(F.col(features).alias("f")).agg(F.count("*").alias("w"), F.min(id_col).alias("sid"))
    sites = sites.withColumn("cell", cell).persist(StorageLevel.MEMORY_AND_DISK)
    cells = _boxes(sites, ["cell"], dims, F.sum("w").alias("held"))
    near, far = _box_distances(dims)
    met = _cells_to_probe(cells, reach, grid).where(near <= limit).select("a", "b").persist(StorageLevel.MEMORY_AND_DISK)

    # Core sites: all of a full cell; in thinner cells, those with enough neighbours around.
    square = sum(((F.element_at("f", j + 1) - F.element_at("g", j + 1)) ** 2 for j in range(1, dims)), (F.element_at("f", 1) - F.element_at("g", 1)) ** 2)
    thin = sites.join(cells.where(F.col("held") < min_samples).select("cell", "held"), "cell")
    around = sites.select(F.col("cell").alias("b"), F.col("f").alias("g"), F.col("w").alias("near_w"))
    counted = thin.select(F.col("cell").alias("a"), "sid", "f").join(met, "a").join(around, "b").where(square <= limit)
    density = thin.join(counted.groupBy("sid").agg(F.sum("near_w").alias("others")), "sid", "left")
    thin_core = density.where(F.col("held") + F.coalesce("others", F.lit(0)) >= min_samples).select("sid")
    full = sites.join(cells.where(F.col("held") >= min_samples).select("cell"), "cell", "left_semi").select("sid")
    core, core_path = materialize(sites.join(full.unionByName(thin_core), "sid", "left_semi"), "core_sites")

    # Clusters are connected cells; a cell is named by its smallest core id, and so is a cluster.
    named = core.groupBy("cell").agg(F.min("sid").alias("sid"))
    name = lambda s: named.select(F.col("cell").alias(s), F.col("sid").alias(f"name_{s}"))
    core_pairs = met.join(name("a"), "a").join(name("b"), "b").where("name_a < name_b").persist(StorageLevel.MEMORY_AND_DISK)
    apart = F.aggregate(F.zip_with("a", "b", lambda x, y: F.abs(x - y)), F.lit(0).cast("long"), lambda s, x: s + x)
    linked = _linked_cells(core, core_pairs.where(apart == 1), side, eps, dims)
    edges = core_pairs.join(linked, ["a", "b"]).select(F.col("name_a").alias("a"), F.col("name_b").alias("b"))
    labels = _components(edges, named.select("sid"))
    label = lambda s: labels.select(F.col("sid").alias(f"name_{s}"), F.col("label").alias(f"label_{s}"))
    split = core_pairs.where(apart > 1).join(label("a"), "name_a").join(label("b"), "name_b").where("label_a <> label_b")
    linked = _linked_cells(core, split.select("a", "b"), side, eps, dims)
    further = split.join(linked, ["a", "b"]).select(F.col("label_a").alias("a"), F.col("label_b").alias("b"))
    merged = _components(further, labels.select(F.col("label").alias("sid")).distinct())
    clusters = named.join(labels, "sid").join(merged.select(F.col("sid").alias("label"), F.col("label").alias("cluster")), "label").select("cell", "cluster")

    # Border sites: not core, but near a core site of their own or another cell.
    rest = sites.join(core.select("sid"), "sid", "left_anti").select("sid", "f", F.col("cell").alias("a"))
    own = rest.join(clusters.withColumnRenamed("cell", "a"), "a").select("sid", "cluster")
    of_core = core.select(F.col("cell").alias("b"), F.col("f").alias("g")).join(clusters.withColumnRenamed("cell", "b"), "b")
    others = rest.join(met, "a").join(of_core, "b").where(square <= limit).select("sid", "cluster")
    border = own.unionByName(others).groupBy("sid").agg(F.min("cluster").alias("cluster"))
    of_site = core.join(clusters, "cell").select("sid", "cluster", F.lit(True).alias("is_core")).unionByName(border.withColumn("is_core", F.lit(False)))
    out = points.select(id_col, F.col(features).alias("f")).join(sites.select("f", "sid"), "f").join(of_site, "sid", "left")
    result, _ = materialize(out.select(
        id_col,
        F.coalesce(F.col("cluster"), F.lit(-1)).cast("bigint").alias("cluster"),
        F.coalesce(F.col("is_core"), F.lit(False)).alias("is_core"),
    ), "density_clusters")
    for cached in (sites, met, core_pairs):
        cached.unpersist()
    remove_own_output(spark, core_path)
    return result


def _components(edges: DataFrame, nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Smallest node id of each connected component, for every node.

    Each round takes the minimum label over a node's neighbours, then jumps
    every label to its own label (pointer jumping), which roughly halves the
    remaining distance; rounds are written out until no label changes.
    Labels only decrease, so this ends; a ``max_rounds`` that is reached
    first raises rather than return unfinished labels.
    """
    spark = nodes.sparkSession
    und = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    und = und.persist(StorageLevel.MEMORY_AND_DISK)
    labels = nodes.select("sid", F.col("sid").alias("label"))
    previous = None
    rounds = 0
    while True:
        neigh = und.join(labels.withColumnRenamed("sid", "b").withColumnRenamed("label", "lb"), "b").groupBy(
            F.col("a").alias("sid")
        ).agg(F.min("lb").alias("m"))
        step = labels.join(neigh, "sid", "left").select(
            "sid", F.least("label", F.coalesce("m", "label")).alias("label"), F.col("label").alias("old")
        )
        jumped = step.alias("s").join(
            step.select(F.col("sid").alias("label"), F.col("label").alias("via")), "label", "left"
        ).select("sid", F.least("label", F.coalesce("via", "label")).alias("label"), "old")
        new, path = materialize(jumped, "components_round")
        if previous is not None:
            remove_own_output(spark, previous)
        previous = path
        changed = new.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new.select("sid", "label")
        rounds += 1
        if changed == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
    und.unpersist()
    return labels


# ------------------------------------------------------ self-organizing map


def _nearest(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.stack([((x - w) ** 2).sum(axis=1) for w in weights]).argmin(axis=0)


def nearest_unit(features: Column, weights: np.ndarray) -> Column:
    """Each point's nearest unit, ties to the smaller; for more units than one generated expression can hold."""

    @F.pandas_udf("int")
    def unit(points: pd.Series) -> pd.Series:
        return pd.Series(_nearest(np.stack(points), weights)) if len(points) else pd.Series([], dtype="int32")

    return unit(features)


def _won_points(features: str, weights: np.ndarray, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number and sum of the points that each unit wins (the nearest one) in each batch."""
    for batch in batches:
        x = np.stack(batch[features])
        unit = _nearest(x, weights)
        won = np.unique(unit)
        yield pd.DataFrame({"unit": won, "n": [(unit == u).sum() for u in won], "total": [x[unit == u].sum(axis=0) for u in won]})


def som_map(points: DataFrame, features: str, rows: int = 6, cols: int = 6, epochs: int = 20) -> np.ndarray:
    """Weights of a map whose winner is the nearest unit, unit ``i * cols + j`` at grid position ``(i, j)``.

    The units start on the plane of the points' two main directions, so
    neighbours begin alike. Each epoch sums the points per winner in one
    distributed pass and moves every unit to the mean of all points, weighted
    by a Gaussian of the grid distance whose width shrinks from half the grid
    to a little over half a step.
    """
    d = len(points.select(features).first()[0])
    x = [F.element_at(features, j + 1) for j in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    moments = points.agg(*(F.avg(c) for c in x), *(F.covar_pop(x[i], x[j]) for i, j in pairs)).first()
    covariance = np.zeros((d, d))
    for (i, j), c in zip(pairs, moments[d:]):
        covariance[i, j] = covariance[j, i] = c
    spread, axes = np.linalg.eigh(covariance)
    plane = (axes * np.sqrt(np.maximum(spread, 0.0)))[:, ::-1][:, :2]
    grid = np.array([(i, j) for i in range(rows) for j in range(cols)], dtype=float)
    centred = 2.0 * grid / np.maximum([rows - 1, cols - 1], 1) - 1.0
    w = np.array(moments[:d]) + 1.5 * centred[:, : plane.shape[1]] @ plane.T
    apart = ((grid[:, None, :] - grid[None, :, :]) ** 2).sum(axis=2)
    data = points.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    for width in np.geomspace(max(rows, cols) / 2.0, 0.6, epochs):
        won = data.mapInPandas(partial(_won_points, features, w), "unit int, n long, total array<double>")
        totals = won.groupBy("unit").agg(F.sum("n"), *(F.sum(F.element_at("total", j + 1)) for j in range(d)))
        counts, sums = np.zeros(len(w)), np.zeros_like(w)
        for u, n, *total in totals.collect():  # one row per unit
            counts[u], sums[u] = n, total
        near = np.exp(-apart / (2.0 * width * width))
        w = (near @ sums) / (near @ counts)[:, None]
    data.unpersist()
    return w


@dataclass
class SomModel:
    rows: int
    cols: int
    weights: np.ndarray  # (rows * cols, d), unit = i * cols + j

    def winner(self, features: Column) -> Column:
        """The unit with the largest dot product, ties to the smaller unit."""
        return argmax(F.array(*[dot(features, w) for w in self.weights]))

    def codebook(self, spark) -> DataFrame:
        rows = [
            (u, u // self.cols, u % self.cols, [float(v) for v in self.weights[u]])
            for u in range(self.rows * self.cols)
        ]
        return spark.createDataFrame(rows, "unit int, i int, j int, weights array<double>")


def som_fit(
    points: DataFrame,
    features: str,
    rows: int = 6,
    cols: int = 6,
    epochs: int = 30,
    seed: int = 42,
    rate: float = 0.3,
) -> SomModel:
    """Batch self-organizing map (Kohonen) over a ``rows x cols`` grid.

    Weights start uniform in [-1, 1]. Each epoch is one distributed pass:
    every point's winner (largest dot product) is found with a broadcast-free
    unrolled expression and points are summed per winner; each unit then
    moves by the mean of its per-point updates ``eta * exp(-D) * (x - w)``
    from winners within the radius ``r`` on the grid (``D`` the truncated grid
    distance, ``eta = rate / (t + 1)``, updates below 1e-6 ignored). The radius
    starts at ``round(0.8 * max(rows, cols))`` and shrinks linearly to 1.
    """
    d = len(points.select(features).first()[0])
    rng = np.random.default_rng(seed)
    units = rows * cols
    w = rng.uniform(-1.0, 1.0, size=(units, d))
    grid = np.array([(u // cols, u % cols) for u in range(units)], dtype=float)
    dist = np.floor(np.sqrt(((grid[:, None, :] - grid[None, :, :]) ** 2).sum(axis=2)))
    data = points.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    r0 = round(0.8 * max(rows, cols))
    for t in range(epochs):
        model = SomModel(rows, cols, w)
        stats = (
            data.select(model.winner(F.col(features)).alias("u"), features)
            .groupBy("u")
            .agg(F.count("*").alias("n"), *[F.sum(F.element_at(features, j + 1)).alias(f"s{j}") for j in range(d)])
            .collect()
        )
        sums = np.zeros((units, d))
        counts = np.zeros(units)
        for r in stats:
            sums[r["u"]] = [r[f"s{j}"] for j in range(d)]
            counts[r["u"]] = r["n"]
        radius = max(1.0, r0 - (r0 - 1.0) * t / max(epochs - 1, 1))
        eta = rate / (t + 1)
        h = eta * np.exp(-dist) * (dist <= radius)
        h[h < 1e-6] = 0.0
        # Mean over every point whose winner is within the radius of unit u.
        reach = (dist <= radius) & (h > 0)
        denom = reach.astype(float) @ counts
        delta = h @ sums - (h @ counts)[:, None] * w
        moved = denom > 0
        w[moved] = w[moved] + delta[moved] / denom[moved, None]
    data.unpersist()
    return SomModel(rows, cols, w)
