"""k-nearest-neighbour classification over image vectors.

Training rows are sorted into cells around k-means centres. The exact search looks
at a query's nearest cells first, which bounds how far its k-th neighbour can be. By the
triangle inequality a cell whose rows must all be further away is ruled out without
measuring a distance; the query meets the others only. The approximate search looks
at a fixed number of nearest cells, chosen so that nearly all queries of a sample
find all of their true neighbours there.

Queries and cells meet in co-grouped blocks of bounded size: a cell that holds many rows is
split, and every block returns its local top k per query, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

MOST_CELLS = 1024
QUERIES = 20_000  # queries that meet a block of training rows at a time
AT_ONCE = 512  # queries whose distances a task holds at a time
SAMPLED = 200  # queries searched exactly to choose the number of cells

CANDIDATE_SCHEMA = "qid long, tid long, dist double, tlabel int"


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _local_top_k(q: pa.Table, t: pa.Table, k: int) -> pa.Table:
    """Top k training rows per query by (squared distance, id) within one block pair."""
    kinds = pa.schema([("qid", pa.int64()), ("tid", pa.int64()), ("dist", pa.float64()), ("tlabel", pa.int32())])
    if not q.num_rows or not t.num_rows:
        return kinds.empty_table()
    qx, tx = _vectors(q["x"]), _vectors(t["x"]).astype(np.float64)
    qid, tid, labels = (np.asarray(c.to_numpy()) for c in (q["id"], t["id"], t["label"]))
    squares, kk = (tx * tx).sum(axis=1), min(k, len(tx))
    found = []
    for start in range(0, len(qx), AT_ONCE):
        part = qx[start : start + AT_ONCE].astype(np.float64)
        d = np.maximum((part * part).sum(axis=1)[:, None] + squares[None, :] - 2.0 * (part @ tx.T), 0.0)
        cuts = np.partition(d, kk - 1, axis=1)[:, kk - 1]
        best = np.empty((len(part), kk), np.int64)
        for i, row in enumerate(d):
            near = np.flatnonzero(row <= cuts[i])
            best[i] = near[np.lexsort((tid[near], row[near]))][:kk]
        at = best.ravel()
        columns = [np.repeat(qid[start : start + AT_ONCE], kk), tid[at], np.take_along_axis(d, best, axis=1).ravel(), labels[at]]
        found.append(pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, kinds)], schema=kinds))
    return pa.Table.from_batches(found, kinds)


def vote(candidates: DataFrame, k: int) -> DataFrame:
    """Plurality vote of each query's k nearest candidates; ties to the smaller label.

    Candidates are ranked by distance, then training id. ``votes`` is how many of
    a query's ``neighbours`` carry the predicted label.
    """
    w = Window.partitionBy("qid").orderBy("dist", "tid")
    top = candidates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    counts = top.groupBy("qid", "tlabel").count()
    best = counts.groupBy("qid").agg(
        F.min_by("tlabel", F.struct((-F.col("count")).alias("n"), F.col("tlabel").alias("l"))).alias("prediction"),
        F.max("count").alias("votes"),
        F.sum("count").alias("neighbours"),
    )
    return best


@dataclass(frozen=True)
class Cells:
    """Training rows (id, x, label, cell, sub) by nearest centre, and what is known of each cell.

    ``facts`` has a row per cell: its number of rows and of sub-blocks, and the least and
    greatest distance of its rows from the centre.
    """

    rows: DataFrame
    centres: np.ndarray
    facts: dict[int, tuple[int, int, float, float]]


def _distances(x: pd.Series, centres: np.ndarray) -> np.ndarray:
    m = np.vstack(x.to_numpy()).astype(np.float64)
    d = (m * m).sum(axis=1)[:, None] + (centres * centres).sum(axis=1)[None, :] - 2.0 * m @ centres.T
    return np.sqrt(np.maximum(d, 0.0))


def _slices(rows: int) -> Iterator[slice]:
    return (slice(i, i + AT_ONCE) for i in range(0, rows, AT_ONCE))


def build_cells(train: DataFrame, cells: int | None = None, block_rows: int = 2048, seed: int = 42, kmeans_iter: int = 5) -> Cells:
    """Sort ``train`` (id, x, label) into at most ``MOST_CELLS`` cells.

    The cells only route queries, so a few k-means rounds suffice.
    """
    train = train.select("id", "x", F.col("label").cast("int").alias("label")).persist(StorageLevel.MEMORY_AND_DISK)
    count = cells or min(MOST_CELLS, max(2, round(math.sqrt(train.count()) / 2)))
    model = KMeans(k=count, seed=seed, maxIter=kmeans_iter, featuresCol="v").fit(train.select(array_to_vector("x").alias("v")))
    centres = np.array([np.asarray(v) for v in model.clusterCenters()])

    @F.pandas_udf("cell int, away double")
    def nearest(x: pd.Series) -> pd.DataFrame:
        cell, away = np.zeros(len(x), "int32"), np.zeros(len(x))
        for part in _slices(len(x)):
            d = _distances(x[part], centres)
            cell[part], away[part] = d.argmin(axis=1), d.min(axis=1)
        return pd.DataFrame({"cell": cell, "away": away})

    placed, _ = materialize(train.withColumn("at", nearest("x")).select("id", "x", "label", "at.*"), "neighbour_cells")
    train.unpersist()
    facts = placed.groupBy("cell").agg(F.count("*").alias("n"), F.min("away").alias("lo"), F.max("away").alias("hi")).collect()
    known = {r.cell: (r.n, math.ceil(r.n / block_rows), r.lo, r.hi) for r in facts}
    subs = F.element_at(F.create_map(*(F.lit(int(v)) for c, f in known.items() for v in (c, f[1]))), F.col("cell"))
    return Cells(placed.withColumn("sub", F.pmod(F.xxhash64("id"), subs).cast("int")).drop("away"), centres, known)


def _meet(queries: DataFrame, cells: Cells, k: int, count: int) -> DataFrame:
    """Each of ``count`` queries' best ``k`` rows of every sub-block of the cells it names in ``probe``."""
    subs = F.create_map(*(F.lit(int(v)) for c, f in cells.facts.items() for v in (c, f[1])))
    sent = queries.select("id", "x", F.explode("probe").alias("cell"))
    sent = sent.select("id", "x", "cell", F.explode(F.sequence(F.lit(0), F.element_at(subs, F.col("cell")) - 1)).alias("sub"))
    # Many queries may name one cell: they meet it in batches of their own.
    turns = count // QUERIES + 1
    sent = sent.withColumn("turn", F.pmod(F.xxhash64("id"), F.lit(turns)).cast("int"))
    rows = cells.rows.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    keys = ["cell", "sub", "turn"]
    return sent.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(lambda q, t: _local_top_k(q, t, k), CANDIDATE_SCHEMA)


def _exact_candidates(cells: Cells, queries: DataFrame, k: int) -> DataFrame:
    """Candidates that include every query's true ``k`` nearest rows."""
    known = np.array(sorted(cells.facts), "int32")
    rows, lo, hi = (np.array([cells.facts[c][i] for c in known], float) for i in (0, 2, 3))
    centres = cells.centres[known]

    @F.pandas_udf("array<int>")
    def first_cells(x: pd.Series) -> pd.Series:
        """The nearest cells that hold ``k`` rows together."""
        orders = (o for part in _slices(len(x)) for o in np.argsort(_distances(x[part], centres), axis=1, kind="stable"))
        return pd.Series([known[o[: int(np.searchsorted(rows[o].cumsum(), k)) + 1]] for o in orders], dtype=object)

    @F.pandas_udf("array<int>")
    def cells_in_reach(x: pd.Series, reach: pd.Series, seen: pd.Series) -> pd.Series:
        found = []
        for part in _slices(len(x)):
            d = _distances(x[part], centres)
            # A row lies between lo and hi from its centre, and no nearer to any other centre.
            least = np.maximum.reduce([d - hi, lo - d, (d - d.min(axis=1, keepdims=True)) / 2])
            near = least <= reach[part].to_numpy()[:, None] * (1 + 1e-9) + 1e-9
            found += [np.setdiff1d(known[n], s) for n, s in zip(near, seen[part])]
        return pd.Series(found, dtype=object)

    # Both are read again when the caller uses the result, so they are stored, not cached.
    begun, _ = materialize(queries.select("id", "x", first_cells("x").alias("probe")), "begun_queries")
    count = begun.count()
    found, _ = materialize(_meet(begun, cells, k, count), "near_neighbours")
    nth = F.row_number().over(Window.partitionBy("qid").orderBy("dist", "tid"))
    reach = found.withColumn("nth", nth).where(F.col("nth") <= k).groupBy("qid").agg(
        F.sqrt(F.when(F.count("*") == k, F.max("dist")).otherwise(F.lit(float("inf")))).alias("reach")
    )
    further = begun.join(reach, begun["id"] == reach["qid"]).select("id", "x", cells_in_reach("x", "reach", "probe").alias("probe"))
    return found.unionByName(_meet(further, cells, k, count))


def knn_exact(train: DataFrame, queries: DataFrame, k: int = 20, cells: int | None = None) -> DataFrame:
    """Exact k nearest neighbours by Euclidean distance, ties by smaller training id.

    ``train`` and ``queries`` have ``id``, ``x ARRAY<FLOAT|DOUBLE>`` and
    (train) ``label``. Returns the plurality vote of each query (see ``vote``).
    """
    return vote(_exact_candidates(build_cells(train, cells), queries, k), k)


def knn_ivf(
    train: DataFrame, queries: DataFrame, k: int = 20, cells: int | None = None, probes: int | None = None, recall: float = 0.97
) -> DataFrame:
    """Approximate k nearest neighbours: every query looks into its ``probes`` nearest cells.

    Without ``probes``, up to ``SAMPLED`` queries are searched exactly, and as many
    cells are looked into as hold all true neighbours of the share ``recall`` of them.
    """
    held = build_cells(train, cells)
    known = np.array(sorted(held.facts), "int32")
    centres = held.centres[known]

    @F.pandas_udf("array<int>")
    def by_distance(x: pd.Series) -> pd.Series:
        orders = (known[np.argsort(_distances(x[part], centres), axis=1, kind="stable")] for part in _slices(len(x)))
        return pd.Series([o for order in orders for o in order], dtype=object)

    if probes is None:
        sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLED)
        nth = F.row_number().over(Window.partitionBy("qid").orderBy("dist", "tid"))
        true = _exact_candidates(held, sample, k).withColumn("nth", nth).where(F.col("nth") <= k).select("qid", "tid")
        place = true.join(held.rows.select(F.col("id").alias("tid"), "cell"), "tid").join(
            sample.select(F.col("id").alias("qid"), by_distance("x").alias("order")), "qid"
        )
        furthest = place.groupBy("qid").agg(F.max(F.array_position("order", F.col("cell"))).alias("rank"))
        probes = furthest.agg(F.percentile("rank", recall)).first()[0]
    probes = math.ceil(probes or 1)
    probing = queries.select("id", "x", F.slice(by_distance("x"), 1, probes).alias("probe"))
    return vote(_meet(probing, held, k, queries.count()), k)
