"""Link-graph operators: adjacency rows to edges, transition weights, PageRank.

Graphs are two DataFrames, ``vertices(id)`` and ``edges(src, dst, weight)``.
The rank vector has one row per vertex and stays distributed; each PageRank
round is a join of ranks to edges on ``src`` and a sum per ``dst``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize, remove_own_output

log = logging.getLogger(__name__)


def edges_from_adjacency(
    rows: DataFrame,
    index: DataFrame,
    block_size: int,
    src_col: str = "src",
    block_col: str = "block",
    values_col: str = "values",
) -> DataFrame:
    """Weighted directed edges from dense adjacency rows; zero cells are dropped.

    ``rows`` holds a source vertex, a column block number and the dense
    values of that block (column ``j`` of block ``b`` is vertex index
    ``b * block_size + j``). ``index(idx, id)`` maps vertex indexes to ids.
    Blocks without links may be absent, which keeps a sparse graph small.
    """
    cells = rows.select(
        F.col(src_col).alias("src"),
        F.col(block_col).cast("bigint").alias("_b"),
        F.posexplode(values_col).alias("_j", "weight"),
    ).where(F.col("weight") != 0)
    cells = cells.select(
        "src", (F.col("_b") * F.lit(block_size) + F.col("_j")).alias("idx"), "weight"
    )
    return cells.join(index.select("idx", F.col("id").alias("dst")), "idx").select(
        "src", "dst", F.col("weight").cast("double").alias("weight")
    )


def transition_weights(edges: DataFrame) -> DataFrame:
    """Each source's out-links normalized to shares that sum to one.

    Rows with the same ``(src, dst)`` are one link with the summed weight;
    links whose summed weight is not above 0 are dropped, and so are sources
    without positive out-weight. The per-source total is a partial aggregate
    joined back on ``src`` (adaptive execution splits a hub's skewed join).
    """
    links = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).where(
        F.col("weight") > 0
    )
    totals = links.groupBy("src").agg(F.sum("weight").alias("_total"))
    return links.join(totals, "src").select(
        "src", "dst", "weight", (F.col("weight") / F.col("_total")).alias("share")
    )


BLENDED = 4  # changes of the last rounds that are combined after each batch


def _blend(products: np.ndarray) -> np.ndarray:
    """Weights, summing to one, with which the rounds' changes cancel out best.

    ``products`` holds the inner products of the changes, oldest first. The last
    round alone is kept when no combination leaves less.
    """
    last = np.eye(len(products))[-1]
    size = np.sqrt(np.diag(products))
    if not np.all(size > 0):
        return last
    solved = np.linalg.pinv(products / np.outer(size, size), rcond=1e-13, hermitian=True) @ (1 / size) / size
    weights = solved / solved.sum() if solved.sum() else last
    left = weights @ products @ weights
    return weights if np.all(np.isfinite(weights)) and abs(left) < products[-1, -1] else last


@dataclass
class PageRankResult:
    ranks: DataFrame
    rounds: int
    change: float


def pagerank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-8,
    max_iter: int = 1000,
    id_col: str = "id",
    rounds_per_job: int = 10,
    links_per_part: int = 100_000,
) -> PageRankResult:
    """Unnormalized PageRank: ``r <- (1 - d) + d * sum_u P(u, v) r(u)`` from all ones.

    Dead ends pass nothing on, so ranks need not sum to the vertex count.
    The transition table gets one extra self-row per vertex (share 0, with its
    number of ``parts``) and is partitioned, sorted and cached once. The out-links of a source are
    dealt into parts of about ``links_per_part``, and its rank is sent to each,
    so a hub's links are spread over many tasks. A round is then a
    single join of the ranks to that table and one ``groupBy`` on the target:
    every link sends ``share * rank`` and every self-row carries the old ranks,
    so the new rank and its change come out of the same aggregation
    (partial aggregation first, so a hub receiving many links gets one row per
    map task). Each round reads the previous round once, so a plan of
    ``rounds_per_job`` rounds grows linearly; it is written to the work folder
    and read back, which keeps lineage and planning cost flat and means a
    lost executor recomputes at most one batch.

    Plain rounds shrink the error by the damping factor only, mostly along a few
    directions. So the ranks of each batch's last rounds are combined such that their
    changes cancel out (reduced rank extrapolation), and the next batch starts from there;
    only the changes' inner products reach the driver. Iteration stops at the first
    batch whose last plain round changes the ranks by less than ``tol`` (Euclidean
    norm), and reaching ``max_iter`` rounds first is an error.
    """
    spark = vertices.sparkSession
    verts = vertices.select(F.col(id_col).alias("id")).distinct()
    links = transition_weights(edges).select("src", "dst", "share")
    parts = links.groupBy("src").agg(F.ceil(F.count("*") / links_per_part).cast("int").alias("parts"))
    dealt = links.join(parts, "src").select(
        "src", F.pmod(F.hash("dst"), "parts").alias("part"), "dst", "share", F.lit(None).cast("int").alias("parts")
    )
    selfs = verts.withColumnRenamed("id", "src").join(parts, "src", "left").select(
        "src", F.lit(0).alias("part"), F.col("src").alias("dst"), F.lit(0.0).alias("share"), F.coalesce("parts", F.lit(1)).alias("parts")
    )
    trans = dealt.unionByName(selfs).repartition("src", "part").sortWithinPartitions("src", "part").persist(StorageLevel.MEMORY_AND_DISK)

    def step(ranks: DataFrame, carried: list[str]) -> DataFrame:
        """One round; the old rank becomes the last of the ``carried`` columns, if there are any."""
        sent = ranks.select(
            F.col("id").alias("src"), "rank", *carried[:-1], F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        )
        own = F.col("parts").isNotNull()
        return (
            trans.join(sent, ["src", "part"])
            .groupBy(F.col("dst").alias("id"))
            .agg(
                F.sum(F.col("share") * F.col("rank")).alias("_in"),
                *(F.max(F.when(own, F.col("rank" if c == carried[-1] else c))).alias(c) for c in carried),
                F.max("parts").alias("parts"),
            )
            .select("id", (F.lit(1.0 - damping) + F.lit(damping) * F.col("_in")).alias("rank"), *carried, "parts")
        )

    start = trans.where("parts IS NOT NULL").select(F.col("src").alias("id"), F.lit(1.0).alias("rank"), "parts")
    ranks, previous = materialize(start, "pagerank_round")
    rounds, change = 0, float("inf")
    while rounds < max_iter:
        n = min(rounds_per_job, max_iter - rounds)
        cur, carried = ranks, []
        for left in range(n, 0, -1):
            if left <= BLENDED:
                carried = [*carried, f"_r{len(carried)}"]
            cur = step(cur, carried)
        written, path = materialize(cur, "pagerank_round")
        remove_own_output(spark, previous)
        previous = path
        rounds += n
        held = [*carried, "rank"]
        changes = [F.col(b) - F.col(a) for a, b in zip(held, held[1:])]
        pairs = [(i, j) for i in range(len(changes)) for j in range(i + 1)]
        sums = written.agg(*(F.sum(changes[i] * changes[j]) for i, j in pairs)).first()
        products = np.zeros((len(changes), len(changes)))
        for (i, j), value in zip(pairs, sums):
            products[i, j] = products[j, i] = value or 0.0
        change = float(products[-1, -1]) ** 0.5
        if change < tol:
            break
        blend = sum(F.lit(float(w)) * F.col(c) for w, c in zip(_blend(products), held[1:]))
        ranks = written.select("id", blend.alias("rank"), "parts")
    else:
        raise RuntimeError(f"PageRank did not settle in {max_iter} rounds (last change {change:.3g})")
    log.info("pagerank: %d rounds, final change %.3g", rounds, change)
    trans.unpersist()
    return PageRankResult(ranks=written.select("id", "rank"), rounds=rounds, change=change)
