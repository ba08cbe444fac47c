"""Two-coin binomial mixture fitted by expectation-maximization.

Each trial is a run of tosses of one of two coins, chosen with equal,
fixed probability. A trial is reduced to ``(h, n)``, its heads and tosses.
One round weights each trial by the normalized likelihood under each coin
and re-estimates each coin's head probability as weighted heads over
weighted tosses.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def heads_and_tosses(trials: DataFrame, outcomes: str = "outcomes") -> DataFrame:
    """``h`` and ``n`` per trial; trials without outcomes are dropped (they change nothing)."""
    return trials.select(
        F.aggregate(outcomes, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("h"),
        F.size(outcomes).cast("bigint").alias("n"),
    ).where(F.col("n") > 0)


def _log_lik(h: Column, n: Column, theta: float) -> Column:
    return h * F.lit(math.log(theta)) + (n - h) * F.lit(math.log1p(-theta))


def em_step(trials: DataFrame, theta_a: float, theta_b: float, outcomes: str = "outcomes") -> DataFrame:
    """One EM round as a single distributed aggregate; returns ``theta_a, theta_b``."""
    hn = heads_and_tosses(trials, outcomes)
    la = _log_lik(F.col("h"), F.col("n"), theta_a)
    lb = _log_lik(F.col("h"), F.col("n"), theta_b)
    wa = F.lit(1.0) / (F.lit(1.0) + F.exp(lb - la))
    weighted = hn.select("h", "n", wa.alias("wa"))
    return weighted.agg(
        (F.sum(F.col("wa") * F.col("h")) / F.sum(F.col("wa") * F.col("n"))).alias("theta_a"),
        (F.sum((1 - F.col("wa")) * F.col("h")) / F.sum((1 - F.col("wa")) * F.col("n"))).alias("theta_b"),
    )


@dataclass
class EMResult:
    theta_a: float
    theta_b: float
    rounds: int


def _round(h: np.ndarray, n: np.ndarray, c: np.ndarray, ta: float, tb: float) -> tuple[float, float]:
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        la = h * np.log(ta) + (n - h) * np.log1p(-ta)
        lb = h * np.log(tb) + (n - h) * np.log1p(-tb)
        wa = 1.0 / (1.0 + np.exp(lb - la))
        wb = 1.0 - wa
        return (float(np.sum(c * wa * h) / np.sum(c * wa * n)),
                float(np.sum(c * wb * h) / np.sum(c * wb * n)))


def em(
    trials: DataFrame,
    theta_a: float = 0.7,
    theta_b: float = 0.5,
    tol: float = 1e-8,
    max_iter: int = 10_000,
    outcomes: str = "outcomes",
) -> EMResult:
    """Repeat EM rounds until the first estimate moves less than ``tol``.

    One distributed aggregate counts trials per ``(h, n)``: these counts are
    exact sufficient statistics, bounded by the number of distinct trial
    lengths squared, so the rounds run on that small table. ``rounds`` counts
    adopted rounds; the final round that meets the tolerance is not counted.
    """
    stats = heads_and_tosses(trials, outcomes).groupBy("h", "n").count().collect()
    if not stats:
        return EMResult(theta_a, theta_b, 0)
    h = np.array([r["h"] for r in stats], dtype=float)
    n = np.array([r["n"] for r in stats], dtype=float)
    c = np.array([r["count"] for r in stats], dtype=float)
    rounds = 0
    ta, tb = theta_a, theta_b
    while True:
        na, nb = _round(h, n, c, ta, tb)
        if abs(na - ta) < tol or rounds >= max_iter:
            ta, tb = na, nb
            break
        ta, tb = na, nb
        rounds += 1
    log.info("coin EM: %d rounds", rounds)
    return EMResult(ta, tb, rounds)
