"""Coin-trial jobs: one EM round and EM to convergence for two unknown coins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import mixture
from quarry.sources.tables import read_table

# Starting guesses for the two coins' head probabilities.
START_A = 0.7
START_B = 0.5


def trials(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "coin_trials", ["trial_id", "outcomes"])


def coin_em_step(spark: SparkSession, root: str) -> DataFrame:
    """Both coins' estimates after one EM round from (0.7, 0.5)."""
    return mixture.em_step(trials(spark, root), START_A, START_B)


def coin_em(spark: SparkSession, root: str) -> DataFrame:
    """Both coins' estimates at convergence and the number of rounds adopted."""
    r = mixture.em(trials(spark, root), START_A, START_B)
    return spark.createDataFrame(
        [(r.theta_a, r.theta_b, r.rounds)], "theta_a double, theta_b double, rounds int"
    )


# Reference SQL (DuckDB): one EM round from (0.7, 0.5) over trials with outcomes.
COIN_EM_STEP_SQL = """
WITH t AS (
  SELECT CAST(list_sum(outcomes) AS DOUBLE) AS h, CAST(len(outcomes) AS DOUBLE) AS n
  FROM coin_trials WHERE len(outcomes) > 0
),
w AS (
  SELECT h, n, 1.0 / (1.0 + exp((h * ln(0.5) + (n - h) * ln(0.5)) - (h * ln(0.7) + (n - h) * ln(0.3)))) AS wa
  FROM t
)
SELECT sum(wa * h) / sum(wa * n) AS theta_a, sum((1 - wa) * h) / sum((1 - wa) * n) AS theta_b FROM w
"""
