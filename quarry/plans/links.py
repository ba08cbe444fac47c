"""Link-graph jobs: transition weights and PageRank over the stored link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph
from quarry.sources.tables import read_table

DAMPING = 0.85
TOLERANCE = 1e-8
MAX_ROUNDS = 1000


def link_edges(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "link_edges", ["src", "dst", "weight"])


def link_transition_weights(spark: SparkSession, root: str) -> DataFrame:
    """Each site's out-links as shares of its total positive out-weight."""
    return graph.transition_weights(link_edges(spark, root))


def link_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Unnormalized PageRank (damping 0.85) of every site; dead ends leak rank."""
    nodes = read_table(spark, root, "link_nodes", ["node_id"]).withColumnRenamed("node_id", "id")
    result = graph.pagerank(nodes, link_edges(spark, root), DAMPING, TOLERANCE, MAX_ROUNDS)
    return result.ranks.select(F.col("id").alias("node_id"), "rank")


# Reference SQL (DuckDB): summed positive links with their share of the source's total.
LINK_TRANSITION_WEIGHTS_SQL = """
WITH l AS (SELECT src, dst, sum(weight) AS weight FROM link_edges GROUP BY src, dst HAVING sum(weight) > 0)
SELECT src, dst, weight, weight / sum(weight) OVER (PARTITION BY src) AS share FROM l
"""
