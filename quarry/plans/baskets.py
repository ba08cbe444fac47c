"""Market-basket jobs over stored tables: brands, project tags and film genres.

Each job reads only the columns it needs and returns a DataFrame; the
itemsets are computed once per job and reused by the rule derivation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import patterns
from quarry.sources.tables import read_csv_column, read_table

# Thresholds of the brand job (which brands are bought together).
BRAND_MIN_SUPPORT = 0.003
BRAND_MAX_SIZE = 3
BRAND_MIN_CONFIDENCE = 0.15

# Thresholds of the tag and genre jobs: support 5%, up to three items, confidence 70%.
TAG_MIN_SUPPORT = 0.05
TAG_MAX_SIZE = 3
TAG_MIN_CONFIDENCE = 0.7


def brand_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One basket per order: the distinct brands of the parts on its lines.

    Orders whose lines match no brand keep an empty basket (left join), so
    they count in the support denominator. Spark broadcasts the two-column
    part projection only when its estimated size is under the broadcast
    threshold, and shuffles both sides otherwise.
    """
    lines = read_table(spark, root, "lineitem", ["l_orderkey", "l_partkey"]).where(
        F.col("l_orderkey").isNotNull()
    )
    parts = read_table(spark, root, "part", ["p_partkey", "p_brand"]).where(
        F.col("p_brand").isNotNull()
    )
    pairs = lines.join(parts, lines.l_partkey == parts.p_partkey, "left")
    return patterns.baskets_from_pairs(pairs, "l_orderkey", "p_brand")


def brand_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Brand sets of up to three bought together in at least 0.3% of orders."""
    baskets = brand_baskets(spark, root)
    return patterns.frequent_itemsets(baskets, BRAND_MIN_SUPPORT, BRAND_MAX_SIZE)


def brand_rules(spark: SparkSession, root: str) -> DataFrame:
    """Association rules between brands at confidence 0.15."""
    itemsets = brand_itemsets(spark, root)
    return patterns.association_rules(itemsets, BRAND_MIN_CONFIDENCE)


def tag_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One basket per project: its distinct non-null tags, exactly as written.

    A tag containing a comma stays one tag; a repeated row changes nothing;
    a project whose tags are all null is an empty basket.
    """
    pairs = read_table(spark, root, "project_tags", ["project_id", "tag_name"])
    return patterns.baskets_from_pairs(pairs, "project_id", "tag_name")


def keyword_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Tag sets of up to three found together in at least 5% of projects."""
    return patterns.frequent_itemsets(tag_baskets(spark, root), TAG_MIN_SUPPORT, TAG_MAX_SIZE)


def keyword_rules(spark: SparkSession, root: str) -> DataFrame:
    """Association rules between project tags at confidence 0.7."""
    return patterns.association_rules(keyword_itemsets(spark, root), TAG_MIN_CONFIDENCE)


def project_tag_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Tags that a project lacks but that the tag rules expect beside the tags it has."""
    found = patterns.suggest_items(tag_baskets(spark, root), "project_id", keyword_rules(spark, root))
    return found.withColumnRenamed("item", "tag_name")


def keyword_itemsets_seeded(spark: SparkSession, root: str) -> DataFrame:
    """Tag sets up to three, mined from single tags whose supports count rows.

    This is the legacy keyword report's counting: single tags are counted
    over the rows of the tag table (so a repeated pair counts twice
    for its tag), kept at support 0.05, and passed in as the first level;
    larger sets are then mined over baskets restricted to those tags.
    """
    pairs = read_table(spark, root, "project_tags", ["project_id", "tag_name"])
    n = patterns.basket_count(pairs, "project_id")
    rows = pairs.where(F.col("project_id").isNotNull() & F.col("tag_name").isNotNull())
    seeds = (
        rows.groupBy("tag_name").agg(F.count("*").alias("freq"))
        .select(
            F.array("tag_name").alias("items"),
            F.lit(1).alias("size"),
            F.col("freq").cast("bigint").alias("freq"),
            (F.col("freq").cast("double") / F.lit(float(max(n, 1)))).alias("support"),
        )
        .where(F.col("support") >= F.lit(TAG_MIN_SUPPORT))
    )
    baskets = tag_baskets(spark, root)
    return patterns.frequent_itemsets_seeded(baskets, seeds, TAG_MIN_SUPPORT, TAG_MAX_SIZE, n)


def keyword_rules_seeded(spark: SparkSession, root: str) -> DataFrame:
    """Tag rules at confidence 0.7 from the seeded tag sets.

    A single-tag antecedent's support counts rows, as in the legacy keyword
    report, so these confidences can be compared with older reports.
    """
    return patterns.association_rules(keyword_itemsets_seeded(spark, root), TAG_MIN_CONFIDENCE)


def tag_triple_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Three-tag sets whose three pairs are all frequent: the level-3 candidates."""
    pairs = patterns.frequent_itemsets(tag_baskets(spark, root), TAG_MIN_SUPPORT, 2)
    return patterns.extend_itemsets(pairs.where(F.col("size") == 2), 3)


def tag_set_support(spark: SparkSession, root: str) -> DataFrame:
    """Support of every level-3 candidate tag set over all projects, unthresholded."""
    baskets = tag_baskets(spark, root).cache()
    n = baskets.count()
    pairs = patterns.frequent_itemsets(baskets, TAG_MIN_SUPPORT, 2, n_baskets=n)
    cands = patterns.extend_itemsets(pairs.where(F.col("size") == 2), 3)
    return patterns.itemset_support(baskets, cands, n_baskets=n)


def genre_baskets(spark: SparkSession, root: str) -> DataFrame:
    """One basket per film with genres: the distinct pipe-separated pieces.

    Only the ``genres`` column is read; nothing is trimmed or case-folded.
    """
    films = read_table(spark, root, "films", ["genres"])
    return patterns.baskets_from_delimited(films, "genres", "|")


def genre_rules_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Genre rules (support 0.05, up to three genres, confidence 0.7) from a film-list CSV export."""
    baskets = patterns.baskets_from_delimited(read_csv_column(spark, path, "genres"), "genres", "|")
    itemsets = patterns.frequent_itemsets(baskets, TAG_MIN_SUPPORT, TAG_MAX_SIZE)
    return patterns.association_rules(itemsets, TAG_MIN_CONFIDENCE)


def genre_itemsets(spark: SparkSession, root: str) -> DataFrame:
    """Genre sets of up to three in at least 5% of the films with genres."""
    return patterns.frequent_itemsets(genre_baskets(spark, root), TAG_MIN_SUPPORT, TAG_MAX_SIZE)


def genre_rules(spark: SparkSession, root: str) -> DataFrame:
    """Association rules between genres at confidence 0.7."""
    return patterns.association_rules(genre_itemsets(spark, root), TAG_MIN_CONFIDENCE)
