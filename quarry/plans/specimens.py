"""Specimen jobs: scaling, a repeatable split, classifiers and clustering.

Labelled specimens are the rows with features and species (copies stay
copies). Clustering points are the distinct specimen ids with features.
"""

from __future__ import annotations

import logging
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import kept
from quarry.operators import classify, cluster, features
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

SPLIT_SEED = 42
TEST_SIZE = 0.2
KMEANS_K = 4
KMEANS_SEED = 42
DBSCAN_EPS = 0.1
DBSCAN_MIN_SAMPLES = 20
SOM_ROWS = 6
SOM_COLS = 6
SOM_EPOCHS = 10
BOOST_ROUNDS = 300
BOOST_RATE = 0.8
FLIP_SPLIT_X = 5.8


def specimens(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "specimens", ["specimen_id", "features", "species"])


def labelled(spark: SparkSession, root: str) -> DataFrame:
    return specimens(spark, root).where(F.col("features").isNotNull() & F.col("species").isNotNull())


def specimen_minmax(spark: SparkSession, root: str) -> DataFrame:
    """Each measurement rescaled to [0, 1] over all rows with features."""
    df = features.minmax_scale(specimens(spark, root), "features", 0.0, 1.0)
    return df.select("specimen_id", "species", "scaled")


def specimen_split(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows with ``is_test``, a seeded function of the id (about 20%)."""
    df = features.train_test_split(labelled(spark, root), "specimen_id", SPLIT_SEED, TEST_SIZE)
    return df.select("specimen_id", "features", "species", "is_test")


def naive_bayes_model(spark: SparkSession, root: str) -> classify.GaussianNBModel:
    """The naive Bayes model of the training side, fitted once for these files and kept."""
    train = specimen_split(spark, root).where(~F.col("is_test"))
    path = kept.location(spark, "naive_bayes_model", root, "specimens", seed=SPLIT_SEED, test_size=TEST_SIZE)
    fit = partial(classify.gaussian_nb, train, "features", "species")
    return classify.kept_model(spark, path, classify.GaussianNBModel, fit)


def species_naive_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian naive Bayes fitted on the training side, scored on the test side."""
    model = naive_bayes_model(spark, root)
    test = specimen_split(spark, root).where(F.col("is_test"))
    out = test.select(
        "specimen_id", "species", model.predict(F.col("features")).alias("prediction")
    ).withColumn("correct", F.col("prediction") == F.col("species"))
    log.info("naive Bayes test accuracy: %.4f", features.accuracy(out, "species", "prediction"))
    return out


def naive_bayes_misclassified(spark: SparkSession, root: str) -> DataFrame:
    """Held-out specimens the naive Bayes model got wrong."""
    return species_naive_bayes(spark, root).where(~F.col("correct")).select("specimen_id", "species", "prediction")


def species_svm(spark: SparkSession, root: str) -> DataFrame:
    """RBF-kernel SVM (random-feature approximation) on features scaled to [-1, 1]."""
    scaled = features.minmax_scale(labelled(spark, root), "features", -1.0, 1.0, out="x")
    split = features.train_test_split(scaled, "specimen_id", SPLIT_SEED, TEST_SIZE)
    model = classify.kernel_svm(split.where(~F.col("is_test")), "x", "species")
    test = split.where(F.col("is_test"))
    out = test.select("specimen_id", "species", model.predict(F.col("x")).alias("prediction"))
    log.info("SVM test accuracy: %.4f", features.accuracy(out, "species", "prediction"))
    return out


def _tree(spark: SparkSession, root: str):
    """The split rows, the tree fitted to them, and where it is kept for these files."""
    split = specimen_split(spark, root)
    folder = kept.location(spark, "species_tree_model", root, "specimens", seed=SPLIT_SEED, test_size=TEST_SIZE)
    fit = lambda: classify.fit_tree(split.where(~F.col("is_test")), "features", "species")
    path = kept.finished(spark, folder, lambda to: fit().save(to))
    return split, DecisionTreeClassificationModel.load(path), path


def _by_tree(model: DecisionTreeClassificationModel, rows: DataFrame) -> DataFrame:
    model = model.setFeaturesCol("_vector").setPredictionCol("_class")
    scored = model.transform(rows.withColumn("_vector", array_to_vector("features")))
    return scored.withColumn("prediction", F.col("_class").cast("int"))


def species_tree(spark: SparkSession, root: str) -> DataFrame:
    """A Gini tree grown until pure, scored on the held-out rows; the model is saved."""
    split, model, _ = _tree(spark, root)
    scored = _by_tree(model, split.where(F.col("is_test"))).select("specimen_id", "species", "prediction")
    log.info("tree test accuracy: %.4f", features.accuracy(scored, "species", "prediction"))
    return scored


def tree_node_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every node of the fitted specimen tree with its training-row statistics."""
    _, _, path = _tree(spark, root)
    return classify.tree_nodes(spark, path, 3)


def species_labelling(spark: SparkSession, root: str) -> DataFrame:
    """Name the species of every unlabelled specimen with the classifier that is best on held-out rows.

    The winner (ties in the order naive Bayes, SVM, tree) is fitted anew on all labelled rows.
    """
    tests = {"naive_bayes": species_naive_bayes, "svm": species_svm, "tree": species_tree}
    scores = {name: features.accuracy(job(spark, root), "species", "prediction") for name, job in tests.items()}
    log.info("test accuracies: %s", scores)
    best = max(scores, key=scores.get)
    known = labelled(spark, root)
    unknown = specimens(spark, root).where("features IS NOT NULL AND species IS NULL")
    if best == "naive_bayes":
        model = classify.gaussian_nb(known, "features", "species")
        named = unknown.withColumn("prediction", model.predict(F.col("features")))
    elif best == "svm":
        scaled = features.scale_expr(F.col("features"), features.position_bounds(known, "features"), -1.0, 1.0)
        model = classify.kernel_svm(known.withColumn("x", scaled), "x", "species")
        named = unknown.withColumn("prediction", model.predict(scaled))
    else:
        named = _by_tree(classify.fit_tree(known, "features", "species"), unknown)
    return named.select("specimen_id", "prediction", F.lit(best).alias("model"))


def flipped_union(spark: SparkSession, root: str) -> DataFrame:
    """Two point sets split at x = 5.8, the second with flipped binary labels, stacked."""
    pts = labelled(spark, root).select(
        "specimen_id",
        F.element_at("features", 1).alias("x"),
        F.element_at("features", 2).alias("y"),
        (F.col("species") == 1).cast("int").alias("label"),
    )
    a = pts.where(F.col("x") < FLIP_SPLIT_X).withColumn("source", F.lit("a"))
    b = pts.where(~(F.col("x") < FLIP_SPLIT_X)).withColumn("source", F.lit("b"))
    return features.union_labeled(a, b).select("specimen_id", "source", "x", "y", "label")


def _boost(spark: SparkSession, root: str):
    """The flipped points and the trees boosted on them, fitted once for these files and kept."""
    data = flipped_union(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    path = kept.location(spark, "boosted_trees", root, "specimens", split=FLIP_SPLIT_X, rounds=BOOST_ROUNDS, rate=BOOST_RATE)
    fit = partial(classify.samme, data, ["x", "y"], "label", BOOST_ROUNDS, BOOST_RATE)
    model = classify.kept_model(spark, path, classify.BoostedTrees, fit)
    log.info("boosting: %d rounds, training accuracy %.4f", model.rounds, model.train_accuracy)
    return data, model


def flipped_adaboost(spark: SparkSession, root: str) -> DataFrame:
    """SAMME-boosted depth-2 trees scored on their own training rows."""
    data, model = _boost(spark, root)
    cells = classify.boosted_cell_table(spark, model)
    binned = data.select(
        "specimen_id", "source", "label",
        classify.bin_index(F.col("x"), model.edges[0]).alias("_b0"),
        classify.bin_index(F.col("y"), model.edges[1]).alias("_b1"),
    )
    return binned.join(F.broadcast(cells), ["_b0", "_b1"]).select("specimen_id", "source", "label", "prediction")


GRID_STEP = 0.02
GRID_PAD = 1.0


def _grid_count(lo: float, hi: float) -> int:
    n = max(0, int((hi - lo) / GRID_STEP) - 2)
    while (lo - GRID_PAD) + GRID_STEP * n < hi + GRID_PAD:
        n += 1
    return n


def species_decision_grid(spark: SparkSession, root: str) -> DataFrame:
    """The boosted model's class on a regular grid around the training points."""
    data, model = _boost(spark, root)
    b = data.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    x0, x1, y0, y1 = (float(v) for v in b)
    nx, ny = _grid_count(x0, x1), _grid_count(y0, y1)
    grid = spark.range(nx * ny).select(
        (F.col("id") / ny).cast("int").alias("ix"), (F.col("id") % ny).cast("int").alias("iy")
    ).select(
        "ix", "iy",
        (F.lit(x0 - GRID_PAD) + F.lit(GRID_STEP) * F.col("ix")).alias("x"),
        (F.lit(y0 - GRID_PAD) + F.lit(GRID_STEP) * F.col("iy")).alias("y"),
    )
    cells = classify.boosted_cell_table(spark, model)
    binned = grid.select(
        "ix", "iy", "x", "y",
        classify.bin_index(F.col("x"), model.edges[0]).alias("_b0"),
        classify.bin_index(F.col("y"), model.edges[1]).alias("_b1"),
    )
    return binned.join(F.broadcast(cells), ["_b0", "_b1"]).select("ix", "iy", "x", "y", "prediction")


def cluster_points(spark: SparkSession, root: str, lo: float = -1.0, hi: float = 1.0) -> DataFrame:
    """Distinct specimen ids with features, scaled per position to [lo, hi]; written once for these files."""

    def scaled() -> DataFrame:
        pts = specimens(spark, root).where(F.col("features").isNotNull()).dropDuplicates(["specimen_id"])
        return features.minmax_scale(pts, "features", lo, hi, out="x").select("specimen_id", "x", "species")

    return kept.kept_table(spark, kept.location(spark, "specimen_points", root, "specimens", lo=lo, hi=hi), scaled)


def _kmeans(spark: SparkSession, root: str):
    pts = cluster_points(spark, root)
    model = cluster.kmeans(pts, "x", KMEANS_K, KMEANS_SEED)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    return pts, cluster.assign(pts, "x", centres)


def specimen_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Four k-means clusters of the scaled specimen measurements."""
    _, assigned = _kmeans(spark, root)
    return assigned.select("specimen_id", "cluster")


def specimen_cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, centre and inertia of each k-means cluster."""
    _, assigned = _kmeans(spark, root)
    return cluster.cluster_summary(assigned, "x")


def specimen_minibatch_kmeans(spark: SparkSession, root: str) -> DataFrame:
    """Four clusters by mini-batch k-means; reports the final centres and inertia."""
    pts = cluster_points(spark, root)
    centres, _ = cluster.minibatch_kmeans(pts, "specimen_id", "x", KMEANS_K, seed=KMEANS_SEED)
    assigned = cluster.assign(pts, "x", centres)
    log.info("mini-batch k-means centres %s, inertia %.6f", centres, cluster.inertia(assigned, "x", centres))
    return assigned.select("specimen_id", "cluster")


def specimen_dbscan(spark: SparkSession, root: str) -> DataFrame:
    """DBSCAN (radius 0.1, 20 neighbours) on measurements scaled to [0, 1]."""
    pts = cluster_points(spark, root, 0.0, 1.0)
    return cluster.dbscan(pts, "specimen_id", "x", DBSCAN_EPS, DBSCAN_MIN_SAMPLES)


def _som(spark: SparkSession, root: str):
    """The scaled points and the map fitted to them; the codebook is kept for these files."""
    pts = cluster_points(spark, root)
    path = kept.location(spark, "som_codebook", root, "specimens", rows=SOM_ROWS, columns=SOM_COLS, epochs=SOM_EPOCHS)
    book = kept.kept_table(spark, path, lambda: cluster.som_fit(pts, "x", SOM_ROWS, SOM_COLS, SOM_EPOCHS).codebook(spark))
    weights = np.array([r["weights"] for r in book.orderBy("unit").collect()])  # 36 units
    return pts, cluster.SomModel(SOM_ROWS, SOM_COLS, weights)


def specimen_som_fit(spark: SparkSession, root: str) -> DataFrame:
    """The 6 x 6 codebook of a self-organizing map fitted to the scaled measurements."""
    _, model = _som(spark, root)
    return model.codebook(spark)


def specimen_som_assign(spark: SparkSession, root: str) -> DataFrame:
    """Each specimen's winning unit (largest dot product) on the fitted map."""
    pts, model = _som(spark, root)
    return pts.select("specimen_id", model.winner(F.col("x")).alias("unit"))


def specimen_som_map(spark: SparkSession, root: str) -> DataFrame:
    """Every unit of a 6 x 6 map of the specimens: weights, points won and their most common species."""
    pts = cluster_points(spark, root)
    weights = cluster.som_map(pts, "x", SOM_ROWS, SOM_COLS)
    units = spark.createDataFrame(list(enumerate(weights.tolist())), "unit int, weights array<double>")
    won = pts.withColumn("unit", cluster.nearest_unit(F.col("x"), weights)).groupBy("unit", "species").agg(F.count("*").alias("n"))
    common = F.struct((-F.col("n")).alias("fewer"), F.col("species").alias("s"))
    totals = won.groupBy("unit").agg(
        F.sum("n").alias("points"),
        F.min(F.when(F.col("species").isNotNull(), common))["s"].alias("species"),
    )
    return units.join(totals, "unit", "left").fillna(0, ["points"]).select("unit", "weights", "points", "species")


# Reference SQL (DuckDB): each of the four positions rescaled to [0, 1].
SPECIMEN_MINMAX_SQL = """
WITH r AS (SELECT specimen_id, species, features FROM specimens WHERE features IS NOT NULL),
b AS (SELECT min(features[1]) AS l1, max(features[1]) AS h1, min(features[2]) AS l2, max(features[2]) AS h2,
             min(features[3]) AS l3, max(features[3]) AS h3, min(features[4]) AS l4, max(features[4]) AS h4
      FROM r)
SELECT specimen_id, species,
       [CASE WHEN h1 = l1 THEN 0.0 ELSE (features[1] - l1) / (h1 - l1) END,
        CASE WHEN h2 = l2 THEN 0.0 ELSE (features[2] - l2) / (h2 - l2) END,
        CASE WHEN h3 = l3 THEN 0.0 ELSE (features[3] - l3) / (h3 - l3) END,
        CASE WHEN h4 = l4 THEN 0.0 ELSE (features[4] - l4) / (h4 - l4) END] AS scaled
FROM r, b
"""

# Reference SQL (DuckDB): set a (x < 5.8) as labelled, set b with flipped labels.
FLIPPED_UNION_SQL = """
WITH p AS (
  SELECT specimen_id, features[1] AS x, features[2] AS y, CAST(species = 1 AS INTEGER) AS label
  FROM specimens WHERE features IS NOT NULL AND species IS NOT NULL
)
SELECT specimen_id, 'a' AS source, x, y, label FROM p WHERE x < 5.8
UNION ALL
SELECT specimen_id, 'b' AS source, x, y, 1 - label FROM p WHERE NOT (x < 5.8)
"""
