"""Digit-image jobs: evaluation head, one-hot labels, sampling and k-NN voting."""

from __future__ import annotations

import logging
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import kept
from quarry.operators import features, neighbors
from quarry.session import cut_lineage
from quarry.sources.tables import read_table

log = logging.getLogger(__name__)

EVAL_ROWS = 200
SAMPLE_DRAWS = 50
SAMPLE_SEED = 42
SPLIT_SEED = 42
TEST_SIZE = 0.2
K = 20
N_CLASSES = 10


def images(spark: SparkSession, root: str, columns=("image_id", "pixels", "digit")) -> DataFrame:
    return read_table(spark, root, "digit_images", list(columns))


def digit_eval_head(spark: SparkSession, root: str) -> DataFrame:
    """The 200 images with the smallest ids, with their 0-based position."""
    head = features.head_rows(images(spark, root), "image_id", EVAL_ROWS)
    return head.select("position", "image_id", "digit", "pixels")


def digit_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """Each label as a ten-wide indicator array."""
    df = images(spark, root, ("image_id", "digit"))
    return df.select("image_id", features.one_hot(F.col("digit"), N_CLASSES).alias("one_hot"))


def digit_sample(spark: SparkSession, root: str) -> DataFrame:
    """Exactly 50 draws with replacement, repeatable for a seed."""
    df = images(spark, root, ("image_id", "digit"))
    return features.sample_rows(df, "image_id", SAMPLE_DRAWS, SAMPLE_SEED, ["digit"])


def _split(spark: SparkSession, root: str):
    df = images(spark, root).withColumn("is_test", features.is_test_row("image_id", SPLIT_SEED, TEST_SIZE))
    train = df.where(~F.col("is_test")).select(F.col("image_id").alias("id"), F.col("pixels").alias("x"), F.col("digit").alias("label"))
    queries = df.where(F.col("is_test")).select(F.col("image_id").alias("id"), F.col("pixels").alias("x"), "digit")
    return train, queries


def _votes(spark: SparkSession, root: str, search) -> DataFrame:
    """Each held-out image with its neighbours' vote, searched once for these files and kept."""

    def found() -> DataFrame:
        train, queries = _split(spark, root)
        votes = search(train, queries, K).withColumnRenamed("qid", "image_id")
        return queries.select(F.col("id").alias("image_id"), "digit").join(votes, "image_id", "left")

    folder = kept.location(spark, search.__name__, root, "digit_images", k=K, seed=SPLIT_SEED, test_size=TEST_SIZE)
    return kept.kept_table(spark, folder, found)


def _scored(votes: DataFrame, what: str) -> DataFrame:
    out = votes.select("image_id", "digit", F.col("prediction").cast("int").alias("prediction"))
    log.info("%s accuracy: %.4f", what, features.accuracy(out, "digit", "prediction"))
    return out


def digit_knn(spark: SparkSession, root: str) -> DataFrame:
    """Held-out images classified by a vote of their 20 nearest training images."""
    return _scored(_votes(spark, root, neighbors.knn_exact), "k-NN")


def digit_confusion(spark: SparkSession, root: str) -> DataFrame:
    """How often each digit is taken for which, null where no digit holds a majority of the neighbours."""
    votes = _votes(spark, root, neighbors.knn_exact)
    majority = F.when(2 * F.col("votes") > F.col("neighbours"), F.col("prediction").cast("int"))
    table = cut_lineage(votes.groupBy("digit", majority.alias("prediction")).agg(F.count("*").alias("images")))
    right = table.agg(F.sum(F.when(F.col("digit") == F.col("prediction"), F.col("images"))) / F.sum("images")).first()[0]
    log.info("k-NN majority accuracy: %.4f", right or 0.0)
    return table


def digit_knn_approx(spark: SparkSession, root: str) -> DataFrame:
    """The same vote over neighbours found in the nearest k-means cells only."""
    return _scored(_votes(spark, root, neighbors.knn_ivf), "approximate k-NN")


# Reference SQL (DuckDB): the first 200 images by id with their position.
DIGIT_EVAL_HEAD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY image_id) - 1 AS INTEGER) AS position, image_id, digit, pixels
FROM digit_images ORDER BY image_id LIMIT 200
"""

# Reference SQL (DuckDB): ten-wide indicator arrays.
DIGIT_ONE_HOT_SQL = """
SELECT image_id, list_transform(range(10), lambda i: CASE WHEN i = digit THEN 1 ELSE 0 END)::INTEGER[] AS one_hot
FROM digit_images
"""


CNN_STEPS = 600
CNN_BATCH = 200
CNN_RATE = 0.5


def _train_cnn(spark: SparkSession, root: str) -> tuple[dict, DataFrame]:
    """Weights and training log of the network, trained once for these files and kept."""
    from quarry.operators import cnn

    @cache
    def trained():
        eval_ids = features.head_rows(images(spark, root, ("image_id",)), "image_id", EVAL_ROWS).select("image_id")
        train_images = images(spark, root).join(eval_ids, "image_id", "left_anti")
        return cnn.train(train_images, **how)

    how = {"steps": CNN_STEPS, "batch": CNN_BATCH, "rate": CNN_RATE}
    path = kept.location(spark, "digit_cnn", root, "digit_images", held_out=EVAL_ROWS, **how)
    weights = kept.kept_table(spark, f"{path}/weights", lambda: spark.createDataFrame(
        [(k, trained().params[k].ravel().tolist()) for k in cnn.ORDER], "name string, values array<double>"
    ))
    steps = kept.kept_table(spark, f"{path}/log", lambda: spark.createDataFrame(
        trained().log_rows, "step int, loss double, running_accuracy double"
    ))
    return {r["name"]: np.array(r["values"]).reshape(cnn.SHAPES[r["name"]]) for r in weights.collect()}, steps


def digit_cnn(spark: SparkSession, root: str) -> DataFrame:
    """Scores and predicted digit for each evaluation image from the trained network."""
    from quarry.operators import cnn

    params, _ = _train_cnn(spark, root)
    head = cut_lineage(digit_eval_head(spark, root))  # picked from the whole table once, then read three times
    scored = cnn.score(head, params)
    out = head.select("image_id", "digit").join(scored, "image_id").select("image_id", "digit", "scores", "prediction")
    log.info("CNN evaluation accuracy: %.4f", features.accuracy(out, "digit", "prediction"))
    return out


def digit_cnn_training_log(spark: SparkSession, root: str) -> DataFrame:
    """Loss and running training accuracy every 50 steps of the network's training."""
    return _train_cnn(spark, root)[1]
