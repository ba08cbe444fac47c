"""Sampling with replacement: exact draw count, partition independence, the stated order."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators import features
from quarry.plans import digits


def _rows(spark, n_rows):
    return spark.createDataFrame([(i * 7 + 3, i % 10) for i in range(n_rows)], "image_id long, digit int")


def _by_definition(df, n, seed):
    """Draw d takes position floor(v_d * N) of the rows ordered by (seeded id hash, id)."""
    rows = sorted(
        (r["_h"], r["image_id"], r["digit"])
        for r in df.select("image_id", "digit", F.xxhash64(F.lit(seed), F.col("image_id")).alias("_h")).collect()
    )
    total = len(rows)
    return [(d, *rows[min(int(features.xxhash_unit(seed, d) * total), total - 1)][1:]) for d in range(n)]


@pytest.mark.parametrize("bucket_rows", [1, 7, 50_000])
def test_draws_follow_the_definition_whatever_the_buckets(spark, bucket_rows):
    df = _rows(spark, 500)
    got = sorted(tuple(r) for r in features.sample_rows(df, "image_id", 60, 5, ["digit"], bucket_rows=bucket_rows).collect())
    assert got == _by_definition(df, 60, 5)


def test_draws_do_not_depend_on_partitioning(spark):
    df = _rows(spark, 300)
    runs = [
        sorted(tuple(r) for r in features.sample_rows(d, "image_id", 40, 9, ["digit"], bucket_rows=10).collect())
        for d in (df, df.repartition(7), df.coalesce(1))
    ]
    assert runs[0] == runs[1] == runs[2]


def test_rows_are_picked_evenly_and_with_replacement(spark):
    df = _rows(spark, 10)
    got = features.sample_rows(df, "image_id", 5000, 1, bucket_rows=2).collect()
    counts = Counter(r["image_id"] for r in got)
    assert len(got) == 5000 and sorted(r["draw"] for r in got) == list(range(5000))
    assert set(counts) == {i * 7 + 3 for i in range(10)}
    assert all(400 <= c <= 600 for c in counts.values())


def test_digit_sample_on_stored_images(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = digits.digit_sample(spark, root).collect()
    assert sorted(r["draw"] for r in got) == list(range(50))
    stored = {r["image_id"]: r["digit"] for r in spark.read.parquet(f"{root}/digit_images.parquet").collect()}
    assert all(stored[r["image_id"]] == r["digit"] for r in got)
