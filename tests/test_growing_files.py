"""Text files that grow: order, repeated and failed deliveries, odd names and lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.sources.growing_files import append_lines, deliveries, read_lines

SCHEMA = "file_name string, at long, line string"


def content(spark, path) -> dict[str, list[str]]:
    files: dict = {}
    for r in sorted(read_lines(spark, path).collect()):
        files.setdefault(r.file_name, []).append(r.line)
        assert r.line_no == len(files[r.file_name])
    return files


def test_lines_follow_those_of_earlier_deliveries(spark, scratch):
    path = f"{scratch}/logs of a day"
    first = [("a.txt", 3, "three"), ("a.txt", 1, "one"), ("b/ü%2F.txt", 1, "x\ry|"), (None, 1, "nowhere")]
    second = [("a.txt", 2, "later\nand split"), ("c.txt", 1, None), ("c.txt", 2, "")]
    assert content(spark, path) == {}
    assert append_lines(spark.createDataFrame(first, SCHEMA).repartition(3), path, "first", ["at"])
    assert content(spark, path) == {"a.txt": ["one", "three"], "b/ü%2F.txt": ["x\ry|"]}
    assert append_lines(spark.createDataFrame(second, SCHEMA), path, "second", ["at"])
    want = {"a.txt": ["one", "three", "later", "and split"], "b/ü%2F.txt": ["x\ry|"], "c.txt": ["", ""]}
    assert content(spark, path) == want
    assert not append_lines(spark.createDataFrame(second, SCHEMA), path, "second", ["at"])  # delivered again
    assert append_lines(spark.createDataFrame([], SCHEMA), path, "nothing new", ["at"])
    assert content(spark, path) == want


def test_failed_delivery_leaves_files_unchanged(spark, scratch):
    path = f"{scratch}/logs"
    rows = spark.range(2000).select(F.concat(F.lit("f"), F.col("id") % 20).alias("file_name"), F.col("id").alias("at"), F.col("id").cast("string").alias("line"))
    append_lines(rows, path, "first", ["at"])
    before = content(spark, path)
    broken = rows.withColumn("line", F.when(F.col("at") == 1999, F.raise_error(F.lit("lost"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="lost"):
        append_lines(broken, path, "second", ["at"])
    assert content(spark, path) == before and len(deliveries(spark, path)) == 1
    append_lines(rows, path, "second", ["at"])
    assert content(spark, path) == {k: v * 2 for k, v in before.items()}
