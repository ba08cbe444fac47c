"""Every pipeline stage over the stored tables and over rows with nulls and repeats (made up here)."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from quarry.session import materialize
from quarry.sources.tables import read_table


def test_stages_keep_clean_documents(spark, data_dir):
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents")
    columns = docs.columns
    seen = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs, _ = materialize(stage(spark, docs, ""), name)
        seen.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
    assert seen[0] > seen[1] > seen[2] >= seen[3] > 0.5 * seen[0] and seen[-1] > 0


def test_stages_take_odd_rows(spark):
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choices("aeiorstn", k=rng.randint(2, 8))) for _ in range(120))
    first = prose()
    rows = [(1, first, "en", "a", 5), (2, first, None, None, None), (3, prose(), "en", "a", None), (None, prose(), "en", None, 1), (5, None, None, "b", 0), (6, "", "xx", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumn("kept", F.lit(5))
    kept = corpus_pipeline.good_quality(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, None}
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, kept, "").collect()} == {1, 3, None}
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, docs, "").collect()
        assert stage(spark, docs.limit(0), "").count() == 0
