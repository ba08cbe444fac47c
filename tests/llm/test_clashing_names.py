"""Input columns that are named like a result give way to it; all others stay."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.llm.quality import judge_quality
from quarry.llm.suffix_sort import remove_earlier_strings
from quarry.llm.suffix_tree import remove_repeated_words
from quarry.llm.urls import address_rule, judge_urls
from quarry.session import materialize


def test_results_replace_columns_of_their_name(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text), (3, "short")], "doc_id long, text string").withColumn("mine", F.lit("x"))
    names = ("kept", "n_words", "n_removed", "n_bytes", "n_spans", "votes", "probability", "row", "batch", "id")
    clash = docs.withColumns({c: F.lit("old") for c in names})
    for judge in (judge_quality, remove_repeated_words, remove_earlier_strings):
        plain, _ = materialize(judge(docs), "plain")
        mixed, _ = materialize(judge(clash), "mixed")
        assert sorted(map(tuple, mixed.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))
        assert mixed.select("row", "batch", "id").distinct().collect() == [("old", "old", "old")]


def test_addresses(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", "old", "old")], "page_id long, url string, rule string, host string")
    assert judge_urls(pages, [address_rule("net/", "block")]).select("host", "rule", "verdict").collect() == [("a.net", "net/", "block")]
