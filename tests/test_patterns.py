"""Frequent itemsets and rules against brute-force enumeration and known fixtures."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import patterns, wide_baskets

BREAKFASTS = [
    ["tea", "bread", "jam"], ["tea", "bread"], ["coffee", "bread", "jam"], ["coffee", "cake"],
    ["tea", "bread", "jam"], ["coffee", "cake"], ["tea"], ["coffee"],
]


def _baskets(spark, rows):
    return spark.createDataFrame([(i, b) for i, b in enumerate(rows)], "basket_id long, items array<string>")


def test_breakfast_itemsets_and_rules(spark):
    its = patterns.frequent_itemsets(_baskets(spark, BREAKFASTS), 0.25, 3).cache()
    got = {tuple(r["items"]): r["freq"] for r in its.collect()}
    assert got == {
        ("bread",): 4, ("cake",): 2, ("coffee",): 4, ("jam",): 3, ("tea",): 4,
        ("bread", "jam"): 3, ("bread", "tea"): 3, ("cake", "coffee"): 2, ("jam", "tea"): 2, ("bread", "jam", "tea"): 2,
    }
    rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
             for r in patterns.association_rules(its, 0.75).collect()}
    assert rules == {
        (("jam",), ("bread",)): 1.0, (("cake",), ("coffee",)): 1.0, (("jam", "tea"), ("bread",)): 1.0,
        (("bread",), ("jam",)): 0.75, (("bread",), ("tea",)): 0.75, (("tea",), ("bread",)): 0.75,
    }


def test_decayed_threshold_needs_frequent_subsets(spark):
    rows = [["a", "b"], ["a", "b"], ["a", "c"], ["a", "c"], ["b"], ["b"], [], []]
    got = {tuple(r["items"]) for r in patterns.frequent_itemsets(_baskets(spark, rows), 0.5, 2, decay=0.5).collect()}
    assert got == {("a",), ("b",), ("a", "b")}


def test_boundary_repeats_and_empty_text(spark):
    rows = [["x"]] * 7 + [["y", "y", "z"]] + [[]] * 92
    got = {tuple(r["items"]): r["freq"] for r in patterns.frequent_itemsets(_baskets(spark, rows), 0.07, 2).collect()}
    assert got == {("x",): 7}
    text = spark.createDataFrame([("",), ("你好好😀",), ("a a",)], "t string")
    b = [sorted(r["items"]) for r in patterns.baskets_from_text(text, "t").collect()]
    assert b == [[], sorted(["你", "好", "😀"]), [" ", "a"]]


def _brute(rows, min_support, max_size, decay):
    n = len(rows)
    sets = [set(r) for r in rows]
    frequent = {}
    prev = None
    for k in range(1, max_size + 1):
        thr = min_support * decay ** (k - 1)
        items = sorted({i for s in sets for i in s})
        level = {}
        for c in combinations(items, k):
            if prev is not None and not all(tuple(x for x in c if x != d) in prev for d in c):
                continue
            f = sum(1 for s in sets if set(c) <= s)
            if f and f / n >= thr:
                level[c] = f
        frequent.update(level)
        prev = level
    return frequent


@pytest.mark.parametrize("decay", [1.0, 0.5])
def test_random_baskets_match_brute_force(spark, decay):
    rng = np.random.default_rng(7)
    alphabet = list("abcdefgh")
    rows = [list(rng.choice(alphabet, size=rng.integers(0, 7))) for _ in range(300)]
    rows += [["a", "b", "c", "d"]] * 40  # a heavily repeated basket
    got = {tuple(r["items"]): r["freq"] for r in patterns.frequent_itemsets(_baskets(spark, rows), 0.06, 4, decay=decay).collect()}
    assert got == _brute(rows, 0.06, 4, decay)


@pytest.mark.parametrize("candidates_held", [3, 200_000])
def test_wide_baskets_match_brute_force(spark, monkeypatch, candidates_held):
    """Every basket of two items and more is counted in blocks; groups stay apart."""
    monkeypatch.setattr(patterns, "WIDE", 1)
    monkeypatch.setattr(wide_baskets, "BLOCK", 50)
    monkeypatch.setattr(wide_baskets, "TILE", 3)
    monkeypatch.setattr(wide_baskets, "CANDIDATES", candidates_held)
    rng = np.random.default_rng(8)
    rows = {g: [list(rng.choice(list("abcdefgh"), size=rng.integers(0, 7))) for _ in range(120)] + [["a", "b", "h"]] * 9 for g in "xy"}
    got = {tuple(r["items"]): r["freq"] for r in patterns.frequent_itemsets(_baskets(spark, rows["x"]), 0.05, 4).collect()}
    assert got == _brute(rows["x"], 0.05, 4, 1.0)
    both = spark.createDataFrame([(g, b) for g in rows for b in rows[g]], "room string, items array<string>")
    found = patterns.frequent_itemsets(both, 0.05, 3, by=["room"]).collect()
    for g in rows:
        assert {tuple(r["items"]): r["freq"] for r in found if r["room"] == g} == _brute(rows[g], 0.05, 3, 1.0)


def test_baskets_of_a_thousand_items(spark):
    rows = spark.range(60).select(F.expr("transform(sequence(0, 999), i -> concat('i', 1000 + i))").alias("items"))
    rows = rows.unionByName(spark.createDataFrame([(["i1000", "i1001"],), (["i1000"],)], "items array<string>"))
    got = patterns.frequent_itemsets(rows, 0.5, 2)
    assert got.groupBy("size", "freq").count().orderBy("size", "freq").collect() == [(1, 60, 998), (1, 61, 1), (1, 62, 1), (2, 60, 499_499), (2, 61, 1)]


def test_support_of_candidates_without_threshold(spark):
    cands = spark.createDataFrame([(["bread", "jam", "tea"],), (["cake", "tea"],), (["jam", "coffee"],)], "items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in patterns.itemset_support(_baskets(spark, BREAKFASTS), cands).collect()}
    assert got == {("bread", "jam", "tea"): 2, ("coffee", "jam"): 1}


def test_candidates_need_all_subsets(spark):
    pairs = spark.createDataFrame([(["a", "b"],), (["a", "c"],), (["b", "c"],), (["b", "d"],), (["a", "d"],)], "items array<string>")
    got = {tuple(r["items"]) for r in patterns.extend_itemsets(pairs.withColumn("size", F.lit(2)), 3).collect()}
    assert got == {("a", "b", "c"), ("a", "b", "d")}


def test_top_itemsets_rank_by_freq_then_items(spark):
    its = spark.createDataFrame(
        [(["b"], 1, 5, 0.5), (["a"], 1, 5, 0.5), (["c"], 1, 7, 0.7), (["a", "b"], 2, 3, 0.3)],
        "items array<string>, size int, freq bigint, support double",
    )
    got = [(r["size"], r["rank"], r["items"]) for r in patterns.top_itemsets(its, 2).orderBy("size", "rank").collect()]
    assert got == [(1, 1, ["c"]), (1, 2, ["a"]), (2, 1, ["a", "b"])]


def test_groups_shuffle_no_sets_of_single_baskets(spark, monkeypatch):
    """Many groups are counted by blocks of baskets: a set is reported once a block, not once a basket."""
    monkeypatch.setattr(wide_baskets, "BLOCK", 40)
    rng = np.random.default_rng(4)
    rows = {g: [list(rng.choice(list("abcdefg"), size=rng.integers(0, 7))) for _ in range(30 * g)] for g in range(1, 6)}
    baskets = spark.createDataFrame([(g, b) for g in rows for b in rows[g]], "room int, items array<string>")
    reported = []
    count = wide_baskets.count_grouped_itemsets

    def counted(*args):
        found = count(*args)
        reported.append(found.groupBy("room", "items").count().agg(F.max("count")).first()[0])
        return found

    monkeypatch.setattr(wide_baskets, "count_grouped_itemsets", counted)
    found = patterns.frequent_itemsets(baskets, 0.05, 4, by=["room"]).collect()
    for g in rows:
        assert {tuple(r["items"]): r["freq"] for r in found if r["room"] == g} == _brute(rows[g], 0.05, 4, 1.0)
    assert len(reported) == 3 and max(reported) <= 150 // 40 + 1


def test_baskets_are_pruned_in_place(spark):
    """Only pruned baskets are shuffled, not every item with the basket it comes from."""
    # Made-up weighted baskets for the test.
    rows = [(["a", "b", "x"], 2), (["a", "b"], 3), (["a", "x", "y"], 5), (["b", "c"], 1), ([], 7), (["x"], 1)]
    weighted = spark.createDataFrame(rows, "items array<string>, w bigint")
    singles = spark.createDataFrame([("c",), ("b",), ("a",)], "item string")
    pruned = patterns._prune_to_frequent(weighted, singles)
    assert sorted(map(tuple, pruned.collect())) == [(["a", "b"], 5), (["b", "c"], 1)]
    assert "explode" not in pruned._jdf.queryExecution().optimizedPlan().toString()
    assert patterns._prune_to_frequent(weighted, singles.limit(0)).isEmpty()
