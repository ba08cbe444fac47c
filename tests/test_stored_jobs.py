"""Jobs without reference SQL, checked over the stored tables against brute force.

Each check recomputes the job's result with a plain NumPy or Python version
and compares: exact k-NN against all distances, PageRank against a linear
solve, the distinct-sender estimate against exact counts, and the character
sets against a level-wise count over the messages.
"""

from __future__ import annotations

import os
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.operators import features
from quarry.plans import chat, digits, links


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _digit_split(spark, root):
    df = spark.read.parquet(f"{root}/digit_images.parquet").select(
        "image_id", "pixels", "digit", features.is_test_row("image_id", digits.SPLIT_SEED, digits.TEST_SIZE).alias("t")
    )
    rows = df.orderBy("image_id").collect()
    train = [r for r in rows if not r["t"]]
    test = [r for r in rows if r["t"]]
    return train, test


def _brute_knn(train, test, k):
    tx = np.array([r["pixels"] for r in train], dtype=np.float64)
    ty = np.array([r["digit"] for r in train])
    tid = np.array([r["image_id"] for r in train])
    out = {}
    for q in test:
        d = ((tx - np.asarray(q["pixels"], dtype=np.float64)) ** 2).sum(axis=1)
        order = np.lexsort((tid, d))[:k]
        counts = Counter(ty[order].tolist())
        best = max(counts.values())
        out[q["image_id"]] = min(c for c, n in counts.items() if n == best)
    return out


def test_digit_knn_equals_brute_force(spark, root):
    train, test = _digit_split(spark, root)
    want = _brute_knn(train, test, digits.K)
    got = {r["image_id"]: r["prediction"] for r in digits.digit_knn(spark, root).collect()}
    assert got == want


def test_digit_knn_approx_within_its_error(spark, root):
    exact = {r["image_id"]: (r["digit"], r["prediction"]) for r in digits.digit_knn(spark, root).collect()}
    approx = {r["image_id"]: (r["digit"], r["prediction"]) for r in digits.digit_knn_approx(spark, root).collect()}
    assert set(approx) == set(exact)
    agree = np.mean([approx[i][1] == exact[i][1] for i in exact])
    acc_exact = np.mean([d == p for d, p in exact.values()])
    acc_approx = np.mean([d == p for d, p in approx.values()])
    assert agree >= 0.95
    assert acc_approx >= acc_exact - 0.02


def test_link_pagerank_solves_the_stored_graph(spark, root):
    nodes = [r["node_id"] for r in pq.read_table(f"{root}/link_nodes.parquet", columns=["node_id"]).to_pylist()]
    pos = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    a = np.zeros((n, n))
    for e in pq.read_table(f"{root}/link_edges.parquet", columns=["src", "dst", "weight"]).to_pylist():
        a[pos[e["src"]], pos[e["dst"]]] += e["weight"]
    a[a <= 0] = 0.0
    tot = a.sum(axis=1, keepdims=True)
    p = np.divide(a, tot, out=np.zeros_like(a), where=tot > 0)
    want = np.linalg.solve(np.eye(n) - links.DAMPING * p.T, np.full(n, 1.0 - links.DAMPING))
    got = {r["node_id"]: r["rank"] for r in links.link_pagerank(spark, root).collect()}
    assert len(got) == n
    assert np.allclose([got[v] for v in nodes], want, atol=1e-6)


def test_viewer_count_approx_within_five_percent(spark, root):
    exact = {(r["room_id"], r["day"]): r["viewers"] for r in chat.audience_report(spark, root).collect()}
    approx = {(r["room_id"], r["day"]): r["viewers_approx"] for r in chat.viewer_count_approx(spark, root).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, (key, n, approx[key])


def _character_sets(texts, min_support, decay, max_size):
    """Level-wise frequent character sets with a halving threshold, in plain Python."""
    n = len(texts)
    baskets = [sorted(set(t)) for t in texts]
    freq = {}
    level = Counter((c,) for b in baskets for c in b)
    k = 1
    while level and k <= max_size:
        thr = min_support * decay ** (k - 1)
        kept = {s: c for s, c in level.items() if c / n >= thr}
        freq.update(kept)
        if k == max_size or not kept:
            break
        k += 1
        level = Counter()
        for b in baskets:
            items = [c for c in b if (c,) in freq]
            for combo in combinations(items, k):
                if all(sub in kept for sub in combinations(combo, k - 1)):
                    level[combo] += 1
    return freq, n


@pytest.fixture(scope="module")
def characters(spark, root):
    texts = [r["content"] for r in chat.chat(spark, root).select("content").collect()]
    return _character_sets(texts, chat.CHAR_MIN_SUPPORT, chat.CHAR_DECAY, chat.CHAR_MAX_SIZE)


def test_hot_characters_by_brute_force(spark, root, characters):
    freq, n = characters
    want = []
    for size in range(1, chat.CHAR_MAX_SIZE + 1):
        sets = sorted(((-c, list(s)) for s, c in freq.items() if len(s) == size))
        for rank, (negc, items) in enumerate(sets[: chat.CHAR_TOP], start=1):
            want.append((size, rank, items, -negc))
    got = [
        (r["size"], r["rank"], r["items"], r["freq"])
        for r in chat.hot_characters(spark, root).orderBy("size", "rank").collect()
    ]
    assert got == want


def test_hot_character_rules_by_brute_force(spark, root, characters):
    freq, n = characters
    want = set()
    for z, fz in freq.items():
        for r in range(1, len(z)):
            for x in combinations(z, r):
                if fz == freq[x]:
                    want.add((x, tuple(c for c in z if c not in x)))
    got = {
        (tuple(r["antecedent"]), tuple(r["consequent"]))
        for r in chat.hot_character_rules(spark, root).where(F.col("confidence") >= 1.0).collect()
    }
    assert got == want
